"""How well a classifier does when it learns from fewer comments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictkit.operators import models as md
from verdictkit.operators.features import EmptyVocabulary
from verdictkit.operators.labels import sample_fraction

FRACTIONS = (0.05, 0.1, 0.2, 0.5, 1.0)
_SCHEMA = (
    "fraction double, train_rows long, train_toxic long, terms long, auc double, precision double, recall double, f1 double"
)


def learning_curve(
    examples: DataFrame, fractions: Sequence[float] = FRACTIONS, classifier: str = "logistic", min_docs: int = 5,
    size: int = 100_000, parallelism: int = 2,
) -> DataFrame:
    """One row per share of the training comments, each evaluated on all test comments.

    ``examples`` carries ``id``, ``comment_text``, ``label`` and ``split`` and is
    read several times for each share, so pass a saved table.  A larger share
    holds all comments of a smaller one.  The metrics are null where the
    training comments have a single label or no term that is frequent enough.
    """
    train, test = (examples.where(F.col("split") == part) for part in ("train", "test"))

    def point(fraction: float) -> tuple:
        rows = sample_fraction(train, fraction)
        count, toxic = rows.agg(F.count(F.lit(1)), F.count_if(F.col("label") == 1)).first()
        try:
            features = md.featurize(rows, min_docs, size)
        except EmptyVocabulary:
            return (fraction, count, toxic, 0, None, None, None, None)
        *_, counter, _ = features.features.stages
        terms = len(counter.vocabulary)
        try:
            model = md.fit_candidate(classifier, features) if 0 < toxic < count else None
        finally:
            features.release()
        found = md.evaluate({classifier: model}, test).first() if model else None
        return (fraction, count, toxic, terms, *(found[m] if found else None for m in ("auc", "precision", "recall", "f1")))

    points = md.in_parallel([lambda f=f: point(float(f)) for f in fractions], parallelism)
    return examples.sparkSession.createDataFrame(points, _SCHEMA)
