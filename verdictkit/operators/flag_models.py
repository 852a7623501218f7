"""One classifier per toxicity flag on shared text features.

The six logistic regressions end up in a single pipeline model.  It turns text
into features once and adds a probability column for each flag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictkit.config import FLAG_COLUMNS
from verdictkit.operators import metrics as mt
from verdictkit.operators import models as md


def fit_flag_models(train: DataFrame, flags: Sequence[str] = FLAG_COLUMNS, parallelism: int = 3) -> PipelineModel:
    """Fit a classifier for each flag of ``comment_text`` and integer flag columns.

    A row is positive when the flag is exactly 1.  Flags that are positive or
    negative in every row get no classifier.
    """
    features = md.fit_features(train)
    positive = [(F.col(f) == 1).cast("double").alias(f) for f in flags]
    vectors = features.transform(train).select("features", *positive).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        shares = vectors.agg(*(F.avg(f).alias(f) for f in flags)).first()
        usable = [f for f in flags if shares[f] is not None and 0 < shares[f] < 1]
        names = lambda flag: {"probabilityCol": f"p_{flag}", "rawPredictionCol": f"raw_{flag}", "predictionCol": f"is_{flag}"}
        fits = [lambda f=f: md.classifier("logistic", labelCol=f, **names(f)).fit(vectors) for f in usable]
        return PipelineModel(stages=[*features.stages, *md.in_parallel(fits, parallelism)])
    finally:
        vectors.unpersist()


def flag_probabilities(model: PipelineModel, rows: DataFrame, flags: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """The rows with ``prob_<flag>`` for each flag, null where a flag has no classifier."""
    scored = model.transform(rows)
    probability = lambda f: vector_to_array(f"p_{f}")[1] if f"p_{f}" in scored.columns else F.lit(None).cast("double")
    return scored.select(*rows.columns, *(probability(f).alias(f"prob_{f}") for f in flags))


def evaluate_flags(scored: DataFrame, train: DataFrame, flags: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """Positive rows and test metrics of each flag, in a row of its own.

    The metrics are null for a flag without a classifier, and the AUC also where
    the test rows are all positive or all negative.
    """
    one_row = lambda rows, name: rows.agg(F.array(*(F.struct(F.lit(f).alias("flag"), F.count_if(F.col(f) == 1).alias(name)) for f in flags)).alias("n"))
    counts = one_row(train, "train_positives").select(F.inline("n")).join(one_row(scored, "test_positives").select(F.inline("n")), "flag")
    long = scored.select(F.inline(F.array(*(
        F.struct(F.lit(f).alias("flag"), (F.col(f) == 1).cast("double").alias("label"), F.col(f"prob_{f}").alias("prob_toxic")) for f in flags
    )))).where("prob_toxic is not null")
    rates = mt.evaluation_rows(long.withColumn("prediction", (F.col("prob_toxic") > 0.5).cast("double")), "flag")
    return counts.join(rates, "flag", "left").select("flag", "train_positives", "test_positives", "auc", "precision", "recall", "f1")
