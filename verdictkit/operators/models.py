"""TF-IDF classifiers: fitting, scoring, comparison, tuning, save and load.

A fitted model is a ``PipelineModel`` of five stages applied to raw comment
text: tokenizer, stop-word remover, term counter, IDF weighting and a
classifier.  The term counter is built from a vocabulary computed as a
DataFrame aggregation over the training rows (:mod:`verdictkit.operators.features`),
so term indices are repeatable whatever the partitioning.  Feature vectors of
a training set are computed once, persisted, and shared by every candidate
fitted on that set.  Scoring is pure JVM work: no Python runs per row.
"""

from __future__ import annotations

import itertools
import math
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import IDF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictkit.config import DECISION_THRESHOLD, SEED
from verdictkit.operators import features as ft
from verdictkit.operators import metrics as mt
from verdictkit.operators.labels import class_balance
from verdictkit.session import saved_table

# Candidate classifiers of the comparison, in candidate order.
CANDIDATES = ("logistic", "random_forest", "gbt")

# Boosted-tree search grid: depth x rounds x step size, in this order.
GRID_DEPTHS = (3, 5)
GRID_ROUNDS = (20, 40)
GRID_STEPS = (0.05, 0.1)

# Most feature values, zeros included, that one task reads when trees are fitted: some 210 MB in Spark's binned form.
TREE_VALUES = 1 << 24


def classifier(name: str, **params):
    """A fresh classifier with the comparison's settings; ``params`` override them."""
    columns = {"featuresCol": "features", "labelCol": "label"}
    if name == "logistic":
        return LogisticRegression(**{**columns, "maxIter": 50, **params})
    if name == "random_forest":
        return RandomForestClassifier(**{**columns, "numTrees": 80, "maxDepth": 12, "seed": SEED, **params})
    if name == "gbt":
        return GBTClassifier(**{**columns, "maxIter": 40, "maxDepth": 5, "stepSize": 0.1, "seed": SEED, **params})
    raise ValueError(f"unknown classifier {name!r}")


def param_grid(
    depths: Sequence[int] = GRID_DEPTHS, rounds: Sequence[int] = GRID_ROUNDS,
    steps: Sequence[float] = GRID_STEPS,
) -> list[dict]:
    """Grid points ordered by depth, then rounds, then step, ascending."""
    return [
        {"grid_index": i, "max_depth": d, "max_iter": r, "step_size": s}
        for i, (d, r, s) in enumerate(itertools.product(sorted(depths), sorted(rounds), sorted(steps)))
    ]


def param_grid_frame(spark: SparkSession, grid: Sequence[dict] | None = None) -> DataFrame:
    """The grid as a DataFrame: grid_index, max_depth, max_iter, step_size."""
    points = list(grid) if grid is not None else param_grid()
    return spark.createDataFrame(
        [(p["grid_index"], p["max_depth"], p["max_iter"], float(p["step_size"])) for p in points],
        "grid_index int, max_depth int, max_iter int, step_size double",
    )


def require_both_classes(examples: DataFrame, what: str = "training rows") -> None:
    """Reject input with a single class: AUC and fitting are meaningless on it."""
    labels = {r["label"] for r in examples.select("label").distinct().collect()}
    if not {0.0, 1.0} <= labels:
        raise ValueError(f"{what} must contain both classes, found {sorted(labels)}")


def text_stages() -> PipelineModel:
    """Tokenizer and stop words: from ``comment_text`` to ``filtered`` terms."""
    return PipelineModel(stages=[ft.regex_tokenizer("comment_text", "tokens"), ft.stop_word_remover("tokens", "filtered")])


def fit_features(
    train: DataFrame, min_docs: int = 5, size: int = 100_000,
) -> PipelineModel:
    """Fit tokenizer, stop words, vocabulary and IDF on the training rows only."""
    reader = text_stages()
    docs = reader.transform(train.select("comment_text"))
    weights = fit_weights(docs, ft.vocabulary(docs, min_docs, size))
    return PipelineModel(stages=reader.stages + weights.stages)


def fit_weights(docs: DataFrame, vocab: DataFrame) -> PipelineModel:
    """The stages from ``filtered`` terms to ``features``: counts of the vocabulary's terms and their IDF in ``docs``."""
    counter = ft.vocabulary_model(vocab, "filtered", "tf")
    return PipelineModel(stages=[counter, IDF(inputCol="tf", outputCol="features").fit(counter.transform(docs))])


@dataclass
class FeatureSet:
    """Persisted feature vectors of one training set and the stages that made them."""

    features: PipelineModel
    vectors: DataFrame

    def for_trees(self) -> DataFrame:
        """The vectors in enough partitions for tree learners, which store every vector with its zeros."""
        *_, counter, idf = self.features.stages
        wanted = math.ceil(idf.numDocs * len(counter.vocabulary) / TREE_VALUES)
        return self.vectors.repartition(wanted) if wanted > self.vectors.rdd.getNumPartitions() else self.vectors

    def release(self) -> None:
        self.vectors.unpersist()


def featurize(train: DataFrame, min_docs: int = 5, size: int = 100_000) -> FeatureSet:
    """Fit the feature stages on ``train`` and persist its (features, label) vectors."""
    return feature_set(fit_features(train, min_docs, size), train)


def feature_set(features: PipelineModel, train: DataFrame) -> FeatureSet:
    """Persist the (features, label) vectors that fitted stages make of ``train``."""
    vectors = features.transform(train).select("features", "label").persist(
        StorageLevel.MEMORY_AND_DISK,
    )
    return FeatureSet(features, vectors)


def full_model(features: PipelineModel, fitted_classifier) -> PipelineModel:
    """Feature stages followed by a fitted classifier, applicable to raw text."""
    return PipelineModel(stages=list(features.stages) + [fitted_classifier])


def score(model: PipelineModel, rows: DataFrame, threshold: float = DECISION_THRESHOLD) -> DataFrame:
    """Add ``prob_toxic``, the 0.5 ``prediction`` and the served ``decision``.

    ``rows`` carries ``comment_text``; the model's own output columns are
    dropped so only the scores are added.
    """
    scored = model.transform(rows)
    prob = vector_to_array(F.col("probability"))[1]
    added = {"tokens", "filtered", "tf", "features", "rawPrediction", "probability", "prediction"}
    keep = [c for c in rows.columns if c not in added]
    return scored.select(*keep, prob.alias("prob_toxic")).select(
        *keep, "prob_toxic",
        F.when(F.col("prob_toxic") > 0.5, 1.0).otherwise(0.0).alias("prediction"),
        F.when(F.col("prob_toxic") >= F.lit(threshold), 1).otherwise(0).alias("decision"),
    )


def _saved_scores(models: Mapping[str, PipelineModel], test: DataFrame) -> DataFrame:
    """``model, label, prob_toxic, prediction`` of the ``test`` rows, scored once by each model.

    Measures read the scores several times, so they are kept as a table.
    """
    scored = [
        score(model, test.select("comment_text", "label")).select(F.lit(name).alias("model"), "label", "prob_toxic", "prediction")
        for name, model in models.items()
    ]
    return saved_table(reduce(DataFrame.unionByName, scored), "test-scores")


def evaluate(models: Mapping[str, PipelineModel], test: DataFrame) -> DataFrame:
    """One evaluation row for each named model on the labelled ``test`` rows."""
    return mt.evaluation_rows(_saved_scores(models, test))


def fit_candidate(name: str, feats: FeatureSet, **params) -> PipelineModel:
    """Fit one classifier on persisted vectors and chain it after the feature stages."""
    vectors = feats.vectors if name == "logistic" else feats.for_trees()
    return full_model(feats.features, classifier(name, **params).fit(vectors))


@dataclass
class Comparison:
    """Result of a model comparison."""

    leaderboard: DataFrame
    class_balance: DataFrame
    best_name: str
    best_model: PipelineModel


def compare_classifiers(
    examples: DataFrame, candidates: Sequence[str] = CANDIDATES,
    min_docs: int = 5, size: int = 100_000, overrides: dict | None = None,
    parallelism: int = 3,
) -> Comparison:
    """Fit every candidate on the train split, rank them by test AUC.

    ``examples`` carries ``comment_text``, ``label`` and ``split``.  The
    winner is chosen on the same test rows it is reported on, so its score is
    optimistic.  Feature vectors are fitted once and shared by the candidates.
    """
    train = examples.where(F.col("split") == "train")
    test = examples.where(F.col("split") == "test")
    require_both_classes(train)
    feats = featurize(train, min_docs, size)
    try:
        fits = in_parallel(
            [lambda n=n: fit_candidate(n, feats, **(overrides or {}).get(n, {})) for n in candidates],
            parallelism,
        )
        fitted = dict(zip(candidates, fits))
    finally:
        feats.release()
    board = mt.leaderboard(evaluate(fitted, test), order=candidates)
    board_rows = board.collect()
    ordered = examples.sparkSession.createDataFrame(board_rows, board.schema)
    best = next(r["model"] for r in board_rows if r["rank"] == 1)
    return Comparison(ordered, class_balance(examples), best, fitted[best])


def scores_by_rounds(boosted: GBTClassificationModel, vectors: DataFrame, rounds: Sequence[int]) -> DataFrame:
    """``rounds, label, prob_toxic`` of ``features, label`` rows after each of some numbers of boosting rounds.

    A round adds a tree and leaves the earlier ones as they are, so the first
    trees of a long training are those of a shorter one.
    """
    votes = []
    for i, (tree, weight) in enumerate(zip(boosted.trees, boosted.treeWeights, strict=True)):
        vectors = tree.setPredictionCol(f"tree_{i}").transform(vectors)
        votes.append(F.col(f"tree_{i}") * weight)
    margins = vectors.select("label", *(reduce(Column.__add__, votes[:n]).alias(f"after_{n}") for n in rounds))
    return margins.select("label", F.inline(F.array(*(
        F.struct(F.lit(n).alias("rounds"), (1 / (1 + F.exp(-2 * F.col(f"after_{n}")))).alias("prob_toxic")) for n in rounds
    ))))


@dataclass
class Tuning:
    """Result of a boosted-tree search."""

    candidates: DataFrame
    report: DataFrame
    model: PipelineModel


def tune_boosted_trees(
    examples: DataFrame, grid: Sequence[dict] | None = None,
    min_docs: int = 5, size: int = 100_000, parallelism: int = 4,
) -> Tuning:
    """Search the grid by validation AUC, refit the winner on all of train.

    ``examples`` carries ``split`` (train/test) and, on train rows, ``part``
    (inner_train/validation).  Features are fitted on inner-train only for the
    search, so validation rows never shape the vocabulary; ties go to the
    earlier grid point.  Points that differ in their rounds only share one
    training, the longest.  The winner's features and trees are refitted on all
    training rows and reported on the test rows.  ``parallelism`` trainings run
    at once; the choice does not depend on it.
    """
    spark = examples.sparkSession
    points = list(grid) if grid is not None else param_grid()
    train = examples.where(F.col("split") == "train")
    test = examples.where(F.col("split") == "test")
    inner = train.where(F.col("part") == "inner_train")
    valid = train.where(F.col("part") == "validation")
    require_both_classes(inner, "inner-train rows")
    require_both_classes(valid, "validation rows")
    feats = featurize(inner, min_docs, size)

    rounds: dict[tuple, set[int]] = {}
    for p in points:
        rounds.setdefault((p["max_depth"], p["step_size"]), set()).add(p["max_iter"])

    def validation_aucs(depth: int, step: float) -> dict[tuple, float | None]:
        wanted = sorted(rounds[depth, step])
        model = fit_candidate("gbt", feats, maxDepth=depth, maxIter=wanted[-1], stepSize=step)
        scores = saved_table(scores_by_rounds(model.stages[-1], valid_vectors, wanted), "validation-scores")
        return {(depth, step, r["rounds"]): r["auc"] for r in mt.roc_auc(scores, "rounds").collect()}

    try:
        valid_vectors = saved_table(feats.features.transform(valid).select("features", "label"), "validation-vectors")
        found = in_parallel([lambda s=s: validation_aucs(*s) for s in rounds], parallelism)
    finally:
        feats.release()
    by_point = {point: auc for part in found for point, auc in part.items()}
    aucs = [by_point[p["max_depth"], p["step_size"], p["max_iter"]] for p in points]
    best = max(range(len(points)), key=lambda i: (aucs[i] if aucs[i] is not None else -1.0, -i))
    cand = spark.createDataFrame(
        [(p["grid_index"], p["max_depth"], p["max_iter"], float(p["step_size"]), aucs[i], i == best)
         for i, p in enumerate(points)],
        "grid_index int, max_depth int, max_iter int, step_size double, auc double, chosen boolean",
    )
    win = points[best]
    require_both_classes(train)
    refit_feats = featurize(train, min_docs, size)
    try:
        model = fit_candidate("gbt", refit_feats, maxDepth=win["max_depth"],
                              maxIter=win["max_iter"], stepSize=win["step_size"])
    finally:
        refit_feats.release()
    report = evaluate({"gbt": model}, test).select(
        F.lit(win["max_depth"]).alias("max_depth"), F.lit(win["max_iter"]).alias("max_iter"),
        F.lit(float(win["step_size"])).alias("step_size"),
        "auc", "accuracy", "precision", "recall", "f1", "tn", "fp", "fn", "tp",
    )
    return Tuning(cand, report, model)


def in_parallel(tasks, parallelism: int) -> list:
    """Run independent fits as concurrent Spark jobs; results keep task order.

    Each task submits its own distributed jobs; running a few at once keeps
    the cluster busy while small fits wait on job scheduling.
    """
    if parallelism <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(lambda t: t(), tasks))


def save_model(model: PipelineModel, path: str) -> str:
    """Save a fitted pipeline to ``path``, replacing an earlier save."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Load a saved pipeline (once, at job start)."""
    return PipelineModel.load(path)
