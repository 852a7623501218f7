"""Model jobs: fit and compare TF-IDF classifiers on the labelled comments,
tune boosted trees, save and load models, and score comments and events.

The labelled comments are read the way they are delivered, as headed
multi-line CSV: each job writes the table as CSV under the session's
checkpoint folder and scans it back.  The cleaned, labelled and split
examples are checkpointed once per job, because every candidate fit and
evaluation reads them again.

Fitted models are saved under the checkpoint folder.  Within one Spark
application a job that needs an already trained model (scoring with the
comparison winner or the tuned model) loads the saved one instead of
training again, as long as the labelled comments are the same.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictkit.config import DECISION_THRESHOLD, TUNED_MODEL_VERSION
from verdictkit.functions import instant
from verdictkit.operators import cross_validation as cv
from verdictkit.operators import events as ev
from verdictkit.operators import explain as ex
from verdictkit.operators import flag_models as fm
from verdictkit.operators import labelling as lg
from verdictkit.operators import labels as lb
from verdictkit.operators import learning_curve as lc
from verdictkit.operators import models as md
from verdictkit.operators import rollout as ro
from verdictkit.operators import verdicts as vd
from verdictkit.plans.common import DEFAULT_AS_OF, VERDICT_FIELDS_CTE, load
from verdictkit.session import cut_lineage, saved_table, work_dir
from verdictkit.sources import csv as csvio

_SAVED: dict[tuple, str] = {}

EVALUATION_COLUMNS = (
    "model", "auc", "accuracy", "precision", "recall", "f1", "tn", "fp", "fn", "tp",
)


def _key(spark: SparkSession, data_dir: str, what: str) -> tuple:
    """What a saved model depends on: the application and the rows of the labelled comments."""
    comments = load(spark, data_dir, "labelled_comments")
    content = comments.agg(F.count("*"), F.sum(F.shiftright(F.xxhash64(*comments.columns), 24))).first()
    return (spark.sparkContext.applicationId, what, *content)


def labelled_examples(
    spark: SparkSession, data_dir: str, fraction: float = 1.0, with_validation: bool = False,
) -> DataFrame:
    """Cleaned examples read back from CSV, sampled, split, and checkpointed."""
    folder = work_dir(spark, "labelled_csv")
    csvio.write_labelled_csv(load(spark, data_dir, "labelled_comments"), folder)
    comments = csvio.read_labelled_csv(spark, folder, spark.sparkContext.defaultParallelism)
    split = lb.train_test_split(lb.sample_fraction(lb.binary_labels(comments), fraction))
    if with_validation:
        split = lb.validation_split(split)
    return cut_lineage(split)


def compare_classifiers(
    spark: SparkSession, data_dir: str, output: str | None = None, fraction: float = 1.0,
) -> DataFrame:
    """Logistic regression, random forest and boosted trees ranked by test AUC.

    Works on a ``fraction`` of the comments, prints their class balance and
    saves the rank-1 model to ``output`` (overwriting).
    """
    result = comparison(spark, data_dir, output, fraction)
    result.class_balance.show()
    return result.leaderboard


def comparison(
    spark: SparkSession, data_dir: str, output: str | None = None, fraction: float = 1.0,
) -> md.Comparison:
    examples = labelled_examples(spark, data_dir, fraction)
    result = md.compare_classifiers(examples)
    path = output or work_dir(spark, "best_model")
    md.save_model(result.best_model, path)
    _SAVED[_key(spark, data_dir, "best")] = path
    return result


def _fit_one(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    examples = labelled_examples(spark, data_dir)
    model = _fitted(examples.where(F.col("split") == "train"), name)
    _SAVED[_key(spark, data_dir, name)] = md.save_model(model, work_dir(spark, f"{name}_model"))
    return md.evaluate({name: model}, examples.where(F.col("split") == "test")).select(
        *EVALUATION_COLUMNS,
    )


def _fitted(train: DataFrame, name: str) -> PipelineModel:
    md.require_both_classes(train)
    feats = md.featurize(train)
    try:
        return md.fit_candidate(name, feats)
    finally:
        feats.release()


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF logistic regression (50 iterations) evaluated on the test comments."""
    return _fit_one(spark, data_dir, "logistic")


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF random forest (80 trees, depth 12) evaluated on the test comments."""
    return _fit_one(spark, data_dir, "random_forest")


def fit_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF boosted trees (40 rounds, depth 5) evaluated on the test comments."""
    return _fit_one(spark, data_dir, "gbt")


def _best_model_path(spark: SparkSession, data_dir: str) -> str:
    path = _SAVED.get(_key(spark, data_dir, "best"))
    if path is None:
        comparison(spark, data_dir)
        path = _SAVED[_key(spark, data_dir, "best")]
    return path


def score_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test comments scored by the saved comparison winner."""
    model = md.load_model(_best_model_path(spark, data_dir))
    test = labelled_examples(spark, data_dir).where(F.col("split") == "test")
    scored = md.score(model, test.select("id", "comment_text", "label"))
    return scored.select("id", "label", "prob_toxic", "prediction", "decision")


def model_save_load(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Boosted-tree model saved twice to one folder and loaded back, scored both ways."""
    examples = labelled_examples(spark, data_dir)
    model = _fitted(examples.where(F.col("split") == "train"), "gbt")
    path = output or work_dir(spark, "saved_gbt")
    md.save_model(model, path)
    md.save_model(model, path)
    loaded = md.load_model(path)
    test = examples.where(F.col("split") == "test").select("id", "comment_text", "label")
    # Both models score the same checkpointed rows in one row-wise pass.
    before = md.score(model, test).select(
        "id", "comment_text", "label", F.col("prob_toxic").alias("prob_before"),
    )
    paired = md.score(loaded, before)
    return paired.select("id", "prob_before", F.col("prob_toxic").alias("prob_after"))


def tuning(spark: SparkSession, data_dir: str, output: str | None = None) -> md.Tuning:
    examples = labelled_examples(spark, data_dir, fraction=0.2, with_validation=True)
    result = md.tune_boosted_trees(examples)
    path = output or work_dir(spark, "tuned_gbt")
    md.save_model(result.model, path)
    _SAVED[_key(spark, data_dir, "tuned")] = path
    _SAVED[_key(spark, data_dir, "tuning_candidates")] = _persist_small(
        spark, result.candidates, "tuning_candidates",
    )
    return result


def _persist_small(spark: SparkSession, df: DataFrame, name: str) -> str:
    path = work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return path


def tune_boosted_trees(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Eight boosted-tree settings searched on a 20% sample; the refitted winner's test row."""
    return tuning(spark, data_dir, output).report


def tuning_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation AUC of every grid point and which one was chosen."""
    path = _SAVED.get(_key(spark, data_dir, "tuning_candidates"))
    if path is None:
        tuning(spark, data_dir)
        path = _SAVED[_key(spark, data_dir, "tuning_candidates")]
    return spark.read.parquet(path)


def tuned_model_path(spark: SparkSession, data_dir: str) -> str:
    """Folder of the tuned boosted-tree model, training it once if needed."""
    path = _SAVED.get(_key(spark, data_dir, "tuned"))
    if path is None:
        tuning(spark, data_dir)
        path = _SAVED[_key(spark, data_dir, "tuned")]
    return path


def model_verdicts_batch(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every valid raw event scored by the tuned model, with decision and latency."""
    model = md.load_model(tuned_model_path(spark, data_dir))
    valid = ev.valid_events(ev.parse_events(load(spark, data_dir, "raw_log")))
    scored = md.score(model, valid.withColumnRenamed("text", "comment_text"))
    verdicts = vd.model_verdicts(
        scored.withColumn("prediction", F.col("prediction").cast("int")),
        processed_at=instant(as_of), model_version=TUNED_MODEL_VERSION,
    )
    return verdicts.select(
        "partition", "offset", "event_id", "content_id", "prob_toxic", "prediction", "decision",
        "model_version", "latency_ms",
    )


def explain_model_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words behind every decision of the logistic model that a valid raw event is toxic."""
    key = _key(spark, data_dir, "logistic")
    if key not in _SAVED:
        fit_logistic(spark, data_dir)
    events = ev.valid_events(ev.parse_events(load(spark, data_dir, "raw_log")))
    return ex.explain_decisions(md.load_model(_SAVED[key]), events)


def cross_validated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled comment scored by a model that never saw its text, most doubtful labels findable by ``doubt``."""
    return cv.cross_validated_scores(lb.binary_labels(load(spark, data_dir, "labelled_comments")))


def fit_flag_models(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """A classifier for each toxicity flag, and how well it does on the test comments.

    Saves the model to ``output``/model and the test comments with their six
    probabilities to ``output``/scores, both overwriting.
    """
    output = output or work_dir(spark, "flag_models")
    clean = lb.clean_labels(load(spark, data_dir, "labelled_comments"), keep=["id"])
    split = cut_lineage(lb.train_test_split(clean))
    train, test = (split.where(F.col("split") == part).drop("split") for part in ("train", "test"))
    model = md.load_model(md.save_model(fm.fit_flag_models(train), f"{output}/model"))
    fm.flag_probabilities(model, test).write.mode("overwrite").parquet(f"{output}/scores")
    return fm.evaluate_flags(spark.read.parquet(f"{output}/scores"), train)


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of logistic regression trained on 5% to 100% of the training comments."""
    return lc.learning_curve(labelled_examples(spark, data_dir))


def preview_model_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which decisions of the served model the comparison winner would change."""
    fields = vd.verdict_fields(load(spark, data_dir, "verdict_log"))
    return ro.preview_rollout(fields, md.load_model(_best_model_path(spark, data_dir)))


def choose_comments_to_label(spark: SparkSession, data_dir: str, n: int = 1000, output: str | None = None) -> DataFrame:
    """The ``n`` judged texts on which the served model is least sure.

    Writes them to ``output`` (overwriting) as a CSV of labelled comments with
    empty flags, which the training jobs can read once people have filled it in.
    """
    fields = vd.verdict_fields(load(spark, data_dir, "verdict_log"))
    chosen = saved_table(lg.doubtful_texts(fields, load(spark, data_dir, "labelled_comments"), n), "doubtful-texts")
    csvio.write_labelled_csv(lg.labelling_sheet(chosen), output or work_dir(spark, "to_label"))
    return chosen


CHOOSE_COMMENTS_TO_LABEL_SQL = f"""
WITH {VERDICT_FIELDS_CTE},
newest AS (
  SELECT text AS comment_text, event_id, prob_toxic, abs(prob_toxic - {DECISION_THRESHOLD}::DOUBLE) AS doubt
  FROM vfields
  WHERE model_version = '{TUNED_MODEL_VERSION}' AND prob_toxic IS NOT NULL AND regexp_matches(lower(text), '[a-z0-9_]')
  QUALIFY row_number() OVER (PARTITION BY text ORDER BY kafka_timestamp DESC, partition DESC, "offset" DESC) = 1
)
SELECT row_number() OVER (ORDER BY doubt, comment_text) AS rank, comment_text, event_id, prob_toxic, doubt
FROM newest ANTI JOIN labelled_comments USING (comment_text)
ORDER BY rank LIMIT 1000
"""
