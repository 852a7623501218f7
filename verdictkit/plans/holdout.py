"""Jobs over held-out candidate scores (``holdout_scores``): confusion counts,
metrics, exact and binned ROC AUC, the leaderboard and threshold analysis.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; SQL constants
restate the result in DuckDB over the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictkit.config import DECISION_THRESHOLD
from verdictkit.operators import metrics as mt
from verdictkit.operators import significance as sg
from verdictkit.plans.common import load


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "holdout_scores")


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """tn, fp, fn, tp of each candidate's 0.5 prediction."""
    return mt.confusion_counts(_scores(spark, data_dir))


_COUNTS = """
  count(*) FILTER (WHERE CAST(prediction AS INTEGER) = 0 AND CAST(label AS INTEGER) = 0) AS tn,
  count(*) FILTER (WHERE CAST(prediction AS INTEGER) = 1 AND CAST(label AS INTEGER) = 0) AS fp,
  count(*) FILTER (WHERE CAST(prediction AS INTEGER) = 0 AND CAST(label AS INTEGER) = 1) AS fn,
  count(*) FILTER (WHERE CAST(prediction AS INTEGER) = 1 AND CAST(label AS INTEGER) = 1) AS tp"""

_RATES = """
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall"""

_F1_ACC = """
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END
    AS f1,
  CASE WHEN tn + fp + fn + tp > 0 THEN (tp + tn) / (tn + fp + fn + tp) ELSE 0.0 END AS accuracy"""

CONFUSION_COUNTS_SQL = f"""
SELECT model, {_COUNTS} FROM holdout_scores GROUP BY model
"""

_METRICS_CTE = f"""
c AS (SELECT model, {_COUNTS} FROM holdout_scores GROUP BY model),
r AS (SELECT *, {_RATES} FROM c),
m AS (SELECT *, {_F1_ACC} FROM r),
g AS (
  SELECT model, prob_toxic AS s, sum(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS pos,
         sum(CASE WHEN label = 1 THEN 0.0 ELSE 1.0 END) AS neg
  FROM holdout_scores GROUP BY model, prob_toxic
),
b AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model ORDER BY s
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM g
),
a AS (
  SELECT model, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                     THEN sum(pos * (below + neg / 2)) / (sum(pos) * sum(neg)) END AS auc
  FROM b GROUP BY model
),
e AS (
  SELECT m.model, a.auc, accuracy, precision, recall, f1, tn, fp, fn, tp
  FROM m LEFT JOIN a USING (model)
),
ranked AS (
  SELECT CAST(row_number() OVER (
           ORDER BY auc DESC NULLS LAST,
                    CASE model WHEN 'logistic' THEN 0 WHEN 'random_forest' THEN 1
                               WHEN 'gbt' THEN 2 ELSE 3 END, model) AS INTEGER) AS rank, *
  FROM e
)"""


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and accuracy of each candidate's prediction."""
    return mt.binary_metrics(mt.confusion_counts(_scores(spark, data_dir)))


BINARY_METRICS_SQL = f"""
WITH {_METRICS_CTE}
SELECT model, precision, recall, f1, accuracy FROM m
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact tie-aware ROC AUC of each candidate."""
    return mt.roc_auc(_scores(spark, data_dir))


ROC_AUC_SQL = f"""
WITH {_METRICS_CTE}
SELECT model, auc FROM a
"""


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC of each candidate over 1000 score bins."""
    return mt.roc_auc_binned(_scores(spark, data_dir))


def evaluation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One evaluation row per candidate: AUC, rates and confusion counts."""
    return mt.evaluation_rows(_scores(spark, data_dir))


EVALUATION_ROWS_SQL = f"""
WITH {_METRICS_CTE}
SELECT * FROM e
"""


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates ranked by AUC, ties in candidate order."""
    return mt.leaderboard(evaluation_rows(spark, data_dir))


MODEL_LEADERBOARD_SQL = f"""
WITH {_METRICS_CTE}
SELECT * FROM ranked
"""


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rank-1 candidate and its AUC (optimistic: chosen on the same rows)."""
    return mt.best_candidate(model_leaderboard(spark, data_dir)).select("model", "auc")


BEST_MODEL_SQL = f"""
WITH {_METRICS_CTE}
SELECT model, auc FROM ranked WHERE rank = 1
"""


def threshold_decision(
    spark: SparkSession, data_dir: str, threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """The served 0.30 decision next to the classifier's own 0.5 prediction."""
    return mt.threshold_decisions(_scores(spark, data_dir), threshold).select(
        "model", "example_id", "prob_toxic",
        F.col("prediction").cast("int").alias("prediction"), "decision",
    )


THRESHOLD_DECISION_SQL = f"""
SELECT model, example_id, prob_toxic, CAST(prediction AS INTEGER) AS prediction,
       CASE WHEN prob_toxic >= {DECISION_THRESHOLD} THEN 1 ELSE 0 END AS decision
FROM holdout_scores
"""


def decision_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and rates of the served 0.30 decision."""
    decided = mt.threshold_decisions(_scores(spark, data_dir))
    return mt.with_rates(mt.confusion_counts(decided, prediction="decision")).select(
        "model", "tn", "fp", "fn", "tp", "precision", "recall", "f1", "accuracy",
    )


DECISION_METRICS_SQL = f"""
WITH d AS (
  SELECT model, label, CASE WHEN prob_toxic >= {DECISION_THRESHOLD} THEN 1 ELSE 0 END AS prediction
  FROM holdout_scores
),
c AS (SELECT model, {_COUNTS} FROM d GROUP BY model),
r AS (SELECT *, {_RATES} FROM c)
SELECT model, tn, fp, fn, tp, precision, recall, {_F1_ACC} FROM r
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of each candidate at thresholds 0.05 to 0.95."""
    return mt.threshold_sweep(_scores(spark, data_dir))


THRESHOLD_SWEEP_SQL = """
WITH t AS (SELECT round(i * 0.05, 2) AS threshold FROM range(1, 20) r(i)),
c AS (
  SELECT h.model, t.threshold,
         count(*) FILTER (WHERE h.prob_toxic >= t.threshold AND h.label = 1) AS tp,
         count(*) FILTER (WHERE h.prob_toxic >= t.threshold AND h.label <> 1) AS fp,
         count(*) FILTER (WHERE h.prob_toxic < t.threshold AND h.label = 1) AS fn
  FROM holdout_scores h, t GROUP BY h.model, t.threshold
)
SELECT model, CAST(threshold AS DOUBLE) AS threshold, tp, fp, fn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall
FROM c
"""


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability of each candidate's probabilities in ten equal-width bins:
    mean probability against the observed toxic share, to judge whether a fixed
    decision threshold on the probability means what it says."""
    return mt.calibration_table(_scores(spark, data_dir))


MODEL_CALIBRATION_SQL = """
WITH b AS (
  SELECT model, least(CAST(floor(CAST(prob_toxic AS DOUBLE) * 10) AS INTEGER), 9) AS bin,
         CAST(prob_toxic AS DOUBLE) AS p,
         CASE WHEN CAST(label AS INTEGER) = 1 THEN 1.0 ELSE 0.0 END AS y
  FROM holdout_scores WHERE prob_toxic IS NOT NULL
)
SELECT model, bin, bin / 10.0 AS bin_low, (bin + 1) / 10.0 AS bin_high,
       count(*) AS n, avg(p) AS mean_prob, avg(y) AS toxic_share, avg(p) - avg(y) AS gap
FROM b GROUP BY model, bin
"""


def auc_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the AUCs of each pair of candidates differ by more than chance."""
    return sg.auc_significance(_scores(spark, data_dir))


AUC_SIGNIFICANCE_SQL = """
WITH models AS (SELECT DISTINCT model FROM holdout_scores),
p AS (
  SELECT a.model AS model_a, b.model AS model_b, a.label = 1 AS pos, a.prob_toxic AS sa, b.prob_toxic AS sb
  FROM holdout_scores a JOIN holdout_scores b USING (example_id, label) WHERE a.model < b.model
),
c AS (
  SELECT *, count(*) FILTER (pos) OVER g AS n_pos, count(*) FILTER (NOT pos) OVER g AS n_neg,
         count(*) FILTER (NOT pos) OVER la - count(*) FILTER (NOT pos) OVER ta / 2 AS neg_a,
         count(*) FILTER (NOT pos) OVER lb - count(*) FILTER (NOT pos) OVER tb / 2 AS neg_b,
         count(*) FILTER (pos) OVER ha - count(*) FILTER (pos) OVER ta / 2 AS pos_a,
         count(*) FILTER (pos) OVER hb - count(*) FILTER (pos) OVER tb / 2 AS pos_b
  FROM p
  WINDOW g AS (PARTITION BY model_a, model_b),
         la AS (PARTITION BY model_a, model_b ORDER BY sa), lb AS (PARTITION BY model_a, model_b ORDER BY sb),
         ha AS (PARTITION BY model_a, model_b ORDER BY sa DESC), hb AS (PARTITION BY model_a, model_b ORDER BY sb DESC),
         ta AS (PARTITION BY model_a, model_b, sa), tb AS (PARTITION BY model_a, model_b, sb)
),
m AS (
  SELECT model_a, model_b, count(*) FILTER (pos) AS positives, count(*) FILTER (NOT pos) AS negatives,
         avg(neg_a / n_neg) FILTER (pos) AS auc_a, avg(neg_b / n_neg) FILTER (pos) AS auc_b,
         var_samp((neg_a - neg_b) / n_neg) FILTER (pos) AS v, var_samp((pos_a - pos_b) / n_pos) FILTER (NOT pos) AS w
  FROM c GROUP BY ALL
),
e AS (SELECT *, auc_a - auc_b AS difference, sqrt(v / positives + w / negatives) AS std_error FROM m),
z AS (SELECT *, difference / nullif(std_error, 0) AS z FROM e)
SELECT a.model AS model_a, b.model AS model_b, coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives,
       auc_a, auc_b, difference, std_error, z, abs(z) >= 1.96 AS significant
FROM models a JOIN models b ON a.model < b.model LEFT JOIN z ON z.model_a = a.model AND z.model_b = b.model
"""
