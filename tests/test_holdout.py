"""Held-out evaluation jobs against DuckDB, plus hand-derived metric cases."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, duck_connection
from verdictkit.operators import metrics as mt
from verdictkit.plans import holdout as ho

CASES = [
    (ho.confusion_counts, ho.CONFUSION_COUNTS_SQL),
    (ho.binary_metrics, ho.BINARY_METRICS_SQL),
    (ho.roc_auc, ho.ROC_AUC_SQL),
    (ho.evaluation_rows, ho.EVALUATION_ROWS_SQL),
    (ho.model_leaderboard, ho.MODEL_LEADERBOARD_SQL),
    (ho.best_model, ho.BEST_MODEL_SQL),
    (ho.threshold_decision, ho.THRESHOLD_DECISION_SQL),
    (ho.decision_metrics, ho.DECISION_METRICS_SQL),
    (ho.threshold_sweep, ho.THRESHOLD_SWEEP_SQL),
    (ho.model_calibration, ho.MODEL_CALIBRATION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, job, sql):
    data_dir = os.path.join(data_root, scale)
    assert_same_rows(job(spark, data_dir), duck_connection(data_dir), sql)


def test_binned_auc_close_to_exact(spark, sf001):
    exact = {r["model"]: r["auc"] for r in ho.roc_auc(spark, sf001).collect()}
    binned = {r["model"]: r["auc"] for r in ho.roc_auc_binned(spark, sf001).collect()}
    assert exact.keys() == binned.keys()
    for m, a in exact.items():
        assert 0.0 <= binned[m] <= 1.0
        assert abs(binned[m] - a) <= 0.01 * a


def test_hand_metrics(spark):
    # Made-up scored rows: TN 3, FP 1, FN 2, TP 4.
    rows = [("m", 0, 0.0)] * 3 + [("m", 1, 0.0)] + [("m", 0, 1.0)] * 2 + [("m", 1, 1.0)] * 4
    rows += [("only_neg", 0, 0.0)] * 5
    df = spark.createDataFrame(rows, "model string, prediction int, label double")
    got = {r["model"]: r for r in mt.with_rates(mt.confusion_counts(df)).collect()}
    m = got["m"]
    assert (m["precision"], round(m["recall"], 6), round(m["f1"], 6), m["accuracy"]) == (
        0.8, 0.666667, 0.727273, 0.7)
    z = got["only_neg"]
    assert (z["precision"], z["recall"], z["f1"], z["accuracy"]) == (0.0, 0.0, 0.0, 1.0)


def test_hand_auc_and_ties(spark):
    # Made-up scores: positives 0.9 and 0.5, negatives 0.5 and 0.1.
    df = spark.createDataFrame(
        [("m", 0.9, 1.0), ("m", 0.5, 1.0), ("m", 0.5, 0.0), ("m", 0.1, 0.0),
         ("one", 0.3, 1.0)],
        "model string, prob_toxic double, label double",
    )
    auc = {r["model"]: r["auc"] for r in mt.roc_auc(df).collect()}
    assert auc == {"m": 0.875, "one": None}


def test_leaderboard_tie_keeps_candidate_order(spark):
    ev = spark.createDataFrame(
        [("gbt", 0.9), ("logistic", 0.9), ("random_forest", None)], "model string, auc double",
    )
    board = [(r["rank"], r["model"]) for r in mt.leaderboard(ev).orderBy("rank").collect()]
    assert board == [(1, "logistic"), (2, "gbt"), (3, "random_forest")]


def test_binned_auc_of_clustered_scores(spark):
    # Made-up scores, all within a thousandth of 0 or of 0.9.
    rows = spark.range(20_000).select(
        F.when(F.col("id") % 2 == 0, "low").otherwise("high").alias("model"),
        (F.rand(3) < 0.3).cast("double").alias("label"), F.rand(4).alias("noise"), "id",
    )
    base = F.when(F.col("model") == "low", 0.0).otherwise(0.9)
    scored = rows.select("model", "label", (base + (F.col("noise") + 0.5 * F.col("label")) / 2000).alias("prob_toxic"))
    scored = scored.unionByName(spark.createDataFrame([("one_class", 0.0, 0.5)], scored.schema))
    exact = {r["model"]: r["auc"] for r in mt.roc_auc(scored).collect()}
    binned = {r["model"]: r["auc"] for r in mt.roc_auc_binned(scored).collect()}
    assert exact["one_class"] is None and binned["one_class"] is None
    for model in ("low", "high"):
        assert 0.6 < exact[model] and abs(binned[model] - exact[model]) <= 0.01 * exact[model]
