"""Explained decisions, cross-validated scores, flag models and the significance of AUCs."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, duck_connection
from verdictkit.operators import cross_validation as cv
from verdictkit.operators import features as ft
from verdictkit.operators import flag_models as fm
from verdictkit.operators import models as md
from verdictkit.operators import significance as sg
from verdictkit.plans import holdout as ho
from verdictkit.plans import training as tr


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_auc_significance_matches_sql(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    assert_same_rows(ho.auc_significance(spark, data_dir), duck_connection(data_dir), ho.AUC_SIGNIFICANCE_SQL)


def test_auc_significance_by_hand(spark):
    # Made-up scores; model c shares a single example with the others.
    scores = {"a": (0.9, 0.6, 0.5, 0.1), "b": (0.8, 0.8, 0.8, 0.2), "c": (0.3,)}
    rows = [(m, i, float(i < 2), s) for m, found in scores.items() for i, s in enumerate(found)]
    df = spark.createDataFrame(rows, "model string, example_id long, label double, prob_toxic double")
    got = {(r["model_a"], r["model_b"]): r for r in sg.auc_significance(df).collect()}
    assert tuple(got["a", "b"])[2:] == (2, 2, 1.0, 0.75, 0.25, 0.25, 1.0, False)
    assert tuple(got["a", "c"])[2:] == (1, 0, None, None, None, None, None, None)
    stretched = df.withColumn("prob_toxic", F.exp("prob_toxic"))
    assert sg.auc_significance(stretched).where("model_b = 'b'").first() == got["a", "b"]


def test_contributions_add_up(spark, sf001):
    rows = tr.explain_model_decisions(spark, sf001).collect()
    by_event = {}
    for r in rows:
        by_event.setdefault((r["partition"], r["offset"]), []).append(r)
    assert by_event
    weights = {}
    for event in by_event.values():
        total = event[0]["intercept"] + sum(r["contribution"] for r in event)
        assert math.isclose(total, event[0]["log_odds"], abs_tol=1e-9)
        assert 1 / (1 + math.exp(-total)) >= 0.30 - 1e-12
        ordered = sorted(event, key=lambda r: (-r["contribution"], r["term"]))
        assert [r["rank"] for r in ordered] == list(range(1, len(event) + 1))
        for r in event:
            each = r["contribution"] / r["count"]
            assert math.isclose(weights.setdefault(r["term"], each), each, rel_tol=1e-9)


@pytest.fixture(scope="module")
def examples(spark):
    # Made-up comments in which "awful" marks the positive ones.
    rows = [(str(i), f"{'awful' if i % 3 == 0 else 'lovely'} word{i % 7} number{i}", float(i % 3 == 0)) for i in range(120)]
    return spark.createDataFrame(rows + rows[:5], "id string, comment_text string, label double")


def test_scores_ignore_labels_of_the_own_fold(spark, examples):
    found = cv.cross_validated_scores(examples).cache()
    assert found.count() == examples.count()
    assert found.groupBy("comment_text").agg(F.count_distinct("fold", "prob_toxic").alias("n")).where("n > 1").count() == 0
    assert found.where("doubt > 0.5").count() == 0
    flipped = examples.withColumn("label", F.when(cv.text_fold("comment_text", 5) == 2, 1 - F.col("label")).otherwise(F.col("label")))
    again = cv.cross_validated_scores(flipped)
    scores = lambda df: {r["id"]: r["prob_toxic"] for r in df.where("fold = 2").collect()}
    before, after = scores(found), scores(again)
    assert before and before.keys() == after.keys() and all(math.isclose(before[i], after[i], abs_tol=1e-9) for i in before)


def test_folds_share_the_terms_of_their_texts(examples, monkeypatch):
    made, make = [], ft.regex_tokenizer
    monkeypatch.setattr(ft, "regex_tokenizer", lambda *columns: made.append(columns) or make(*columns))
    found = {r["id"]: r["prob_toxic"] for r in cv.cross_validated_scores(examples).where("fold = 3").collect()}
    assert len(made) == 1
    placed = examples.withColumn("fold", cv.text_fold("comment_text", 5))
    features = md.featurize(placed.where("fold <> 3"))
    alone = md.score(md.fit_candidate("logistic", features), placed.where("fold = 3")).collect()
    features.release()
    assert found.keys() == {r["id"] for r in alone} and all(math.isclose(found[r["id"]], r["prob_toxic"], abs_tol=1e-6) for r in alone)


def test_one_label_gives_no_scores(spark, examples):
    found = cv.cross_validated_scores(examples.where("label = 0"))
    assert found.where("prob_toxic is not null or doubt is not null").count() == 0 and found.count() > 0


def test_flag_models_by_hand(spark, examples):
    flags = ["toxic", "threat", "insult"]
    # The second flag never occurs in training, the third holds a value that is not 1.
    rows = examples.select("id", "comment_text", F.col("label").cast("int").alias("toxic"), F.lit(0).alias("threat"), (F.col("id").cast("int") % 2 * 2).alias("insult"))
    model = fm.fit_flag_models(rows, flags)
    scored = fm.flag_probabilities(model, rows.withColumn("threat", F.lit(1)), flags)
    found = {r["flag"]: tuple(r)[1:] for r in fm.evaluate_flags(scored, rows, flags).collect()}
    positives = rows.where("toxic = 1").count()
    assert found == {
        "toxic": (positives, positives, 1.0, 1.0, 1.0, 1.0), "threat": (0, rows.count(), None, None, None, None), "insult": (0, 0, None, None, None, None),
    }


def test_flag_models_are_saved_with_scores(spark, sf001, scratch_dir):
    for _ in range(2):
        found = tr.fit_flag_models(spark, sf001, scratch_dir).collect()
    assert sorted(r["flag"] for r in found) == sorted(["toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate"])
    scores = spark.read.parquet(f"{scratch_dir}/scores")
    assert scores.where("toxic = 1").count() == next(r["test_positives"] for r in found if r["flag"] == "toxic")
    assert scores.where("not prob_toxic between 0 and 1").count() == 0
