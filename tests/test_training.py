"""Model jobs: invariants of fitting, comparison, tuning, save/load and scoring."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from verdictkit.operators import models as md
from verdictkit.plans import raw_log as rl
from verdictkit.plans import training as tr


def _counts_law(row, n_test):
    tn, fp, fn, tp = row["tn"], row["fp"], row["fn"], row["tp"]
    assert tn + fp + fn + tp == n_test
    prec = tp / (tp + fp) if tp + fp else 0.0
    rec = tp / (tp + fn) if tp + fn else 0.0
    assert math.isclose(row["precision"], prec) and math.isclose(row["recall"], rec)
    assert math.isclose(row["accuracy"], (tp + tn) / n_test)


@pytest.fixture(scope="module")
def test_rows(spark, sf001):
    return tr.labelled_examples(spark, sf001).where(F.col("split") == "test").count()


def test_compare_ranks_and_counts(spark, sf001, test_rows):
    board = tr.compare_classifiers(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in board] == [1, 2, 3]
    assert {r["model"] for r in board} == {"logistic", "random_forest", "gbt"}
    aucs = [r["auc"] for r in board]
    assert aucs == sorted(aucs, reverse=True)
    for r in board:
        _counts_law(r, test_rows)
        assert 0.0 <= r["auc"] <= 1.0


def test_score_comments_laws(spark, sf001, test_rows):
    scored = tr.score_comments(spark, sf001)
    rows = scored.collect()
    assert len(rows) == test_rows
    for r in rows:
        assert 0.0 <= r["prob_toxic"] <= 1.0
        assert r["decision"] >= r["prediction"]
        assert r["prediction"] == (1.0 if r["prob_toxic"] > 0.5 else 0.0)
    again = sorted((r["id"], r["prob_toxic"]) for r in tr.score_comments(spark, sf001).collect())
    assert again == sorted((r["id"], r["prob_toxic"]) for r in rows)


def test_comparison_of_a_sample(spark, sf0001, test_rows):
    whole, sample = (tr.labelled_examples(spark, sf0001, fraction).select("id", "split") for fraction in (1.0, 0.5))
    assert 0.35 < sample.count() / whole.count() < 0.65 and sample.subtract(whole).count() == 0
    board = tr.compare_classifiers(spark, sf0001, fraction=0.5).collect()
    n_test = sample.where("split = 'test'").count()
    assert len(board) == 3 and all(r["tn"] + r["fp"] + r["fn"] + r["tp"] == n_test for r in board)


def test_changed_comments_need_a_new_model(spark, sf0001, scratch_dir):
    comments = spark.read.parquet(f"{sf0001}/labelled_comments.parquet")
    keys = [tr._key(spark, sf0001, "best")]
    for rows in (comments, comments.limit(50)):
        rows.write.mode("overwrite").parquet(f"{scratch_dir}/labelled_comments.parquet")
        keys.append(tr._key(spark, scratch_dir, "best"))
    assert keys[0] == keys[1] != keys[2]


def test_save_load_identical(spark, sf001, test_rows):
    rows = tr.model_save_load(spark, sf001).collect()
    assert len(rows) == test_rows
    for r in rows:
        assert math.isclose(r["prob_before"], r["prob_after"], rel_tol=1e-12)


def test_boosted_probability_from_margin(spark, sf001):
    examples = tr.labelled_examples(spark, sf001)
    train = examples.where(F.col("split") == "train")
    feats = md.featurize(train)
    try:
        model = md.fit_candidate("gbt", feats, maxIter=5)
    finally:
        feats.release()
    out = model.transform(examples.where(F.col("split") == "test").select("comment_text", "label"))
    from pyspark.ml.functions import vector_to_array

    check = out.select(
        vector_to_array("rawPrediction")[1].alias("m"), vector_to_array("probability")[1].alias("p"),
    ).collect()
    for r in check:
        assert math.isclose(r["p"], 1.0 / (1.0 + math.exp(-2.0 * r["m"])), rel_tol=1e-9)


def test_tree_learners_get_more_partitions_for_more_values(spark, monkeypatch):
    rows = [(f"w{i % 7} common words", float(i % 2)) for i in range(200)]
    feats = md.featurize(spark.createDataFrame(rows, "comment_text string, label double").coalesce(2), min_docs=1)
    seen = {}

    class Learner:
        def __init__(self, name):
            self.name = name

        def fit(self, vectors):
            seen[self.name] = vectors.rdd.getNumPartitions()

    monkeypatch.setattr(md, "classifier", Learner)
    monkeypatch.setattr(md, "TREE_VALUES", 100, raising=False)
    for name in md.CANDIDATES:
        md.fit_candidate(name, feats)
    feats.release()
    assert seen == {"logistic": 2, "random_forest": 18, "gbt": 18}


def test_tuning_grid_and_winner(spark, sf001):
    report = tr.tune_boosted_trees(spark, sf001).collect()
    cands = tr.tuning_candidates(spark, sf001).orderBy("grid_index").collect()
    assert len(cands) == 8
    assert [(c["max_depth"], c["max_iter"], c["step_size"]) for c in cands] == [
        (d, r, s) for d in (3, 5) for r in (20, 40) for s in (0.05, 0.1)
    ]
    chosen = [c for c in cands if c["chosen"]]
    assert len(chosen) == 1
    best = max(c["auc"] for c in cands)
    assert chosen[0]["auc"] == best
    assert chosen[0]["grid_index"] == min(c["grid_index"] for c in cands if c["auc"] == best)
    (row,) = report
    assert (row["max_depth"], row["max_iter"], row["step_size"]) == (
        chosen[0]["max_depth"], chosen[0]["max_iter"], chosen[0]["step_size"])


def test_grid_points_that_differ_in_rounds_share_a_training(spark, sf001, monkeypatch):
    examples = tr.labelled_examples(spark, sf001, with_validation=True)
    rounds, fit = [], md.fit_candidate
    monkeypatch.setattr(md, "fit_candidate", lambda *args, **params: rounds.append(params["maxIter"]) or fit(*args, **params))
    found = md.tune_boosted_trees(examples, md.param_grid([2], [3, 6], [0.1])).candidates.collect()
    assert len(rounds) == 2 and rounds[0] == 6  # the second one is the winner on all training rows
    train = examples.where("split = 'train'")
    features = md.featurize(train.where("part = 'inner_train'"))
    for point in found:
        alone = fit("gbt", features, maxDepth=2, maxIter=point["max_iter"], stepSize=0.1)
        expected = md.evaluate({"gbt": alone}, train.where("part = 'validation'")).first()["auc"]
        assert math.isclose(point["auc"], expected, rel_tol=1e-9)
    features.release()


def test_model_verdicts_batch_laws(spark, sf001):
    out = tr.model_verdicts_batch(spark, sf001)
    assert out.count() == rl.event_valid(spark, sf001).count()
    assert out.where(F.col("decision") < F.col("prediction")).count() == 0
    assert out.where((F.col("prob_toxic") < 0) | (F.col("prob_toxic") > 1)).count() == 0
    assert out.where(F.col("model_version") != "gbt_tuned_v1").count() == 0


def test_single_class_rejected(spark):
    # Made-up examples with one class only.
    df = spark.createDataFrame([("a", 0.0), ("b", 0.0)], "comment_text string, label double")
    with pytest.raises(ValueError):
        md.require_both_classes(df)
