"""Choosing comments to label, new rule words, learning curves and previews of a rollout."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, duck_connection
from verdictkit.config import FLAG_COLUMNS, RULE_KEYWORDS
from verdictkit.operators import labelling as lg
from verdictkit.operators import labels as lb
from verdictkit.operators import learning_curve as lc
from verdictkit.operators import rule_words as rw
from verdictkit.plans import labelled as lp
from verdictkit.plans import training as tr
from verdictkit.plans.common import VERDICT_FIELDS_CTE
from verdictkit.sources import csv as csvio

VERDICT = (
    "offset long, text string, prob_toxic double, decision int, partition int, event_id string, content_id string, "
    "kafka_timestamp timestamp, model_version string"
)


def _verdicts(spark, *rows, model_version="gbt_tuned_v1"):
    """Made-up verdicts: offset, text, probability, decision."""
    time = datetime(2026, 5, 4, tzinfo=timezone.utc)
    return spark.createDataFrame([(*r, 0, f"e{r[0]}", "c", time, model_version) for r in rows], VERDICT)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_choice_matches_sql(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    assert_same_rows(tr.choose_comments_to_label(spark, data_dir), duck_connection(data_dir), tr.CHOOSE_COMMENTS_TO_LABEL_SQL)


def test_choice_by_hand(spark):
    fields = _verdicts(
        spark, (1, "twice", 0.30, 1), (2, "twice", 0.9, 1), (3, "b", 0.5, 1), (4, "Known", 0.3, 1), (5, "known", 0.2, 0),
        (6, "?!", 0.3, 1), (7, None, 0.3, 1), (8, "no score", None, 1), (9, "a", 0.5, 1),
    ).unionByName(_verdicts(spark, (10, "by rule", 0.3, None), model_version="rules_v0"))
    labelled = spark.createDataFrame([("Known",), ("Known",), (None,)], "comment_text string")
    found = [tuple(r)[:3] for r in lg.doubtful_texts(fields, labelled).collect()]
    assert found == [(1, "known", "e5"), (2, "a", "e9"), (3, "b", "e3"), (4, "twice", "e2")]
    assert [tuple(r)[:3] for r in lg.doubtful_texts(fields, labelled, 2).collect()] == found[:2]


def test_filled_in_sheet_is_readable(spark, sf001, scratch_dir):
    chosen = tr.choose_comments_to_label(spark, sf001, 50, f"{scratch_dir}/sheet")
    sheet = csvio.read_labelled_csv(spark, f"{scratch_dir}/sheet")
    assert sheet.columns == ["id", "comment_text", *FLAG_COLUMNS]
    assert sheet.where(F.coalesce(*FLAG_COLUMNS).isNotNull()).count() == 0
    filled = lb.binary_labels(sheet.fillna("1", list(FLAG_COLUMNS)))
    assert {r[0] for r in filled.select("comment_text").collect()} == {r["comment_text"] for r in chosen.collect()}
    assert filled.where("label = 1 and length(id) = 16").select("id").distinct().count() == 50


def _brute_force_rule(rows, min_hits, min_precision):
    """Every word against every comment, step by step."""
    texts = [(text.lower(), label == 1) for text, label in rows]
    words = {w for text, _ in texts for w in "".join(c if c.isascii() and (c.isalnum() or c == "_") else " " for c in text).split()}
    toxic = sum(label for _, label in texts)
    left = [(t, label) for t, label in texts if not any(k in t for k in RULE_KEYWORDS)]
    caught, steps = toxic - sum(label for _, label in left), []
    while True:
        found = []
        for w in words:
            hits = [label for t, label in left if w in t]
            if sum(hits) >= min_hits and sum(hits) / len(hits) >= min_precision:
                found.append((-sum(hits), len(hits) - sum(hits), w))
        if not found:
            return steps
        hits, clean, word = min(found)
        caught -= hits
        left = [(t, label) for t, label in left if word not in t]
        steps.append((len(steps) + 1, word, -hits, clean, -hits / (clean - hits), caught / toxic))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rule_words_match_brute_force(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    rows = [(r["comment_text"], r["label"]) for r in lp.examples(spark, data_dir).collect()]
    if scale == "odd":
        rows = rows[:400]
    examples = spark.createDataFrame(rows, "comment_text string, label double")
    found = [tuple(r) for r in rw.extend_rule(examples, min_hits=3).orderBy("step").collect()]
    assert found and found == _brute_force_rule(rows, 3, 0.8)


def test_rule_words_inside_long_words(spark):
    # Made-up comments: the word that counts is longer than a piece and lies inside longer ones.
    word = "abcdefghijklmnopqrstuvwxyz"
    rows = [(f"{i}x{word.upper()}{i}", 1.0) for i in range(5)] + [(word, 1.0), (word[:-1] + "_", 0.0), (word[:-1] + "_", 0.0), ("an idiot", 1.0), ("", 0.0)]
    examples = spark.createDataFrame(rows, "comment_text string, label double")
    assert [tuple(r) for r in rw.extend_rule(examples).collect()] == [(1, word, 6, 0, 1.0, 1.0)]
    assert rw.extend_rule(examples.where("label = 0")).count() == 0
    assert rw.extend_rule(examples.limit(0)).count() == 0


def test_learning_curve_agrees_with_the_full_fit(spark, sf001):
    found = tr.learning_curve(spark, sf001).orderBy("fraction").collect()
    assert [r["fraction"] for r in found] == [0.05, 0.1, 0.2, 0.5, 1.0]
    assert all(a["train_rows"] <= b["train_rows"] and a["train_toxic"] <= b["train_toxic"] for a, b in zip(found, found[1:]))
    full = tr.fit_logistic(spark, sf001).first()
    assert all(found[-1][m] == pytest.approx(full[m], abs=1e-6) for m in ("auc", "precision", "recall", "f1"))


def test_learning_curve_without_labels_or_terms(spark):
    # Made-up comments of one label; the smallest share is empty.
    rows = [(str(i), "lovely day", 0.0, "train" if i % 4 else "test") for i in range(80)]
    examples = spark.createDataFrame(rows, "id string, comment_text string, label double, split string")
    found = [tuple(r) for r in lc.learning_curve(examples, (0.0, 1.0)).orderBy("fraction").collect()]
    assert found == [(0.0, 0, 0, 0, None, None, None, None), (1.0, 60, 0, 2, None, None, None, None)]


def test_rollout_covers_every_served_decision(spark, sf001):
    found = tr.preview_model_rollout(spark, sf001)
    assert found.where("not new_prob between 0 and 1 or new_decision != int(new_prob >= 0.3)").count() == 0
    served = f"WITH {VERDICT_FIELDS_CTE} SELECT count(*) FROM vfields WHERE model_version = 'gbt_tuned_v1' AND text IS NOT NULL AND decision IS NOT NULL"
    assert found.count() == duck_connection(sf001).sql(served).fetchall()[0][0]


def test_missed_comments_are_kept_without_their_digests(spark, monkeypatch):
    kept, save = {}, rw.saved_table

    def noted(df, name):
        kept[name] = df.columns
        return save(df, name)

    monkeypatch.setattr(rw, "saved_table", noted)
    rows = [(f"awful number{i}", 1.0) for i in range(6)] + [("a fine day", 0.0)]
    found = rw.extend_rule(spark.createDataFrame(rows, "comment_text string, label double"), keywords=["zzz"]).collect()
    assert (found[0]["new_toxic"], found[0]["new_clean"]) == (6, 0)
    assert kept["missed-texts"] == ["toxic", "clean", "words"]
