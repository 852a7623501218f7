"""Labelled-comment jobs against their DuckDB restatements, on sf0.01 and odd data."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from oracle import assert_same_rows, duck_connection
from verdictkit.functions.stopwords import ENGLISH_STOP_WORDS
from verdictkit.operators import features as ft
from verdictkit.operators import labels as lb
from verdictkit.plans import labelled as ld

CASES = [
    (ld.csv_multiline_scan, ld.CSV_MULTILINE_SCAN_SQL),
    (ld.label_clean, ld.LABEL_CLEAN_SQL),
    (ld.label_binary, ld.LABEL_BINARY_SQL),
    (ld.label_rejects, ld.LABEL_REJECTS_SQL),
    (ld.class_balance, ld.CLASS_BALANCE_SQL),
    (ld.flag_cooccurrence, ld.FLAG_COOCCURRENCE_SQL),
    (ld.sample_fraction, ld.SAMPLE_FRACTION_SQL),
    (ld.train_test_split, ld.TRAIN_TEST_SPLIT_SQL),
    (ld.validation_split, ld.VALIDATION_SPLIT_SQL),
    (ld.rule_confusion_on_labels, ld.RULE_CONFUSION_ON_LABELS_SQL),
    (ld.keyword_label_quality, ld.KEYWORD_LABEL_QUALITY_SQL),
    (ld.tokenize, ld.TOKENIZE_SQL),
    (ld.remove_stop_words, ld.REMOVE_STOP_WORDS_SQL),
    (ld.vocabulary, ld.VOCABULARY_SQL),
    (ld.term_counts, ld.TERM_COUNTS_SQL),
    (ld.idf_weights, ld.IDF_WEIGHTS_SQL),
    (ld.tfidf, ld.TFIDF_SQL),
    (ld.corpus_term_stats, ld.CORPUS_TERM_STATS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, job, sql):
    data_dir = os.path.join(data_root, scale)
    assert_same_rows(job(spark, data_dir), duck_connection(data_dir), sql)


def test_stop_word_copy_equals_spark_list(spark):
    assert tuple(StopWordsRemover.loadDefaultStopWords("english")) == ENGLISH_STOP_WORDS


def test_hand_cases(spark):
    # Made-up comments covering flag spellings, tokens and stop words.
    rows = [
        ("a", "ok", "0", "0", "0", "0", "0", "0"),
        ("b", "We're done, café_1 Größe!", " 1", "0", "0", "0", "0", "0"),
        ("c", "...", "0", "+1", "0", "0", "0", "0"),
        ("d", "x", "0", "0", "01", "0", "0", "0"),
        ("e", "y", "2", "-1", "0", "0", "0", "0"),
        ("f", "z", "1", "1.0", "0", "0", "0", "0"),
        ("g", "w", "1", "0", "", "0", "0", "0"),
        ("h", None, "1", "0", "0", "0", "0", "0"),
        ("i", "you re not bad bad", "\t1", "0", "0", "0", "0", "0"),
    ]
    df = spark.createDataFrame(
        rows, "id string, comment_text string, toxic string, severe_toxic string, "
              "obscene string, threat string, insult string, identity_hate string",
    )
    labels = {r["id"]: r["label"] for r in lb.binary_labels(df).collect()}
    assert labels == {"a": 0.0, "b": 1.0, "c": 1.0, "d": 1.0, "e": 0.0, "i": 1.0}
    rejects = {r["id"]: (r["reason"], r["bad_value"]) for r in lb.label_rejects(df).collect()}
    assert rejects == {"f": ("bad_severe_toxic", "1.0"), "g": ("bad_obscene", ""),
                       "h": ("null_text", None)}
    toks = {r["id"]: r["filtered"] for r in ft.filtered_terms(lb.binary_labels(df)).collect()}
    assert toks["b"] == ["re", "done", "caf", "_1", "gr", "e"]
    assert toks["c"] == []
    assert toks["i"] == ["re", "bad", "bad"]


def test_vocabulary_min_docs_and_idf(spark):
    # Made-up documents: "five" in 5 documents, "four" in 4, "all" in every one.
    docs = [["five", "all"]] * 5 + [["four", "all"]] * 4
    df = spark.createDataFrame([(str(i), d) for i, d in enumerate(docs)], "id string, filtered array<string>")
    vocab = ft.vocabulary(df, min_docs=5)
    assert sorted(r["term"] for r in vocab.collect()) == ["all", "five"]
    idf = {r["term"]: r["idf"] for r in ft.idf_weights(vocab, df.count()).collect()}
    assert idf["all"] == 0.0


def test_split_salts_differ(spark, sf001):
    ex = ld.examples(spark, sf001)
    sampled = lb.train_test_split(lb.sample_fraction(ex))
    splits = {r["split"] for r in sampled.select("split").distinct().collect()}
    assert splits == {"train", "test"}
    assert sampled.count() < ex.count()
    assert ld.split_examples(spark, sf001).where(F.col("split") == "train").count() > 0


def test_keyword_label_quality_hand_cases(spark):
    # Made-up comments: two keywords in one text, a keyword inside a longer
    # word, a clean text, a null text, and a keyword no comment uses.
    from verdictkit.operators import monitoring as mon

    rows = [
        ("a", "You IDIOT, click here", 1.0),
        ("b", "idiotic but fine", 0.0),
        ("c", "stupid", 1.0),
        ("d", "nothing to see", 1.0),
        ("e", None, 0.0),
    ]
    df = spark.createDataFrame(rows, "id string, comment_text string, label double")
    out = {r["keyword"]: r.asDict() for r in mon.keyword_label_quality(
        df, keywords=("idiot", "click here", "stupid", "free money")).collect()}
    assert out["idiot"] == {"keyword": "idiot", "comments": 2, "toxic": 1, "precision": 0.5,
                            "recall": 1 / 3, "sole_comments": 1, "sole_toxic": 0}
    assert out["click here"]["sole_comments"] == 0 and out["click here"]["toxic"] == 1
    assert out["stupid"] == {"keyword": "stupid", "comments": 1, "toxic": 1, "precision": 1.0,
                             "recall": 1 / 3, "sole_comments": 1, "sole_toxic": 1}
    assert out["free money"] == {"keyword": "free money", "comments": 0, "toxic": 0,
                                 "precision": 0.0, "recall": 0.0, "sole_comments": 0,
                                 "sole_toxic": 0}


def test_term_counts_split_each_text_once(spark):
    examples = spark.range(3).select("id", F.concat("id", F.lit(" good film")).alias("comment_text"))
    counts = ft.term_counts(ft.filtered_terms(examples), spark.createDataFrame([("film",)], "term string"))
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_term_counts_of_rows_without_terms_ids_or_with_repeated_ids(spark):
    docs = spark.createDataFrame(
        [("a", ["x", "y", "x"]), ("a", ["x", None]), ("b", []), ("c", None), ("d", ["z"]), (None, ["y"])],
        "id string, filtered array<string>",
    )
    vocab = spark.createDataFrame([("x",), ("y",), (None,)], "term string")
    assert {tuple(r) for r in ft.term_counts(docs, vocab).collect()} == {("a", "x", 3), ("a", "y", 1), (None, "y", 1)}


def test_only_ascii_letters_digits_and_underscores_make_tokens(spark):
    # Made-up text: every character of the basic plane but surrogates, and one beyond it.
    chars = [chr(i) for i in (*range(1, 0xD800), *range(0xE000, 0x10000), 0x1D400)]
    df = spark.createDataFrame([(f"x{c}y",) for c in chars], "comment_text string")
    joined = ft.tokenize(df).where(F.size("tokens") == 1).collect()
    word = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz"
    assert sorted(r["comment_text"][1] for r in joined) == [*word, "\u212a"]  # the Kelvin sign's lower case is k
