"""Words that the classifier doesn't know and comments that it can't tell apart."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from oracle import assert_same_rows, duck_connection
from verdictkit.operators import coverage as cv
from verdictkit.plans import coverage as jobs

CASES = [
    (jobs.vocabulary_coverage, jobs.VOCABULARY_COVERAGE_SQL),
    (jobs.new_live_words, jobs.NEW_LIVE_WORDS_SQL),
    (jobs.indistinguishable_comments, jobs.INDISTINGUISHABLE_COMMENTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, job, sql):
    data_dir = os.path.join(data_root, scale)
    assert_same_rows(job(spark, data_dir), duck_connection(data_dir), sql)


@pytest.fixture
def events(spark):
    # Made-up events: known and new words, a repeated new word, stop words alone, an empty text.
    at = lambda day, hour: dt.datetime(2026, 5, day, hour)
    rows = [
        (0, 1, at(4, 0), "Good zorp, zorp!"), (0, 2, at(4, 23), "the"), (1, 1, at(5, 1), "ZORP free money"),
        (1, 2, at(5, 2), ""), (1, 3, at(5, 3), "good good"),
    ]
    return spark.createDataFrame(rows, "partition int, offset long, kafka_timestamp timestamp, text string")


def test_coverage_by_hand(spark, events):
    vocab = spark.createDataFrame([("good",), ("money",)], "term string")
    found = [tuple(r) for r in cv.coverage_by_day(events, vocab).orderBy("day").collect()]
    assert [(str(day), *rest) for day, *rest in found] == [
        ("2026-05-04", 2, 3, 2, pytest.approx(2 / 3), 1), ("2026-05-05", 3, 5, 2, 0.4, 1),
    ]
    nothing = spark.createDataFrame([], "term string")
    assert [r["unreadable_events"] for r in cv.coverage_by_day(events, nothing).orderBy("day").collect()] == [2, 3]
    assert cv.coverage_by_day(events.limit(0), vocab).count() == 0


def test_new_words_by_hand(spark, events):
    vocab = spark.createDataFrame([("good",), ("money",)], "term string")
    docs = spark.createDataFrame([(["free", "good"],), (["free", "free"],)], "filtered array<string>")
    found = {r["term"]: tuple(r)[1:4] for r in cv.new_words(events, vocab, docs).collect()}
    assert found == {"zorp": (2, 1, 0), "free": (1, 1, 2)}
    first, last = cv.new_words(events, vocab, docs).where("term = 'zorp'").select("first_ts", "last_ts").first()
    assert (first, last) == (dt.datetime(2026, 5, 4, 0), dt.datetime(2026, 5, 5, 1))


def test_comments_with_the_same_words(spark):
    # Made-up comments: order, case and stop words make no difference, the number of a word does.
    rows = [
        ("b", "You fool", 1.0, "train"), ("a", "FOOL, you!", 0.0, "test"), ("c", "fool fool", 1.0, "train"),
        ("e", "kind words", 0.0, "train"), ("d", "words: kind", 0.0, "train"), ("d", "words: kind", 0.0, "train"),
        ("g", "", 0.0, "test"), ("f", "the", 0.0, "test"), (None, "alone", 1.0, "test"),
    ]
    examples = spark.createDataFrame(rows, "id string, comment_text string, label double, split string")
    found = sorted(tuple(r) for r in cv.indistinguishable_comments(examples).collect())
    assert found == [("a", 2, 2, 1, 1, True, True), ("d", 3, 2, 0, 0, False, False), ("f", 2, 2, 0, 2, False, False)]
    assert cv.indistinguishable_comments(examples.limit(0)).count() == 0
