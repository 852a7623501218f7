"""Jobs that tell when the classifier needs new labels or cleaner ones
(``raw_log``, ``labelled_comments``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdictkit.operators import coverage as cv
from verdictkit.operators import events as ev
from verdictkit.operators import features as ft
from verdictkit.plans import labelled as ld
from verdictkit.plans.common import RAW_EVENTS_CTE, duck_rule, load


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.valid_events(ev.parse_events(load(spark, data_dir, "raw_log")))


# DuckDB: the words of valid events beside the vocabulary of the training comments.
_LIVE_WORDS_CTE = f"""{RAW_EVENTS_CTE}, {ld.CLEAN_CTE}, {ld.TRAIN_TERMS_CTE},
live AS (
  SELECT partition, "offset", kafka_timestamp AS ts, {duck_rule('text')} AS flagged, {ld.duck_filtered('text')} AS words
  FROM events WHERE event_id IS NOT NULL AND text IS NOT NULL
),
live_words AS (SELECT partition, "offset", ts, flagged, unnest(words) AS term FROM live)"""


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how many words of the live events the classifier doesn't know."""
    return cv.coverage_by_day(_events(spark, data_dir), ld.vocabulary(spark, data_dir))


VOCABULARY_COVERAGE_SQL = f"""
WITH {_LIVE_WORDS_CTE},
seen AS (
  SELECT partition, "offset", count(*) AS words, count(vocab.term) AS known
  FROM live_words LEFT JOIN vocab USING (term) GROUP BY ALL
)
SELECT CAST(ts AS DATE) AS day, count(*) AS events, coalesce(sum(words), 0) AS words,
       coalesce(sum(words - known), 0) AS unknown_words,
       coalesce(sum(words - known) / sum(words), 0.0) AS unknown_share,
       count(*) FILTER (WHERE coalesce(known, 0) = 0) AS unreadable_events
FROM (SELECT partition, "offset", ts FROM live) LEFT JOIN seen USING (partition, "offset") GROUP BY 1
"""


def new_live_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of live events that the classifier doesn't know, and since when they occur."""
    docs = ld.train_docs(spark, data_dir)
    return cv.new_words(_events(spark, data_dir), ft.vocabulary(docs), docs)


NEW_LIVE_WORDS_SQL = f"""
WITH {_LIVE_WORDS_CTE},
held AS (SELECT DISTINCT * FROM live_words WHERE term NOT IN (SELECT term FROM vocab))
SELECT term, count(*) AS events, sum(flagged) AS flagged_events, coalesce(any_value(doc_freq), 0) AS training_comments,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM held LEFT JOIN stats USING (term) GROUP BY term
"""


def indistinguishable_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled comments with the same words: contradicting labels, and test comments seen in training."""
    return cv.indistinguishable_comments(ld.split_examples(spark, data_dir))


INDISTINGUISHABLE_COMMENTS_SQL = f"""
WITH {ld.CLEAN_CTE},
worded AS (SELECT *, list_sort({ld.duck_filtered('comment_text')}) AS words FROM split)
SELECT min(id) AS first_id, count(*) AS comments, count(DISTINCT comment_text) AS texts,
       count(*) FILTER (WHERE label = 1) AS toxic_comments, count(*) FILTER (WHERE split = 'test') AS test_comments,
       count(DISTINCT label) > 1 AS conflicting, count(DISTINCT split) > 1 AS leaked
FROM worded GROUP BY words HAVING count(*) > 1
"""
