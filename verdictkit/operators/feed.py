"""The latest-results feed over the verdict log, for human review.

The feed tails every log partition by offset, keeps the newest ``n`` of the
tail by record time and parses payloads tolerantly: a value that is not JSON
is kept as raw text with a parse-error flag instead of failing the page.
The end offsets (one per topic partition) are read first, so that only the
tail's payloads are; these are parsed after the top-n, on at most ``n`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from verdictkit.config import FEED_DEFAULT_N, FEED_MAX_N, VERDICT_TOPIC
from verdictkit.functions import (
    decode_key, decode_utf8, html_escape, parse_json_object_fields,
)
from verdictkit.functions.jsonfmt import is_json, shortest_number
from verdictkit.sources.topics import Topic, as_topic

FEED_COLUMNS = (
    "partition", "offset", "key", "kafka_timestamp", "value", "raw", "parse_error",
)

# Payload fields shown in a review row, read as the JSON text of each field.
REVIEW_FIELDS = (
    "text", "prediction", "decision", "prob_toxic", "model_version", "processed_at", "latency_ms",
)
_REVIEW_SCHEMA = StructType([StructField(f, StringType(), True) for f in REVIEW_FIELDS])
_REVIEW_NUMBERS = StructType([StructField(f, DoubleType(), True) for f in REVIEW_FIELDS])


def check_feed_size(n: int) -> int:
    """Reject feed sizes outside 1..500."""
    if not isinstance(n, int) or isinstance(n, bool) or n < 1 or n > FEED_MAX_N:
        raise ValueError(f"n must be an integer from 1 to {FEED_MAX_N}, got {n!r}")
    return n


def _tolerant_payload(text: Column) -> list[Column]:
    valid = is_json(text)
    return [
        F.when(valid, text).alias("value"),
        F.when(~valid | text.isNull(), text).alias("raw"),
        (~F.coalesce(valid, F.lit(False))).alias("parse_error"),
    ]


def feed_items(log: DataFrame) -> DataFrame:
    """Every record as a feed item: decoded key, record time, tolerant payload.

    ``value`` is the decoded text when it is valid JSON of any kind (objects,
    arrays, numbers, ``null``); otherwise ``raw`` holds the text and
    ``parse_error`` is true.
    """
    decoded = log.select(
        "partition", "offset", decode_key("key").alias("key"),
        F.col("timestamp").alias("kafka_timestamp"), decode_utf8("value").alias("_text"),
    )
    return decoded.select(
        "partition", "offset", "key", "kafka_timestamp", *_tolerant_payload(F.col("_text")),
    )


def partition_tail(log: DataFrame, n: int = FEED_DEFAULT_N) -> DataFrame:
    """Records whose offset is above their partition's maximum offset minus ``n``.

    Offsets need not be dense, so a partition can give fewer than ``n`` rows.
    The end offset of every topic partition is read from two columns; the tail
    is then a filter with literal offsets, so Parquet skips older row groups.
    """
    check_feed_size(n)
    ends = log.where("partition is not null and `offset` is not null").groupBy("partition").agg(F.max("offset"))
    tails = [f"(partition = {p} and `offset` > {last - n})" for p, last in ends.collect()]
    return log.where(" or ".join(tails) or "false")


def latest_results(log: DataFrame, n: int = FEED_DEFAULT_N) -> DataFrame:
    """The newest ``n`` records of the per-partition tails, numbered oldest first.

    Step one tails each partition by offset; step two keeps the ``n`` last by
    (record time, partition, offset).  When record time is not monotone in a
    partition this differs from a global newest-``n``, by design.
    """
    tail = partition_tail(log, n)
    newest = tail.orderBy(
        F.desc("timestamp"), F.desc("partition"), F.desc("offset"),
    ).limit(n)
    # At most n rows remain, so numbering them in one window is bounded.
    w = Window.orderBy("timestamp", "partition", "offset")
    return _positioned_items(newest.withColumn("position", F.row_number().over(w)))


def latest_of_topic(spark: SparkSession, topic: Topic | str, n: int = FEED_DEFAULT_N) -> DataFrame:
    """The newest ``n`` records of a topic on a broker or in a folder; only its tail is read."""
    return latest_results(as_topic(topic).tail(spark, check_feed_size(n)), n)


def _positioned_items(log_with_position: DataFrame) -> DataFrame:
    decoded = log_with_position.select(
        F.col("position").cast("int").alias("position"),
        "partition", "offset", decode_key("key").alias("key"),
        F.col("timestamp").alias("kafka_timestamp"), decode_utf8("value").alias("_text"),
    )
    return decoded.select(
        "position", "partition", "offset", "key", "kafka_timestamp",
        *_tolerant_payload(F.col("_text")),
    )


def review_rows(feed: DataFrame) -> DataFrame:
    """Ten HTML-safe text cells per feed item for a review table.

    Payload fields keep their JSON text, but fractional numbers are written
    with the fewest digits; missing or null fields, payloads that are not objects
    and unparsable values give ``''``.  Every cell escapes ``&``, then ``<``,
    then ``>``.
    """
    texts, numbers = (parse_json_object_fields(F.col("value"), s) for s in (_REVIEW_SCHEMA, _REVIEW_NUMBERS))

    def field(name: str) -> Column:
        text, number = texts.getField(name), numbers.getField(name)
        return F.when(number.isNotNull() & ~text.rlike("^-?[0-9]+$"), shortest_number(number)).otherwise(text)

    cells = [
        F.col("partition").cast("string").alias("partition"),
        F.col("offset").cast("string").alias("offset"),
        F.col("key").alias("key"),
    ] + [field(f).alias(f) for f in REVIEW_FIELDS]
    shaped = feed.select("position", *cells)
    return shaped.select(
        "position",
        *[html_escape(F.coalesce(F.col(c), F.lit(""))).alias(c)
          for c in ("partition", "offset", "key") + REVIEW_FIELDS],
    )


def feed_page(feed: DataFrame, topic: str = VERDICT_TOPIC) -> DataFrame:
    """One page row: topic, item count and the items in position order.

    The feed holds at most 500 items, so gathering them into one array is
    bounded; an empty feed still gives one row with no items.
    """
    gathered = feed.agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sort_array(F.collect_list(F.struct("position", *FEED_COLUMNS))).alias("_items"),
    )
    return gathered.select(
        F.lit(topic).alias("topic"), "item_count",
        F.transform("_items", lambda x: F.struct(*[x[c].alias(c) for c in FEED_COLUMNS]))
        .alias("items"),
    )
