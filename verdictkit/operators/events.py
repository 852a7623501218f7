"""Content events: decoding, parsing, validation and raw-log hygiene reports.

All operators take a DataFrame of log records (Kafka's shape) or of parsed
events and are row-wise unless stated, so they run unchanged on streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdictkit.functions.jsonfmt import is_json_object
from verdictkit.functions import (
    EVENT_SCHEMA, decode_key, decode_utf8, parse_iso_instant, parse_json_object_fields,
)

EVENT_COLUMNS = (
    "partition", "offset", "key", "event_id", "created_at", "content_id", "text", "kafka_timestamp",
)


def decode_records(log: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text, with the record position and time.

    Invalid byte sequences become U+FFFD; an empty key becomes null.
    """
    return log.select(
        "partition", "offset",
        decode_key("key").alias("key"),
        decode_utf8("value").alias("value"),
        F.col("timestamp").alias("kafka_timestamp"),
    )


def parse_events(log: DataFrame) -> DataFrame:
    """One row per record with the four event fields parsed from the value.

    Malformed values and JSON that is not an object give four nulls; no row is
    dropped.  The JSON is parsed once per record: the struct is expanded by a
    generator, so later filters on its fields cannot duplicate the parse.
    """
    decoded = decode_records(log)
    return decoded.select(
        "partition", "offset", "key",
        F.inline(F.array(parse_json_object_fields("value", EVENT_SCHEMA))),
        "kafka_timestamp",
    ).select(*EVENT_COLUMNS)


def valid_events(events: DataFrame) -> DataFrame:
    """Events the model scorer accepts: non-null event id and non-null text.

    Empty text, null content ids and unparsable creation times are kept.
    """
    return events.where(F.col("event_id").isNotNull() & F.col("text").isNotNull())


def with_created_ts(events: DataFrame, name: str = "created_ts") -> DataFrame:
    """Add the creation instant parsed from ``created_at`` (null if unparsable)."""
    return events.withColumn(name, parse_iso_instant("created_at"))


def created_at_parsed(events: DataFrame) -> DataFrame:
    """Position, creation text and parsed creation instant of each event."""
    return events.select(
        "partition", "offset", "created_at", parse_iso_instant("created_at").alias("created_ts"),
    )


def quarantine_reasons(log: DataFrame) -> DataFrame:
    """Each record with the first failing validation reason, or null if usable.

    Checks in order: ``not_object``, ``missing_event_id``, ``missing_text``,
    ``missing_content_id``, ``bad_created_at``.  ``raw`` is the decoded value.
    """
    decoded = decode_records(log)
    parsed = decoded.select(
        "partition", "offset", "key", "kafka_timestamp", F.col("value").alias("raw"),
        is_json_object(F.col("value")).alias("_is_object"),
        F.inline(F.array(parse_json_object_fields("value", EVENT_SCHEMA))),
    )
    reason = (
        F.when(~F.coalesce(F.col("_is_object"), F.lit(False)), F.lit("not_object"))
        .when(F.col("event_id").isNull(), F.lit("missing_event_id"))
        .when(F.col("text").isNull(), F.lit("missing_text"))
        .when(F.col("content_id").isNull(), F.lit("missing_content_id"))
        .when(parse_iso_instant("created_at").isNull(), F.lit("bad_created_at"))
    )
    return parsed.withColumn("reason", reason).drop("_is_object")


def late_events(events: DataFrame, min_lag_ms: int = 3_600_000) -> DataFrame:
    """Events whose record time is at least ``min_lag_ms`` after their creation.

    ``lag_ms`` is the difference of both instants in whole milliseconds.
    """
    e = with_created_ts(events).where(F.col("created_ts").isNotNull())
    lag_us = F.unix_micros("kafka_timestamp") - F.unix_micros("created_ts")
    return e.where(lag_us >= F.lit(min_lag_ms * 1000)).select(
        "partition", "offset", "event_id", "content_id", "created_ts", "kafka_timestamp",
        (F.unix_millis("kafka_timestamp") - F.unix_millis("created_ts")).alias("lag_ms"),
    )


def key_payload_mismatch(events: DataFrame) -> DataFrame:
    """Records whose decoded key differs from the payload's content id.

    Verdicts are keyed by the payload, so such records change partition and
    key on their way to the verdict log.  Null on both sides counts as equal.
    """
    key_absent = F.col("key").isNull() | (F.col("key") == F.lit(""))
    kind = (
        F.when(key_absent & F.col("content_id").isNotNull(), F.lit("key_missing"))
        .when(F.col("content_id").isNull() & ~key_absent, F.lit("content_missing"))
        .otherwise(F.lit("different"))
    )
    return events.where(~F.col("key").eqNullSafe(F.col("content_id"))).select(
        "partition", "offset", "key", "content_id", kind.alias("kind"),
    )


def duplicate_deliveries(log: DataFrame) -> DataFrame:
    """Event ids carried by more than one record, as producer retries leave them.

    One aggregation with map-side partial aggregation: copies, whether every
    copy has the same value bytes, first and last record time.  Values are
    compared by two independent 64-bit hashes, so no payload is shuffled, and a
    hot event id is pre-aggregated before the shuffle.
    """
    decoded = log.select(
        F.col("timestamp").alias("kafka_timestamp"),
        decode_utf8("value").alias("text_value"),
        F.xxhash64("value").alias("hash_1"), F.xxhash64(F.lit(1), "value").alias("hash_2"),
    )
    parsed = decoded.select(
        "kafka_timestamp", "hash_1", "hash_2",
        F.inline(F.array(parse_json_object_fields("text_value", EVENT_SCHEMA))),
    ).where(F.col("event_id").isNotNull())
    same = (F.min("hash_1") == F.max("hash_1")) & (F.min("hash_2") == F.max("hash_2"))
    return (
        parsed.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            same.alias("identical_values"),
            F.min("kafka_timestamp").alias("first_ts"),
            F.max("kafka_timestamp").alias("last_ts"),
        )
        .where(F.col("copies") > 1)
    )


def first_deliveries(events: DataFrame) -> DataFrame:
    """The first delivery of every valid event id, by (record time, partition, offset).

    Expressed as a ``min`` over a struct ordered by those fields, which Spark
    aggregates partially before the shuffle: a hot event id never lands whole
    in one task.
    """
    first = F.min(F.struct(
        "kafka_timestamp", "partition", "offset", "created_at", "content_id", "text",
    )).alias("first")
    return (
        valid_events(events).groupBy("event_id").agg(first)
        .select(
            "event_id", "first.partition", "first.offset", "first.kafka_timestamp",
            "first.created_at", "first.content_id", "first.text",
        )
    )
