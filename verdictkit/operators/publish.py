"""Publishing content as events onto the raw event log.

Each content row becomes one event with a fresh random UUID and the publish
time, serialised as compact UTF-8 JSON (non-ASCII written as is) and keyed by
``content_id``.  Repeated rows are published again, never merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictkit.config import RAW_TOPIC
from verdictkit.functions import EVENT_SCHEMA, format_utc_micros, parse_json_object_fields
from verdictkit.functions.jsonfmt import JSON_OPTIONS
from verdictkit.sources.topics import Topic, as_topic


def content_events(content: DataFrame, topic: str = RAW_TOPIC) -> DataFrame:
    """Log records for content rows: key, JSON value, topic and publish time.

    ``event_id`` is Spark's random version-4 UUID; ``created_at`` is the job's
    UTC publish time with six decimals and ``+00:00``.  A null text is left
    out of the JSON.
    """
    now = F.current_timestamp()
    events = content.select(
        F.expr("uuid()").alias("event_id"), format_utc_micros(now).alias("created_at"),
        "content_id", "text",
    )
    return events.select(
        F.col("content_id").cast("binary").alias("key"),
        F.to_json(F.struct("event_id", "created_at", "content_id", "text"), JSON_OPTIONS)
        .cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        now.alias("timestamp"),
    )


def publish(content: DataFrame, topic: Topic | str) -> None:
    """Add an event for every content row to a topic of a broker or a folder.

    A broker acknowledges each record from all replicas, after a linger of 10 ms.
    """
    as_topic(topic).append(content_events(content))


def read_published(spark: SparkSession, topic: Topic | str) -> DataFrame:
    """Published records read back: key, the parsed event fields and the JSON value."""
    value = F.col("value").cast("string")
    return as_topic(topic).read(spark).select(
        F.col("key").cast("string").alias("key"), value.alias("value"),
        parse_json_object_fields(value, EVENT_SCHEMA).alias("e"),
    ).select("key", "e.event_id", "e.created_at", "e.content_id", "e.text", "value")
