"""Jobs that publish content items (``content_items``) and follow them to their verdicts.

``place`` is where the topics live: a folder, or a broker as
``kafka://host:port``.  Without one, a fresh folder is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictkit.config import RAW_TOPIC, VERDICT_TOPIC
from verdictkit.operators import publish as pb
from verdictkit.plans.common import load
from verdictkit.session import saved_table, work_dir
from verdictkit.sources.logs import kafka_producer_options
from verdictkit.sources.topics import topic_at
from verdictkit.streaming import jobs as sj


def publish_content_events(spark: SparkSession, data_dir: str, place: str | None = None) -> DataFrame:
    """Publish every content item as a keyed JSON event and read the topic back.

    The fresh ids shown are therefore those that were written.
    """
    topic = topic_at(place or work_dir(spark, "published-events"), RAW_TOPIC)
    pb.publish(load(spark, data_dir, "content_items"), topic)
    return pb.read_published(spark, topic)


def publish_delivery_settings(spark: SparkSession, data_dir: str, place: str | None = None) -> DataFrame:
    """Publish every content item and show the published records with their delivery settings.

    ``acks`` and ``linger_ms`` are what a broker is asked for; a folder holds
    all records once the write is committed and has no such settings.
    """
    published = publish_content_events(spark, data_dir, place)
    settings = kafka_producer_options("", RAW_TOPIC)
    return published.select(
        "key", "value", F.lit(RAW_TOPIC).alias("topic"), F.lit(settings["kafka.acks"]).alias("acks"),
        F.lit(int(settings["kafka.linger.ms"])).alias("linger_ms"),
    )


def moderate_published_content(
    spark: SparkSession, data_dir: str, place: str | None = None, checkpoint: str | None = None,
) -> DataFrame:
    """Publish every content item, score the raw topic as a stream and read the verdicts back.

    Returns the verdict of each published row.  The topics may hold records of
    earlier runs; with the same ``checkpoint`` those are not scored again.
    """
    place = place or work_dir(spark, "topics")
    raw, verdicts = topic_at(place, RAW_TOPIC), topic_at(place, VERDICT_TOPIC)
    # Saved first, so that a repeated task publishes the same ids.
    events = saved_table(pb.content_events(load(spark, data_dir, "content_items")), "content-events")
    raw.append(events)
    sj.start_rule_scoring(
        spark, raw, verdicts, checkpoint or work_dir(spark, "moderation-checkpoint"), available_now=True,
    ).awaitTermination()
    published = events.select(F.get_json_object(F.col("value").cast("string"), "$.event_id").alias("event_id"))
    # A broker may hold a verdict twice after a failure.
    found = sj.read_verdict_sink(spark, verdicts).join(published, "event_id", "left_semi").dropDuplicates(["event_id"])
    return found.select(
        "content_id", "event_id", "created_at", "text", "prediction", "model_version", "processed_at", "latency_ms",
    )
