"""Verdict history per content item: how many verdicts it received and how
often its decision flipped, in log order.

Counting flips needs each verdict's predecessor.  It is looked up within an hour
of a content item, so that an item with a third of the log is spread over many
tasks.  The hours, one row each, are then strung together to add the flips
between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdictkit.functions import utc_hour


def verdict_history(fields: DataFrame) -> DataFrame:
    """Per (content_id, model_version): verdicts, flagged verdicts, decision
    changes between consecutive verdicts, first and last decision and time.

    The decision is ``decision`` where the scorer gives one, else
    ``prediction``.  Log order is (record time, partition, offset); records
    without a content id, time or decision are left out.
    """
    item = ["content_id", "model_version"]
    decision = F.coalesce("decision", "prediction").cast("int")
    rows = fields.select(*item, utc_hour("kafka_timestamp").alias("hour"), F.struct(
        "kafka_timestamp", "partition", "offset", decision.alias("decision")
    ).alias("verdict")).where("content_id is not null and hour is not null and verdict.decision is not null")

    flips = lambda before, now: F.coalesce((before != now).cast("long"), F.lit(0))
    within = Window.partitionBy(*item, "hour").orderBy("verdict")
    flipped = flips(F.lag("verdict.decision").over(within), F.col("verdict.decision"))
    hours = rows.withColumn("flips", flipped).groupBy(*item, "hour").agg(
        F.count("*").alias("verdicts"), F.count_if(F.col("verdict.decision") == 1).alias("flagged"), F.sum("flips").alias("flips"),
        F.min("verdict").alias("first"), F.max("verdict").alias("last"),
    )
    between = flips(F.lag("last.decision").over(Window.partitionBy(*item).orderBy("hour")), F.col("first.decision"))
    return hours.withColumn("flips", F.col("flips") + between).groupBy(*item).agg(
        F.sum("verdicts").alias("verdicts"), F.sum("flagged").alias("flagged"), F.sum("flips").alias("decision_changes"),
        F.min("first").alias("first"), F.max("last").alias("last"),
    ).select(
        *item, "verdicts", "flagged", "decision_changes", F.col("first.decision").alias("first_decision"),
        F.col("last.decision").alias("last_decision"), F.col("first.kafka_timestamp").alias("first_seen"),
        F.col("last.kafka_timestamp").alias("last_seen"),
    )
