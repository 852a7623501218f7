"""Bursts of flagged events per content item, kept up to date by a stream.

A burst is a longest run of a content item's flagged records in which each
follows the one before within a gap.  Time is cut into slots as long as the
gap: records of one slot always belong together, and only neighbouring slots
can join up.  So a micro-batch needs to add nothing but the first time, last
time and number of records per content item, slot and event.  These sums merge
in any order, whenever a record arrives, and a content item with a third of all
records is reduced to a row for each slot before its slots are strung together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from verdictkit.functions import keyword_rule
from verdictkit.operators.events import parse_events
from verdictkit.sources.topics import Topic, as_topic
from verdictkit.streaming.tables import merge_into, read_merged

GAP_SECONDS = 30 * 60
_SUMS_SCHEMA = "content_id string, slot long, event_id string, first_ts timestamp, last_ts timestamp, records long"


def slot_sums(log: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """First time, last time and number of flagged records per content item, slot and event."""
    flagged = parse_events(log).where((keyword_rule("text") == 1) & F.col("content_id").isNotNull())
    time, gap = F.col("kafka_timestamp"), F.lit(gap_seconds * 1_000_000)
    micros = F.unix_micros(time)
    slot = ((micros - F.pmod(micros, gap)) / gap).cast("long").alias("slot")
    records = F.lit(1).cast("long").alias("records")
    return _merged(flagged.select("content_id", slot, "event_id", time.alias("first_ts"), time.alias("last_ts"), records))


def _merged(sums: DataFrame) -> DataFrame:
    return sums.groupBy("content_id", "slot", "event_id").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("records").alias("records")
    )


def bursts(sums: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """``content_id, first_ts, last_ts, flagged_records, distinct_events`` of every burst.

    ``sums`` are those of :func:`slot_sums` with the same gap, merged or not.
    """
    slots = sums.groupBy("content_id", "slot").agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    # A window holds one row for each slot of a content item, however many records there are.
    in_time = Window.partitionBy("content_id").orderBy("slot")
    pause = F.unix_micros("first_ts") - F.unix_micros(F.lag("last_ts").over(in_time))
    opening = slots.select("content_id", "slot", F.when(F.coalesce(pause > gap_seconds * 1_000_000, F.lit(True)), F.col("slot")).alias("opens"))
    placed = opening.select("content_id", "slot", F.max("opens").over(in_time).alias("burst"))
    return sums.join(placed, ["content_id", "slot"]).groupBy("content_id", "burst").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("records").alias("flagged_records"),
        F.count_distinct("event_id").alias("distinct_events"),
    ).drop("burst")


def start_burst_tracking(
    spark: SparkSession, source: Topic | str, table: str, checkpoint: str, gap_seconds: int = GAP_SECONDS, available_now: bool = False,
) -> StreamingQuery:
    """Follow a content log; :func:`read_bursts` gives the bursts at any time.

    The checkpoint and the table belong together.  A restart goes on with the
    bursts that are open, and a batch repeated after a failure counts once.
    """
    stream = as_topic(source).stream(spark)

    def add(batch: DataFrame, batch_id: int) -> None:
        merge_into(table, slot_sums(batch, gap_seconds), _merged, batch_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).queryName("burst_tracking").foreachBatch(add)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_bursts(spark: SparkSession, table: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """The bursts that a table of :func:`start_burst_tracking` shows now."""
    return bursts(read_merged(spark, table, _SUMS_SCHEMA, _merged), gap_seconds)
