"""When a scorer was down: runs of events that it never handled.

A run ends with the next event that the scorer did handle.  That one is sought
within the minute of the lost event first, and else among the minutes to come, of
which one row each is enough.  So no task walks through all events of a scorer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdictkit.session import saved_table


def scorer_outages(reconciled: DataFrame, min_events: int = 10) -> DataFrame:
    """Runs of at least ``min_events`` events that a scorer lost one after another.

    Takes the rows of :func:`verdictkit.operators.reconcile.reconcile`.  Events
    are ordered by their first delivery; lost ones count before a handled one of
    the same time.  ``resumed_ts`` is the delivery of the event that ended the
    run, null if the scorer has handled none since.
    """
    time = F.col("first_delivery")
    events = saved_table(
        reconciled.where(time.isNotNull()).select(
            "model_version", time, F.date_trunc("minute", time).alias("minute"), (F.col("verdicts") == 0).alias("lost"),
        ),
        "deliveries-by-minute",
    )
    handled = F.min(F.when(~F.col("lost"), time))
    minutes = events.groupBy("model_version", "minute").agg(handled.alias("handled"))
    # From the latest to the earliest, so that what was seen before comes later in time.
    later = Window.partitionBy("model_version").orderBy(F.desc("minute")).rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.select("model_version", "minute", F.min("handled").over(later).alias("later"))
    within = Window.partitionBy("model_version", "minute").orderBy(time.desc())
    lost = events.withColumn("soon", handled.over(within)).where("lost").join(minutes, ["model_version", "minute"])
    runs = lost.groupBy("model_version", F.coalesce("soon", "later").alias("resumed_ts")).agg(
        F.min(time).alias("first_lost_ts"), F.max(time).alias("last_lost_ts"), F.count(F.lit(1)).alias("lost_events"),
    )
    return runs.where(F.col("lost_events") >= min_events).select(
        "model_version", "first_lost_ts", "last_lost_ts", "resumed_ts", "lost_events",
    )
