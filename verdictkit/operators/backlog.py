"""How many events each scorer still had to handle, minute by minute.

An event waits in every minute from its delivery up to the one before its
verdict.  Such a stretch of minutes is split into blocks whose lengths are
powers of two, at most two of each length.  A minute lies in one block of each
length, so it finds the events that wait in it by a few lookups, however long
they wait, and no task has to walk through the history of a scorer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdictkit.session import saved_table


def _minute(time: str) -> Column:
    return F.floor(F.unix_micros(time) / 60_000_000)


def _blocks(start: Column, end: Column) -> Column:
    """``level, block`` of the blocks that cover the minutes from ``start`` up to before ``end``."""
    def at(level: Column) -> Column:
        size = F.call_function("shiftleft", F.lit(1).cast("long"), level)
        first, after = F.ceil(start / size), F.floor(end / size)
        odd = lambda c: F.pmod(c, F.lit(2)) == 1
        return F.array(
            F.when((first < after) & odd(first), F.struct(level.alias("level"), first.alias("block"))),
            F.when((first < after) & odd(after), F.struct(level.alias("level"), (after - 1).alias("block"))),
        )

    levels = F.sequence(F.lit(0), F.length(F.bin(end - start)) - 1)
    return F.array_compact(F.flatten(F.transform(levels, at)))


def scoring_backlog(reconciled: DataFrame) -> DataFrame:
    """Arrived, scored and waiting events of each scorer in every minute with an arrival or a verdict.

    Takes the rows of :func:`verdictkit.operators.reconcile.reconcile`; events
    that lack a delivery or a verdict are left out.  ``waiting`` counts the
    events delivered before the minute's end and scored at or after it, and
    ``oldest_delivery`` is the earliest delivery among them.
    """
    handled = reconciled.where("first_delivery is not null and first_verdict is not null")
    stretches = saved_table(
        handled.groupBy("model_version", _minute("first_delivery").alias("delivered"), _minute("first_verdict").alias("judged"))
        .agg(F.count(F.lit(1)).alias("events"), F.min("first_delivery").alias("oldest")),
        "scoring-stretches",
    )
    none = F.lit(0).cast("long")
    ends = F.array(
        F.struct(F.col("delivered").alias("minute"), F.col("events").alias("arrived"), none.alias("scored")),
        F.struct(F.col("judged").alias("minute"), none.alias("arrived"), F.col("events").alias("scored")),
    )
    minutes = stretches.select("model_version", F.inline(ends)).groupBy("model_version", "minute").agg(
        F.sum("arrived").alias("arrived"), F.sum("scored").alias("scored"),
    )
    waits = stretches.where("judged > delivered").select(
        "model_version", "events", "oldest", F.inline(_blocks(F.col("delivered"), F.col("judged"))),
    )
    blocks = waits.groupBy("model_version", "level", "block").agg(F.sum("events").alias("events"), F.min("oldest").alias("oldest"))
    longest = stretches.agg(F.max(F.col("judged") - F.col("delivered"))).first()[0] or 0
    around = F.array(*(F.struct(F.lit(k).alias("level"), F.floor(F.col("minute") / (1 << k)).alias("block")) for k in range(max(longest, 1).bit_length())))
    found = minutes.select("*", F.inline(around)).join(blocks, ["model_version", "level", "block"], "left")
    return found.groupBy("model_version", F.timestamp_seconds(F.col("minute") * 60).alias("minute")).agg(
        F.first("arrived").alias("arrived"), F.first("scored").alias("scored"),
        F.coalesce(F.sum("events"), none).alias("waiting"), F.min("oldest").alias("oldest_delivery"),
    )
