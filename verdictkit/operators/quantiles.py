"""Exact rank statistics without collecting a group into one task.

Both the lower median and the tie-aware ROC AUC need, for each value, how
many rows of its group lie below it.  A window over the group would send a
whole group (a scorer version, a candidate model) to one task.  Instead the
distinct values are counted with partial aggregation, range-partitioned by
(group, value) so every partition holds one contiguous, disjoint slice, and
each slice is summarised on its own.  Only the slice summaries, about one
row per partition, are combined in order.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


# The slice summariser runs in Python workers; shipping this module's code by
# value lets it run where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def lower_median(counts: DataFrame, group: str, value: str) -> DataFrame:
    """The smallest value with at least half of its group at or below it.

    ``counts`` has one row per group and value with its number of rows, ``n``.
    Returns ``(group, median)``; a null group is a group of its own.
    """
    ranged = counts.repartitionByRange(_partitions(counts), F.col(group), F.col(value))
    slices = (
        ranged.groupBy(F.spark_partition_id().alias("pid"), group)
        .agg(F.min(value).alias("lo"), F.max(value).alias("hi"), F.sum("n").alias("n"))
    )
    w = Window.partitionBy(group).orderBy("lo")
    ordered = slices.select(
        group, "lo", "hi", "n",
        F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("before"),
        F.sum("n").over(Window.partitionBy(group)).alias("total"),
    )
    target_rank = F.ceil(F.col("total") / F.lit(2.0))
    target = ordered.where(
        (F.col("before") < target_rank) & (target_rank <= F.col("before") + F.col("n"))
    ).select(
        F.col(group).alias("_g"), "lo", "hi", (target_rank - F.col("before")).alias("k"),
    )
    within = counts.join(
        target,
        counts[group].eqNullSafe(target["_g"])
        & (counts[value] >= target["lo"]) & (counts[value] <= target["hi"]),
    )
    wv = Window.partitionBy("_g").orderBy(value)
    ranked = within.select(
        "_g", value, "k",
        F.sum("n").over(wv.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
    ).where(F.col("cum") >= F.col("k"))
    return ranked.groupBy("_g").agg(F.min(value).alias("median")).select(
        F.col("_g").alias(group), "median",
    )


def _slice_auc_schema(group_type: T.DataType) -> T.StructType:
    return T.StructType([
        T.StructField("g", group_type, True),
        T.StructField("first", T.DoubleType(), True),
        T.StructField("pos", T.DoubleType(), True),
        T.StructField("neg", T.DoubleType(), True),
        T.StructField("num", T.DoubleType(), True),
    ])


def _slice_auc(batches):
    """Per (slice, group): first score, positives, negatives and the partial
    numerator sum(pos * (negatives below in the slice + neg / 2))."""
    acc: dict = {}
    order: list = []
    for pdf in batches:
        if pdf.empty:
            continue
        for g, sub in pdf.groupby("g", dropna=False, sort=False):
            key = None if (isinstance(g, float) and np.isnan(g)) else g
            pos = sub["pos"].to_numpy(dtype=float)
            neg = sub["neg"].to_numpy(dtype=float)
            st = acc.get(key)
            if st is None:
                st = [float(sub["s"].iloc[0]), 0.0, 0.0, 0.0]
                acc[key] = st
                order.append(key)
            below = st[2] + np.cumsum(neg) - neg
            st[3] += float(np.sum(pos * (below + neg / 2.0)))
            st[1] += float(pos.sum())
            st[2] += float(neg.sum())
    yield pd.DataFrame({
        "g": order,
        "first": [acc[k][0] for k in order],
        "pos": [acc[k][1] for k in order],
        "neg": [acc[k][2] for k in order],
        "num": [acc[k][3] for k in order],
    })


def exact_auc(scores: DataFrame, group: str, score: str, label: str) -> DataFrame:
    """Tie-aware area under the ROC curve per group.

    AUC is the share of (positive, negative) pairs where the positive scores
    higher, equal scores counting one half: ``sum over distinct scores s of
    pos(s) * (neg below s + neg(s) / 2) / (P * N)``.  Label 1.0 is positive.
    Null when a group lacks positives or negatives.
    """
    group_type = scores.schema[group].dataType
    counts = scores.groupBy(F.col(group).alias("g"), F.col(score).cast("double").alias("s")).agg(
        F.sum(F.when(F.col(label) == 1, 1.0).otherwise(0.0)).alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0.0).otherwise(1.0)).alias("neg"),
    )
    slices = (
        counts.repartitionByRange(_partitions(scores), "g", "s")
        .sortWithinPartitions("g", "s")
        .mapInPandas(_slice_auc, _slice_auc_schema(group_type))
    )
    w = Window.partitionBy("g").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    combined = slices.select(
        "g", "pos", "neg",
        (F.col("num") + F.coalesce(F.sum("neg").over(w), F.lit(0.0)) * F.col("pos")).alias("num"),
    )
    return combined.groupBy("g").agg(
        F.sum("num").alias("num"), F.sum("pos").alias("p"), F.sum("neg").alias("n"),
    ).select(
        F.col("g").alias(group),
        F.when((F.col("p") > 0) & (F.col("n") > 0), F.col("num") / (F.col("p") * F.col("n")))
        .alias("auc"),
    )
