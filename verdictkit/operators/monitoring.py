"""Moderation dashboards over the content and verdict logs.

Every report is one aggregation with partial (map-side) aggregation, so a
hot key such as one content item holding a third of all records is reduced
before the shuffle.  Quantiles use mergeable sketches or an exact
range-partitioned scan, never a group collected into one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdictkit.config import RULE_KEYWORDS, RULE_MODEL_VERSION, TUNED_MODEL_VERSION
from verdictkit.functions import keyword_rule, utc_day, utc_hour
from verdictkit.operators.events import first_deliveries
from verdictkit.operators.quantiles import lower_median
from verdictkit.session import saved_table


def keyword_hits(events: DataFrame, keywords: Iterable[str] = RULE_KEYWORDS) -> DataFrame:
    """Records whose lower-cased text contains each keyword, one row per keyword.

    One pass: a conditional count per keyword and a total in a single
    aggregate, then unpivoted.  ``flagged_share`` divides by all records.
    """
    kws = list(keywords)
    lowered = F.lower(F.col("text"))
    aggs = [F.count_if(F.coalesce(lowered.contains(k), F.lit(False))).alias(f"k{i}")
            for i, k in enumerate(kws)]
    totals = events.agg(F.count(F.lit(1)).alias("total"), *aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(k).alias("keyword"), F.col(f"k{i}").alias("records"))
        for i, k in enumerate(kws)
    ])).alias("hit")
    return totals.select("total", stacked).select(
        "hit.keyword", "hit.records",
        F.coalesce(F.try_divide(F.col("hit.records"), F.col("total")), F.lit(0.0))
        .cast("double").alias("flagged_share"),
    )


def keyword_label_quality(
    examples: DataFrame, keywords: Iterable[str] = RULE_KEYWORDS,
    text: str = "comment_text", label: str = "label",
) -> DataFrame:
    """How well each rule keyword separates toxic from clean labelled comments.

    Per keyword: ``comments`` whose lower-cased text contains it, ``toxic``
    among them, ``precision`` (toxic / comments) and ``recall`` (toxic / all
    toxic comments), both 0.0 on a zero denominator.  ``sole_comments`` and
    ``sole_toxic`` count the comments no other keyword matches: the flags
    that removing this keyword from the rule would take away.

    One aggregate with four conditional counts per keyword, reduced
    map-side, then unpivoted to one row per keyword; null text matches none.
    """
    kws = list(keywords)
    lowered = F.lower(F.col(text))
    hits = [F.coalesce(lowered.contains(k.lower()), F.lit(False)) for k in kws]
    matched = None
    for h in hits:
        one = F.when(h, F.lit(1)).otherwise(F.lit(0))
        matched = one if matched is None else matched + one
    sole = (matched == F.lit(1)) if matched is not None else F.lit(False)
    toxic = F.coalesce(F.col(label) == F.lit(1), F.lit(False))
    aggs = []
    for i, h in enumerate(hits):
        aggs += [
            F.count_if(h).alias(f"c{i}"), F.count_if(h & toxic).alias(f"t{i}"),
            F.count_if(h & sole).alias(f"s{i}"), F.count_if(h & sole & toxic).alias(f"st{i}"),
        ]
    totals = examples.agg(F.count_if(toxic).alias("toxic_total"), *aggs)
    stacked = F.explode(F.array(*[
        F.struct(
            F.lit(k).alias("keyword"), F.col(f"c{i}").alias("comments"),
            F.col(f"t{i}").alias("toxic"), F.col(f"s{i}").alias("sole_comments"),
            F.col(f"st{i}").alias("sole_toxic"),
        )
        for i, k in enumerate(kws)
    ])).alias("kw")

    def rate(num: str, den: str):
        return F.coalesce(F.try_divide(F.col(num), F.col(den)), F.lit(0.0)).cast("double")

    return totals.select("toxic_total", stacked).select(
        "kw.keyword", "kw.comments", "kw.toxic",
        rate("kw.toxic", "kw.comments").alias("precision"),
        rate("kw.toxic", "toxic_total").alias("recall"),
        "kw.sole_comments", "kw.sole_toxic",
    )


def unscored_events(
    events: DataFrame, verdicts: DataFrame,
    scorers: Iterable[str] = (RULE_MODEL_VERSION, TUNED_MODEL_VERSION),
) -> DataFrame:
    """Valid events that a scorer version has no verdict for, one row each.

    ``events`` are parsed raw events and ``verdicts`` the typed verdict
    fields.  Every valid event id is reduced to its first delivery, paired
    with each expected scorer version, and anti-joined with the distinct
    (event_id, model_version) pairs of the verdict log.  Both sides are
    unique on the join key after their aggregations, which Spark computes
    partially before the shuffle, so an event delivered or scored many times
    cannot skew the join.
    """
    first = first_deliveries(events)
    expected = first.select(
        F.explode(F.array(*[F.lit(v) for v in scorers])).alias("scorer"), *first.columns,
    )
    scored = (
        verdicts.where(F.col("event_id").isNotNull() & F.col("model_version").isNotNull())
        .select("event_id", F.col("model_version").alias("scorer"))
        .distinct()
    )
    return expected.join(scored, ["event_id", "scorer"], "left_anti").select(
        "scorer", "event_id", "partition", "offset", "kafka_timestamp", "created_at", "content_id",
    )


def flagged_content_top(verdicts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` content items with the most flagged events, ranked from 1.

    Ties on the count go to the smaller content id (code point order);
    items with no flagged event are not listed.  The top-n runs as a
    distributed take-ordered on the per-item counts.
    """
    per_item = (
        verdicts.where(F.col("content_id").isNotNull())
        .groupBy("content_id")
        .agg(
            F.sum(F.when(F.col("prediction") == 1, 1).otherwise(0)).cast("bigint").alias("flagged_events"),
            F.count(F.lit(1)).alias("events"),
        )
        .where(F.col("flagged_events") > 0)
    )
    top = per_item.orderBy(F.desc("flagged_events"), F.asc("content_id")).limit(n)
    w = Window.orderBy(F.desc("flagged_events"), F.asc("content_id"))
    return top.select(
        F.row_number().over(w).alias("rank"), "content_id", "flagged_events", "events",
    )


def distinct_content_per_day(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Records and approximate distinct content ids per UTC day of record time.

    HyperLogLog++ with relative standard deviation ``rsd``; the sketch is
    merged across partitions, so memory stays fixed whatever the volume.
    """
    return (
        events.where(F.col("content_id").isNotNull())
        .groupBy(utc_day("kafka_timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.approx_count_distinct("content_id", rsd).alias("distinct_content"),
        )
    )


def partition_end_offsets(*logs: DataFrame) -> DataFrame:
    """Per topic partition: records, offset range, next offset and time range."""
    cols = ("topic", "partition", "offset", "timestamp")
    union = None
    for log in logs:
        part = log.select(*cols)
        union = part if union is None else union.unionByName(part)
    return (
        union.groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.min("timestamp").alias("min_ts"),
            F.max("timestamp").alias("max_ts"),
        )
        .select(
            "topic", "partition", "records", "min_offset", "max_offset",
            (F.col("max_offset") + 1).alias("end_offset"), "min_ts", "max_ts",
        )
    )


def verdict_counts_by_hour(fields: DataFrame) -> DataFrame:
    """Verdicts, flags and decisions per UTC hour of record time and scorer version."""
    return (
        fields.groupBy(utc_hour("kafka_timestamp").alias("hour"), "model_version")
        .agg(
            F.count(F.lit(1)).alias("verdicts"),
            F.count_if(F.col("prediction") == 1).alias("flagged"),
            F.count_if(F.col("decision") == 1).alias("decided"),
        )
    )


def score_drift_by_day(fields: DataFrame, model_version: str = TUNED_MODEL_VERSION) -> DataFrame:
    """Daily mean probability, prediction rate and decision rate of model verdicts."""
    scored = fields.where(
        (F.col("model_version") == F.lit(model_version))
        & F.col("prob_toxic").isNotNull() & F.col("processed_ts").isNotNull()
    )

    def rate(c: str):
        return F.avg(F.when(F.col(c) == 1, F.lit(1.0)).otherwise(F.lit(0.0)))

    return (
        scored.groupBy(utc_day("processed_ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("verdicts"),
            F.avg("prob_toxic").alias("mean_prob"),
            rate("prediction").alias("prediction_rate"),
            rate("decision").alias("decision_rate"),
        )
    )


def keyword_precision_by_day(
    fields: DataFrame, model_version: str = TUNED_MODEL_VERSION,
) -> DataFrame:
    """Daily precision of the keyword rule measured against the model.

    Over the model's verdicts with text and a decision, per UTC processing
    day: verdicts, texts the rule flags, flagged texts the model also decides
    toxic, texts the model decides toxic that the rule misses, and
    ``rule_precision`` = agreed / rule-flagged (0.0 when the rule flags
    nothing).  A falling precision means the keyword list has drifted from
    what the model sees as toxic.
    """
    scored = fields.where(
        (F.col("model_version") == F.lit(model_version))
        & F.col("text").isNotNull() & F.col("decision").isNotNull()
        & F.col("processed_ts").isNotNull()
    )
    rule = keyword_rule("text") == 1
    decided = F.col("decision") == 1
    return (
        scored.groupBy(utc_day("processed_ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("verdicts"),
            F.count_if(rule).alias("rule_flagged"),
            F.count_if(rule & decided).alias("agreed"),
            F.count_if(~rule & decided).alias("rule_missed"),
        )
        .withColumn(
            "rule_precision",
            F.coalesce(F.try_divide(F.col("agreed").cast("double"), F.col("rule_flagged")),
                       F.lit(0.0)),
        )
    )


def latency_summary(fields: DataFrame) -> DataFrame:
    """Exact latency statistics per scorer version (null version is a group).

    The log is read once, for a table of how often each latency occurs.  Every
    statistic comes from that table; the lower median by an exact
    range-partitioned scan, so no version's latencies are collected into one task.
    """
    rows = fields.where(F.col("latency_ms").isNotNull())
    counts = saved_table(rows.groupBy("model_version", "latency_ms").agg(F.count(F.lit(1)).alias("n")), "latency-counts")
    stats = counts.groupBy("model_version").agg(
        F.sum("n").alias("verdicts"),
        F.min("latency_ms").alias("min_ms"),
        F.max("latency_ms").alias("max_ms"),
        (F.sum(F.col("latency_ms").cast("double") * F.col("n")) / F.sum("n")).alias("mean_ms"),
        F.sum(F.when(F.col("latency_ms") < 0, F.col("n")).otherwise(0)).alias("negative_count"),
    )
    median = lower_median(counts, "model_version", "latency_ms").withColumnRenamed(
        "median", "median_ms",
    )
    return stats.join(median, stats["model_version"].eqNullSafe(median["model_version"]), "left").select(
        stats["model_version"], "verdicts", "min_ms", "max_ms", "mean_ms",
        F.col("median_ms").cast("bigint").alias("median_ms"), "negative_count",
    )


def latency_percentiles_approx(fields: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 latency per scorer version.

    ``percentile_approx`` merges Greenwald-Khanna summaries across partitions;
    the rank error is at most ``n / accuracy``, and each value returned is a
    latency that occurs in the group.
    """
    rows = fields.where(F.col("latency_ms").isNotNull())
    return rows.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("verdicts"), _latency_sketch(accuracy),
    ).select("model_version", "verdicts", *_sketch_percentiles())


def latency_by_hour(fields: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95, p99 and exact maximum latency per scorer version
    and UTC hour of processing, to find the hours where scoring fell behind.

    Verdicts without a latency or a processing time are left out.  Each
    (version, hour) group is a mergeable sketch built partially before the
    shuffle, so a busy hour costs no more memory than a quiet one.
    """
    rows = fields.where(F.col("latency_ms").isNotNull() & F.col("processed_ts").isNotNull())
    return rows.groupBy("model_version", utc_hour("processed_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("verdicts"), _latency_sketch(accuracy),
        F.max("latency_ms").alias("max_ms"),
    ).select("model_version", "hour", "verdicts", *_sketch_percentiles(), "max_ms")


def _latency_sketch(accuracy: int):
    return F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy).alias("q")


def _sketch_percentiles() -> list:
    return [F.col("q")[i].cast("bigint").alias(name) for i, name in enumerate(("p50", "p95", "p99"))]
