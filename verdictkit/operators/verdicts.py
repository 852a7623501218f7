"""Verdicts: rule and model scoring, verdict encoding, parsing and merging."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdictkit.config import (
    DECISION_THRESHOLD, MODEL_VERDICT_FIELDS, RULE_KEYWORDS, RULE_MODEL_VERSION,
    RULE_VERDICT_FIELDS, TUNED_MODEL_VERSION,
)
from verdictkit.functions import (
    VERDICT_SCHEMA, decode_key, decode_utf8, encode_json, keyword_rule, latency_ms_millis,
    latency_ms_whole_seconds, parse_iso_instant, parse_json_object_fields,
)

RULE_VERDICT_COLUMNS = (
    "partition", "offset", "event_id", "created_at", "content_id", "text",
    "prediction", "model_version", "processed_at", "latency_ms",
)


def rule_verdicts(
    events: DataFrame,
    processed_at: Column | None = None,
    keywords: Iterable[str] = RULE_KEYWORDS,
    model_version: str = RULE_MODEL_VERSION,
) -> DataFrame:
    """Keyword verdict of every parsed event; nothing is filtered.

    ``prediction`` is the keyword rule; ``processed_at`` defaults to the
    micro-batch (or query) time; ``latency_ms`` counts whole seconds of both
    instants times 1000 and is null when the creation time is unparsable.
    Malformed records keep their null fields and get prediction 0.
    """
    now = processed_at if processed_at is not None else F.current_timestamp()
    return (
        events
        .withColumn("prediction", keyword_rule("text", keywords))
        .withColumn("model_version", F.lit(model_version))
        .withColumn("processed_at", now)
        .withColumn(
            "latency_ms",
            latency_ms_whole_seconds("processed_at", parse_iso_instant("created_at")),
        )
    )


def decide(prob: Column | str, threshold: float = DECISION_THRESHOLD) -> Column:
    """1 when the class-1 probability reaches the threshold (inclusive), else 0."""
    p = F.col(prob) if isinstance(prob, str) else prob
    return F.when(p >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def model_verdicts(
    scored: DataFrame,
    processed_at: Column | None = None,
    threshold: float = DECISION_THRESHOLD,
    model_version: str = TUNED_MODEL_VERSION,
    prob_col: str = "prob_toxic",
) -> DataFrame:
    """Decision, version stamp and millisecond latency for scored events.

    ``scored`` carries the event fields and the class-1 probability;
    ``prediction`` is the classifier's own 0.5 cut, computed from the
    probability when absent, and ``decision`` the served threshold cut.
    """
    now = processed_at if processed_at is not None else F.current_timestamp()
    out = scored
    if "prediction" not in scored.columns:
        out = out.withColumn(
            "prediction", F.when(F.col(prob_col) > F.lit(0.5), F.lit(1)).otherwise(F.lit(0)),
        )
    return (
        out
        .withColumn("prediction", F.col("prediction").cast("int"))
        .withColumn("decision", decide(prob_col, threshold))
        .withColumn("model_version", F.lit(model_version))
        .withColumn("processed_at", now)
        .withColumn(
            "latency_ms", latency_ms_millis("processed_at", parse_iso_instant("created_at")),
        )
    )


def encode_rule_verdicts(verdicts: DataFrame) -> DataFrame:
    """Keyed JSON records of rule verdicts: key is the payload's content id."""
    return verdicts.select(
        *[c for c in ("partition", "offset") if c in verdicts.columns],
        F.col("content_id").alias("out_key"),
        encode_json(list(RULE_VERDICT_FIELDS)).alias("out_value"),
    )


def encode_model_verdicts(verdicts: DataFrame) -> DataFrame:
    """Keyed JSON records of model verdicts, ten fields, integers as integers."""
    fields = [
        F.col(f).cast("int").alias(f) if f in ("prediction", "decision") else F.col(f)
        for f in MODEL_VERDICT_FIELDS
    ]
    return verdicts.select(
        *[c for c in ("partition", "offset") if c in verdicts.columns],
        F.col("content_id").alias("out_key"),
        encode_json(fields).alias("out_value"),
    )


VERDICT_FIELD_COLUMNS = (
    "partition", "offset", "kafka_timestamp", "event_id", "created_at", "content_id", "text",
    "prediction", "decision", "prob_toxic", "model_version", "processed_ts", "latency_ms",
)


def verdict_fields(verdict_log: DataFrame) -> DataFrame:
    """Typed fields of every verdict record, covering both scorer shapes.

    A missing or JSON-null field is null; a payload that is not a JSON object
    gives nulls everywhere; ``processed_ts`` parses ``processed_at``.
    """
    decoded = verdict_log.select(
        "partition", "offset", F.col("timestamp").alias("kafka_timestamp"),
        decode_key("key").alias("key"), decode_utf8("value").alias("value"),
    )
    return decoded.select(
        "partition", "offset", "kafka_timestamp",
        F.inline(F.array(parse_json_object_fields("value", VERDICT_SCHEMA))),
    ).withColumn("processed_ts", parse_iso_instant("processed_at")).select(*VERDICT_FIELD_COLUMNS)


def verdict_union(rule_rows: DataFrame, logged: DataFrame) -> DataFrame:
    """Bag union of fresh rule verdicts and logged verdicts, matched by name.

    Nothing is merged or de-duplicated; a column missing on one side is null.
    """
    cols = (
        "source", "partition", "offset", "event_id", "content_id", "prediction", "decision",
        "prob_toxic", "model_version", "processed_ts", "latency_ms",
    )
    left = rule_rows.withColumn("source", F.lit("raw_log")).withColumn(
        "processed_ts", F.col("processed_at"),
    )
    right = logged.withColumn("source", F.lit("verdict_log"))
    left = left.select(*[c for c in cols if c in left.columns])
    right = right.select(*[c for c in cols if c in right.columns])
    return left.unionByName(right, allowMissingColumns=True).select(
        "source", "partition", "offset", "event_id", "content_id",
        F.col("prediction").cast("int").alias("prediction"),
        F.col("decision").cast("int").alias("decision"),
        F.col("prob_toxic").cast("double").alias("prob_toxic"),
        "model_version", "processed_ts", F.col("latency_ms").cast("bigint").alias("latency_ms"),
    )


def rule_model_agreement(fields: DataFrame, model_version: str = TUNED_MODEL_VERSION) -> DataFrame:
    """Counts of (rule prediction, model prediction, model decision) on scored texts."""
    scored = fields.where(
        (F.col("model_version") == F.lit(model_version))
        & F.col("text").isNotNull() & F.col("prediction").isNotNull()
        & F.col("decision").isNotNull()
    )
    return (
        scored.select(keyword_rule("text").alias("rule_prediction"), "prediction", "decision")
        .groupBy("rule_prediction", "prediction", "decision")
        .agg(F.count(F.lit(1)).alias("verdicts"))
    )


CURRENT_VERDICT_COLUMNS = (
    "content_id", "partition", "offset", "kafka_timestamp", "event_id", "prediction",
    "decision", "prob_toxic", "model_version",
)
CURRENT_VERDICT_SCHEMA = (
    "content_id string, partition int, offset bigint, kafka_timestamp timestamp, event_id string, "
    "prediction int, decision int, prob_toxic double, model_version string"
)


def newest_verdicts(fields: DataFrame) -> DataFrame:
    """The newest verdict per content id, by (record time, partition, offset).

    A ``max`` over an ordered struct, aggregated partially before the shuffle,
    so a content item with a third of all records is reduced map-side.
    Records without a content id are ignored.
    """
    order = ("kafka_timestamp", "partition", "offset")
    rest = [c for c in CURRENT_VERDICT_COLUMNS if c not in order and c != "content_id"]
    newest = F.max(F.struct(*order, *rest)).alias("v")
    return (
        fields.where(F.col("content_id").isNotNull())
        .select(*CURRENT_VERDICT_COLUMNS)
        .groupBy("content_id").agg(newest)
        .select("content_id", *[f"v.{c}" for c in CURRENT_VERDICT_COLUMNS if c != "content_id"])
    )
