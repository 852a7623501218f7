"""Comparing what arrived with what the scorers wrote, and closing the gaps.

The keyword scorer owes a verdict to every event with an id, the model scorer
to every event with an id and a text.  Both logs are brought into one shape and
matched in a single aggregation by scorer and event, which Spark reduces before
the shuffle.  So an event that was delivered or scored very often never lands
whole in one task, and no text is shuffled.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdictkit.config import RULE_MODEL_VERSION, TUNED_MODEL_VERSION
from verdictkit.functions import decode_utf8, parse_json_object_fields
from verdictkit.operators import verdicts as vd
from verdictkit.operators.events import parse_events
from verdictkit.operators.models import score
from verdictkit.session import saved_table

SCORERS = (RULE_MODEL_VERSION, TUNED_MODEL_VERSION)
_WRITTEN_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("event_id", "model_version")])
_POSITION = ("kafka_timestamp", "partition", "offset")


def due_verdicts(events: DataFrame) -> DataFrame:
    """``model_version, event_id`` and position of every parsed event that a scorer owes a verdict."""
    scorers = F.when(F.col("text").isNull(), F.array(F.lit(RULE_MODEL_VERSION))).otherwise(F.array(*map(F.lit, SCORERS)))
    return events.where("event_id is not null").select(F.explode(scorers).alias("model_version"), "event_id", *_POSITION)


def written_verdicts(log: DataFrame) -> DataFrame:
    """``model_version, event_id, kafka_timestamp`` of every record that one of the scorers wrote."""
    fields = parse_json_object_fields(decode_utf8("value"), _WRITTEN_SCHEMA)
    found = log.select(F.inline(F.array(fields)), F.col("timestamp").alias("kafka_timestamp"))
    return found.where(F.col("event_id").isNotNull() & F.col("model_version").isin(*SCORERS))


def _matched(due: DataFrame, written: DataFrame, *counts: Column) -> DataFrame:
    sides = due.withColumn("is_due", F.lit(True)).unionByName(written.withColumn("is_due", F.lit(False)), allowMissingColumns=True)
    return sides.groupBy("model_version", "event_id").agg(*counts)


def reconcile(due: DataFrame, written: DataFrame) -> DataFrame:
    """How often each event arrived and was scored, when first, and whether that fits.

    ``status`` is ``unknown_event`` if the event never arrived, ``unscored`` if
    no verdict was written, ``incomplete`` or ``repeated`` if there are fewer or
    more verdicts than deliveries, else ``complete``.
    """
    is_due, time = F.col("is_due"), F.col("kafka_timestamp")
    found = _matched(
        due, written, F.count_if(is_due).alias("deliveries"), F.count_if(~is_due).alias("verdicts"),
        F.min(F.when(is_due, time)).alias("first_delivery"), F.min(F.when(~is_due, time)).alias("first_verdict"),
    )
    deliveries, verdicts = F.col("deliveries"), F.col("verdicts")
    status = (
        F.when(deliveries == 0, "unknown_event").when(verdicts == 0, "unscored").when(verdicts < deliveries, "incomplete")
        .when(verdicts > deliveries, "repeated").otherwise("complete")
    )
    delay = F.unix_millis("first_verdict") - F.unix_millis("first_delivery")
    return found.withColumns({"delay_ms": delay, "status": status})


def missing_verdicts(due: DataFrame, written: DataFrame) -> DataFrame:
    """``model_version, partition, offset`` of the first delivery of every event without a verdict."""
    first = F.min(F.when(F.col("is_due"), F.struct(*_POSITION))).alias("first")
    found = _matched(due, written, first, F.bool_and("is_due").alias("unscored"))
    return found.where("unscored").select("model_version", "first.partition", "first.offset")


def backfilled_verdicts(log: DataFrame, written: DataFrame, model: PipelineModel, processed_at: Column) -> DataFrame:
    """Verdicts of all events in ``log`` that lack one in ``written``, as both scorers give them.

    The gaps are found first; then only the records that fill them are parsed
    and scored.
    """
    missing = saved_table(missing_verdicts(due_verdicts(parse_events(log)), written), "missing-verdicts")

    def lacking(scorer: str) -> DataFrame:
        gaps = missing.where(F.col("model_version") == scorer).select("partition", "offset")
        return parse_events(log.join(gaps, ["partition", "offset"], "left_semi"))

    by_rule = vd.rule_verdicts(lacking(RULE_MODEL_VERSION), processed_at)
    scored = score(model, lacking(TUNED_MODEL_VERSION).withColumnRenamed("text", "comment_text"))
    by_model = vd.model_verdicts(scored.withColumnRenamed("comment_text", "text"), processed_at)
    columns = [
        "model_version", "event_id", "partition", "offset", "created_at", "content_id", "text", "prediction", "decision",
        "prob_toxic", "processed_at", "latency_ms",
    ]
    return by_rule.unionByName(by_model, allowMissingColumns=True).select(*columns)


def verdict_records(verdicts: DataFrame, topic: str) -> DataFrame:
    """Keyed JSON log records of verdicts of both scorers; null fields are left out."""
    encoded = vd.encode_model_verdicts(verdicts)
    return encoded.select(
        F.col("out_key").cast("binary").alias("key"), F.col("out_value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"), F.current_timestamp().alias("timestamp"),
    )
