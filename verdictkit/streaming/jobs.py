"""Structured Streaming jobs: rule scoring, model scoring, hourly flag counts
and the current-verdict table.

The scoring jobs are stateless append-mode streams: every micro-batch parses
its records once, scores them with built-in expressions (or a loaded MLlib
pipeline, which is JVM code) and appends keyed JSON verdicts to the sink, with
no shuffle.  Each job keeps its own checkpoint, so a restart resumes where the
last committed batch ended: a folder holds each batch exactly once, a broker at
least once.

Sources and sinks are topics of a broker or folders of Parquet files in the
log-record shape (:mod:`verdictkit.sources.topics`); a path stands for a folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from verdictkit.config import VERDICT_TOPIC
from verdictkit.functions import keyword_rule, utc_hour
from verdictkit.operators import events as ev
from verdictkit.operators import verdicts as vd
from verdictkit.operators.models import score
from verdictkit.sources.logs import read_log_stream
from verdictkit.sources.topics import FolderTopic, Topic, as_topic
from verdictkit.streaming.tables import merge_into, read_merged


def rule_verdict_records(log_stream: DataFrame) -> DataFrame:
    """Keyed JSON rule verdicts, one per incoming record, stamped with batch time."""
    verdicts = vd.rule_verdicts(ev.parse_events(log_stream))
    enc = vd.encode_rule_verdicts(verdicts)
    return enc.select(
        F.col("out_key").cast("binary").alias("key"), F.col("out_value").cast("binary").alias("value"),
        F.lit(VERDICT_TOPIC).alias("topic"),
    )


def model_verdict_records(log_stream: DataFrame, model: PipelineModel) -> DataFrame:
    """Keyed JSON model verdicts for valid incoming events."""
    valid = ev.valid_events(ev.parse_events(log_stream)).withColumnRenamed("text", "comment_text")
    scored = score(model, valid).withColumnRenamed("comment_text", "text")
    verdicts = vd.model_verdicts(scored.withColumn("prediction", F.col("prediction").cast("int")))
    enc = vd.encode_model_verdicts(verdicts)
    return enc.select(
        F.col("out_key").cast("binary").alias("key"), F.col("out_value").cast("binary").alias("value"),
        F.lit(VERDICT_TOPIC).alias("topic"),
    )


def start_rule_scoring(
    spark: SparkSession, source: Topic | str, sink: Topic | str, checkpoint: str,
    available_now: bool = False, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Score the log ``source`` from its earliest record into ``sink``.

    Runs until stopped, or until the backlog is done with ``available_now``.
    """
    topic = as_topic(source)
    stream = topic.stream(spark, max_files_per_trigger) if isinstance(topic, FolderTopic) else topic.stream(spark)
    return as_topic(sink).start(rule_verdict_records(stream), checkpoint, "rule_scoring", available_now)


def _has_files(spark: SparkSession, path: str) -> bool:
    try:
        return bool(spark.read.text(path).inputFiles())
    except AnalysisException:
        return False


def _start_from_latest(
    spark: SparkSession, source: Topic | str, sink: Topic | str, checkpoint: str, started: str, available_now: bool,
    name: str, records: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Start a job that leaves out what its log holds at the first start.

    A broker is read from its latest position.  On a folder, the first start
    runs the job for exactly one batch with every record filtered out, so the
    job's own checkpoint knows which files are old; files delivered later count
    as new whatever their modification time.  Whether that batch is committed
    is all that later starts go by, so a start that was interrupted anywhere
    loses nothing: an open batch is repeated with its own files only.  A log
    without any file has no such batch; then a mark in the folder ``started``
    says that everything to come is new.
    """
    topic, out = as_topic(source), as_topic(sink)
    if not isinstance(topic, FolderTopic):
        return out.start(records(topic.stream(spark, "latest")), checkpoint, name, available_now)
    stream = topic.stream(spark)
    if not _has_files(spark, f"{checkpoint}/commits") and not _has_files(spark, started):
        if _has_files(spark, topic.path) or _has_files(spark, f"{checkpoint}/offsets"):
            nothing = records(stream.where(F.col("offset") < F.lit(-(2**62))))
            (nothing.writeStream.format("noop").option("checkpointLocation", checkpoint).queryName(name)
             .trigger(once=True).start().awaitTermination())
        else:
            spark.sql("SELECT current_timestamp() AS at").write.mode("overwrite").parquet(started)
    return out.start(records(stream), checkpoint, name, available_now)


def start_from_latest_rule_scoring(
    spark: SparkSession, source: Topic | str, sink: Topic | str, checkpoint: str, positions: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Score only records that arrive after the first start, valid events only.

    Rows are ``partition, offset, event_id, content_id, text, prediction``.
    """

    def rows(stream: DataFrame) -> DataFrame:
        return ev.valid_events(ev.parse_events(stream)).select(
            "partition", "offset", "event_id", "content_id", "text",
            keyword_rule("text").alias("prediction"),
        )

    return _start_from_latest(
        spark, source, sink, checkpoint, positions, available_now, "from_latest_scoring", rows)


def start_model_scoring(
    spark: SparkSession, source: Topic | str, sink: Topic | str, checkpoint: str, model_path: str,
    positions: str, available_now: bool = False,
) -> StreamingQuery:
    """Score new valid events with the saved classifier, loaded once at start."""
    model = PipelineModel.load(model_path)
    return _start_from_latest(
        spark, source, sink, checkpoint, positions, available_now, "model_scoring",
        lambda stream: model_verdict_records(stream, model))


def read_verdict_sink(spark: SparkSession, sink: Topic | str) -> DataFrame:
    """The verdict records a scoring job wrote, parsed back into typed columns."""
    recs = as_topic(sink).read(spark)
    fields = F.from_json(F.col("value").cast("string"), vd.VERDICT_SCHEMA)
    return recs.select(F.col("key").cast("string").alias("key"), fields.alias("v")).select(
        "key", "v.event_id", "v.created_at", "v.content_id", "v.text", "v.prediction",
        "v.decision", "v.prob_toxic", "v.model_version",
        F.col("v.processed_at").try_cast("timestamp").alias("processed_at"), "v.latency_ms",
    )


def _write_version(df: DataFrame, table: str, batch_id: int) -> None:
    (df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(table))


def read_latest_version(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest version of a table written by :func:`_write_version`."""
    try:
        versions = spark.read.parquet(table)
    except AnalysisException:
        return None
    last = versions.agg(F.max("batch").alias("m")).first()["m"]
    if last is None:
        return None
    return versions.where(F.col("batch") == last).drop("batch")


def hourly_flag_counts(log_stream: DataFrame) -> DataFrame:
    """Records, flagged records and invalid records per UTC hour of record time."""
    events = ev.parse_events(log_stream)
    invalid = F.col("event_id").isNull() | F.col("text").isNull()
    return events.groupBy(utc_hour("kafka_timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(keyword_rule("text")).cast("bigint").alias("flagged"),
        F.count_if(invalid).alias("invalid"),
    )


def start_hourly_flag_counts(
    spark: SparkSession, source: str, table: str, checkpoint: str, available_now: bool = False,
) -> StreamingQuery:
    """Maintain hourly counts; every batch writes the complete, small table.

    Without a watermark late records still count in their hour; the state
    holds one row per hour of the log's time range.
    """
    counts = hourly_flag_counts(read_log_stream(spark, source))
    writer = (
        counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: _write_version(df, table, batch_id))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_current_verdicts(spark: SparkSession, table: str) -> DataFrame:
    """The newest verdict per content item; a table nothing was written to is empty."""
    return read_merged(spark, table, vd.CURRENT_VERDICT_SCHEMA, vd.newest_verdicts)


def merge_current_verdicts(batch: DataFrame, table: str, batch_id: int, compact_every: int = 100) -> None:
    """Upsert one micro-batch of verdict records into the current-verdict table.

    A batch adds only its own newest verdict per content item; readers take the
    newest of all.  Re-running a batch after a failure rewrites the same rows.
    """
    merge_into(table, vd.newest_verdicts(vd.verdict_fields(batch)), vd.newest_verdicts, batch_id, compact_every)


def start_current_verdicts(
    spark: SparkSession, source: str, table: str, checkpoint: str,
    available_now: bool = False, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the newest verdict per content item as verdict records arrive."""
    stream = read_log_stream(spark, source, max_files_per_trigger)
    writer = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: merge_current_verdicts(df, table, batch_id))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
