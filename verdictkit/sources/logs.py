"""Topic logs as tables and streams: Kafka when a broker is given, files otherwise.

A log record has Kafka's shape: ``key binary, value binary, topic string,
partition int, offset bigint, timestamp timestamp``.  The moderation jobs read
and write that shape either through Spark's Kafka connector (which needs the
``spark-sql-kafka-0-10`` package on the classpath) or through Parquet folders
holding the same columns, which is how snapshots of the logs are stored and
how the jobs are exercised without a broker.
"""

from __future__ import annotations

import json
import os
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

LOG_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
)


def read_log(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """A snapshot of a log stored as Parquet records; a topic without a folder has none."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts for a folder or a single file.

    The file source watches folders; a single local Parquet file is named by a
    glob that matches only that file.
    """
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return os.path.join(folder, f"{name[:-1]}[{name[-1]}]")
    return path


def read_log_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A log stored as Parquet files, read as a stream from its earliest file."""
    # By default files a week older than the newest one would be passed over.
    reader: DataStreamReader = spark.readStream.schema(LOG_SCHEMA).option("maxFileAge", "3650d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_source_path(path))


def kafka_source_options(
    servers: str, topic: str, starting_offsets: str = "earliest",
    extra: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Options of Spark's Kafka source for one topic.

    ``starting_offsets`` is ``earliest`` (replay the backlog), ``latest``
    (only new records) or Kafka's per-partition JSON form; it applies only
    when the query has no checkpoint yet.
    """
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    opts.update(extra or {})
    return opts


def read_kafka_stream(
    spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
    extra: Mapping[str, str] | None = None,
) -> DataFrame:
    """A topic as a stream of log records (needs the Kafka connector)."""
    opts = kafka_source_options(servers, topic, starting_offsets, extra)
    return spark.readStream.format("kafka").options(**opts).load()


def tail_offsets(topic: str, last_offsets: Mapping[int, int], n: int) -> str:
    """Starting offsets, in Kafka's JSON form, of the last ``n`` offsets of each partition."""
    starts = {str(p): max(0, last - n + 1) for p, last in sorted(last_offsets.items())}
    return json.dumps({topic: starts})


def read_kafka_snapshot(
    spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
) -> DataFrame:
    """A bounded read of every partition up to the current end; commits nothing.

    Per-partition ``starting_offsets`` (see :func:`tail_offsets`) limit the read
    to a tail instead of scanning the whole topic.
    """
    opts = kafka_source_options(servers, topic, starting_offsets)
    opts["endingOffsets"] = "latest"
    return spark.read.format("kafka").options(**opts).load()


def kafka_producer_options(
    servers: str, topic: str, acks: str = "all", linger_ms: int = 10,
) -> dict[str, str]:
    """Options of Spark's Kafka sink: acknowledgement from all replicas, 10 ms linger."""
    return {
        "kafka.bootstrap.servers": servers,
        "topic": topic,
        "kafka.acks": acks,
        "kafka.linger.ms": str(linger_ms),
    }


def as_log_records(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Keep key and value as UTF-8 bytes, the columns a log sink writes."""
    return df.select(
        F.col(key).cast("binary").alias("key"), F.col(value).cast("binary").alias("value"),
    )
