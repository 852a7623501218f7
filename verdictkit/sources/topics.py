"""Topics in one interface, whether a broker or a folder holds them.

Jobs read, publish and stream through a topic without knowing where it lives.
A broker is reached by Spark's Kafka connector; without one, a topic is a
folder of Parquet files in the same record shape.  A topic that does not exist
yet reads as empty in both batch and stream.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from hashlib import sha256

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.readwriter import DataStreamWriter

from verdictkit.session import work_dir
from verdictkit.sources import logs

BROKER = "kafka://"
_UNKNOWN_TOPIC = "UnknownTopicOrPartition"


def tail_ranges(log: DataFrame, topic: str, n: int) -> DataFrame:
    """``topic, partition, start_offset, end_offset`` of the last ``n`` offsets of a topic's partitions.

    The end is the offset that will be written next.  Offsets need not be
    dense, so a range may hold fewer than ``n`` records.
    """
    ends = log.where(F.col("topic") == topic).groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    return ends.select("topic", "partition", F.greatest(F.col("end_offset") - n, F.lit(0).cast("long")).alias("start_offset"), "end_offset")


def _run(writer: DataStreamWriter, checkpoint: str, name: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint).queryName(name)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


@dataclass(frozen=True)
class FolderTopic:
    """A topic kept as Parquet files under ``path``."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """All records of the topic so far."""
        found = logs.read_log(spark, self.path, logs.LOG_SCHEMA)
        return found.select(*[c.split()[0] for c in logs.LOG_SCHEMA.split(", ")])

    def tail(self, spark: SparkSession, n: int) -> DataFrame:
        """The records in the last ``n`` offsets of each partition."""
        log = self.read(spark)
        ranges = [r for topic in log.select("topic").distinct().collect() for r in tail_ranges(log, topic[0], n).collect()]
        wanted = [
            (F.col("topic") == r["topic"]) & (F.col("partition") == r["partition"]) & (F.col("offset") >= r["start_offset"]) for r in ranges
        ]
        return log.where(F.lit(False) if not wanted else F.exists(F.array(*wanted), lambda hit: hit))

    def stream(self, spark: SparkSession, max_files_per_trigger: int | None = None) -> DataFrame:
        """The topic as a stream from its earliest record."""
        try:
            return logs.read_log_stream(spark, self.path, max_files_per_trigger)
        except PySparkException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            self.append(spark.createDataFrame([], logs.LOG_SCHEMA))
            return logs.read_log_stream(spark, self.path, max_files_per_trigger)

    def append(self, records: DataFrame) -> None:
        """Add a batch of records."""
        self._write(records, f"batch-{uuid.uuid4().hex[:12]}", 0)

    def _write(self, records: DataFrame, writer: str, batch: int) -> None:
        (records.withColumns({"writer": F.lit(writer), "batch": F.lit(batch)}).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("writer", "batch").parquet(self.path))

    def start(self, records: DataFrame, checkpoint: str, name: str, available_now: bool = False) -> StreamingQuery:
        """Write a stream into the topic, each record once.

        A micro-batch has a folder of its own, named by the job's checkpoint and
        the batch, which a repeated batch replaces.  So several jobs, and
        batches of records, can write to one topic.
        """
        writer = f"stream-{sha256(checkpoint.encode()).hexdigest()[:12]}"
        written = records.writeStream.foreachBatch(lambda batch, batch_id: self._write(batch, writer, batch_id))
        return _run(written, checkpoint, name, available_now)


@dataclass(frozen=True)
class BrokerTopic:
    """A topic of a Kafka broker (needs the ``spark-sql-kafka-0-10`` package)."""

    servers: str
    name: str

    def read(self, spark: SparkSession, starting_offsets: str = "earliest") -> DataFrame:
        """All records up to now, or those from given offsets on."""
        found = logs.read_kafka_snapshot(spark, self.servers, self.name, starting_offsets)
        try:
            found.limit(1).count()
        except PySparkException as error:
            if _UNKNOWN_TOPIC not in str(error):
                raise
            return spark.createDataFrame([], logs.LOG_SCHEMA)
        return found

    def end_offsets(self, spark: SparkSession) -> dict[int, int]:
        """The next offset of each partition, found without reading a record.

        A stream that starts at the latest position reports it after its first,
        empty batch.
        """
        latest = logs.read_kafka_stream(spark, self.servers, self.name, "latest")
        query = _run(latest.writeStream.format("noop"), work_dir(spark, "end-offsets"), f"ends of {self.name}", True)
        query.awaitTermination()
        return reported_ends(query.lastProgress, self.name)

    def tail(self, spark: SparkSession, n: int) -> DataFrame:
        """The records in the last ``n`` offsets of each partition."""
        ends = self.end_offsets(spark)
        if not ends:
            return spark.createDataFrame([], logs.LOG_SCHEMA)
        return self.read(spark, logs.tail_offsets(self.name, {p: end - 1 for p, end in ends.items()}, n))

    def stream(self, spark: SparkSession, starting_offsets: str = "earliest") -> DataFrame:
        """The topic as a stream; the start matters only while a job has no checkpoint."""
        return logs.read_kafka_stream(spark, self.servers, self.name, starting_offsets)

    def append(self, records: DataFrame) -> None:
        """Add a batch of records, acknowledged by all replicas."""
        records.select("key", "value").write.format("kafka").options(**self.delivery()).save()

    def start(self, records: DataFrame, checkpoint: str, name: str, available_now: bool = False) -> StreamingQuery:
        """Write a stream into the topic; after a failure a batch may be written twice."""
        writer = records.select("key", "value").writeStream.format("kafka").options(**self.delivery())
        return _run(writer, checkpoint, name, available_now)

    def delivery(self) -> dict[str, str]:
        """The options that records are written with."""
        return logs.kafka_producer_options(self.servers, self.name)


Topic = FolderTopic | BrokerTopic


def reported_ends(progress: Mapping | None, topic: str) -> dict[int, int]:
    """End offsets by partition from the progress report of a stream on one topic."""
    source = progress["sources"][0] if progress and progress["sources"] else {}
    found = source.get("endOffset") or {}
    found = json.loads(found) if isinstance(found, str) else found
    return {int(partition): int(end) for partition, end in found.get(topic, {}).items()}


def topic_at(place: str, name: str) -> Topic:
    """A topic of a broker, ``kafka://host:port,...``, or of a folder that holds topics."""
    return BrokerTopic(place[len(BROKER):], name) if place.startswith(BROKER) else FolderTopic(os.path.join(place, name))


def as_topic(topic: Topic | str) -> Topic:
    """A topic, or the one that a folder's path stands for."""
    return FolderTopic(topic) if isinstance(topic, str) else topic
