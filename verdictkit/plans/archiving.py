"""Keeping the records of the topics (``raw_log``, ``verdict_log``) for good."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdictkit.operators import archive as ar
from verdictkit.plans.common import load
from verdictkit.session import work_dir


def archive_topics(spark: SparkSession, data_dir: str, archive: str | None = None) -> DataFrame:
    """Add the new records of both topics to the archive and describe all that it holds."""
    archive = archive or work_dir(spark, "archive")
    ar.archive_records(load(spark, data_dir, "raw_log").unionByName(load(spark, data_dir, "verdict_log")), archive)
    return ar.archive_summary(ar.read_archive(spark, archive))


ARCHIVE_TOPICS_SQL = """
WITH logs AS (SELECT * FROM raw_log UNION ALL BY NAME SELECT * FROM verdict_log)
SELECT topic, timezone('UTC', "timestamp")::DATE AS day, partition, count(*) AS records,
       min("offset") AS first_offset, max("offset") AS last_offset,
       sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0))::BIGINT AS bytes
FROM logs GROUP BY ALL
"""
