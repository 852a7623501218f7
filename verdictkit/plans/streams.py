"""Streaming jobs run to completion over the logs: each starts a stream with
a fresh checkpoint and sink under the session's checkpoint folder, processes
the available records (``availableNow``) and returns what the sink holds.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from verdictkit.plans.common import RAW_EVENTS_CTE, duck_rule, table_path
from verdictkit.session import use_utc, work_dir
from verdictkit.streaming import bursts as br
from verdictkit.streaming import jobs as sj

STREAM_RULE_COLUMNS = (
    "key", "event_id", "created_at", "content_id", "text", "prediction", "model_version",
    "processed_at", "latency_ms",
)


def run_rule_scoring(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Score ``source`` into ``folder``/sink (checkpoint ``folder``/checkpoint)."""
    q = sj.start_rule_scoring(
        spark, source, os.path.join(folder, "sink"), os.path.join(folder, "checkpoint"),
        available_now=True,
    )
    q.awaitTermination()
    return sj.read_verdict_sink(spark, os.path.join(folder, "sink")).select(*STREAM_RULE_COLUMNS)


def stream_rule_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log streamed from its earliest record through the rule scorer."""
    use_utc(spark)
    return run_rule_scoring(spark, table_path(data_dir, "raw_log"), work_dir(spark, "rule_stream"))


def stream_flag_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly records, flagged and invalid counts kept by a streaming aggregation."""
    use_utc(spark)
    folder = work_dir(spark, "hourly_counts")
    table = os.path.join(folder, "table")
    q = sj.start_hourly_flag_counts(
        spark, table_path(data_dir, "raw_log"), table, os.path.join(folder, "checkpoint"),
        available_now=True,
    )
    q.awaitTermination()
    latest = sj.read_latest_version(spark, table)
    if latest is None:
        return spark.createDataFrame([], "hour timestamp, records bigint, flagged bigint, invalid bigint")
    return latest.select("hour", "records", "flagged", "invalid")


def current_verdicts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-verdict table maintained by a streaming upsert of the verdict log."""
    use_utc(spark)
    folder = work_dir(spark, "current_verdicts")
    table = os.path.join(folder, "table")
    q = sj.start_current_verdicts(
        spark, table_path(data_dir, "verdict_log"), table, os.path.join(folder, "checkpoint"),
        available_now=True,
    )
    q.awaitTermination()
    return sj.read_current_verdicts(spark, table)


def stream_flagged_bursts(spark: SparkSession, data_dir: str, gap_seconds: int = br.GAP_SECONDS) -> DataFrame:
    """Bursts of flagged events per content item, followed through the raw log as a stream."""
    use_utc(spark)
    folder = work_dir(spark, "flagged_bursts")
    table = os.path.join(folder, "table")
    br.start_burst_tracking(
        spark, table_path(data_dir, "raw_log"), table, os.path.join(folder, "checkpoint"), gap_seconds, available_now=True,
    ).awaitTermination()
    return br.read_bursts(spark, table, gap_seconds)


STREAM_FLAGGED_BURSTS_SQL = f"""
WITH {RAW_EVENTS_CTE},
used AS (
  SELECT content_id, event_id, kafka_timestamp AS ts FROM events WHERE {duck_rule('text')} = 1 AND content_id IS NOT NULL
),
marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY content_id ORDER BY ts) > INTERVAL 30 MINUTE, true) AS opens FROM used
),
numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY content_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS burst FROM marked
)
SELECT content_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS flagged_records,
       count(DISTINCT event_id) AS distinct_events
FROM numbered GROUP BY content_id, burst
"""
