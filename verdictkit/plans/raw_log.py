"""Jobs over the content log (``raw_log``): decoding, parsing, validation,
rule scoring, verdict encoding and log hygiene reports.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.  The SQL
constants restate what a job returns in DuckDB over the same tables
(registered as views under their table names); the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictkit.functions import instant, latency_ms_millis, latency_ms_whole_seconds
from verdictkit.operators import events as ev
from verdictkit.operators import monitoring as mon
from verdictkit.operators import verdicts as vd
from verdictkit.plans.common import (
    DEFAULT_AS_OF, RAW_EVENTS_CTE, duck_instant, duck_is_object, duck_rule, load,
)
from verdictkit.session import work_dir


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.parse_events(load(spark, data_dir, "raw_log"))


def record_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and value text of every record, with its position and record time."""
    return ev.decode_records(load(spark, data_dir, "raw_log"))


RECORD_DECODE_SQL = f"""
WITH {RAW_EVENTS_CTE}
SELECT partition, "offset", key, value, kafka_timestamp FROM raw
"""


def event_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four event fields of every record; malformed records give nulls."""
    return _events(spark, data_dir)


EVENT_PARSE_SQL = f"""
WITH {RAW_EVENTS_CTE}
SELECT partition, "offset", key, event_id, created_at, content_id, text, kafka_timestamp
FROM events
"""


def event_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that the model scorer accepts (event id and text present)."""
    return ev.valid_events(_events(spark, data_dir))


EVENT_VALID_SQL = f"""
WITH {RAW_EVENTS_CTE}
SELECT partition, "offset", key, event_id, created_at, content_id, text, kafka_timestamp
FROM events WHERE event_id IS NOT NULL AND text IS NOT NULL
"""


def created_at_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation text of every event and the instant it names (null if none)."""
    return ev.created_at_parsed(_events(spark, data_dir))


CREATED_AT_PARSE_SQL = f"""
WITH {RAW_EVENTS_CTE}
SELECT partition, "offset", created_at, {duck_instant('created_at')} AS created_ts FROM events
"""


def rule_verdicts(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Keyword verdict of every record at processing time ``as_of``."""
    return vd.rule_verdicts(_events(spark, data_dir), processed_at=instant(as_of)).select(
        *vd.RULE_VERDICT_COLUMNS,
    )


def _duck_as_of() -> str:
    return f"TIMESTAMP '{DEFAULT_AS_OF[:-1].replace('T', ' ')}'"


RULE_VERDICTS_SQL = f"""
WITH {RAW_EVENTS_CTE}
SELECT partition, "offset", event_id, created_at, content_id, text,
       {duck_rule('text')} AS prediction, 'rules_v0' AS model_version,
       {_duck_as_of()} AS processed_at,
       (CAST(floor(epoch_us({_duck_as_of()}) / 1000000) AS BIGINT)
        - CAST(floor(epoch_us({duck_instant('created_at')}) / 1000000) AS BIGINT)) * 1000
         AS latency_ms
FROM events
"""


def latency_seconds(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rule-scorer latency: whole seconds of both instants, times 1000."""
    e = ev.with_created_ts(_events(spark, data_dir))
    return e.select(
        "partition", "offset",
        latency_ms_whole_seconds(instant(as_of), F.col("created_ts")).alias("latency_ms"),
    )


LATENCY_SECONDS_SQL = f"""
WITH {RAW_EVENTS_CTE}
SELECT partition, "offset",
       (CAST(floor(epoch_us({_duck_as_of()}) / 1000000) AS BIGINT)
        - CAST(floor(epoch_us({duck_instant('created_at')}) / 1000000) AS BIGINT)) * 1000
         AS latency_ms
FROM events
"""


def latency_millis(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Model-scorer latency in whole milliseconds."""
    e = ev.with_created_ts(_events(spark, data_dir))
    return e.select(
        "partition", "offset",
        latency_ms_millis(instant(as_of), F.col("created_ts")).alias("latency_ms"),
    )


LATENCY_MILLIS_SQL = f"""
WITH {RAW_EVENTS_CTE}
SELECT partition, "offset",
       CAST(floor(epoch_us({_duck_as_of()}) / 1000) AS BIGINT)
        - CAST(floor(epoch_us({duck_instant('created_at')}) / 1000) AS BIGINT) AS latency_ms
FROM events
"""


def rule_verdict_json(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rule verdicts encoded as keyed JSON records, as the verdict log carries them."""
    return vd.encode_rule_verdicts(rule_verdicts(spark, data_dir, as_of))


def model_verdict_json(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Model-verdict encoding of valid events under a stand-in score.

    The score is not a model: ``p = (characters of text mod 97) / 100``.  It
    exercises the threshold, field order, types and null handling of the
    encoder on real events without needing a trained classifier.
    """
    valid = ev.valid_events(_events(spark, data_dir))
    scored = valid.withColumn(
        "prob_toxic", (F.char_length("text") % F.lit(97)).cast("double") / F.lit(100.0),
    )
    return vd.encode_model_verdicts(vd.model_verdicts(scored, processed_at=instant(as_of)))


def keyword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per rule keyword and their share of all records."""
    return mon.keyword_hits(_events(spark, data_dir))


KEYWORD_HITS_SQL = f"""
WITH {RAW_EVENTS_CTE},
kw(keyword) AS (VALUES ('free money'), ('click here'), ('http'), ('idiot'), ('stupid')),
total AS (SELECT count(*) AS n FROM events)
SELECT kw.keyword,
       CAST((SELECT count(*) FROM events WHERE contains(lower(text), kw.keyword)) AS BIGINT) AS records,
       CAST((SELECT count(*) FROM events WHERE contains(lower(text), kw.keyword)) AS DOUBLE)
         / (SELECT n FROM total) AS flagged_share
FROM kw
"""


def key_payload_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose key differs from the payload's content id."""
    return ev.key_payload_mismatch(_events(spark, data_dir))


KEY_PAYLOAD_MISMATCH_SQL = f"""
WITH {RAW_EVENTS_CTE}
SELECT partition, "offset", key, content_id,
       CASE WHEN (key IS NULL OR key = '') AND content_id IS NOT NULL THEN 'key_missing'
            WHEN content_id IS NULL AND NOT (key IS NULL OR key = '') THEN 'content_missing'
            ELSE 'different' END AS kind
FROM events WHERE key IS DISTINCT FROM content_id
"""


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids delivered in more than one record."""
    return ev.duplicate_deliveries(load(spark, data_dir, "raw_log"))


DUPLICATE_DELIVERIES_SQL = f"""
WITH {RAW_EVENTS_CTE}
SELECT e.event_id, count(*) AS copies, count(DISTINCT r.value) = 1 AS identical_values,
       min(e.kafka_timestamp) AS first_ts, max(e.kafka_timestamp) AS last_ts
FROM events e JOIN raw_log r ON r.partition = e.partition AND r."offset" = e."offset"
WHERE e.event_id IS NOT NULL
GROUP BY e.event_id HAVING count(*) > 1
"""


def dedupe_events(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The first delivery of every valid event, written as the de-duplicated events table."""
    first = ev.first_deliveries(_events(spark, data_dir))
    path = output or work_dir(spark, "dedupe_events")
    first.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


DEDUPE_EVENTS_SQL = f"""
WITH {RAW_EVENTS_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY kafka_timestamp, partition, "offset") AS rn
  FROM events WHERE event_id IS NOT NULL AND text IS NOT NULL
)
SELECT event_id, partition, "offset", kafka_timestamp, created_at, content_id, text
FROM ranked WHERE rn = 1
"""


def late_events(spark: SparkSession, data_dir: str, min_lag_ms: int = 3_600_000) -> DataFrame:
    """Events that reached the log at least an hour after their creation."""
    return ev.late_events(_events(spark, data_dir), min_lag_ms)


LATE_EVENTS_SQL = f"""
WITH {RAW_EVENTS_CTE},
t AS (SELECT *, {duck_instant('created_at')} AS created_ts FROM events)
SELECT partition, "offset", event_id, content_id, created_ts, kafka_timestamp,
       CAST(floor(epoch_us(kafka_timestamp) / 1000) AS BIGINT)
         - CAST(floor(epoch_us(created_ts) / 1000) AS BIGINT) AS lag_ms
FROM t
WHERE created_ts IS NOT NULL AND epoch_us(kafka_timestamp) - epoch_us(created_ts) >= 3600000000
"""


def flagged_content_top(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The twenty content items with the most keyword-flagged events."""
    verdicts = vd.rule_verdicts(_events(spark, data_dir), processed_at=instant(DEFAULT_AS_OF))
    return mon.flagged_content_top(verdicts, n)


FLAGGED_CONTENT_TOP_SQL = f"""
WITH {RAW_EVENTS_CTE},
per AS (
  SELECT content_id, CAST(sum({duck_rule('text')}) AS BIGINT) AS flagged_events,
         count(*) AS events
  FROM events WHERE content_id IS NOT NULL GROUP BY content_id
)
SELECT CAST(row_number() OVER (ORDER BY flagged_events DESC, content_id) AS INTEGER) AS rank,
       content_id, flagged_events, events
FROM per WHERE flagged_events > 0
ORDER BY flagged_events DESC, content_id LIMIT 20
"""


def distinct_content_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and approximate distinct content items per UTC day."""
    return mon.distinct_content_per_day(_events(spark, data_dir))


def event_quarantine(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Validate every record; write usable events and rejects with a reason.

    One pass writes all records partitioned by status (``accepted`` or
    ``quarantined``) under ``output``: the accepted partition is the clean
    events table, the other the quarantine.  Prints the records per reason and
    returns every record's reason.
    """
    checked = ev.quarantine_reasons(load(spark, data_dir, "raw_log")).withColumn(
        "status", F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined"),
    )
    path = output or work_dir(spark, "event_quarantine")
    checked.write.mode("overwrite").partitionBy("status").parquet(path)
    quarantine_counts(spark, path).show(truncate=False)
    return spark.read.parquet(path).select("partition", "offset", "reason", "raw")


def quarantine_counts(spark: SparkSession, checked_path: str) -> DataFrame:
    """Records per reason in a written quarantine split (null reason = accepted)."""
    return spark.read.parquet(checked_path).groupBy("reason").agg(F.count(F.lit(1)).alias("records"))


EVENT_QUARANTINE_SQL = f"""
WITH {RAW_EVENTS_CTE}
SELECT partition, "offset",
       CASE WHEN NOT {duck_is_object('value')} THEN 'not_object'
            WHEN event_id IS NULL THEN 'missing_event_id'
            WHEN text IS NULL THEN 'missing_text'
            WHEN content_id IS NULL THEN 'missing_content_id'
            WHEN {duck_instant('created_at')} IS NULL THEN 'bad_created_at'
       END AS reason,
       value AS raw
FROM events
"""
