"""Jobs over the verdict log (``verdict_log``): typed verdict fields, the
latest-results feed for review, the current verdict per content item and
moderation dashboards.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; SQL constants
restate the result in DuckDB over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdictkit.config import FEED_DEFAULT_N, RULE_MODEL_VERSION, TUNED_MODEL_VERSION, VERDICT_TOPIC
from verdictkit.functions import instant
from verdictkit.operators import events as ev
from verdictkit.operators import feed as fd
from verdictkit.operators import history as hs
from verdictkit.operators import monitoring as mon
from verdictkit.operators import verdicts as vd
from verdictkit.plans.common import (
    DEFAULT_AS_OF, RAW_EVENTS_CTE, VERDICT_FIELDS_CTE, duck_instant, duck_rule, load,
)
from verdictkit.sources.topics import tail_ranges


def _fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return vd.verdict_fields(load(spark, data_dir, "verdict_log"))


def verdict_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fields of every verdict record, both scorer shapes."""
    return _fields(spark, data_dir)


VERDICT_FIELDS_SQL = f"""
WITH {VERDICT_FIELDS_CTE}
SELECT partition, "offset", kafka_timestamp, event_id, created_at, content_id, text,
       prediction, decision, prob_toxic, model_version, processed_ts, latency_ms
FROM vfields
"""


def feed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every verdict record as a feed item with a tolerantly parsed payload."""
    return fd.feed_items(load(spark, data_dir, "verdict_log"))


_DUCK_FEED = """
  partition, "offset", key, kafka_timestamp,
  CASE WHEN json_valid(value) THEN value END AS value,
  CASE WHEN NOT coalesce(json_valid(value), false) THEN value END AS raw,
  NOT coalesce(json_valid(value), false) AS parse_error"""

FEED_ITEMS_SQL = f"""
WITH {VERDICT_FIELDS_CTE}
SELECT {_DUCK_FEED} FROM vraw
"""


def partition_tail(spark: SparkSession, data_dir: str, n: int = FEED_DEFAULT_N) -> DataFrame:
    """The last ``n`` offsets of every verdict log partition."""
    tail = fd.partition_tail(load(spark, data_dir, "verdict_log"), n)
    return ev.decode_records(tail).select("partition", "offset", "key", "value", "kafka_timestamp")


_DUCK_TAIL = f"""
tail AS (
  SELECT v.* FROM vraw v
  JOIN (SELECT partition, max("offset") AS m FROM verdict_log GROUP BY partition) e
    ON v.partition = e.partition
  WHERE v."offset" > e.m - {FEED_DEFAULT_N}
)"""

PARTITION_TAIL_SQL = f"""
WITH {VERDICT_FIELDS_CTE}, {_DUCK_TAIL}
SELECT partition, "offset", key, value, kafka_timestamp FROM tail
"""


def topic_tail_ranges(
    spark: SparkSession, data_dir: str, topic: str = VERDICT_TOPIC, n: int = FEED_DEFAULT_N,
) -> DataFrame:
    """Where a reader of the last ``n`` offsets starts and stops in each partition of a topic."""
    return tail_ranges(load(spark, data_dir, "verdict_log"), topic, fd.check_feed_size(n))


TOPIC_TAIL_RANGES_SQL = f"""
SELECT topic, partition, greatest(max("offset") + 1 - {FEED_DEFAULT_N}, 0) AS start_offset, max("offset") + 1 AS end_offset
FROM verdict_log WHERE topic = '{VERDICT_TOPIC}' GROUP BY topic, partition
"""


def latest_results_feed(spark: SparkSession, data_dir: str, n: int = FEED_DEFAULT_N) -> DataFrame:
    """The newest ``n`` verdicts for review, oldest first, payloads parsed tolerantly."""
    return fd.latest_results(load(spark, data_dir, "verdict_log"), n)


_DUCK_LATEST = f"""
latest AS (
  SELECT * FROM tail ORDER BY kafka_timestamp DESC, partition DESC, "offset" DESC
  LIMIT {FEED_DEFAULT_N}
),
feed AS (
  SELECT CAST(row_number() OVER (ORDER BY kafka_timestamp, partition, "offset") AS INTEGER)
           AS position, {_DUCK_FEED}
  FROM latest
)"""

LATEST_RESULTS_FEED_SQL = f"""
WITH {VERDICT_FIELDS_CTE}, {_DUCK_TAIL}, {_DUCK_LATEST}
SELECT * FROM feed
"""


def review_rows(spark: SparkSession, data_dir: str, n: int = FEED_DEFAULT_N) -> DataFrame:
    """Ten HTML-escaped text cells per verdict of the latest feed."""
    return fd.review_rows(latest_results_feed(spark, data_dir, n))


def _duck_cell(expr: str) -> str:
    return (
        f"replace(replace(replace(coalesce({expr}, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"
    )


def _duck_json_text(field: str) -> str:
    path = f"'$.\"{field}\"'"
    return (
        f"CASE WHEN json_valid(value) THEN (CASE WHEN json_type(value) = 'OBJECT' "
        f"THEN json_extract_string(value, {path}) END) END"
    )


REVIEW_ROWS_SQL = f"""
WITH {VERDICT_FIELDS_CTE}, {_DUCK_TAIL}, {_DUCK_LATEST}
SELECT position,
       {_duck_cell('CAST(partition AS VARCHAR)')} AS partition,
       {_duck_cell('CAST("offset" AS VARCHAR)')} AS "offset",
       {_duck_cell('key')} AS key,
       {', '.join(f"{_duck_cell(_duck_json_text(f))} AS {f}" for f in fd.REVIEW_FIELDS)}
FROM feed
"""


def feed_page(spark: SparkSession, data_dir: str, n: int = FEED_DEFAULT_N) -> DataFrame:
    """The latest feed wrapped into one page row."""
    return fd.feed_page(latest_results_feed(spark, data_dir, n))


def verdict_union(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Fresh rule verdicts of the content log and logged verdicts, as one bag."""
    raw = ev.parse_events(load(spark, data_dir, "raw_log"))
    rules = vd.rule_verdicts(raw, processed_at=instant(as_of))
    return vd.verdict_union(rules, _fields(spark, data_dir))


VERDICT_UNION_SQL = f"""
WITH {RAW_EVENTS_CTE}, {VERDICT_FIELDS_CTE}
SELECT 'raw_log' AS source, partition, "offset", event_id, content_id,
       {duck_rule('text')} AS prediction, CAST(NULL AS INTEGER) AS decision,
       CAST(NULL AS DOUBLE) AS prob_toxic, 'rules_v0' AS model_version,
       TIMESTAMP '{DEFAULT_AS_OF[:-1].replace('T', ' ')}' AS processed_ts,
       (CAST(floor(epoch_us(TIMESTAMP '{DEFAULT_AS_OF[:-1].replace('T', ' ')}') / 1000000) AS BIGINT)
        - CAST(floor(epoch_us({duck_instant('created_at')}) / 1000000) AS BIGINT)) * 1000
         AS latency_ms
FROM events
UNION ALL
SELECT 'verdict_log', partition, "offset", event_id, content_id, prediction, decision,
       prob_toxic, model_version, processed_ts, latency_ms
FROM vfields
"""


def current_verdict_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest verdict per content item over the whole verdict log."""
    return vd.newest_verdicts(_fields(spark, data_dir))


CURRENT_VERDICT_BY_CONTENT_SQL = f"""
WITH {VERDICT_FIELDS_CTE},
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY content_id ORDER BY kafka_timestamp DESC, partition DESC, "offset" DESC) AS rn
  FROM vfields WHERE content_id IS NOT NULL
)
SELECT content_id, partition, "offset", kafka_timestamp, event_id, prediction, decision,
       prob_toxic, model_version
FROM ranked WHERE rn = 1
"""


def rule_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of the keyword rule with the model's prediction and decision."""
    return vd.rule_model_agreement(_fields(spark, data_dir))


RULE_MODEL_AGREEMENT_SQL = f"""
WITH {VERDICT_FIELDS_CTE}
SELECT {duck_rule('text')} AS rule_prediction, prediction, decision, count(*) AS verdicts
FROM vfields
WHERE model_version = 'gbt_tuned_v1' AND text IS NOT NULL AND prediction IS NOT NULL
  AND decision IS NOT NULL
GROUP BY ALL
"""


def content_verdict_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per content item and scorer version: verdicts, flagged verdicts and how
    often the decision flipped between consecutive verdicts in log order."""
    return hs.verdict_history(_fields(spark, data_dir))


CONTENT_VERDICT_HISTORY_SQL = f"""
WITH {VERDICT_FIELDS_CTE},
r AS (
  SELECT content_id, model_version, kafka_timestamp AS ts,
         CAST(coalesce(decision, prediction) AS INTEGER) AS v, partition, "offset"
  FROM vfields
  WHERE content_id IS NOT NULL AND kafka_timestamp IS NOT NULL
    AND coalesce(decision, prediction) IS NOT NULL
),
l AS (
  SELECT *,
         lag(v) OVER w AS prev_v,
         first_value(v) OVER w AS first_v,
         last_value(v) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_v
  FROM r
  WINDOW w AS (PARTITION BY content_id, model_version ORDER BY ts, partition, "offset", v)
)
SELECT content_id, model_version, count(*) AS verdicts,
       count(*) FILTER (WHERE v = 1) AS flagged,
       count(*) FILTER (WHERE prev_v IS NOT NULL AND prev_v <> v) AS decision_changes,
       any_value(first_v) AS first_decision, any_value(last_v) AS last_decision,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM l GROUP BY content_id, model_version
"""


def verdict_counts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly verdicts, flags and decisions per scorer version."""
    return mon.verdict_counts_by_hour(_fields(spark, data_dir))


VERDICT_COUNTS_BY_HOUR_SQL = f"""
WITH {VERDICT_FIELDS_CTE}
SELECT date_trunc('hour', kafka_timestamp) AS hour, model_version, count(*) AS verdicts,
       count(*) FILTER (WHERE prediction = 1) AS flagged,
       count(*) FILTER (WHERE decision = 1) AS decided
FROM vfields GROUP BY ALL
"""


def score_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean probability, prediction rate and decision rate of model verdicts."""
    return mon.score_drift_by_day(_fields(spark, data_dir))


SCORE_DRIFT_BY_DAY_SQL = f"""
WITH {VERDICT_FIELDS_CTE}
SELECT CAST(processed_ts AS DATE) AS day, count(*) AS verdicts, avg(prob_toxic) AS mean_prob,
       avg(CASE WHEN prediction = 1 THEN 1.0 ELSE 0.0 END) AS prediction_rate,
       avg(CASE WHEN decision = 1 THEN 1.0 ELSE 0.0 END) AS decision_rate
FROM vfields
WHERE model_version = 'gbt_tuned_v1' AND prob_toxic IS NOT NULL AND processed_ts IS NOT NULL
GROUP BY ALL
"""


def keyword_precision_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of rule-flagged texts that the model also decides toxic."""
    return mon.keyword_precision_by_day(_fields(spark, data_dir))


KEYWORD_PRECISION_BY_DAY_SQL = f"""
WITH {VERDICT_FIELDS_CTE},
s AS (
  SELECT CAST(processed_ts AS DATE) AS day, {duck_rule('text')} AS r, decision
  FROM vfields
  WHERE model_version = 'gbt_tuned_v1' AND text IS NOT NULL AND decision IS NOT NULL
    AND processed_ts IS NOT NULL
),
c AS (
  SELECT day, count(*) AS verdicts, count(*) FILTER (WHERE r = 1) AS rule_flagged,
         count(*) FILTER (WHERE r = 1 AND decision = 1) AS agreed,
         count(*) FILTER (WHERE r = 0 AND decision = 1) AS rule_missed
  FROM s GROUP BY day
)
SELECT *, CASE WHEN rule_flagged > 0 THEN agreed / rule_flagged ELSE 0.0 END AS rule_precision
FROM c
"""


def unscored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid raw events without a verdict from each scorer version."""
    return mon.unscored_events(
        ev.parse_events(load(spark, data_dir, "raw_log")), vd.verdict_fields(load(spark, data_dir, "scored_log")),
    )


UNSCORED_EVENTS_SQL = f"""
WITH {RAW_EVENTS_CTE}, {VERDICT_FIELDS_CTE.replace('FROM verdict_log', 'FROM scored_log')},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY kafka_timestamp, partition, "offset") AS rn
  FROM events WHERE event_id IS NOT NULL AND text IS NOT NULL
),
first AS (SELECT * FROM ranked WHERE rn = 1),
scorers(scorer) AS (VALUES ('{RULE_MODEL_VERSION}'), ('{TUNED_MODEL_VERSION}')),
scored AS (
  SELECT DISTINCT event_id, model_version AS scorer FROM vfields
  WHERE event_id IS NOT NULL AND model_version IS NOT NULL
)
SELECT v.scorer, f.event_id, f.partition, f."offset", f.kafka_timestamp, f.created_at, f.content_id
FROM first f CROSS JOIN scorers v
WHERE NOT EXISTS (SELECT 1 FROM scored s WHERE s.event_id = f.event_id AND s.scorer = v.scorer)
"""


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact latency statistics per scorer version."""
    return mon.latency_summary(_fields(spark, data_dir))


LATENCY_SUMMARY_SQL = f"""
WITH {VERDICT_FIELDS_CTE}
SELECT model_version, count(*) AS verdicts, min(latency_ms) AS min_ms, max(latency_ms) AS max_ms,
       avg(latency_ms) AS mean_ms, CAST(quantile_disc(latency_ms, 0.5) AS BIGINT) AS median_ms,
       count(*) FILTER (WHERE latency_ms < 0) AS negative_count
FROM vfields WHERE latency_ms IS NOT NULL GROUP BY ALL
"""


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 latency per scorer version."""
    return mon.latency_percentiles_approx(_fields(spark, data_dir))


def latency_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate latency percentiles and maximum per scorer version and hour."""
    return mon.latency_by_hour(_fields(spark, data_dir))


def partition_end_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition of both logs: records, offsets and time range."""
    return mon.partition_end_offsets(
        load(spark, data_dir, "raw_log"), load(spark, data_dir, "verdict_log"),
    )


PARTITION_END_OFFSETS_SQL = """
SELECT topic, partition, count(*) AS records, min("offset") AS min_offset,
       max("offset") AS max_offset, max("offset") + 1 AS end_offset,
       timezone('UTC', min("timestamp")) AS min_ts, timezone('UTC', max("timestamp")) AS max_ts
FROM (SELECT topic, partition, "offset", "timestamp" FROM raw_log
      UNION ALL SELECT topic, partition, "offset", "timestamp" FROM verdict_log)
GROUP BY topic, partition
"""
