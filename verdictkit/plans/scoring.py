"""Jobs that check the scorers against the content log (``raw_log``, ``scored_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdictkit.config import RULE_MODEL_VERSION, TUNED_MODEL_VERSION, VERDICT_TOPIC
from verdictkit.functions import instant
from verdictkit.operators import backlog as bl
from verdictkit.operators import events as ev
from verdictkit.operators import models as md
from verdictkit.operators import outages as ou
from verdictkit.operators import reconcile as rc
from verdictkit.plans.common import DEFAULT_AS_OF, RAW_EVENTS_CTE, duck_decode, duck_field, load
from verdictkit.plans.training import tuned_model_path
from verdictkit.session import saved_table, work_dir
from verdictkit.sources.topics import Topic, as_topic, topic_at


def reconcile_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries, verdicts, delay and status of every event and scorer."""
    events = ev.parse_events(load(spark, data_dir, "raw_log"))
    return rc.reconcile(rc.due_verdicts(events), rc.written_verdicts(load(spark, data_dir, "scored_log")))


RECONCILE_SCORING_SQL = f"""
WITH {RAW_EVENTS_CTE},
decoded AS (SELECT {duck_decode('value')} AS value, timezone('UTC', "timestamp") AS ts FROM scored_log),
written AS (
  SELECT {duck_field('value', 'model_version')} AS model_version, {duck_field('value', 'event_id')} AS event_id, ts FROM decoded
),
scorers(model_version) AS (VALUES ('{RULE_MODEL_VERSION}'), ('{TUNED_MODEL_VERSION}')),
due AS (
  SELECT model_version, event_id, count(*) AS deliveries, min(kafka_timestamp) AS first_delivery
  FROM events, scorers
  WHERE event_id IS NOT NULL AND (text IS NOT NULL OR model_version = '{RULE_MODEL_VERSION}') GROUP BY ALL
),
done AS (
  SELECT model_version, event_id, count(*) AS verdicts, min(ts) AS first_verdict
  FROM written SEMI JOIN scorers USING (model_version) WHERE event_id IS NOT NULL GROUP BY ALL
)
SELECT model_version, event_id, coalesce(deliveries, 0) AS deliveries, coalesce(verdicts, 0) AS verdicts,
       first_delivery, first_verdict, epoch_ms(first_verdict) - epoch_ms(first_delivery) AS delay_ms,
       CASE WHEN deliveries IS NULL THEN 'unknown_event' WHEN verdicts IS NULL THEN 'unscored'
            WHEN verdicts < deliveries THEN 'incomplete' WHEN verdicts > deliveries THEN 'repeated'
            ELSE 'complete' END AS status
FROM due FULL JOIN done USING (model_version, event_id)
"""


def scoring_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that arrived, were scored and still waited, per scorer and minute."""
    return bl.scoring_backlog(reconcile_scoring(spark, data_dir))


SCORING_BACKLOG_SQL = f"""
WITH matched AS ({RECONCILE_SCORING_SQL}),
handled AS (SELECT * FROM matched WHERE first_delivery IS NOT NULL AND first_verdict IS NOT NULL),
ends AS (
  SELECT model_version, date_trunc('minute', first_delivery) AS minute, 1 AS arrived, 0 AS scored FROM handled
  UNION ALL SELECT model_version, date_trunc('minute', first_verdict), 0, 1 FROM handled
),
minutes AS (SELECT model_version, minute, sum(arrived) AS arrived, sum(scored) AS scored FROM ends GROUP BY ALL)
SELECT m.model_version, minute, any_value(arrived)::BIGINT AS arrived, any_value(scored)::BIGINT AS scored,
       count(h.event_id) AS waiting, min(h.first_delivery) AS oldest_delivery
FROM minutes m LEFT JOIN handled h
  ON h.model_version = m.model_version AND h.first_delivery < minute + INTERVAL 1 MINUTE
 AND h.first_verdict >= minute + INTERVAL 1 MINUTE
GROUP BY m.model_version, minute
"""


def scorer_outages(spark: SparkSession, data_dir: str, min_events: int = 10) -> DataFrame:
    """When each scorer was down, how many events it lost, and since when it works again."""
    return ou.scorer_outages(reconcile_scoring(spark, data_dir), min_events)


SCORER_OUTAGES_SQL = f"""
WITH matched AS ({RECONCILE_SCORING_SQL}),
ended AS (
  SELECT *, min(CASE WHEN verdicts > 0 THEN first_delivery END) OVER (
    PARTITION BY model_version ORDER BY first_delivery RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
  ) AS resumed_ts
  FROM matched WHERE deliveries > 0
)
SELECT model_version, min(first_delivery) AS first_lost_ts, max(first_delivery) AS last_lost_ts, resumed_ts, count(*) AS lost_events
FROM ended WHERE verdicts = 0 GROUP BY model_version, resumed_ts HAVING count(*) >= 10
"""


def backfill_missing_verdicts(
    spark: SparkSession, data_dir: str, sink: Topic | str | None = None, as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Score every event that a scorer passed over and append the verdicts to ``sink``.

    Returns the appended verdicts.  What the sink holds already counts as
    scored, so a rerun appends nothing, and one after a failure only the rest.
    """
    topic = as_topic(sink or topic_at(work_dir(spark, "backfill"), VERDICT_TOPIC))
    model = md.load_model(tuned_model_path(spark, data_dir))
    written = rc.written_verdicts(load(spark, data_dir, "scored_log")).unionByName(rc.written_verdicts(topic.read(spark)))
    new = rc.backfilled_verdicts(load(spark, data_dir, "raw_log"), written, model, instant(as_of))
    # Saved before the topic changes, since the gaps are found by reading it.
    new = saved_table(new, "backfilled-verdicts")
    topic.append(rc.verdict_records(new, VERDICT_TOPIC))
    return new
