"""Content-log jobs against their DuckDB restatements, on sf0.01 and odd data."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, duck_connection
from verdictkit.plans import raw_log as rl

CASES = [
    (rl.record_decode, rl.RECORD_DECODE_SQL),
    (rl.event_parse, rl.EVENT_PARSE_SQL),
    (rl.event_valid, rl.EVENT_VALID_SQL),
    (rl.created_at_parse, rl.CREATED_AT_PARSE_SQL),
    (rl.rule_verdicts, rl.RULE_VERDICTS_SQL),
    (rl.latency_seconds, rl.LATENCY_SECONDS_SQL),
    (rl.latency_millis, rl.LATENCY_MILLIS_SQL),
    (rl.keyword_hits, rl.KEYWORD_HITS_SQL),
    (rl.key_payload_mismatch, rl.KEY_PAYLOAD_MISMATCH_SQL),
    (rl.duplicate_deliveries, rl.DUPLICATE_DELIVERIES_SQL),
    (rl.dedupe_events, rl.DEDUPE_EVENTS_SQL),
    (rl.late_events, rl.LATE_EVENTS_SQL),
    (rl.flagged_content_top, rl.FLAGGED_CONTENT_TOP_SQL),
    (rl.event_quarantine, rl.EVENT_QUARANTINE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, job, sql):
    data_dir = os.path.join(data_root, scale)
    assert_same_rows(job(spark, data_dir), duck_connection(data_dir), sql)


def test_distinct_content_within_five_percent(spark, sf001):
    con = duck_connection(sf001)
    got = {r["day"]: (r["records"], r["distinct_content"])
           for r in rl.distinct_content_per_day(spark, sf001).collect()}
    exact = rl.event_parse(spark, sf001).where(F.col("content_id").isNotNull()).groupBy(
        F.to_date("kafka_timestamp").alias("day"),
    ).agg(F.count(F.lit(1)).alias("n"), F.count_distinct("content_id").alias("d")).collect()
    assert con is not None and len(got) == len(exact)
    for r in exact:
        records, approx = got[r["day"]]
        assert records == r["n"]
        assert abs(approx - r["d"]) <= 0.05 * r["d"]


def test_model_verdict_json_fields(spark, sf001):
    out = rl.model_verdict_json(spark, sf001)
    parsed = out.select(
        "out_key",
        F.from_json("out_value", "content_id string, prediction int, decision int, "
                    "prob_toxic double, model_version string, text string").alias("j"),
    ).select("out_key", "j.*")
    bad = parsed.where(
        (F.col("decision") < F.col("prediction"))
        | ((F.col("prob_toxic") >= 0.3) != (F.col("decision") == 1))
        | ((F.col("prob_toxic") > 0.5) != (F.col("prediction") == 1))
        | (F.col("model_version") != "gbt_tuned_v1")
        | ~F.col("out_key").eqNullSafe(F.col("content_id"))
    )
    assert bad.count() == 0
    assert out.count() == rl.event_valid(spark, sf001).count()
    keys = out.select(F.expr("json_object_keys(out_value)").alias("k")).first()["k"]
    assert keys[:4] == ["event_id", "created_at", "content_id", "text"]


def test_quarantine_counts_per_reason(spark, sf001, scratch_dir):
    checked = rl.event_quarantine(spark, sf001, scratch_dir)
    want = {r["reason"]: r["count"] for r in checked.groupBy("reason").count().collect()}
    got = {r["reason"]: r["records"] for r in rl.quarantine_counts(spark, scratch_dir).collect()}
    assert got == want and None in got and len(got) > 1
