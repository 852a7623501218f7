"""Verdict-log jobs against their DuckDB restatements, on sf0.01 and odd data."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, duck_connection
from verdictkit.functions import instant
from verdictkit.operators import feed as fd
from verdictkit.operators.verdicts import encode_rule_verdicts, rule_verdicts
from verdictkit.plans import verdict_log as vl
from verdictkit.sources import logs
from verdictkit.sources.topics import FolderTopic

CASES = [
    (vl.verdict_fields, vl.VERDICT_FIELDS_SQL),
    (vl.feed_items, vl.FEED_ITEMS_SQL),
    (vl.partition_tail, vl.PARTITION_TAIL_SQL),
    (vl.latest_results_feed, vl.LATEST_RESULTS_FEED_SQL),
    (vl.review_rows, vl.REVIEW_ROWS_SQL),
    (vl.verdict_union, vl.VERDICT_UNION_SQL),
    (vl.current_verdict_by_content, vl.CURRENT_VERDICT_BY_CONTENT_SQL),
    (vl.rule_model_agreement, vl.RULE_MODEL_AGREEMENT_SQL),
    (vl.verdict_counts_by_hour, vl.VERDICT_COUNTS_BY_HOUR_SQL),
    (vl.score_drift_by_day, vl.SCORE_DRIFT_BY_DAY_SQL),
    (vl.latency_summary, vl.LATENCY_SUMMARY_SQL),
    (vl.partition_end_offsets, vl.PARTITION_END_OFFSETS_SQL),
    (vl.content_verdict_history, vl.CONTENT_VERDICT_HISTORY_SQL),
    (vl.keyword_precision_by_day, vl.KEYWORD_PRECISION_BY_DAY_SQL),
    (vl.unscored_events, vl.UNSCORED_EVENTS_SQL),
    (vl.topic_tail_ranges, vl.TOPIC_TAIL_RANGES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, job, sql):
    data_dir = os.path.join(data_root, scale)
    assert_same_rows(job(spark, data_dir), duck_connection(data_dir), sql)


def test_feed_page_wraps_latest_feed(spark, sf001):
    page = vl.feed_page(spark, sf001).collect()
    assert len(page) == 1
    row = page[0]
    feed = vl.latest_results_feed(spark, sf001).orderBy("position").collect()
    assert row["topic"] == "content.classified" and row["item_count"] == len(feed) == 20
    assert [(i["partition"], i["offset"]) for i in row["items"]] == [
        (f["partition"], f["offset"]) for f in feed
    ]


def test_percentiles_within_rank_error(spark, sf001):
    fields = vl.verdict_fields(spark, sf001).where(F.col("latency_ms").isNotNull())
    approx = {r["model_version"]: r for r in vl.latency_percentiles_approx(spark, sf001).collect()}
    groups = fields.groupBy("model_version").agg(F.sort_array(F.collect_list("latency_ms")).alias("v"))
    for g in groups.collect():
        values, n = g["v"], len(g["v"])
        r = approx[g["model_version"]]
        assert r["verdicts"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            got = r[col]
            assert got in values
            lo = sum(1 for x in values if x < got)
            hi = sum(1 for x in values if x <= got)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_hourly_percentiles_within_rank_error(spark, sf001):
    from verdictkit.functions import utc_hour

    fields = vl.verdict_fields(spark, sf001).where(
        F.col("latency_ms").isNotNull() & F.col("processed_ts").isNotNull())
    approx = {(r["model_version"], r["hour"]): r for r in vl.latency_by_hour(spark, sf001).collect()}
    groups = fields.groupBy("model_version", utc_hour("processed_ts").alias("hour")).agg(
        F.sort_array(F.collect_list("latency_ms")).alias("v"))
    exact = groups.collect()
    assert len(exact) == len(approx)
    for g in exact:
        values, n = g["v"], len(g["v"])
        r = approx[(g["model_version"], g["hour"])]
        assert r["verdicts"] == n and r["max_ms"] == values[-1]
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            got = r[col]
            assert got in values
            lo = sum(1 for x in values if x < got)
            hi = sum(1 for x in values if x <= got)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_feed_size_is_checked(spark, sf001):
    for bad in (0, 501):
        with pytest.raises(ValueError):
            vl.latest_results_feed(spark, sf001, n=bad)


def test_history_counts_flips_within_and_between_hours(spark):
    """The rows are made up; one content item holds most of them."""
    import datetime as dt
    import random

    from verdictkit.operators.history import verdict_history

    rnd = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(400):
        cid = "hot" if i % 5 else f"c{i % 3}"
        dec = rnd.choice([0, 1, None])
        pred = rnd.choice([0, 1, None])
        rows.append((cid, "gbt", base + dt.timedelta(minutes=i // 2), i % 3, i, pred, dec))
    rows.append((None, "gbt", base, 0, 999, 1, 1))
    rows.append(("hot", None, base, 0, 1000, 1, None))
    schema = ("content_id string, model_version string, kafka_timestamp timestamp, "
              "partition int, offset long, prediction int, decision int")
    got = {(r["content_id"], r["model_version"]): r for r in
           verdict_history(spark.createDataFrame(rows, schema)).collect()}

    expect = {}
    for cid, mv, ts, part, off, pred, dec in sorted(
            rows, key=lambda r: (r[2], r[3], r[4])):
        v = dec if dec is not None else pred
        if cid is None or v is None:
            continue
        e = expect.setdefault((cid, mv), {"n": 0, "flag": 0, "chg": 0, "first": v, "last": None})
        if e["last"] is not None and e["last"] != v:
            e["chg"] += 1
        e["n"] += 1
        e["flag"] += v == 1
        e["last"] = v
    assert got.keys() == expect.keys()
    for k, e in expect.items():
        r = got[k]
        assert (r["verdicts"], r["flagged"], r["decision_changes"]) == (e["n"], e["flag"], e["chg"])
        assert (r["first_decision"], r["last_decision"]) == (e["first"], e["last"])


def test_most_events_are_scored_by_the_rule(spark, sf0001):
    missed = vl.unscored_events(spark, sf0001).groupBy("scorer").count().collect()
    counts = {r["scorer"]: r["count"] for r in missed}
    assert 0 < counts["rules_v0"] < counts["gbt_tuned_v1"]


def test_unscored_events_hand_cases(spark):
    # Made-up events and verdicts: a repeated delivery, an event with no
    # text, an event scored twice by one scorer, and a verdict for an event
    # that is not in the log.
    from verdictkit.operators import monitoring as mon

    t = F.lit("2026-05-10 00:00:00").cast("timestamp")
    events = spark.createDataFrame(
        [("e1", 0, 1, "c1", "hi"), ("e1", 0, 0, "c1", "hi"), ("e2", 1, 0, "c2", "yo"),
         ("e3", 1, 1, "c3", None), ("e4", 2, 0, "c4", "")],
        "event_id string, partition int, offset long, content_id string, text string",
    ).select("event_id", t.alias("kafka_timestamp"), "partition", "offset",
             F.lit(None).cast("string").alias("created_at"), "content_id", "text")
    verdicts = spark.createDataFrame(
        [("e1", "rules_v0"), ("e1", "rules_v0"), ("e2", "gbt_tuned_v1"), ("e9", "rules_v0"),
         (None, "rules_v0"), ("e4", None)],
        "event_id string, model_version string",
    )
    got = {(r["scorer"], r["event_id"], r["partition"], r["offset"])
           for r in mon.unscored_events(events, verdicts).collect()}
    assert got == {("gbt_tuned_v1", "e1", 0, 0), ("rules_v0", "e2", 1, 0),
                   ("rules_v0", "e4", 2, 0), ("gbt_tuned_v1", "e4", 2, 0)}


def test_tail_filter_reaches_the_scan(spark, sf001):
    plan = vl.partition_tail(spark, sf001, 5)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(offset," in plan.split("PushedFilters:")[1].split("]")[0]


def test_tail_offsets_and_unknown_topic(spark, scratch_dir):
    assert logs.tail_offsets("results", {1: 3, 0: 99}, 20) == '{"results": {"0": 80, "1": 0}}'
    missing = logs.read_log(spark, os.path.join(scratch_dir, "no-such-topic"))
    assert missing.isEmpty() and fd.latest_results(missing).isEmpty()


def test_encoded_rule_verdict(spark):
    # Made-up verdict with a null text, which is left out.
    event = spark.createDataFrame([("e", "2026-05-04T10:00:00Z", "c_1", None)], "event_id string, created_at string, content_id string, text string")
    (row,) = encode_rule_verdicts(rule_verdicts(event, instant("2026-05-04T10:00:01.250Z"))).collect()
    assert tuple(row) == ("c_1", (
        '{"event_id":"e","created_at":"2026-05-04T10:00:00Z","content_id":"c_1","prediction":0,"model_version":"rules_v0",'
        '"processed_at":"2026-05-04T10:00:01.250Z","latency_ms":1000}'
    ))


def test_feed_of_a_topic_equals_that_of_its_log(spark, sf001, scratch_dir):
    topic = FolderTopic(f"{scratch_dir}/verdicts")
    topic.append(spark.read.parquet(f"{sf001}/verdict_log.parquet"))
    assert fd.latest_of_topic(spark, topic).collect() == vl.latest_results_feed(spark, sf001).collect()
    assert fd.latest_of_topic(spark, FolderTopic(f"{scratch_dir}/none")).count() == 0
