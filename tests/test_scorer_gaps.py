"""Reconciling and backfilling verdicts, bursts of flagged events, and publishing end to end."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, duck_connection
from verdictkit.functions import instant
from verdictkit.operators import events as ev
from verdictkit.operators import models as md
from verdictkit.operators import reconcile as rc
from verdictkit.plans import publishing as pl
from verdictkit.plans import scoring as sc
from verdictkit.plans import streams as st
from verdictkit.sources.logs import LOG_SCHEMA
from verdictkit.sources.topics import FolderTopic
from verdictkit.streaming import bursts as br

START = datetime(2026, 5, 4, 10, tzinfo=timezone.utc)


def _log(spark, *records):
    """Made-up log records: offset, seconds after the start, JSON value."""
    rows = [(None, value.encode(), "t", 0, offset, START + timedelta(seconds=s)) for offset, s, value in records]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def _event(event_id, text="free money", content_id="c_1"):
    return f'{{"event_id":"{event_id}","content_id":"{content_id}","text":"{text}"}}'


def _verdict(event_id, scorer="rules_v0"):
    return f'{{"event_id":"{event_id}","model_version":"{scorer}"}}'


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (sc.reconcile_scoring, sc.RECONCILE_SCORING_SQL), (st.stream_flagged_bursts, st.STREAM_FLAGGED_BURSTS_SQL),
], ids=["reconcile", "bursts"])
def test_matches_sql(spark, data_root, scale, job, sql):
    data_dir = os.path.join(data_root, scale)
    assert_same_rows(job(spark, data_dir), duck_connection(data_dir), sql)


def test_reconcile_by_hand(spark):
    log = _log(spark, (1, 0, _event("a")), (2, 5, _event("a")), (3, 1, _event("b")), (4, 2, '{"event_id":"no text"}'), (5, 3, "no json"))
    written = _log(
        spark, (1, 9, _verdict("a")), (2, 7, _verdict("b")), (3, 6.5, _verdict("b")), (4, 8, _verdict("x")),
        (5, 8, _verdict("a", "other")), (6, 8, "no json"), (7, 0.5, _verdict("b", "gbt_tuned_v1")),
    )
    found = rc.reconcile(rc.due_verdicts(ev.parse_events(log)), rc.written_verdicts(written)).collect()
    assert {(r["model_version"], r["event_id"]): (r["deliveries"], r["verdicts"], r["delay_ms"], r["status"]) for r in found} == {
        ("rules_v0", "a"): (2, 1, 9000, "incomplete"), ("rules_v0", "b"): (1, 2, 5500, "repeated"),
        ("rules_v0", "no text"): (1, 0, None, "unscored"), ("rules_v0", "x"): (0, 1, None, "unknown_event"),
        ("gbt_tuned_v1", "a"): (2, 0, None, "unscored"), ("gbt_tuned_v1", "b"): (1, 1, -500, "complete"),
    }


@pytest.fixture(scope="module")
def tiny_model(spark):
    # Made-up comments, just enough for a model of two words.
    rows = [("awful", 1.0), ("awful awful", 1.0), ("lovely", 0.0), ("lovely awful", 0.0)]
    features = md.featurize(spark.createDataFrame(rows, "comment_text string, label double"), min_docs=1)
    return md.fit_candidate("logistic", features, regParam=0.1)


def test_backfill_fills_each_gap_once(spark, scratch_dir, tiny_model):
    log = _log(spark, (1, 5, _event("a", "late copy")), (2, 0, _event("a", "awful")), (3, 1, _event("b", "idiot")), (4, 2, '{"event_id":"c"}'))
    sink = FolderTopic(f"{scratch_dir}/sink")
    scored = _log(spark, (1, 9, _verdict("b", "gbt_tuned_v1")))

    def run():
        written = rc.written_verdicts(scored).unionByName(rc.written_verdicts(sink.read(spark)))
        new = rc.backfilled_verdicts(log, written, tiny_model, instant("2026-06-01T00:00:00Z")).checkpoint()
        sink.append(rc.verdict_records(new, "t"))
        return {(r["model_version"], r["event_id"]): (r["offset"], r["text"], r["prediction"], r["decision"]) for r in new.collect()}

    assert run() == {
        ("rules_v0", "a"): (2, "awful", 0, None), ("rules_v0", "b"): (3, "idiot", 1, None), ("rules_v0", "c"): (4, None, 0, None),
        ("gbt_tuned_v1", "a"): (2, "awful", 1, 1),
    }
    assert run() == {}
    # A lost half of the appended verdicts is all that the next run adds.
    scored = scored.unionByName(sink.read(spark).where(F.col("value").cast("string").contains("rules_v0")))
    sink = FolderTopic(f"{scratch_dir}/other")
    assert set(run()) == {("gbt_tuned_v1", "a")}


def test_bursts_join_over_restarts(spark, scratch_dir):
    source, table, checkpoint = (os.path.join(scratch_dir, n) for n in ("log", "table", "checkpoint"))

    def arrive(*records):
        FolderTopic(source).append(_log(spark, *records))
        br.start_burst_tracking(spark, source, table, checkpoint, available_now=True).awaitTermination()
        found = br.read_bursts(spark, table).where("content_id = 'c_1'").orderBy("first_ts").collect()
        seconds = lambda t: (t.replace(tzinfo=timezone.utc) - START).total_seconds()
        return [(seconds(r["first_ts"]), seconds(r["last_ts"]), r["flagged_records"], r["distinct_events"]) for r in found]

    assert arrive((1, 100, _event("a")), (2, 100, _event("x", "harmless")), (3, 100, _event("y", content_id="c_2"))) == [(100, 100, 1, 1)]
    # Exactly the gap after the last one still joins; a microsecond more does not.
    assert arrive((4, 1900, _event("b"))) == [(100, 1900, 2, 2)]
    assert arrive((5, 3700.000001, _event("a"))) == [(100, 1900, 2, 2), (3700.000001, 3700.000001, 1, 1)]
    # A late record joins two bursts, in which one event came twice.
    assert arrive((6, 3000, _event("c"))) == [(100, 3700.000001, 4, 3)]


def test_published_content_gets_its_verdicts(spark, sf001, scratch_dir):
    content = spark.read.parquet(f"{sf001}/content_items.parquet")
    rows = lambda df: Counter(tuple(r) for r in df.select("content_id", "text").collect())
    for _ in range(2):
        out = pl.moderate_published_content(spark, sf001, scratch_dir, f"{scratch_dir}/checkpoint")
        assert rows(out) == rows(content)
        assert out.select("event_id").distinct().count() == out.count()
        assert out.where("latency_ms is null or model_version != 'rules_v0'").count() == 0
    # The second run scored only what it published itself.
    assert FolderTopic(f"{scratch_dir}/content.classified").read(spark).count() == 2 * content.count()
