"""Publishing round trip and streaming jobs: stream equals batch, restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from oracle import assert_same_rows, duck_connection
from verdictkit.operators import events as ev
from verdictkit.operators import verdicts as vd
from verdictkit.plans import publishing as pl
from verdictkit.plans import raw_log as rl
from verdictkit.plans import streams as st
from verdictkit.plans import verdict_log as vl
from verdictkit.plans.common import table_path
from verdictkit.streaming import jobs as sj

UUID4 = r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$"


def test_publish_round_trip(spark, sf001):
    out = pl.publish_content_events(spark, sf001)
    content = spark.read.parquet(table_path(sf001, "content_items"))
    assert out.count() == content.count()
    assert out.select("event_id").distinct().count() == out.count()
    assert out.where(~F.col("event_id").rlike(UUID4)).count() == 0
    assert out.where(~F.col("created_at").rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}\+00:00$")).count() == 0
    assert out.where(F.col("key") != F.col("content_id")).count() == 0
    got = out.groupBy("content_id", "text").count()
    want = content.groupBy("content_id", "text").count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_non_ascii_written_unescaped(spark):
    # Made-up content row with non-ASCII text.
    df = spark.createDataFrame([("c_1", "Größe 数据 🔥")], "content_id string, text string")
    value = pl.pb.content_events(df).select(F.col("value").cast("string")).first()[0]
    assert "Größe 数据 🔥" in value


def test_stream_equals_batch(spark, sf001):
    streamed = st.stream_rule_scoring(spark, sf001)
    batch = rl.rule_verdicts(spark, sf001)
    cols = ["event_id", "created_at", "content_id", "text", "prediction", "model_version"]
    s = streamed.select(*cols)
    b = batch.select(*cols)
    assert s.exceptAll(b).count() == 0 and b.exceptAll(s).count() == 0
    assert streamed.where(F.col("key").isNull() != F.col("content_id").isNull()).count() == 0
    parsed = ev.with_created_ts(streamed)
    law = parsed.where(F.col("created_ts").isNotNull()).where(
        F.col("latency_ms") != (F.unix_seconds("processed_at") - F.unix_seconds("created_ts")) * 1000
    )
    assert law.count() == 0


def test_hourly_counts_match_batch(spark, sf001):
    got = st.stream_flag_counts_hourly(spark, sf001)
    verdicts = vd.rule_verdicts(rl.event_parse(spark, sf001))
    want = verdicts.groupBy(F.date_trunc("hour", "kafka_timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("prediction").cast("bigint").alias("flagged"),
        F.count_if(F.col("event_id").isNull() | F.col("text").isNull()).alias("invalid"),
    )
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_current_verdicts_stream_matches_sql(spark, sf001):
    assert_same_rows(
        st.current_verdicts_stream(spark, sf001), duck_connection(sf001),
        vl.CURRENT_VERDICT_BY_CONTENT_SQL,
    )


def test_current_verdict_merge_is_idempotent(spark, sf001, scratch_dir):
    log = spark.read.parquet(table_path(sf001, "verdict_log"))
    table = os.path.join(scratch_dir, "current")
    first, second = log.where(F.col("offset") % 2 == 0), log.where(F.col("offset") % 2 == 1)
    sj.merge_current_verdicts(first, table, 0)
    sj.merge_current_verdicts(second, table, 1)
    once = sorted(map(tuple, sj.read_current_verdicts(spark, table).collect()), key=str)
    sj.merge_current_verdicts(second, table, 1)
    again = sorted(map(tuple, sj.read_current_verdicts(spark, table).collect()), key=str)
    assert once == again
    whole = vd.newest_verdicts(vd.verdict_fields(log)).collect()
    assert sorted(map(tuple, whole), key=str) == once


def test_current_verdict_batches_write_only_changes(spark, sf001, scratch_dir):
    log = spark.read.parquet(table_path(sf001, "verdict_log"))
    table = os.path.join(scratch_dir, "current")
    assert sj.read_current_verdicts(spark, table).columns == list(vd.CURRENT_VERDICT_COLUMNS)
    for batch in range(5):
        sj.merge_current_verdicts(log.where(F.col("offset") % 5 == batch), table, batch, compact_every=3)
    written = {r["batch"]: r["count"] for r in spark.read.parquet(table).groupBy("batch").count().collect()}
    fields = vd.verdict_fields(log).where("content_id is not null")
    ids = {
        r[0]: r[1] for r in
        fields.groupBy(F.col("offset") % 5).agg(F.countDistinct("content_id")).collect()
    }
    assert all(written[b] == ids[b] for b in (0, 1, 2, 4)) and written[3] > ids[3]  # the fourth compacts
    whole = vd.newest_verdicts(fields)
    got = sj.read_current_verdicts(spark, table)
    assert got.exceptAll(whole).isEmpty() and whole.exceptAll(got).isEmpty()
