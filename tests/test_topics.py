"""Topics in folders and on brokers, and first starts that were interrupted."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from verdictkit.sources import topics as tp
from verdictkit.sources.csv import read_labelled_csv, write_labelled_csv
from verdictkit.sources.logs import LOG_SCHEMA
from verdictkit.streaming import jobs as sj


def _records(spark, *rows):
    # Made-up records: partition, offset, event id.
    event = '{"event_id":"%s","text":"free money"}'
    return spark.createDataFrame([(b"k", (event % e).encode(), "t", p, o, None) for p, o, e in rows], LOG_SCHEMA)


def test_unknown_folder_topic_is_empty(spark, scratch_dir):
    topic = tp.topic_at(scratch_dir, "none")
    assert topic.read(spark).count() == 0 and topic.tail(spark, 5).count() == 0
    sj.start_rule_scoring(spark, topic, tp.topic_at(scratch_dir, "out"), f"{scratch_dir}/ckpt", available_now=True).awaitTermination()
    assert sj.read_verdict_sink(spark, tp.topic_at(scratch_dir, "out")).count() == 0


def test_tail_keeps_the_last_offsets(spark, scratch_dir):
    topic = tp.FolderTopic(os.path.join(scratch_dir, "t"))
    topic.append(_records(spark, (0, 1, "a"), (0, 7, "b"), (0, 9, "c"), (1, 0, "d")))
    ranges = tp.tail_ranges(topic.read(spark), "t", 3).orderBy("partition").collect()
    assert [tuple(r) for r in ranges] == [("t", 0, 7, 10), ("t", 1, 0, 1)]
    assert {r["offset"] for r in topic.tail(spark, 3).collect()} == {7, 9, 0}


def test_jobs_and_batches_share_a_topic(spark, scratch_dir):
    raw, out = tp.topic_at(scratch_dir, "raw"), tp.topic_at(scratch_dir, "out")
    raw.append(_records(spark, (0, 1, "a")))
    for job in ("one", "two", "one"):
        sj.start_rule_scoring(spark, raw, out, f"{scratch_dir}/{job}", available_now=True).awaitTermination()
    out.append(out.read(spark).limit(1))
    assert sj.read_verdict_sink(spark, out).where("prediction = 1").count() == 3


def test_broker_options():
    topic = tp.topic_at("kafka://a:9092,b:9092", "content.raw")
    assert topic == tp.BrokerTopic("a:9092,b:9092", "content.raw")
    assert topic.delivery() == {
        "kafka.bootstrap.servers": "a:9092,b:9092", "topic": "content.raw", "kafka.acks": "all", "kafka.linger.ms": "10",
    }
    # A made-up progress report, with offsets as text and as a mapping.
    for ends in ('{"content.raw":{"0":12,"1":0}}', {"content.raw": {"0": 12, "1": 0}}):
        assert tp.reported_ends({"sources": [{"endOffset": ends}]}, "content.raw") == {0: 12, 1: 0}
    assert tp.reported_ends(None, "content.raw") == {}


@pytest.mark.parametrize("backlog", [True, False])
@pytest.mark.parametrize("stop_at", ["after the backlog", "in the backlog"])
def test_interrupted_first_start_loses_nothing(spark, scratch_dir, monkeypatch, backlog, stop_at):
    landing, sink, checkpoint, started = (os.path.join(scratch_dir, n) for n in ("landing", "sink", "ckpt", "started"))
    os.makedirs(landing)

    def start():
        sj.start_from_latest_rule_scoring(spark, landing, sink, checkpoint, started, available_now=True).awaitTermination()

    if backlog:
        _records(spark, (0, 5, "old")).write.mode("append").parquet(landing)
    with monkeypatch.context() as patch:
        def stopped(*_, **__):
            raise KeyboardInterrupt

        patch.setattr(tp.FolderTopic, "start", stopped)
        with pytest.raises(KeyboardInterrupt):
            start()
    if backlog and stop_at == "in the backlog":
        # The batch was planned but not committed.
        for name in os.listdir(os.path.join(checkpoint, "commits")):
            os.remove(os.path.join(checkpoint, "commits", name))
    _records(spark, (0, 1, "new")).write.mode("append").parquet(landing)
    start()
    start()
    assert [r["event_id"] for r in spark.read.parquet(sink).collect()] == ["new"]


def test_any_text_survives_csv(spark, scratch_dir):
    texts = ["\u0001", "", None, " ", '"', "a\r\nb", "null", "\\", "\\N"]
    rows = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "id string, comment_text string")
    write_labelled_csv(rows, f"{scratch_dir}/csv")
    found = read_labelled_csv(spark, f"{scratch_dir}/csv").orderBy(F.col("id").cast("int"))
    assert [r["comment_text"] for r in found.collect()] == texts
