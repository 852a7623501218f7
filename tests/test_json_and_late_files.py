"""Strict JSON, late-delivered log files and the application's checkpoint folder."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from verdictkit.functions.jsonfmt import is_json, is_json_object
from verdictkit.operators import events as ev
from verdictkit.operators.feed import feed_items, latest_results, review_rows
from verdictkit.session import work_dir
from verdictkit.sources.logs import LOG_SCHEMA
from verdictkit.streaming import jobs as sj

# Made-up values: text, whether it is JSON, whether it is an object.
VALUES = [
    ('{"event_id":"a","text":"t"}', True, True), (' {"text":"t"} ', True, True), ('{"text":"t"} junk', False, False),
    ('{"text":"t"}{"text":"u"}', False, False), ('{"text":"t","text":"u"}', True, True), ('{"text":"t"', False, False),
    ("[1]", True, False), ("null", True, False), ("42", True, False), ("", False, False), ("1],[2", False, False),
    ("1,2", False, False), ("NaN", False, False), ("{'text':'t'}", False, False), (None, False, False),
    ('{"event_id":"a","text":"t"},0]', False, False), ("1,2]", False, False), ("1]", False, False), ("]", False, False), ("[[1]]", True, False),
]


def test_json_is_strict(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(VALUES)], "i int, v string")
    got = df.select("i", is_json(F.col("v")), F.coalesce(is_json_object(F.col("v")), F.lit(False))).orderBy("i").collect()
    assert [(r[1], r[2]) for r in got] == [(a, b) for _, a, b in VALUES]


def test_text_that_closes_an_array_is_no_json(spark):
    log = _record(spark, 1, '{"event_id":"a","text":"t"},0]').unionByName(_record(spark, 2, "1,2]"))
    assert {r["event_id"] for r in ev.parse_events(log).collect()} == {None}
    assert {r["reason"] for r in ev.quarantine_reasons(log).collect()} == {"not_object"}
    assert {r["parse_error"] for r in feed_items(log).collect()} == {True}


def test_numbers_keep_their_spelling(spark):
    # Made-up values of a text field and what is read from them.
    cases = {"1.50": "1.50", "-2E+3": "-2E+3", "7": "7", '"1.50"': "1.50", '"\\"text\\": 1.50"': '"text": 1.50', "true": "true", "null": None}
    for value, text in cases.items():
        assert ev.parse_events(_record(spark, 1, f'{{"event_id":1.0,"text" : {value}}}')).first()["text"] == text


def test_review_cells_show_shortest_numbers(spark):
    shown = {
        "1.50": "1.5", "1.0E-5": "1e-05", "0.00001": "1e-05", "0.0001": "0.0001", "0.00012345678901234567": "0.00012345678901234567",
        "12345678.25": "12345678.25", "1e15": "1000000000000000.0", "1E16": "1e+16", "1.25e-120": "1.25e-120", "-0.5": "-0.5", "0.0": "0.0",
        "12": "12", '"1.50"': "1.50", '"<1>"': "&lt;1&gt;", "null": "",
    }
    values = list(shown)
    log = _record(spark, 0, "no json")
    for i, value in enumerate(values, 1):
        log = log.unionByName(_record(spark, i, f'{{"prob_toxic":{value}}}'))
    found = review_rows(latest_results(log)).orderBy("position").collect()
    assert [r["prob_toxic"] for r in found] == ["", *shown.values()]


def _record(spark, offset, value):
    return spark.createDataFrame([(b"k", value.encode(), "t", 0, offset, None)], LOG_SCHEMA)


def test_trailing_text_is_no_event(spark):
    event = ev.parse_events(_record(spark, 1, '{"event_id":"a","text":"t"} junk')).first()
    assert event["event_id"] is None and event["text"] is None


def test_late_file_is_scored_once(spark, scratch_dir):
    landing, sink, checkpoint, started = (os.path.join(scratch_dir, n) for n in ("landing", "sink", "ckpt", "started"))
    event = '{"event_id":"%s","text":"free money"}'

    def run():
        sj.start_from_latest_rule_scoring(
            spark, os.path.join(landing, "*"), sink, checkpoint, started, available_now=True).awaitTermination()

    _record(spark, 5, event % "old").write.parquet(os.path.join(landing, "a"))
    run()
    late = os.path.join(landing, "b")
    _record(spark, 1, event % "late").write.parquet(late)
    for name in os.listdir(late):
        os.utime(os.path.join(late, name), (1_600_000_000, 1_600_000_000))
    run()
    run()
    assert [r["event_id"] for r in spark.read.parquet(sink).collect()] == ["late"]


def test_work_folders_do_not_nest(spark):
    depths = {work_dir(spark, "x").count("/") for _ in range(500)}
    assert len(depths) == 1
