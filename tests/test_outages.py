"""When scorers were down."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta, timezone

import pytest

from oracle import assert_same_rows, duck_connection
from verdictkit.operators import outages as ou
from verdictkit.plans import scoring as sc

START = datetime(2026, 5, 4, 10, tzinfo=timezone.utc)


def _found(spark, events, min_events):
    """Runs as seconds after the start, from made-up events: delivery in seconds, number of verdicts."""
    rows = [("s", None if at is None else START + timedelta(seconds=at), verdicts) for at, verdicts in events]
    df = spark.createDataFrame(rows, "model_version string, first_delivery timestamp, verdicts long")
    seconds = lambda t: None if t is None else (t.replace(tzinfo=timezone.utc) - START).total_seconds()
    runs = ou.scorer_outages(df, min_events).collect()
    return sorted((seconds(r["first_lost_ts"]), seconds(r["last_lost_ts"]), seconds(r["resumed_ts"]), r["lost_events"]) for r in runs)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    found = sc.scorer_outages(spark, data_dir)
    assert found.count() > 0
    assert_same_rows(found, duck_connection(data_dir), sc.SCORER_OUTAGES_SQL)


def test_outages_by_hand(spark):
    events = [(0, 1), (10, 0), (20, 0), (20, 1), (30, 0), (70, 0), (500, 0), (501, 2), (502, 1), (900, 0), (901, 0), (None, 1)]
    assert _found(spark, events, 1) == [(10, 20, 20, 2), (30, 500, 501, 3), (900, 901, None, 2)]
    assert _found(spark, events, 3) == [(30, 500, 501, 3)]
    assert _found(spark, [(None, 1)], 1) == []


def test_outages_equal_a_walk_through_all_events(spark):
    rng = random.Random(5)
    events = [(at, int(rng.random() < 0.3)) for at in rng.sample(range(3000), 400)]
    expected, run = [], []
    for at, verdicts in [*sorted(events), (None, 1)]:
        if verdicts and run:
            expected.append((run[0], run[-1], at, len(run)))
        run = [] if verdicts else [*run, at]
    assert _found(spark, events, 1) == expected
