"""The archive of topic records and the backlog of the scorers."""

from __future__ import annotations

import glob
import os
import shutil
from datetime import datetime, timedelta, timezone

import pytest

from oracle import assert_same_rows, duck_connection
from verdictkit.operators import archive as ar
from verdictkit.operators import backlog as bl
from verdictkit.plans import archiving as av
from verdictkit.plans import scoring as sc
from verdictkit.sources.logs import LOG_SCHEMA

START = datetime(2026, 5, 4, 23, 59, tzinfo=timezone.utc)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (av.archive_topics, av.ARCHIVE_TOPICS_SQL), (sc.scoring_backlog, sc.SCORING_BACKLOG_SQL),
], ids=["archive", "backlog"])
def test_matches_sql(spark, data_root, scale, job, sql):
    data_dir = os.path.join(data_root, scale)
    assert_same_rows(job(spark, data_dir), duck_connection(data_dir), sql)


def _records(spark, *offsets):
    """Made-up records, 20 seconds apart over midnight; all share a key and a value that is no JSON."""
    rows = [(b"k" if o % 2 else None, b"\xff{", f"topic {o % 3}", o % 2, o, START + timedelta(seconds=20 * o)) for o in offsets]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def _rows(df):
    return [tuple(r) for r in df.orderBy("offset").collect()]


def _held(spark, path):
    return _rows(ar.read_archive(spark, path).drop("day"))


def _files(path):
    return sorted(glob.glob(f"{path}/**/*.parquet", recursive=True))


def test_overlapping_snapshots_in_any_order(spark, scratch_dir):
    want = _rows(_records(spark, *range(12)))
    for name, runs in {"forward": [range(6), range(3, 12)], "backward": [range(3, 12), range(6), range(12)]}.items():
        path = f"{scratch_dir}/{name}"
        for offsets in runs:
            ar.archive_records(_records(spark, *offsets, *offsets), path)
        assert _held(spark, path) == want
    days = {(r["topic"], str(r["day"]), r["partition"]): tuple(r)[3:] for r in ar.archive_summary(ar.read_archive(spark, path)).collect()}
    # Offsets from 3 on lie after midnight.
    assert days["topic 0", "2026-05-04", 0] == (1, 0, 0, 2)
    assert days["topic 0", "2026-05-05", 1] == (2, 3, 9, 6)


def test_rerun_changes_nothing_and_repairs_an_interrupted_run(spark, scratch_dir):
    whole, broken = f"{scratch_dir}/whole", f"{scratch_dir}/broken"
    ar.archive_records(_records(spark, *range(12)), whole)
    files = {f: os.path.getmtime(f) for f in _files(whole)}
    ar.archive_records(_records(spark, *range(12)), whole)
    assert sum(spark.read.parquet(f).count() for f in _files(whole) if f not in files) == 0
    assert all(os.path.getmtime(f) == time for f, time in files.items())
    # An interrupted run had moved only every other file to its place.
    for f in list(files)[::2]:
        target = os.path.join(broken, os.path.relpath(f, whole))
        os.makedirs(os.path.dirname(target), exist_ok=True)
        shutil.copy(f, target)
    assert 0 < len(_held(spark, broken)) < 12
    ar.archive_records(_records(spark, *range(12)), broken)
    assert _held(spark, broken) == _held(spark, whole)


def _events(spark, *waits):
    rows = [("s", None if a is None else START + timedelta(seconds=a), None if b is None else START + timedelta(seconds=b)) for a, b in waits]
    return spark.createDataFrame(rows, "model_version string, first_delivery timestamp, first_verdict timestamp")


def test_backlog_by_hand(spark):
    found = bl.scoring_backlog(_events(spark, (0, 59.9), (10, 60), (59, 600), (130, 100), (None, 5), (5, None))).orderBy("minute").collect()
    seconds = lambda t: None if t is None else (t.replace(tzinfo=timezone.utc) - START).total_seconds()
    assert [(seconds(r["minute"]), r["arrived"], r["scored"], r["waiting"], seconds(r["oldest_delivery"])) for r in found] == [
        (0, 3, 1, 2, 10), (60, 0, 2, 1, 59), (120, 1, 0, 1, 59), (600, 0, 1, 0, None),
    ]
    assert bl.scoring_backlog(_events(spark, (None, 5))).count() == 0


def test_backlog_of_long_waits(spark):
    # Every pair of minutes up to 40, so that all kinds of stretches occur.
    waits = [(60 * a + b, 60 * b + a) for a in range(40) for b in range(a, 40)]
    for r in bl.scoring_backlog(_events(spark, *waits)).collect():
        end = (r["minute"].replace(tzinfo=timezone.utc) - START).total_seconds() + 60
        waiting = [a for a, b in waits if a < end <= b]
        oldest = START + timedelta(seconds=min(waiting)) if waiting else None
        assert r["waiting"] == len(waiting)
        assert (r["oldest_delivery"] and r["oldest_delivery"].replace(tzinfo=timezone.utc)) == oldest
