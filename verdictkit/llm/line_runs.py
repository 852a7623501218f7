"""Removing runs of lines that occurred before, by a suffix array over line ids.

Every line of the corpus is a symbol and every document a sequence of symbols.
Suffixes are ranked by their first 1, 2, 4, 8, ... lines (prefix doubling): the
rank of a longer prefix is the place of its two halves' ranks in sorted order.
Suffixes of equal rank are an interval of the suffix array whose common prefix
is at least that long; those alone in their interval need no further rounds.
Intervals of the lengths in between then give the longest prefix that each
place shares with any earlier one, and so the maximal runs to remove.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdictkit.llm.columns import once
from verdictkit.session import saved_table

_PLACE = ["doc", "mark", "pos"]
_WORD = r"[^\x20\x09-\x0D]+"


def _key(id_col: str, text_col: str) -> list[Column]:
    """Document order: by id, rows without an id last, then by a hash of the text."""
    return [F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)).alias("doc"), F.xxhash64(text_col).alias("mark")]


def _line_places(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc, mark, pos, line`` for the lines that occur more than once.

    Places are made distinct before the join and written right after it, so
    Spark is free to split the places of a very common line.
    """
    lines = docs.select(*_key(id_col, text_col), F.posexplode(F.split(text_col, "\n", -1)).alias("pos", "text"))
    lines = saved_table(lines.select(*_PLACE, F.xxhash64("text").alias("line")).distinct(), "line-ids")
    often = saved_table(lines.groupBy("line").count().where("count > 1").select("line"), "common-lines")
    return saved_table(lines.join(often, "line").select(*_PLACE, "line"), "common-line-places")


def _ranked(halves: DataFrame) -> DataFrame:
    """Rank places by their two halves; places alone in their interval drop out.

    Gives ``doc, mark, pos, rank`` and ``first``, the earliest place of the
    interval.  The number of places of an interval is not limited: intervals
    are summed up before the shuffle, and Spark splits large ones in the join.
    """
    intervals = halves.groupBy("left", "right").agg(F.count("*").alias("n"), F.min(F.struct(*_PLACE)).alias("first")).where("n > 1")
    ordered = intervals.repartitionByRange("left", "right").sortWithinPartitions("left", "right")
    ranks = ordered.select("left", "right", "first", F.monotonically_increasing_id().alias("rank"))
    return saved_table(halves.join(ranks, ["left", "right"]).select(*_PLACE, "rank", "first"), "suffix-ranks")


def suffix_ranks(docs: DataFrame, id_col: str, text_col: str) -> list[DataFrame]:
    """The ranks of repeated suffixes by their first 1, 2, 4, ... lines."""
    lines = _line_places(docs, id_col, text_col)
    levels = [_ranked(lines.select(*_PLACE, F.col("line").alias("left"), F.lit(0).alias("right")))]
    while not levels[-1].isEmpty():
        last, step = levels[-1], 2 ** (len(levels) - 1)
        after = last.select("doc", "mark", (F.col("pos") - step).alias("pos"), F.col("rank").alias("right"))
        levels.append(_ranked(last.select(*_PLACE, F.col("rank").alias("left")).join(after, _PLACE)))
    return levels[:-1]


def _longer_matches(levels: list[DataFrame]) -> list[DataFrame]:
    """``doc, mark, pos, length, first`` for matches of lengths between the doubled ones.

    Intervals are split by ever shorter continuations.  Places that go on alike
    form a longer interval, in which all but the first have found a match.  The
    first also stays behind for all of them, to be split by a shorter one.
    """
    here, found, active = F.struct(*_PLACE), [], None
    for level in range(len(levels) - 1, -1, -1):
        if active is not None:
            after = levels[level].select("doc", "mark", F.col("pos").alias("end"), F.col("rank").alias("next"))
            halves = active.withColumn("end", F.col("pos") + F.col("length")).join(after, ["doc", "mark", "end"], "left")
            longer = halves.where("next is not null").groupBy("interval", "next").agg(F.count("*").alias("n"), F.min(here).alias("first"))
            # Written before the join, so that Spark may split a large interval there.
            longer = saved_table(longer.where("n > 1"), "longer-intervals")
            split = saved_table(halves.join(longer, ["interval", "next"], "left").select("interval", "next", *_PLACE, "length", "first"), "split-intervals")
            grown = split.where("first is not null").select(
                F.xxhash64("interval", "next").alias("interval"), *_PLACE, (F.col("length") + 2**level).alias("length"), "first"
            )
            found.append(grown.where(F.col("first") < here).select(*_PLACE, "length", "first"))
            stay = split.where(F.col("first").isNull() | (F.col("first") == here))
            active = stay.select("interval", *_PLACE, "length").unionByName(grown.drop("first"))
        start = levels[level].select(F.xxhash64(F.lit(level), "rank").alias("interval"), *_PLACE, F.lit(2**level).alias("length"))
        if level + 1 < len(levels):
            start = start.join(levels[level + 1].where(F.col("first") < here).select(*_PLACE), _PLACE, "left_anti")
        active = start if active is None else active.unionByName(start)
    return found


def repeated_runs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc, mark, pos, length, first``: the longest runs of lines that an earlier place holds too.

    ``first`` is the earliest place that holds the whole run.  Runs inside an
    earlier run of their document are left out.
    """
    levels = suffix_ranks(docs, id_col, text_col)
    here = F.struct(*_PLACE)
    if not levels:
        return _line_places(docs, id_col, text_col).select(*_PLACE, F.lit(0).alias("length"), here.alias("first")).limit(0)
    found = _longer_matches(levels)
    for level, ranks in enumerate(levels):
        found.append(ranks.where(F.col("first") < here).select(*_PLACE, F.lit(2**level).alias("length"), "first"))
    runs = functools.reduce(DataFrame.unionByName, found).groupBy(*_PLACE).agg(F.max(F.struct("length", "first")).alias("run")).select(*_PLACE, "run.*")
    # A run inside an earlier one of its document tells nothing more.
    reach = F.max(F.col("pos") + F.col("length")).over(Window.partitionBy("doc", "mark").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.withColumn("reach", reach).where(F.col("reach").isNull() | (F.col("pos") + F.col("length") > F.col("reach")))
    return runs.select(*_PLACE, "length", "first")


def drop_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """Documents without the line runs of ``min_words`` words or more that occurred before.

    The first occurrence in document order stays; later ones go, also within
    one document.  All columns are returned, and ``removed_runs``, the deleted
    ``start, length, from_id, from_start`` in lines, replaces a column of that
    name.  Null and empty texts stay as they are.  Rows that repeat both id and
    text count as one document and are treated alike.
    """
    runs = repeated_runs(docs, id_col, text_col)
    runs = runs.groupBy("doc", "mark").agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("pos").alias("start"), "length", F.col("first.doc").alias("from_id"), F.col("first.pos").alias("from_start")
        ))).alias("runs")
    )
    keyed = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"), *_key(id_col, text_col))
    joined = keyed.join(runs, ["doc", "mark"], "left")

    def cut(lines: Column) -> Column:
        """The runs that are long enough, and the text without them."""
        words = lambda run: F.regexp_count(F.array_join(F.slice(lines, run["start"] + 1, run["length"]), "\n"), F.lit(_WORD))
        inside = lambda at, run: (run["start"] <= at) & (at < run["start"] + run["length"])
        left = lambda gone: F.filter(lines, lambda _, at: ~F.exists(gone, lambda run: inside(at, run)))
        return once(F.filter("runs", lambda run: words(run) >= min_words), lambda gone: F.struct(
            gone.alias("gone"), F.when(F.size(gone) > 0, F.array_join(left(gone), "\n")).alias("text")
        ))

    joined = joined.withColumn("cut", F.when(F.col("runs").isNotNull(), once(F.split("text", "\n", -1), cut)))
    others = [F.col("row")[c].alias(c) for c in docs.columns if c not in (text_col, "removed_runs")]
    nothing = F.array().cast(joined.schema["runs"].dataType)
    found = joined.select(*others, F.coalesce("cut.text", "text").alias(text_col), F.coalesce("cut.gone", nothing).alias("removed_runs"))
    return found.select(*[c for c in docs.columns if c != "removed_runs"], "removed_runs")
