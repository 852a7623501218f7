"""How quality filters interact: what each one removes, in every order of applying them.

Texts are counted by the set of filters that they fail.  A walk through all
subsets of the filters in Gray code order switches one filter on or off at a
time.  Each cell of equal failures keeps a counter of its active failing filters
and survives while that is zero, so running totals give the survivors of every
subset.  Any step of any order is then the difference of two subsets.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdictkit.session import saved_table

FILTERS = "ABCDE"
_WORD = r"[^\x20\x09-\x0D]+"
_TOTALS = ["rows", "good", "toxic"]
_COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def survivors(cells: np.ndarray) -> np.ndarray:
    """What is left under each subset of filters.

    ``cells[m]`` holds the totals of the rows that fail exactly the filters of
    bit mask ``m``; the result has a row for each mask of active filters.
    """
    masks = np.arange(len(cells))
    failing = np.zeros(len(cells), int)
    left, running = np.zeros_like(cells), cells.sum(axis=0)
    left[0] = running
    for step in range(1, len(cells)):
        subset, before = step ^ step >> 1, (step - 1) ^ (step - 1) >> 1
        switched = subset ^ before
        hit = (masks & switched) > 0
        if subset & switched:
            running = running - cells[hit & (failing == 0)].sum(axis=0)
            failing[hit] += 1
        else:
            failing[hit] -= 1
            running = running + cells[hit & (failing == 0)].sum(axis=0)
        left[subset] = running
    return left


def order_effects(cells: np.ndarray, filters: Sequence[str]) -> list[tuple]:
    """``filter_order, step`` and the counts of every step of every order."""
    left = survivors(cells)
    masks = np.arange(len(cells))
    fails = [int(cells[(masks >> f & 1) > 0, 0].sum()) for f in range(len(filters))]
    steps = []
    for order in itertools.permutations(range(len(filters))):
        active = 0
        for step, f in enumerate(order, 1):
            gone = left[active] - left[active | 1 << f]
            active |= 1 << f
            steps.append((order, step, f, int(left[active][0]), *map(int, gone)))
    shares = [sum(s[4] for s in steps if s[2] == f) for f in range(len(filters))]
    return [
        ("".join(filters[i] for i in order), step, kept, removed, fails[f] - removed, int(cells[1 << f, 0]), good, toxic, shares[f])
        for order, step, f, kept, removed, good, toxic in steps
    ]


def audit_orders(cells: DataFrame, filters: Sequence[str]) -> DataFrame:
    """One row for each part, order and step from ``part, mask, rows, good, toxic``.

    ``mask`` has a bit for each filter that the counted rows fail, the first
    filter's lowest.  A part has at most two to the number of filters rows.
    """
    names = ["part", "filter_order", "step", *_COUNTS]

    def walked(key: tuple, table: pa.Table) -> pa.Table:
        counts = np.zeros((2 ** len(filters), len(_TOTALS)), np.int64)
        np.add.at(counts, table["mask"].to_numpy(), np.stack([table[c].to_numpy() for c in _TOTALS], axis=1))
        columns = list(zip(*order_effects(counts, filters), strict=True))
        types = [pa.string(), pa.int32(), *[pa.int64()] * len(_COUNTS)]
        part = pa.array([key[0].as_py()] * len(columns[0]), pa.string())
        return pa.table([part, *map(pa.array, columns, types)], names)

    schema = f"part string, filter_order string, step int, {', '.join(f'{c} long' for c in _COUNTS)}"
    return cells.groupBy("part").applyInArrow(walked, schema)


def _text_failures(text: Column) -> Column:
    """Bits of the filters A to D: few words, few distinct words, many capitals, a symbol."""
    words = F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))

    def bits(found: Column) -> Column:
        few = F.size(found) < 200
        repeated = 100 * F.size(F.array_distinct(found)) < 50 * F.size(found)
        capitals = 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text)
        failed = [few, repeated, capitals, text.rlike("[#$%&*|]")]
        return sum((f.cast("int") * 2**i for i, f in enumerate(failed[1:], 1)), failed[0].cast("int"))

    return F.transform(F.array(words), bits)[0]


def audit_documents(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang"
) -> DataFrame:
    """The effect of five filters on every part of a corpus, in all 120 orders.

    A text fails A with under 200 words, B if under half of its words are
    distinct, C if over 3% of its characters are capitals A to Z, D if it holds
    one of ``#$%&*|``, and E if a document with a smaller id has the same text.
    ``labels`` gives ``quality`` and ``toxic`` by id.

    Null texts count as empty, a null part as the empty name.  Of rows that
    repeat id and text one passes E; rows without an id come last.  Texts may
    be of any length, other columns are ignored, and an empty table has no parts.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    measured = docs.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(part_col, F.lit("")).alias("part"), _text_failures(text).alias("mask"),
        F.xxhash64(text).alias("hash_1"), F.xxhash64(F.lit(1), text).alias("hash_2"),
    )
    marks = labels.groupBy(F.col(id_col).cast("long").alias("id")).agg(
        *(F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(a) for c, a in (("quality", "good"), ("toxic", "toxic")))
    )
    rows = saved_table(measured.join(marks, "id", "left").fillna(0, ["good", "toxic"]), "filter-failures")

    # The first document of each text passes E.  All others are what remains of the
    # totals without them, so no row has to look up its first copy.
    order = F.struct(F.col("id").isNull().alias("last"), "id", "part", "mask", "good", "toxic")
    first = rows.groupBy("hash_1", "hash_2").agg(F.min(order).alias("first")).select("first.*")
    duplicate = 2 ** FILTERS.index("E")
    counted = rows.select("part", (F.col("mask") + duplicate).alias("mask"), F.lit(1).alias("rows"), "good", "toxic")
    for sign, mask in ((1, F.col("mask")), (-1, F.col("mask") + duplicate)):
        counted = counted.unionByName(first.select(
            "part", mask.alias("mask"), F.lit(sign).alias("rows"), *((sign * F.col(c)).alias(c) for c in ("good", "toxic"))
        ))
    cells = counted.groupBy("part", "mask").agg(*(F.sum(c).cast("long").alias(c) for c in _TOTALS))
    return audit_orders(cells, FILTERS)
