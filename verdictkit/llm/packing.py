"""Packing token sequences into fixed windows by non-negative least squares.

Documents are kept whole where possible.  Their lengths (what is left of them
after full windows) are rounded up to a grid; every combination of at most
three grid lengths that fills a window is a recipe.  Non-negative least squares
finds how often to use each recipe so that together they use up the corpus's
length histogram.  Each task then follows the recipes on its own documents, and
what no recipe uses is laid end to end and cut at the window's border.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictkit.llm.tokens import token_ids
from verdictkit.llm.wordhash import whole_texts
from verdictkit.session import saved_table

WINDOW = 2048
GRID = 16


def recipes(units: int) -> list[tuple[int, ...]]:
    """Every way to write ``units`` as one, two or three lengths, longest first."""
    found: list[tuple[int, ...]] = [(units,)]
    for a in range(units - 1, 0, -1):
        rest = units - a
        if rest <= a:
            found.append((a, rest))
        found += [(a, b, rest - b) for b in range(min(a, rest - 1), 0, -1) if rest - b <= b]
    return found


def solve_counts(columns: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Non-negative least squares by an active set: min ``|columns @ x - target|``, x >= 0."""
    x = np.zeros(columns.shape[1])
    active = np.zeros(len(x), bool)
    limit = 1e-9 * max(1.0, float(np.abs(columns.T @ target).max(initial=0)))
    for _ in range(3 * len(x)):
        slope = columns.T @ (target - columns @ x)
        slope[active] = -np.inf
        best = int(slope.argmax())
        if slope[best] <= limit:
            break
        active[best] = True
        while True:
            wanted = np.zeros(len(x))
            wanted[active] = np.linalg.lstsq(columns[:, active], target, rcond=None)[0]
            low = active & (wanted <= 1e-12)
            if not low.any():
                break
            step = np.min(x[low] / np.maximum(x[low] - wanted[low], 1e-300))
            x += step * (wanted - x)
            active &= x > 1e-12
            x[~active] = 0
        x = wanted
    return x


def plan_windows(histogram: dict[int, int], window: int = WINDOW, grid: int = GRID) -> list[tuple[tuple[int, ...], float]]:
    """Recipes and how often to use each, for a histogram of lengths below ``window``."""
    units = window // grid
    found = recipes(units)
    columns = np.zeros((units, len(found)))
    for i, recipe in enumerate(found):
        for length in recipe:
            columns[length - 1, i] += 1
    target = np.zeros(units)
    for length, count in histogram.items():
        if length:
            target[-(-length // grid) - 1] += count
    counts = solve_counts(columns, target / max(1.0, target.sum())) * target.sum()
    return [(recipe, float(count)) for recipe, count in zip(found, counts, strict=True) if count > 0]


class _Packer:
    """Packs the documents of one task, a batch at a time."""

    def __init__(self, plan: list[tuple[tuple[int, ...], float]], total: int, window: int, grid: int, first_id: int) -> None:
        self.plan = sorted(plan, key=lambda p: (-len(p[0]), -p[1]))
        self.owed = np.zeros(len(plan))
        self.share = np.array([count for _, count in self.plan]) / max(1, total)
        self.window, self.grid, self.next_id = window, grid, first_id

    def pack(self, lengths: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """``row, start, length, sequence, offset`` of every piece of a batch."""
        whole = lengths // self.window * self.window
        left: dict[int, list[int]] = defaultdict(list)
        for row, (full, length) in enumerate(zip(whole.tolist(), lengths.tolist(), strict=True)):
            for start in range(0, full, self.window):
                yield row, start, self.window, self._take_id(), 0
            if length > full:
                left[-(-(length - full) // self.grid)].append(row)
        self.owed += self.share * len(lengths)
        for i, (recipe, _) in enumerate(self.plan):
            times = min(int(self.owed[i]), *(len(left[u]) // recipe.count(u) for u in recipe))
            self.owed[i] -= times
            for _ in range(times):
                sequence, offset = self._take_id(), 0
                for unit in recipe:
                    row = left[unit].pop()
                    length = int(lengths[row] - whole[row])
                    yield row, int(whole[row]), length, sequence, offset
                    offset += length
        self.owed %= 1
        sequence, offset = -1, self.window
        for unit in sorted(left, reverse=True):
            for row in left[unit]:
                start = int(whole[row])
                while start < lengths[row]:
                    if offset == self.window:
                        sequence, offset = self._take_id(), 0
                    length = min(self.window - offset, int(lengths[row]) - start)
                    yield row, start, length, sequence, offset
                    start, offset = start + length, offset + length

    def _take_id(self) -> int:
        self.next_id += 1
        return self.next_id - 1


def pack_tokens(tokens: DataFrame, id_col: str, window: int = WINDOW, grid: int = GRID) -> DataFrame:
    """Pieces of token sequences and where each lies.

    ``tokens`` has the columns ``id_col`` and ``ids`` (little-endian 32-bit ids)
    and is read twice.  Returns ``id, start, length, doc_tokens, sequence_id,
    offset, ids`` for each piece; every id lies in exactly one piece.  A
    sequence holds at most ``window`` ids, from offset 0 on without gaps.
    """
    n = F.octet_length("ids") / 4
    counted = tokens.groupBy((n.cast("long") % window).alias("rest")).count().collect()
    histogram = {row["rest"]: row["count"] for row in counted}
    plan, total = plan_windows(histogram, window, grid), sum(histogram.values())
    kind = tokens.schema[id_col].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(plan, total, window, grid, TaskContext.get().partitionId() << 40)
        for batch in batches:
            ids = batch.column(1)
            lengths = np.array([len(x.as_buffer()) // 4 if x.is_valid else 0 for x in ids], np.int64)
            pieces = np.array(list(packer.pack(lengths)), np.int64).reshape(-1, 5)
            row, start, length, sequence, offset = pieces.T
            parts = [ids[r].as_buffer()[4 * s : 4 * (s + k)] for r, s, k in zip(row.tolist(), start.tolist(), length.tolist(), strict=True)]
            columns = [batch.column(0).take(pa.array(row)), *map(pa.array, (start, length, lengths[row], sequence, offset))]
            names = [id_col, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([p.to_pybytes() for p in parts], pa.binary())], names)

    schema = f"`{id_col}` {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return tokens.select(id_col, "ids").mapInArrow(packed, schema)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW
) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and pack them (see ``pack_tokens``).

    Null and empty texts are just the end id.  Repeated rows are packed as
    often as they occur; other input columns are ignored.
    """
    tokens = whole_texts(docs).select(F.col(id_col), token_ids(F.col(text_col), tokenizer_path, end_id).alias("ids"))
    return pack_tokens(saved_table(tokens, "token-ids"), id_col, window)
