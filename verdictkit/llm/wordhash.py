"""Words, lines and shingles of UTF-8 texts as 64-bit hashes, vectorised.

Texts stay byte arrays taken straight from Arrow buffers, so text that is not
valid UTF-8 does no harm.  A word is a maximal run of bytes other than the
ASCII blanks (space, tab, line feed, vertical tab, form feed, return).  Hashes
are the same on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True

_EXACT = np.random.default_rng(20240501).integers(1, 2**64, 256, dtype=np.uint64, endpoint=False)
_FOLDED = _EXACT.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _EXACT[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_STEPS = np.random.default_rng(7).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def whole_texts(docs: DataFrame) -> DataFrame:
    """The same documents, with Arrow batches of at most 1,000 rows for their session.

    Texts are handed to Python workers whole, and the usual 10,000 long ones
    are more than a worker should hold at once.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return docs


def utf8_rows(column: pa.Array) -> Iterator[np.ndarray]:
    """The bytes of each row of a string column; a null row gives no bytes."""
    data = column.fill_null("").cast(pa.large_binary())
    ends = np.frombuffer(data.buffers()[1], np.int64)[data.offset : data.offset + len(data) + 1]
    body = np.frombuffer(data.buffers()[2] or b"", np.uint8)
    for i in range(len(data)):
        yield body[ends[i] : ends[i + 1]]


def count_chars(body: np.ndarray) -> int:
    """Code points of a UTF-8 text."""
    return int(np.count_nonzero((body & 0xC0) != 0x80))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each value over all of its 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(kind: str, n: int) -> np.ndarray:
    """The first n powers of the hash base ("up") or of its inverse ("down")."""
    if len(_powers[kind]) < n:
        step = _BASE if kind == "up" else pow(_BASE, -1, 2**64)
        grown = np.full(max(n, 2 * len(_powers[kind]), 1 << 16), step, np.uint64)
        grown[0] = 1
        _powers[kind] = np.multiply.accumulate(grown)
    return _powers[kind][:n]


def span_hashes(body: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A hash of the bytes of each span; equal spans have equal hashes.

    ``fold_case`` reads the letters A to Z as a to z.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(body) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _EXACT)[body] * _power("up", len(body)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power("down", len(body))[np.minimum(starts, len(body) - 1)])


def word_spans(body: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words of a text."""
    blank = np.ones(len(body) + 2, bool)
    blank[1:-1] = BLANK[body]
    turns = np.flatnonzero(blank[1:] != blank[:-1])
    return turns[::2], turns[1::2]


def word_hashes(body: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """One hash for each word of a text, in order."""
    return span_hashes(body, *word_spans(body), fold_case)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, in order.

    A text of fewer words is one shingle as a whole; a text without words has
    none.
    """
    size = min(size, len(words))
    if not size:
        return np.zeros(0, np.uint64)
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for j in range(size):
        total += words[j : j + n] * _STEPS[j % 64]
    return mix(total)
