"""Document fingerprints by one-permutation MinHash.

A text's word shingles are hashed once.  The high bits of a hash choose one of
``bins`` bins and the smallest hash of each bin is kept.  An empty bin copies a
bin that a fixed hash sequence of its own number picks (optimal densification),
so two texts fill it alike as often as they are alike.  Only the low ``bits``
bits of each bin are stored, packed as hexadecimal text; ``likeness`` takes out
the matches that chance gives such short values.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdictkit.llm.wordhash import count_chars, mix, shingles, utf8_rows, whole_texts, word_hashes

BINS = 512
BITS = 4
WORDS = 5


def _probes(first: int, bins: int) -> np.ndarray:
    """The next 64 bins that each bin would copy, from attempt ``first`` on."""
    attempt = np.arange(first, first + 64, dtype=np.uint64)[:, None]
    seed = attempt * np.uint64(1 << 32) + np.arange(bins, dtype=np.uint64)[None, :]
    return (mix(seed + np.uint64(0x51ED270B)) % np.uint64(bins)).astype(np.int64)


_FIRST_PROBES = _probes(0, BINS)[:8]


@lru_cache
def _turns(bins: int) -> np.ndarray:
    """The first attempt at which each bin (row) would copy each bin (column)."""
    never = np.iinfo(np.int32).max
    turns, first = np.full((bins, bins), never, np.int32), 0
    while turns.max() == never:
        attempts = np.arange(first, first + 64, dtype=np.int32)[:, None]
        np.minimum.at(turns, (np.arange(bins), _probes(first, bins)), attempts)
        first += 64
    return turns


def bin_minima(hashes: np.ndarray, bins: int = BINS) -> np.ndarray:
    """The smallest hash of each bin, empty bins filled; ``bins`` is a power of two."""
    ordered = np.sort(hashes)
    home = (ordered >> np.uint64(64 - (bins.bit_length() - 1))).astype(np.int64)
    first = np.ones(len(home), bool)
    first[1:] = home[1:] != home[:-1]
    minima, full = np.zeros(bins, np.uint64), np.zeros(bins, bool)
    minima[home[first]] = ordered[first]
    full[home[first]] = True
    # Most empty bins find a full one in a few attempts.  Those of short texts
    # may need thousands, so for the rest the full bins are compared instead.
    empty = np.flatnonzero(~full)
    probes = (_FIRST_PROBES if bins == BINS else _probes(0, bins))[:, empty]
    hit = full[probes]
    found = np.flatnonzero(hit.any(axis=0))
    minima[empty[found]] = minima[probes[hit.argmax(axis=0)[found], found]]
    rest, sources = np.delete(empty, found), np.flatnonzero(full)
    if len(rest):
        minima[rest] = minima[sources[_turns(bins)[np.ix_(rest, sources)].argmin(axis=1)]]
    return minima


def fingerprint(body: np.ndarray, words: int = WORDS, bins: int = BINS, bits: int = BITS) -> str:
    """The packed fingerprint of a UTF-8 text; a text without words gives ``""``.

    ``bits`` is 4 or 8.
    """
    hashes = shingles(word_hashes(body, fold_case=True), words)
    if not len(hashes):
        return ""
    low = (mix(bin_minima(hashes, bins)) & np.uint64((1 << bits) - 1)).astype(np.uint8)
    return (low if bits == 8 else low[::2] << 4 | low[1::2]).tobytes().hex()


def likeness(a: str, b: str, bits: int = BITS) -> float:
    """Estimated Jaccard similarity of two fingerprints, 0 to 1.

    Equal fingerprints give 1, also two empty ones; an empty one is unlike any
    other.
    """
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    x, y = (np.frombuffer(bytes.fromhex(s), np.uint8) for s in (a, b))
    differ = x ^ y
    equal = np.mean(differ == 0) if bits == 8 else (np.mean(differ >> 4 == 0) + np.mean(differ & 15 == 0)) / 2
    chance = 2.0**-bits
    return float(max(0.0, (equal - chance) / (1 - chance)))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS) -> DataFrame:
    """``id, fingerprint`` of every document, without a shuffle.

    A null text counts as empty and repeated rows each give a row.  Other
    columns of the input are ignored.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [fingerprint(body, words) for body in utf8_rows(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made, pa.string())], [id_col, "fingerprint"])

    schema = T.StructType([docs.schema[id_col], T.StructField("fingerprint", T.StringType())])
    return whole_texts(docs).select(id_col, text_col).mapInArrow(rows, schema)


def edited_bytes(body: np.ndarray, other: np.ndarray) -> np.ndarray:
    """A text whose last quarter of code points is replaced by the first as many of another."""
    starts = np.flatnonzero((body & 0xC0) != 0x80)
    moved = len(starts) // 4
    if not moved:
        return body
    heads = np.flatnonzero((other & 0xC0) != 0x80)
    end = heads[moved] if moved < len(heads) else len(other)
    return np.concatenate([body[: starts[-moved]], other[:end]])


def with_successors(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Deal documents into slices of the id order, each followed by the next slice's first.

    Returns ``slice, lent, id, text`` rows sorted within partitions.  Slice
    limits are ids that occur, found in one pass over the id column, so the row
    that follows a slice is known beforehand: it is lent to the slice before,
    and the smallest id to the last slice.  No task sees more than its slices.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("id"), F.col(text_col).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / (8 * parts) for i in range(8 * parts)]
    limits = rows.agg(F.min("id"), F.percentile_approx("id", shares, 100 * parts)).first()
    limits = sorted({limits[0], *(limits[1] or [])} - {None})

    @F.pandas_udf("int")
    def slice_of(ids):
        import pandas as pd

        return pd.Series(np.searchsorted(limits, ids.to_numpy(), side="right") - 1)

    home = F.col("slice")
    before = F.pmod(home - 1, F.lit(max(1, len(limits))))
    own = F.struct(home.alias("slice"), F.lit(False).alias("lent"))
    lent = F.struct(before.cast("int").alias("slice"), F.lit(True).alias("lent"))
    places = F.when(F.col("id").isin(limits), F.array(own, lent)).otherwise(F.array(own))
    return (
        rows.withColumn("slice", slice_of("id"))
        .select(F.explode(places).alias("place"), "id", "text")
        .select("place.slice", "place.lent", "id", "text")
        .repartition(parts, "slice")
        .sortWithinPartitions("slice", "lent", "id", "text")
    )


def edit_sensitivity(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How fingerprints react to an edit of a quarter of each text.

    Each document is compared with its edited text (last quarter of its code
    points replaced by the beginning of the next document in id order) and with
    that next document.  Returns ``id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``.  Null texts count as empty;
    null ids come first in the order; rows that repeat an id follow each other
    in text order.  One document alone is its own successor.
    """
    schema = (
        f"{id_col} long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double"
    )
    names = [part.split()[0] for part in schema.split(", ")]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            out: list[tuple] = []
            places = zip(*(batch.column(i).to_pylist() for i in range(3)), utf8_rows(batch.column(3)), strict=True)
            for part, lent, key, body in places:
                if lent and waiting is None:
                    continue  # a repeated first id is lent more than once
                mark = fingerprint(body)
                if waiting is not None:
                    own_key, own_body, own_mark = waiting
                    edited = edited_bytes(own_body, body)
                    changed = fingerprint(edited)
                    out.append((
                        own_key, count_chars(own_body), hashlib.sha256(edited.tobytes()).hexdigest(), own_mark,
                        changed, likeness(own_mark, changed), likeness(own_mark, mark),
                    ))
                waiting = None if lent else (key, body, mark)
            columns = list(zip(*out, strict=True)) if out else [[]] * 7
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    found = with_successors(whole_texts(docs), id_col, text_col).mapInArrow(compared, schema)
    return found.withColumn(id_col, F.when(F.col(id_col) != -(2**63), F.col(id_col)))
