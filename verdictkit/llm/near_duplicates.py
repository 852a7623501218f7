"""Near-duplicate documents by an LSH forest and full comparison of neighbours.

Documents with the same shingle set form one class at once.  Each class gets a
MinHash signature of 128 values.  The forest holds the classes in ``TREES``
orders, each of which sorts by another sequence of these values.  Classes with a
long common prefix in an order are neighbours there.  A prefix starts at four
values: two classes with a similarity of 0.8 share none of these in any order
once in 20 million times.

First every class is compared with the most central one of each such region,
which joins up an original and its copies however many there are.  Then
neighbours that are not connected yet are compared with each other.  Classes of
regions with more than ``CROWD`` of them, such as texts that share a template,
meet by their rare shingles instead: with all shingles in one fixed order,
similar sets have one in common among the first fifth of each.  With rare
shingles first, a shared template brings no texts together, and no similar pair
is left out whatever the order.  Only links leave a task, never candidate pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdictkit.llm.components import components
from verdictkit.llm.wordhash import mix, shingles, utf8_rows, whole_texts, word_hashes
from verdictkit.session import saved_table

TREES = 32
CROWD = 256  # classes that are compared with each other in one piece
BINS = 1 << 20  # in which shingles are counted to tell rare from common ones

_HASHES = 4 * TREES
_rng = np.random.default_rng(99)
_FACTOR = _rng.integers(0, 2**31, _HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSET = _rng.integers(0, 2**32, _HASHES, dtype=np.uint32)
_LONG = T.LongType()
_SIGNED = T.StructType([
    T.StructField("n", _LONG), T.StructField("set_1", _LONG), T.StructField("set_2", _LONG),
    T.StructField("keys", T.ArrayType(_LONG)),
])


def signature(hashes: np.ndarray) -> np.ndarray:
    """The first four values of each order, of 16 bits each; together they are the whole signature."""
    least = np.full(_HASHES, 2**32 - 1, np.uint32)
    short = (hashes >> np.uint64(32)).astype(np.uint32)[:, None]
    for i in range(0, len(short), 1024):
        np.minimum(least, (short[i : i + 1024] * _FACTOR + _OFFSET).min(axis=0), out=least)
    return (least * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(">u2").view(">i8").astype(np.int64)


def _signer(words: int):
    """A column function: size, two hashes and signature keys of a text's shingle set."""

    @F.arrow_udf(_SIGNED)
    def signed(texts: pa.Array) -> pa.Array:
        heads, keys = [], []
        for body in utf8_rows(texts):
            found = np.unique(shingles(word_hashes(body, fold_case=True), words))
            sums = np.array([found.sum(dtype=np.uint64), mix(found).sum(dtype=np.uint64)]).view(np.int64)
            heads.append((len(found), *sums.tolist()))
            keys.append(signature(found) if len(found) else None)
        n, one, two = (pa.array(c, pa.int64()) for c in zip(*heads, strict=True)) if heads else [pa.array([], pa.int64())] * 3
        return pa.StructArray.from_arrays([n, one, two, pa.array(keys, pa.list_(pa.int64()))], ["n", "set_1", "set_2", "keys"])

    return signed


def _set_reader(words: int):
    """A column function: the distinct shingle hashes of a text."""

    @F.arrow_udf(T.ArrayType(_LONG))
    def shingle_set(texts: pa.Array) -> pa.Array:
        found = [np.unique(shingles(word_hashes(body, fold_case=True), words)).view(np.int64) for body in utf8_rows(texts)]
        return pa.array(found, pa.list_(pa.int64()))

    return shingle_set


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """``bucket, id`` for the regions, by the first four values of an order, that hold more than one class."""
    rows = nodes.select("id", F.posexplode("keys").alias("tree", "key")).select(F.xxhash64("tree", "key").alias("bucket"), "id")
    return rows.join(rows.groupBy("bucket").count().where("count > 1").select("bucket"), "bucket")


def _with_centres(shared: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of each class and the most central one of each of its buckets.

    The more classes share the buckets of a class, the more central it is: an
    original agrees with most of its copies, which agree less with each other.
    """
    sizes = shared.groupBy("bucket").count()
    weights = shared.join(sizes, "bucket").groupBy("id").agg(F.sum("count").alias("weight"))
    centres = shared.join(weights, "id").groupBy("bucket").agg(F.max(F.struct("weight", "id"))["id"].alias("centre"))
    pairs = shared.join(centres, "bucket").where("id <> centre")
    return pairs.select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()


def _shingle_sets(ids: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """``id, shingles`` of the wanted ids, taken from ``id, text`` rows."""
    sets = texts.join(ids.distinct().hint("merge"), "id", "left_semi").select("id", _set_reader(words)(F.col("text")).alias("shingles"))
    return saved_table(sets, "shingle-sets")


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, threshold: float) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    sets = _shingle_sets(pairs.select(F.explode(F.array("a", "b")).alias("id")), texts, words)
    first = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    second = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - common
    per_cent = round(100 * threshold)
    return pairs.join(first, "a").join(second, "b").where(100 * common >= per_cent * union).select("a", "b")


def _list_rows(lists: pa.ListArray) -> Iterator[np.ndarray]:
    """The values of each row of an array column."""
    ends, values = np.asarray(lists.offsets), np.asarray(lists.values)
    return (values[ends[i] : ends[i + 1]] for i in range(len(lists)))


def _bin(found: np.ndarray) -> np.ndarray:
    return found & (BINS - 1)


def _bin_counts(sets: DataFrame) -> np.ndarray:
    """About how many of the sets have a shingle of each bin.

    Bins that a task sees once count as empty there, which keeps the table small.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BINS, np.int64)
        for batch in batches:
            for found in _list_rows(batch.column(0)):
                seen[_bin(found)] += 1
        often = np.flatnonzero(seen > 1)
        yield pa.RecordBatch.from_arrays([pa.array(often), pa.array(seen[often])], ["bin", "n"])

    table = sets.select("shingles").mapInArrow(counted, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BINS, np.int64)
    counts[table["bin"].to_numpy()] = table["n"].to_numpy()
    return counts


def _rare_shingles(counts: np.ndarray, threshold: float):
    """A column function: the first shingles of a set, rare ones first; similar sets share one of them."""
    per_cent = round(100 * threshold)

    @F.arrow_udf(T.ArrayType(_LONG))
    def rare(sets: pa.Array) -> pa.Array:
        first = []
        for found in _list_rows(sets):
            least_common = -(-per_cent * len(found) // 100)
            first.append(found[np.lexsort((found, counts[_bin(found)]))[: len(found) - least_common + 1]])
        return pa.array(first, pa.list_(pa.int64()))

    return rare


def _open_cells(members: DataFrame) -> DataFrame:
    """``cell, id, root``: cells of bounded size in which all classes of a ``bucket`` with different roots meet.

    Classes of the most frequent root of a bucket need not meet each other.  So
    a large bucket is cut into blocks, and so are its other classes; each block
    meets each block of the others.
    """
    by_root = members.groupBy("bucket", "root").count()
    sizes = by_root.groupBy("bucket").agg(F.sum("count").alias("n"), F.max(F.struct("count", "root")).alias("main"))
    sizes = saved_table(sizes.where("n > main.count").select("bucket", "n", "main"), "bucket-sizes")
    blocks, other_blocks = (F.ceil(n / CROWD) for n in (F.col("n"), F.col("n") - F.col("main.count")))
    place = F.xxhash64("id")

    def pairs(rows: Column, columns: Column) -> Column:
        return F.flatten(F.transform(rows, lambda r: F.transform(columns, lambda c: F.xxhash64("bucket", r, c))))

    def every(n: Column) -> Column:
        return F.sequence(F.lit(0).cast("long"), n - 1)

    own, own_other = F.array(F.pmod(place, blocks)), F.array(F.pmod(place, other_blocks))
    met = pairs(own, every(other_blocks))
    met = F.when(F.col("root") == F.col("main.root"), met).otherwise(F.array_union(met, pairs(every(blocks), own_other)))
    return members.join(sizes, "bucket").select(F.explode(met).alias("cell"), "id", "root")


def linked_within(ids: np.ndarray, roots: np.ndarray, sets: list[np.ndarray], threshold: float) -> list[tuple[int, int]]:
    """Links that connect all sets of different roots that are similar enough."""
    names, root = np.unique(roots, return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    kinds, flat = np.unique(np.concatenate(sets), return_inverse=True)
    held, per_cent, links = np.zeros(len(kinds), np.int32), round(100 * threshold), []
    for i in np.flatnonzero(root != np.bincount(root).argmax()):
        if not (root != root[i]).any():
            break
        own = flat[starts[i] : starts[i] + sizes[i]]
        held[own] = 1
        common = np.add.reduceat(held[flat], starts)
        held[own] = 0
        for j in np.flatnonzero((100 * common >= per_cent * (sizes + sizes[i] - common)) & (root != root[i])):
            if root[j] != root[i]:
                links.append((int(ids[i]), int(ids[j])))
                root[root == root[j]] = root[i]
    return links


def _open_links(shared: DataFrame, texts: DataFrame, words: int, threshold: float) -> DataFrame:
    """Links ``a, b`` between neighbours that do not share a root yet."""
    sizes = shared.groupBy("bucket").agg(F.count("*").alias("n"), F.min("root").alias("lo"), F.max("root").alias("hi"))
    # The one pair of a region of two was compared when one of them was the centre.
    sizes = saved_table(sizes.where("lo < hi and n > 2").select("bucket", "n"), "open-regions")
    met = shared.join(sizes, "bucket")
    sets = _shingle_sets(met.select("id"), texts, words)
    cells = met.where(F.col("n") <= CROWD).select(F.col("bucket").alias("cell"), "id", "root")

    crowded = saved_table(met.where(F.col("n") > CROWD).select("id", "root").distinct(), "crowded-classes")
    if not crowded.isEmpty():
        crowded = saved_table(crowded.join(sets, "id"), "crowded-sets")
        rare = _rare_shingles(_bin_counts(crowded), threshold)("shingles")
        members = saved_table(crowded.select("id", "root", F.explode(rare).alias("bucket")), "rare-shingles")
        cells = cells.unionByName(_open_cells(members))
    cells = saved_table(cells, "cells")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(np.asarray(batch.column(i)) for i in range(3)), _list_rows(batch.column(3)), strict=True)

        for _, members in itertools.groupby(rows(), key=lambda row: row[0]):
            _, ids, roots, found = zip(*members, strict=True)
            if made := linked_within(np.array(ids), np.array(roots), list(found), threshold):
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*made, strict=True)], ["a", "b"])

    parts = int(shared.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = cells.join(sets, "id").select("cell", "id", "root", "shingles").repartition(parts, "cell").sortWithinPartitions("cell")
    return met.mapInArrow(links, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``threshold``.

    Similarity is that of the sets of ``words``-word shingles, letters A to Z
    read as a to z.  Returns ``id, n_shingles, component_id, kept`` for every
    row: the smallest id of its group and whether it is that document.  Texts
    without words are linked with nothing.  Rows that repeat an id count as one
    document; a row without an id is kept unless a document with an id has the
    same shingles.  Other input columns are ignored.
    """
    signed = whole_texts(docs).select(F.col(id_col).cast("long").alias("id"), _signer(words)(F.col(text_col)).alias("s"))
    signed = saved_table(signed.select("id", "s.*"), "signatures")
    full = signed.where("n > 0")
    classes = full.groupBy("set_1", "set_2", "n").agg(F.min("id").alias("class_id"), F.first("keys").alias("keys"))
    classes = saved_table(classes, "shingle-classes")
    nodes = classes.where("class_id is not null").select(F.col("class_id").alias("id"), "n", "keys")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    shared = saved_table(_shared_buckets(nodes), "buckets")
    pairs = saved_table(_with_centres(shared), "candidates")
    links = saved_table(_confirmed(pairs, texts, words, threshold), "links")
    roots = components(links).withColumnRenamed("node", "id")
    shared = shared.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    links = links.unionByName(saved_table(_open_links(saved_table(shared, "rooted-buckets"), texts, words, threshold), "links"))
    roots = saved_table(components(links), "components")

    grouped = classes.join(roots, F.col("class_id") == F.col("node"), "left").select(
        "set_1", "set_2", "n", F.coalesce("root", "class_id").alias("component_id")
    )
    found = signed.join(grouped, ["set_1", "set_2", "n"], "left")
    component = F.coalesce("component_id", "id")
    return found.select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, component.isNull()).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """The documents without all but the first of each near-duplicate group.

    One row stays for each id that is kept; rows without an id all stay.
    """
    found = near_duplicates(docs, id_col, text_col, words, threshold)
    kept = saved_table(found.where(F.col("kept") & F.col(id_col).isNotNull()).select(id_col).distinct(), "kept-ids")
    return docs.join(kept, id_col, "left_semi").dropDuplicates([id_col]).unionByName(docs.where(F.col(id_col).isNull()))
