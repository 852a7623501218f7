"""A Merkle manifest of a dataset, and the versions that changed records make of it.

Every group of records is a tree: its records' digests are the leaves, in order,
and eight neighbouring nodes at a time are digested into one until one is left.
The groups' top nodes form another such tree, whose top is the root of the
dataset.

Trees are cut into aligned blocks of 512 nodes, three levels high.  The top
nodes of the blocks are in turn cut into blocks, and so on, so no task ever
holds more than a block and the trees may be of any size.  The tree is
persistent: a changed leaf makes a new version that copies only the leaf's
ancestors and shares every other node.  The copies are made within the leaf's
block first and then go on through the blocks above it.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdictkit.session import saved_table

ARITY, HEIGHT = 8, 3
BLOCK = ARITY**HEIGHT

_LISTS = pa.list_(pa.string())


def record_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of some values: ``-`` for a null, else length in bytes, colon and value."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _digest(nodes: Sequence[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def block_levels(nodes: list[str], levels: int) -> list[list[str]]:
    """The nodes of a block and those of the next ``levels`` levels above them, at most three."""
    found = [nodes]
    for _ in range(min(levels, HEIGHT)):
        found.append([_digest(found[-1][i : i + ARITY]) for i in range(0, len(found[-1]), ARITY)])
    return found


def siblings_in(levels: list[list[str]], at: int) -> list[str]:
    """What lies left and right of a node and its ancestors in their runs, in turn."""
    found = []
    for nodes in levels[:-1]:
        start = at - at % ARITY
        found += ["".join(nodes[start:at]), "".join(nodes[at + 1 : start + ARITY])]
        at //= ARITY
    return found


def new_version(leaf: str, siblings: Sequence[str]) -> list[str]:
    """The leaf and the copies of its ancestors, up to the root, beside unchanged siblings."""
    path = [leaf]
    for left, right in zip(siblings[::2], siblings[1::2], strict=True):
        path.append(_digest([left, path[-1], right]))
    return path


@F.arrow_udf(T.StringType())
def _top(nodes: pa.Array, levels: pa.Array) -> pa.Array:
    return pa.array([block_levels(n, left)[-1][0] for n, left in zip(nodes.to_pylist(), levels.to_pylist(), strict=True)], pa.string())


def _numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """The rows with their ``place`` in the given order, counted from 0.

    Rows are range-partitioned; one count for each partition comes to the driver.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    ranged = saved_table(ranged, name)
    part, within = F.shiftright("at", 33), F.col("at").bitwiseAND(2**33 - 1)
    counts = sorted(ranged.groupBy(part.alias("part")).count().collect())
    starts = [0, *itertools.accumulate(n for _, n in counts)]
    table = rows.sparkSession.createDataFrame([(p, s) for (p, _), s in zip(counts, starts, strict=False)], "part long, start long")
    return ranged.join(F.broadcast(table), part == F.col("part")).select(*rows.columns, (F.col("start") + within).alias("place"))


def _levels(size: Column) -> Column:
    """How often a tree of so many leaves must be digested by eights: the octal digits of the last place."""
    return F.when(size > 1, F.length(F.conv((size - 1).cast("string"), 10, 8))).otherwise(0)


def _blocks(nodes: DataFrame, extra: Sequence[str], name: str) -> DataFrame:
    """Blocks of ``tree, place, levels, node`` rows with their members in order and their top node.

    A block is a node of the level above: it has its own ``place`` and ``levels`` left.
    """
    members = F.array_sort(F.collect_list(F.struct("place", "node", *extra))).alias("members")
    block = F.floor(F.col("place") / BLOCK).alias("block")
    found = nodes.groupBy("tree", block, "levels").agg(members).withColumn("node", _top(F.col("members.node"), F.col("levels")))
    return saved_table(found, name)


def _spread(batches: Iterator[pa.RecordBatch], leaves: bool) -> Iterator[pa.RecordBatch]:
    """The members of each block, with their siblings up to the top; leaves also with their version."""
    for batch in batches:
        for i in range(batch.num_rows):
            tree, levels, members, upper, top = (column[i].as_py() for column in batch.columns)
            inside = block_levels([m["node"] for m in members], levels)
            siblings = [siblings_in(inside, at) + upper for at in range(len(members))]
            same = lambda value, kind: pa.array([value] * len(members), kind)
            if leaves:
                versions = [new_version(m["changed"] or m["node"], beside) for m, beside in zip(members, siblings, strict=True)]
                columns = {"id": pa.array([m["id"] for m in members], pa.int64()), "leaf": pa.array(inside[0], pa.string())}
                columns |= {"tops": same(top, pa.string()), "siblings": pa.array(siblings, _LISTS), "version": pa.array(versions, _LISTS)}
            else:
                columns = {"tree": same(tree, pa.int64()), "place": pa.array([m["place"] for m in members], pa.int64())}
                columns |= {"siblings": pa.array(siblings, _LISTS), "top": same(top, pa.string())}
            yield pa.RecordBatch.from_pydict(columns)


def _below(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Blocks joined with the siblings and the top that their own nodes have further up."""
    upper = above.select("tree", F.col("place").alias("block"), F.col("siblings").alias("upper"), "top")
    return blocks.join(upper, ["tree", "block"]).select("tree", "levels", "members", "upper", "top")


def _upward(nodes: DataFrame) -> DataFrame:
    """``tree, place, siblings, top`` for every node of trees given as ``tree, place, levels, node``.

    ``siblings`` are those on the node's whole way up, ``top`` is the tree's last node.
    """
    if not (nodes.agg(F.max("levels")).first()[0] or 0):
        return nodes.select("tree", "place", F.array().cast("array<string>").alias("siblings"), F.col("node").alias("top"))
    blocks = _blocks(nodes, [], "upper-blocks")
    return _below(blocks, _upward(_as_nodes(blocks))).mapInArrow(
        lambda batches: _spread(batches, leaves=False), "tree long, place long, siblings array<string>, top string"
    )


def _as_nodes(blocks: DataFrame) -> DataFrame:
    return blocks.select("tree", F.col("block").alias("place"), F.greatest(F.col("levels") - HEIGHT, F.lit(0)).alias("levels"), "node")


def manifest_versions(leaves: DataFrame) -> DataFrame:
    """Proof and version of every leaf of ``id, group, leaf, changed``.

    ``leaf`` is a record's digest and ``changed`` the digest of what it became,
    or null if it did not change.  Groups are trees of their own, ordered by
    name with null first, and leaves ascend by id, null first; leaves with the
    same id ascend by digest.  Returns for each row ``id, leaf, subroot, root,
    siblings, version``: ``siblings`` holds the nodes left and right of the
    leaf and of each ancestor in turn, up to the root, and ``version`` the
    changed leaf (else the leaf) and its ancestors as that change alone makes
    them; the last is the root of the version.  An empty table gives no rows.
    """
    placed = _numbered(leaves.select("id", "group", "leaf", "changed"), ["group", "id", "leaf", "changed"], "ordered-leaves")
    # A tree is named by the place of its first leaf, which also puts the trees in order.
    trees = saved_table(placed.groupBy("group").agg(F.min("place").alias("tree"), F.count("*").alias("size")), "trees")
    nodes = placed.join(trees.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("place") - F.col("tree")).alias("place"), _levels(F.col("size")).alias("levels"), F.col("leaf").alias("node"), "id", "changed"
    )
    blocks = _blocks(nodes, ["id", "changed"], "leaf-blocks")
    inner = saved_table(_upward(_as_nodes(blocks)), "tree-paths")

    count = trees.count()
    subroots = _numbered(inner.where("place = 0").select("tree", "top"), ["tree"], "subroots")
    outer = _upward(subroots.select(F.lit(0).cast("long").alias("tree"), "place", _levels(F.lit(count)).alias("levels"), F.col("top").alias("node")))
    outer = subroots.join(outer.select("place", F.col("siblings").alias("outer"), F.col("top").alias("root")), "place").select("tree", "outer", "root")
    above = inner.join(outer, "tree").select("tree", "place", F.concat("siblings", "outer").alias("siblings"), F.concat("top", "root").alias("top"))

    found = _below(blocks, above).mapInArrow(
        lambda batches: _spread(batches, leaves=True), "id long, leaf string, tops string, siblings array<string>, version array<string>"
    )
    return found.select("id", "leaf", F.substring("tops", 1, 64).alias("subroot"), F.substring("tops", 65, 64).alias("root"), "siblings", "version")


def tamper_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_col: str = "lang", every: int = 3) -> DataFrame:
    """What the manifest says of each document when some texts lost their capital letters.

    Documents whose id as text has a CRC-32 divisible by ``every`` are changed:
    A to Z become a to z.  Returns ``id, leaf, subroot, root, proof_sha256,
    folded_root, verified``: the digest of the leaf's siblings, the root that
    follows from the changed document, and whether it is the true one.  All of
    ``id, source, lang, n_chars`` and text count; nulls are allowed everywhere,
    texts may be of any length, and each row, repeated or not, is a leaf.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    digest = lambda text: record_digest([F.col(id_col), F.col("source"), F.col("lang"), F.col("n_chars"), text])
    is_changed = F.crc32(F.col(id_col).cast("string")) % every == 0
    leaves = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(group_col).alias("group"), digest(F.col(text_col)).alias("leaf"),
        F.when(is_changed, digest(F.translate(text_col, upper, upper.lower()))).alias("changed"),
    )
    found = manifest_versions(saved_table(leaves, "leaves"))
    folded = F.element_at("version", -1)
    return found.select(
        F.col("id").alias(id_col), "leaf", "subroot", "root", F.sha2(F.array_join("siblings", ""), 256).alias("proof_sha256"),
        folded.alias("folded_root"), (folded == F.col("root")).alias("verified"),
    )
