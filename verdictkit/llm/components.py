"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictkit.session import saved_table


def _toward_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Re-hang links on the smallest neighbour of their end ``a``.

    The smallest neighbour is a plain aggregate, combined before the shuffle;
    the join back is one that Spark can split when one node has very many links.
    """
    both = links if not larger_only else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    hung = both.join(least, "a")
    if larger_only:
        return hung.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return hung.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a > b")


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node that has a link; root is the smallest node reachable.

    ``links`` has columns ``a`` and ``b`` of whole numbers, in any order and
    repeated at will; links of a node to itself and null ends are ignored.
    Links are re-hung on ever smaller neighbours (alternately for larger and
    smaller ends) until nothing changes, which takes a number of rounds that
    grows with the logarithm of the longest chain.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = saved_table(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        wide = _toward_smallest(links, larger_only=True).distinct()
        links = saved_table(_toward_smallest(wide, larger_only=False).distinct(), "links")
    roots = links.select("b").distinct().select(F.col("b").alias("a"), "b")
    return links.unionByName(roots).select(F.col("a").alias("node"), F.col("b").alias("root"))
