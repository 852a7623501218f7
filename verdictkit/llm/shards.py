"""Placing keys on shards through a permutation-filled lookup table.

Every shard has its own preference order of the slots of a table of prime size.
The shards take turns claiming their next free slot until the table is full, so
slots are split evenly and most keep their shard when one joins or leaves.  A
key's hash names its slot.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537  # prime, and far more than there are shards


def _order(shard: str, slots: int) -> tuple[int, int]:
    """Where a shard's preference order starts and how far each step goes."""
    digest = hashlib.sha256(shard.encode()).digest()
    return int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:16], "big") % (slots - 1) + 1


def fill_slots(shards: Sequence[str], slots: int = SLOTS) -> list[str]:
    """The shard of each slot; the order in which shards are given does not matter."""
    if not shards:
        raise ValueError("at least one shard is needed")
    names = sorted(set(shards))
    orders = [_order(name, slots) for name in names]
    tried, table, free = [0] * len(names), [""] * slots, slots
    while free:
        for i, (first, step) in enumerate(orders[:free]):
            while table[slot := (first + tried[i] * step) % slots]:
                tried[i] += 1
            table[slot] = names[i]
            free -= 1
    return table


def place_on_shards(docs: DataFrame, shards: Sequence[str], key_col: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """``key, slot, shard`` of every row, without a shuffle.

    The lookup table has ``slots`` rows, whatever the size of the data, and is
    broadcast.  Equal keys share a shard, rows without a key too; repeated rows
    each give a row; other input columns are ignored.
    """
    table = docs.sparkSession.createDataFrame(list(enumerate(fill_slots(shards, slots))), "slot int, shard string")
    slot = F.pmod(F.xxhash64(F.col(key_col)), F.lit(slots)).cast("int")
    return docs.select(F.col(key_col).alias("key"), slot.alias("slot")).join(F.broadcast(table), "slot").select(
        F.col("key").alias(key_col), "slot", "shard"
    )
