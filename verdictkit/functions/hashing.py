"""Keyed, repeatable pseudo-random numbers for sampling and splitting.

Spark's seeded ``sample`` and ``randomSplit`` depend on how rows are
partitioned, so the same seed can select different rows on another cluster.
A hash of the row key does not: ``u`` below is the same for a key wherever and
however often it is computed, and rows sharing a key land together.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from verdictkit.config import SEED


def unit_hash(key: Column | str, salt: str, seed: int = SEED) -> Column:
    """A number in [0, 1) from the key, salt and seed.

    It is the first 8 hex digits of ``md5(salt + ':' + seed + ':' + key)`` read
    as an unsigned integer and divided by 2^32; a null key hashes as empty text.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{salt}:{seed}:"), F.coalesce(k, F.lit(""))))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
