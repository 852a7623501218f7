"""Mixing sources to target weights by capped water-filling.

Each source is to contribute in proportion to its weight, but at most a given
number of epochs of its own text; what a capped source cannot give is shared
out among the others by weight until none is above its cap.  A source's rate is
then its target over its size: every document is repeated as often as the whole
part says, and a seeded sample of documents, chosen to fill the fractional
part, once more.
"""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdictkit.session import saved_table

MAX_BROADCAST = 100_000  # rows of a table with one row for each source
_CELLS = 4096  # cells of the sample order on each of its two levels
_WORD = r"[^\x20\x09-\x0D]+"


def fill_targets(
    sizes: Mapping[Hashable, float], weights: Mapping[Hashable, float], total: float, max_epochs: float
) -> dict[Hashable, float]:
    """How much to take from each source so that the shares follow the weights.

    If even all caps together do not reach ``total``, every source with a
    weight stands at its cap.  Sources without a positive weight get nothing.
    """
    open_ones = {s for s in sizes if weights.get(s, 0) > 0}
    targets = dict.fromkeys(sizes, 0.0)
    while open_ones:
        left = total - sum(targets[s] for s in sizes if s not in open_ones)
        weight = sum(weights[s] for s in open_ones)
        shares = {s: left * weights[s] / weight for s in open_ones}
        full = {s for s in open_ones if shares[s] > max_epochs * sizes[s]}
        if not full:
            return targets | shares
        targets |= {s: float(max_epochs * sizes[s]) for s in full}
        open_ones -= full
    return targets


def cycled_weights(sources: Sequence[str | None], cycle: Sequence[float]) -> dict[str | None, float]:
    """Weights for sources in code point order, null last, taken from a repeating list."""
    ordered = sorted(s for s in sources if s is not None) + [None] * (None in sources)
    return {source: cycle[i % len(cycle)] for i, source in enumerate(ordered)}


def words(text: Column) -> Column:
    """Number of words of a text, split at ASCII blanks; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def _place(id_col: str, seed: int) -> Column:
    """A document's place in the seeded sample order, below ``_CELLS`` squared."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(_CELLS * _CELLS))


def _table(spark: SparkSession, rows: list[tuple], columns: str) -> DataFrame:
    """A table with one row for each source, which is broadcast unless there are very many."""
    table = spark.createDataFrame(rows, f"of string, {columns}")
    return F.broadcast(table) if len(rows) <= MAX_BROADCAST else table


def _of_source() -> Column:
    return F.col("source").eqNullSafe(F.col("of"))


def _passed(cells: DataFrame, wanted: dict) -> dict:
    """For each source the first cell where its running size exceeds what is wanted.

    ``cells`` has ``source, cell, size`` rows; gives cell, size before it and its own size.
    """
    summed = cells.groupBy("source", "cell").agg(F.sum("size").alias("size"))
    running = summed.withColumn("upto", F.sum("size").over(Window.partitionBy("source").orderBy("cell")))
    passed = running.join(_table(cells.sparkSession, list(wanted.items()), "wanted double"), _of_source()).where("upto > wanted")
    first = passed.groupBy("source").agg(F.min_by(F.struct("cell", F.col("upto") - F.col("size"), "size"), "cell")).collect()
    return {source: tuple(cell) for source, cell in first}


def mixing_rates(sized: DataFrame, cycle: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """``of, source_size, target, whole, below`` for each source.

    ``sized`` has ``source, size, place`` for each document.  A document is
    taken ``whole`` times, and once more if its place is under ``below``: sizes
    are added up over cells of the sample order, then within the one cell where
    the wanted size is passed.  Only summaries with one row for each source
    reach the driver, where the weights are too.
    """
    sizes = dict(sized.groupBy("source").agg(F.sum("size")).collect())
    targets = fill_targets(sizes, cycled_weights(list(sizes), cycle), share * sum(sizes.values()), max_epochs)
    whole = {s: int(targets[s] // sizes[s]) if sizes[s] else 0 for s in sizes}
    wanted = {s: targets[s] - whole[s] * sizes[s] for s in sizes}

    cell = F.floor(F.col("place") / _CELLS)
    first = _passed(sized.withColumn("cell", cell), wanted)
    left = {s: wanted[s] - before for s, (_, before, _) in first.items()}
    chosen = _table(sized.sparkSession, [(s, c) for s, (c, _, _) in first.items()], "chosen long")
    inside = sized.join(chosen, _of_source() & (cell == F.col("chosen"))).withColumn("cell", F.col("place") % _CELLS)
    below = dict.fromkeys(sizes, 0)
    for s, (last, before, size) in _passed(inside, left).items():
        if wanted[s] > 0:  # else documents without words would be taken once more
            below[s] = first[s][0] * _CELLS + last + int(left[s] - before > size / 2)
    rows = [(s, sizes[s], targets[s], whole[s], below[s]) for s in sizes]
    return _table(sized.sparkSession, rows, "source_size long, target double, whole int, below long")


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    return docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), words(F.col(text_col)).alias("size"),
        _place(id_col, seed).alias("place"),
    )


def _copies() -> Column:
    return F.col("whole") + (F.col("place") < F.col("below")).cast("int")


def mix_report(
    docs: DataFrame, cycle: Sequence[float] = (3, 1, 2), share: float = 1.5, max_epochs: float = 2, seed: int = 17,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """What a mix takes of every document.

    Sources in code point order (null last) get the weights of ``cycle`` in
    turn and share ``share`` times all words.  Returns ``id, size, source_size,
    target, taken``.  Null texts have no words; rows that repeat an id are taken
    alike; other input columns are ignored.
    """
    sized = saved_table(_sized(docs, id_col, text_col, source_col, seed), "document-sizes")
    mixed = sized.join(mixing_rates(sized, cycle, share, max_epochs), _of_source())
    return mixed.select(F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * _copies()).alias("taken"))


def mix_documents(
    docs: DataFrame, cycle: Sequence[float] = (3, 1, 2), share: float = 1.5, max_epochs: float = 2, seed: int = 17,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """The mixed corpus: each document's row as often as ``mix_report`` takes it."""
    sized = saved_table(_sized(docs, id_col, text_col, source_col, seed).drop("id"), "document-sizes")
    placed = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"), _place(id_col, seed).alias("place"))
    mixed = placed.join(mixing_rates(sized, cycle, share, max_epochs), _of_source())
    return mixed.select(F.explode(F.array_repeat("row", _copies())).alias("row")).select("row.*")
