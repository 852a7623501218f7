"""Toxicity scores by FTRL-proximal logistic regression over hashed word patterns.

A text is the set of its words, pairs of neighbouring words and pairs with one
word between them, each hashed into one of ``SLOTS`` slots.  The learner takes
one labelled text at a time.  Every slot has a learning rate of its own that
falls as the slot gathers evidence, and an L1 penalty keeps the weight of slots
without a clear tendency at exactly zero.  What remains is a short list of
weights that every task can hold.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdictkit.llm.wordhash import mix, utf8_rows, word_hashes
from verdictkit.session import saved_table

SLOTS = 2**20
ALPHA, BETA, L1, L2 = 2.0, 1.0, 4.0, 0.1  # learning rate, its smoothing, and the penalties
PASSES = 4
MAX_ROWS = 20_000  # labelled texts to learn from, a sample by hashed id if there are more

_FACTORS = np.random.default_rng(12).integers(1, 2**63, 3, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Letters, digits and all bytes of non-ASCII characters make up words; anything else counts as a blank.
_WORDLY = np.full(256, 0x20, np.uint8)
for _code in (*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)):
    _WORDLY[_code] = _code


def slots(body: np.ndarray) -> np.ndarray:
    """The slots of a text's words, word pairs and skip pairs."""
    words = word_hashes(_WORDLY[body], fold_case=True)
    first, next_, skip = _FACTORS
    found = [words, mix(words[:-1] * first + words[1:] * next_), mix(words[:-2] * first + words[2:] * skip)]
    return (np.concatenate(found) % np.uint64(SLOTS)).astype(np.int32)


def learn(examples: list[tuple[np.ndarray, int]], passes: int = PASSES) -> tuple[np.ndarray, np.ndarray, float]:
    """Slots with a weight, their weights, and the bias, learnt from pairs of distinct slots and label."""
    gradients, squares = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)  # the last slot is the bias, which has no penalty

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull, seen = gradients[at], squares[at]
        return np.sign(pull) * np.minimum(0, L1 - np.abs(pull)) / ((BETA + np.sqrt(seen)) / ALPHA + L2)

    def bias() -> float:
        return -gradients[SLOTS] * ALPHA / (BETA + np.sqrt(squares[SLOTS]))

    for found, label in itertools.chain.from_iterable(itertools.repeat(examples, passes)):
        held, base = weights(found), bias()
        error = 1 / (1 + np.exp(-np.clip(held.sum() + base, -35, 35))) - label
        at, now = np.append(found, SLOTS), np.append(held, base)
        before = squares[at]
        squares[at] = before + error * error
        gradients[at] += error - (np.sqrt(squares[at]) - np.sqrt(before)) / ALPHA * now
    all_weights = weights(slice(0, SLOTS))
    kept = np.flatnonzero(all_weights)
    return kept.astype(np.int32), all_weights[kept], float(bias())


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _slot_sets(texts: pa.Array) -> pa.Array:
    return pa.array([np.unique(slots(body)) for body in utf8_rows(texts)], pa.list_(pa.int32()))


def _trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``slot, weight`` rows; the bias has the slot after the last one."""
    examples = []
    for batch in batches:
        lists = batch.column(0)
        ends, values = np.asarray(lists.offsets), np.asarray(lists.values)
        examples += [(values[a:b], label) for a, b, label in zip(ends[:-1], ends[1:], batch.column(1).to_pylist(), strict=True)]
    if examples:
        kept, weights, bias = learn(examples)
        columns = [pa.array(np.append(kept, SLOTS), pa.int32()), pa.array(np.append(weights, bias))]
        yield pa.RecordBatch.from_arrays(columns, ["slot", "weight"])


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> dict[int, float]:
    """Weight by slot, learnt from the labelled texts; the bias has the slot ``SLOTS``.

    Labels are 0 or 1; others, nulls and ids without a text row are passed
    over.  Of more than ``MAX_ROWS`` labels the first in the order of a hash of
    their id are taken.  Patterns are extracted where the texts are; one task
    then learns from the patterns of these bounded rows.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("of")).agg(F.max(label_col).cast("int").alias("label"))
    chosen = known.withColumn("place", F.xxhash64("of")).orderBy("place", "of").limit(MAX_ROWS)
    # At most MAX_ROWS rows of three numbers are broadcast.
    texts = docs.select(id_col, text_col).join(F.broadcast(chosen), F.col(id_col) == F.col("of"))
    found = texts.select("place", "of", "label", _slot_sets(F.col(text_col)).alias("slots"))
    examples = saved_table(found.groupBy("place", "of", "label").agg(F.min("slots").alias("slots")), "labelled-patterns")
    ordered = examples.repartition(1).sortWithinPartitions("place", "of").select("slots", "label")
    return dict(ordered.mapInArrow(_trained, "slot int, weight double").collect())


def toxicity_score(weights: dict[int, float], text: Column) -> Column:
    """Probability that a text is toxic; 0 if nothing was learnt."""
    at = np.array([s for s in weights if s < SLOTS], np.int32)
    values, bias = np.array([weights[s] for s in at.tolist()]), weights.get(SLOTS, -np.inf)

    @F.arrow_udf(T.DoubleType())
    def scored(texts: pa.Array) -> pa.Array:
        table = np.zeros(SLOTS)
        table[at] = values
        sums = []
        for body in utf8_rows(texts):
            found = slots(body)
            sums.append(table[np.unique(found[table[found] != 0])].sum() + bias)
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, float), -700, 700))) * np.isfinite(bias), pa.float64())

    return scored(text)


def score_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    folds: int = 5, fold: int = 0,
) -> DataFrame:
    """Toxicity of every document, with one fold kept out of the learning.

    A document is held out when the CRC-32 of its id as text leaves ``fold``
    after division by ``folds``.  Returns ``id, held_out, score, predicted``.
    Null and empty texts are scored by the bias alone, very long ones as a
    whole; a row without an id is not held out; repeated rows each give a row;
    other input columns are ignored.
    """
    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))
    weights = learn_toxicity(docs, labels.where(~held_out), id_col, text_col, label_col)
    scored = docs.select(F.col(id_col), held_out.alias("held_out"), toxicity_score(weights, F.col(text_col)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
