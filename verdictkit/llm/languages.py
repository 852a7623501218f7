"""Language identification by rank-order profiles of character n-grams.

A language's profile is the list of its most frequent n-grams of one to three
letters, in order.  A text is given the language whose profile ranks the text's
own most frequent n-grams most alike (out-of-place distance).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdictkit.llm.wordhash import utf8_rows, whole_texts

PROFILE = 400  # n-grams in a profile
UNKNOWN = "und"

_FLUSH = 4_000_000  # n-grams counted together in a task
_LETTER = np.array([chr(c).isalpha() for c in range(0x110000)])
_PREDICTED = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])


def letter_grams(body: np.ndarray) -> np.ndarray:
    """The n-grams of a text as whole numbers, 21 bits for each letter.

    Letters are lower-cased; anything else separates words, and a word's ends
    count as a letter of their own.
    """
    text = body.tobytes().decode("utf-8", "replace").lower()
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    letter = _LETTER[codes]
    if not letter.any():
        return np.zeros(0, np.int64)
    padded = np.zeros(len(codes) + 2, np.int64)
    padded[1:-1] = np.where(letter, codes, 0)
    padded = padded[np.concatenate([[True], (padded[1:] > 0) | (padded[:-1] > 0)])]
    one, two = padded[padded > 0], padded[:-1] << 21 | padded[1:]
    three = (two[:-1] << 21 | padded[2:])[padded[1:-1] > 0]
    return np.concatenate([one, two[(padded[:-1] > 0) | (padded[1:] > 0)], three])


def top_grams(grams: np.ndarray) -> np.ndarray:
    """The most frequent n-grams in order of falling count, ties by value."""
    values, counts = np.unique(grams, return_counts=True)
    return values[np.argsort(-counts, kind="stable")[:PROFILE]]


def learn_profiles(docs: DataFrame, text_col: str, lang_col: str) -> dict[str, list[int]]:
    """The profile of each language, from all texts that have one.

    Tasks add up n-gram counts before the shuffle, so what is shuffled grows
    with the alphabet and the number of tasks.  One list of at most ``PROFILE``
    numbers for each language comes to the driver.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[np.ndarray]] = {}

        def flush() -> pa.RecordBatch:
            langs, values, counts = [], [], []
            for lang, grams in held.items():
                found, times = np.unique(np.concatenate(grams), return_counts=True)
                langs += [lang] * len(found)
                values.append(found)
                counts.append(times)
            held.clear()
            columns = [pa.array(langs, pa.string()), *(pa.array(np.concatenate(c or [[]]).astype(np.int64)) for c in (values, counts))]
            return pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])

        size = 0
        for batch in batches:
            for lang, body in zip(batch.column(0).to_pylist(), utf8_rows(batch.column(1)), strict=True):
                grams = letter_grams(body)
                held.setdefault(lang, []).append(grams)
                size += len(grams)
                if size > _FLUSH:
                    yield flush()
                    size = 0
        yield flush()

    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(lang_col, text_col)
    totals = labelled.mapInArrow(counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for row in totals.withColumn("place", place).where(F.col("place") <= PROFILE).orderBy("lang", "place").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def predict_language(profiles: dict[str, list[int]], text: Column) -> Column:
    """``lang_pred`` and ``score`` of a text column, as a struct.

    A null text, a text without a letter, or no profile at all gives ``und``
    with score 0.  The score is 1 for a text that ranks its n-grams just as the
    profile does and 0 for one that shares none; ties go to the first language
    in alphabetical order.
    """
    langs = sorted(profiles)
    known = np.unique(np.concatenate([np.zeros(1, np.int64), *(np.array(profiles[lang], np.int64) for lang in langs)]))
    places = np.full((len(known) + 1, max(1, len(langs))), PROFILE, np.int64)
    for i, lang in enumerate(langs):
        places[np.searchsorted(known, profiles[lang]), i] = np.arange(len(profiles[lang]))

    def nearest(body: np.ndarray) -> tuple[str, float]:
        grams = top_grams(letter_grams(body))
        if not len(grams) or not langs:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        ranked = places[np.where(known[at] == grams, at, len(known))]
        away = np.where(ranked == PROFILE, PROFILE, np.abs(ranked - np.arange(len(grams))[:, None]))
        distances = away.sum(axis=0)
        best = int(distances.argmin())
        return langs[best], 1 - float(distances[best]) / (PROFILE * len(grams))

    @F.arrow_udf(_PREDICTED)
    def predicted(texts: pa.Array) -> pa.Array:
        found = [nearest(body) for body in utf8_rows(texts)]
        names, scores = pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())
        return pa.StructArray.from_arrays([names, scores], ["lang_pred", "score"])

    return predicted(text)


def identify_languages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", folds: int = 4, fold: int = 2
) -> DataFrame:
    """Predicted language of every document, with one fold kept out of the learning.

    A document is held out when the CRC-32 of its id as text leaves ``fold``
    after division by ``folds``.  Returns ``id, held_out, lang_pred, score``.  A
    row without an id is not held out; repeated rows each give a row; other
    input columns are ignored.
    """
    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))
    profiles = learn_profiles(whole_texts(docs).where(~held_out), text_col, lang_col)
    found = predict_language(profiles, F.col(text_col))
    return docs.select(F.col(id_col), held_out.alias("held_out"), found.alias("p")).select(id_col, "held_out", "p.*")
