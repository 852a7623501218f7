"""Every corpus operator on odd rows, clashing columns and an empty table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from verdictkit.llm import (
    chats, fingerprints, languages, line_runs, mixing, near_duplicates, packing, quality, secrets, shards,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, slot int, row string, id long"
LONG = "lorem ipsum dolor sit amet " * 20_000


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


OPERATORS = {
    "fingerprints": fingerprints.fingerprints,
    "edit_sensitivity": fingerprints.edit_sensitivity,
    "quality_report": quality.quality_report,
    "keep_good": quality.keep_good,
    "drop_repeated_runs": line_runs.drop_repeated_runs,
    "place_on_shards": lambda docs: shards.place_on_shards(docs, ["a", "b"], slots=101),
    "pack_documents": lambda docs: packing.pack_documents(docs, tokenizer_path()),
    "identify_languages": languages.identify_languages,
    "near_duplicates": near_duplicates.near_duplicates,
    "drop_near_duplicates": near_duplicates.drop_near_duplicates,
    "secret_report": secrets.secret_report,
    "mix_report": mixing.mix_report,
    "mix_documents": mixing.mix_documents,
}
ONE_EACH = {
    "fingerprints", "edit_sensitivity", "quality_report", "drop_repeated_runs", "place_on_shards",
    "identify_languages", "near_duplicates", "secret_report", "mix_report",
}


@pytest.fixture(scope="module")
def odd_docs(spark):
    # Made-up rows; the extra columns carry names that operators use themselves.
    extra = (True, 1, "r", 9)
    rows = [
        (1, "one two three four five six", "en", "a", 27, *extra), (1, "one two three four five six", "en", "a", 27, *extra),
        (2, None, None, None, None, None, None, None, None), (3, "", "en", "b", 0, *extra), (4, " \n\t ", None, "b", 4, *extra),
        (None, "a row without an id", "en", None, 19, *extra), (5, LONG, "la", "a", len(LONG), *extra), (6, "naïve 😀 ça", "fr", "c", 10, *extra),
        (2, "same id, other text", "en", "a", 19, *extra),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows(odd_docs, name):
    rows = OPERATORS[name](odd_docs).collect()
    if name in ONE_EACH:
        assert sorted(r["doc_id"] or 0 for r in rows) == [0, 1, 1, 2, 2, 3, 4, 5, 6]


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).collect() == []


def test_conversations_odd_and_empty(spark):
    # Made-up turns.
    schema = "conv_id long, turn long, role string, text string, part int, tie string"
    rows = [(1, 0, "user", None, 1, "x"), (1, 0, "user", None, 1, "x"), (None, None, None, "hm", 1, "x"), (2, 1, "bot", "", None, None)]
    assert chats.repair_conversations(spark.createDataFrame(rows, schema)).count() == 4
    assert chats.repair_conversations(spark.createDataFrame([], schema)).count() == 0


def test_filters_keep_all_columns(odd_docs):
    for name in ("keep_good", "drop_near_duplicates", "mix_documents"):
        assert OPERATORS[name](odd_docs).columns == odd_docs.columns
    assert OPERATORS["drop_repeated_runs"](odd_docs.withColumn("removed_runs", F.lit(1))).columns == [*odd_docs.columns, "removed_runs"]
