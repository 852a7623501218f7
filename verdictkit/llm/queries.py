"""Corpus jobs over the tables of a data folder.

Each takes ``(spark, data_dir)`` and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictkit.llm import (
    chats, filter_audit, fingerprints, languages, line_runs, manifest, mixing, near_duplicates, packing, quality, secrets,
    shards, toxicity,
)
from verdictkit.plans.common import load

SHARDS = [f"shard-{i:03d}" for i in range(64)]


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, of its edited text, and how alike they are."""
    return fingerprints.edit_sensitivity(load(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts, rule votes and verdict of every document."""
    return quality.quality_report(load(spark, data_dir, "documents"))


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the line runs that earlier ones hold, and which runs went."""
    return line_runs.drop_repeated_runs(load(spark, data_dir, "documents"))


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The storage shard of every document."""
    return shards.place_on_shards(load(spark, data_dir, "documents"), SHARDS)


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation turn with its repaired role and rendered text."""
    return chats.repair_conversations(load(spark, data_dir, "conversations"))


def packed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every tokenized document lies in the training windows."""
    pieces = packing.pack_documents(load(spark, data_dir, "documents"), default_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, a quarter of them held out of the learning."""
    return languages.identify_languages(load(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group and verdict of every document by similarity of its word pairs."""
    return near_duplicates.near_duplicates(load(spark, data_dir, "documents"), words=2)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of credentials and random strings in every document."""
    return secrets.secret_report(load(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a weighted mix of the sources takes."""
    return mixing.mix_report(load(spark, data_dir, "documents"))


def tampered_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proof of every document, and whether the dataset's root still follows from it."""
    return manifest.tamper_report(load(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, a fifth of them held out of the learning."""
    return toxicity.score_toxicity(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each language, in every order."""
    return filter_audit.audit_documents(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))
