"""The corpus pipeline: from raw documents to packed training windows.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, data_dir)``
and returns a DataFrame, which is written as Parquet and read back as the next
stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictkit.llm.line_runs import drop_repeated_runs
from verdictkit.llm.mixing import mix_documents
from verdictkit.llm.near_duplicates import drop_near_duplicates
from verdictkit.llm.packing import pack_documents
from verdictkit.llm.quality import keep_good
from verdictkit.llm.queries import default_tokenizer
from verdictkit.plans.common import load
from verdictkit.session import saved_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the weighted quality rules accept."""
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without repeated line runs; those with nothing left go."""
    shorter = drop_repeated_runs(docs)
    left = shorter.where((F.size("removed_runs") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs).select(docs.columns)


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources have their target weights."""
    return mix_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenized documents in windows of 2048 ids."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("source mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved_table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
