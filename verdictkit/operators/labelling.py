"""Choosing texts for people to label, where the model is least sure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdictkit.config import DECISION_THRESHOLD, FLAG_COLUMNS, TUNED_MODEL_VERSION
from verdictkit.functions import word_tokens


def doubtful_texts(
    fields: DataFrame, labelled: DataFrame, n: int = 1000, threshold: float = DECISION_THRESHOLD,
    model_version: str = TUNED_MODEL_VERSION,
) -> DataFrame:
    """The ``n`` texts whose newest probability lies closest to the served threshold.

    ``fields`` are parsed verdicts.  Texts without a word and those that
    ``labelled`` holds as ``comment_text``, whatever their flags, are left out.
    """
    judged = fields.where(
        (F.col("model_version") == model_version) & F.col("prob_toxic").isNotNull() & (F.size(word_tokens("text")) > 0)
    )
    newest = F.max(F.struct("kafka_timestamp", "partition", "offset", "event_id", "prob_toxic")).alias("newest")
    texts = judged.groupBy(F.col("text").alias("comment_text")).agg(newest)
    # Distinct on both sides, so a text that was repeated very often weighs no more than another.
    unknown = texts.join(labelled.select("comment_text").distinct(), "comment_text", "left_anti")
    doubt = F.abs(F.col("newest.prob_toxic") - F.lit(float(threshold)))
    chosen = unknown.select("comment_text", "newest.event_id", "newest.prob_toxic", doubt.alias("doubt")).orderBy("doubt", "comment_text").limit(n)
    # At most n rows are left to number in one window.
    return chosen.select(F.row_number().over(Window.orderBy("doubt", "comment_text")).alias("rank"), "*")


def labelling_sheet(texts: DataFrame) -> DataFrame:
    """The texts as labelled comments whose flags are still empty.

    The id is a hash of the text: sampling and splitting need one, and a text
    keeps its own however often it is chosen.
    """
    text_id = F.lpad(F.lower(F.hex(F.xxhash64("comment_text"))), 16, "0")
    return texts.select(text_id.alias("id"), "comment_text", *(F.lit(None).cast("string").alias(f) for f in FLAG_COLUMNS))
