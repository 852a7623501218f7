"""Scores of labelled comments by models that never saw their text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdictkit.config import SEED
from verdictkit.functions import unit_hash
from verdictkit.operators import features as ft
from verdictkit.operators import models as md
from verdictkit.session import cut_lineage, saved_table

FOLD_SALT = "fold"


def text_fold(text: Column | str, folds: int, seed: int = SEED) -> Column:
    """The fold of a text, from 1: repeatable, and the same for equal texts."""
    return (F.floor(unit_hash(text, FOLD_SALT, seed) * folds) + 1).cast("int")


def cross_validated_scores(examples: DataFrame, folds: int = 5, classifier: str = "logistic", parallelism: int = 2) -> DataFrame:
    """Probability and doubt for every row of ``id, comment_text, label``.

    The rows of a fold are scored by a model whose features and classifier were
    fitted on the other folds only.  ``doubt`` is the distance between label and
    probability.  Both are null where the other folds hold a single label.
    Texts are split into terms once and terms are counted once for each fold;
    the vocabulary of the other folds comes from the sums of their counts.
    """
    placed = md.text_stages().transform(examples.withColumn("fold", text_fold("comment_text", folds)))
    placed = cut_lineage(placed.select("id", "comment_text", "label", "fold", "filtered"))
    counts = saved_table(ft.term_document_stats(placed, "fold"), "fold-term-stats")
    held = {(r["fold"], r["label"]) for r in placed.select("fold", "label").distinct().collect()}

    def scored(fold: int) -> DataFrame:
        own, others = placed.where(F.col("fold") == fold), placed.where(F.col("fold") != fold)
        if {label for f, label in held if f != fold} != {0.0, 1.0}:
            return own.drop("filtered").withColumn("prob_toxic", F.lit(None).cast("double"))
        stats = counts.where(F.col("fold") != fold).groupBy("term").agg(
            F.sum("doc_freq").alias("doc_freq"), F.sum("total_count").alias("total_count"),
        )
        features = md.feature_set(md.fit_weights(others, ft.top_terms(stats)), others)
        try:
            model = md.fit_candidate(classifier, features)
        finally:
            features.release()
        return md.score(model, own).drop("prediction", "decision")

    parts = md.in_parallel([lambda f=f: scored(f) for f in range(1, folds + 1)], parallelism)
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found.withColumn("doubt", F.abs(F.col("label") - F.col("prob_toxic")))
