"""Whether one classifier ranks better than another on the same examples.

The area under the ROC curve is the mean, over positive examples, of the share
of negatives that score lower.  Two models scored the same examples, so these
shares are compared example by example, and the variance of their differences
tells how much of the gap is chance (DeLong's test).

A share needs the number of positives and negatives below a score.  These come
from running totals over the distinct scores, range-partitioned, so no task ever
sorts all the scores of a model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdictkit.session import saved_table


def totals_below(counts: DataFrame, groups: list[str], value: str, sums: list[str]) -> DataFrame:
    """Add ``<sum>_below`` for each of ``sums``: its total over the smaller values of the same groups.

    ``counts`` has one row for each group and value.  The rows are cut into
    ranges; a window sees the rows of one range, or one row for each range.
    """
    ranged = counts.repartitionByRange(*groups, value).withColumn("slice", F.spark_partition_id())
    ranged = saved_table(ranged, "ranged-values")
    earlier = Window.partitionBy(*groups).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = ranged.groupBy(*groups, "slice").agg(*(F.sum(c).alias(c) for c in sums)).select(
        *groups, "slice", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_earlier") for c in sums)
    )
    within = Window.partitionBy(*groups, "slice").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    below = {f"{c}_below": F.coalesce(F.sum(c).over(within), F.lit(0)) + F.col(f"{c}_earlier") for c in sums}
    return ranged.join(slices, [*groups, "slice"]).withColumns(below).drop("slice", *(f"{c}_earlier" for c in sums))


def _model_pairs(scores: DataFrame) -> DataFrame:
    """``model_a, model_b`` for each pair of models; there is one row for each candidate classifier."""
    models = scores.agg(F.array_sort(F.collect_set("model")).alias("models")).select("models", F.posexplode("models").alias("at", "model_a"))
    return models.select("model_a", F.explode(F.slice("models", F.col("at") + 2, F.size("models"))).alias("model_b"))


def _paired_scores(scores: DataFrame) -> DataFrame:
    """``model_a, model_b, positive, score_a, score_b`` for each example and pair of models that scored it."""
    # An example has one score for each model, so these lists stay short.
    mine = F.array_sort(F.collect_list(F.struct("model", "prob_toxic"))).alias("scores")
    examples = scores.groupBy("example_id", "label").agg(mine).where(F.size("scores") > 1)
    first = examples.select("label", "scores", F.posexplode("scores").alias("at", "a"))
    return first.select("label", "a", F.explode(F.slice("scores", F.col("at") + 2, F.size("scores"))).alias("b")).select(
        F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b"), (F.col("label") == 1).alias("positive"),
        F.col("a.prob_toxic").alias("score_a"), F.col("b.prob_toxic").alias("score_b"),
    )


def auc_significance(scores: DataFrame, critical: float = 1.96) -> DataFrame:
    """One row for each pair of models in ``model, example_id, label, prob_toxic``.

    Gives both AUCs, their difference, its standard error, the ratio ``z`` of
    the two and whether it reaches ``critical``.  Only examples that both models
    scored under the same label count, and ties count half.  The AUCs are null
    without positives or negatives, the error with fewer than two of either.
    """
    pair = ["model_a", "model_b"]
    rows = saved_table(_paired_scores(scores), "paired-scores")
    is_positive = F.col("positive")
    tally = lambda positives, negatives: [F.count_if(is_positive).alias(positives), F.count_if(~is_positive).alias(negatives)]
    sizes = rows.groupBy(*pair).agg(*tally("positives", "negatives"))

    def shares(side: str) -> DataFrame:
        """For each score, the share of negatives below it and of positives above it."""
        counts = rows.groupBy(*pair, f"score_{side}").agg(*tally("pos", "neg"))
        ranked = totals_below(counts, pair, f"score_{side}", ["pos", "neg"]).join(sizes, pair)
        below = F.col("neg_below") + F.col("neg") / 2
        above = F.col("positives") - F.col("pos_below") - F.col("pos") / 2
        return ranked.select(
            *pair, f"score_{side}", F.try_divide(below, "negatives").alias(f"below_{side}"), F.try_divide(above, "positives").alias(f"above_{side}")
        )

    placed = rows.join(shares("a"), [*pair, "score_a"]).join(shares("b"), [*pair, "score_b"])
    mean = lambda c: F.avg(F.when(is_positive, F.col(c)))
    spread = F.var_samp(F.when(is_positive, F.col("below_a") - F.col("below_b"))).alias("spread_pos")
    spread_neg = F.var_samp(F.when(~is_positive, F.col("above_a") - F.col("above_b"))).alias("spread_neg")
    found = placed.groupBy(*pair).agg(*tally("positives", "negatives"), mean("below_a").alias("auc_a"), mean("below_b").alias("auc_b"), spread, spread_neg)

    positives, negatives = F.col("positives"), F.col("negatives")
    error = F.when((positives > 1) & (negatives > 1), F.sqrt(F.col("spread_pos") / positives + F.col("spread_neg") / negatives))
    known = _model_pairs(scores).join(found, pair, "left").fillna(0, ["positives", "negatives"])
    measured = known.withColumn("difference", F.col("auc_a") - F.col("auc_b")).withColumn("std_error", error)
    measured = measured.withColumn("z", F.try_divide("difference", "std_error"))
    return measured.select(
        *pair, "positives", "negatives", "auc_a", "auc_b", "difference", "std_error", "z", (F.abs("z") >= critical).alias("significant")
    )
