"""Classifier evaluation: confusion counts, rates, ROC AUC, ranking, thresholds.

Everything is a grouped aggregation over a scored table with columns for the
group (candidate model), the 0/1 prediction or probability and the label, so
one job evaluates all candidates and a candidate with most of the rows is
pre-aggregated map-side.  Metrics guard zero denominators with 0.0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdictkit.config import DECISION_THRESHOLD
from verdictkit.operators.quantiles import exact_auc

# Candidate order of the model comparison; it breaks ties in AUC.
CANDIDATE_ORDER = ("logistic", "random_forest", "gbt")


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(
    scored: DataFrame, group: str = "model", prediction: str = "prediction", label: str = "label",
) -> DataFrame:
    """tn, fp, fn, tp per group, with prediction and label read as integers."""
    p = F.col(prediction).cast("int")
    y = F.col(label).cast("int")
    return scored.groupBy(group).agg(
        F.count_if((p == 0) & (y == 0)).alias("tn"),
        F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 1)).alias("fn"),
        F.count_if((p == 1) & (y == 1)).alias("tp"),
    )


def precision_col() -> Column:
    return _ratio(F.col("tp"), F.col("tp") + F.col("fp"))


def recall_col() -> Column:
    return _ratio(F.col("tp"), F.col("tp") + F.col("fn"))


def with_rates(counts: DataFrame) -> DataFrame:
    """Add precision, recall, F1 and accuracy to confusion counts."""
    out = counts.withColumn("precision", precision_col()).withColumn("recall", recall_col())
    out = out.withColumn(
        "f1", _ratio(F.lit(2.0) * F.col("precision") * F.col("recall"),
                     F.col("precision") + F.col("recall")),
    )
    return out.withColumn(
        "accuracy", _ratio(F.col("tp") + F.col("tn"),
                           F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")),
    )


def binary_metrics(counts: DataFrame, group: str = "model") -> DataFrame:
    """Precision, recall, F1 and accuracy per group."""
    return with_rates(counts).select(group, "precision", "recall", "f1", "accuracy")


def roc_auc(scored: DataFrame, group: str = "model", score: str = "prob_toxic", label: str = "label") -> DataFrame:
    """Exact tie-aware ROC AUC per group; null without both classes."""
    return exact_auc(scored, group, score, label)


def roc_auc_binned(
    scored: DataFrame, group: str = "model", score: str = "prob_toxic", label: str = "label",
    bins: int = 1000,
) -> DataFrame:
    """ROC AUC over scores grouped into ``bins`` bins of about as many rows each.

    Scores in one bin count as tied, so pairs inside a bin get half credit.
    The borders are approximate quantiles of the group's own scores, so the
    error does not depend on where scores cluster.  The exact computation then
    runs on at most ``bins`` values per group.
    """
    quantiles = F.percentile_approx(score, [i / bins for i in range(1, bins)], 10 * bins)
    # One row for each candidate model, so the broadcast side stays small.
    borders = F.broadcast(scored.groupBy(F.col(group).alias("_group")).agg(quantiles.alias("_borders")))
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(bins.bit_length()))))

    def search(below: Column, step: Column) -> Column:
        """Binary search for the number of borders below the score."""
        border = F.get("_borders", below + step - 1)
        return F.when(border < F.col(score), below + step).otherwise(below)

    binned = scored.join(borders, F.col(group).eqNullSafe(F.col("_group"))).select(
        group, label, F.when(F.col(score).isNotNull(), F.aggregate(steps, F.lit(0), search)).cast("double").alias("_bin"),
    )
    return exact_auc(binned, group, "_bin", label)


def evaluation_rows(
    scored: DataFrame, group: str = "model", score: str = "prob_toxic",
    prediction: str = "prediction", label: str = "label",
) -> DataFrame:
    """One row per group: AUC, accuracy, precision, recall, F1 and counts."""
    rates = with_rates(confusion_counts(scored, group, prediction, label))
    auc = roc_auc(scored, group, score, label)
    return rates.join(auc, group, "left").select(
        group, "auc", "accuracy", "precision", "recall", "f1", "tn", "fp", "fn", "tp",
    )


def _candidate_position(c: Column, order: Sequence[str]) -> Column:
    pos = F.lit(len(order))
    for i, name in reversed(list(enumerate(order))):
        pos = F.when(c == F.lit(name), F.lit(i)).otherwise(pos)
    return pos


def leaderboard(
    evaluations: DataFrame, group: str = "model", order: Sequence[str] = CANDIDATE_ORDER,
) -> DataFrame:
    """Rank candidates by AUC descending; ties keep candidate order; null last.

    One row per candidate, so ranking them in one window is bounded.
    """
    w = Window.orderBy(
        F.desc_nulls_last("auc"), _candidate_position(F.col(group), order), F.asc(group),
    )
    return evaluations.select(F.row_number().over(w).cast("int").alias("rank"), *evaluations.columns)


def best_candidate(board: DataFrame) -> DataFrame:
    """The rank-1 row of a leaderboard."""
    return board.where(F.col("rank") == 1)


def threshold_decisions(
    scored: DataFrame, threshold: float = DECISION_THRESHOLD, score: str = "prob_toxic",
) -> DataFrame:
    """Add ``decision``: 1 when the score reaches the threshold (inclusive)."""
    return scored.withColumn(
        "decision", F.when(F.col(score) >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0)),
    )


def sweep_thresholds(steps: int = 19) -> list[float]:
    """Thresholds 0.05, 0.10, ..., 0.95 as exact two-decimal values."""
    return [round((i + 1) * 0.05, 2) for i in range(steps)]


def threshold_sweep(
    scored: DataFrame, thresholds: Sequence[float] | None = None, group: str = "model",
    score: str = "prob_toxic", label: str = "label",
) -> DataFrame:
    """tp, fp, fn, precision and recall per group at each threshold.

    All thresholds are counted in one aggregate (two conditional counts per
    threshold), then unpivoted: one pass over the scores, no join.
    """
    ts = list(thresholds) if thresholds is not None else sweep_thresholds()
    pos = F.col(label) == 1
    aggs = [F.count_if(pos).alias("_p")]
    for i, t in enumerate(ts):
        hit = F.col(score) >= F.lit(t)
        aggs += [F.count_if(hit & pos).alias(f"_tp{i}"), F.count_if(hit & ~pos).alias(f"_fp{i}")]
    wide = scored.groupBy(group).agg(*aggs)
    long = wide.select(
        group,
        F.explode(F.array(*[
            F.struct(F.lit(t).alias("threshold"), F.col(f"_tp{i}").alias("tp"),
                     F.col(f"_fp{i}").alias("fp"), (F.col("_p") - F.col(f"_tp{i}")).alias("fn"))
            for i, t in enumerate(ts)
        ])).alias("s"),
    ).select(group, "s.threshold", "s.tp", "s.fp", "s.fn")
    return long.withColumn("precision", precision_col()).withColumn("recall", recall_col())


def calibration_table(
    scored: DataFrame, bins: int = 10, group: str = "model", score: str = "prob_toxic",
    label: str = "label",
) -> DataFrame:
    """Reliability table: per group and equal-width probability bin, the row
    count, mean probability and observed share of positive labels.

    Bin ``b`` holds scores in ``[b/bins, (b+1)/bins)``; a score of exactly 1.0
    falls in the top bin and rows without a score are left out.  One grouped
    aggregation on (group, bin), combined map-side, so a dominant candidate
    never lands whole in one task.
    """
    s = F.col(score).cast("double")
    b = F.least(F.floor(s * F.lit(bins)).cast("int"), F.lit(bins - 1))
    return (
        scored.where(s.isNotNull())
        .groupBy(F.col(group), b.alias("bin"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(s).alias("mean_prob"),
            F.avg(F.when(F.col(label).cast("int") == 1, 1.0).otherwise(0.0)).alias("toxic_share"),
        )
        .select(
            group, "bin",
            (F.col("bin") / F.lit(float(bins))).alias("bin_low"),
            ((F.col("bin") + 1) / F.lit(float(bins))).alias("bin_high"),
            "n", "mean_prob", "toxic_share",
            (F.col("mean_prob") - F.col("toxic_share")).alias("gap"),
        )
    )
