"""Why a linear classifier decided as it did: the share of each word in a score.

The log-odds of a TF-IDF logistic regression are its intercept plus, for each
term, the term's count times its inverse document frequency times its
coefficient.  So every decision splits into exact contributions of its words.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdictkit.config import DECISION_THRESHOLD
from verdictkit.operators.features import filtered_terms


def term_weights(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """``term, idf, coefficient`` for each term of a fitted logistic model.

    One row for each term of the vocabulary, whose size the model fixes.
    """
    counter, idf, classifier = model.stages[-3:]
    columns = zip(counter.vocabulary, idf.idf.toArray().tolist(), classifier.coefficients.toArray().tolist(), strict=True)
    return spark.createDataFrame(list(columns), "term string, idf double, coefficient double")


def explain_decisions(model: PipelineModel, events: DataFrame, threshold: float = DECISION_THRESHOLD) -> DataFrame:
    """The contribution of each term to the score of every event that is decided toxic.

    ``events`` has ``partition, offset, text``.  Returns a row for each event
    and vocabulary term in its text, ranked by contribution; an event without
    such a term has none.
    """
    scored = model.transform(events.select("partition", "offset", F.col("text").alias("comment_text")))
    toxic = scored.where(vector_to_array("probability")[1] >= threshold).select(
        "partition", "offset", "comment_text", vector_to_array("rawPrediction")[1].alias("log_odds")
    )
    terms = filtered_terms(toxic).select("partition", "offset", "log_odds", F.explode("filtered").alias("term"))
    counts = terms.groupBy("partition", "offset", "log_odds", "term").agg(F.count("*").alias("count"))
    # The vocabulary has a fixed largest size, so every task can hold it.
    weighed = counts.join(F.broadcast(term_weights(events.sparkSession, model)), "term")
    contribution = F.col("count") * F.col("idf") * F.col("coefficient")
    order = Window.partitionBy("partition", "offset").orderBy(F.desc("contribution"), "term")
    return weighed.withColumn("contribution", contribution).select(
        "partition", "offset", "term", "count", "contribution", F.row_number().over(order).alias("rank"),
        F.lit(float(model.stages[-1].intercept)).alias("intercept"), "log_odds",
    )
