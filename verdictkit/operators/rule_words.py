"""Proposing words for the keyword rule from labelled comments.

The rule flags a comment that contains a keyword anywhere, also inside a longer
word.  Which words lie inside which is found once for the distinct words: each
is cut into its short pieces and joined with the words that begin with one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictkit.config import RULE_KEYWORDS
from verdictkit.functions import keyword_rule, word_tokens
from verdictkit.session import saved_table

# Longest piece that words are cut into; longer words are compared whole as well.
PIECE = 12
# After so many steps the comments caught meanwhile are dropped from the table that is read again.
SHRINK_EVERY = 10

_SCHEMA = "step int, word string, new_toxic long, new_clean long, precision double, recall double"


def contained_words(words: DataFrame) -> DataFrame:
    """For each ``word``, the array ``inside`` of all words of the table that it contains, itself included."""
    ahead = F.array_distinct(F.regexp_extract_all("word", F.lit(f"(?=(.{{1,{PIECE}}}))"), F.lit(1)))
    places = words.select("word", F.explode(ahead).alias("ahead"))
    pieces = places.select("word", F.explode(F.sequence(F.lit(1), F.length("ahead"))).alias("length"), "ahead")
    pieces = pieces.select("word", F.left("ahead", F.col("length")).alias("piece"))
    starts = words.select(F.col("word").alias("part"), F.left("word", F.lit(PIECE)).alias("piece"))
    found = pieces.join(starts, "piece").where(F.contains("word", "part"))
    return found.groupBy("word").agg(F.collect_set("part").alias("inside"))


def extend_rule(
    examples: DataFrame, keywords: Iterable[str] = RULE_KEYWORDS, min_hits: int = 5, min_precision: float = 0.8,
) -> DataFrame:
    """Words to add to the rule, one per step, by the toxic comments that each catches beyond the earlier ones.

    A word qualifies if it catches at least ``min_hits`` further toxic comments
    and these are at least ``min_precision`` of what it newly flags.  ``recall``
    is the share of all toxic comments caught after the step.  Each step is one
    aggregation over the comments that are still missed; equal comments are
    counted once with their number.
    """
    toxic, clean = F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean")
    texts = examples.groupBy(F.lower("comment_text").alias("text")).agg(toxic, clean)
    texts = saved_table(texts.withColumn("caught", keyword_rule("text", keywords) == 1), "rule-texts")
    all_toxic, caught = texts.agg(F.sum("toxic"), F.sum(F.when(F.col("caught"), F.col("toxic")).otherwise(0))).first()

    words = F.explode(F.array_distinct(word_tokens("text"))).alias("word")
    inside = contained_words(saved_table(texts.select(words).distinct(), "rule-words"))
    # Half a digest in binary tells texts apart; it is shuffled with every word.
    text_id = F.substring(F.unhex(F.sha2("text", 256)), 1, 16).alias("id")
    missed = texts.where(~F.col("caught")).select(text_id, "toxic", "clean", words).join(inside, "word")
    missed = missed.groupBy("id", "toxic", "clean").agg(F.array_distinct(F.flatten(F.collect_list("inside"))).alias("words"))
    missed = saved_table(missed.drop("id"), "missed-texts")

    steps: list[tuple] = []
    precision = F.col("new_toxic") / (F.col("new_toxic") + F.col("new_clean"))
    while True:
        gains = missed.select("toxic", "clean", F.explode("words").alias("word")).groupBy("word").agg(
            F.sum("toxic").alias("new_toxic"), F.sum("clean").alias("new_clean"),
        )
        good = gains.withColumn("precision", precision).where((F.col("new_toxic") >= min_hits) & (F.col("precision") >= min_precision))
        best = good.orderBy(F.desc("new_toxic"), "new_clean", "word").first()
        if best is None:
            return examples.sparkSession.createDataFrame(steps, _SCHEMA)
        caught += best["new_toxic"]
        steps.append((len(steps) + 1, *best, caught / all_toxic))
        missed = missed.where(~F.array_contains("words", best["word"]))
        if len(steps) % SHRINK_EVERY == 0:
            missed = saved_table(missed, "missed-texts")
