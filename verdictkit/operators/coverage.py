"""What the trained classifier can't see: live words outside its vocabulary, and
labelled comments that look the same to it.

A TF-IDF classifier knows a text by the counts of its vocabulary terms alone.
Words that it never learnt carry no weight, and comments with the same words get
the same score, whatever their labels say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictkit.functions import keyword_rule, utc_day
from verdictkit.operators import features as ft


def coverage_by_day(events: DataFrame, vocab: DataFrame) -> DataFrame:
    """Per UTC day of record time, how much of the events' text the vocabulary covers.

    ``words`` counts word occurrences without stop words, ``unknown_words``
    those outside the vocabulary.  ``unreadable_events`` have no known word at
    all, so the classifier gives them one and the same score; events without
    words are among them.  The counts of a record are summed up where the record
    is, so one short row for each record is shuffled.
    """
    words = ft.filtered_terms(events, "text").select(
        utc_day("kafka_timestamp").alias("day"), "partition", "offset", F.explode_outer("filtered").alias("term"),
    )
    # The vocabulary has a largest size, so it can be sent to every task.
    known = F.broadcast(vocab.select("term", F.lit(1).alias("known")))
    records = words.join(known, "term", "left").groupBy("day", "partition", "offset").agg(
        F.count("term").alias("words"), F.count("known").alias("known"),
    )
    days = records.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"), F.sum("words").alias("words"),
        F.sum(F.col("words") - F.col("known")).alias("unknown_words"), F.count_if(F.col("known") == 0).alias("unreadable_events"),
    )
    share = F.when(F.col("words") > 0, F.col("unknown_words") / F.col("words")).otherwise(0.0)
    return days.select("day", "events", "words", "unknown_words", share.alias("unknown_share"), "unreadable_events")


def new_words(events: DataFrame, vocab: DataFrame, train_docs: DataFrame) -> DataFrame:
    """Words of live events that the vocabulary lacks, with their use since when.

    ``events`` counts the events that hold the word and ``flagged_events`` those
    among them that the keyword rule flags.  ``training_comments`` tells a word
    that labelled comments hold too rarely to be learnt from one that none holds.
    """
    words = ft.filtered_terms(events, "text").select(
        "kafka_timestamp", keyword_rule("text").alias("flagged"), F.explode(F.array_distinct("filtered")).alias("term"),
    )
    found = words.join(F.broadcast(vocab.select("term")), "term", "left_anti").groupBy("term").agg(
        F.count(F.lit(1)).alias("events"), F.sum("flagged").alias("flagged_events"),
        F.min("kafka_timestamp").alias("first_ts"), F.max("kafka_timestamp").alias("last_ts"),
    )
    trained = ft.term_document_stats(train_docs).select("term", F.col("doc_freq").alias("training_comments"))
    return found.join(trained, "term", "left").fillna(0, ["training_comments"]).select(
        "term", "events", "flagged_events", "training_comments", "first_ts", "last_ts",
    )


def indistinguishable_comments(examples: DataFrame) -> DataFrame:
    """Groups of labelled comments with the same words equally often, stop words aside.

    Takes ``id, comment_text, label, split``.  ``first_id`` is the smallest id of
    a group, ``texts`` its number of different texts.  Where some are toxic and
    others not (``conflicting``), one of the labels is wrong or the words don't
    decide.  Where the training set holds a test comment's words (``leaked``),
    the test measures memory.  Groups are found by two hashes of the sorted
    words, so no text is shuffled and a very common text is counted before.
    """
    words = F.sort_array("filtered")
    hashed = ft.filtered_terms(examples).select(
        "id", "label", "split", F.xxhash64(words).alias("hash_1"), F.xxhash64(F.lit(1), words).alias("hash_2"),
        F.xxhash64("comment_text").alias("text"),
    )
    texts = hashed.groupBy("hash_1", "hash_2", "text").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("comments"), F.count_if(F.col("label") == 1).alias("toxic"),
        F.count_if(F.col("split") == "test").alias("test"),
    )
    groups = texts.groupBy("hash_1", "hash_2").agg(
        F.min("first_id").alias("first_id"), F.sum("comments").alias("comments"), F.count(F.lit(1)).alias("texts"),
        F.sum("toxic").alias("toxic_comments"), F.sum("test").alias("test_comments"),
    )
    some = lambda part: (F.col(part) > 0) & (F.col(part) < F.col("comments"))
    return groups.where("comments > 1").select(
        "first_id", "comments", "texts", "toxic_comments", "test_comments",
        some("toxic_comments").alias("conflicting"), some("test_comments").alias("leaked"),
    )
