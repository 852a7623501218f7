"""Text features: tokens, stop-word removal, vocabulary, term counts and TF-IDF.

The term statistics are one aggregation by term with map-side partial
aggregation: a row gives one entry for each occurrence of a term and one for
each distinct term.  The vocabulary is the top ``size`` terms by total count,
ranked among the terms that reach the count at the cut-off, so term ranks, and
hence vector indices, do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, RegexTokenizer, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdictkit.functions import word_tokens
from verdictkit.session import saved_table

TOKEN_PATTERN = r"\W+"


class EmptyVocabulary(ValueError):
    """No term occurs in enough documents to build features from."""


def tokenize(examples: DataFrame, text: str = "comment_text") -> DataFrame:
    """Add ``tokens``: lower-cased words split on runs of non-word characters."""
    return examples.withColumn("tokens", word_tokens(text))


def stop_word_remover(input_col: str = "tokens", output_col: str = "filtered") -> StopWordsRemover:
    """MLlib's remover with its default 181-word English list, case-insensitive."""
    return StopWordsRemover(inputCol=input_col, outputCol=output_col, caseSensitive=False)


def remove_stop_words(tokens: DataFrame) -> DataFrame:
    """Add ``filtered``: tokens without stop words, order and repeats kept."""
    return stop_word_remover().transform(tokens)


def filtered_terms(examples: DataFrame, text: str = "comment_text") -> DataFrame:
    """Tokens without stop words for each example (adds ``tokens``, ``filtered``)."""
    return remove_stop_words(tokenize(examples, text))


def _term_entries(docs: DataFrame, *carry: str) -> DataFrame:
    """``term, docs, uses``: an entry per occurrence (0, 1) and one per distinct term of a row (1, 0)."""
    def entries(terms, docs: int, uses: int):
        return F.transform(terms, lambda t: F.struct(
            t.alias("term"), F.lit(docs).alias("docs"), F.lit(uses).alias("uses"),
        ))

    return docs.select(*carry, F.inline(F.concat(
        entries("filtered", 0, 1), entries(F.array_distinct("filtered"), 1, 0),
    )))


def term_document_stats(docs: DataFrame, *by: str) -> DataFrame:
    """Per term: documents containing it (``doc_freq``) and its ``total_count``, for each value of ``by`` if given."""
    return _term_entries(docs, *by).groupBy("term", *by).agg(
        F.sum("docs").alias("doc_freq"), F.sum("uses").alias("total_count"),
    )


def _cut_off(stats: DataFrame, size: int) -> int:
    """A total count that at least ``size`` terms reach, close to the count of the last of them.

    Counts are tallied in steps of about one percent, a few thousand at most
    whatever the corpus, so the tally can be read by the driver.
    """
    step = F.floor(F.log("total_count") * 100)
    tally = stats.groupBy(step.alias("step")).agg(
        F.count(F.lit(1)).alias("terms"), F.min("total_count").alias("least"),
    )
    reached = 0
    for row in sorted(tally.collect(), key=lambda r: -r["step"]):
        reached += row["terms"]
        if reached >= size:
            return row["least"]
    return 0


def vocabulary(docs: DataFrame, min_docs: int = 5, size: int = 100_000) -> DataFrame:
    """Terms in at least ``min_docs`` documents, the ``size`` most frequent.

    Ranked by total count descending, then term ascending by code point.  The
    top-k is bounded by ``size``, so numbering it in one window is bounded too.
    """
    return top_terms(term_document_stats(docs), min_docs, size)


def top_terms(stats: DataFrame, min_docs: int = 5, size: int = 100_000) -> DataFrame:
    """The vocabulary of documents whose term statistics are known.

    The statistics are kept as a table, so what they come from is read once.
    """
    stats = saved_table(stats.where(F.col("doc_freq") >= F.lit(min_docs)), "term-stats")
    top = stats.where(F.col("total_count") >= _cut_off(stats, size)).orderBy(F.desc("total_count"), F.asc("term")).limit(size)
    w = Window.orderBy(F.desc("total_count"), F.asc("term"))
    return top.select(
        "term", F.row_number().over(w).alias("rank"), "doc_freq", "total_count",
    )


def term_counts(docs: DataFrame, vocab: DataFrame, key: str = "id") -> DataFrame:
    """Occurrences of each vocabulary term per key, summed over rows sharing the key.

    ``explode`` would make Spark filter out rows without terms first, for which it
    splits each text twice more.  ``explode_outer`` gives such rows a null term,
    which the join drops.
    """
    exploded = docs.select(key, F.explode_outer("filtered").alias("term"))
    in_vocab = exploded.join(vocab.select("term"), "term", "left_semi")
    return in_vocab.groupBy(key, "term").agg(F.count(F.lit(1)).alias("count"))


def idf_weights(vocab: DataFrame, n_docs: int) -> DataFrame:
    """``ln((N + 1) / (doc_freq + 1))`` per vocabulary term; no smoothing beyond +1."""
    return vocab.select(
        "term", "doc_freq",
        F.log((F.lit(float(n_docs)) + 1.0) / (F.col("doc_freq") + 1.0)).alias("idf"),
    )


def tfidf(counts: DataFrame, idf: DataFrame, key: str = "id") -> DataFrame:
    """``count * idf`` per (key, term), without length normalisation."""
    return counts.join(idf.select("term", "idf"), "term").select(
        key, "term", (F.col("count") * F.col("idf")).alias("weight"),
    )


def corpus_term_stats(docs: DataFrame) -> DataFrame:
    """Per term: documents, toxic documents among them, and total occurrences."""
    return _term_entries(docs, "label").groupBy("term").agg(
        F.sum("docs").alias("documents"),
        F.count_if((F.col("label") == 1.0) & (F.col("docs") == 1)).alias("toxic_documents"),
        F.sum("uses").alias("total_count"),
    )


def vocabulary_model(
    vocab: DataFrame, input_col: str = "filtered", output_col: str = "tf",
) -> CountVectorizerModel:
    """A term-count vectoriser whose indices follow the vocabulary's rank.

    The vocabulary is at most ``size`` terms, so collecting it to build the
    model is bounded; vector index ``i`` is the term of rank ``i + 1``.
    """
    terms = [r["term"] for r in vocab.orderBy("rank").select("term").collect()]
    if not terms:
        raise EmptyVocabulary("the vocabulary is empty: no term reaches the minimum document count")
    return CountVectorizerModel.from_vocabulary(terms, inputCol=input_col, outputCol=output_col)


def regex_tokenizer(input_col: str = "comment_text", output_col: str = "tokens") -> RegexTokenizer:
    """MLlib's tokenizer splitting on ``\\W+`` (ASCII), lower-casing, no empty tokens."""
    return RegexTokenizer(inputCol=input_col, outputCol=output_col, pattern=TOKEN_PATTERN)
