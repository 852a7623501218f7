"""Labelled comments: flag cleaning, binary labels, rejects and keyed splits.

Flags arrive as text.  A flag is usable when, after trimming white space, it
is an optional sign followed by decimal digits; only a flag equal to 1 makes
a comment toxic.  Sampling and splitting hash the comment id
(:func:`verdictkit.functions.unit_hash`), so they are repeatable on any
partitioning and rows sharing an id land together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdictkit.config import FLAG_COLUMNS, SAMPLE_SALT, SEED, SPLIT_SALT, VALID_SALT
from verdictkit.functions import strip_blanks, unit_hash

INTEGER_TEXT = r"^[+-]?[0-9]+$"


def flag_value(c: Column | str) -> Column:
    """The flag as an int, or null when it is not an integer after trimming."""
    t = strip_blanks(F.col(c) if isinstance(c, str) else c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def clean_labels(
    comments: DataFrame, flags: Sequence[str] = FLAG_COLUMNS, keep: Sequence[str] = (),
) -> DataFrame:
    """Text and integer flags; rows without text or with any unusable flag dropped.

    Empty and blank texts stay; repeated rows stay; ``keep`` names extra
    columns (such as the id) to carry along.
    """
    typed = comments.where(F.col("comment_text").isNotNull()).select(
        *keep, "comment_text", *[flag_value(f).alias(f) for f in flags],
    )
    return typed.dropna(how="any", subset=list(flags))


def binary_label(flags: Sequence[str] = FLAG_COLUMNS) -> Column:
    """1.0 when any flag equals exactly 1, else 0.0 (2 and -1 are negative)."""
    return F.when(
        F.array_contains(F.array(*[F.col(f) for f in flags]), 1), F.lit(1.0),
    ).otherwise(F.lit(0.0))


def binary_labels(comments: DataFrame, flags: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """``(id, comment_text, label)`` for every cleaned comment."""
    clean = clean_labels(comments, flags, keep=("id",))
    return clean.select("id", "comment_text", binary_label(flags).alias("label"))


def label_rejects(comments: DataFrame, flags: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """Rows that cleaning drops, with the first failing check and its text.

    ``null_text`` when the text is null, else ``bad_<flag>`` for the first
    unusable flag in schema order; ``bad_value`` is that flag's original text.
    """
    reason = F.when(F.col("comment_text").isNull(), F.lit("null_text"))
    bad_value = F.when(F.col("comment_text").isNull(), F.lit(None).cast("string"))
    for f in flags:
        unusable = flag_value(f).isNull()
        reason = reason.when(unusable, F.lit(f"bad_{f}"))
        bad_value = bad_value.when(unusable, F.col(f))
    return comments.select(
        "id", reason.alias("reason"), bad_value.alias("bad_value"),
    ).where(F.col("reason").isNotNull())


def class_balance(examples: DataFrame) -> DataFrame:
    """Rows per label, ordered by label."""
    return examples.groupBy("label").agg(F.count(F.lit(1)).alias("count")).orderBy("label")


def flag_cooccurrence(clean: DataFrame, flags: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """Cleaned comments per combination of flags, as a 0/1 pattern, with shares.

    At most 2^len(flags) patterns exist, so the share's total is taken over
    that bounded result.
    """
    pattern = F.concat(*[F.when(F.col(f) == 1, "1").otherwise("0") for f in flags])
    counts = clean.groupBy(pattern.alias("pattern")).agg(F.count(F.lit(1)).alias("comments"))
    total = F.sum("comments").over(Window.partitionBy(F.lit(1)))
    return counts.select("pattern", "comments", (F.col("comments") / total).alias("share"))


def sample_fraction(
    examples: DataFrame, fraction: float = 0.2, seed: int = SEED, key: str = "id",
) -> DataFrame:
    """Repeatable Bernoulli sample keyed by ``key``; fraction 1 or more keeps all."""
    if fraction >= 1.0:
        return examples
    return examples.where(unit_hash(key, SAMPLE_SALT, seed) < F.lit(float(fraction)))


def train_test_split(
    examples: DataFrame, train_fraction: float = 0.8, seed: int = SEED, key: str = "id",
) -> DataFrame:
    """Add ``split``: ``train`` when the keyed hash is below ``train_fraction``."""
    u = unit_hash(key, SPLIT_SALT, seed)
    return examples.withColumn(
        "split", F.when(u < F.lit(float(train_fraction)), "train").otherwise("test"),
    )


def validation_split(
    train: DataFrame, inner_fraction: float = 0.8, seed: int = SEED, key: str = "id",
) -> DataFrame:
    """Add ``part``: ``inner_train`` or ``validation``, under a third salt."""
    u = unit_hash(key, VALID_SALT, seed)
    return train.withColumn(
        "part", F.when(u < F.lit(float(inner_fraction)), "inner_train").otherwise("validation"),
    )
