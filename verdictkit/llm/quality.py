"""Document quality by weak supervision.

Simple rules vote on each text (good, bad) or abstain.  How reliable each vote
is gets estimated from all texts by expectation-maximisation over the table of
vote patterns, and a text is kept when its posterior probability of being good
is at least one half.  The pattern table has at most 3 to the number of rules
rows, whatever the size of the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdictkit.llm.wordhash import BLANK, count_chars, shingles, span_hashes, utf8_rows, whole_texts, word_spans
from verdictkit.session import saved_table

WINDOW = 8  # words of a repeated passage
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RULES = ["symbols", "capitals", "marks", "plain_words", "repeats", "lines", "word_length", "top_word"]
GOOD, ABSTAIN, BAD = 2, 1, 0

_MEASURED = T.StructType(
    [*(T.StructField(name, T.LongType()) for name in COUNTS), T.StructField("votes", T.StringType())]
)
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, bool)
_UPPER[ord("A") : ord("Z") + 1] = True
_LETTER = _UPPER.copy()
_LETTER[ord("a") : ord("z") + 1] = True
_LETTER[0x80:] = True


def _repeated(words: np.ndarray) -> int:
    """Words inside windows of eight that occur twice or more in the text."""
    if len(words) <= WINDOW:
        return 0
    windows = shingles(words, WINDOW)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    turns = np.zeros(len(words) + 1, np.int64)
    again = np.isin(windows, twice)
    turns[: len(windows)] += again
    turns[WINDOW : WINDOW + len(windows)] -= again
    return int(np.count_nonzero(np.cumsum(turns)))


def _repeated_lines(body: np.ndarray, letters: np.ndarray) -> tuple[int, int]:
    """Lines with a word, and how many of them equal an earlier one."""
    breaks = np.flatnonzero(body == 0x0A)
    starts, ends = np.concatenate([[0], breaks + 1]), np.concatenate([breaks, [len(body)]])
    filled = np.concatenate([[0], np.cumsum(letters)])
    worded = filled[ends] > filled[starts]
    lines = span_hashes(body, starts[worded], ends[worded])
    return len(lines), len(lines) - len(np.unique(lines))


def measure(body: np.ndarray) -> tuple[list[int], list[int]]:
    """The counts of a text (``COUNTS``) and the rules' votes (``RULES``)."""
    if not len(body):
        return [0] * len(COUNTS), [ABSTAIN] * len(RULES)
    starts, ends = word_spans(body)
    filled = ~BLANK[body]
    words = span_hashes(body, starts, ends)
    n = len(words)
    word_chars = count_chars(body) - int(len(body) - np.count_nonzero(filled))
    n_symbols = int(np.count_nonzero(_SYMBOL[body]))
    n_lines, dup_lines = _repeated_lines(body, filled)
    repeats = _repeated(words)
    counts = [n, word_chars, n_symbols, dup_lines, repeats]
    if not n:
        return counts, [ABSTAIN] * len(RULES)
    letter, upper = _LETTER[body], _UPPER[body]
    sums = np.concatenate([[0], np.cumsum(letter)])
    other = (ends - starts) - (sums[ends] - sums[starts])
    plain = np.mean((other <= 1) & (ends - starts > other))
    ascii_letters = max(1, int(np.count_nonzero(letter & (body < 0x80))))
    top = np.max(np.unique(words, return_counts=True)[1]) / n

    def vote(value: float, good: float, bad: float) -> int:
        """Good up to one limit, bad from the other on, else no vote."""
        return GOOD if value <= good else BAD if value >= bad else ABSTAIN

    return counts, [
        vote(n_symbols / n, 0.02, 0.2),
        vote(np.count_nonzero(upper) / ascii_letters, 0.25, 0.6),
        vote(np.count_nonzero(body == ord("!")) / n, 0.05, 0.4),
        vote(1 - plain, 0.1, 0.3),
        vote(repeats / n, 0.1, 0.3),
        vote(dup_lines / max(n_lines, 1), 0.2, 0.5) if n_lines > 3 else ABSTAIN,
        vote(abs(word_chars / n - 7), 4.5, 8),
        vote(top, 0.15, 0.35) if n >= 20 else ABSTAIN,
    ]


@F.arrow_udf(_MEASURED)
def _measured(texts: pa.Array) -> pa.Array:
    rows = [measure(body) for body in utf8_rows(texts)]
    counts = [pa.array([row[0][i] for row in rows], pa.int64()) for i in range(len(COUNTS))]
    votes = pa.array(["".join(map(str, row[1])) for row in rows], pa.string())
    return pa.StructArray.from_arrays([*counts, votes], [*COUNTS, "votes"])


def fit_votes(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """Posterior probability of good for each vote pattern.

    ``patterns`` counts the texts of each pattern, a string with one digit for
    each rule.  The model gives either class its own chances of a good vote, a
    bad vote and no vote by each rule.  It starts from the share of good votes,
    and a few pseudo-texts that vote as their class should keep the meaning of
    the classes and settle small or one-sided collections.
    """
    names = sorted(patterns)
    if not names:
        return {}
    votes = np.array([[int(c) for c in name] for name in names])
    weight = np.array([patterns[name] for name in names], float)
    bad_votes, good_votes = (votes == BAD).sum(1), (votes == GOOD).sum(1)
    good = np.where(bad_votes == 0, 0.95, np.maximum(0.02, 0.5 - 0.25 * bad_votes) * (good_votes + 1) / (good_votes + bad_votes + 1))
    seen = np.stack([votes == v for v in (BAD, ABSTAIN, GOOD)], axis=2).astype(float)
    prior = {"good": np.array([0.2, 3.0, 16.8]), "bad": np.array([6.0, 4.0, 10.0])}
    for _ in range(rounds):
        share = ((weight * good).sum() + 18) / (weight.sum() + 20)
        logs = {}
        for kind, belongs in (("good", good), ("bad", 1 - good)):
            chance = np.einsum("p,prv->rv", weight * belongs, seen) + prior[kind]
            chance /= chance.sum(axis=1, keepdims=True)
            logs[kind] = np.einsum("prv,rv->p", seen, np.log(chance))
        odds = logs["bad"] - logs["good"] + np.log((1 - share) / share)
        good = 1 / (1 + np.exp(np.clip(odds, -500, 500)))
    return dict(zip(names, good.tolist(), strict=True))


def base_failed(measured: Column) -> Column:
    """Texts that no vote can save: under 20 words, or over 30% of words repeated."""
    return (measured["n_words"] < 20) | (100 * measured["n_repeat_words"] > 30 * measured["n_words"])


def _posteriors(measured: DataFrame, votes: Column) -> DataFrame:
    """``pattern, quality`` for every vote pattern, fitted on all rows."""
    counted = {row[0]: row[1] for row in measured.groupBy(votes.alias("pattern")).count().collect()}
    rows = list(fit_votes(counted).items())
    return measured.sparkSession.createDataFrame(rows, "pattern string, quality double")


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, votes, posterior quality and verdict of every document.

    Returns ``id``, the counts, ``base_failed``, ``kept``, ``votes`` and
    ``quality``.  Null and empty texts have no words and fail; repeated rows
    each give a row; other input columns are ignored.
    """
    measured = saved_table(
        whole_texts(docs).select(F.col(id_col), _measured(F.col(text_col)).alias("m")).select(id_col, "m.*"), "quality-votes"
    )
    failed = base_failed(measured)
    # One row for each vote pattern, so the broadcast side cannot grow with the data.
    fitted = F.broadcast(_posteriors(measured, F.col("votes")))
    return measured.join(fitted, F.col("votes") == F.col("pattern"), "left").select(
        id_col, *COUNTS, failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "votes", "quality"
    )


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that the rules' weighted verdict keeps, with all their columns.

    The texts are measured twice, once to fit and once to filter, which is
    cheaper than storing them in between.
    """
    measured = whole_texts(docs).select(F.struct("*").alias("row"), _measured.asNondeterministic()(F.col(text_col)).alias("m"))
    votes = measured.select("m.votes")
    fitted = F.broadcast(_posteriors(votes, F.col("votes")).where("quality >= 0.5"))
    kept = measured.where(~base_failed(F.col("m"))).join(fitted, F.col("m.votes") == F.col("pattern"), "left_semi")
    return kept.select("row.*")
