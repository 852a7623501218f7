"""Text expressions: byte decoding, the keyword rule, HTML escaping, tokens."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from verdictkit.config import RULE_KEYWORDS

# Characters that are not ASCII letters, ASCII digits or '_'; runs of them
# separate word tokens.  Java matches \W several times faster than the same
# class written out as ranges.
NON_WORD_RUN = r"\W+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each invalid byte sequence by U+FFFD.

    A plain cast keeps invalid bytes and ``decode`` fails on them, so the cast
    is followed by ``make_valid_utf8``.  Null stays null.
    """
    return F.make_valid_utf8(_col(c).cast("string"))


def decode_key(c: Column | str) -> Column:
    """Decode a record key like :func:`decode_utf8`; an empty key becomes null."""
    return F.nullif(decode_utf8(c), F.lit(""))


def keyword_rule(text: Column | str, keywords: Iterable[str] = RULE_KEYWORDS) -> Column:
    """1 when the lower-cased text contains any keyword as a substring, else 0.

    Null text gives 0.  Matching is literal: ``free  money`` with two spaces
    does not match ``free money`` while ``idiotic`` matches ``idiot``.
    """
    lowered = F.lower(_col(text))
    hit = None
    for k in keywords:
        cond = lowered.contains(k.lower())
        hit = cond if hit is None else (hit | cond)
    if hit is None:
        return F.lit(0)
    return F.when(hit, F.lit(1)).otherwise(F.lit(0))


def html_escape(c: Column | str) -> Column:
    """Escape ``&`` first, then ``<`` and ``>``; quotes are left as they are."""
    out = F.replace(_col(c), F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    return F.replace(out, F.lit(">"), F.lit("&gt;"))


def word_tokens(text: Column | str, pattern: str = NON_WORD_RUN) -> Column:
    """Lower-case the text and split it on runs of non-word characters.

    Empty strings are dropped, order and repeats are kept.  Non-ASCII letters
    are separators, so ``Größe`` gives ``gr`` and ``e``.
    """
    return F.array_remove(F.split(F.lower(_col(text)), pattern), "")


def strip_blanks(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")
