"""Finding secrets in texts: known forms, and strings that are too random.

Three patterns find assigned credentials, access keys and long hexadecimal
numbers.  Besides, every unbroken string of key characters is a candidate: a
window slides over it and its Shannon entropy is kept up to date from the
counts of the character that enters and the one that leaves.  A string whose
most random window passes the limit of its character class is reported, unless
an allow-list pattern matches it.  All of it is built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdictkit.llm.columns import once

# Assigned value: the name's letters in either case, the value is group 2.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
KINDS = ["assign", "access", "hex", "entropy"]

WINDOW = 20
HEX_BITS = 3.0  # limits in bits a character over a window of 20
MIXED_BITS = 3.6
LETTER_BITS = 3.7
STRETCH = 256
# Random-looking strings that are no secrets: UUIDs, counted-up alphabets, sample values, paths of words, capitalised words.
ALLOWED = [
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"(?i)abcdefgh|12345678|example|sample|placeholder|dummy|xxxx",
    r"^/?([a-z]+|[0-9]+)([/_-]+([a-z]+|[0-9]+))+/?$",
    r"^(?:[/_=-]*[A-Z]?[a-z]{2,}+)++[/_=-]*$",
]

_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _running_totals(numbers: Column) -> Column:
    """The sum of an array's numbers up to each of them.

    Adding to an array copies it, so totals are gathered in short stretches first.
    """
    none = F.array().cast("array<int>").alias("sums")

    def add(state: Column, number: Column) -> Column:
        total = state["total"] + number
        return F.struct(total.alias("total"), F.concat(state["sums"], F.array(total)).alias("sums"))

    def stretch(state: Column, at: Column) -> Column:
        own = F.aggregate(F.slice(numbers, at, F.lit(STRETCH)), F.struct(state["total"].alias("total"), none), add)
        return once(own, lambda s: F.struct(s["total"].alias("total"), F.concat(state["sums"], s["sums"]).alias("sums")))

    starts = F.sequence(F.lit(1), F.size(numbers), F.lit(STRETCH))
    return F.aggregate(starts, F.struct(F.lit(0).alias("total"), none), stretch, lambda state: state["sums"])


def _spans(text: Column, pattern: str, kind: int, keep: Callable[[Column], Column] | None = None, group: int = 0) -> Column:
    """Spans of a pattern's matches in code points; ``keep`` tells by a group of a match whether it counts.

    Regular expressions report only what they match, so the places follow from
    the lengths of the matches and of what lies between them.
    """
    between, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(
        F.slice(F.transform(between, F.length), F.lit(1), F.size(matches)).alias("before"), F.transform(matches, F.length).alias("length"),
        (F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if keep else matches).alias("value"),
    )

    def placed(parts: Column) -> Column:
        return once(_running_totals(F.transform(parts, lambda p: p["before"] + p["length"])), lambda ends: F.transform(parts, lambda p, i: F.struct(
            (F.get(ends, i) - p["length"]).alias("start"), F.lit(kind).alias("kind"), F.get(ends, i).alias("end"), p["value"].alias("value"),
        )))

    found = once(parts, placed)
    if keep:
        found = F.filter(found, lambda s: keep(s["value"]))
    spans = F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(_SPANS))


def window_entropy(text: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits a character, of any window of an ASCII text.

    A text shorter than the window has entropy 0.
    """
    part = lambda n: F.when(n > 1, n * F.log2(n)).otherwise(0.0)  # a count's part of the sum
    codes = F.transform(F.split(text, ""), lambda c: F.ascii(c))

    def slide(codes: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            enters, leaves = codes[i], F.when(i >= window, F.get(codes, i - window)).otherwise(-1)
            less = F.when(leaves >= 0, F.get(state["counts"], leaves)).otherwise(0)
            more = F.get(state["counts"], enters) - (leaves == enters).cast("int")
            total = state["total"] + part(less - 1) - part(less) + part(more + 1) - part(more)
            counts = F.transform(state["counts"], lambda n, c: n + (c == enters).cast("int") - (c == leaves).cast("int"))
            entropy = F.when(i >= window - 1, F.log2(F.lit(window)) - total / window).otherwise(0.0)
            return F.struct(counts.alias("counts"), total.alias("total"), F.greatest(state["most"], entropy).alias("most"))

        start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("most"))
        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step, lambda state: state["most"])

    return F.when(F.length(text) >= window, F.transform(F.array(codes), slide)[0]).otherwise(0.0)


def is_random(text: Column) -> Column:
    """Strings whose most random window passes the limit of their class.

    The classes are hexadecimal numbers, strings with letters and digits, and
    strings of capital and small letters.  Others are never random.
    """
    has = text.rlike
    limit = (
        F.when(has("^(?=.*[0-9])(?=.*[A-Fa-f])([0-9a-f]+|[0-9A-F]+)$"), HEX_BITS).when(has("[0-9]") & has("[A-Za-z]"), MIXED_BITS)
        .when(has("[a-z]") & has("[A-Z]") & ~has("[0-9]"), LETTER_BITS)
    )
    suspect = limit.isNotNull()
    for pattern in ALLOWED:
        suspect &= ~has(pattern)
    return F.when(suspect, window_entropy(text) >= limit).otherwise(False)


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, found``: the secrets of every document as ``start, kind, end`` structs.

    Offsets are in code points, the end is exclusive, ``kind`` is an index into
    ``KINDS``, and spans are sorted by start, then kind.  Null and empty texts
    have none; repeated rows each give a row; other input columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    spans = [
        _spans(text, ASSIGN, 0, lambda value: F.length(value) >= 6, group=2), _spans(text, ACCESS, 1), _spans(text, HEX, 2),
        _spans(text, CANDIDATE, 3, is_random),
    ]
    return docs.select(F.col(id_col), F.array_sort(F.concat(*spans)).alias("found"))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts by known form, a digest of those spans, and all spans as text.

    Returns ``id, n_assign, n_access, n_hex, base_sha256, spans``; a span is
    written ``kind:start:end`` and spans are joined by commas.
    """
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    known = _listed(F.filter("found", lambda s: s["kind"] < 3))
    return secret_spans(docs, id_col, text_col).select(
        id_col, *(count(i).alias(f"n_{KINDS[i]}") for i in range(3)), F.sha2(known, 256).alias("base_sha256"), _listed(F.col("found")).alias("spans")
    )
