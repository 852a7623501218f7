"""JSON schemas and codecs for content events and verdict records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

# A content event: four nullable strings.  A number, boolean, object or array
# in one of these fields is read as its JSON text.
EVENT_SCHEMA = StructType([
    StructField("event_id", StringType(), True),
    StructField("created_at", StringType(), True),
    StructField("content_id", StringType(), True),
    StructField("text", StringType(), True),
])

# A verdict record of either scorer; rule verdicts lack decision and prob_toxic.
VERDICT_SCHEMA = StructType([
    StructField("event_id", StringType(), True),
    StructField("created_at", StringType(), True),
    StructField("content_id", StringType(), True),
    StructField("text", StringType(), True),
    StructField("prediction", IntegerType(), True),
    StructField("decision", IntegerType(), True),
    StructField("prob_toxic", DoubleType(), True),
    StructField("model_version", StringType(), True),
    StructField("processed_at", StringType(), True),
    StructField("latency_ms", LongType(), True),
])

# Timestamps inside encoded verdicts: UTC to the millisecond with a 'Z'.
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}


# Parse only standard JSON: single-quoted strings and NaN/Infinity, which
# Spark's reader would otherwise accept, make a value malformed.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def encode_json(fields: Sequence[Column | str]) -> Column:
    """Serialise the given columns as one compact JSON object.

    Field order follows ``fields``; null fields are left out; timestamps are
    written as UTC text to the millisecond ending in ``Z``; non-ASCII
    characters are written unescaped.
    """
    cols = [F.col(f) if isinstance(f, str) else f for f in fields]
    return F.to_json(F.struct(*cols), JSON_OPTIONS)


def is_json(text: Column) -> Column:
    """True when a text is exactly one standard JSON value, of any kind.

    The text is read as the first of two elements of an array; the second is a
    hash of the text.  Anything after the value, a second value or a cut-off one
    puts something else in second place, and no text holds its own hash.
    """
    mark = F.xxhash64(text).cast("string")
    parts = F.from_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "array<string>", STRICT_JSON_OPTIONS)
    return F.coalesce((F.size(parts) == 2) & (F.get(parts, F.lit(1)) == mark), F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when a text is exactly one JSON object; repeated keys are allowed."""
    return is_json(text) & text.rlike(r"^[ \t\r\n]*\{")


def parse_json_object_fields(value: Column | str, schema: StructType) -> Column:
    """Parse JSON text into a struct of ``schema``'s fields.

    Names match case-sensitively and other fields are ignored; a value that is
    not a JSON object yields null in every field; a field whose JSON value does
    not fit its type is null while the other fields are kept.  A number in a
    text field keeps its spelling.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.from_json(F.when(is_json_object(v), _with_quoted_numbers(v, schema)).otherwise("[]"), schema, STRICT_JSON_OPTIONS)


def _with_quoted_numbers(text: Column, schema: StructType) -> Column:
    """Put fractional numbers of text fields in quotes, since the parser would respell them.

    A field name cannot stand between plain quotes inside a JSON string, where
    quotes are escaped.  Values that may hold further objects stay as they are.
    """
    names = "|".join(f.name for f in schema if isinstance(f.dataType, StringType))
    if not names:
        return text
    number = rf'("(?:{names})"\s*:\s*)(-?[0-9]+(?:\.[0-9]+|(?=[eE]))(?:[eE][+-]?[0-9]+)?)'
    affected = text.rlike(number) & ~text.rlike(r"[\[,:]\s*\{")
    return F.when(affected, F.regexp_replace(text, number, '$1"$2"')).otherwise(text)


def shortest_number(value: Column) -> Column:
    """A double as the shortest text that reads back as it.

    Numbers from 0.0001 to below 10^16 are plain (``0.0005``, ``1500000.0``),
    others have an exponent of two or more digits (``1e-05``).
    """
    text, size = value.cast("string"), F.abs(value)
    plain = F.regexp_replace(text.try_cast("decimal(38,20)").cast("string"), r"(\.[0-9]+?)0*$", "$1")
    digits = F.regexp_replace(F.substring_index(text, "E", 1), r"\.0$", "")
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    sign = F.when(exponent < 0, "-").otherwise("+")
    power = F.abs(exponent).cast("string")
    scientific = F.concat(digits, F.lit("e"), sign, F.lpad(power, F.greatest(F.length(power), F.lit(2)), F.lit("0")))
    return F.when((size >= 1e-4) & (size < 1e16), plain).when(size > 0, scientific).otherwise(text)
