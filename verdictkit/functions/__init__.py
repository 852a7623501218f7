"""Column-level building blocks: decoding, JSON, time, keyword rules, hashing.

Every function here returns a ``pyspark.sql.Column`` built from Spark's
built-in expressions, so it stays inside whole-stage code generation and runs
unchanged on batch and streaming DataFrames.
"""

from verdictkit.functions.text import (
    decode_utf8,
    decode_key,
    keyword_rule,
    html_escape,
    word_tokens,
    strip_blanks,
)
from verdictkit.functions.timefmt import (
    instant,
    parse_iso_instant,
    latency_ms_whole_seconds,
    latency_ms_millis,
    utc_hour,
    utc_day,
    format_utc_micros,
)
from verdictkit.functions.jsonfmt import (
    EVENT_SCHEMA,
    VERDICT_SCHEMA,
    encode_json,
    parse_json_object_fields,
)
from verdictkit.functions.hashing import unit_hash

__all__ = [
    "decode_utf8", "decode_key", "keyword_rule", "html_escape", "word_tokens", "strip_blanks",
    "instant", "parse_iso_instant", "latency_ms_whole_seconds", "latency_ms_millis",
    "utc_hour", "utc_day", "format_utc_micros",
    "EVENT_SCHEMA", "VERDICT_SCHEMA", "encode_json", "parse_json_object_fields",
    "unit_hash",
]
