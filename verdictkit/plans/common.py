"""Shared pieces of the runnable jobs: table locations, fixed processing time
and SQL fragments that restate the jobs for DuckDB."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from verdictkit.config import RULE_KEYWORDS
from verdictkit.session import use_utc

# Processing time used by the batch verdict jobs so their output is
# reproducible; streaming jobs use the micro-batch time instead.
DEFAULT_AS_OF = "2026-06-01T00:00:00Z"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` and pin the session zone to UTC for the job."""
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


# DuckDB: UTF-8 decoding of a BLOB where every byte that can never occur in
# UTF-8 (C0, C1, F5-FF) becomes U+FFFD, as the Spark jobs decode it.
def duck_decode(col: str) -> str:
    return (
        "decode(unhex(array_to_string(list_transform(regexp_extract_all(hex(" + col + "), '..'), "
        "lambda x: CASE WHEN x IN ('C0','C1','F5','F6','F7','F8','F9','FA','FB','FC','FD','FE','FF') "
        "THEN 'EFBFBD' ELSE x END), '')))"
    )


# DuckDB: a JSON object field as text, null when the value is not an object.
def duck_field(value: str, field: str) -> str:
    return (
        f"CASE WHEN {duck_is_object(value)} "
        f"THEN json_extract_string({value}, '$.\"{field}\"') END"
    )


# DuckDB: true when the text is a JSON object, false otherwise (never null).
def duck_is_object(value: str) -> str:
    return (
        f"(CASE WHEN json_valid({value}) THEN "
        f"(CASE WHEN json_type({value}) = 'OBJECT' THEN true ELSE false END) ELSE false END)"
    )


# DuckDB: ISO-8601 creation text to a UTC timestamp, null when not a date-time.
def duck_instant(text: str) -> str:
    s = f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"
    pattern = (
        "^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
        "(\\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$"
    )
    zoned = (
        f"CASE WHEN regexp_matches({s}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN {s} "
        f"ELSE {s} || 'Z' END"
    )
    return (
        f"CASE WHEN regexp_matches({s}, '{pattern}') "
        f"THEN timezone('UTC', TRY_CAST({zoned} AS TIMESTAMPTZ)) END"
    )


def duck_rule(text: str) -> str:
    """DuckDB: the keyword rule on a text column."""
    t = f"lower({text})"
    hits = " OR ".join(f"contains({t}, '{k}')" for k in RULE_KEYWORDS)
    return f"CASE WHEN {hits} THEN 1 ELSE 0 END"


# DuckDB: the raw log decoded and parsed into events, as views ``raw`` and
# ``events`` for the statements that follow.
RAW_EVENTS_CTE = f"""
raw AS (
  SELECT partition, "offset", NULLIF({duck_decode('key')}, '') AS key,
         {duck_decode('value')} AS value, timezone('UTC', "timestamp") AS kafka_timestamp
  FROM raw_log
),
events AS (
  SELECT partition, "offset", key,
         {duck_field('value', 'event_id')} AS event_id,
         {duck_field('value', 'created_at')} AS created_at,
         {duck_field('value', 'content_id')} AS content_id,
         {duck_field('value', 'text')} AS text,
         kafka_timestamp, value
  FROM raw
)"""


def _duck_typed(value: str, field: str, sql_type: str, json_types: tuple[str, ...]) -> str:
    kinds = ", ".join(f"'{t}'" for t in json_types)
    path = f"'$.\"{field}\"'"
    return (
        f"CASE WHEN {duck_is_object(value)} THEN "
        f"(CASE WHEN json_type({value}, {path}) IN ({kinds}) "
        f"THEN TRY_CAST(json_extract_string({value}, {path}) AS {sql_type}) END) END"
    )


# DuckDB: the verdict log decoded and parsed into typed verdict fields, as
# views ``vraw`` and ``vfields``.
VERDICT_FIELDS_CTE = f"""
vraw AS (
  SELECT partition, "offset", NULLIF({duck_decode('key')}, '') AS key,
         {duck_decode('value')} AS value, timezone('UTC', "timestamp") AS kafka_timestamp
  FROM verdict_log
),
vfields AS (
  SELECT partition, "offset", kafka_timestamp,
         {duck_field('value', 'event_id')} AS event_id,
         {duck_field('value', 'created_at')} AS created_at,
         {duck_field('value', 'content_id')} AS content_id,
         {duck_field('value', 'text')} AS text,
         {_duck_typed('value', 'prediction', 'INTEGER', ('BIGINT', 'UBIGINT'))} AS prediction,
         {_duck_typed('value', 'decision', 'INTEGER', ('BIGINT', 'UBIGINT'))} AS decision,
         {_duck_typed('value', 'prob_toxic', 'DOUBLE', ('BIGINT', 'UBIGINT', 'DOUBLE'))} AS prob_toxic,
         {duck_field('value', 'model_version')} AS model_version,
         {duck_instant(duck_field('value', 'processed_at'))} AS processed_ts,
         {_duck_typed('value', 'latency_ms', 'BIGINT', ('BIGINT', 'UBIGINT'))} AS latency_ms,
         key, value
  FROM vraw
)"""
