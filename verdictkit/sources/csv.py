"""Labelled comments as headed CSV files with multi-line quoted fields.

The writer quotes with ``"`` and doubles quotes inside fields; the reader
takes column names from the header, reads fields spanning lines and infers
no types, so every column is a string.  Null is written as an unquoted empty
field and empty text as ``""``, so both survive the round trip.

A multi-line CSV file cannot be split between tasks; pass ``partitions``
to spread the rows before heavy work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

def write_labelled_csv(comments: DataFrame, path: str) -> None:
    """Write the comments as CSV files with a header line, overwriting ``path``.

    Null is written as an empty field, empty text as ``""``; surrounding
    blanks, quotes, commas and line breaks inside text are preserved.
    """
    comments.write.mode("overwrite").options(**_COMMON).csv(path)


def read_labelled_csv(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Read headed, multi-line CSV with every column as a string.

    Extra columns in the files are read as further string columns.  An unquoted
    empty field is null and a quoted one is empty text; Spark would read both as
    null if the null marker were the empty string, so each read has a random
    marker that no field consists of.
    """
    df = (
        spark.read.options(**_COMMON)
        .option("multiLine", "true")
        .option("inferSchema", "false")
        .option("nullValue", uuid.uuid4().hex)
        .csv(path)
    )
    if partitions:
        df = df.repartition(partitions)
    return df
