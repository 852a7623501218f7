"""Tables that a stream keeps up to date by adding rows which merge in any order.

Each micro-batch writes only its own rows, in a folder named by the batch, so a
repeated batch replaces them.  Readers merge all rows.  Every hundredth batch
starts a new epoch by also writing the merged rows so far; readers pass over the
epochs before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_merged(
    spark: SparkSession, table: str, schema: StructType | str, merge: Callable[[DataFrame], DataFrame], before: int | None = None,
) -> DataFrame:
    """The merged rows of a table, those of earlier batches only if ``before`` is given; no table is an empty one."""
    empty = spark.createDataFrame([], schema)
    try:
        rows = spark.read.parquet(table)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return empty
    if before is not None:
        rows = rows.where(F.col("batch") < before)
    last = rows.agg(F.max("epoch")).first()[0]
    return empty if last is None else merge(rows.where(F.col("epoch") == last))


def merge_into(
    table: str, rows: DataFrame, merge: Callable[[DataFrame], DataFrame], batch_id: int, compact_every: int = 100,
) -> None:
    """Add the rows of one micro-batch to a table."""
    if batch_id and batch_id % compact_every == 0:
        so_far = read_merged(rows.sparkSession, table, rows.schema, merge, before=batch_id)
        rows = merge(so_far.select(*rows.columns).unionByName(rows))
    numbered = rows.withColumns({"epoch": F.lit(batch_id // compact_every), "batch": F.lit(batch_id)})
    (numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("epoch", "batch").parquet(table))
