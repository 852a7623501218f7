"""An archive of topic records that outlives the broker's retention.

Records are filed by topic and UTC day of their record time.  A run looks up
which records the archive lacks and appends only these, so it can be repeated,
and snapshots may overlap and come in any order.  A run that was interrupted
leaves complete files or none; the next one adds whatever is missing.  Only one
run may write to an archive at a time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictkit.session import saved_table
from verdictkit.sources.logs import LOG_SCHEMA

# What identifies a record; the day follows from it and narrows the files read.
IDENTITY = ["topic", "day", "partition", "offset"]
_COLUMNS = [c.split()[0] for c in LOG_SCHEMA.split(", ")]
_ARCHIVE_SCHEMA = f"{LOG_SCHEMA}, day date"


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All archived records with their ``day``; an archive that does not exist yet is empty."""
    try:
        return spark.read.schema(_ARCHIVE_SCHEMA).parquet(path).select(*_COLUMNS, "day")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _ARCHIVE_SCHEMA)


def _utc_day() -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))


def archive_records(log: DataFrame, path: str) -> None:
    """Add the records of ``log`` that the archive at ``path`` does not hold yet.

    Positions alone are compared, so that only new records are shuffled whole.
    """
    records = log.select(*_COLUMNS).withColumn("day", _utc_day())
    archived = read_archive(log.sparkSession, path)
    if not archived.isEmpty():
        new = saved_table(records.select(*IDENTITY).join(archived.select(*IDENTITY), IDENTITY, "left_anti"), "new-positions")
        records = records.join(new, IDENTITY, "left_semi")
    # Each task holds a range of positions: few files for each day, and copies side by side.
    placed = records.repartitionByRange(*IDENTITY).dropDuplicates(IDENTITY)
    placed.write.mode("append").partitionBy("topic", "day").parquet(path)


def archive_summary(archive: DataFrame) -> DataFrame:
    """Records, offset range and size in bytes of each topic, day and partition."""
    size = F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0))
    return archive.groupBy("topic", "day", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.sum(size).alias("bytes"),
    )
