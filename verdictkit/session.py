"""Session helpers: where jobs keep the folders they write.

Jobs that persist intermediate tables, stream checkpoints, sinks or saved
models place them under the shared folder named by ``spark.checkpoint.dir``.
When that is unset on a local session (tests, a laptop) a fresh temporary
folder is created and registered as the checkpoint folder; on a cluster the
setting is required, since a machine-local folder would not survive the loss
of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs of this session.

    The folder is set once per application: Spark makes a new subfolder each
    time the setting is written, so later calls only read it.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        root = tempfile.mkdtemp(prefix="verdictkit-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path (not yet created) under the checkpoint root."""
    root = checkpoint_root(spark)
    return os.path.join(_as_local_path(root), "verdictkit", f"{name}-{uuid.uuid4().hex[:12]}")


def _as_local_path(root: str) -> str:
    return root[len("file:"):] if root.startswith("file:") else root


def saved_table(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame as a Parquet table in the shared folder and read it back.

    The rows are computed once and survive the loss of an executor, and later
    plans read only the columns they need.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame into the reliable checkpoint folder.

    Used where a result feeds several later jobs (model fitting, repeated
    evaluation): the rows are computed once, survive executor loss, and the
    downstream plans start from the checkpointed files.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC so displayed timestamps are UTC instants."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
