"""Cutting lineage before a job writes to a table it also reads.

Jobs that read a store and then append to it or rewrite it first pin the rows
they are about to write with ``DataFrame.checkpoint``: the checkpoint lives in
the shared folder the cluster names in ``spark.checkpoint.dir``, survives the
loss of an executor, and stops a later action from recomputing the rows
against the already-changed table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class CheckpointDirMissing(RuntimeError):
    """No shared checkpoint folder is configured."""


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, taken from ``spark.checkpoint.dir`` when not set yet."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        # With everything on one machine, any folder of it is shared.
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse or not sc.master.startswith("local"):
            raise CheckpointDirMissing(
                "set spark.checkpoint.dir to a folder shared by the driver and all executors"
            )
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def pin(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint folder and return the pinned copy."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back.

    Later steps then read a few compact columns instead of repeating the work,
    also after an executor is lost, and joins know how small the result is.  The
    files stay under the checkpoint folder, because the result is read lazily.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for job output under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex}"
