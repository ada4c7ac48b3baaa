"""Intermediate tables, kept in the folder that all tasks of a cluster share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    ``spark.checkpoint.dir`` is used as configured. Only a local session with
    no setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="rankforge-checkpoint-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def materialize(df: DataFrame) -> DataFrame:
    """Compute df once into the checkpoint folder and cut its lineage, so a
    lost executor re-reads the files instead of recomputing the plan."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """df written once as Parquet in the shared folder and read back, by the session
    spark if given: a stream's micro-batch has a session of its own, which does not adapt
    plans to the data.

    Unlike a checkpoint its size is known to the planner, so Spark broadcasts
    the table in joins exactly when it is small.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return (spark or df.sparkSession).read.schema(df.schema).parquet(path)
