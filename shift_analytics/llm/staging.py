"""Intermediate tables in the folder that driver and executors share.

A staged table cuts lineage: when an executor is lost, later steps reread the
files instead of recomputing everything before them.
"""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, or its warehouse folder where none is set."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (base or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def bound_batches(spark: SparkSession) -> None:
    """Have Python workers get at most 8 MB at a time, however long the texts in their rows are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def release_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of DataFrames that nothing refers to any more."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def stage(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a new folder of the shared folder and return a reader of it.

    Spark deletes the shuffle files of a finished job when the driver's garbage is
    collected. Long chains of steps would fill the disks first, so it is asked for here,
    before the step for what earlier ones have only now let go of.
    """
    spark = rows.sparkSession
    release_shuffles(spark)
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    release_shuffles(spark)
    return spark.read.schema(rows.schema).parquet(path)
