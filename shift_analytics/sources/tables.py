"""Reading the Parquet tables a job starts from, and a shared scratch location."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shift_analytics.session import configure


#: Table bytes for each partition of a shuffle, before small ones are put together.
PARTITION_BYTES = 1_000_000

_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def _raise_partitions(spark: SparkSession, path: str) -> None:
    """Have shuffles begin with partitions enough for the table, so that tasks don't grow with it."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    wanted = files.getContentSummary(jvm_path).getLength() // PARTITION_BYTES
    if wanted > int(spark.conf.get(_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(_PARTITIONS, str(wanted))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Every job starts here, so this also gives the session the settings they expect.
    """
    configure(spark)
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    rows = spark.read.parquet(path)
    _raise_partitions(spark, path)
    return rows


def shared_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for tables a job writes and reads back.

    It lies under the session's checkpoint directory, which on a cluster is a
    shared file system every executor can reach (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``), or under the session's warehouse folder
    where none is set. Each call returns a new sub-folder, so concurrent or
    repeated runs never clash.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    base = base or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/shift_analytics/{name}/{uuid.uuid4().hex}"
