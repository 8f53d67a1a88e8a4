"""Writing report tables so that reruns replace exactly what they recompute.

Tables are Parquet folders partitioned by the columns a rerun is scoped to
(report date, file, work date). Writes use dynamic partition overwrite: only the
partitions present in the written rows are replaced, everything else stays.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shift_analytics.sources.tables import shared_workspace


def write_partitioned(
    rows: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    fmt: str = "parquet",
    sort_cols: Sequence[str] = (),
) -> None:
    """Write ``rows`` under ``path``, replacing only the partitions they touch.

    With ``sort_cols``, every file holds its rows in that order; without partition
    columns, the files follow one another in it too.
    """
    if sort_cols:
        rows = rows.repartition(*partition_cols) if partition_cols else rows.repartitionByRange(*sort_cols)
        rows = rows.sortWithinPartitions(*partition_cols, *sort_cols)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .format(fmt)
        .save(path)
    )


def written(
    rows: DataFrame, name: str, partition_cols: Sequence[str], sort_cols: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as a new table of the shared workspace and return the table read back."""
    path = shared_workspace(rows.sparkSession, name)
    write_partitioned(rows, path, partition_cols, sort_cols=sort_cols)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


def _matching(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str) -> DataFrame:
    """Semi or anti join in which null equals null."""
    keys = right.select(*[F.col(c).alias(f"_key_{c}") for c in cols]).distinct()
    return left.join(keys, reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in cols]), how)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path)


def stage(rows: DataFrame, path: str) -> DataFrame:
    """Compute ``rows`` once into a Parquet folder and return a reader of it.

    Later steps read the staged files instead of recomputing ``rows``; a rerun
    overwrites the same folder. An empty result reads back as an empty table.
    """
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def remove_staging(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that :func:`stage` wrote earlier in the same run."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jvm_path, True)


def upsert_partitions(
    spark: SparkSession,
    changed: DataFrame,
    path: str,
    key_cols: Sequence[str],
    partition_col: str,
) -> None:
    """Replace rows by key within the partitions ``changed`` touches.

    Existing rows of those partitions whose key is not in ``changed`` are kept;
    the merged partitions are written back with dynamic overwrite. ``changed``
    and the merge are staged as files first, so each is computed once and the
    final write never reads the files it replaces. Rerunning with the same
    ``changed`` rows gives the same table.
    """
    staging = f"{path.rstrip('/')}_staging/{uuid.uuid4().hex}"
    changed = stage(changed, f"{staging}/changed")
    merged = changed
    if table_exists(spark, path):
        existing = _matching(spark.read.parquet(path), changed, [partition_col], "left_semi")
        kept = _matching(existing, changed, key_cols, "left_anti")
        merged = stage(changed.unionByName(kept.select(*changed.columns)), f"{staging}/merged")
    write_partitioned(merged, path, [partition_col])
    remove_staging(spark, staging)


def replace_groups(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    groups: DataFrame,
    partition_col: str,
    sort_cols: Sequence[str] = (),
) -> DataFrame:
    """Make ``rows`` the only rows that ``groups`` (e.g. files) have in the table.

    ``groups`` holds the key columns of every group to replace; one that has no ``rows``
    any more is cleared. Only partitions that hold or get rows of these groups are
    rewritten, each file of them in the order of ``sort_cols``; other groups' rows stay. A
    partition that loses its last row keeps one row without a group, which
    :func:`read_groups` leaves out. Returns the partition values touched.
    """
    keys = groups.columns
    work = shared_workspace(spark, "replaced_groups")
    rows = stage(rows, f"{work}/rows")
    groups = stage(groups.distinct(), f"{work}/groups")
    touched = rows.select(partition_col)
    merged = rows
    if table_exists(spark, path):
        table = spark.read.schema(rows.schema).parquet(path)
        before = _matching(table, groups, keys, "left_semi").select(partition_col)
        touched = stage(touched.unionByName(before).distinct(), f"{work}/touched")
        others = _matching(_matching(table, touched, [partition_col], "left_semi"), groups, keys, "left_anti")
        kept = stage(rows.unionByName(others.where(F.col(keys[0]).isNotNull())), f"{work}/kept")
        emptied = _matching(touched, kept, [partition_col], "left_anti")
        merged = kept.unionByName(emptied, allowMissingColumns=True)
    write_partitioned(merged, path, [partition_col], sort_cols=sort_cols)
    touched = stage(touched.distinct(), f"{work}/partitions")
    for name in ("rows", "kept"):
        remove_staging(spark, f"{work}/{name}")
    return touched


def replace_group_rows(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    group_col: str,
    partition_col: str,
) -> None:
    """:func:`replace_groups` for the groups that ``rows`` hold."""
    replace_groups(spark, rows, path, rows.select(group_col), partition_col)


def read_groups(spark: SparkSession, path: str, group_col: str, schema: StructType | None = None) -> DataFrame:
    """A table kept by :func:`replace_groups`; one that may have no rows yet needs its ``schema``."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path).where(F.col(group_col).isNotNull())


def partition_manifest(tables: dict[str, DataFrame], partition_col: str, file_col: str = "file_name") -> DataFrame:
    """Per table and partition value: distinct files and rows it holds."""
    parts = [
        df.groupBy(partition_col).agg(
            F.countDistinct(file_col).alias("files"), F.count(F.lit(1)).alias("rows")
        ).select(F.lit(name).alias("table_name"), partition_col, "files", "rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
