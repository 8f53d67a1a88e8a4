"""Session settings the library expects.

Movement times are wall-clock times without a zone; the library computes on
``timestamp_ntz`` values and shows ``timestamp`` outputs in the session zone,
which should be UTC so the shown wall clock equals the exported one. Adaptive
execution coalesces small shuffle partitions, splits skewed join partitions and
turns joins into broadcasts only after measuring the smaller side at run time.
Movement rows take over twenty times as much memory in a sort as in a compressed
file, so tasks get smaller portions than by default.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m",
    "spark.sql.files.maxPartitionBytes": "8m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session-level settings above to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    app_name: str = "shift-analytics",
) -> SparkSession:
    """A session for local runs and tests; clusters pass their own settings."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
