"""Tasks stay small when tables grow, and carry only the columns a job needs."""

from __future__ import annotations

import pytest

from shift_analytics.plans import file_reports
from shift_analytics.sources import tables

PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_shuffles_of_larger_tables_begin_with_more_partitions(spark, tmp_path, monkeypatch):
    for name, rows in (("large", 50_000), ("small", 10)):
        spark.range(rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    monkeypatch.setattr(tables, "PARTITION_BYTES", 10_000)
    before = spark.conf.get(PARTITIONS, None)
    try:
        tables.read_table(spark, str(tmp_path), "large")
        raised = int(spark.conf.get(PARTITIONS))
        assert raised > 10
        tables.read_table(spark, str(tmp_path), "small")
        assert int(spark.conf.get(PARTITIONS)) == raised
    finally:
        if before is None:
            spark.conf.unset(PARTITIONS)
        else:
            spark.conf.set(PARTITIONS, before)


@pytest.mark.parametrize("job", ["parse_movement_times", "active_worker_timeline", "worker_timeline_sequence", "gaps_until_next"])
def test_unused_columns_are_not_shuffled(spark, small_dir, monkeypatch, job):
    monkeypatch.setattr(file_reports, "written", lambda rows, *_: rows)
    plan = getattr(file_reports, job)(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    read = plan.split("Relation")[0]
    assert "location" not in read and "received_at" not in read


def test_a_partition_gets_about_a_megabyte_of_a_large_table(spark, tmp_path):
    spark.range(1_000_000).selectExpr("xxhash64(id) AS id").write.parquet(str(tmp_path / "numbers.parquet"))
    before = spark.conf.get(PARTITIONS, None)
    spark.conf.unset(PARTITIONS)
    try:
        tables.read_table(spark, str(tmp_path), "numbers")
        assert int(spark.conf.get(PARTITIONS, None) or 0) >= 7
    finally:
        if before is not None:
            spark.conf.set(PARTITIONS, before)
        else:
            spark.conf.unset(PARTITIONS)
