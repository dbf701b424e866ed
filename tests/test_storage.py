"""Commit-log tables: replays replace, uncommitted folders are never read."""

import os

from pyspark.sql import functions as F

from ashpanel.operators.versions import upsert_latest
from ashpanel.storage import PartitionedSnapshotTable, SnapshotTable, table_location, work_root


def test_snapshot_table_reads_the_newest_commit(spark, scratch):
    table = SnapshotTable(spark, os.path.join(scratch, "t"))
    assert table.read() is None
    table.commit(spark.createDataFrame([(1,)], "x int"), 1)
    table.commit(spark.createDataFrame([(2,)], "x int"), 2)
    # a folder written without a commit row, as after a crash, is ignored
    spark.createDataFrame([(9,)], "x int").write.parquet(os.path.join(scratch, "t", "snapshot=99-orphan"))
    assert [r.x for r in table.read().collect()] == [2]
    assert table.latest_version() == 2


def test_partitioned_snapshot_rewrites_only_touched_parts(spark, scratch):
    schema = "k string, year int, loaded_at long, record_id long, value string"
    table = PartitionedSnapshotTable(spark, os.path.join(scratch, "p"), "year")

    def merge(current, updates):
        return upsert_latest(current, updates, ["k", "year"], ["loaded_at", "record_id"])

    first = spark.createDataFrame([("a", 2000, 1, 1, "x"), ("b", 2001, 1, 2, "y")], schema)
    assert sorted(table.upsert(first, merge, 0)) == ["2000", "2001"]
    second = spark.createDataFrame([("a", 2000, 2, 3, "z"), ("a", 2000, 0, 4, "old")], schema)
    assert table.upsert(second, merge, 1) == ["2000"]
    rows = sorted((r.k, r.year, r.value) for r in table.read().collect())
    assert rows == [("a", 2000, "z"), ("b", 2001, "y")]
    log = spark.read.parquet(os.path.join(scratch, "p", "_commits"))
    assert log.filter(F.col("part") == "2001").count() == 1


def test_first_upsert_works_the_updates_out_once(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    def counted(i):
        seen.add(1)
        return i, 2000 + i % 3

    updates = spark.createDataFrame(spark.sparkContext.range(12).map(counted), "k long, year int")
    table = PartitionedSnapshotTable(spark, os.path.join(scratch, "once"), "year")
    assert table.upsert(updates.limit(0), lambda old, new: new, 0) == [] and table.read() is None
    seen.value = 0
    assert sorted(table.upsert(updates, lambda old, new: new, 1)) == ["2000", "2001", "2002"]
    assert seen.value == 12
    assert table.read(["2001"]).count() == 4 and table.read().count() == 12


def test_work_root_is_stable_across_calls(spark):
    first = work_root(spark)
    checkpoint = spark.sparkContext.getCheckpointDir()
    assert work_root(spark) == first and spark.sparkContext.getCheckpointDir() == checkpoint
    assert table_location(spark, "x", "/data/a") == table_location(spark, "x", "/data/a/")
    assert table_location(spark, "x", "/data/a").startswith(first)
    assert table_location(spark, "x", "/data/a") != table_location(spark, "x", "/other/a")
