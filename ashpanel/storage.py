"""Where jobs write their tables, and the snapshot-based current tables.

Every table a job writes lives under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster must be a shared file system
that all executors and the Spark driver can reach.  When that setting is unset
on a local master (tests, a laptop) a private temporary folder is taken; on
any other master an unset folder is an error, because a machine-local path
would not survive the loss of an executor.

Nothing here deletes files.  A job run writes into a fresh folder; a current
table grows by snapshots and a commit log records which snapshot is live.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException, PySparkException


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output: the session's checkpoint folder.

    The configured ``spark.checkpoint.dir`` is used as given, so tables and
    stream checkpoints keep the same place across sessions and a restarted
    job finds its earlier state.  The checkpoint folder is set only when the
    session has none (Spark adds a unique subfolder each time it is set).
    """
    try:
        sc = spark.sparkContext
    except PySparkException:
        # a Spark Connect session has no SparkContext: the server's setting is used
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("spark.checkpoint.dir is not set on the Spark Connect server") from None
        return configured.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if configured is None:
            master = sc.master or ""
            if not master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set; point it at a shared folder "
                    "(for example an object-store or HDFS path) before running jobs"
                )
            configured_here = tempfile.mkdtemp(prefix="ashpanel-")
            sc.setCheckpointDir(configured_here)
        else:
            sc.setCheckpointDir(configured)
    root = configured or sc.getCheckpointDir()
    return root.rstrip("/")


def _source_tag(source: str) -> str:
    """A short, readable and collision-safe folder name for an input folder."""
    base = re.sub(r"[^A-Za-z0-9_.-]+", "_", os.path.basename(source.rstrip("/"))) or "input"
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return f"{base}-{digest}"


def table_location(spark: SparkSession, name: str, source: str) -> str:
    """Folder of the table ``name`` derived from the input folder ``source``."""
    return f"{work_root(spark)}/ashpanel/{name}/{_source_tag(source)}"


def run_id() -> str:
    """A sortable id, unique per call, for folders written by one run."""
    return time.strftime("%Y%m%d%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:10]


def write_run_table(df: DataFrame, location: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` into a new run folder under ``location`` and read it back.

    Reading the written files back cuts the lineage: later steps start from
    the files, so a lost executor costs a re-read rather than a recompute.
    """
    path = f"{location}/run={run_id()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def unsorted_parts(spark: SparkSession, parts: int) -> Iterator[None]:
    """Within it, a write partitioned into at most ``parts`` folders does not sort its rows first.

    Each task then keeps one file open per folder.  Meant for a few folders only.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    kept = spark.conf.get(setting)
    # a task that reaches the number goes on with sorted rows, so it is one more than needed
    spark.conf.set(setting, str(parts + 1))
    try:
        yield
    finally:
        spark.conf.set(setting, kept)


class SnapshotTable:
    """A table kept current by upserts, stored as immutable snapshots.

    Each upsert writes the whole merged table as a new snapshot folder and then
    appends one row to the commit log naming it.  Readers take the newest
    committed snapshot, so a write that dies half way is never seen; a
    replayed write simply commits another folder.  ``version`` orders commits
    (a streaming batch id, or a time for batch jobs).
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.log_path = f"{self.location}/_commits"

    def _latest_commit(self):
        try:
            log = self.spark.read.parquet(self.log_path)
        except AnalysisException:
            return None
        rows = log.orderBy(F.col("version").desc(), F.col("committed_at").desc()).limit(1).collect()
        return rows[0] if rows else None

    def latest_version(self) -> int | None:
        """Version of the newest commit, or None before the first."""
        row = self._latest_commit()
        return None if row is None else int(row["version"])

    def read(self) -> DataFrame | None:
        """The newest committed snapshot, or None before the first commit."""
        row = self._latest_commit()
        if row is None:
            return None
        return self.spark.read.parquet(f"{self.location}/{row['folder']}")

    def commit(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as the snapshot for ``version`` and make it current."""
        folder = f"snapshot={version:020d}-{uuid.uuid4().hex[:10]}"
        df.write.mode("errorifexists").parquet(f"{self.location}/{folder}")
        entry = self.spark.createDataFrame(
            [(int(version), folder, time.time())], "version long, folder string, committed_at double"
        )
        entry.coalesce(1).write.mode("append").parquet(self.log_path)
        return self.spark.read.parquet(f"{self.location}/{folder}")


class PartitionedSnapshotTable:
    """A current table split by one key column; an upsert rewrites only touched parts.

    Each commit writes the merged rows of the partition values present in
    the update (one folder per value, in one job) and appends one commit row
    per value.  A reader takes, per value, the newest committed folder.  When
    updates concentrate on few values (recent years, for deliveries arriving
    mostly in load order), a micro-batch costs the size of those values'
    rows, not of the whole table.  The partition column must be part of the
    table's key and never null.
    """

    def __init__(self, spark: SparkSession, location: str, partition: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.partition = partition
        self.log_path = f"{self.location}/_commits"

    def _live(self, values: list[str] | None = None) -> list[str]:
        try:
            log = self.spark.read.parquet(self.log_path)
        except AnalysisException:
            return []
        if values is not None:
            log = log.filter(F.col("part").isin(values))
        latest = log.groupBy("part").agg(F.max(F.struct("version", "committed_at", "folder")).alias("c"))
        return [r["folder"] for r in latest.select(F.col("c.folder").alias("folder")).collect()]

    def read(self, values: list[str] | None = None) -> DataFrame | None:
        """The newest committed rows of the given partition values (default all)."""
        folders = self._live(values)
        if not folders:
            return None
        return self.spark.read.parquet(*[f"{self.location}/{f}" for f in folders])

    def upsert(self, updates: DataFrame, merge, version: int) -> list[str]:
        """Merge ``updates`` into the parts they touch with ``merge(current, updates)``.

        Returns the touched partition values (as text).
        """
        values = None
        if self._live():
            values = [str(r[0]) for r in updates.select(self.partition).distinct().collect()]
            if not values:
                return values
        merged = merge(self.read(values) if values else None, updates)
        folder = f"v={version:020d}-{uuid.uuid4().hex[:10]}"
        # one shuffle by slice, so a small slice is one file rather than one per task;
        # adaptive execution gives a large slice several tasks
        sliced = merged.withColumn("slice", F.col(self.partition).cast("string")).hint("rebalance", "slice")
        sliced.write.mode("errorifexists").partitionBy("slice").parquet(f"{self.location}/{folder}")
        if values is None:
            # an empty table has no parts to choose from, so the updates are worked out only
            # once, for the write, and the names of the written folders tell the values
            written = self.spark.read.schema("slice string").parquet(f"{self.location}/{folder}")
            values = [r["slice"] for r in written.distinct().collect()]
            if not values:
                return values
        now = time.time()
        entries = [(int(version), v, f"{folder}/slice={v}", now) for v in values]
        self.spark.createDataFrame(
            entries, "version long, part string, folder string, committed_at double"
        ).coalesce(1).write.mode("append").parquet(self.log_path)
        return values


def stage_batch(df: DataFrame, location: str, batch_id: int) -> DataFrame:
    """Write one micro-batch to its own folder and read it back.

    Later steps of the batch read the files instead of re-running the
    streaming plan, and a lost executor costs a re-read, not a recompute.
    """
    path = f"{location.rstrip('/')}/batch={batch_id:012d}-{uuid.uuid4().hex[:10]}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
