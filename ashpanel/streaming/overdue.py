"""Alerts for delivery batches that stop growing before they are complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ashpanel.sources import load
from ashpanel.storage import SnapshotTable, table_location, write_run_table
from ashpanel.streaming.jobs import await_stream, read_stream, source_glob

PATIENCE = "INTERVAL 30 DAYS"


def weekly_arrivals(records: DataFrame) -> DataFrame:
    """For each batch and week in which rows of it were loaded: the first and last load time, and the rows.

    Two rows of one week are never 30 days apart, so a wait for the next row can only
    become too long after a week's last row.
    """
    week = F.trunc(F.col("loaded_at").cast("date"), "week").alias("week")
    return records.groupBy("batch_id", week).agg(
        F.min("loaded_at").alias("first_row_at"),
        F.max("loaded_at").alias("last_row_at"),
        F.count(F.lit(1)).alias("delivered_rows"),
    )


def overdue_batches(counts: DataFrame, batches: DataFrame) -> DataFrame:
    """The first alert of every batch that was ever overdue.

    ``counts`` is made by ``weekly_arrivals``; rows of batches that the manifest ``batches``
    lacks are ignored.  A batch is overdue when it has fewer rows than declared and 30 days
    have passed since its latest row, or since ``received_at`` before its first.  Time ends
    at the latest ``loaded_at``.
    """
    declared = batches.where("declared_rows IS NOT NULL").select("batch_id", "declared_rows", "received_at")
    by_time = Window.partitionBy("batch_id").orderBy(F.col("last_row_at").asc_nulls_first())
    # before a batch's first row, time runs from its receipt
    rows = counts.select("batch_id", "first_row_at", "last_row_at", "delivered_rows")
    never = F.lit(None).cast("timestamp_ntz")
    waiting = declared.select("batch_id", never.alias("first_row_at"), never.alias("last_row_at"), F.lit(0).cast("long").alias("delivered_rows"))
    states = rows.unionByName(waiting).withColumns(
        {"delivered_rows": F.sum("delivered_rows").over(by_time), "next_row_at": F.lead("first_row_at").over(by_time)}
    )
    totals = counts.groupBy("batch_id").agg(F.sum("delivered_rows").alias("all_rows"))
    alert_at = F.coalesce("last_row_at", "received_at") + F.expr(PATIENCE)
    overdue = states.join(declared, "batch_id").join(totals, "batch_id", "left").withColumn("alert_at", alert_at)
    now = F.lit(str(counts.agg(F.max("last_row_at")).first()[0])).try_cast("timestamp_ntz")
    overdue = overdue.where("delivered_rows < declared_rows AND (next_row_at IS NULL OR next_row_at > alert_at)")
    overdue = overdue.where(F.col("alert_at") <= now)
    completed = F.coalesce(F.col("all_rows") >= F.col("declared_rows"), F.lit(False))
    columns = ["declared_rows", "delivered_rows", "last_row_at", "alert_at"]
    first = F.min_by(F.struct(*columns, completed.alias("completed")), "alert_at")
    return overdue.groupBy("batch_id").agg(first.alias("first")).select("batch_id", "first.*")


def run_overdue_batches(
    spark: SparkSession, source: str, batches: DataFrame, location: str, max_files: int | None = None
) -> DataFrame:
    """Keep the arrivals of each batch current from a stream of death records, and write the alerts.

    Rows may arrive in any order, so an alert is not final until all rows up to its time
    are read: the stream keeps the arrivals of each batch and week (as running totals,
    which a repeated micro-batch cannot count twice), and the alerts are drawn from these
    when a run has caught up.  They go to a new table each time.
    """
    location = f"{location}/weekly"
    arrivals = SnapshotTable(spark, f"{location}/arrivals")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        current = arrivals.read()
        merged = batch if current is None else current.unionByName(batch).groupBy("batch_id", "week").agg(
            F.min("first_row_at").alias("first_row_at"),
            F.max("last_row_at").alias("last_row_at"),
            F.max("delivered_rows").alias("delivered_rows"),
        )
        arrivals.commit(merged, batch_id)

    stream = weekly_arrivals(read_stream(spark, source, "death_records", max_files))
    await_stream(stream.writeStream.outputMode("update").foreachBatch(upsert), location)
    counts = arrivals.read()
    if counts is None:
        schema = "batch_id long, week date, first_row_at timestamp_ntz, last_row_at timestamp_ntz, delivered_rows long"
        counts = spark.createDataFrame([], schema)
    return write_run_table(overdue_batches(counts, batches), f"{location}/alerts")


def stream_overdue_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for batches that stay below their declared rows for 30 days without a new row."""
    batches = load(spark, data_dir, "delivery_batches")
    return run_overdue_batches(
        spark, source_glob(data_dir, "death_records"), batches, table_location(spark, "stream_overdue_batches", data_dir)
    )
