"""Global positions without gathering the table in one task.

``row_number()`` over a window with no partition key sends every row to one
task.  ``global_position`` numbers rows 1..n in a total order instead by
range-partitioning on the order, counting rows per range, turning the counts
into offsets (one row per range, broadcast), and numbering rows inside each
range.  The range-partitioned rows are checkpointed once so the counts and
the numbering see the same partitioning even if a stage is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ashpanel.storage import work_root


def global_position(
    df: DataFrame, order: Sequence[Column], name: str = "position", partitions: int | None = None
) -> DataFrame:
    """Adds ``name``: the 1-based place of each row when ``order`` sorts the whole table.

    ``order`` must be a total order (break ties with a key), otherwise tied
    rows may be numbered either way.
    """
    spark = df.sparkSession
    work_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # one row per range: a size bounded by the number of partitions
    offsets = counts.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_range").orderBy(*order)
    numbered = ranged.join(F.broadcast(offsets), "_range").withColumn(
        name, (F.col("_offset") + F.row_number().over(within)).cast("long")
    )
    return numbered.drop("_range", "_offset")
