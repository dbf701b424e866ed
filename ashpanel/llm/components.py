"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ashpanel.storage import write_run_table


def connected_components(links: DataFrame, location: str) -> DataFrame:
    """For every node of ``links`` (a, b): node and root, the smallest node it can reach.

    Each step points the larger neighbours of a node to its smallest neighbour, then the
    smaller ones; the number of steps grows with the logarithm of the longest path.  The
    links are written under ``location`` after each step, which cuts the lineage.  Null
    ends are ignored; no links give no rows.
    """
    links = links.where("a IS NOT NULL AND b IS NOT NULL AND a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars = write_run_table(links.distinct(), location)
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = F.least(F.col("a"), F.min("b").over(Window.partitionBy("a")))
        large = both.withColumn("root", smallest).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.unionByName(_own(both)).distinct()
        root = F.min("b").over(Window.partitionBy("a"))
        small = large.withColumn("root", root)
        ends = small.where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        stars = write_run_table(small.select("a", F.col("root").alias("b")).unionByName(ends).where("a != b").distinct(), location)
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = now


def _own(both: DataFrame) -> DataFrame:
    """Each node with its smallest neighbour, where that is smaller than itself."""
    return both.groupBy("a").agg(F.min("b").alias("b")).where("b < a")
