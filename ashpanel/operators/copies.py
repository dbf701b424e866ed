"""Find rows that share a key, and remove copies, without moving the whole table.

Copies share an id, and few ids occur twice.  So only the ids are shuffled at first.
Those found more than once are marked in a fixed number of bits, by their hash, which all
tasks get.  Rows without a mark have no copy and stay where they were read; only marked
rows are moved and compared.  An id that shares its bit with another is compared for
nothing, which costs time but never changes the result.  The same holds for any other key
that few rows share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = 2**20
"""Marks are kept in at most this many words of 64 bits."""


def split_by_repeats(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose value of ``key`` no other row has, and all others.

    A few rows of the first kind may be among the others.  ``rows`` is read several times,
    so it should come from files.
    """
    place = F.pmod(F.xxhash64(key), F.lit(WORDS * 64))
    # moved before they are counted: most ids are distinct, so counting them first would save nothing.
    # The number of parts is given, as ids pack so well that Spark would join parts by their size until counting spills
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repeated = rows.select(key).repartition(parts, key).groupBy(key).agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    marks = repeated.groupBy(F.floor(place / 64).alias("_word")).agg(F.bit_or(bit).alias("_marks"))
    marked = rows.withColumn("_place", place).join(F.broadcast(marks), F.floor(F.col("_place") / 64) == F.col("_word"), "left")
    has_mark = F.coalesce(F.getbit("_marks", (F.col("_place") % 64).cast("int")) == 1, F.lit(False))
    return marked.where(~has_mark).select(*rows.columns), marked.where(has_mark).select(*rows.columns)


def drop_copies(rows: DataFrame, key: str, compared: Sequence[str] | None = None) -> DataFrame:
    """``rows.dropDuplicates(compared)`` for rows whose copies have equal values of ``key``.

    ``compared`` holds ``key``; without it whole rows are compared.  ``rows`` is read
    several times, so it should come from files.
    """
    alone, others = split_by_repeats(rows, key)
    return alone.unionByName(others.dropDuplicates(compared))
