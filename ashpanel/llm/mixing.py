"""Mixing sources to target shares, in DataFrame operations only.

Each source's documents, in a shuffled order, form one line of words that is cut into
blocks of BLOCK_WORDS.  The mix is a sequence of slots of one block each.  The points
of a low-discrepancy sequence (multiples of the golden ratio, modulo 1) are mapped
through the sources' cumulative shares, which spreads every source evenly over the
sequence; a source's n-th slot then takes its n-th block, starting again from the
first when its line is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ashpanel.storage import table_location, write_run_table

BLOCK_WORDS = 512
"""Words in a block; the last block of a source's line may be shorter."""
GOLDEN = "0.6180339887498948482"


def word_count(text: Column) -> Column:
    """Words of a text (runs without ASCII white space); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_targets(sources: DataFrame, max_repeats: float = 3.0) -> DataFrame:
    """Add ``target``: each source's share of all words by ``weight``, within what it can give.

    ``sources`` has one row per source with ``source_size`` and ``weight``.  No target is
    above ``max_repeats`` times the source's size; what that leaves over goes to the other
    sources by weight.  In order of size per weight, sources are full one after the other,
    so running sums tell which are and what the rest share.
    """
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), "source_no")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    total, weights = F.sum("source_size").over(whole), F.sum("weight").over(whole)
    room = max_repeats * F.col("source_size")
    left = total - F.coalesce(F.sum(room).over(before), F.lit(0.0))
    rate = left / (weights - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    judged = sources.withColumn("rate", rate).withColumn("full", rate * F.col("weight") >= room)
    open_rate = F.min(F.when(~F.col("full"), F.struct(F.col("source_size") / F.col("weight"), "source_no", "rate"))).over(whole)["rate"]
    target = F.when(F.col("full"), room).otherwise(open_rate * F.col("weight")).cast("double")
    return judged.withColumn("target", target).drop("rate", "full")


def sum_before(rows: DataFrame, group: str, bucket: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's earlier rows.

    ``bucket`` must rise with ``order``.  Buckets are summed first, so a group of any
    size is sorted in parts, and only its bucket sums meet in one place.
    """
    sums = rows.groupBy(group, bucket).agg(F.sum(value).alias("bucket_sum"))
    earlier = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(group, bucket, F.coalesce(F.sum("bucket_sum").over(earlier), F.lit(0)).alias("bucket_start"))
    within = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = rows.withColumn("inside", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return inside.join(sums, [group, bucket]).withColumn(name, F.col("bucket_start") + F.col("inside")).drop("bucket_start", "inside", bucket)


def slots(sources: DataFrame) -> DataFrame:
    """The order in which sources give blocks: slot, source_no and place (0, 1, ... in the source).

    ``sources`` has source_no and ``n_slots``.  A source that the sequence has served a
    little too often gives no more; one served too rarely fills up at the end.
    """
    ends = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    ranges = sources.where("n_slots > 0").select("source_no", "n_slots", F.sum("n_slots").over(ends).alias("upper"))
    total, count = ranges.agg(F.coalesce(F.max("upper"), F.lit(0)), F.count("*")).first()
    # the cells that a source's range touches, so that a point finds its source by an equal cell
    width = max(1.0, total / (1024 + count))
    first, last = F.floor((F.col("upper") - F.col("n_slots")) / width), F.floor(F.col("upper") / width)
    cells = ranges.withColumn("cell", F.explode(F.sequence(first, last)))
    point = F.expr(f"CAST((CAST(slot AS DECIMAL(18, 0)) * {GOLDEN}BD) % 1 AS DOUBLE)") * total
    points = sources.sparkSession.range(total).withColumnRenamed("id", "slot").withColumn("point", point)
    points = points.withColumn("cell", F.floor(F.col("point") / width))
    served = points.join(cells, "cell").where("point >= upper - n_slots AND point < upper")
    per_bucket = int(total**0.5) + 1
    served = served.select("slot", "source_no", "n_slots", F.expr(f"slot DIV {per_bucket}").alias("bucket"), F.lit(1).alias("one"))
    placed = sum_before(served, "source_no", "bucket", ["slot"], "one", "place").select("slot", "source_no", "place", "n_slots")
    given = served.groupBy("source_no").agg(F.count("*").alias("given"))
    short = ranges.join(given, "source_no", "left").withColumn("given", F.coalesce("given", F.lit(0))).where("given < n_slots")
    rest = short.select("upper", "n_slots", "source_no", F.explode(F.expr("sequence(given, n_slots - 1)")).alias("place"))
    rest = rest.select((F.lit(total) + F.col("upper") - F.col("n_slots") + F.col("place")).alias("slot"), "source_no", "place")
    return placed.where("place < n_slots").drop("n_slots").unionByName(rest)


class Mix:
    """A mix of documents: ``sizes`` (a row for each document) and ``pieces`` (what each slot takes).

    ``pieces`` has slot, source, doc_id, row_no, first_word and end_word (exclusive), and
    ``sizes`` has row_no, doc_id, source, size, source_size and target.
    """

    def __init__(self, sizes: DataFrame, pieces: DataFrame):
        self.sizes, self.pieces = sizes, pieces


def mix_sources(documents: DataFrame, location: str, weight: str, max_repeats: float = 3.0) -> Mix:
    """Mix all ``documents`` (doc_id, source, text) so that each source gives its target of words.

    ``weight`` is an SQL expression over ``source`` and ``source_no`` (0, 1, ... by code point,
    null last).  The mix holds as many words as the documents; a source repeats at most
    ``max_repeats`` times.  A null or empty text has no words and gives none.  Rows that
    share a doc_id are separate documents.  The result depends on the rows only, not on
    their order.  No documents give no rows.  Word counts are kept under ``location``.
    """
    counted = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    counted = write_run_table(counted.withColumn("row_no", F.monotonically_increasing_id()), f"{location}/sizes")
    by_code_point = Window.orderBy(F.col("source").asc_nulls_last())
    sources = counted.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("source_no", F.row_number().over(by_code_point) - 1).withColumn("weight", F.expr(weight).cast("double"))
    sources = share_targets(sources, max_repeats)
    # whole rounds over the source's line, then the words that are left
    words, size = F.round("target").cast("long"), F.greatest(F.col("source_size"), F.lit(1))
    sources = sources.withColumn("blocks", F.ceil(F.col("source_size") / BLOCK_WORDS)).withColumn("left_over", words % size)
    sources = sources.withColumn("n_slots", F.floor(words / size) * F.col("blocks") + F.ceil(F.col("left_over") / BLOCK_WORDS))
    sources = write_run_table(sources.coalesce(1), f"{location}/sources")

    n_buckets = int(counted.count() ** 0.5) + 1
    numbered = counted.join(sources, counted["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    spread = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("mix")), 11)
    lined = numbered.select("row_no", "doc_id", "source", "source_no", "size", spread.alias("spread")).where("size > 0")
    lined = lined.withColumn("bucket", F.floor(F.col("spread") / float(2**53) * n_buckets))
    lined = sum_before(lined, "source_no", "bucket", ["spread", "doc_id", "size", "row_no"], "size", "start")
    block = F.explode(F.expr(f"sequence(start DIV {BLOCK_WORDS}, (start + size - 1) DIV {BLOCK_WORDS})"))
    in_blocks = lined.withColumn("block", block)

    order = slots(sources).join(sources.select("source_no", "blocks", "n_slots", "left_over"), "source_no")
    ends = F.when((F.col("place") == F.col("n_slots") - 1) & (F.col("left_over") > 0), F.col("left_over"))
    order = order.select("slot", "source_no", (F.col("place") % F.col("blocks")).alias("block"), ends.alias("line_end"))
    first = F.greatest(F.expr(f"block * {BLOCK_WORDS} - start"), F.lit(0))
    end = F.least(F.expr(f"(block + 1) * {BLOCK_WORDS} - start"), F.col("size"), F.expr("line_end - start"))
    pieces = order.join(in_blocks, ["source_no", "block"]).withColumn("first_word", first).withColumn("end_word", end)
    pieces = pieces.where("end_word > first_word").select("slot", "source", "doc_id", "row_no", "first_word", "end_word")
    return Mix(numbered.select("row_no", "doc_id", "source", "size", "source_size", "target"), pieces)


WEIGHTS = "element_at(array(5, 2, 1), source_no % 3 + 1)"
"""Sources in code point order weigh 5, 2, 1, 5, 2, 1, ..."""


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix with source weights 5, 2, 1, ... takes."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    mix = mix_sources(documents, table_location(spark, "source_mix", data_dir), WEIGHTS)
    taken = mix.pieces.groupBy("row_no").agg(F.sum(F.col("end_word") - F.col("first_word")).alias("taken"))
    return mix.sizes.join(taken, "row_no", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )
