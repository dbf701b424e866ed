"""Benchmark decontamination by template canonicalisation, in DataFrame operations only.

Numbers, names and units are replaced by typed placeholders, so a benchmark question
that was given new figures or names still shares its template with the original.
Windows of template words are hashed and joined with the benchmark's; a document that
shares enough consecutive windows with an item has the item.  Where the template has
placeholders, each value of the item must stand for one value throughout the document's
copy, as it does in a re-worded question but not in text that only looks alike.
Windows with few literal words, as in a row of numbers, are hashed as they are written.
Names are told by their capitals, which a copy may have changed, so windows with names
are hashed a second time with the names as lower-case words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 8
"""Words in a window; an item with fewer words is one window of its own length."""
SHARED_WINDOWS = 6
"""Windows (13 consecutive words) that a document must share with an item, or all of a shorter item."""
LEAST_WORDS = 4
"""Words that an item must have to be looked for within sentences; one with fewer must be a whole line.
Also the literal words that a window must have to match as a template: windows made of
placeholders match too much, so they must have the item's own values."""
BROADCAST_WINDOWS = 2_000_000
"""Benchmarks with up to this many windows (16 bytes each) are sent to every executor."""

UNITS = "km|kg|cm|mm|mg|ml|kb|mb|gb|lb|lbs|oz|ft|mph|kmh|hours?|minutes?|seconds?|days?|weeks?|years?|meters?|metres?|miles?|dollars?|euros?|percent"
NAME, UNIT, NUMBER = "\x01", "\x02", "0"


def template_words(text: Column, names: bool = True) -> Column:
    """Lower-case words of a text with placeholders for names (unless ``names`` is false), units and numbers.

    A capitalised word after a lower-case letter or comma and a space is a name; at the
    start of a sentence it is an ordinary word.
    """
    if names:
        text = F.regexp_replace(text, r"(?<=[\p{Ll},] )\p{Lu}\p{Ll}+", NAME)
    text = F.regexp_replace(F.lower(text), r"(?<=\p{N} ?)(?:" + UNITS + r")(?!\p{L})", UNIT)
    return _words(F.regexp_replace(text, r"\p{N}+", NUMBER))


def _words(text: Column) -> Column:
    """Runs of letters, digits and placeholders; as many for a text as for its template."""
    return F.filter(F.split(text, r"[^\p{L}\p{N}\x01\x02]+"), lambda w: w != "")


def is_slot(word: Column) -> Column:
    return word.rlike(r"[\x01\x02\p{N}]")


def _with_words(table: DataFrame, text: str) -> DataFrame:
    """Add the words of a text column as a template, with names as lower-case words (``lowered``), and as written.

    ``slots`` and ``lowered_slots`` tell which words of the first two are placeholders (null: none).
    """
    table = table.withColumn("words", template_words(F.col(text))).withColumn("written", _words(F.lower(text)))
    table = table.withColumn("lowered", template_words(F.col(text), names=False))
    table = table.withColumn("slots", F.when(F.col("words") != F.col("written"), F.transform("words", is_slot)))
    return table.withColumn("lowered_slots", F.when(F.col("lowered") != F.col("written"), F.transform("lowered", is_slot)))


def _windows(length: str) -> Column:
    """Hash and place of every window of ``length`` words; those poor in literal words are hashed as written.

    A window with names has a second hash, with the names as lower-case words.
    """
    places = f"if(size(words) >= {length}, sequence(1, size(words) - {length} + 1), array())"
    named = f"filter({places}, i -> slice(words, i, {length}) != slice(lowered, i, {length}))"

    def hashed(places: str, words: str, slots: str) -> str:
        template, written = (f"xxhash64(slice({w}, i, {length}))" for w in (words, "written"))
        rich = f"size(array_remove(slice({slots}, i, {length}), true)) >= {LEAST_WORDS}"
        return (
            f"if({slots} IS NULL, transform({places}, i -> struct({template} AS hash, i AS place, true AS rich)), "
            f"transform({places}, i -> struct(if({rich}, {template}, {written}) AS hash, i AS place, {rich} AS rich)))"
        )

    first = hashed(places, "words", "slots")
    return F.expr(f"if(words = lowered, {first}, concat({first}, {hashed(named, 'lowered', 'lowered_slots')}))")


def _opening(length: Column) -> Column:
    """The first window of an item with placeholders as it is within a sentence, where a capital makes its first word a name."""
    first = F.slice(template_words(F.concat(F.lit("a "), "item_text")), 2, 1)
    window = F.concat(first, F.slice("words", 2, length - 1))
    rich = F.size(F.filter(window, lambda w: ~is_slot(w))) >= LEAST_WORDS
    opening = F.array(F.struct(F.xxhash64(window).alias("hash"), F.lit(1).alias("place"), F.lit(True).alias("rich")))
    return F.when(F.col("slots").isNotNull() & rich, opening).otherwise(F.array())


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, shared_windows, item_windows, reworded.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text.  ``reworded`` tells
    that numbers, names or units differ from the item's.  Null and empty texts hold
    nothing.  An item under LEAST_WORDS words is found where a line has its words and no
    others; items without words are never found.  Rows without a
    doc_id are not reported; rows that share one are reported together.  Other columns
    are ignored; an empty table on either side gives no rows.
    """
    items = benchmark.select("item_id", F.col("text").alias("item_text")).where("item_text IS NOT NULL").distinct()
    brief = items.select("item_id", _words(F.lower("item_text")).alias("line")).where(F.size("line").between(1, LEAST_WORDS - 1))
    items = _with_words(items, "item_text").withColumn("length", F.least(F.size("words"), F.lit(WINDOW)))
    items = items.where(F.col("length") >= LEAST_WORDS).withColumn("item_windows", F.size("words") - F.col("length") + 1)
    items = items.withColumn("item_hash", F.xxhash64("item_text")).withColumn("w", _windows("length"))
    # a re-worded copy shares only the windows that match as templates
    poor = F.array_distinct(F.transform(F.filter("w", lambda w: ~w["rich"]), lambda w: w["place"]))
    needed = F.greatest(F.lit(1), F.least(F.lit(SHARED_WINDOWS), "item_windows") - F.size(poor))
    windows = items.withColumn("needed", needed).withColumn("w", F.concat("w", _opening(F.col("length")))).select("length", "item_id", "item_hash", "item_windows", "needed", F.explode("w").alias("w"))
    windows = windows.select(
        "length", "item_id", "item_hash", "item_windows", "needed", F.col("w.hash").alias("hash"), F.col("w.place").alias("item_place"), "w.rich"
    )
    size, lengths = windows.agg(F.count("*"), F.collect_set("length")).first()

    documents = documents.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    words = _with_words(documents, "text")
    # windows of all lengths come from one pass over the texts
    found = [F.struct(F.lit(n).alias("length"), _windows(str(n)).alias("windows")) for n in sorted(lengths) or [WINDOW]]
    if len(found) == 1:
        in_documents = words.select("doc_id", F.lit([*lengths, WINDOW][0]).alias("length"), F.explode(found[0]["windows"]).alias("w"))
    else:
        in_documents = words.select("doc_id", F.explode(F.array(*found)).alias("f")).select("doc_id", "f.length", F.explode("f.windows").alias("w"))
    in_documents = in_documents.select("doc_id", "length", F.col("w.hash").alias("hash"), F.col("w.place").alias("place"))
    known = F.broadcast(windows) if size <= BROADCAST_WINDOWS else windows
    hits = in_documents.join(known, ["hash", "length"])
    # windows of one copy stand at one distance from their place in the item
    copies = hits.groupBy("doc_id", "item_id", "item_hash", "item_windows", "needed", (F.col("place") - F.col("item_place")).alias("shift")).agg(
        F.count_distinct("item_place").alias("shared_windows"), F.count_distinct(F.when(F.col("rich"), F.col("item_place"))).alias("templates"),
        F.min("item_place").alias("first"), F.max("item_place").alias("last"), F.first("length").alias("length"),
    )
    copies = copies.where((F.col("shared_windows") >= F.least(F.lit(SHARED_WINDOWS), "item_windows")) | (F.col("templates") >= F.col("needed")))

    # only copies of items with placeholders need their texts compared
    slotted = items.select("item_id", "item_hash", F.col("words").alias("item_words"), F.col("written").alias("item_written"), F.exists("words", is_slot).alias("slotted"))
    keys = copies["item_id"].eqNullSafe(slotted["item_id"]) & (copies["item_hash"] == slotted["item_hash"])
    copies = copies.join(slotted, keys).drop(slotted["item_id"]).drop(slotted["item_hash"])
    plain = copies.where("NOT slotted").withColumn("reworded", F.lit(False))
    checked = _compared(copies.where("slotted").join(documents, "doc_id"))
    values = F.array_distinct("pairs")
    one_each = F.size(values) == F.size(F.array_distinct(F.transform("pairs", lambda p: p["item"])))
    checked = checked.where(one_each).withColumn("reworded", F.exists("pairs", lambda p: p["item"] != p["doc"]))
    found = plain.unionByName(checked.select(plain.columns)).select("doc_id", "item_id", "shared_windows", "item_windows", "reworded")
    if not brief.isEmpty():
        found = found.unionByName(_whole_lines(documents, brief))
    return found.groupBy("doc_id", "item_id").agg(
        F.max("shared_windows").alias("shared_windows"), F.max("item_windows").alias("item_windows"), F.min("reworded").alias("reworded")
    )


def _whole_lines(documents: DataFrame, brief: DataFrame) -> DataFrame:
    """Documents with a line of the same words as one of the ``brief`` items (item_id, line)."""
    lines = documents.select("doc_id", F.explode(F.split("text", r"[\n\r]+")).alias("said"))
    # no line of few words is long, unless punctuation fills it
    lines = lines.where(F.regexp_count("said", F.lit(r"[\p{L}\p{N}]+")).between(1, LEAST_WORDS - 1))
    same = lines.select("doc_id", _words(F.lower("said")).alias("line")).distinct().join(brief, "line")
    one = F.lit(1).cast("long")
    return same.select("doc_id", "item_id", one.alias("shared_windows"), F.lit(1).alias("item_windows"), F.lit(False).alias("reworded"))


def _compared(copies: DataFrame) -> DataFrame:
    """Copies that share enough windows word by word, with ``pairs``: the values at the same placeholder in item and document.

    Here windows of placeholders count too.  Where the windows found by hash are enough, the
    pairs are those within them, else those within all shared windows.
    """
    copies = copies.withColumn("doc_words", template_words(F.col("text"))).withColumn("doc_written", _words(F.lower("text")))

    def same(word: Column, place: Column) -> Column:
        there = place + F.col("shift")
        filled = is_slot(word) & (word == F.get("doc_words", there))
        return F.coalesce(filled | (F.get("item_written", place) == F.get("doc_written", there)), F.lit(False))

    copies = copies.withColumn("same", F.transform("item_words", same))
    shared = F.filter(F.sequence(F.lit(1), "item_windows"), lambda i: ~F.array_contains(F.slice("same", i, F.col("length")), False))
    enough = F.least(F.lit(SHARED_WINDOWS), "item_windows")
    copies = copies.withColumn("shared", shared).where(F.size("shared") >= enough)
    by_hash = F.col("shared_windows") >= enough
    copies = copies.withColumn("first", F.when(by_hash, F.col("first")).otherwise(F.array_min("shared")))
    copies = copies.withColumn("last", F.when(by_hash, F.col("last")).otherwise(F.array_max("shared")))
    copies = copies.withColumn("shared_windows", F.greatest("shared_windows", F.size("shared")))
    slots = F.filter(F.sequence("first", F.col("last") + F.col("length") - 1), lambda i: is_slot(F.element_at("item_words", i)))
    pair = F.transform(slots, lambda i: F.struct(F.get("item_written", i - 1).alias("item"), F.get("doc_written", i + F.col("shift") - 1).alias("doc")))
    return copies.withColumn("pairs", pair)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, verbatim or re-worded, and the item."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return find_leaks(documents, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
