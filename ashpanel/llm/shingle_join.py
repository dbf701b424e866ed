"""N-gram Jaccard join: which texts share nearly all their word n-grams.

A text's set of shingles (runs of n words) is hashed into groups, and the counts of the
groups are a point.  Two sets whose points have the coordinate minima summing to m can
share at most m shingles, so pairs with too small a sum are left out, and the rest are
verified on the texts.

Points near each other are found like the leaves of a tree: first by size, since linked
sets differ little in size, then by slices of the point.  Two linked sets differ in at
most r shingles; with more than r slices, at least one slice is the same in both, and
the fullest such slice is among the r + 1 fullest of each.  So it is enough to look up
each set under its r + 1 fullest slices, whatever the texts: no link is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ashpanel.llm.components import connected_components
from ashpanel.llm.text import LOWER, WordBlock, mix, ngram_hashes, text_blocks
from ashpanel.storage import table_location, write_run_table

GROUPS = 128
"""Coordinates of a set's point."""
BLOCK_SHINGLES = 200_000
"""Shingles of the sets that one task compares with each other, or with as many others."""
SPARE_SLICES = 0.5
"""Slices beyond the r + 1 that are looked up, as a share of r: more make the fullest ones fuller."""


class Likeness:
    """Shingle length and the least Jaccard similarity, as a fraction of whole numbers."""

    def __init__(self, words: int = 5, part: int = 80, whole: int = 100):
        self.words, self.part, self.whole = words, part, whole

    def shingles(self, texts: list[str]) -> list[np.ndarray]:
        """Sorted distinct shingle hashes of each text; a shorter text is one shingle as a whole."""
        block = WordBlock(texts, LOWER)
        hashes = block.hashes()
        runs = ngram_hashes(hashes, self.words)
        found = []
        for first, n in zip(block.first[:-1].tolist(), block.n_words.tolist(), strict=True):
            if n >= self.words:
                found.append(np.unique(runs[first : first + n - self.words + 1]))
            else:
                found.append(ngram_hashes(hashes[first : first + n], n) if n else hashes[:0])
        return found

    def linked(self, a: np.ndarray, b: np.ndarray) -> bool:
        shared = len(np.intersect1d(a, b, assume_unique=True))
        return self.whole * shared >= self.part * (len(a) + len(b) - shared)

    def bands(self, size: int) -> list[tuple[int, int]]:
        """The size bands a set is looked up in, each with r, the most shingles that linked sets differ in.

        Bands grow by the similarity's inverse, so a set's smaller partners are in its own
        band or the one below; r is that of a pair whose smaller set is in the band.
        """
        low, band, below = 1, 0, None
        while True:
            high = low * self.whole // self.part + 1
            r = (high - 1) * (self.whole - self.part) // self.part
            if size < high:
                return [x for x in (below, (band, r)) if x and x[1]]
            low, band, below = high, band + 1, (band, r)

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """What the set is looked up by: hashes of its fullest slices in each band."""
        found = []
        for band, r in self.bands(len(shingles)):
            slices = r + 1 + int(SPARE_SLICES * r)
            slice_of = (mix(shingles ^ np.uint64(band)) >> np.uint64(32)) % np.uint64(slices)
            order = np.argsort(slice_of, kind="stable")
            number, start, count = np.unique(slice_of[order], return_index=True, return_counts=True)
            content = np.add.reduceat(mix(shingles[order] + np.uint64(7)), start)
            fullest = np.lexsort((number, -count))[: r + 1]
            found.append(mix(content[fullest] + mix(number[fullest] * np.uint64(4096) + np.uint64(band))))
            if len(number) < r + 1:
                # too few slices have a shingle: the first empty one may be the only equal one
                empty = np.setdiff1d(np.arange(slices, dtype=np.uint64), number)[: r + 1 - len(number)]
                found.append(mix(mix(empty * np.uint64(4096) + np.uint64(band))))
        return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def _set_id(shingles: np.ndarray) -> int | None:
    """A hash of the whole set; null for an empty one."""
    return int(mix(shingles).sum(dtype=np.uint64).astype(np.int64)) if len(shingles) else None


def shingle_sets(documents: DataFrame, like: Likeness) -> DataFrame:
    """doc_id, n_shingles, set_id and the set's point for every document."""
    key = documents.schema["doc_id"].dataType.simpleString()

    def described(batches):
        for batch, texts in text_blocks(batches):
            sets = like.shingles(texts)
            points = [np.bincount((s >> np.uint64(20)) % np.uint64(GROUPS), minlength=GROUPS) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(map(_set_id, sets), pa.int64()),
                 pa.array(points, pa.list_(pa.int32()))],
                names=["doc_id", "n_shingles", "set_id", "point"],
            )

    return documents.select("doc_id", "text").mapInArrow(described, f"doc_id {key}, n_shingles long, set_id long, point array<int>")


def look_ups(documents: DataFrame, like: Likeness) -> DataFrame:
    """key and set_id: every slice that a document's set is looked up by."""

    def listed(batches):
        for _, texts in text_blocks(batches):
            sets = like.shingles(texts)
            ids = np.array([_set_id(s) or 0 for s in sets], dtype=np.int64)
            keys = [like.keys(s) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(ids, list(map(len, keys))))], names=["key", "set_id"]
            )

    return documents.select("text").mapInArrow(listed, "key long, set_id long")


def verified(pairs: DataFrame, texts: DataFrame, like: Likeness) -> DataFrame:
    """The pairs (a, b) of sets that are similar enough: first by their points, then by their true shingles."""
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(*(F.col(c).alias(f"{side}_{c}") for c in texts.columns)), F.col(side) == F.col(f"{side}_set_id"))
    overlap = F.aggregate(F.zip_with("a_point", "b_point", lambda x, y: F.least(x, y)), F.lit(0), lambda total, x: total + x)
    close = like.whole * overlap >= like.part * (F.col("a_size") + F.col("b_size") - overlap)

    def checked(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                left, right = (like.shingles(part.column(c).to_pylist()) for c in ("a_text", "b_text"))
                keep = [like.linked(x, y) for x, y in zip(left, right, strict=True)]
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.where(close).select("a", "b", "a_text", "b_text").mapInArrow(checked, "a long, b long")


def links_in_block(block: pa.Table, like: Likeness) -> pa.Table:
    """Links between sets of one block that have different roots (and, with two parts, are in different parts)."""
    ids, root, part, size = (block.column(c).to_numpy() for c in ("set_id", "root", "part", "size"))
    point = np.stack(block.column("point").to_numpy())
    wanted = np.triu(root[:, None] != root[None, :], 1)
    if part.min() != part.max():
        wanted &= part[:, None] != part[None, :]
    both = size[:, None] + size[None, :]
    overlap = np.zeros(wanted.shape, dtype=np.int64)
    for coordinate in point.T:
        overlap += np.minimum(coordinate[:, None], coordinate[None, :])
    wanted &= like.whole * overlap >= like.part * (both - overlap)
    rows = np.flatnonzero(wanted.any(axis=0) | wanted.any(axis=1))
    shared = np.zeros((len(rows), len(rows)), dtype=np.float32)
    if len(rows):
        sets = like.shingles([block.column("text")[int(i)].as_py() for i in rows])
        owner = np.repeat(np.arange(len(rows)), list(map(len, sets)))
        _, shingle, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        common = np.cumsum(count > 1) - 1
        owner, shingle = owner[count[shingle] > 1], common[shingle[count[shingle] > 1]]
        order = np.argsort(shingle, kind="stable")
        owner, shingle = owner[order], shingle[order]
        for start in range(0, int(common[-1]) + 1, 4096):
            first, end = np.searchsorted(shingle, [start, start + 4096])
            holds = np.zeros((len(rows), 4096), dtype=np.float32)
            holds[owner[first:end], shingle[first:end] - start] = 1
            shared += holds @ holds.T
    both = both[np.ix_(rows, rows)]
    a, b = np.nonzero(wanted[np.ix_(rows, rows)] & (like.whole * shared >= like.part * (both - shared)))
    return pa.table({"a": ids[rows[a]], "b": ids[rows[b]]})


def links_between(apart: DataFrame, texts: DataFrame, like: Likeness) -> DataFrame:
    """All links between sets of different components that share a key.

    Sets whose keys have the same centre are compared together, in blocks: a group is cut
    into parts of about BLOCK_SHINGLES, and each pair of parts is one task's matrix of
    overlaps.  Only links leave a block.
    """
    members = apart.select(F.col("centre.set_id").alias("centre"), "set_id", "root").distinct().join(texts, "set_id")
    groups = members.groupBy("centre").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("parts"), F.count_distinct("root").alias("roots"))
    members = members.join(groups.where("roots > 1").drop("roots"), "centre")
    members = members.withColumn("part", F.pmod(F.xxhash64("set_id"), "parts").cast("int"))
    members = members.withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
    members = members.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
    columns = ["centre", "low", "high", "set_id", "root", "part", "size", "point", "text"]
    blocks = members.select(columns).groupBy("centre", "low", "high")
    return blocks.applyInArrow(lambda block: links_in_block(block, like), "a long, b long").distinct()


def link_sets(documents: DataFrame, sets: DataFrame, like: Likeness, location: str) -> DataFrame:
    """Links (a, b) of set ids that connect all sets that similarity connects.

    In each round a set is compared with one other: of the sets that are most in touch
    under its keys, the one it shares most keys with.  Such a set is usually the text
    that others were copied from, so a few rounds connect a large group of near copies.
    When rounds stop paying, all sets that share a key and are still apart are compared,
    so what is left out is only links within a connected component.
    """
    by_key = Window.partitionBy("key")
    keys = look_ups(documents, like).repartition("key").distinct().withColumn("together", F.count("*").over(by_key)).where("together > 1")
    keys = write_run_table(keys, f"{location}/keys")
    touch = keys.groupBy("set_id").agg(F.sum("together").alias("touch"))
    keys = write_run_table(keys.join(touch, "set_id").select("key", "set_id", "touch"), f"{location}/keys")

    wanted = sets.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("point").alias("point"))
    texts = documents.join(wanted.join(touch, "set_id"), "doc_id").dropDuplicates(["set_id"])
    texts = write_run_table(texts.select("set_id", "size", "point", "text"), f"{location}/texts")

    links = tried = None
    while True:
        roots = keys.withColumn("root", F.col("set_id"))
        if links is not None:
            stars = connected_components(links, f"{location}/stars").withColumnRenamed("node", "set_id")
            roots = keys.join(stars, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
        apart = roots.withColumn("lowest", F.min("root").over(by_key)).withColumn("highest", F.max("root").over(by_key))
        apart = apart.withColumn("centre", F.max(F.struct("touch", "set_id", "root")).over(by_key))
        apart = write_run_table(apart.where("lowest < highest").select("set_id", "root", "centre"), f"{location}/apart")
        common = apart.where("root != centre.root")
        common = common.groupBy(F.col("set_id").alias("a"), F.col("centre.set_id").alias("b")).count()
        if tried is not None:
            common = common.join(tried, ["a", "b"], "left_anti")
        pairs = write_run_table(common.groupBy("a").agg(F.max(F.struct("count", "b"))["b"].alias("b")), f"{location}/pairs")
        found = write_run_table(verified(pairs, texts, like), f"{location}/links")
        links = found if links is None else links.unionByName(found)
        tried = pairs if tried is None else tried.unionByName(pairs)
        if 10 * found.count() <= pairs.count():
            break
    return links.unionByName(write_run_table(links_between(apart, texts, like), f"{location}/links"))


def near_duplicates(documents: DataFrame, location: str, like: Likeness | None = None) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id that links reach) per document.

    By default two texts link when their sets of five-word shingles have a Jaccard
    similarity of 0.8 or more; words are compared without regard to A-Z case.  A null or
    empty text has no shingles and links with nothing, itself excepted.  Rows that share a
    doc_id are one document each.  Other columns are ignored; no rows give no rows.
    Intermediate tables are written under ``location``.
    """
    like = like or Likeness()
    documents = documents.select("doc_id", "text")
    sets = write_run_table(shingle_sets(documents, like), f"{location}/sets")
    links = link_sets(documents, sets.where("set_id IS NOT NULL"), like, location)
    roots = connected_components(links, f"{location}/stars").withColumnRenamed("node", "set_id")
    classes = sets.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    classes = classes.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    smallest = classes.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    classes = classes.join(smallest, "root").select("set_id", "component_id")
    found = sets.select("doc_id", "n_shingles", "set_id").join(classes, "set_id", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose four-word shingles overlap by 85 % or more."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(documents, table_location(spark, "shingle_join", data_dir), Likeness(4, 85, 100))
