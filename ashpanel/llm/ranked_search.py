"""The best documents for each query by the words they share, from a treap over terms and documents.

Documents are dealt with in ranges.  For a range, a grid has a row for each query term, a
column for each document, and in each cell the term's impact on the document's score.  The
grid is kept as a quadtree without its empty quarters; each cell of each level holds the
highest impact in it.  A query follows its terms' rows down at once, over ever shorter
stretches of documents: the weighted sum of its cells bounds every score in a stretch, and
stretches are opened from the highest bound on, until none can reach the best found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ashpanel.llm.text import LOWER, WordBlock, text_blocks
from ashpanel.storage import table_location, write_run_table

TOP = 20
"""Documents to return for a query."""
RANGE_DOCUMENTS = 4096
"""Documents in a grid at most."""
PACK_CHARS = 4_000_000
"""Characters of query text that are searched for at once; more take further passes."""
OPENED = 64
"""Stretches of documents opened together."""

TERM = np.full(256, 32, dtype=np.uint8)
"""Byte table: A-Z to a-z, and spaces for ASCII characters other than letters and digits."""
for _kept in (slice(48, 58), slice(65, 91), slice(97, 123), slice(128, 256)):
    TERM[_kept] = LOWER[_kept]

_BELOW = np.array([[bin(mask & ((1 << q) - 1)).count("1") for q in range(4)] for mask in range(16)], dtype=np.int32)


class GridTreap:
    """A sparse grid as a quadtree whose cells hold the maximum below them.

    All levels lie in one array, from the whole grid to single cells.  ``mask`` has a bit for
    each quarter that is not empty, and ``child`` is where these quarters start; cell 0
    stands for every empty one.
    """

    def __init__(self, row: np.ndarray, column: np.ndarray, value: np.ndarray, height: int):
        code = np.zeros(len(row), dtype=np.int64)
        for bit in range(height):
            code |= ((row >> bit & 1) << (2 * bit + 1)) | ((column >> bit & 1) << (2 * bit))
        order = np.argsort(code)
        code, value = code[order], value[order]
        levels = [(value, np.zeros(len(code), dtype=np.uint8))]
        for _ in range(height):
            parent = code >> 2
            starts = np.flatnonzero(np.concatenate([[True], parent[1:] != parent[:-1]]))
            quarters = np.left_shift(1, code & 3).astype(np.uint8)
            levels.append((np.maximum.reduceat(levels[-1][0], starts), np.bitwise_or.reduceat(quarters, starts)))
            code = parent[starts]
        levels = [(np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.uint8)), *levels[::-1]]
        self.height = height
        self.highest = np.concatenate([highest for highest, _ in levels])
        self.mask = np.concatenate([mask for _, mask in levels])
        # quarters stand in the order of their parents, right after the level above
        self.child = 2 + np.cumsum(_BELOW[self.mask, 3] + (self.mask >> 3)) - (_BELOW[self.mask, 3] + (self.mask >> 3))

    def quarter(self, cell: np.ndarray, which: np.ndarray) -> np.ndarray:
        """The given quarter of each cell; 0 where it is empty."""
        mask = self.mask[cell]
        return np.where(mask >> which & 1, self.child[cell] + _BELOW[mask, which], 0)


class Best:
    """The best documents found so far for one query: highest score first, ties by smallest id."""

    def __init__(self, top: int):
        self.top, self.score, self.document = top, np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def add(self, score: np.ndarray, document: np.ndarray) -> None:
        score, document = np.concatenate([self.score, score]), np.concatenate([self.document, document])
        order = np.lexsort((document, -score))[: self.top]
        self.score, self.document = score[order], document[order]

    @property
    def least(self) -> int:
        """The score that a further document must reach."""
        return int(self.score[-1]) if len(self.score) == self.top else 1


def search_grid(grid: GridTreap, documents: np.ndarray, rows: np.ndarray, weights: np.ndarray, best: Best) -> None:
    """Add to ``best`` the columns of ``grid`` with the highest sums of weighted impacts over ``rows``."""
    level = np.zeros(1, dtype=np.int64)
    column = np.zeros(1, dtype=np.int64)
    cells = np.ones((1, len(rows)), dtype=np.int64)
    bound = grid.highest[cells] @ weights
    while len(bound):
        reach = bound >= best.least
        if not reach.all():
            level, column, cells, bound = level[reach], column[reach], cells[reach], bound[reach]
        if len(bound) > OPENED:
            order = np.argpartition(-bound, OPENED)
            now, later = order[:OPENED], order[OPENED:]
        else:
            now, later = np.arange(len(bound)), np.zeros(0, dtype=np.int64)
        down = (grid.height - 1 - level[now])[:, None]
        quarter = (rows[None, :] >> down & 1) * 2
        opened = np.concatenate([grid.quarter(cells[now], quarter), grid.quarter(cells[now], quarter + 1)])
        bounds = grid.highest[opened] @ weights
        levels = np.tile(level[now] + 1, 2)
        columns = np.concatenate([2 * column[now], 2 * column[now] + 1])
        single = (levels == grid.height) & (bounds >= best.least)
        if single.any():
            best.add(bounds[single], documents[columns[single]])
        wide = (levels < grid.height) & (bounds >= best.least)
        level = np.concatenate([level[later], levels[wide]])
        column = np.concatenate([column[later], columns[wide]])
        cells = np.concatenate([cells[later], opened[wide]])
        bound = np.concatenate([bound[later], bounds[wide]])


class Corpus(NamedTuple):
    """Counts over all documents: those with a term, and terms."""

    documents: int
    terms: int


def term_weight(documents: int, with_term: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * with_term + 1)))


def impacts(times: np.ndarray, length: np.ndarray, corpus: Corpus) -> np.ndarray:
    """How much a term counts that occurs ``times`` in a document of ``length`` terms, up to a million."""
    longer = 75 + 25 * length * corpus.documents // corpus.terms
    return 1_000_000_000 * times // (1000 * times + 12 * longer)


def _query_terms(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """doc_id, length in terms, and the places in the sorted ``vocabulary`` of its terms with how often they occur."""
    key = documents.schema["doc_id"].dataType.simpleString()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            block = WordBlock(texts, TERM)
            words = block.hashes()
            place = np.searchsorted(vocabulary, words)
            place[place == len(vocabulary)] = 0
            known = vocabulary[place] == words if len(vocabulary) else np.zeros(len(words), dtype=bool)
            pair, times = np.unique(block.word_text()[known] * len(vocabulary) + place[known], return_counts=True)
            ends = np.searchsorted(pair, np.arange(len(texts) + 1) * len(vocabulary)).astype(np.int32)
            term = pa.array((pair % max(len(vocabulary), 1)).astype(np.int32))
            columns = [
                batch.column("doc_id"),
                pa.array(block.n_words.astype(np.int64)),
                pa.ListArray.from_arrays(ends, term),
                pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int64))),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "length", "terms", "times"])

    return documents.select("doc_id", "text").mapInArrow(counted, f"doc_id {key}, length long, terms array<int>, times array<long>")


def _search(points: DataFrame, queries: list[np.ndarray], weights: np.ndarray, corpus: Corpus, top: int) -> DataFrame:
    """query, doc_id, score: the best documents of each task for each query, given as places in the vocabulary."""
    rows = [np.unique(q, return_counts=True) for q in queries]
    height = max(RANGE_DOCUMENTS - 1, len(weights) - 1, 1).bit_length()

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top) for _ in rows]
        for batch in batches:
            for start in range(0, batch.num_rows, RANGE_DOCUMENTS):
                part = batch.slice(start, RANGE_DOCUMENTS)
                length = part.column("length").to_numpy()
                # documents of like length have like impacts, so bounds of stretches are close
                order = np.argsort(length, kind="stable")
                column = np.empty(len(order), dtype=np.int64)
                column[order] = np.arange(len(order))
                terms, times = part.column("terms"), part.column("times")
                document = np.repeat(np.arange(part.num_rows), np.diff(terms.offsets.to_numpy()))
                if not len(document):
                    continue
                impact = impacts(times.flatten().to_numpy(), length[document], corpus)
                grid = GridTreap(terms.flatten().to_numpy().astype(np.int64), column[document], impact, height)
                documents = part.column("doc_id").to_numpy(zero_copy_only=False)[order]
                for (row, repeats), result in zip(rows, best, strict=True):
                    if len(row):
                        search_grid(grid, documents, row, weights[row] * repeats, result)
        sizes = [len(b.score) for b in best]
        columns = [
            pa.array(np.repeat(np.arange(len(best), dtype=np.int32), sizes)),
            pa.array(np.concatenate([b.document for b in best]).astype(np.int64)),
            pa.array(np.concatenate([b.score for b in best])),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["query", "doc_id", "score"])

    return points.mapInArrow(found, "query int, doc_id long, score long")


def rank_documents(documents: DataFrame, queries: DataFrame, location: str, top: int = TOP) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each row of ``queries``, of all ``documents``.

    ``documents`` has doc_id (a whole number) and text, ``queries`` has item_id and text;
    other columns are ignored.  Terms are runs of ASCII letters, digits and any characters
    beyond ASCII; only A-Z are lower-cased.  A document scores the sum, over the query's terms
    with repeats, of the term's weight (rarer terms weigh more) times its impact (more when
    it occurs often in a short text), all in whole numbers.

    Documents without a doc_id are counted, but not returned; repeated rows count and are
    returned as often as they occur.  Null texts have no terms.  Repeated rows of ``queries``
    are one query; different texts under one item_id are ranked each for itself.  Without
    rows on either side there is no result.  Tables of intermediate results go to new
    folders under ``location``.

    Columns: item_id, rank (from 1; equal scores by ascending doc_id), doc_id, score.
    """
    spark = documents.sparkSession
    distinct = queries.select("item_id", "text").where("text IS NOT NULL").distinct()
    packs = 1 + (distinct.agg(F.sum(F.length("text"))).first()[0] or 0) // PACK_CHARS
    ranked = None
    for number in range(packs):
        rows = distinct.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(packs)) == number).collect()
        block = WordBlock([row.text for row in rows], TERM)
        vocabulary, term = np.unique(block.hashes(), return_inverse=True)
        points = write_run_table(_query_terms(documents, vocabulary), f"{location}/query_terms")
        size = points.agg(F.count_if(F.col("length") > 0), F.sum("length")).first()
        corpus = Corpus(size[0], size[1] or 1)
        counts = np.zeros(len(vocabulary), dtype=np.int64)
        # as many rows as the pack's queries have terms
        for place, count in points.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            counts[place] = count
        weights = np.array([term_weight(corpus.documents, int(c)) for c in counts], dtype=np.int64)
        terms = np.split(term, block.first[1:-1])
        best = _search(points.where("doc_id IS NOT NULL"), terms, weights, corpus, top)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        items = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)], f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        best = best.join(items, "query").select("item_id", "rank", "doc_id", "score")
        ranked = best if ranked is None else ranked.unionByName(best)
    return ranked


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents most like each benchmark item, of all ``documents``."""
    documents, benchmark = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return rank_documents(documents, benchmark, table_location(spark, "benchmark_matches", data_dir))
