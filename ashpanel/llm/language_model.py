"""Log-probabilities of whole texts from a recurrent model and corpus word counts.

A word's probability is that of its class, given all that came before in the text, times
its probability within the class.  Classes are the most frequent word endings.  Within
a class the recurrent model tells the most frequent words apart, and takes the others
together; one of these then has its share of them in the corpus.  The counts cover every training
document and are matched to the documents' words by joins.  The recurrent weights start
from a fit on a sample; then every partition learns from all its training texts, and the
weights are averaged.
"""

from __future__ import annotations

import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ashpanel.llm.recurrent import RecurrentModel
from ashpanel.llm.text import LOWER, WordBlock, text_blocks
from ashpanel.storage import table_location, write_run_table

CLASSES = 64
"""Word classes: 0 for a text's end, one for rare endings, the others for the most frequent ones."""
VOCABULARY = 1000
"""Most frequent words that the recurrent model knows one by one."""
SAMPLE_DOCUMENTS = 400
"""Training documents on which the recurrent weights are first fitted, before all are learned from."""
SAMPLE_WORDS = 1000
"""Words of each sampled document that are used in the first fit."""
RATE = 0.004
"""Learning rate of the pass over all training texts."""
LANES = 256
"""Segments of text that this pass learns from side by side."""
GROUP_BITS = 12
"""Documents are scored in groups of 2 ** GROUP_BITS neighbouring rows."""


def word_endings(block: WordBlock) -> np.ndarray:
    """The last two bytes of each word as a number; one byte for a word of one."""
    last = block.bytes[block.end - 1].astype(np.int32)
    return last + 256 * np.where(block.end - block.start > 1, block.bytes[block.end - 2], 0).astype(np.int32)


def _group_words(rows: DataFrame) -> DataFrame:
    """part, word, ending and n (occurrences in training documents) for the distinct words of each group."""

    def summed(part, found):
        word, index, at = np.unique(np.concatenate([f[0] for f in found]), return_index=True, return_inverse=True)
        count = np.bincount(at, weights=np.concatenate([f[2] for f in found]), minlength=len(word)).astype(np.int64)
        ending = np.concatenate([f[1] for f in found])[index]
        return pa.table({"part": np.full(len(word), part), "word": word.view(np.int64), "ending": ending, "n": count}).to_batches()

    def listed(batches):
        part, found = None, []
        for batch, texts in text_blocks(batches):
            block = WordBlock(texts, LOWER)
            parts, trains = batch.column("part").to_numpy(), batch.column("train").to_numpy(zero_copy_only=False)
            owner, hashes, endings = block.word_text(), block.hashes(), word_endings(block)
            for now in np.unique(parts):
                if now != part and found:
                    yield from summed(part, found)
                    found = []
                part, mine = now, parts[owner] == now
                word, index, at = np.unique(hashes[mine], return_index=True, return_inverse=True)
                found.append((word, endings[mine][index], np.bincount(at, weights=trains[owner[mine]], minlength=len(word))))
        if found:
            yield from summed(part, found)

    return rows.select("part", "train", "text").mapInArrow(listed, "part long, word long, ending int, n long")


def with_ends(block: WordBlock, tokens: np.ndarray) -> list[np.ndarray]:
    """The token numbers of each text, and 0 for its end."""
    return [np.append(tokens[a:b], 0) for a, b in zip(block.first[:-1], block.first[1:], strict=True)]


class LanguageModel:
    """The recurrent model with the sizes of its classes, and the corpus totals.

    Tokens are numbered by class for the words that are not told apart (0: a text's end),
    then come the frequent words in the order of their hashes.
    """

    def __init__(self, endings: list[tuple[int, int, int]], frequent: list[tuple[int, int, int]], documents: int):
        """``endings`` holds (ending, occurrences, distinct words) over the ``documents`` training
        texts, ``frequent`` (hash, ending, occurrences) of their most frequent words."""
        ranked = sorted(endings, key=lambda e: (-e[1], e[0]))
        self.class_of = np.full(65536, CLASSES - 1, dtype=np.int32)
        self.class_of[[e[0] for e in ranked[: CLASSES - 2]]] = np.arange(1, 1 + len(ranked[: CLASSES - 2]))
        total, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
        for ending, n, words in endings:
            total[self.class_of[ending]] += n
            distinct[self.class_of[ending]] += words
        class_size = total + 0.5 * (distinct + 1)
        word, ending, count = np.array(frequent, dtype=np.int64).reshape(-1, 3).T
        order = np.argsort(word.view(np.uint64))
        self.frequent = word.view(np.uint64)[order]
        word_class, word_size = self.class_of[ending[order]], count[order] + 0.5
        self.other_size = class_size - np.bincount(word_class, weights=word_size, minlength=CLASSES)
        self.documents = documents
        self.tokens = int(total.sum()) + documents
        self.size = self.tokens + 0.5 * (distinct.sum() + (documents > 0) + 1)
        share = np.concatenate([self.other_size / class_size, word_size / class_size[word_class]])
        self.network = RecurrentModel(np.concatenate([np.arange(CLASSES), word_class]), share)

    def tokens_of(self, block: WordBlock, hashes: np.ndarray) -> np.ndarray:
        """Token number of each word."""
        found = self.class_of[word_endings(block)]
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
            found = np.where(self.frequent[at] == hashes, CLASSES + at, found).astype(np.int32)
        return found

    def score(self, texts: pa.ChunkedArray, word: np.ndarray, count: np.ndarray) -> dict[str, np.ndarray]:
        """Columns of SCORES; ``word`` (sorted hashes) and ``count`` give the training counts."""
        tokens, columns = [], []
        for _, some in text_blocks(pa.table({"text": texts}).to_batches()):
            block = WordBlock(some, LOWER)
            hashes, owner = block.hashes(), block.word_text()
            seen = np.zeros(len(hashes))
            if len(word):
                at = np.minimum(np.searchsorted(word, hashes), len(word) - 1)
                seen = np.where(word[at] == hashes, count[at], 0)
            mine = self.tokens_of(block, hashes)
            tokens += with_ends(block, mine)
            # what the network leaves open: which of a class's other words it is
            among_others = np.where(mine < CLASSES, np.log10((seen + 0.5) / self.other_size[np.minimum(mine, CLASSES - 1)]), 0)
            sums = [np.bincount(owner, weights=x, minlength=len(some)) for x in (seen > 0, np.log10((seen + 0.5) / self.size), among_others)]
            columns.append((block.n_words, *sums))
        words, known, base, among_others = (np.concatenate(c) for c in zip(*columns, strict=True))
        return {
            "n_tokens": words + 1,
            "n_known": known.astype(np.int64) + (self.documents > 0),
            "base_score": base + np.log10((self.documents + 0.5) / self.size),
            "score": among_others + self.network.score(tokens) / np.log(10),
        }


def learn_from_all(rows: DataFrame, model: LanguageModel) -> int:
    """Train the model's network on the whole texts of ``rows``, each partition for itself, and average by tokens.

    Gives the number of tokens learned from.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def learned(batches):
        network, seen = copy.deepcopy(shared.value.network), 0
        network.start_learning()
        for _, texts in text_blocks(batches):
            block = WordBlock(texts, LOWER)
            tokens = with_ends(block, shared.value.tokens_of(block, block.hashes()))
            network.train(tokens, passes=1, rate=RATE, lanes=LANES)
            seen += sum(map(len, tokens))
        if seen:
            flat = np.concatenate([w.ravel() for w in network.weights.values()])
            yield pa.RecordBatch.from_pydict({"seen": pa.array([seen], pa.int64()), "weights": pa.array([flat.tobytes()], pa.binary())})

    def weighted(row):
        return row["seen"], row["seen"] * np.frombuffer(row["weights"], dtype=np.float32).astype(np.float64)

    def add(a, b):
        return a[0] + b[0], a[1] + b[1]

    found = rows.select("text").mapInArrow(learned, "seen long, weights binary")
    seen, total = found.rdd.map(weighted).treeAggregate((0, 0.0), add, add)
    if seen:
        start = 0
        for name, weight in model.network.weights.items():
            model.network.weights[name] = (total[start : start + weight.size] / seen).astype(np.float32).reshape(weight.shape)
            start += weight.size
    return seen


SCORES = "n_tokens long, n_known long, base_score double, score double"


def score_texts(documents: DataFrame, location: str) -> DataFrame:
    """doc_id, train, train_tokens and the columns of SCORES for every row of ``documents``.

    ``documents`` has doc_id, text and train (whether the model may learn from it; null:
    no).  Tokens are the words in lower case (A-Z) and one end; a null text is empty and
    has only its end.  ``base_score`` is the sum of log10 smoothed word frequencies,
    ``score`` the model's log10 probability.  With no training text every word is unknown.
    Repeated rows are scored each; other columns are ignored; no rows give no rows.
    The texts and word counts are written under ``location``.
    """
    train = F.coalesce("train", F.lit(False)).alias("train")
    part = F.shiftright(F.monotonically_increasing_id(), GROUP_BITS).alias("part")
    rows = write_run_table(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), train, part), f"{location}/texts")
    # a group of rows may be read in several tasks and then lists a word several times: only one of a word's rows is its first
    word = Window.partitionBy("word").orderBy("part")
    total = F.sum("n").over(word.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    words = _group_words(rows).withColumn("count", total).withColumn("first", F.row_number().over(word) == 1)
    words = write_run_table(words.where("count > 0").drop("n"), f"{location}/words")
    endings = words.where("first").groupBy("ending").agg(F.sum("count"), F.count("*")).collect()
    frequent = words.where("first").orderBy(F.desc("count"), "word").limit(VOCABULARY).select("word", "ending", "count").collect()
    model = LanguageModel([tuple(e) for e in endings], [tuple(w) for w in frequent], rows.where("train").count())
    # only about twice the sample passes the hash bound, however many documents there are
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11)
    bound = int(2**53 * min(1, 2 * SAMPLE_DOCUMENTS / max(1, model.documents)))
    sample = rows.where("train").where(place < bound).orderBy(place, "doc_id", "text").limit(SAMPLE_DOCUMENTS).select("text").collect()
    texts = [" ".join(r["text"].split()[:SAMPLE_WORDS]) for r in sample]
    block = WordBlock(texts, LOWER)
    model.network.train(with_ends(block, model.tokens_of(block, block.hashes())))
    learn_from_all(rows.where("train"), model)

    shared = documents.sparkSession.sparkContext.broadcast(model)
    key = documents.schema["doc_id"].dataType.simpleString()

    def scored(group: pa.Table, counts: pa.Table) -> pa.Table:
        known = counts.column("word").to_numpy().view(np.uint64)
        order = np.argsort(known)
        columns = shared.value.score(group.column("text"), known[order], counts.column("count").to_numpy()[order])
        tokens = np.full(group.num_rows, shared.value.tokens)
        return pa.table({"doc_id": group.column("doc_id"), "train": group.column("train"), "train_tokens": tokens, **columns})

    schema = f"doc_id {key}, train boolean, train_tokens long, {SCORES}"
    groups = rows.groupBy("part").cogroup(words.select("part", "word", "count").groupBy("part"))
    return groups.applyInArrow(scored, schema)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, by a model that learns from four fifths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", (~held_out).alias("train"))
    scores = score_texts(documents, table_location(spark, "language_model", data_dir))
    return scores.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
