"""Language identification by cross-parsing.

For each language, a suffix automaton of some labelled text knows every string that
occurs in it.  A new text is cut greedily into the longest phrases that the automaton
knows; the language whose text needs the fewest phrases, relative to what its own
sample size makes likely, wins.

The automaton is stored as a table (state x symbol -> next state).  Where a phrase
ends, the entry is already the state after the phrase's first symbol, marked as a
break, so many texts are parsed at once by repeated table look-ups.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType
from pyspark.sql.window import Window

from ashpanel.llm.text import text_blocks

SAMPLE_DOCUMENTS = 32
"""Labelled documents taken per language to build its automaton."""
SAMPLE_CHARS = 600
"""Characters taken from each of those documents."""
LANE = 256
"""Symbols that one lane of the parallel parse reads; a phrase ends at a lane's end."""
UNDETERMINED = "und"

_LETTER = re.compile(r"[^\W\d_]")
_BREAK = np.int32(1 << 30)
_FOLD = np.full(256, 32, dtype=np.uint8)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def symbols(text: str) -> np.ndarray:
    """Lower-case letters as UTF-8 bytes; runs of anything else as one space."""
    data = _FOLD[np.frombuffer(text.lower().encode("utf-8", "replace"), dtype=np.uint8)]
    space = data == 32
    return data[~(space & np.concatenate([[False], space[:-1]]))]


def suffix_automaton(data: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``data``."""
    following, link, longest = [{}], [-1], [0]
    last = 0
    for symbol in data:
        state = len(following)
        following.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in following[at]:
            following[at][symbol] = state
            at = link[at]
        if at >= 0:
            old = following[at][symbol]
            if longest[old] == longest[at] + 1:
                link[state] = old
            else:
                copy = len(following)
                following.append(dict(following[old]))
                longest.append(longest[at] + 1)
                link.append(link[old])
                link[old] = link[state] = copy
                while at >= 0 and following[at].get(symbol) == old:
                    following[at][symbol] = copy
                    at = link[at]
        last = state
    return following


class PhraseTable:
    """The automata of all languages in one table over a common set of symbols."""

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        texts = [np.concatenate([symbols(" " + t + " ") for t in samples[k]]) for k in self.languages]
        known = np.unique(np.concatenate(texts)) if texts else np.zeros(0, dtype=np.uint8)
        self.code = np.zeros(256, dtype=np.int32)
        self.code[known] = np.arange(1, len(known) + 1)
        self.width = len(known) + 1
        parts, self.root = [], []
        offset = 0
        for text in texts:
            following = suffix_automaton(self.code[text].tolist())
            start = np.full(self.width, offset, dtype=np.int32)
            for symbol, state in following[0].items():
                start[symbol] = state + offset
            table = np.tile(start | _BREAK, (len(following), 1))
            table[0] = start
            table[0, start == offset] |= _BREAK
            for state, moves in enumerate(following):
                table[state, list(moves)] = np.fromiter(moves.values(), dtype=np.int32, count=len(moves)) + offset
            parts.append(table)
            self.root.append(offset)
            offset += len(following)
        self.table = np.concatenate(parts).ravel() if parts else np.zeros(0, dtype=np.int32)
        # a phrase of n known symbols carries about log(sample size) of information
        self.weight = np.array([np.log(max(2, len(t))) for t in texts])

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases per symbol that each text needs in each language, scaled by the sample's size."""
        data = [self.code[symbols(t)] for t in texts]
        lanes = np.array([-(-len(d) // LANE) for d in data])
        owner = np.repeat(np.arange(len(texts)), lanes)
        filled = np.zeros((len(owner), LANE), dtype=np.int32)
        last = np.cumsum(lanes)
        for d, end, n in zip(data, last, lanes, strict=True):
            filled[end - n : end].reshape(-1)[: len(d)] = d
        length = np.array([len(d) for d in data])
        used = np.full(len(owner), LANE)
        used[last[lanes > 0] - 1] = (length - (lanes - 1) * LANE)[lanes > 0]
        order = np.argsort(-used, kind="stable")
        steps, owner, used = np.ascontiguousarray(filled[order].T), owner[order], used[order]
        active = np.searchsorted(-used, -np.arange(LANE), side="left")
        found = np.empty((len(texts), len(self.languages)))
        for k, root in enumerate(self.root):
            state = np.full(len(owner), root, dtype=np.int32)
            count = np.zeros(len(owner), dtype=np.int32)
            for step in range(LANE):
                n = active[step]
                if not n:
                    break
                entry = self.table[state[:n] * self.width + steps[step, :n]]
                count[:n] += entry >> 30
                state[:n] = entry & (_BREAK - 1)
            found[:, k] = np.bincount(owner, weights=count + 1, minlength=len(texts))
        return found * self.weight / np.maximum(length, 1)[:, None]

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and a score from 0 to 1 (the winner's lead) for each text."""
        lettered = np.array([bool(_LETTER.search(t)) for t in texts], dtype=bool)
        names, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        some = np.flatnonzero(lettered)
        if not self.languages or not len(some):
            return names, score
        cost = self.phrases([texts[i] for i in some])
        best = cost.argmin(axis=1)
        share = np.exp(-8 * (cost - cost.min(axis=1, keepdims=True)) / cost.min(axis=1, keepdims=True))
        for i, k, s in zip(some, best, 1 / share.sum(axis=1), strict=True):
            names[i], score[i] = self.languages[k], s
        return names, score


def fit(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> PhraseTable:
    """Build the phrase table from a bounded sample of labelled rows.

    Per language, the SAMPLE_DOCUMENTS rows with the smallest hash of ``key`` give
    SAMPLE_CHARS characters each, so the sample does not depend on row order and
    does not grow with the table.  Rows without language, key or letters are not used.
    """
    rows = labelled.select(labelled[key].alias("key"), labelled[lang].alias("lang"), labelled[text].alias("text"))
    rows = rows.where("key IS NOT NULL AND lang IS NOT NULL AND text IS NOT NULL")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("key"), "key")
    chosen = rows.where("length(text) > 0").select("key", "lang", F.row_number().over(order).alias("place"))
    chosen = chosen.where(F.col("place") <= SAMPLE_DOCUMENTS).select("key", "lang").distinct()
    taken = rows.join(F.broadcast(chosen), ["key", "lang"]).select("lang", F.xxhash64("key").alias("place"), F.substring("text", 1, SAMPLE_CHARS).alias("text"))
    samples: dict[str, list[str]] = {}
    for row in sorted(taken.distinct().collect()):
        if _LETTER.search(row["text"]):
            samples.setdefault(row["lang"], []).append(row["text"])
    return PhraseTable(samples)


def identify(documents: DataFrame, table: PhraseTable, text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` added (replacing columns of those names).

    A null text or one without a letter is ``und`` with score 0, as is every text when
    the table knows no language.  Ties go to the first language in code point order.
    """
    kept = documents.drop("lang_pred", "score")
    shared = documents.sparkSession.sparkContext.broadcast(table)
    schema = StructType([*kept.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def predicted(batches):
        for batch, texts in text_blocks(batches, text):
            names, score = shared.value.predict(texts)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(score)], names=schema.names)

    return kept.mapInArrow(predicted, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter that the model never sees, for measuring its accuracy.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    table = fit(documents.where(~held_out))
    rows = documents.select("doc_id", held_out.alias("held_out"), "text")
    return identify(rows, table).select("doc_id", "held_out", "lang_pred", "score")
