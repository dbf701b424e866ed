"""Repetition coverage: how much of a text lies in word runs and lines that it repeats.

For several run lengths, every run of that many words is hashed, and the characters
of runs that repeat an earlier one of the same text are measured as a share of all its
word characters.  A text fails when a share is above the limit for its run length,
or when repeated lines hold too many of its characters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ashpanel.llm.text import WordBlock, mix, ngram_hashes, text_blocks

RUN_LIMITS = {5: 0.20, 6: 0.19, 7: 0.18, 8: 0.17, 9: 0.16, 10: 0.15}
"""Largest allowed share of characters that repeat an earlier run, by words in a run.

A short page whose footer repeats its heading stays below these limits."""
LINE_LIMIT = 0.20
"""Largest allowed share of characters in lines equal to an earlier line."""
_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

COVERAGE = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "line_share double, run_shares array<double>, repetitive boolean"
)


def repeated(block: WordBlock, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Which words lie in a run of ``n`` words that the same text holds more than once.

    The second array leaves out each run's first occurrence, so it marks only what
    repeats something earlier.
    """
    runs = ngram_hashes(hashes, n)
    text = block.word_text()
    whole = text[: len(runs)] == text[n - 1 :]
    runs = mix(runs + text[: len(runs)].astype(np.uint64))
    ordered = np.sort(runs[whole])
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(hashes), dtype=bool), np.zeros(len(hashes), dtype=bool)
    at = np.flatnonzero(whole & (twice[np.minimum(np.searchsorted(twice, runs), len(twice) - 1)] == runs))
    later = np.delete(at, np.unique(runs[at], return_index=True)[1])
    return covered(at, n, len(hashes)), covered(later, n, len(hashes))


def covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie within ``n`` from one of the starts."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(starts + n, minlength=size + 1)
    return np.cumsum(change)[:-1] > 0


def line_repeats(text: str) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and their characters outside white space."""
    seen, lines, chars = set(), 0, 0
    for line in text.split("\n"):
        if line in seen:
            lines += 1
            chars += sum(map(len, line.encode("utf-8", "replace").split()))
        elif line.strip(" \t\r\x0b\x0c"):
            seen.add(line)
    return lines, chars


def measure(texts: list[str]) -> dict[str, object]:
    """The columns of COVERAGE for some texts."""
    block = WordBlock(texts)
    hashes, chars, text = block.hashes(), block.word_chars(), block.word_text()
    total = np.bincount(text, weights=chars, minlength=len(texts))
    found = {n: repeated(block, hashes, n) for n in RUN_LIMITS}
    shares = np.stack(
        [np.bincount(text, weights=chars * found[n][1], minlength=len(texts)) / np.maximum(total, 1) for n in RUN_LIMITS], axis=1
    )
    lines = np.array([line_repeats(t) for t in texts], dtype=np.int64).reshape(-1, 2)
    line_share = lines[:, 1] / np.maximum(block.per_text(~np.isin(block.bytes, [9, 10, 11, 12, 13, 32])), 1)
    return {
        "n_words": block.n_words,
        "word_chars": total.astype(np.int64),
        "n_symbols": block.per_text(_SYMBOLS[block.bytes]),
        "n_dup_lines": lines[:, 0],
        "n_repeat_words": np.bincount(text, weights=found[8][0], minlength=len(texts)).astype(np.int64),
        "line_share": line_share,
        "run_shares": list(shares),
        "repetitive": (shares > np.array(list(RUN_LIMITS.values()))).any(axis=1) | (line_share > LINE_LIMIT),
    }


def repetition_coverage(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``documents``: ``key`` and the columns of COVERAGE.

    A null text counts as empty: no words, nothing repeated, not repetitive.
    Equal rows give equal results; other columns are ignored; no rows give no rows.
    """
    rows = documents.select(documents[key].alias("key"), documents[text].alias("text"))
    schema = f"key {documents.schema[key].dataType.simpleString()}, {COVERAGE}"

    def measured(batches):
        for batch, texts in text_blocks(batches):
            columns = {"key": batch.column("key")} | measure(texts)
            yield pa.RecordBatch.from_pydict({k: pa.array(v) if isinstance(v, (np.ndarray, list)) else v for k, v in columns.items()})

    return rows.mapInArrow(measured, schema).withColumnRenamed("key", key)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word, symbol, line and repetition counts, and whether quality rules keep it.

    Short texts (under 20 words) and texts with over 30 % of their words in repeated
    runs of eight fail outright; the coverage limits judge the rest.
    """
    found = repetition_coverage(spark.read.parquet(f"{data_dir}/documents.parquet"))
    failed = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"
    return found.selectExpr(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        f"{failed} AS base_failed", f"NOT ({failed}) AND NOT repetitive AS kept", "line_share", "run_shares",
    )
