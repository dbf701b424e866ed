"""Words, word hashes and n-gram hashes of many texts at once, in NumPy.

A word is a run of characters other than the ASCII white space (space, tab,
line feed, vertical tab, form feed, carriage return).  Texts are handled as one
UTF-8 buffer, so the work per text is array arithmetic, not a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_CHARS = 1_000_000
"""Characters of text worked on at once; a longer text is a block of its own."""

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_AS_IS = np.arange(256, dtype=np.uint8)
LOWER = _AS_IS.copy()
"""Byte table: A-Z to a-z."""
LOWER[65:91] += 32
PLAIN = LOWER.copy()
"""Byte table: also ASCII punctuation to spaces, so words have letters and digits only."""
PLAIN[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUE = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)) ^ np.uint64(0xA5A5A5A5)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut record batches into runs of rows of about BLOCK_CHARS characters; null texts become empty."""
    for batch in batches:
        texts = [t or "" for t in batch.column(column).to_pylist()]
        start = size = 0
        for i, text in enumerate(texts):
            if size and size + len(text) > BLOCK_CHARS:
                yield batch.slice(start, i - start), texts[start:i]
                start, size = i, 0
            size += len(text) + 1
        if start < len(texts):
            yield batch.slice(start), texts[start:]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection, so equal only for equal input)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class WordBlock:
    """The words of some texts: where each starts and ends in the buffer, its text, and its 64-bit hash.

    ``table`` gives for each byte the one to read it as.
    """

    def __init__(self, texts: list[str], table: np.ndarray = _AS_IS):
        encoded = [t.encode("utf-8", "replace") for t in texts]
        self.bytes = table[np.frombuffer(b"\n" + b"\n".join(encoded) + b"\n", dtype=np.uint8)]
        lengths = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
        self.text_start = 1 + np.concatenate([[0], np.cumsum(lengths + 1)])
        white = _WHITE[self.bytes]
        edges = np.flatnonzero(white[1:] != white[:-1]) + 1
        self.start, self.end = edges[0::2], edges[1::2]
        self.first = np.searchsorted(self.start, self.text_start)
        self.n_words = np.diff(self.first)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.text_start[1:] - 1] - total[self.text_start[:-1]]

    def word_chars(self) -> np.ndarray:
        """Code points of each word (bytes that continue a character are not counted)."""
        total = np.concatenate([[0], np.cumsum((self.bytes & 0xC0) != 0x80, dtype=np.int64)])
        return total[self.end] - total[self.start]

    def word_text(self) -> np.ndarray:
        """For every word, the number of the text that holds it."""
        return np.repeat(np.arange(len(self.n_words)), self.n_words)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        if not len(self.start):
            return np.zeros(0, dtype=np.uint64)
        length = self.end - self.start
        shift = np.cumsum(length) - length
        place = np.arange(length.sum()) - np.repeat(shift, length)
        power = np.cumprod(np.full(int(length.max()), _BASE, dtype=np.uint64))
        inside = self.bytes[place + np.repeat(self.start, length)]
        return mix(np.add.reduceat(_BYTE_VALUE[inside] * power[place], shift))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive word hashes; empty when there are fewer."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        out = out * _BASE + words[k : k + count]
    return mix(out)
