"""Token counts that follow edits without counting the whole text again.

A text is split into pre-tokens (the pieces that a byte-pair tokenizer never joins) and
their token counts are summed in a segment tree whose leaves are short runs of
pre-tokens.  An edit is found by descending the tree; only the leaves it touches, and as
much text beside them as the split depends on, are encoded again, and the sums on the
path to the root are updated.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from ashpanel.llm.text import text_blocks

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
"""The split pattern of the vocabulary files that this module reads."""
LEAF = 64
"""Pre-tokens in a leaf when a text is first counted."""
REMEMBERED = 300_000
"""Pre-tokens whose counts a worker remembers before it starts afresh."""

_split = regex.compile(PATTERN).findall


class PieceCounts(dict):
    """Tokens of each pre-token, encoded when first asked for."""

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[piece] = count = len(self._encode(piece))
        return count


class TokenTree:
    """Token and character sums over the leaves of one text."""

    def __init__(self, text: str, count: Callable[[str], int]):
        self.count, self.encoded = count, 0
        self._build(_split(text))

    def _build(self, pieces: list[str]) -> None:
        self.leaves = ["".join(pieces[i : i + LEAF]) for i in range(0, len(pieces), LEAF)] or [""]
        self.width = 1 << (len(self.leaves) - 1).bit_length()
        tokens = list(map(self.count, pieces))
        self.sums = np.zeros((2 * self.width, 2), dtype=np.int64)
        for i, leaf in enumerate(self.leaves):
            self.sums[self.width + i] = len(leaf), sum(tokens[i * LEAF : (i + 1) * LEAF])
        level = self.width
        while level > 1:
            self.sums[level // 2 : level] = self.sums[level : 2 * level].reshape(-1, 2, 2).sum(axis=1)
            level //= 2

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    @property
    def text(self) -> str:
        return "".join(self.leaves)

    def _leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place``, and where the leaf starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if place >= start + self.sums[node, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return min(node - self.width, len(self.leaves) - 1), start

    def _set(self, leaf: int, text: str, tokens: int) -> None:
        self.leaves[leaf] = text
        node = leaf + self.width
        change = np.array([len(text), tokens]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def edit(self, at: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters from ``at`` on; places past the end mean the end."""
        size = int(self.sums[1, 0])
        at = min(max(at, 0), size)
        end = min(at + max(removed, 0), size)
        # the split before a leaf depends on what follows up to the first character that is not white space
        first, start = self._leaf_at(max(at - 1, 0))
        first, start = (first, start) if start <= at else (first, at)
        while first and not self.leaves[first][: at - start].strip():
            first -= 1
            start -= len(self.leaves[first])
        last, last_start = self._leaf_at(max(end - 1, at - 1, 0))
        last = max(last, first)
        old = "".join(self.leaves[first : last + 1])
        new = old[: at - start] + inserted + old[end - start :]
        while True:
            # the region is whole when a pre-token ends where it ends, whatever the text after it
            after = last + 1
            following = ""
            while after < len(self.leaves) and not following.strip():
                following += self.leaves[after]
                after += 1
            pieces, length, n = _split(new + following), 0, 0
            while length < len(new):
                length += len(pieces[n])
                n += 1
            if length == len(new):
                break
            last += 1
            new += self.leaves[last]
        self.encoded += n
        tokens = list(map(self.count, pieces[:n]))
        if n > 8 * LEAF * (last - first + 1):
            self.leaves[first : last + 1] = [new]
            self._build(_split(self.text))
            return
        # deal the pieces out to the leaves that held the region
        share = -(-n // (last - first + 1))
        for k in range(last - first + 1):
            part = slice(k * share, min((k + 1) * share, n))
            self._set(first + k, "".join(pieces[part]), sum(tokens[part]))


@cache
def _piece_counts(ranks_name: str) -> PieceCounts:
    return PieceCounts(SparkFiles.get(ranks_name))


def count_tokens(documents: DataFrame, ranks_file: str) -> DataFrame:
    """doc_id, n_tokens, n_tokens_edited, n_pieces_encoded for every row of ``documents``.

    ``documents`` has doc_id, text and edits, an array of structs (at, removed, inserted)
    that are applied in order; places count code points of the text as edited so far.
    ``n_pieces_encoded`` is how many pre-tokens the edits made necessary to encode again.
    ``ranks_file`` is a vocabulary of base64 tokens and ranks; Spark sends it to the
    executors.  A null text is empty, null edits are none, and null fields of an edit are
    0 and ''.  Other columns are ignored; no rows give no rows.
    """
    documents.sparkSession.sparkContext.addFile(ranks_file)
    name = ranks_file.rstrip("/").rsplit("/", 1)[-1]
    key = documents.schema["doc_id"].dataType.simpleString()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _piece_counts(name).__getitem__
        for batch, texts in text_blocks(batches):
            rows = []
            for text, edits in zip(texts, batch.column("edits").to_pylist(), strict=True):
                tree = TokenTree(text, count)
                before = tree.tokens
                for edit in edits or ():
                    if edit:
                        tree.edit(edit["at"] or 0, edit["removed"] or 0, edit["inserted"] or "")
                rows.append((before, tree.tokens, tree.encoded))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_tokens", "n_tokens_edited", "n_pieces_encoded"])

    schema = f"doc_id {key}, n_tokens long, n_tokens_edited long, n_pieces_encoded long"
    return documents.select("doc_id", "text", "edits").mapInArrow(counted, schema)
