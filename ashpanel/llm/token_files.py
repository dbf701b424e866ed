"""Token ids of documents in ORC files, in the order of their ids.

Each file is a shard of consecutive documents.  A row holds at most BLOCK token ids, so a
reader's memory does not grow with the longest text.  ORC packs the integers in runs, and
keeps ranges and Bloom filters of ``doc_id`` for every few thousand rows: a look-up of some
documents skips the rest of the file, and a full read deals the stripes out to tasks.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ashpanel.llm.text import text_blocks
from ashpanel.storage import run_id, table_location

BLOCK = 2048
"""Token ids in a row at most."""
END_ID = 1
"""Stands after the last token of every document."""
REMEMBERED, REMEMBERED_CHARS = 500_000, 40
"""Words whose ids a worker remembers before it starts afresh, and the longest of them."""
ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "2000",
    "orc.stripe.size": str(64 << 20),
}


# Latin letters (but for U+0130, which two characters replace in lower case), then punctuation (but for apostrophes).
LATIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-\u012f\u0131-\u024f]+)([!-&(-/:-@\[-`{-~]*)").fullmatch


class WordIds(dict):
    """The token ids of each word as little-endian 32-bit integers, encoded when first asked for.

    Only for tokenizers that drop white space and case, and part letters from other
    characters: then no token reaches over these places, and the ids of a text are those of
    its words.  Runs of Latin letters go straight to the tokenizer's model, which takes a
    quarter of the time.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # in a text, the strings of control tokens are ordinary text
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        if self._encode("It, IS") != self._encode("it") + self._encode(",") + self._encode("is"):
            raise ValueError(f"{tokenizer_file} minds case, or has tokens that reach over white space or punctuation")
        # each letter as the model sees it, after the tokenizer's own normalisation
        normal, parts = self.tokenizer.normalizer.normalize_str, self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.letters = {i: parts(normal(chr(i)))[0][0] for i in range(0x250) if LATIN_WORD(chr(i))}

    def _encode(self, word: str) -> bytes:
        return array("i", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        latin = LATIN_WORD(word)
        lower = latin and latin[1].lower()
        if not latin:
            ids = self._encode(word)
        elif word == lower:
            ids = array("i", [token.id for token in self.model.tokenize(word.translate(self.letters))]).tobytes()
        else:
            ids = self[lower] + (self[latin[2]] if latin[2] else b"")
        if len(word) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@cache
def _word_ids(tokenizer_name: str) -> WordIds:
    return WordIds(SparkFiles.get(tokenizer_name))


def write_token_files(documents: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID) -> None:
    """Encode the whole texts of ``documents`` and write their ids to the new ``folder``.

    The rows are in ascending order of ``doc_id`` (null first; documents that share
    one by a hash of their text), over all files together.  A null text is empty and gives ``end_id`` alone; repeated rows are
    written as often as they occur; other columns are left out; no rows give no ids.
    Spark sends ``tokenizer_file`` to the executors.

    Columns: doc_id; shard; start, the shard's ids before the document; block, the row's
    number within the document; n_ids; ids.
    """
    documents.sparkSession.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)
    end = np.array([end_id], dtype="<i4").tobytes()
    order = ["doc_id", "text_hash"]
    # with the hash, documents that share an id need not share a task
    ordered = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).repartitionByRange(*order)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shard, written = _word_ids(name), TaskContext.get().partitionId(), 0
        for batch, texts in text_blocks(batches):
            ids = [words.of_text(text) + end for text in texts]
            size = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
            start = written + np.cumsum(size) - size
            written += int(size.sum())
            blocks = -(-size // BLOCK)
            document = np.repeat(np.arange(len(ids)), blocks)
            block = np.arange(len(document)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            n_ids = np.minimum(BLOCK, size[document] - BLOCK * block)
            places = np.concatenate([[0], np.cumsum(n_ids)])
            columns = [
                batch.column("doc_id").take(pa.array(document)),
                pa.array(np.full(len(document), shard, dtype=np.int32)),
                pa.array(start[document]),
                pa.array(block.astype(np.int32)),
                pa.array(n_ids.astype(np.int32)),
                pa.ListArray.from_arrays(places.astype(np.int32), np.frombuffer(b"".join(ids), dtype="<i4")),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "shard", "start", "block", "n_ids", "ids"])

    key = documents.schema["doc_id"].dataType.simpleString()
    rows = ordered.sortWithinPartitions(*order, "text").mapInArrow(
        encoded, f"doc_id {key}, shard int, start long, block int, n_ids int, ids array<int>"
    )
    rows.write.options(**ORC_OPTIONS).orc(folder)


def read_token_files(spark: SparkSession, folder: str, doc_ids: Iterable | None = None) -> DataFrame:
    """The rows of a folder of token files; with ``doc_ids``, those of these documents only.

    The files' ranges and Bloom filters of ``doc_id`` tell which parts need not be read.
    """
    rows = spark.read.orc(folder)
    return rows if doc_ids is None else rows.where(F.col("doc_id").isin(list(doc_ids)))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        places = 4 * ids.offsets.to_numpy()
        data = memoryview(np.ascontiguousarray(ids.values.to_numpy(), dtype="<i4")).cast("B")
        crc = [zlib.crc32(data[a:b]) for a, b in zip(places, places[1:])]
        names = ["doc_id", "shard", "start", "block", "n_ids"]
        yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(crc, pa.int64())], names=[*names, "crc"])


def _joined_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The checksum of a document's ids from those of its blocks."""
    zeros = bytes(4 * BLOCK)
    for batch in batches:
        joined = []
        for blocks in batch.column("blocks").to_pylist():
            crc = blocks[0]["crc"]
            for block in blocks[1:]:
                # a checksum is linear in where it starts, so zeros show what the earlier part adds
                after = zeros[: 4 * block["n_ids"]]
                crc = block["crc"] ^ zlib.crc32(after, crc) ^ zlib.crc32(after)
            joined.append(crc)
        names = ["doc_id", "shard", "start", "n_tokens"]
        yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(joined, pa.int64())], names=[*names, "ids_crc32"])


def token_file_digests(files: DataFrame) -> DataFrame:
    """Per document of all token files of a folder: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it, in all shards; ``ids_crc32`` is
    the checksum of its ids as little-endian 32-bit integers.
    """
    key = files.schema["doc_id"].dataType.simpleString()
    # one row per file; only this column of the files is read for it
    shards = files.groupBy("shard").agg(F.sum("n_ids").alias("shard_ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("shard_ids").over(before), F.lit(0)).alias("earlier"))
    blocks = files.mapInArrow(_checksums, f"doc_id {key}, shard int, start long, block int, n_ids int, crc long")
    documents = blocks.groupBy("shard", "start").agg(
        F.first("doc_id").alias("doc_id"),
        F.sum("n_ids").alias("n_tokens"),
        F.array_sort(F.collect_list(F.struct("block", "n_ids", "crc"))).alias("blocks"),
    )
    joined = documents.mapInArrow(_joined_checksums, f"doc_id {key}, shard int, start long, n_tokens long, ids_crc32 long")
    return joined.join(shards, "shard").select("doc_id", (F.col("start") + F.col("earlier")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token ids of ``documents`` to files and describe each document as read back from them.

    ``tokenizer_file`` defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = f"{table_location(spark, 'token_files', data_dir)}/run={run_id()}"
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file, folder)
    return token_file_digests(read_token_files(spark, folder))
