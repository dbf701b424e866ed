import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ashpanel.llm.token_files import BLOCK, END_ID, WordIds, document_token_files, read_token_files, token_file_digests, write_token_files

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]


def expected(rows, encode):
    """Digests of ordered (doc_id, text) rows, by encoding each text on its own."""
    out, start = [], 0
    for doc_id, text in rows:
        ids = encode(text)
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    return out


def test_ids_of_words_are_the_ids_of_the_text(encode):
    words, draw = WordIds(VOCABULARY), random.Random(5)
    parts = ["House", "ƻ", "Él.,", "ÇA?", "ǅ", "ß", "µ", ".", " ", "  ", "\n", "\t", "'", "'s", "12", "!", "é", "é", "̈", "\x1c", " ", " ", "Σ", "İ", "<|endoftext|>", "中文", "👍🏽", "s"]
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=draw.randrange(12)))
        assert np.frombuffer(words.of_text(text), dtype="<i4").tolist() == encode(text)[:-1], text


# made-up rows: null and empty texts, texts over several blocks, a repeated row, a null id, a clashing column
def test_files_give_back_every_id(spark, scratch, encode):
    rows = [(i * 7 % 50, f"Text {i} says it is number {i * i}.") for i in range(50)]
    rows += [(60, None), (61, ""), (62, "word " * (3 * BLOCK) + "end"), (63, "a " * (BLOCK - 1)), (5, "Other text"), (None, "No id"), (61, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("start", F.lit("x")).repartition(5)
    write_token_files(frame, VOCABULARY, f"{scratch}/files")
    files = read_token_files(spark, f"{scratch}/files")
    found = [tuple(r) for r in token_file_digests(files).select("doc_id", "start", "n_tokens", "ids_crc32").collect()]
    ordered = frame.orderBy("doc_id", F.xxhash64("text")).select("doc_id", "text").collect()
    assert sorted(found, key=lambda r: r[1]) == expected(ordered, encode)
    assert files.agg(F.max(F.size("ids"))).first()[0] == BLOCK

    some = read_token_files(spark, f"{scratch}/files", [62, 3])
    ids = {}
    for r in some.orderBy("doc_id", "block").collect():
        ids.setdefault(r.doc_id, []).extend(r.ids)
    assert ids == {d: encode(t) for d, t in rows if d in (62, 3)}
    assert "PushedFilters: [In(doc_id" in some._jdf.queryExecution().toString()

    write_token_files(frame.limit(0), VOCABULARY, f"{scratch}/none")
    assert token_file_digests(spark.read.schema(files.schema).orc(f"{scratch}/none")).count() == 0


def test_all_documents(spark, small_dir, encode):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    found = sorted(tuple(r) for r in document_token_files(spark, small_dir).collect())
    assert found == expected(sorted(rows), encode)
