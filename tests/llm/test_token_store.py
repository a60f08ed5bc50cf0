"""The token store: exact round trips, block access, checksums and document order."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm import token_store

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("size,kinds", [(1, 1), (31, 2), (5000, 1), (70_001, 400), (200_000, 49_000)])
def test_blocks_round_trip(size, kinds):
    random = np.random.default_rng(size)
    ids = (random.zipf(1.3, size) % kinds).astype(np.uint32)
    segment = token_store.encode_blocks(ids) | {"n_tokens": size, "segment": 0, "shard": 0}
    assert np.array_equal(token_store.decode_blocks(segment), ids)
    blocks = len(segment["block_words"])
    middle = token_store.decode_blocks(segment, blocks // 2, blocks // 2 + 1)
    start = blocks // 2 * segment["block_tokens"]
    assert np.array_equal(middle, ids[start:start + segment["block_tokens"]])


def test_damage_is_found():
    ids = np.arange(5000, dtype=np.uint32) % 700
    segment = token_store.encode_blocks(ids) | {"n_tokens": 5000, "segment": 0, "shard": 0}
    words = bytearray(segment["words"])
    words[100] ^= 1  # made-up storage fault
    with pytest.raises(ValueError, match="checksum"):
        token_store.decode_blocks(segment | {"words": bytes(words)})


def test_store_equals_the_library(spark, tmp_path):
    library = Tokenizer.from_file(VOCABULARY)
    library.no_truncation()
    library.no_padding()
    # Made-up texts: accents composed and decomposed, controls, special tokens as text.
    texts = [None, "", "The  QUICK\tbrown été ÉTÉ é", "a\x1cb", "<|endoftext|> x", "\x00", "word " * 30_000, "same", "same"]
    rows = [(100 - k, t, k, "x") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int, words string")
    token_store.write_tokens(docs, VOCABULARY, str(tmp_path / "store"), segment_tokens=10)
    got = token_store.read_tokens(spark, str(tmp_path / "store")).orderBy("doc_id").collect()
    start = 0
    for row, (doc_id, text, *_) in zip(got, sorted(rows)):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc_id, start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert len(got) == len(rows)


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_store.write_tokens(docs, VOCABULARY, str(tmp_path / "store"))
    assert token_store.read_tokens(spark, str(tmp_path / "store")).count() == 0
