"""Tree concatenation against the tokenizers library on whole texts."""

import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tillroll.llm import tree_bpe

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up fragments that meet every rule of the split pattern and cut characters apart.
FRAGMENTS = ["a", "the", "ing", "é", "漢", "🙂", "́", "'", "'s", " ", "  ", "\n", "\t", "\r\n", "7", "42", "!", "\x1c", "\xa0",
             "<|endoftext|>", "\x00"]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join))
def test_small_leaves_give_the_ids_of_one_call(library, text):
    encoder = tree_bpe.tree_encoder(open(VOCABULARY, encoding="utf-8").read(), 7)
    expected = library.encode(text, add_special_tokens=False).ids
    ids = encoder.encode(text)
    assert ids.tolist() == expected
    assert encoder.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_unsplit_runs(library):
    encoder = tree_bpe.tree_encoder(open(VOCABULARY, encoding="utf-8").read(), 50)
    for text in ("a" * 3001, "the" * 900, "é" * 777, "abcd" * 640 + "xyz", " " * 500, "漢字" * 300, "!?" * 400):
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_table_with_odd_rows(spark, library):
    rows = [(1, None, 5), (2, "", 5), (2, "twice", 5), (2, "twice", 5), (3, "word " * 9000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = tree_bpe.encoding_digests(tree_bpe.encode_and_decode(docs, VOCABULARY)).collect()
    expected = []
    for doc_id, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                         hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, got)) == sorted(expected)
    empty = tree_bpe.encode_and_decode(docs.limit(0), VOCABULARY)
    assert tree_bpe.encoding_digests(empty).count() == 0
