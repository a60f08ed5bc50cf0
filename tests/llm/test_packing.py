"""Packed sequences: every id in one piece, all limits kept, no padding."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm.packing import Limits, Packer, pack_texts, padded_sequences

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("limits", [Limits(64, 6, 64), Limits(64, 6, 20), Limits(64, 100, 64), Limits(1, 1, 1)])
@pytest.mark.parametrize("cut", [True, False])
def test_limits_hold_and_all_is_packed(limits, cut):
    random = np.random.default_rng(limits.loss_tokens)
    tokens = np.concatenate([random.integers(1, 90, 200), random.integers(1, 4, 200), [700, 64, 1]])
    prompts = np.minimum(random.integers(0, 40, len(tokens)), tokens - 1)
    packer = Packer(limits, cut)
    packer.add(np.arange(len(tokens)), tokens, prompts)
    pieces = list(packer.pack())
    sequences, examples = {}, {}
    for number, start, length, sequence, offset in pieces:
        sequences.setdefault(sequence, []).append((number, start, length, offset))
        examples.setdefault(number, []).append((start, length))
    for parts in sequences.values():
        assert [p[3] for p in parts] == [0, *np.cumsum([p[2] for p in parts])[:-1]]
        used = sum(p[2] for p in parts)
        loss = sum(max(start + length - max(start, prompts[n]), 0) for n, start, length, _ in parts)
        assert used <= limits.tokens and len(parts) <= limits.segments and loss <= limits.loss_tokens
        assert not cut or used & (used - 1) == 0
    for number, size in enumerate(tokens):
        parts = sorted(examples[number])
        assert [p[0] for p in parts] == [0, *np.cumsum([p[1] for p in parts])[:-1]]
        assert sum(p[1] for p in parts) == size
        fits = size <= limits.tokens and size - prompts[number] <= limits.loss_tokens
        assert cut or not fits or len(parts) == 1


def test_texts(spark):
    library = Tokenizer.from_file(VOCABULARY)
    library.no_truncation()
    library.no_padding()
    # Made-up texts: null, empty, very long, repeated rows and a null id.
    rows = [(1, None, "a", 0), (2, "", None, 0), (3, "word " * 9000, "b c", 0), (3, "same", "", 0), (3, "same", "", 0), (None, "No id.", "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, question string, offset int")
    for prompt in (None, "question"):
        packed = pack_texts(docs, VOCABULARY, Limits(tokens=512), prompt=prompt)
        pieces = packed.collect()
        found = {}
        for p in pieces:
            found.setdefault((p.doc_id, p.doc_tokens), []).append(p)
            assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        for doc_id, text, question, _ in set(rows):
            asked = library.encode(question or "", add_special_tokens=False).ids if prompt else []
            ids = [*asked, *library.encode(text or "", add_special_tokens=False).ids, 2]
            parts = sorted(found[doc_id, len(ids)], key=lambda p: p.start)
            copies = rows.count((doc_id, text, question, 0))
            assert sum(p.loss_tokens for p in parts) == copies * (len(ids) - len(asked))
            if copies == 1:
                assert sum((p.ids for p in parts), []) == ids
        whole = padded_sequences(packed, 512).collect()
        assert sum(sum(s.segment_lengths) for s in whole) == sum(len(p.ids) for p in pieces)
        assert all(len(s.ids) == sum(s.segment_lengths) for s in whole)


def test_sequences_without_cuts_are_padded(spark):
    docs = spark.createDataFrame([(1, "one two three four"), (2, "five")], "doc_id long, text string")
    whole = padded_sequences(pack_texts(docs.coalesce(1), VOCABULARY, Limits(tokens=16), cut=False), 16, pad_token=7).collect()
    assert [len(s.ids) for s in whole] == [16] and whole[0].ids[-9:] == [7] * 9 and whole[0].segment_lengths == [5, 2]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_texts(docs, VOCABULARY).count() == 0
