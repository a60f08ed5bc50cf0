"""Leaked benchmark items: retrieval against full scores, and planted passages."""

import random

import numpy as np
import pyarrow as pa

from tillroll.llm import decontamination
from tillroll.llm.text_arrays import text_buffer


def made_up(rng, words, size):
    return " ".join(rng.choice(words) for _ in range(size))


def made_up_items(seed=0, items=150):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefg", k=4)) for _ in range(900)] + ["the", "of", "and"] * 250
    texts = [made_up(rng, words, rng.randrange(12, 50)) + "? " + made_up(rng, words, rng.randrange(1, 9)) for _ in range(items)]
    return rng, words, list(enumerate(texts))


def test_pruned_retrieval_equals_all_scores():
    rng, words, items = made_up_items()
    index = decontamination.ItemIndex(items, score_share=0.15)
    for _ in range(200):
        terms = np.unique([rng.randrange(len(index.terms)) for _ in range(60)])
        scores = np.zeros(len(items))
        for t in terms:
            for spot in range(index.first[t], index.first[t + 1]):
                scores[index.item[spot]] += index.impact[spot]
        assert {k for k, _ in index.retrieve(terms)} == set(np.flatnonzero(scores >= index.needed - 1e-9))


def test_planted_items_are_found_and_clean_texts_are_not():
    rng, words, items = made_up_items(1)
    index = decontamination.ItemIndex(items)
    texts, planted = [], []
    for k in range(300):
        text = made_up(rng, words, rng.randrange(0, 900)).split()
        item = items[k % len(items)] if k % 3 == 0 else None
        if item:
            text.insert(rng.randrange(len(text) + 1), item[1].upper())
        texts.append(" ".join(text))
        planted.append({item[0]} if item else set())
    found = index.leaks(*text_buffer(pa.array(texts)))
    assert [set(f) for f in found] == planted


def test_marks_at_word_edges_do_not_hide_an_item():
    """Made-up items with answers of one word, copied whole with marks glued to them."""
    rng, words, _ = made_up_items(3, 0)
    items = [(k, made_up(rng, words, 20) + "? " + rng.choice(words) + "." * (k % 2)) for k in range(40)]
    index = decontamination.ItemIndex(items)
    around = [("", ".***"), ("", "&&&"), ("\u201c", "\u201d"), ("\u00ab", "\u3002"), ("(", ")")]
    texts = [made_up(rng, words, 50) + " " + text.join(around[k % 5]) + " " * (k % 3) for k, text in items]
    found = index.leaks(*text_buffer(pa.array(texts)))
    assert [set(f) for f in found] == [{k} for k, _ in items]


def test_words_without_edge_marks():
    texts = ["(a.b) *** c!", "!", "?d", "e\u2026 \u00e9t\u00e9\u00bb", "", "."]
    plain = ["a.b *** c", "!", "d", "e \u00e9t\u00e9", "", "."]
    got, expected = (decontamination.bare_words(*text_buffer(pa.array(t))) for t in (texts, plain))
    assert got.hashes.tolist() == expected.hashes.tolist() == decontamination.words_of(*text_buffer(pa.array(plain))).hashes.tolist()
    assert got.ptr.tolist() == [0, 3, 4, 5, 7, 7, 8]


def test_tables_with_odd_rows(spark):
    rng, words, items = made_up_items(2, 20)
    benchmark = spark.createDataFrame([*items, items[0], (99, None), (98, ""), (97, "alone")], "item_id long, text string")
    rows = [(1, items[3][1], 0), (1, items[3][1], 0), (2, None, 0), (3, "", None), (4, made_up(rng, words, 30_000) + " " + items[5][1], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, leaks int")
    got = decontamination.mark_leaks(docs, benchmark.where("item_id != 97")).toPandas()
    assert [[leak["item_id"] for leak in leaks] for leaks in got.leaks] == [[3], [3], [], [], [5]]
    none = decontamination.mark_leaks(docs, benchmark.limit(0)).toPandas()
    assert len(none) == 5 and not none.leaks.map(len).any()
