"""The Jaccard join against comparing all pairs."""

import random

import numpy as np
import pytest

from tillroll.llm import jaccard_join


def made_up_documents(seed=0):
    """Invented texts: families of copies with ever more edits, short ones, odd ones."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(400)]
    texts = [None, "", " \n\t", "one", "one", "ONE", "one two", "one two three", "One  two\nthree", "é É", "a b c d " * 4000]
    for length in (4, 9, 12, 25, 60, 150, 400):
        for _ in range(3):
            text = [rng.choice(words) for _ in range(length)]
            for _ in range(14):
                texts.append(" ".join(text))
                for _ in range(rng.choice([0, 1, 1, length // 60 + 1])):
                    text = text.copy()
                    text[rng.randrange(len(text))] = rng.choice(words)
    rng.shuffle(texts)
    return [(3 * k - 100, t, "x") for k, t in enumerate(texts)]


def all_pairs(rows, width, percent):
    sets = {}
    for doc_id, text, _ in rows:
        w = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    lowest = {i: i for i in sets}

    def find(i):
        while lowest[i] != i:
            i = lowest[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                lowest[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}


@pytest.mark.parametrize("width,percent,tile", [(3, 90, 4000), (5, 80, 4000), (3, 90, 5)])
def test_components_equal_all_pairs(spark, monkeypatch, width, percent, tile):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", tile)
    rows = made_up_documents(width + tile)
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.jaccard_components(docs, width, percent).collect()}
    assert got == all_pairs(rows, width, percent)


def test_empty_and_single(spark):
    docs = spark.createDataFrame([(1, "a b c d")], "doc_id long, text string")
    assert jaccard_join.jaccard_components(docs).collect() == [(1, 2, 1)]
    assert jaccard_join.jaccard_components(docs.limit(0)).count() == 0


@pytest.mark.parametrize("percent,common,extra", [(80, 4, (0, 1)), (80, 8, (1, 1)), (80, 12, (1, 2)), (90, 9, (0, 1)), (90, 18, (1, 1))])
def test_small_linked_sets_are_candidates(percent, common, extra):
    """100,000 made-up pairs right at the threshold: each shares the hash of a part."""
    rows, threshold = 100_000, jaccard_join.Threshold(percent)
    hashes = np.random.default_rng(common).integers(1, 1 << 63, (rows, common + sum(extra)), dtype=np.uint64)
    keys = []
    for own in (slice(common, common + extra[0]), slice(common + extra[0], None)):
        sets = np.sort(np.hstack([hashes[:, :common], hashes[:, own]]), axis=1)
        parts, owner = jaccard_join.part_hashes(sets.ravel(), np.arange(rows + 1) * sets.shape[1], threshold)
        keys.append((parts ^ owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), owner))
    met = keys[0][1][np.isin(keys[0][0], keys[1][0])]
    assert len(np.unique(met)) == rows
