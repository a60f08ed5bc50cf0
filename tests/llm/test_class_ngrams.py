"""The class model: exact counts, real probabilities, and gains on held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import class_ngrams


def made_up_texts(rows, seed=0):
    """Invented sentences of two languages whose words follow a fixed order of kinds."""
    rng = random.Random(seed)
    kinds = [[["".join(rng.choices(letters, k=5)) + ending for _ in range(60)] for ending in ("um", "ra", "ix")] for letters in ("abcde", "mnopq")]
    return [" ".join(rng.choice(kinds[k % 2][p % 3]) for p in range(rng.randrange(3, 60))) for k in range(rows)]


def test_exchange_finds_planted_classes():
    rng = np.random.default_rng(1)
    truth = np.arange(60) % 3
    pairs = np.where((truth[:, None] + 1) % 3 == truth[None, :], 20, 0) + rng.integers(0, 2, (60, 60))
    label = class_ngrams.exchange_clusters(pairs, classes=3)
    assert len({(t, c) for t, c in zip(truth, label)}) == 3


def test_counts_and_held_out_scores(spark):
    texts = [*made_up_texts(300), None, "", "THE end.", "the  END.", "x" * 60_000]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, words int").repartition(4)
    got = {r.doc_id: r for r in class_ngrams.score_texts(docs, F.col("doc_id") % 3 != 0).collect()}
    cut = [(t or "").encode().lower().split() + [None] for t in texts]
    counts = Counter(w for k, part in enumerate(cut) if k % 3 for w in part)
    total, kinds = sum(counts.values()), len(counts)
    assert len(got) == len(texts)
    for k, part in enumerate(cut):
        row = got[k]
        assert (row.n_tokens, row.train_tokens, row.n_known) == (len(part), total, sum(counts[w] > 0 for w in part))
        base = sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in part)
        assert row.base_score == pytest.approx(base)
    held_out = [got[k] for k in range(0, 300, 3)]
    assert sum(r.score for r in held_out) > 0.8 * sum(r.base_score for r in held_out)


def test_rare_words_are_classed_by_their_neighbours(spark):
    """Made-up words of one ending, too many to be frequent, stand in turn at two kinds of places."""
    rng = random.Random(5)
    kinds = [["".join(rng.choices("abcdefgh", k=7)) + "ing" for _ in range(600)] for _ in range(2)]
    rows = [(k, " ".join(rng.choice(kinds[p % 2]) for p in range(60))) for k in range(2500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = class_ngrams.score_texts(docs, F.col("doc_id") % 5 != 0).where("doc_id % 5 = 0").agg(F.sum("score"), F.sum("base_score")).first()
    # Knowing whose turn it is halves the choice at each of 60 words.
    assert got[0] - got[1] > 0.8 * math.log10(2) * 60 * 500


def test_next_word_probabilities_sum_to_one():
    rng = np.random.default_rng(2)
    labels = rng.integers(0, 4, 50)
    counts = rng.integers(1, 9, 50)
    tokens, words = (np.bincount(labels, w, 4) for w in (counts, None))
    model = class_ngrams.ClassModel(np.zeros(1, np.int64), np.zeros((4, 4)), tokens, words, 0.6, 0, 0)
    known = np.bincount(labels, 10 ** model.emission(counts, labels), 4)
    assert known + 10 ** model.emission(np.zeros(4, int), np.arange(4)) == pytest.approx(np.ones(4))


def test_without_training_rows_and_without_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = class_ngrams.score_texts(docs, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert class_ngrams.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_a_sweep_exchanges_rows_of_arrays_and_not_rows_of_words(spark):
    docs = spark.createDataFrame(list(enumerate(made_up_texts(300))), "doc_id long, text string").repartition(4)
    coded = class_ngrams.code_corpus(docs, F.lit(True)).persist()
    slices = coded.count()
    near = class_ngrams._neighbours(coded, lambda one: np.zeros(len(one["words"])), slices)
    even = np.ones((class_ngrams.CLASSES, class_ngrams.CLASSES))
    chosen = class_ngrams._choose(near, even, even).where("slice >= 0")
    assert near.count() <= slices**2 and chosen.count() <= slices**2
    words = coded.agg(F.sum(F.size("words"))).first()[0]
    assert chosen.agg(F.sum(F.size("places"))).first()[0] == words > slices**2
