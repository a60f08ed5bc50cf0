"""Compression distances: held-out accuracy on texts made here, and odd rows."""

import random

import numpy as np

from tillroll.llm import toxicity

# Invented words stand in for insults.
INSULTS = ["grubbelnose", "snarkfleck", "zwoddel", "plimpface"]


def made_up_texts(rows, seed=0):
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randrange(2, 10))) for _ in range(1500)]
    toxic = np.array([k % 4 == 0 for k in range(rows)])
    texts = []
    for bad in toxic:
        text = [rng.choice(words) for _ in range(rng.randrange(40, 400))]
        for _ in range(rng.randrange(2, 6) * bad):
            text.insert(rng.randrange(len(text)), rng.choice(INSULTS) + rng.choice(["", ",", "s"]))
        texts.append(" ".join(text))
    return texts, toxic


def test_held_out_accuracy():
    texts, toxic = made_up_texts(1200)
    learn = range(800)
    model = toxicity.fit_toxicity([texts[k] for k in learn if toxic[k]], [texts[k] for k in learn if not toxic[k]])
    verdict = model.score(texts[800:]) >= 0.7
    assert verdict[toxic[800:]].mean() > 0.95
    assert verdict[~toxic[800:]].mean() < 0.02


def test_an_insult_far_inside_a_long_text_counts():
    texts, toxic = made_up_texts(900, seed=1)
    model = toxicity.fit_toxicity([t for t, bad in zip(texts, toxic) if bad], [t for t, bad in zip(texts, toxic) if not bad])
    plain = " ".join(t for t, bad in zip(texts, toxic) if not bad)[:60_000]
    clean, spoilt = model.score([plain, plain + " " + " ".join(INSULTS * 3) + " " + plain[:5000]])
    assert spoilt > clean


def test_long_runs_are_cut_into_windows():
    parts = toxicity.windows(b"ab " + b"x" * 100)
    assert parts[0] == b"ab" and all(len(p) <= toxicity.WINDOW for p in parts)
    assert sum(map(len, parts[1:])) >= 100


def test_tables_with_odd_rows(spark):
    texts, toxic = made_up_texts(200)
    rows = [(k, t, "x") for k, t in enumerate(texts)] + [(200, None, "x"), (201, "", None), (201, "", None), (202, "y" * 90_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity_score string")
    labels = spark.createDataFrame([(k, int(b)) for k, b in enumerate(toxic)] + [(200, 1), (201, None)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).toPandas()
    assert len(scored) == len(rows) and scored.toxicity_score.between(0, 1).all()
    nothing = toxicity.train_toxicity(docs, labels.limit(0))
    assert (toxicity.score_toxicity(docs, nothing).toPandas().toxicity_score == 0).all()
    assert toxicity.score_toxicity(docs.limit(0), nothing).count() == 0
