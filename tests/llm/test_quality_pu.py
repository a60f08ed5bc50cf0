"""The quality classifier: accuracy on held-out rows of texts made here, and odd rows."""

import random

import numpy as np
import pyarrow as pa

from tillroll.llm import quality_pu
from tillroll.llm.text_arrays import text_buffer


def made_up_texts(rows, seed=0):
    """Invented prose, about a quarter of it spoilt by repeats, capitals or symbols."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randrange(1, 9))) for _ in range(800)]
    texts, good = [], []
    for _ in range(rows):
        text = [rng.choice(words) for _ in range(rng.randrange(30, 200))]
        kind = rng.randrange(12)
        if kind == 0:
            text = [w for w in text[::10] for _ in range(10)]
        elif kind == 1:
            text = [w.upper() + "!!" for w in text]
        elif kind == 2:
            text = [w + "$%" for w in text]
        texts.append(" ".join(text))
        good.append(int(kind > 2))
    return texts, np.array(good)


def test_held_out_accuracy():
    texts, good = made_up_texts(3000)
    features = quality_pu.text_features(*text_buffer(pa.array(texts)))
    learn = np.arange(3000) < 2000
    model = quality_pu.fit_pu(features[learn & (good == 1)][:700], features[learn], good[learn].mean(), steps=1500)
    verdict = model.score(features[~learn]) >= 0.3
    assert verdict[good[~learn] == 1].mean() > 0.98
    assert verdict[good[~learn] == 0].mean() < 0.1


def test_tables_with_odd_rows(spark):
    texts, good = made_up_texts(300)
    rows = [(k, t, 1.5) for k, t in enumerate(texts)] + [(300, None, None), (301, "", None), (301, "", None), (None, "x " * 50_000, 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality_score double")
    labels = spark.createDataFrame([(k, int(g)) for k, g in enumerate(good)] + [(301, None)], "doc_id long, quality int")
    model = quality_pu.train_quality(docs, labels)
    scored = quality_pu.score_quality(docs, model).toPandas()
    assert len(scored) == len(rows) and list(scored.columns) == ["doc_id", "text", "quality_score"]
    assert scored.quality_score.between(0, 1).all()
    assert quality_pu.train_quality(docs, labels.limit(0)) is None
    assert quality_pu.train_quality(docs.limit(0), labels) is None
    assert quality_pu.score_quality(docs, None).toPandas().quality_score.eq(1).sum() == len(rows)
    assert quality_pu.score_quality(docs.limit(0), model).count() == 0
