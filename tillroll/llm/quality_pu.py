"""Text quality from positive and unlabelled examples.

Trusted texts are known, bad ones need not be: the classifier sees good texts,
unlabelled texts and the share of good texts among the latter (the class
prior).  A small network is trained on the non-negative unbiased risk: what the
unlabelled texts cost as negatives, less what the good ones among them would
cost, never below zero.  Its features are shares of character and word kinds,
so that a score depends on the whole text and not on its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.folds import sample_ids
from tillroll.llm.text_arrays import mix, text_buffer, text_slices, words_of

SAMPLE_ROWS = 15_000
HIDDEN = 24
STEPS = 3000
BATCH = 512

# Kinds of bytes: each ASCII punctuation mark is its own; letters, digits, white
# space, control characters and the halves of many-byte characters share one each.
_KIND = np.zeros(256, np.int64)
_marks = [b for b in range(33, 127) if not chr(b).isalnum()]
_KIND[_marks] = np.arange(8, 8 + len(_marks))
_KIND[97:123], _KIND[65:91], _KIND[48:58] = 1, 2, 3
_KIND[[32, 9, 11, 12]], _KIND[[10, 13]] = 4, 5
_KIND[128:160], _KIND[160:192], _KIND[192:] = 6, 7, 8 + len(_marks)
KINDS = 9 + len(_marks)
LENGTHS = 12


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of features per text."""
    rows, sizes = len(offsets) - 1, np.diff(offsets)
    kinds = np.bincount(np.repeat(np.arange(rows) * KINDS, sizes) + _KIND[data], minlength=rows * KINDS)
    words = words_of(data, offsets)
    counts, owner = np.diff(words.ptr), words.owners()
    lengths = np.minimum(words.ends - words.starts, LENGTHS) - 1
    spread = np.bincount(owner * LENGTHS + lengths, minlength=rows * LENGTHS).reshape(rows, LENGTHS)
    same = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    repeats = np.bincount(owner[1:][same], minlength=rows)
    _, first = np.unique(mix(words.hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    distinct = np.bincount(owner[first], minlength=rows)
    per_word = np.maximum(counts, 1)[:, None]
    return np.hstack([
        np.sqrt(kinds.reshape(rows, KINDS) / np.maximum(sizes, 1)[:, None]),
        np.sqrt(spread / per_word),
        np.sqrt(np.stack([repeats, distinct], axis=1) / per_word),
        np.log1p(counts)[:, None] / 10,
    ])


def _softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, x)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class QualityModel:
    """A network of one hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    shift: float = 0.0
    slope: float = 1.0

    def _layers(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w, b, v, c = self.weights
        hidden = np.tanh(x @ w + b)
        return hidden, hidden @ v + c

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability that each text is good."""
        return _sigmoid(self.slope * self._margins(features) + self.shift)

    def _margins(self, features: np.ndarray) -> np.ndarray:
        return self._layers(np.clip((features - self.mean) / self.scale, -8, 8))[1]

    def calibrate(self, good: np.ndarray, unlabelled: np.ndarray, prior: float) -> None:
        """Put even odds between the two classes, nearer to the good one.

        The good side starts at the lowest half hundredth of trusted texts; the
        bad side is the middle of the share of unlabelled texts that the prior
        calls bad.  Classes that overlap keep the odds of the network.
        """
        high = np.quantile(self._margins(good), 0.005)
        low = np.quantile(self._margins(unlabelled), (1 - prior) / 2)
        if high > low:
            self.slope = 8 / (high - low)
            self.shift = -self.slope * (high - 0.25 * (high - low))


def fit_pu(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = STEPS, seed: int = 7) -> QualityModel:
    """Minimise the non-negative risk by Adam steps on mini-batches."""
    rng = np.random.default_rng(seed)
    mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 0.01
    raw = good, unlabelled
    good, unlabelled = (np.clip((x - mean) / scale, -8, 8) for x in (good, unlabelled))
    width = good.shape[1]
    weights = [rng.normal(0, width ** -0.5, (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    model = QualityModel(mean, scale, weights)
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        p, u = good[rng.integers(len(good), size=BATCH)], unlabelled[rng.integers(len(unlabelled), size=BATCH)]
        x = np.vstack([p, u])
        hidden, out = model._layers(x)
        out_p, out_u = out[:BATCH], out[BATCH:]
        negative = _softplus(out_u).mean() - prior * _softplus(out_p).mean()
        if negative >= 0:
            slope_p, slope_u = np.full(BATCH, -prior), _sigmoid(out_u)
        else:  # undo the overfitting instead of following it
            slope_p, slope_u = prior * _sigmoid(out_p), -_sigmoid(out_u)
        slope = np.concatenate([slope_p, slope_u]) / BATCH
        back = np.outer(slope, weights[2]) * (1 - hidden ** 2)
        slopes = [x.T @ back + 1e-4 * weights[0], back.sum(axis=0), hidden.T @ slope + 1e-4 * weights[2], slope.sum(keepdims=True)]
        rate = 0.005 * (1 - step / (steps + 1))
        for w, g, m, v in zip(weights, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    model.calibrate(*raw, prior)
    return model


def _features(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = text_features(*text_buffer(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("good"), pa.array(list(rows), pa.list_(pa.float64()))], ["good", "features"]
            )

    return docs.select("good", "text").mapInArrow(run, "good boolean, features array<double>")


def train_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """Fit on at most ``sample_rows`` good texts and as many unlabelled ones.

    ``labels`` has doc_id and quality (1 good, 0 bad, null unknown); the prior is
    the share of good ones among its known rows.  Texts of bad rows are never
    looked up.  Returns None where no good text or no document exists.
    """
    known = labels.where("quality is not null")
    prior = known.agg(F.avg("quality")).first()[0]
    if not prior:
        return None
    good = sample_ids(known.where("quality = 1").select("doc_id").distinct(), sample_rows)
    anyone = sample_ids(docs.select("doc_id").where("doc_id is not null"), sample_rows, salt=1)
    chosen = good.withColumn("good", F.lit(True)).union(anyone.withColumn("good", F.lit(False)))
    rows = _features(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).toPandas()
    sides = [np.array(rows.features[rows.good == side].tolist()) for side in (True, False)]
    if not all(len(side) for side in sides):
        return None
    return fit_pu(*sides, min(float(prior), 0.99))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Score every whole text: all columns of ``docs`` and ``quality_score``, 0 to 1.

    ``docs`` has a text column; a null text counts as empty.  A column named
    quality_score is replaced.  Without a model every score is 1: nothing is
    known against any text.
    """
    docs = docs.select([c for c in docs.columns if c != "quality_score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            scores = model.score(text_features(*text_buffer(batch.column("text")))) if model else np.ones(len(batch))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "quality_score"])

    schema = T.StructType([*docs.schema.fields, T.StructField("quality_score", T.DoubleType())])
    return docs.mapInArrow(run, schema)
