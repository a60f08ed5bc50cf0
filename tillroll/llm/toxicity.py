"""Toxic texts by compression distance.

Two zstandard dictionaries are trained, one on toxic text and one on ordinary
text.  A window of a text is toxic as far as the toxic dictionary shortens it
more than the ordinary dictionary does, and more than none does.  Windows are
words, longer runs being cut into overlapping parts, because one insult in a
long text is enough.  Thresholds on a text's largest and most frequent
distances are calibrated on labelled texts that the dictionaries have not seen.

Toxic texts consist mostly of ordinary words.  So zstandard trains their
dictionary on the words that begin or end in a way common in toxic and rare in ordinary
texts; whole families of invented spellings are caught by what they share.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.folds import sample_ids
from tillroll.llm.text_arrays import text_slices

TOXIC_ROWS = 2000
ORDINARY_ROWS = 4000
SAMPLE_TEXT_BYTES = 65_536
ORDINARY_BYTES = 16_384
TOXIC_BYTES = 65_536
SAMPLE_WORDS = 4
ENDING = 5
WINDOW, STEP = 48, 32
CACHE_WORDS = 100_000

# Every window is followed by these bytes, which all dictionaries end with:
# zstandard leaves inputs of a few bytes uncompressed and searches no match in
# the last eight.  They are never part of valid UTF-8 text.
FRAME = bytes(range(128, 152))


def windows(text: bytes) -> list[bytes]:
    """The words of a lower-case text; long ones as overlapping parts."""
    words = text.split()
    if len(text) > WINDOW and max(map(len, words), default=0) > WINDOW:
        return [w[k:k + WINDOW] for w in words for k in range(0, max(1, len(w) - WINDOW + STEP), STEP)]
    return words


def _endings(word: bytes) -> tuple[bytes, bytes]:
    return b" " + word[:ENDING - 1], word[1 - ENDING:] + b" "


def telling_words(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """Words of toxic texts whose beginning or ending ordinary texts hardly have.

    Returned with repeats, one for each text that has the word.
    """
    marks = b"!\"#$%&'()*+,-./:;<=>?@[]^_`{|}~"
    bags = [[{w.strip(marks) for w in windows(t)} for t in side] for side in (toxic, ordinary)]
    counts = [Counter(e for bag in side for e in {e for w in bag if len(w) >= ENDING - 1 for e in _endings(w)}) for side in bags]
    telling = set()
    for ending, seen in counts[0].items():
        chance = (counts[1][ending] + 1) / len(ordinary) * len(toxic)
        if seen >= max(3, 8 * chance, chance + 4 * chance ** 0.5 + 2):
            telling.add(ending)
    return [w for bag in bags[0] for w in bag if len(w) >= ENDING - 1 and not telling.isdisjoint(_endings(w))]


def ordinary_dictionary(ordinary: list[bytes]) -> bytes:
    """A trained dictionary of ordinary text; empty if there is too little of it."""
    samples = [t[k:k + 256] for t in ordinary for k in range(0, len(t), 256)]
    try:
        return zstandard.train_dictionary(ORDINARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(samples)[-ORDINARY_BYTES:]


def toxic_dictionary(toxic: list[bytes], ordinary: list[bytes]) -> bytes:
    """A dictionary trained on the telling words of toxic texts; empty if there are none.

    Samples hold a few words each, so that the trainer sees which parts of words
    recur.  With too few of them for training, the words themselves serve.
    """
    words = telling_words(toxic, ordinary)
    samples = [b" " + b" ".join(words[k:k + SAMPLE_WORDS]) + b" " for k in range(0, len(words), SAMPLE_WORDS)]
    try:
        return zstandard.train_dictionary(TOXIC_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-TOXIC_BYTES:]


@dataclass
class ToxicityModel:
    """Two dictionaries and the calibrated thresholds as logistic weights."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray | None = None
    _distances: dict[bytes, int] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_distances": {}}

    def distances(self, words: set[bytes]) -> dict[bytes, int]:
        """Bytes that the toxic dictionary saves on each window beyond the others."""
        if len(self._distances) > CACHE_WORDS:
            self._distances.clear()
        new = words.difference(self._distances)
        if new:
            settings = zstandard.ZstdCompressionParameters(
                strategy=zstandard.STRATEGY_GREEDY, min_match=4, hash_log=15, chain_log=15, search_log=6,
                window_log=18, write_content_size=0, write_checksum=0, write_dict_id=0,
            )
            none, ordinary, toxic = (
                zstandard.ZstdCompressor(
                    dict_data=zstandard.ZstdCompressionDict(content + FRAME, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                    compression_params=settings,
                ).compress
                for content in (b"", self.ordinary, self.toxic)
            )
            for word in new:
                window = b" " + word + b" " + FRAME
                best = len(toxic(window))
                saved = len(none(window)) - best
                self._distances[word] = min(saved, len(ordinary(window)) - best) if saved > 0 else 0
        return self._distances

    def features(self, texts: list[str]) -> np.ndarray:
        """Largest distances of each text, and how many windows have a large one."""
        cut = [windows(t.lower().encode("utf-8", "surrogatepass")) for t in texts]
        get = self.distances({w for part in cut for w in part}).__getitem__
        rows = []
        for part in cut:
            values = np.fromiter(map(get, part), np.int16, len(part))
            top = np.sort(values[values > 0])[::-1][:4]
            top = np.concatenate([top, np.zeros(4 - len(top))])
            far = [np.count_nonzero(values >= k) for k in (2, 3, 4, 5)]
            rows.append([top[0], top[:2].mean(), top.mean(), *np.log1p(far), *(np.sqrt(np.array(far) / max(len(part), 1)) * 5), np.log1p(len(part)) / 5])
        return np.array(rows, dtype=np.float64).reshape(len(texts), -1)

    def score(self, texts: list[str]) -> np.ndarray:
        """The probability that each text is toxic."""
        if self.weights is None:
            return np.zeros(len(texts))
        x = self.features(texts)
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[1:] + self.weights[0], -40, 40)))


def fit_logistic(x: np.ndarray, y: np.ndarray, row_weights: np.ndarray, penalty: float = 0.3) -> np.ndarray:
    """Weights of a logistic regression with intercept first, by Newton steps."""
    x = np.hstack([np.ones((len(x), 1)), x])
    ridge = np.diag([1e-6] + [penalty] * (x.shape[1] - 1))
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (row_weights * (y - p)) - ridge @ weights
        bend = (x * (row_weights * p * (1 - p))[:, None]).T @ x + ridge
        step = np.linalg.solve(bend, slope)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_toxicity(toxic: list[str], ordinary: list[str], ordinary_weight: float = 1.0) -> ToxicityModel:
    """Train on labelled texts; ``ordinary_weight`` makes up for ordinary texts left out."""
    sides = [[t.lower().encode("utf-8", "surrogatepass") for t in side] for side in (toxic, ordinary)]
    if not toxic or not ordinary:
        return ToxicityModel(b"", b"")
    # Two thirds of each side train trial dictionaries, the rest calibrates.
    trial = ToxicityModel(ordinary_dictionary(sides[1]), toxic_dictionary(*([t for k, t in enumerate(s) if k % 3] for s in sides)))
    x = np.vstack([trial.features(toxic[::3]), trial.features(ordinary[::3])])
    y = np.repeat([1.0, 0.0], [len(toxic[::3]), len(ordinary[::3])])
    weights = fit_logistic(x, y, np.where(y == 1, 1.0, ordinary_weight))
    return ToxicityModel(trial.ordinary, toxic_dictionary(*sides), weights)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, toxic_rows: int = TOXIC_ROWS, ordinary_rows: int = ORDINARY_ROWS
) -> ToxicityModel:
    """Fit on at most ``toxic_rows`` and ``ordinary_rows`` labelled texts, each whole.

    Texts beyond SAMPLE_TEXT_BYTES bytes are not used for fitting, which bounds
    what the driver holds.

    ``labels`` has doc_id and toxic (1, 0, or null: unknown).  Without labelled
    texts of both kinds the model gives every text 0.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = sample_ids(known.where("toxic = 1"), toxic_rows).union(sample_ids(known.where("toxic = 0"), ordinary_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(
        F.octet_length("text") <= SAMPLE_TEXT_BYTES).orderBy("doc_id", "text").toPandas()
    toxic, ordinary = (rows.text[rows.toxic == side].tolist() for side in (1, 0))
    share = [sizes.get(side, 0) / max(len(texts), 1) for side, texts in ((1, toxic), (0, ordinary))]
    return fit_toxicity(toxic, ordinary, share[1] / share[0] if share[0] else 1.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text: all columns of ``docs`` and ``toxicity_score``, 0 to 1.

    A null text counts as empty.  A column named toxicity_score is replaced.
    """
    docs = docs.select([c for c in docs.columns if c != "toxicity_score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            scores = model.score([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "toxicity_score"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("toxicity_score", T.DoubleType())]))
