"""A class-based bigram language model, trained and applied at corpus scale.

The probability of a word is that of its class after the previous word's class,
times that of the word within its class.  Every word of the training texts has a
class of its own choice:

1. Exchange clustering of a few units gives the first classes.  Units are the
   most frequent words, and all other words by their ending.
2. In each sweep over the corpus the slices count the classes next to each word.
   The counts are summed per word, and every word takes the class whose
   neighbours fit its own best.  Only tables of classes reach the driver.
   Words are dealt into as many buckets as there are slices, and what a slice and
   a bucket tell each other is one row of arrays, not a row per word.

A word never seen in training takes the class that most words of its ending have.

Every text ends with an end token.  An unknown word is one outcome per class,
with the share that absolute discounting takes from the known words.

The corpus is coded once into slices: distinct word hashes and, for every token,
its word's number.  Word counts and classes are found per word over all slices
and handed back to the slices that use the word, so no table of all words is
ever in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import delete_stored, stored
from tillroll.llm.text_arrays import text_buffer, text_slices, words_of

SLICE_BYTES = 8 << 20
ENDINGS = 512
FREQUENT = 512
UNITS = ENDINGS + FREQUENT
CLASSES = 48
SWEEPS = 12
# Sweeps over the corpus end when they raise the information that neighbouring
# classes have about each other by less than this share.
LEAST_GAIN = 0.002
# Sums of a sweep: class pairs by the new class of their first word, the same by
# that of their second word, and words by ending and class.
PAIRS = CLASSES * CLASSES
SUMS = 2 * PAIRS + ENDINGS * CLASSES
END = np.uint64(0x1F3D5B79A2C4E687)
# Words of a bucket whose neighbours are compared at once.
WORDS_AT_ONCE = 1 << 14


def _token_planes(places: np.ndarray) -> bytes:
    """32-bit numbers with equal bytes side by side, which compresses better."""
    return np.ascontiguousarray(places.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _from_planes(raw: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end token after each text, the words' endings, and tokens per text."""
    data, offsets = text_buffer(texts)
    words = words_of(data, offsets)
    # The last three bytes of a word, fewer for shorter ones, name its ending.
    last = [np.where(words.ends - k >= words.starts, data[words.ends - k], 0).astype(np.int64) for k in (1, 2, 3)]
    tail = ((last[2] * 65_599 + last[1]) * 65_599 + last[0]) * 40_503 % 2_147_483_647 % ENDINGS
    ends = words.ptr[1:]
    return np.insert(words.hashes, ends, END), np.insert(tail, ends, 0).astype(np.int16), np.diff(words.ptr) + 1


def code_corpus(docs: DataFrame, learn: Column) -> DataFrame:
    """One row per slice of about SLICE_BYTES of text; ``learn`` marks training rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, number = TaskContext.get().partitionId(), 0
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            # Parts of a slice are cut one by one, which bounds the working memory.
            parts = [_tokens(part.column("text")) for part in text_slices([batch])]
            hashes, tail, sizes = map(np.concatenate, zip(*parts))
            learnt = np.repeat(batch.column("learn").to_numpy(zero_copy_only=False), sizes)
            distinct, first, places, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            order = np.argsort(-counts, kind="stable")  # frequent words get small numbers
            rank = np.empty_like(order)
            rank[order] = np.arange(len(order))
            yield pa.RecordBatch.from_pydict({
                "slice": pa.array([partition << 20 | number], pa.int64()),
                "doc_ids": pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                "learn": pa.array([batch.column("learn").to_pylist()], pa.list_(pa.bool_())),
                "sizes": pa.array([sizes], pa.list_(pa.int64())),
                "tokens": pa.array([_token_planes(rank[places])], pa.binary()),
                "endings": pa.array([tail[first[order]]], pa.list_(pa.int16())),
                "words": pa.array([distinct[order].view(np.int64)], pa.list_(pa.int64())),
                "learnt": pa.array([np.bincount(rank[places], learnt, len(order)).astype(np.int32)], pa.list_(pa.int32())),
            })
            number += 1

    return docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn")).mapInArrow(
        run,
        "slice long, doc_ids array<long>, learn array<boolean>, sizes array<long>, tokens binary, "
        "endings array<short>, words array<long>, learnt array<int>",
    )


def exchange_clusters(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each unit, given how often each unit follows each other one.

    Starts from units dealt out by frequency.  Ends when a sweep moves nothing,
    or after ``sweeps``.
    """

    def f(x):
        return x * np.log(np.maximum(x, 1))

    pairs = pairs.astype(np.float64)
    totals = pairs.sum(axis=0) + pairs.sum(axis=1)
    ranked = np.argsort(-totals, kind="stable")
    label = np.empty(len(pairs), np.int64)
    label[ranked] = np.arange(len(pairs)) % classes
    member = np.eye(classes)[label]
    table = member.T @ pairs @ member
    spot = np.arange(classes)
    for _ in range(sweeps):
        moved = 0
        for unit in ranked[totals[ranked] > 0]:
            right = np.bincount(label, pairs[unit], classes)
            left = np.bincount(label, pairs[:, unit], classes)
            old, own = label[unit], pairs[unit, unit]
            right[old] -= own
            left[old] -= own
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= own
            now = f(table)
            across = f(table + right) - now
            down = f(table + left[:, None]) - now
            gain = across.sum(axis=1) - across[spot, spot] + down.sum(axis=0) - down[spot, spot]
            gain += f(table[spot, spot] + right + left + own) - now[spot, spot]
            rows, columns = table.sum(axis=1), table.sum(axis=0)
            gain -= f(rows + right.sum() + own) - f(rows) + f(columns + left.sum() + own) - f(columns)
            new = int(np.argmax(gain)) if gain.max() > gain[old] + 1e-6 else old
            label[unit] = new
            table[new] += right
            table[:, new] += left
            table[new, new] += own
            moved += new != old
        if not moved:
            break
    return label


@dataclass
class ClassModel:
    """Class-transition and word-emission statistics; bounded by CLASSES and ENDINGS, not by the corpus."""

    unseen: np.ndarray  # class of words that training texts do not have, by ending
    transitions: np.ndarray  # log10 probability of a class after a class
    class_tokens: np.ndarray
    class_words: np.ndarray
    discount: float
    tokens: int
    words: int

    def emission(self, counts: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """log10 probability of words within their classes; a count of 0 is the unknown word."""
        unknown = self.discount * self.class_words[classes] + 1
        return np.log10(np.where(counts > 0, counts - self.discount, unknown) / (self.class_tokens[classes] + 1))


def word_units(frequent: np.ndarray, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
    """The unit of each word: its own if it is frequent, else that of its ending."""
    place = np.minimum(np.searchsorted(frequent, words), max(len(frequent) - 1, 0))
    return np.where(frequent[place] == words, ENDINGS + place, endings) if len(frequent) else endings


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """The columns of one slice after the other; ``before`` has the word before each token."""
    for batch in batches:
        for row in range(len(batch)):
            values = {name: batch.column(name)[row] for name in batch.schema.names}
            one = {n: v.values.to_numpy(zero_copy_only=False) for n, v in values.items() if isinstance(v, pa.ListScalar)}
            one["slice"] = values["slice"].as_py()
            one["tokens"] = _from_planes(values["tokens"].as_py())
            end = np.flatnonzero(one["words"] == np.array([END]).view(np.int64))
            one["before"] = np.concatenate([end, one["tokens"][:-1]])
            yield one


def _pair_table(coded: DataFrame, labels_of: Callable[[dict[str, np.ndarray]], np.ndarray], size: int) -> np.ndarray:
    """How often each of ``size`` labels follows each other one in the training texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for one in _slices(batches):
            label = labels_of(one).astype(np.int64)
            kept = np.repeat(one["learn"].astype(bool), one["sizes"])
            total += np.bincount(label[one["before"][kept]] * size + label[one["tokens"][kept]], minlength=size * size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pair", "n"])

    rows = coded.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    pairs = np.zeros(size * size, np.int64)
    pairs[rows.pair.to_numpy(np.int64)] = rows.n
    return pairs.reshape(size, size)


def _neighbours(coded: DataFrame, labels_of: Callable[[dict[str, np.ndarray]], np.ndarray], buckets: int) -> DataFrame:
    """One row per slice and bucket of words: how often each class stands before and after each word in training texts.

    ``places`` are the words' numbers in the slice, and ``sizes`` tells how many
    entries of ``near`` each word has.  An entry is a count times 2 * CLASSES,
    plus the class, plus CLASSES if it stands after the word.  A slice has so few
    tokens that 32 bits hold it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for one in _slices(batches):
            label = labels_of(one).astype(np.int32)
            bucket = (one["words"].view(np.uint64) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            rank = np.empty(len(order), np.int32)
            rank[order] = np.arange(len(order))
            kept = np.repeat(one["learn"].astype(bool), one["sizes"])
            first, second = one["before"][kept], one["tokens"][kept]
            key, n = np.unique(np.concatenate([
                rank[second] * np.int32(2 * CLASSES) + label[first],
                rank[first] * np.int32(2 * CLASSES) + np.int32(CLASSES) + label[second],
            ]), return_counts=True)
            near = (n * (2 * CLASSES) + key % (2 * CLASSES)).astype(np.int32)
            ends = np.searchsorted(key, np.arange(len(order) + 1) * (2 * CLASSES))
            used, starts = np.unique(bucket[order], return_index=True)
            borders = np.append(starts, len(order))

            def lists(values: np.ndarray, offsets: np.ndarray = borders) -> pa.Array:
                return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))

            yield pa.RecordBatch.from_pydict({
                "bucket": pa.array(used),
                "slice": pa.array(np.full(len(used), one["slice"], np.int64)),
                "words": lists(one["words"][order]),
                "places": lists(order.astype(np.int32)),
                "endings": lists(one["endings"][order]),
                "sizes": lists(np.diff(ends).astype(np.int16)),
                "near": lists(near, ends[borders]),
            })

    return coded.mapInArrow(
        run, "bucket long, slice long, words array<long>, places array<int>, endings array<short>, sizes array<short>, near array<int>"
    )


def best_classes(near: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The likeliest class of each word by the classes before and after it.

    ``first`` counts class pairs by the class of their first word and
    ``second`` by that of their second word.
    """
    after = np.log((first + 0.5) / (first.sum(axis=1, keepdims=True) + 0.5 * CLASSES))
    before = np.log((second + 0.5) / (second.sum(axis=0, keepdims=True) + 0.5 * CLASSES))
    return np.argmax(near[:, :CLASSES] @ before + near[:, CLASSES:] @ after.T, axis=1)


def _choose(near: DataFrame, first: np.ndarray, second: np.ndarray) -> DataFrame:
    """The class and count of every word, for each slice that has it, and the sums of the sweep.

    A row of a slice has the ``places`` of some of its known words, and as
    ``values`` the words' counts times CLASSES plus their classes.  Rows of slice
    -1 have parts of the SUMS.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(SUMS, np.int64)

        def settled(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            columns = {name: pa.concat_arrays([r.column(name) for r in rows]) for name in rows[0].schema.names}
            words, places, endings, sizes, near = (
                columns[n].flatten().to_numpy() for n in ("words", "places", "endings", "sizes", "near"))
            distinct, where, owner = np.unique(words, return_index=True, return_inverse=True)
            entry_owner = np.repeat(owner, sizes)
            value = np.zeros(len(distinct), np.int64)
            for at in range(0, len(distinct), WORDS_AT_ONCE):
                here = slice(at, at + WORDS_AT_ONCE)
                part = (entry_owner >= at) & (entry_owner < at + WORDS_AT_ONCE)
                spot, number = (entry_owner[part] - at) * (2 * CLASSES) + near[part] % (2 * CLASSES), near[part] // (2 * CLASSES)
                found = np.bincount(spot, number, len(distinct[here]) * 2 * CLASSES).reshape(-1, 2 * CLASSES)
                count = found[:, :CLASSES].sum(axis=1).astype(np.int64)
                label = best_classes(found, first, second)
                member = np.zeros((CLASSES, len(label)))
                member[label, np.arange(len(label))] = 1
                sums[:PAIRS] += (member @ found[:, CLASSES:]).astype(np.int64).ravel()
                sums[PAIRS:2 * PAIRS] += (member @ found[:, :CLASSES]).astype(np.int64).T.ravel()
                ending = endings[where[here]].astype(np.int64)
                sums[2 * PAIRS:] += np.bincount((ending * CLASSES + label)[count > 0], minlength=ENDINGS * CLASSES)
                value[here] = np.where(count > 0, count * CLASSES + label, 0)
            known = value[owner] > 0
            borders = np.append(0, np.cumsum(columns["words"].value_lengths().to_numpy()))
            ends = pa.array(np.append(0, np.cumsum(known))[borders], pa.int32())
            return pa.RecordBatch.from_arrays([
                columns["slice"], pa.ListArray.from_arrays(ends, pa.array(places[known])),
                pa.ListArray.from_arrays(ends, pa.array(value[owner[known]])),
            ], ["slice", "places", "values"])

        bucket, held = None, []
        for batch in batches:
            keys = batch.column("bucket").to_numpy()
            borders = np.flatnonzero(np.diff(keys)) + 1
            for a, b in zip([0, *borders], [*borders, len(keys)]):
                if a == b:
                    continue
                if keys[a] != bucket:
                    if held:
                        yield settled(held)
                    bucket, held = keys[a], []
                held.append(batch.slice(a, b - a))
        if held:
            yield settled(held)
        seen = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([
            pa.array([-1], pa.int64()), pa.array([seen], pa.list_(pa.int32())), pa.array([sums[seen]], pa.list_(pa.int64())),
        ], ["slice", "places", "values"])

    return near.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        run, "slice long, places array<int>, values array<long>")


def _information(pairs: np.ndarray) -> float:
    """What neighbouring classes tell about each other, in nats over all tokens."""
    expected = pairs.sum(axis=1, keepdims=True) * pairs.sum(axis=0, keepdims=True) / max(pairs.sum(), 1)
    return float((pairs * np.log(np.maximum(pairs, 1) / np.maximum(expected, 1e-300)))[pairs > 0].sum())


def _with_labels(coded: DataFrame, chosen: DataFrame) -> DataFrame:
    """The slices with ``places`` and ``values`` of their known words."""
    answers = chosen.where("slice >= 0").groupBy("slice").agg(F.collect_list(F.struct("places", "values")).alias("rows")).select(
        "slice", F.flatten("rows.places").alias("places"), F.flatten("rows.values").alias("values")
    )
    return coded.join(answers, "slice", "left").withColumns({
        "places": F.coalesce("places", F.array().cast("array<int>")), "values": F.coalesce("values", F.array().cast("array<long>")),
    })


def _word_values(one: dict[str, np.ndarray]) -> np.ndarray:
    """Count times CLASSES plus class of each word of a slice; 0 for unknown words."""
    value = np.zeros(len(one["words"]), np.int64)
    value[one["places"]] = one["values"]
    return value


def _word_classes(one: dict[str, np.ndarray]) -> np.ndarray:
    return _word_values(one) % CLASSES


def fit_classes(coded: DataFrame) -> tuple[ClassModel, DataFrame]:
    """Cluster all words of the training texts.

    Returns the statistics of words and classes, and the slices with the count
    and class of their words.
    """
    entry = F.explode(F.arrays_zip("words", "learnt")).alias("w")
    uses = coded.select(entry).select(F.col("w.words").alias("word"), F.col("w.learnt").alias("n")).where("n > 0")
    known = stored(uses.groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    totals = known.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words"),
        F.count(F.when(F.col("n") == 1, 1)).alias("once"), F.count(F.when(F.col("n") == 2, 1)).alias("twice"),
    ).first()
    top = [r.word for r in known.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()]
    delete_stored(known)
    frequent = np.sort(np.array(top, np.int64))
    coded = coded.drop("learnt")
    pairs = _pair_table(coded, lambda one: word_units(frequent, one["words"], one["endings"]), UNITS)
    start = exchange_clusters(pairs)
    member = np.eye(CLASSES)[start]
    first = second = member.T @ pairs @ member
    reached = _information(first)
    slices, labels_of = coded, lambda one: start[word_units(frequent, one["words"], one["endings"])]
    chosen, buckets = None, max(coded.count(), 1)
    for _ in range(SWEEPS):
        last, chosen = chosen, stored(_choose(_neighbours(slices, labels_of, buckets), first, second), "word_classes")
        if last is not None:
            delete_stored(last)
        parts = chosen.where("slice < 0").select(F.explode(F.arrays_zip("places", "values")).alias("part"))
        rows = parts.groupBy("part.places").agg(F.sum("part.values").alias("n")).toPandas()
        sums = np.zeros(SUMS, np.int64)
        sums[rows.places.to_numpy(np.int64)] = rows.n
        first, second = sums[:2 * PAIRS].reshape(2, CLASSES, CLASSES).astype(float)
        slices, labels_of = _with_labels(coded, chosen), _word_classes
        before, reached = reached, _information(first)
        if reached <= before * (1 + LEAST_GAIN):
            break
    slices = stored(slices, "labelled_slices")
    delete_stored(chosen)
    table = _pair_table(slices, _word_classes, CLASSES)
    by_ending = sums[2 * PAIRS:].reshape(ENDINGS, CLASSES)
    unseen = np.where(by_ending.any(axis=1), by_ending.argmax(axis=1), by_ending.sum(axis=0).argmax())
    smooth = table + 0.5
    return ClassModel(
        unseen, np.log10(smooth / smooth.sum(axis=1, keepdims=True)), table.sum(axis=0), by_ending.sum(axis=0),
        totals.once / (totals.once + 2 * totals.twice) if totals.once else 0.5, totals.tokens, totals.words,
    ), slices


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Train on the rows where ``learn`` holds and score all rows.

    Takes ``doc_id`` and ``text`` besides what ``learn`` uses.  Returns doc_id,
    n_tokens (with the end token), n_known (tokens that training texts have),
    train_tokens, base_score and score: the log10 probability of the text by
    single words with add-one counts and by the class model.  A null or empty
    text is an end token alone.  Repeated rows count as often as they occur.
    Without training rows every token is unknown.
    """
    coded = stored(code_corpus(docs, learn), "coded_slices")
    model, slices = fit_classes(coded)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for one in _slices(batches):
            count, label = np.divmod(_word_values(one), CLASSES)
            label = np.where(count > 0, label, model.unseen[one["endings"]])
            tokens, sizes = one["tokens"], one["sizes"]
            score = model.emission(count, label)[tokens] + model.transitions[label[one["before"]], label[tokens]]
            base = np.log10((count + 1) / (model.tokens + model.words + 1))[tokens]
            starts = np.cumsum(sizes) - sizes
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(one["doc_ids"]), pa.array(sizes), pa.array(np.add.reduceat((count > 0)[tokens].astype(np.int64), starts)),
                    pa.array(np.full(len(sizes), model.tokens, np.int64)),
                    pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(score, starts)),
                ],
                ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    return slices.mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
