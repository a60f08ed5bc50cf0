"""Packing examples into training sequences: vector bin packing by dot products.

A sequence has room for so many tokens, segments (examples or parts of them) and
tokens that bear loss.  An example takes some of each.  Sequences are filled one
after the other: of the examples that fit whole, the one whose needs point most
in the direction of the room left, by the dot product of the two, comes next.
So a sequence with much room for loss and little for segments takes a long
answer, and the limits are used up evenly.

When nothing fits whole, an example is cut to fill the rest.  A sequence that
meets another limit before it is full, or the last one of a task, is cut back to
a power of two tokens, a length that needs no padding, and the rest goes on.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text_arrays import text_slices
from tillroll.llm.word_bpe import word_encoder

POOL = 2048


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


class Packer:
    """Examples waiting for a place.  ``add`` them, then take pieces from ``pack``.

    A piece is (example number, start, length, sequence, offset).
    """

    def __init__(self, limits: Limits, cut: bool = True):
        self.limits, self.cut = limits, cut
        self.room = np.array([limits.tokens, limits.segments, limits.loss_tokens], np.float64)
        self.sequence = 0
        self.number, self.start, self.end, self.loss_from = (np.empty(0, np.int64) for _ in range(4))

    def add(self, numbers: np.ndarray, tokens: np.ndarray, prompts: np.ndarray) -> None:
        """Queue examples of ``tokens`` tokens, of which the first ``prompts`` bear no loss."""
        self._queue(numbers, np.zeros_like(tokens), tokens, prompts)

    def _queue(self, number, start, end, loss_from) -> None:
        """Queue parts of examples, each small enough for an empty sequence."""
        while len(number):
            fits = np.minimum(start + self.limits.tokens, np.maximum(start, loss_from) + self.limits.loss_tokens)
            stop = np.minimum(end, fits)
            self.number = np.append(self.number, number)
            self.start, self.end = np.append(self.start, start), np.append(self.end, stop)
            self.loss_from = np.append(self.loss_from, loss_from)
            more = stop < end
            number, start, end, loss_from = number[more], stop[more], end[more], loss_from[more]

    def _needs(self) -> np.ndarray:
        """Tokens, segments and loss-bearing tokens of every waiting part."""
        loss = np.maximum(self.end - np.maximum(self.start, self.loss_from), 0)
        return np.stack([self.end - self.start, np.ones_like(loss), loss], axis=1).astype(np.float64)

    def pack(self, keep: int = 0) -> Iterator[tuple[int, int, int, int, int]]:
        """Fill sequences until at most ``keep`` parts wait."""
        while len(self.number) > keep:
            yield from self._fill()
            self.sequence += 1

    def _fill(self) -> list[tuple[int, int, int, int, int]]:
        needs = self._needs()
        # Scarce kinds of room count more: each is weighed by the mean need for it.
        weights = needs.mean(axis=0) / self.room**2
        waiting = np.ones(len(needs), bool)
        left = self.room.copy()
        pieces, rest = [], []
        while left.min() > 0:
            fits = waiting & (needs <= left).all(axis=1)
            best = int(np.argmax(np.where(fits, needs @ (weights * left), -1.0)))
            if fits[best]:
                start, end = self.start[best], self.end[best]
            else:
                best = int(np.argmax(waiting))
                if not self.cut or not waiting[best]:
                    break
                start = self.start[best]
                end = int(min(start + left[0], max(start, self.loss_from[best]) + left[2]))
                rest.append((self.number[best], end, self.end[best], self.loss_from[best]))
            waiting[best] = False
            pieces.append((self.number[best], start, end, self.loss_from[best]))
            left -= (end - start, 1, max(end - max(start, self.loss_from[best]), 0))
        used = int(self.room[0] - left[0])
        if self.cut and used < self.room[0]:
            surplus = used - (1 << used.bit_length() - 1)
            while surplus:
                number, start, end, loss_from = pieces.pop()
                back = min(surplus, int(end - start))
                if back < end - start:
                    pieces.append((number, start, end - back, loss_from))
                rest.append((number, end - back, end, loss_from))
                surplus -= back
        for name in ("number", "start", "end", "loss_from"):
            setattr(self, name, getattr(self, name)[waiting])
        if rest:
            self._queue(*np.array(rest, np.int64).T)
        offsets = np.cumsum([0, *(end - start for _, start, end, _ in pieces)])
        return [
            (int(number), int(start), int(end - start), self.sequence, int(offset))
            for (number, start, end, _), offset in zip(pieces, offsets)
        ]


def pack_texts(
    docs: DataFrame,
    vocabulary_path: str,
    limits: Limits = Limits(),
    end_token: int = 2,
    prompt: str | None = None,
    cut: bool = True,
    with_ids: bool = True,
) -> DataFrame:
    """Encode every whole text, append ``end_token`` to each and pack the ids into sequences.

    Takes ``doc_id``, ``text`` and, for instruction data, a column ``prompt``
    whose tokens come first and bear no loss.  Other columns are ignored; a null
    text or prompt is empty, and null or repeated doc_ids stay as they are.  With
    ``cut`` off, only examples larger than a sequence are cut.

    Returns one row per piece: doc_id, start (the document's ids before it),
    length, doc_tokens, loss_tokens, ids_crc32, sequence_id, offset and, if asked
    for, ids.  Each task packs the rows it reads, with POOL examples to choose
    from, so nothing is shuffled; sequence ids are unique over all tasks.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    columns = [F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")]
    if prompt:
        columns.append(F.col(prompt).alias("prompt"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        packer = Packer(limits, cut)
        base = TaskContext.get().partitionId() << 40
        held: dict[int, list] = {}  # example number: doc_id, ids, prompt length, ids not placed yet
        count = 0

        def placed(keep: int) -> Iterator[pa.RecordBatch]:
            rows = []
            for number, start, length, sequence, offset in packer.pack(keep):
                example = held[number]
                doc_id, ids, asked, _ = example
                piece = ids[start:start + length]
                loss = max(start + length - max(start, asked), 0)
                row = (doc_id, start, length, len(ids), loss, zlib.crc32(piece.tobytes()), base + sequence, offset)
                rows.append((*row, piece) if with_ids else row)
                example[3] -= length
                if not example[3]:
                    del held[number]
            if rows:
                arrays = [pa.array(column, kind) for column, kind in zip(zip(*rows), schema.types)]
                yield pa.RecordBatch.from_arrays(arrays, schema=schema)

        for batch in text_slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            asked = np.zeros(len(texts), np.int64)
            flat, sizes = encoder.encode(texts)
            ids = np.split(flat, np.cumsum(sizes)[:-1])
            if prompt:
                flat, asked = encoder.encode([t or "" for t in batch.column("prompt").to_pylist()])
                ids = [np.append(a, b) for a, b in zip(np.split(flat, np.cumsum(asked)[:-1]), ids)]
            numbers = np.arange(count, count + len(texts))
            count += len(texts)
            for number, doc_id, part, before in zip(numbers.tolist(), batch.column("doc_id").to_pylist(), ids, asked.tolist()):
                held[number] = [doc_id, np.append(part, end_token).astype("<u4"), before, len(part) + 1]
            packer.add(numbers, np.array([len(part) + 1 for part in ids], np.int64), np.asarray(asked, np.int64))
            if len(packer.number) > POOL:
                yield from placed(POOL // 2)
        yield from placed(0)

    fields = ["doc_id", "start", "length", "doc_tokens", "loss_tokens", "ids_crc32", "sequence_id", "offset"]
    schema = pa.schema([(name, pa.int64()) for name in fields] + [("ids", pa.list_(pa.int32()))] * with_ids)
    result = ", ".join(f"{name} long" for name in fields) + ", ids array<int>" * with_ids
    return docs.select(*columns).mapInArrow(run, result)


def padded_sequences(pieces: DataFrame, tokens: int = 4096, pad_token: int = 0) -> DataFrame:
    """Whole sequences from the pieces of ``pack_texts``: sequence_id, ids and segment_lengths.

    ``ids`` is padded to ``tokens`` unless its length is a power of two;
    ``segment_lengths`` keeps attention inside a segment.  A group holds one
    sequence, so it is never larger than the limit.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    whole = pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.length").alias("segment_lengths")
    )
    size = F.size("ids")
    missing = F.when(F.bit_count(size) == 1, 0).otherwise(F.greatest(tokens - size, F.lit(0)))
    return whole.withColumn("ids", F.concat("ids", F.array_repeat(F.lit(pad_token), missing)))
