"""Text columns as flat numpy arrays: words, word hashes and word shingles.

A slice of an Arrow text column is one byte buffer plus offsets, so words of
many documents are found and hashed in a few array passes instead of one Python
object per word.  Words are maximal runs of bytes other than ASCII white space
(0x20 and 0x09 to 0x0D); A to Z count as a to z.  A null text is an empty text.
Hashes are 64 bits wide and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 256 << 10

_random = np.random.RandomState(20240229)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE = _random.randint(1, 1 << 62, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_BYTE[_SPACE] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACE = _random.randint(1, 1 << 62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _power_table(size: int) -> np.ndarray:
    global _powers
    if len(_powers) < size:
        steps = np.full(max(1024, 2 * size), _STEP)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers


@dataclass
class Words:
    """Words of several documents in order; document d owns ptr[d] to ptr[d + 1]."""

    hashes: np.ndarray
    ptr: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def owners(self) -> np.ndarray:
        """The document number of each word."""
        return np.repeat(np.arange(len(self.ptr) - 1), np.diff(self.ptr))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each document in them."""
    column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text, or one longer row."""
    for batch in batches:
        _, offsets = text_buffer(batch.column(column))
        row = 0
        while row < len(batch):
            end = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
            end = min(max(end, row + 1), len(batch))
            yield batch.slice(row, end - row)
            row = end


def words_of(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find and hash the words of the documents in ``data``."""
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(np.empty(0, np.uint64), np.zeros(len(offsets), np.int64), none, none)
    inside = ~_SPACE[data]
    goes_on = np.empty_like(inside)
    goes_on[0] = False
    goes_on[1:] = inside[:-1]
    firsts = offsets[:-1]
    goes_on[firsts[firsts < len(data)]] = False
    starts = np.flatnonzero(inside & ~goes_on)
    ends = np.flatnonzero(inside & ~np.append((inside & goes_on)[1:], False)) + 1
    ptr = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.empty(0, np.uint64), ptr, starts, ends)
    spans = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    codes = _BYTE[data[starts[0]:]] * _power_table(int(spans.max()))[place]
    return Words(mix(np.add.reduceat(codes, starts - starts[0])), ptr, starts, ends)


def shingles_of(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words inside a document, and their pointers.

    A document of fewer words gives one shingle of all of them; one without
    words gives none.
    """
    hashes, ptr = words.hashes, words.ptr
    counts = np.diff(ptr)
    total = len(hashes)
    found = np.empty(0, np.uint64)
    where = np.empty(0, np.int64)
    if total >= width:
        sums = np.zeros(total - width + 1, np.uint64)
        for place in range(width):
            sums += hashes[place:total - width + 1 + place] * _PLACE[place]
        ends = np.repeat(ptr[1:], counts)[:len(sums)]
        where = np.flatnonzero(np.arange(len(sums)) + width <= ends)
        found = mix(sums[where] + np.uint64(width))
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        sums = np.zeros(len(short), np.uint64)
        for place in range(width - 1):
            has = counts[short] > place
            sums[has] += hashes[ptr[short[has]] + place] * _PLACE[place]
        where = np.concatenate([where, ptr[short]])
        found = np.concatenate([found, mix(sums + counts[short].astype(np.uint64))])
        order = np.argsort(where, kind="stable")
        where, found = where[order], found[order]
    return found, np.searchsorted(where, ptr)
