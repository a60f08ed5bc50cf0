"""Compressed token tables: static range asymmetric numeral systems.

A store is a Parquet table of segments in document order.  A segment holds the
token ids of whole documents, about ``segment_tokens`` of them, as:

- ``symbols`` and ``frequencies``: one frequency table, shared by all blocks;
- ``words``: the 16-bit words of all blocks, one block after the other;
- ``states`` and ``block_words``: the checkpoint of each block, that is its
  coder states and its number of words, so any block decodes on its own;
- ``block_tokens``, ``checksum``: tokens per block and CRC-32 of all ids;
- ``doc_ids``, ``doc_tokens`` and ``first_token``: which ids belong to whom.

A block interleaves ``LANES`` coder states: state j codes tokens j, j + LANES,
and so on.  All lanes of all blocks advance together, as numpy arrays.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.text_arrays import text_slices
from tillroll.llm.word_bpe import word_encoder

LANES = 32
BLOCK_TOKENS = 32_768
SEGMENT_TOKENS = 4_000_000
SCALE_BITS = 16

SEGMENT_SCHEMA = (
    "shard int, segment int, first_token long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "symbols binary, frequencies binary, words binary, states binary, block_words array<int>, "
    "block_tokens int, checksum long"
)


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids and their shares of 2 ** SCALE_BITS, each at least one."""
    symbols, counts = np.unique(ids, return_counts=True)
    free = (1 << SCALE_BITS) - len(symbols)
    if free < 0:
        raise ValueError(f"more than {1 << SCALE_BITS} distinct ids in one segment")
    shares = 1 + counts * free // len(ids)
    shares[np.argmax(counts)] += (1 << SCALE_BITS) - shares.sum()
    return symbols.astype(np.uint32), shares.astype(np.uint32)


def encode_blocks(ids: np.ndarray) -> dict:
    """Code ``ids`` (at least one) as blocks that share one frequency table."""
    symbols, shares = frequency_table(ids)
    starts = np.cumsum(shares, dtype=np.uint64) - shares
    blocks = -(-len(ids) // BLOCK_TOKENS)
    steps = -(-len(ids) // (blocks * LANES))
    padded = np.full(blocks * steps * LANES, symbols[np.argmax(shares)], np.uint32)
    padded[:len(ids)] = ids
    # One row per step, one column per lane of each block.
    places = np.searchsorted(symbols, padded).reshape(blocks, steps, LANES).transpose(1, 0, 2).reshape(steps, -1)
    share, start = shares.astype(np.uint64), starts
    state = np.full(blocks * LANES, 1 << 16, np.uint64)
    words = np.empty(places.shape, np.uint16)
    spilled = np.empty(places.shape, bool)
    bits = np.uint64(SCALE_BITS)
    for step in range(steps - 1, -1, -1):
        f = share[places[step]]
        full = state >= (f << np.uint64(32 - SCALE_BITS))
        words[step], spilled[step] = state.astype(np.uint16), full
        state = np.where(full, state >> np.uint64(16), state)
        high = state // f
        state = (high << bits) + (state - high * f) + start[places[step]]
    shape = (steps, blocks, LANES)
    words, spilled = words.reshape(shape).transpose(1, 0, 2), spilled.reshape(shape).transpose(1, 0, 2)
    return {
        "symbols": symbols.tobytes(),
        "frequencies": shares.tobytes(),
        "words": words[spilled].tobytes(),
        "states": state.astype(np.uint32).tobytes(),
        "block_words": spilled.sum(axis=(1, 2)).tolist(),
        "block_tokens": steps * LANES,
        "checksum": zlib.crc32(ids.astype("<u4").tobytes()),
    }


def decode_blocks(segment: dict, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of blocks ``first`` to ``last`` (exclusive; None: all) of a segment.

    Padding at the segment's end is cut off.  The checksum is tested when the
    whole segment is decoded; a mismatch raises ValueError.
    """
    symbols = np.frombuffer(segment["symbols"], np.uint32)
    share = np.frombuffer(segment["frequencies"], np.uint32).astype(np.uint64)
    place_of = np.repeat(np.arange(len(symbols)), share.astype(np.int64))
    start = np.cumsum(share) - share
    ends = np.cumsum([0, *segment["block_words"]])
    last = len(ends) - 1 if last is None else last
    words = np.append(np.frombuffer(segment["words"], np.uint16), np.uint16(0)).astype(np.uint64)
    state = np.frombuffer(segment["states"], np.uint32)[first * LANES:last * LANES].astype(np.uint64)
    at = ends[first:last].copy()
    steps = segment["block_tokens"] // LANES
    out = np.empty((steps, last - first, LANES), np.uint32)
    bits, mask = np.uint64(SCALE_BITS), np.uint64((1 << SCALE_BITS) - 1)
    for step in range(steps):
        slot = state & mask
        place = place_of[slot.astype(np.int64)]
        out[step] = symbols[place].reshape(-1, LANES)
        state = share[place] * (state >> bits) + slot - start[place]
        short = (state < np.uint64(1 << 16)).reshape(-1, LANES)
        upto = short.cumsum(axis=1)
        source = np.where(short, at[:, None] + upto - 1, len(words) - 1).ravel()
        state = np.where(short.ravel(), (state << np.uint64(16)) | words[source], state)
        at += upto[:, -1]
    ids = out.transpose(1, 0, 2).ravel()[:segment["n_tokens"] - first * segment["block_tokens"]]
    if (first, last) == (0, len(ends) - 1) and zlib.crc32(ids.astype("<u4").tobytes()) != segment["checksum"]:
        raise ValueError(f"segment {segment['segment']} of shard {segment['shard']} fails its checksum")
    return ids


def write_tokens(
    docs: DataFrame, vocabulary_path: str, path: str, end_token: int = 1, segment_tokens: int = SEGMENT_TOKENS
) -> None:
    """Encode every text, append ``end_token`` to each and write a store to ``path``.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Documents lie in
    ascending doc_id order; rows that repeat a doc_id are kept, in any order.
    A null or empty text has only the end token.  An empty table gives an empty
    store.  The range sort moves each text once; a task holds one segment, or
    one longer document.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        shard = TaskContext.get().partitionId()
        doc_ids, sizes, ids, held, written, number = [], [], [], 0, 0, 0

        def segment() -> pa.RecordBatch:
            flat = np.concatenate(ids)
            row = {
                "shard": shard, "segment": number, "first_token": written, "n_tokens": len(flat),
                "doc_ids": np.concatenate(doc_ids), "doc_tokens": np.concatenate(sizes),
            } | encode_blocks(flat)
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in text_slices(batches):
            flat, counts = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
            ids.append(np.insert(flat, np.cumsum(counts), end_token))
            sizes.append(counts + 1)
            doc_ids.append(batch.column("doc_id").to_numpy())
            held += len(ids[-1])
            if held >= segment_tokens:
                yield segment()
                written, number = written + held, number + 1
                doc_ids, sizes, ids, held = [], [], [], 0
        if held:
            yield segment()

    schema = pa.schema([
        ("shard", pa.int32()), ("segment", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())), ("symbols", pa.binary()),
        ("frequencies", pa.binary()), ("words", pa.binary()), ("states", pa.binary()),
        ("block_words", pa.list_(pa.int32())), ("block_tokens", pa.int32()), ("checksum", pa.int64()),
    ])
    docs.select("doc_id", "text").orderBy("doc_id").mapInArrow(run, SEGMENT_SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Decode a store: doc_id, start, n_tokens, ids_crc32 and, if asked for, ids.

    ``start`` counts the ids of all documents before; ``ids_crc32`` covers the
    document's ids as little-endian unsigned 32-bit integers.
    """
    store = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # One row per file: the running total over files needs no more than that.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = store.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens")).select(
        "shard", F.coalesce(F.sum("shard_tokens").over(before), F.lit(0)).alias("shard_start")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                segment = batch.slice(row, 1).to_pylist()[0]
                ids = decode_blocks(segment)
                ends = np.concatenate([[0], np.cumsum(segment["doc_tokens"])]).astype(np.int64)
                raw = memoryview(ids.astype("<u4").tobytes())
                columns = {
                    "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                    "start": pa.array(ends[:-1] + segment["first_token"] + segment["shard_start"]),
                    "n_tokens": pa.array(np.diff(ends)),
                    "ids_crc32": pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(ends, ends[1:])], pa.int64()),
                }
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return store.join(F.broadcast(shards), "shard").mapInArrow(run, schema)
