"""Documents whose word n-gram sets overlap: an exact Jaccard join.

1. Equal sets are one set from here on; the document with the smallest id
   stands for it.
2. Two sets above the threshold differ in few shingles.  Shingles are dealt by
   hash into more parts than that, so some parts of both sets are equal.  Sets
   that share the hash of a part are candidates, and connected candidates form
   a group: links never leave a group.
3. A group is compared in tiles.  Large groups are cut into bands of set size,
   and bands into blocks, every pair of which meets in one tile.  Within a tile
   hashed bitmaps come first: the bits that differ bound the overlap from
   above.  Pairs that stay possible intersect their sorted shingle arrays.
   Sets that are already connected are not compared again.
4. Links of all tiles give the connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.id_filter import possible_matches
from tillroll.llm.storage import stored
from tillroll.llm.text_arrays import mix, shingles_of, text_buffer, text_slices, words_of

# Agreeing parts must not all be empty.  So small sets have more parts than
# shingles that may differ: the chance that all common shingles of a pair lie in
# parts that differ is below MISSED.  Sets of more than PARTS parts send the first
# PARTS of them; a third or more of the parts of a linked pair agree, so the
# chance that none of these does is below MISSED as well.
MISSED = 1e-10
PARTS = 64
SPARE = 2
FEW_APART = 6
# Numbers that keep the parts of a set apart from those of the next one.
STRIDE = 1 << 20
TILE_SETS = 4000
TILE_SHINGLES = 4_000_000


@dataclass(frozen=True)
class Threshold:
    """Link sets when 100 * intersection >= percent * union."""

    percent: int

    @property
    def share(self) -> float:
        return self.percent / 100

    def band(self, size: np.ndarray) -> np.ndarray:
        """Sizes of linked sets lie in the same band or in neighbouring ones."""
        return np.floor(np.log(np.maximum(size, 1)) / -math.log(self.share) + 1e-9).astype(np.int64)

    def parts(self, band: np.ndarray) -> np.ndarray:
        """Parts for sets of this band and the next; 0 where only equal sets link."""
        largest = np.ceil(self.share ** -(band + 2.0)) + 1
        apart = np.floor((1 - self.share) / (1 + self.share) * 2 * largest).astype(np.int64)
        common = np.maximum(np.floor(apart * self.share / (1 - self.share)), 1)
        safe = np.ceil(apart * MISSED ** (-1 / common)).astype(np.int64)
        return np.where(apart > 0, np.maximum(apart + 1 + SPARE, np.where(apart <= FEW_APART, safe, 0)), 0)

    def linked(self, shared, sizes):
        """Whether ``shared`` common shingles suffice for sets of ``sizes`` in sum."""
        return 100 * shared >= self.percent * (sizes - shared)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one after the other, and pointers."""
    hashes, ptr = shingles_of(words_of(*text_buffer(texts)), width)
    owner = np.repeat(np.arange(len(texts)), np.diff(ptr))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def part_hashes(hashes: np.ndarray, ptr: np.ndarray, threshold: Threshold) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the parts of each set, for its own band and the one below, and owners."""
    sizes = np.diff(ptr)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    spread = mix(hashes ^ np.uint64(0x5851F42D4C957F2D))
    found = []
    for below in (0, 1):
        band = threshold.band(sizes) - below
        parts = threshold.parts(band)
        part = np.where(parts[owner] > 0, spread % np.maximum(parts, 1).astype(np.uint64)[owner], STRIDE - 1).astype(np.int64)
        few = np.floor((1 - threshold.share) / (1 + threshold.share) * 2 * sizes) < FEW_APART
        sent = part < np.where(few, np.minimum(parts, STRIDE - 1), np.minimum(parts, PARTS))[owner]
        key = owner[sent] * STRIDE + part[sent]
        order = np.argsort(key, kind="stable")
        key, starts = np.unique(key[order], return_index=True)
        if len(key):
            sums = np.add.reduceat(spread[sent][order], starts)
            place = (band[key // STRIDE] * STRIDE + key % STRIDE).astype(np.uint64)
            found.append((mix(sums + mix(place + np.uint64(1))), key // STRIDE))
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate([h for h, _ in found]), np.concatenate([o for _, o in found])


def describe_sets(docs: DataFrame, width: int, threshold: Threshold) -> DataFrame:
    """doc_id, n_shingles, 128 bits that identify the set, and the hashes of its parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes, ptr = shingle_sets(batch.column("text"), width)
            upto = np.concatenate([np.zeros((1, 2), np.uint64), np.cumsum(
                np.stack([mix(hashes), mix(hashes ^ np.uint64(0x2545F4914F6CDD1D))], axis=1), axis=0, dtype=np.uint64)])
            identity = (upto[ptr[1:]] - upto[ptr[:-1]]).view(np.int64)
            parts, owner = part_hashes(hashes, ptr, threshold)
            order = np.argsort(owner, kind="stable")
            ends = np.searchsorted(owner[order], np.arange(len(batch) + 1))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(np.diff(ptr)), pa.array(identity[:, 0]), pa.array(identity[:, 1]),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(parts[order].view(np.int64))),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "parts"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, parts array<long>"
    )


def tile_links(ids: np.ndarray, hashes: np.ndarray, ptr: np.ndarray, threshold: Threshold) -> list[tuple[int, int]]:
    """Links that connect the sets of one tile as all links together would."""
    sizes = np.diff(ptr)
    order = np.argsort(sizes, kind="stable")
    ids, sizes, starts = ids[order], sizes[order], ptr[:-1][order]
    sets = [hashes[a:a + n] for a, n in zip(starts, sizes)]
    bits = 64 << min(8, max(2, int(sizes.max()).bit_length() - 4))
    bitmap = np.zeros((len(ids), bits), bool)
    for k, shingles in enumerate(sets):
        bitmap[k, (shingles % np.uint64(bits)).astype(np.int64)] = True
    bitmap = np.packbits(bitmap, axis=1).view(np.uint64)
    label = np.arange(len(ids))
    links = []
    for k in range(len(ids) - 1):
        last = np.searchsorted(sizes, 100 * sizes[k] // threshold.percent, side="right")
        others = k + 1 + np.flatnonzero(label[k + 1:last] != label[k])
        if not len(others):
            continue
        both = sizes[k] + sizes[others]
        apart = np.bitwise_count(bitmap[others] ^ bitmap[k]).sum(axis=1, dtype=np.int64)
        for other in others[threshold.linked((both - apart) // 2, both)]:
            if label[other] != label[k]:
                shared = len(np.intersect1d(sets[k], sets[other], assume_unique=True))
                if threshold.linked(shared, sizes[k] + sizes[other]):
                    links.append((int(ids[k]), int(ids[other])))
                    label[label == label[other]] = label[k]
    return links


def _compare_tiles(tiles: DataFrame, width: int, threshold: Threshold) -> DataFrame:
    """Links within each tile of rows (tile, doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, held = None, []

        def links() -> pa.RecordBatch:
            sizes = np.concatenate([np.diff(ptr) for _, _, ptr in held])
            found = tile_links(
                np.concatenate([ids for ids, _, _ in held]), np.concatenate([h for _, h, _ in held]),
                np.concatenate([[0], np.cumsum(sizes)]), threshold,
            )
            pairs = np.array(found, np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in text_slices(batches):
            hashes, ptr = shingle_sets(batch.column("text"), width)
            keys, ids = batch.column("tile").to_numpy(), batch.column("doc_id").to_numpy()
            borders = np.flatnonzero(np.diff(keys)) + 1
            for a, b in zip([0, *borders], [*borders, len(keys)]):
                if keys[a] != tile:
                    if held:
                        yield links()
                    tile, held = keys[a], []
                held.append((ids[a:b], hashes[ptr[a]:ptr[b]], ptr[a:b + 1] - ptr[a]))
        if held:
            yield links()

    return tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(run, "a long, b long")


def jaccard_components(docs: DataFrame, width: int = 3, percent: int = 90) -> DataFrame:
    """Connect documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: doc_id, n_shingles, component_id, the smallest doc_id that
    links lead to.  A text of fewer than ``width`` words has one shingle; null,
    empty and blank texts have none and link with nothing.  Rows that repeat a
    doc_id count as one document.  An empty table gives no rows.
    """
    threshold = Threshold(percent)
    described = stored(describe_sets(docs, width, threshold), "shingle_sets")
    sets = described.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min(F.struct("doc_id", "n_shingles", "parts")).alias("first")
    ).select("set_a", "set_b", "first.*")
    parts = sets.select("doc_id", F.explode("parts").alias("part"))
    hubs = parts.groupBy("part").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub != last")
    # Most parts of a document lead to the same few hubs, so its links are brought together before the search.
    shared = parts.join(hubs.select("part", "hub"), "part").select("doc_id", "hub").repartition("doc_id")
    groups = connected_components(shared)

    # Blocks of a group: large groups by band of size first, then by hash.
    sizes = described.select("doc_id", "n_shingles").groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    members = stored(groups.withColumnRenamed("node", "doc_id").join(sizes, "doc_id"), "candidates")
    load = F.greatest(F.count("*") / TILE_SETS, F.sum("n_shingles") / TILE_SHINGLES)
    large = members.groupBy("component").agg(load.alias("load"))
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / -math.log(threshold.share) + 1e-9)
    banded = members.join(large, "component").select(
        "doc_id", "component", "n_shingles",
        F.explode(F.when(F.col("load") > 1, F.array(band, band - 1)).otherwise(F.array(F.lit(-9)))).alias("band"),
    )
    blocks = banded.groupBy("component", "band").agg(F.ceil(load).alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    tiles = banded.join(blocks, ["component", "band"]).select(
        "doc_id", "component", "band", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    ).select("doc_id", F.xxhash64("component", "band", F.least("own", "other"), F.greatest("own", "other")).alias("tile"))
    texts = possible_matches(docs.select("doc_id", "text"), members).join(tiles, "doc_id")
    # Stored first: comparing and contracting in one task would need two Python workers for each core.
    links = connected_components(stored(_compare_tiles(texts, width, threshold), "tile_links"))

    classes = sets.select("set_a", "set_b", F.col("doc_id").alias("node")).join(links, "node", "left").select(
        "set_a", "set_b", F.coalesce("component", "node").alias("component_id")
    )
    return described.select("doc_id", "n_shingles", "set_a", "set_b").join(classes, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
