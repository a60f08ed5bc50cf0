"""Document fingerprints that add up: a homomorphic hash of the paragraph multiset.

Every paragraph hashes to a wide vector of 16-bit numbers, and a document's
fingerprint is the sum of its paragraphs' vectors modulo 2 ** 16.  The order of
paragraphs does not matter, and a paragraph is inserted or deleted by adding or
subtracting its vector.  The vector has two parts:

- ``EXACT`` lanes from a cryptographic hash of the paragraph's bytes: two
  documents agree in them only if they hold the same paragraphs;
- ``NEAR`` lanes to which every run of three words adds +1 or -1: the distance
  of two documents in them estimates how many such runs differ.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text_arrays import shingles_of, text_slices, words_of

EXACT = 32
NEAR = 256
RUN_WORDS = 3


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row of EXACT + NEAR numbers per text."""
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    paragraphs = [t.split(b"\n") for t in raw]
    counts = np.array([len(p) for p in paragraphs])
    digests = b"".join([hashlib.blake2b(p, digest_size=2 * EXACT).digest() for part in paragraphs for p in part])
    firsts = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(np.int64)
    exact = np.add.reduceat(np.frombuffer(digests, "<u2").reshape(-1, EXACT), firsts, axis=0, dtype=np.uint16)
    # Every paragraph counts as a document of its own, so no run crosses a line end.
    lengths = np.array([len(p) for part in paragraphs for p in part])
    data = np.frombuffer(b"".join(b"".join(part) for part in paragraphs), np.uint8)
    runs, ptr = shingles_of(words_of(data, np.concatenate([[0], np.cumsum(lengths)])), RUN_WORDS)
    owner = np.repeat(np.repeat(np.arange(len(texts)), counts), np.diff(ptr))
    lane = owner * NEAR + (runs % np.uint64(NEAR)).astype(np.int64)
    sign = 1.0 - 2.0 * ((runs >> np.uint64(40)) & np.uint64(1)).astype(np.float64)
    near = np.bincount(lane, sign, len(texts) * NEAR).astype(np.int64).astype(np.uint16)
    return np.hstack([exact, near.reshape(-1, NEAR)])


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of three-word runs that two fingerprints have in common, 0 to 1.

    Equal fingerprints give 1.  The standard error is about 1 / sqrt(NEAR).
    """
    x, y = (v[:, EXACT:].astype(np.int16).astype(np.float64) for v in (a, b))
    apart, total = ((x - y) ** 2).sum(axis=1), (x ** 2).sum(axis=1) + (y ** 2).sum(axis=1)
    share = np.clip(1 - apart / np.maximum(total, 1), 0, 1)
    return np.where((a == b).all(axis=1), 1.0, np.where(total == 0, 0.0, share))


def as_text(vectors: np.ndarray) -> list[str]:
    """Fingerprints as base64 of their little-endian 16-bit numbers."""
    return [base64.b64encode(row.tobytes()).decode() for row in vectors.astype("<u2")]


def from_text(fingerprint: str) -> np.ndarray:
    """The vector of one fingerprint."""
    return np.frombuffer(base64.b64decode(fingerprint), "<u2")


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by the first characters of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def with_successors(docs: DataFrame) -> DataFrame:
    """Deal documents out so that each row is followed by the next doc_id in its task.

    Adds ``span``, a range of doc_ids, and ``guest``: true for the copy of the
    next span's first document that ends each span (the last span ends with the
    first document of all).  The driver holds one doc_id per span.
    """
    spark = docs.sparkSession
    spans = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))).alias("place"))
    cuts = ids.where("doc_id is not null").approxQuantile("place", [k / spans for k in range(1, spans)], 0.1 / spans)
    borders = [float("-inf"), *sorted({0.0, *cuts}), float("inf")]
    cutter = Bucketizer(splits=borders, inputCol="place", outputCol="span")
    firsts = [r for r in cutter.transform(ids).groupBy("span").agg(F.min("doc_id").alias("doc_id")).orderBy("span").collect()]
    guests = [(r.doc_id, firsts[k - 1].span) for k, r in enumerate(firsts)]
    placed = cutter.transform(docs.select("doc_id", "text").withColumn(
        "place", F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf")))
    ))
    extra = spark.createDataFrame(guests, "first_id long, guest_span double")
    copies = placed.join(F.broadcast(extra), F.col("doc_id") == F.col("first_id"), "left")
    spots = F.array(F.struct("span", F.lit(False).alias("guest")), F.struct(F.col("guest_span").alias("span"), F.lit(True).alias("guest")))
    return (
        copies.select("doc_id", "text", F.explode(spots).alias("spot"))
        .where("spot.span is not null")
        .select("doc_id", "text", F.col("spot.span").alias("span"), F.col("spot.guest").alias("guest"))
        .repartition("span")
        .sortWithinPartitions("span", "guest", "doc_id", "text")
    )


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and a half-edited version of it.

    Takes ``doc_id`` and ``text``; other columns are ignored.  The edited text
    ends with the start of the next document in doc_id order; the last document
    is followed by the first.  Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, and the likeness of the fingerprint to the
    edited text's (near_edited) and the next document's (near_next).  A null
    text is empty; two empty texts have likeness 1.  Rows that repeat a doc_id
    follow each other in order of text.  An empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: list[tuple] = []
        for batch in text_slices(batches):
            names = ("doc_id", "text", "span", "guest")
            rows = last + list(zip(*(batch.column(n).to_pylist() for n in names)))
            last = rows[-1:]
            texts = [r[1] or "" for r in rows]
            pairs = [k for k, (a, b) in enumerate(zip(rows, rows[1:])) if a[2] == b[2] and not a[3]]
            if not pairs:
                continue
            changed = [edited(texts[k], texts[k + 1]) for k in pairs]
            own, new = fingerprints(texts), fingerprints(changed)
            here = own[pairs]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([rows[k][0] for k in pairs], pa.int64()),
                    pa.array([len(texts[k]) for k in pairs], pa.int64()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed]),
                    pa.array(as_text(here)),
                    pa.array(as_text(new)),
                    pa.array(likeness(here, new)),
                    pa.array(likeness(here, own[[k + 1 for k in pairs]])),
                ],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )

    return with_successors(docs).mapInArrow(
        run,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )
