"""Leave out rows whose id a table does not have, before they are shuffled."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text_arrays import mix

FILTER_BITS = 1 << 26
PROBES = 4


def _places(ids: np.ndarray) -> list[np.ndarray]:
    spread = ids.astype(np.int64).view(np.uint64)
    return [(mix(spread + np.uint64(k + 1)) % np.uint64(FILTER_BITS)).astype(np.int64) for k in range(PROBES)]


def marked_words(ids: DataFrame) -> DataFrame:
    """The filter of ``ids`` in words of 64 bits, those that are 0 left out.

    However many ids there are, it has at most FILTER_BITS / 64 rows: word, bits.
    """

    def spots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            place = np.unique(np.concatenate(_places(batch.column("doc_id").to_numpy())))
            word, starts = np.unique(place // 64, return_index=True)
            bits = np.bitwise_or.reduceat(np.uint64(1) << (place % 64).astype(np.uint64), starts)
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(bits.view(np.int64))], ["word", "bits"])

    return ids.select("doc_id").mapInArrow(spots, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits"))


def possible_matches(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids``, and a few others.

    A Bloom filter of FILTER_BITS bits, 8 MB, goes to every task whatever the
    number of ids.  With up to some ten million ids it stops nearly all other
    rows; with far more it lets them pass, so a join must follow.
    """
    # As Arrow columns: a Python object per row would take many times the filter's size.
    found = marked_words(ids).toArrow()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[found.column("word").to_numpy()] = found.column("bits").to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = _places(batch.column("doc_id").to_numpy())
            yield batch.filter(pa.array(np.all([table[p // 64] >> (p % 64) & 1 for p in places], axis=0).astype(bool)))

    return docs.mapInArrow(run, docs.schema)
