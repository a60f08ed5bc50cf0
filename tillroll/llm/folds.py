"""Reproducible folds and bounded samples of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column | str, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string").cast("binary")) % folds


def sample_ids(ids: DataFrame, rows: int, salt: int = 0) -> DataFrame:
    """At most ``rows`` rows of ``ids``, those whose doc_id hashes lowest."""
    return ids.orderBy(F.xxhash64("doc_id", F.lit(salt)), "doc_id").limit(rows)
