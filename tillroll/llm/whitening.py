"""Whitening of embeddings: uncorrelated components of equal variance.

Every task follows the spectrum of the vectors it reads by rank-one updates
(``spectra``).  The tasks' spectra are merged a few at a time.  The result is a
basis close to the principal axes.  Further passes measure the covariance of all
vectors in this basis, exactly centred, and turn the basis to its eigenvectors
(Rayleigh-Ritz) until the whitened components are uncorrelated.

Vectors are whole numbers, such as scaled embeddings, so their sums are exact.
No step holds more than a few matrices of dimensions x dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.spectra import Spectrum
from tillroll.llm.storage import stored

FAN_IN = 16
MAX_PASSES = 6
TOLERANCE = 1e-10
LARGEST = 1 << 44

PART_SCHEMA = "part long, count long, sums array<long>, mean array<double>, diagonal array<double>, matrix array<double>"
_PART = pa.schema([
    ("part", pa.int64()), ("count", pa.int64()), ("sums", pa.list_(pa.int64())), ("mean", pa.list_(pa.float64())),
    ("diagonal", pa.list_(pa.float64())), ("matrix", pa.list_(pa.float64())),
])


@dataclass
class Whitening:
    """A fitted transformation; ``axes`` holds one unit vector per column."""

    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def _matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _row(part: int, count: int, sums, mean, diagonal, matrix) -> pa.Table:
    row = {"part": part, "count": count, "sums": sums, "mean": mean, "diagonal": diagonal, "matrix": np.ravel(matrix)}
    return pa.Table.from_pylist([row], _PART)


def _merge_spectra(rows: list[dict], part: int) -> pa.Table:
    """One spectrum of the vectors of several, in the order of their parts."""
    whole, sums = Spectrum.empty(len(rows[0]["mean"])), 0
    for row in rows:
        size = len(row["mean"])
        matrix = np.array(row["matrix"]).reshape(size, size)
        other = Spectrum(row["count"], np.array(row["mean"]), np.array(row["diagonal"]), matrix)
        if whole.count:
            whole.merge(other)
        else:
            whole = other
        sums = sums + np.array(row["sums"])
    return _row(part, whole.count, sums, whole.mean, whole.values, whole.vectors)


def _add_products(rows: list[dict], part: int) -> pa.Table:
    """The sum of several matrices."""
    return _row(part, 0, [], [], [], np.sum([row["matrix"] for row in rows], axis=0))


def _combined(parts: DataFrame, merge: Callable[[list[dict], int], pa.Table]) -> dict | None:
    """Merge all parts, FAN_IN at a time in tasks; None without any."""

    def group(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["part"])
        return merge(rows, rows[0]["part"] // FAN_IN)

    parts = stored(parts, "whitening_parts")
    while parts.count() > FAN_IN:
        parts = stored(parts.groupBy(F.expr(f"part div {FAN_IN}")).applyInArrow(group, PART_SCHEMA), "whitening_parts")
    rows = [row.asDict() for row in parts.orderBy("part").collect()]
    return merge(rows, 0).to_pylist()[0] if rows else None


def _spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One spectrum of all vectors of a task."""
    whole, sums = None, 0
    for batch in batches:
        if len(batch):
            vectors = _matrix(batch.column("x"))
            whole = whole or Spectrum.empty(vectors.shape[1])
            whole.add(vectors.astype(np.float64))
            sums = sums + vectors.sum(axis=0)
    if whole:
        part = TaskContext.get().partitionId()
        yield from _row(part, whole.count, sums, whole.mean, whole.values, whole.vectors).to_batches()


def _covariance(vectors: DataFrame, count: int, sums: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The covariance of all vectors in the basis ``axes``."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                seen = ((_matrix(batch.column("x")) * count - sums) / count) @ axes
                total = seen.T @ seen if total is None else total + seen.T @ seen
        if total is not None:
            yield from _row(TaskContext.get().partitionId(), 0, [], [], [], total).to_batches()

    whole = _combined(vectors.mapInArrow(products, PART_SCHEMA), _add_products)
    return np.array(whole["matrix"]).reshape(axes.shape) / count


def usable_vectors(rows: DataFrame, column: str) -> DataFrame:
    """The rows whose vector takes part, with whole numbers in ``column``.

    Left out are null vectors, vectors with null entries or with entries beyond
    LARGEST (their sums would not be exact), and vectors of another length than
    most have (of equally frequent lengths, the longest counts).
    """
    whole = F.exists(column, lambda v: v.isNull() | (F.abs(v) > LARGEST))
    rows = rows.where(F.col(column).isNotNull() & (F.size(column) > 0) & ~F.coalesce(whole, F.lit(True)))
    lengths = rows.groupBy(F.size(column).alias("length")).count()
    usual = lengths.agg(F.max(F.struct("count", "length"))["length"]).first()[0]
    return rows.where(F.size(column) == (usual or 0))


def fit_whitening(rows: DataFrame, column: str, components: int = 8) -> Whitening | None:
    """Fit on all vectors of ``usable_vectors``; None if there are none.

    Directions in which the vectors do not vary have no whitened component, so
    there may be fewer than ``components``.
    """
    vectors = rows.select(F.col(column).alias("x"))
    whole = _combined(vectors.mapInArrow(_spectra, PART_SCHEMA), _merge_spectra)
    if whole is None:
        return None
    count, sums = whole["count"], np.array(whole["sums"])
    axes = np.array(whole["matrix"]).reshape(len(sums), -1)[:, ::-1]
    covariance = _covariance(vectors, count, sums, axes)
    for _ in range(MAX_PASSES):
        _, turn = np.linalg.eigh(covariance)
        axes = np.linalg.qr(axes @ turn[:, ::-1])[0]
        covariance = _covariance(vectors, count, sums, axes)
        variances = np.diag(covariance)
        kept = variances[:components] > max(variances.max(), 0) * len(sums) * np.finfo(np.float64).eps
        k = int(kept.argmin()) if not kept.all() else len(kept)
        scale = np.sqrt(variances[:k])
        error = float(np.abs(covariance[:k, :k] / np.outer(scale, scale) - np.eye(k)).max(initial=0.0))
        if error <= TOLERANCE:
            break
    return Whitening(count, sums, axes[:, :k], variances[:k], variances[:k] / max(variances.sum(), 1e-300), error)


def whiten(rows: DataFrame, column: str, model: Whitening) -> DataFrame:
    """All columns of ``rows`` with ``whitened`` (array<double>) and ``deviation``.

    ``deviation`` is the sum over dimensions of (n x - S)^2, exact for n vectors
    with sums S; null where it needs more than 64 bits.  ``rows`` come from
    ``usable_vectors``; columns with the two new names are replaced.
    """
    rows = rows.drop("whitened", "deviation")
    scaled = model.axes / np.sqrt(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            away = _matrix(batch.column(column)) * model.count - model.sums
            whitened = (away / model.count) @ scaled
            borders = np.arange(len(batch) + 1, dtype=np.int32) * scaled.shape[1]
            # Whole numbers wrap around, so a sum that fits is right whatever came between.
            deviation = (away * away).sum(axis=1)
            too_large = (away.astype(np.float64) ** 2).sum(axis=1) > 9.2e18
            columns = [pa.ListArray.from_arrays(pa.array(borders), pa.array(whitened.ravel())), pa.array(deviation, mask=too_large)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "whitened", "deviation"])

    added = [T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("deviation", T.LongType())]
    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, *added]))
