"""Spectra and whitened vectors against a dense eigendecomposition."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import queries, whitening
from tillroll.llm.spectra import Spectrum


@pytest.mark.parametrize("seed", range(30))
def test_spectra_equal_a_dense_decomposition(seed):
    random = np.random.default_rng(seed)
    size = int(random.integers(1, 24))
    rows = random.normal(size=(int(random.integers(2, 60)), size)) * 10.0 ** random.integers(-6, 3, size)
    if seed % 3 == 0:
        rows = np.repeat(np.round(rows * 10), 3, axis=0)
    if seed % 5 == 0:
        rows[:, -1] = rows[:, 0]
    one, two = Spectrum.empty(size), Spectrum.empty(size)
    half = len(rows) // 2
    for row in rows[:half]:  # single vectors
        one.add(row[None])
    two.add(rows[half:])  # a condensed block
    one.merge(two)
    centred = rows - rows.mean(axis=0)
    scatter = centred.T @ centred
    scale = np.abs(scatter).max() + 1e-9
    assert one.count == len(rows) and np.allclose(one.mean, rows.mean(axis=0))
    assert np.abs(one.vectors.T @ one.vectors - np.eye(size)).max() < 1e-12
    assert np.abs(one.vectors * one.values @ one.vectors.T - scatter).max() < 1e-11 * scale


def check(rows, expected):
    """Whitened rows against the eigenvectors of the exact covariance."""
    n, sums = len(expected), expected.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(expected.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    whitened = (expected - sums / n) @ axes / np.sqrt(np.maximum(values, 1e-300))
    got = np.array([r.whitened for r in rows])
    assert np.allclose(np.abs(got), np.abs(whitened[:, :got.shape[1]]), atol=1e-8)
    assert [r.deviation for r in rows] == ((n * expected - sums) ** 2).sum(axis=1).tolist()
    return values


def test_many_small_parts(spark):
    random = np.random.default_rng(5)
    vectors = np.floor(random.normal(size=(900, 12)) * np.arange(1, 13) * 50).astype(int) + 100_000
    rows = [(k, v, 1) for k, v in enumerate(vectors.tolist())]
    df = spark.createDataFrame(rows, "vec_id long, x array<long>, deviation int").repartition(40, "vec_id")
    model = whitening.fit_whitening(df, "x", components=5)
    assert model.identity_error < 1e-9
    values = check(whitening.whiten(df, "x", model).orderBy("vec_id").collect(), vectors)
    assert np.allclose(model.explained, values[:5] / values.sum())


def test_odd_vectors(spark):
    """Nulls, other lengths, too large entries, few directions and empty tables."""
    rows = [(1, [1, 2, 3]), (2, [1, 2, 3]), (3, [3, 4, 3]), (4, None), (5, [1, None, 2]), (6, [1]), (7, []), (8, [1 << 60, 0, 0])]
    df = whitening.usable_vectors(spark.createDataFrame(rows, "vec_id long, x array<long>"), "x")
    assert sorted(r.vec_id for r in df.collect()) == [1, 2, 3]
    model = whitening.fit_whitening(df, "x")
    assert len(model.variances) == 1
    check(whitening.whiten(df, "x", model).orderBy("vec_id").collect(), np.array([[1, 2, 3], [1, 2, 3], [3, 4, 3]]))
    none = whitening.usable_vectors(df.limit(0), "x")
    assert none.count() == 0 and whitening.fit_whitening(none, "x") is None
    same = df.where("vec_id < 3")
    model = whitening.fit_whitening(same, "x")
    assert [r.whitened for r in whitening.whiten(same, "x", model).collect()] == [[], []]


def test_embedding_table(spark, tmp_path):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(60, 10)).astype(np.float32)
    bad = [(100, None), (101, [float("nan")] * 10), (102, [None] + [0.0] * 9), (103, [float("inf")] * 10)]
    rows = [*((k, v) for k, v in enumerate(vectors.tolist())), *bad]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = queries.whitened_embeddings(spark, str(tmp_path)).orderBy("vec_id", "component")
    assert got.count() == 60 * 8
    assert got.agg(F.max("identity_error")).first()[0] < 1e-9 and {r.n for r in got.collect()} == {60}
    per_vector = got.groupBy("vec_id").agg(F.collect_list("whitened").alias("whitened"), F.max("deviation").alias("deviation"))
    check(per_vector.orderBy("vec_id").collect(), np.floor(1024 * vectors.astype(float)).astype(int) + 100_000)
