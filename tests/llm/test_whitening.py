"""Whitening against the eigenvectors of the covariance, also with equal variances and directions without any."""

from __future__ import annotations

import numpy as np
import pytest

from faregrid.llm import queries, whitening


def compared(model: whitening.Whitening, x: np.ndarray, k: int) -> None:
    """Assert that ``model`` holds the ``k`` strongest components of the rows of ``x``."""
    centred = x - x.mean(axis=0)
    covariance = centred.T @ centred / len(x)
    values = np.linalg.eigvalsh(covariance)[::-1]
    assert model.n == len(x) and len(model.variances) == k
    assert np.allclose(model.variances, values[:k], rtol=1e-10)
    assert np.isclose(model.total_variance, values.sum())
    assert np.allclose(model.components @ model.components.T, np.eye(k), atol=1e-10)
    assert np.allclose(model.components @ covariance, model.variances[:, None] * model.components, atol=1e-9 * values[0])
    assert model.identity_error < 1e-9


@pytest.mark.parametrize("kind", ["double", "long"])
def test_components_are_eigenvectors(spark, kind):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((300, 9)) * np.arange(1, 10) * 40 + 1_000_000
    x = np.floor(x).astype(int) if kind == "long" else x
    rows = spark.createDataFrame([(v.tolist(),) for v in x], f"x array<{kind}>").repartition(4)
    model = whitening.fit(rows, components=5)
    compared(model, x, 5)
    white = np.array([r.whitened for r in whitening.whiten(rows, model, "x").collect()])
    assert np.allclose(white.T @ white / len(x), np.eye(5), atol=1e-9)


def test_equal_variances_and_flat_directions(spark):
    # The corners of a box: three equal variances, one smaller, and two directions in which nothing varies.
    corners = np.array([[a, b, c, d / 2, 7, a + b] for a in (-1.0, 1) for b in (-1.0, 1) for c in (-1.0, 1) for d in (-1.0, 1)])
    compared(whitening.fit(spark.createDataFrame([(v.tolist(),) for v in corners], "x array<double>"), components=6), corners, 4)
    same = whitening.fit(spark.createDataFrame([([1.0, 2.0],)] * 3, "x array<double>"))
    assert same.n == 3 and len(same.variances) == 0


def test_report_leaves_out_incomplete_vectors_and_counts_equal_ones_once(spark, tmp_path):
    rng = np.random.default_rng(8)
    x = rng.standard_normal((60, 4)).astype(np.float32)
    x[50:] = x[0]
    odd = [None, [], [1.0, None, 1.0, 1.0], [float("nan")] * 4, [1.0] * 3, [float("inf")] * 4, [1e30] * 4]
    rows = [(i, v, 1) for i, v in enumerate([*x.tolist(), [0.0] * 4, *odd])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, component int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.whitened_embeddings(spark, str(tmp_path), components=3).collect()
    grid = np.floor(np.vstack([x, np.zeros((1, 4))]).astype(float) * 64).astype(int) + 1_000_000
    distinct = np.unique(grid, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    assert sorted((r.vec_id, r.component) for r in found) == [(i, c) for i in range(61) for c in (1, 2, 3)]
    assert all(r.n == n and r.deviation == ((n * grid[r.vec_id] - sums) ** 2).sum() and r.identity_error < 1e-9 for r in found)
    spark.createDataFrame(rows[61:], "vec_id long, embedding array<float>, component int").limit(0).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert queries.whitened_embeddings(spark, f"{tmp_path}/none").count() == 0
