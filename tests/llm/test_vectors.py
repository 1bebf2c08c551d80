"""Vector search and near-duplicate links against all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from faregrid.llm import vector_dedup, vector_search

SCHEMA = "vec_id long, embedding array<float>, label int, score int"


def made_up_vectors():
    """Invented vectors in clusters, with copies, ties, null labels and vectors that take no part."""
    rng = np.random.default_rng(5)
    centers = rng.standard_normal((20, 16))
    points = (centers[rng.integers(0, 20, 300)] + 0.15 * rng.standard_normal((300, 16))).astype(np.float32)
    points[250:280] = points[10]
    rows = [(i, p.tolist(), int(i % 3 > 0), 0) for i, p in enumerate(points)]
    rows[5] = (5, rows[5][1], None, 0)
    odd = [None, [], [0.0] * 16, [1.0] * 15 + [None], [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15]
    return points, rows + [(300 + i, v, 1, 0) for i, v in enumerate(odd)]


@pytest.mark.parametrize("leaf", [4, 64])
def test_factor_one_finds_the_nearest_exactly(spark, leaf, monkeypatch):
    monkeypatch.setattr(vector_search, "LEAF_ROWS", leaf)
    points, rows = made_up_vectors()
    found = vector_search.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, k=7).collect()
    scores = points.astype(float) @ points.astype(float).T
    for q in range(0, 300, 20):
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        order = sorted((i for i in range(300) if i != q), key=lambda i: (-round(scores[q, i], 9), i))[:7]
        assert [v for _, v, _ in own] == order
        assert np.allclose([s for *_, s in own], scores[q, order])
    assert len(found) == 15 * 7


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", 8)
    points, rows = made_up_vectors()
    found = {r.vec_id: r for r in vector_dedup.link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    unit = points / np.linalg.norm(points.astype(float), axis=1)[:, None]
    label = np.array([r[2] if r[2] is not None else -1 for r in rows[:300]])
    links = (unit @ unit.T >= 0.93) & (label[:, None] == label) & (label >= 0)[:, None] & ~np.eye(300, dtype=bool)
    assert len(found) == len(rows)
    counts = np.array([found[i].n_links for i in range(300)])
    assert (counts <= links.sum(axis=1)).all() and counts.sum() >= 0.99 * links.sum()
    assert found[5].n_links == 0 and found[5].kept
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(300, len(rows)))
    assert all(found[i].component_id == found[found[i].component_id].component_id for i in range(300))


def test_share_of_compared_pairs_falls_with_more_rows():
    rng, shares = np.random.default_rng(3), []
    base = rng.standard_normal((2000, 64))
    unit = base / np.linalg.norm(base, axis=1)[:, None]
    side = rng.standard_normal(unit.shape)
    side -= (side * unit).sum(axis=1)[:, None] * unit
    near = 0.93 * unit + np.sqrt(1 - 0.93 ** 2) * side / np.linalg.norm(side, axis=1)[:, None]
    for n in (50_000, 200_000, 5_000_000):
        shape = vector_dedup.hash_shape(n, 0.93)
        keys = vector_dedup.bucket_keys(unit, shape)
        assert (keys == vector_dedup.bucket_keys(near, shape)).any(axis=1).mean() >= 0.98
        assert (keys[7:9, :3] == vector_dedup.bucket_keys(unit[7:9], shape, 3)).all()
        shares.append(np.mean([(keys == np.roll(keys, k, axis=0)).sum(axis=1).mean() for k in range(1, 200)]))
    assert shares[1] < 0.7 * shares[0] and shares[2] < 0.3 * shares[1]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert vector_search.nearest(empty, F.lit(True)).count() == 0
    assert vector_dedup.link_vectors(empty).count() == 0
