"""Nearest neighbours by inner product with vantage-point trees.

Rows are dealt into shards and every shard builds a tree. Inner products order rows as Euclidean distances do once each
vector gets one more component that lifts all of them to equal length, so the triangle inequality can rule out subtrees.
Batches of queries walk a tree together. The best rows of all shards are merged for each query.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregrid.llm.vectors import matrix, usable

#: Rows of a shard and queries that visit it together, on average; a leaf's rows at most.
SHARD_ROWS, QUERY_ROWS, LEAF_ROWS = 8192, 4096, 64


class VantageTree:
    """A tree over the rows of ``points``; each node parts its rows by their distance from one of them."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.ids, self.points = ids, points
        norms = (points ** 2).sum(axis=1)
        self.radius = math.sqrt(norms.max()) if len(points) else 1.0
        self.lifted = np.hstack([points, np.sqrt(np.clip(self.radius ** 2 - norms, 0, None))[:, None]])
        self.root = self._build(np.arange(len(points)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= LEAF_ROWS:
            return rows
        pivot = self.lifted[rows[0]]
        far = np.sqrt(((self.lifted[rows] - pivot) ** 2).sum(axis=1))
        order = np.argsort(far, kind="stable")
        half = len(rows) // 2
        near, rest = order[:half], order[half:]
        return pivot, far[near[-1]], far[rest[0]], self._build(rows[near]), self._build(rows[rest])

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of each query's ``k`` best rows but itself; -inf where there are fewer."""
        self.query_ids, self.queries, self.k, self.factor = query_ids, queries, k, factor
        lengths = np.sqrt((queries ** 2).sum(axis=1))
        self.scale = self.radius / lengths
        self.spots = np.hstack([queries * self.scale[:, None], np.zeros((len(queries), 1))])
        self.best = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self._visit(self.root, np.arange(len(queries)))
        return self.found, self.best

    def _reach(self, active: np.ndarray) -> np.ndarray:
        """Distance within which a row would still be among the best, with room for rounding."""
        worst = self.best[active, -1]
        return np.sqrt(np.clip(2 * self.radius ** 2 - 2 * self.scale[active] * worst, 0, None)) + 1e-6 * self.radius

    def _visit(self, node, active: np.ndarray) -> None:
        if not len(active):
            return
        if isinstance(node, np.ndarray):
            self._scan(node, active)
            return
        pivot, inner, outer, near, rest = node
        far = np.sqrt(((self.spots[active] - pivot) ** 2).sum(axis=1))
        inside = far <= (inner + outer) / 2
        for part, order in ((inside, (near, rest)), (~inside, (rest, near))):
            own, distance = active[part], far[part]
            for child in order:
                gap = distance - inner if child is near else outer - distance
                keep = self.factor * gap <= self._reach(own)
                self._visit(child, own[keep])

    def _scan(self, rows: np.ndarray, active: np.ndarray) -> None:
        # einsum adds up each product alike wherever it stands, so equal vectors tie exactly
        scores = np.einsum("qd,cd->qc", self.queries[active], self.points[rows])
        scores[self.query_ids[active][:, None] == self.ids[rows][None, :]] = -np.inf
        scores = np.hstack([self.best[active], scores])
        ids = np.hstack([self.found[active], np.broadcast_to(self.ids[rows], (len(active), len(rows)))])
        order = np.lexsort((ids, -scores), axis=1)[:, :self.k]
        self.best[active] = np.take_along_axis(scores, order, 1)
        self.found[active] = np.take_along_axis(ids, order, 1)


def nearest(rows: DataFrame, is_query, k: int = 20, factor: float = 1.0, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """``(query_id, rank, <id_column>, score)``: each query's ``k`` rows of largest inner product but itself.

    ``is_query`` is a condition on ``rows``. Subtrees are skipped when ``factor`` times the distance that the triangle
    inequality guarantees lies beyond the best rows so far: 1 is exact, more is faster and may miss rows. Ties go to the
    smaller id. Null or zero vectors and those with null or non-finite components take no part; vectors are only compared
    with those of equal length. Ids are unique; a row with a null id takes no part.
    """
    rows = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"),
                       F.coalesce(is_query, F.lit(False)).alias("query"), F.size(vector_column).alias("width"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector")))
    n, n_queries = rows.agg(F.count("*"), F.count(F.when(F.col("query"), 1))).head()
    shards, blocks = -(-n // SHARD_ROWS) or 1, -(-n_queries // QUERY_ROWS) or 1
    deal = lambda seed, parts: F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(parts)).cast("int")
    everywhere = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    candidates = rows.withColumn("query", F.lit(False)).withColumn("shard", deal(1, shards)).withColumn("block", everywhere(blocks))
    queries = rows.where("query").withColumn("block", deal(2, blocks)).withColumn("shard", everywhere(shards))

    def search(table: pa.Table) -> pa.Table:
        ids, query = table["id"].to_numpy(), table["query"].to_numpy()
        own = matrix(table["vector"])
        if query.all() or not query.any():
            return schema.empty_table()
        found, best = VantageTree(ids[~query], own[~query]).search(ids[query], own[query], k, factor)
        kept = best > -np.inf
        return pa.table([np.repeat(ids[query], kept.sum(axis=1)), found[kept], best[kept]], schema=schema)

    schema = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])
    found = (candidates.unionByName(queries).groupBy("width", "shard", "block")
             .applyInArrow(search, "query_id long, id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))
