"""Connected components of a graph whose edges fit no single machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.session import materialize


def local_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0 to n-1, the smallest node of their component under the given links."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node on an edge; the component is its smallest node.

    ``edges`` has two long columns; direction, repeats and loops don't matter. Nodes hang themselves on the smallest
    neighbour, alternating between larger and smaller neighbours, until every component is a star. Each round is written
    to the checkpoint folder, so a lost executor repeats only that round.
    """
    a, b = edges.columns
    stars = materialize(edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).head()
        if not state[0] or state == before:
            return (stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
                    .unionByName(stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()))
        before = state
        both = stars.unionByName(stars.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least")).select(
            F.col("high").alias("hub"), F.least("high", "least").alias("least"))
        larger = (both.where("low > high").join(least, F.col("high") == F.col("hub"))
                  .select(F.col("low").alias("high"), F.col("least").alias("low")))
        least = larger.groupBy("high").agg(F.min("low").alias("least")).withColumnRenamed("high", "hub")
        smaller = (larger.join(least, F.col("high") == F.col("hub")).where("low > least")
                   .select(F.col("low").alias("high"), F.col("least").alias("low")))
        stars = materialize(smaller.unionByName(least.select(F.col("hub").alias("high"), F.col("least").alias("low"))).distinct())
