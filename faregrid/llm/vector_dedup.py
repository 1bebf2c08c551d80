"""Near-duplicate embeddings by Euclidean hashing.

Vectors of length one are projected on random Gaussian directions and the projections are cut into steps. Near vectors
often agree in all steps of a table, and with several tables a near pair meets in at least one almost surely. Pairs that
meet are checked by exact cosine. Each pair counts in the first table where it meets, so links are counted without listing
pairs, and crowded buckets are divided into cells that are compared two by two.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.llm.components import components, local_roots
from faregrid.llm.vectors import matrix, usable
from faregrid.session import materialize

#: The step that projections are cut into, and the chance that a pair just at the threshold meets in no table.
STEP, MISSED = 1.5, 0.002
#: Rows of a cell, and unrelated rows that a bucket holds, on average.
CELL_ROWS, CHANCE_ROWS = 256, 128
#: Projections are summed as whole numbers, so that a vector has the same keys in whatever batch it comes.
_GRID = 2.0 ** 18


def agreement(cosine: float) -> float:
    """The chance that one projection puts two vectors of length one and this cosine in the same step."""
    ratio = STEP / math.sqrt(max(2 - 2 * cosine, 1e-12))
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-ratio ** 2 / 2))


def hash_shape(n_rows: int, threshold: float) -> tuple[int, int]:
    """Hash tables and projections of each for ``n_rows`` rows that may link.

    Projections grow with the logarithm of the rows, so that a bucket's unrelated rows stay as few; tables grow just so much
    that near pairs still meet. The share of all pairs that is compared thus falls as rows are added.
    """
    projections = max(2, math.ceil(math.log(max(n_rows, 1) / CHANCE_ROWS) / -math.log(agreement(0))))
    return math.ceil(math.log(MISSED) / math.log1p(-min(agreement(threshold) ** projections, 1 - 1e-9))), projections


@lru_cache(maxsize=4)
def _directions(width: int, tables: int, projections: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(11)
    count = tables * projections
    return (np.round(rng.standard_normal((width, count)) * _GRID), np.round(rng.uniform(0, STEP, count) * _GRID ** 2),
            rng.integers(-2 ** 63, 2 ** 63 - 1, projections) | 1)


def bucket_keys(unit: np.ndarray, shape: tuple[int, int], first: int | None = None) -> np.ndarray:
    """One integer key for each row of a matrix of vectors of length one and each table, or just the ``first`` tables."""
    tables, projections = shape
    first = tables if first is None else first
    directions, offsets, mix = _directions(unit.shape[1], tables, projections)
    count = first * projections
    steps = np.floor((np.round(unit * _GRID) @ directions[:, :count] + offsets[:count]) / (STEP * _GRID ** 2)).astype(np.int64)
    return (steps.reshape(len(unit), first, projections) * mix).sum(axis=2)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(np.einsum("nd,nd->n", vectors, vectors))[:, None]


def link_vectors(rows: DataFrame, threshold: float = 0.93, id_column: str = "vec_id", vector_column: str = "embedding",
                 label_column: str = "label") -> DataFrame:
    """``(<id_column>, n_links, component_id, kept)`` for every row of ``rows``.

    Rows with equal labels link when their cosine, in double precision, reaches ``threshold``. ``component_id`` is the
    smallest id that links reach. Rows with a null label and null, zero or non-finite vectors link with nothing, as do
    vectors of different lengths. Equal vectors are compared once and count as often as they occur. Ids are unique.
    A pair just at the threshold is missed with a probability of ``MISSED``, a closer one more rarely.
    """
    label_type = rows.schema[label_column].dataType.simpleString()
    all_ids = rows.select(F.col(id_column).cast("long").alias("id"))
    given = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), F.col(label_column).alias("label"))
    given = given.where(F.col("label").isNotNull() & F.col("id").isNotNull() & usable(F.col("vector")))
    given = given.withColumn("twin", F.xxhash64("label", "vector"))
    classes = materialize(given.groupBy("twin", "label", "vector").agg(F.min("id").alias("class"), F.count("*").alias("copies")))

    shape = hash_shape(classes.groupBy("label").count().agg(F.max("count")).head()[0] or 0, threshold)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column(2).to_numpy()
            for width in np.unique(widths):
                own = batch.filter(pa.array(widths == width))
                keys = bucket_keys(_unit(matrix(own.column(1))), shape)
                yield pa.RecordBatch.from_arrays([own.column(0), pa.array(list(keys), pa.list_(pa.int64())), own.column(2), own.column(3)],
                                                 names=["class", "keys", "width", "label"])

    hashes = classes.select("class", "vector", F.size("vector").alias("width"), "label")
    keys = materialize(hashes.mapInArrow(hashed, f"class long, keys array<long>, width int, label {label_type}"))
    seats = keys.select("class", "label", "width", F.posexplode("keys").alias("hash_table", "key"))
    bucket = ["label", "width", "hash_table", "key"]
    crowds = seats.groupBy(*bucket).agg(F.count("*").alias("n")).where("n > 1")
    seats = seats.join(crowds, bucket).withColumn("cells", F.ceil(F.col("n") / CELL_ROWS).cast("int"))
    seats = (seats.withColumn("own", F.pmod(F.xxhash64("class"), F.col("cells")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
             .withColumn("cell", F.xxhash64(*bucket, F.least("own", "other"), F.greatest("own", "other")))
             .withColumn("side", F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)))
    cells = seats.select("class", "cell", "hash_table", "side").join(classes.select("class", "vector", "copies"), "class")

    def compare(table: pa.Table) -> pa.Table:
        ids, copies, side = (table[c].to_numpy() for c in ("class", "copies", "side"))
        vectors, at = matrix(table["vector"]), table["hash_table"][0].as_py()
        unit = _unit(vectors)
        first, second = (np.arange(len(ids)),) * 2 if not side.any() else (np.flatnonzero(side == 1), np.flatnonzero(side == 2))
        i, j = np.nonzero(unit[first] @ unit[second].T >= threshold - 1e-9)
        i, j = first[i], second[j]
        i, j = (i[i < j], j[i < j]) if not side.any() else (i, j)
        if at and len(i):
            near, place = np.unique(np.concatenate([i, j]), return_inverse=True)
            keys = bucket_keys(unit[near], shape, at).T
            met = np.zeros(len(i), bool)
            for key in keys:
                met |= key[place[:len(i)]] == key[place[len(i):]]
            i, j = i[~met], j[~met]
        exact = np.einsum("nd,nd->n", vectors[i], vectors[j]) / np.sqrt(
            np.einsum("nd,nd->n", vectors[i], vectors[i]) * np.einsum("nd,nd->n", vectors[j], vectors[j]))
        i, j = i[exact >= threshold], j[exact >= threshold]
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        roots = local_roots(len(ids), i, j)
        kept = links > 0
        return pa.table([ids[kept], links[kept].astype(np.int64), ids[roots[kept]]], schema=schema)

    schema = pa.schema([("class", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])
    found = materialize(cells.groupBy("cell").applyInArrow(compare, "class long, links long, root long"))
    reached = components(found.select("class", "root"))
    links = found.groupBy("class").agg(F.sum("links").alias("links"))
    by_class = (classes.select("class", "twin", "label", "vector", "copies").join(links, "class", "left")
                .join(reached, F.col("class") == F.col("node"), "left")
                .select("twin", F.col("vector").alias("own"), F.col("label").alias("own_label"), F.coalesce("component", "class").alias("component"),
                        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    by_row = (given.join(by_class, "twin").where((F.col("vector") == F.col("own")) & (F.col("label") == F.col("own_label")))
              .select("id", "n_links", "component"))
    return (all_ids.join(by_row, "id", "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True))))
