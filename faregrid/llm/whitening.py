"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

With X the centred vectors as rows, each step multiplies X by a right vector and the result by the transpose of X. Both
products are made in one distributed pass over blocks of rows. A left vector has an entry for every row, but it is always X
times a short vector, so only that short one is kept, and both sides are orthogonalised in full against all earlier vectors.
The singular values of the small bidiagonal matrix are the deviations, and its right singular vectors give the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.session import materialize

#: Deviations below this share of the largest count as none: rounding alone makes them.
NOTHING = 1e-12
#: Bytes of vectors that a task multiplies in each pass, about; smaller tasks would mostly wait to be started.
TASK_BYTES = 16 << 20
#: How vectors of each element type are held in blocks.
DTYPES = {"long": np.int64, "double": np.float64}


@dataclass(frozen=True)
class Whitening:
    """Fitted on ``n`` vectors: their ``sums``, the ``components`` (rows, by falling variance) and their ``variances``."""

    n: int
    sums: list
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def _packed(vectors: DataFrame, kind: str) -> DataFrame:
    """``vectors`` as blocks of rows, each one piece of memory."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                data = batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(DTYPES[kind])
                yield pa.RecordBatch.from_arrays([pa.array([data.tobytes()]), pa.array([len(data) // batch.num_rows])], names=["data", "dims"])

    blocks = materialize(vectors.mapInArrow(pack, "data binary, dims long"))
    size = blocks.agg(F.sum(F.length("data"))).first()[0] or 0
    return blocks.coalesce(size // TASK_BYTES + 1)


def _summed(blocks: DataFrame, kind: str, width: int, sums: Callable[[np.ndarray], np.ndarray], summed_kind: str = "double") -> np.ndarray:
    """Add up what ``sums`` makes of each block, an array of ``width`` numbers; each task adds up its own blocks first."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for data, dims in zip(batch.column(0), batch.column(1).to_pylist()):
                found = sums(np.frombuffer(data.as_py(), DTYPES[kind]).reshape(-1, dims))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], names=["sums"])

    parts = blocks.mapInArrow(add, f"sums array<{summed_kind}>")
    return np.array(list(parts.agg(*[F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(width)]).first()))


def _bidiagonalised(product: Callable[[np.ndarray], np.ndarray], width: int, steps: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Right vectors V (columns) and the bidiagonal B of the centred rows; ``product(q)`` gives Xᵀ(Xq) and then |Xq|²."""
    rng, V = np.random.default_rng(seed), np.zeros((width, 0))
    W, Z, B = np.zeros((width, 0)), np.zeros((width, 0)), np.zeros((steps, steps))  # left vectors are XW, and Z is Xᵀ(XW)
    largest, following = 0.0, rng.standard_normal(width)
    for step in range(steps):
        for _ in range(3):
            following = following - V @ (V.T @ following)
            if np.linalg.norm(following) <= NOTHING * max(largest, 1e-300):  # the space is used up: go on outside it
                following = rng.standard_normal(width)
                following -= V @ (V.T @ following)
            following /= np.linalg.norm(following)
        overlap = Z.T @ following
        q = following - W @ overlap
        *back, square = product(q)
        size = np.sqrt(max(square, 0.0))
        largest = max(largest, size)
        held = size > NOTHING * largest
        V = np.column_stack([V, following])
        W = np.column_stack([W, q / size if held else 0 * q])
        Z = np.column_stack([Z, np.array(back) / size if held else 0 * q])
        B[:step, step], B[step, step] = overlap, size if held else 0.0
        following = Z[:, -1] - size * V[:, -1]
    return V, B


def fit(vectors: DataFrame, components: int = 16, steps: int | None = None, seed: int = 17) -> Whitening | None:
    """Fit up to ``components`` components on the rows of ``vectors``, whose one column holds arrays of longs or doubles.

    All arrays have the same length and hold neither nulls nor non-finite numbers. Every row counts, so repeated vectors
    weigh more unless the caller removes them. ``steps`` is the number of passes over the rows; the default, one for each
    dimension, makes the components exact, also where variances are equal. With fewer, the first components are still close.
    Directions without variance give no component; without rows the result is ``None``. ``identity_error`` is the largest
    entry of the covariance of the whitened vectors minus the identity, measured in a pass of its own.
    """
    kind = vectors.schema[0].dataType.elementType.simpleString().replace("bigint", "long")
    blocks = _packed(vectors, kind)
    first = blocks.select("dims").first()
    if first is None:
        return None
    width = first.dims
    *sums, n = _summed(blocks, kind, width + 1, lambda x: np.append(x.sum(axis=0), len(x)), kind).tolist()
    n, mean = int(n), np.array(sums) / n

    def product(q: np.ndarray) -> np.ndarray:
        def both(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            left = centred @ q
            return np.append(left @ centred, left @ left)

        return _summed(blocks, kind, width + 1, both)

    V, B = _bidiagonalised(product, width, min(steps or width, width), seed)
    _, deviations, right = np.linalg.svd(B)
    held = deviations[:components] > NOTHING * max(deviations[0], 1e-300)
    found, variances = (right @ V.T)[:components][held], deviations[:components][held] ** 2 / n
    scaled, k = found / np.sqrt(variances)[:, None], len(found)

    def moments(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ scaled.T
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel(), [((x - mean) ** 2).sum()]])

    *white, total = _summed(blocks, kind, k + k * k + 1, moments) / n
    means, products = np.array(white[:k]), np.array(white[k:]).reshape(k, k)
    error = float(np.abs(products - np.outer(means, means) - np.eye(k)).max(initial=0.0))
    return Whitening(n, sums, found, variances, float(total), error)


def whiten(rows: DataFrame, model: Whitening, vector_column: str) -> DataFrame:
    """``rows`` with ``whitened``, an array with one entry for each component of ``model``.

    Vectors are as :func:`fit` takes them, of the same length. Other columns stay; one named ``whitened`` is replaced.
    """
    mean, scaled = np.array(model.sums) / model.n, model.components / np.sqrt(model.variances)[:, None]

    @F.pandas_udf("array<double>")
    def white(vectors: pd.Series) -> pd.Series:
        return pd.Series(list((np.stack(vectors) - mean) @ scaled.T)) if len(vectors) else pd.Series([], dtype=object)

    return rows.withColumn("whitened", white(vector_column))


def complete(rows: DataFrame, vector_column: str) -> DataFrame:
    """``rows`` without those whose vector is null, empty, holds a null or non-finite number or differs in length from most."""
    vector = F.col(vector_column)
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    rows = rows.where(F.coalesce(whole & (F.size(vector) > 0), F.lit(False)))
    sizes = rows.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size(vector) == (sizes.size if sizes else 0))
