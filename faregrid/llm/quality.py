"""Text quality by a regularised quadratic discriminant over document statistics.

Each document becomes a short vector of transformed statistics. Per class, a mean and a covariance are estimated from all
labelled documents (Spark adds up the moments), and the covariance is shrunk towards its diagonal. The raw score is the
difference of the two log densities; Mahalanobis distances come from Cholesky factors computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.llm.calibration import Calibration, calibrate

#: Shrinkage of a class covariance: towards its own diagonal, and that diagonal towards its mean.
TO_DIAGONAL, TO_SPHERE = 0.2, 0.05
#: Bins of the calibration histogram.
BINS = 400

_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_DIGITS = b"0123456789"
_SPACES = b" \t\n\r\x0b\x0c"
_STOPS = b".,;:!?'\"()-"
_SYMBOLS = bytes(c for c in range(33, 127) if c not in _UPPER + _LOWER + _DIGITS + _STOPS)
STATISTICS = ("chars", "words", "word_length", "upper", "digits", "stops", "symbols", "controls", "other_letters",
              "distinct_words", "distinct_lines", "line_length", "short_words", "long_words", "most_common_byte")


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of one whole text, in the order of :data:`STATISTICS`; null counts as empty."""
    data = (text or "").encode()
    n = len(data)
    share = lambda kind: (n - len(data.translate(None, kind))) / (n + 1)
    root = lambda x: float(np.sqrt(x))
    words, lines = data.split(), [line for line in data.split(b"\n") if line]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    w = len(words) or 1
    return [np.log1p(n), np.log1p(len(words)), np.log1p(n / w), root(share(_UPPER)), root(share(_DIGITS)),
            root(share(_STOPS)), root(share(_SYMBOLS)), root((counts[:32].sum() - counts[9:14].sum()) / (n + 1)),
            root(counts[128:].sum() / (n + 1)), len(set(words)) / w * np.log1p(w) / 5, len(set(lines)) / (len(lines) or 1),
            np.log1p(n / (len(lines) or 1)), root((lengths <= 2).sum() / w), root((lengths >= 14).sum() / w),
            root(np.delete(counts, 32).max() / (n + 1))]


def with_statistics(docs: DataFrame) -> DataFrame:
    """``(doc_id, statistics)`` of every row; one pass over the texts, nothing is shuffled."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([statistics(t) for t in batch.column(1).to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), values], names=["doc_id", "statistics"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, "doc_id long, statistics array<double>")


@dataclass(frozen=True)
class Gaussian:
    """A class density by its mean, the inverse of its covariance's Cholesky factor, and its constant term."""

    mean: np.ndarray
    whiten: np.ndarray
    constant: float

    @classmethod
    def fit(cls, n: float, total: np.ndarray, products: np.ndarray) -> "Gaussian":
        """From the number of rows, the sum of their vectors and the sum of their outer products."""
        mean = total / n
        covariance = products / n - np.outer(mean, mean)
        diagonal = np.clip(np.diag(covariance), 0, None)
        diagonal = (1 - TO_SPHERE) * diagonal + TO_SPHERE * diagonal.mean() + 1e-6
        shrunk = (1 - TO_DIAGONAL) * covariance
        shrunk[np.diag_indices_from(shrunk)] = diagonal
        factor = np.linalg.cholesky(shrunk)
        return cls(mean, np.linalg.inv(factor), -float(np.log(np.diag(factor)).sum()))

    def log_density(self, x: np.ndarray) -> np.ndarray:
        """Log density up to a term that all classes share."""
        return self.constant - 0.5 * (((x - self.mean) @ self.whiten.T) ** 2).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Densities of good and poor documents and the score curve; None where labels lack a class."""

    good: Gaussian | None
    poor: Gaussian | None
    curve: Calibration

    def raw(self, x: np.ndarray) -> np.ndarray:
        """Damped difference of the log densities, good less poor."""
        if self.good is None or self.poor is None:
            return np.zeros(len(x))
        return np.arcsinh(self.good.log_density(x) - self.poor.log_density(x))


def _scored(measured: DataFrame, model: QualityModel, calibrated: bool) -> DataFrame:
    @F.pandas_udf("double")
    def score(values):
        import pandas as pd
        raw = model.raw(np.stack(values)) if len(values) else np.zeros(0)
        return pd.Series(model.curve.score(raw) if calibrated else raw, dtype=float)

    return measured.withColumn("score", score("statistics"))


def fit(measured: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on all rows of ``labels`` (``doc_id``, ``quality``) that have a row in ``measured``; null labels are ignored.

    Only sums reach the driver: one for each pair of statistics, and a histogram of raw scores. Without both classes
    every document gets the same score.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("quality IN (0, 1)")
    known = measured.join(known, "doc_id").select("quality", "statistics")
    d = len(STATISTICS)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, (d + 1) ** 2))
        for batch in batches:
            if batch.num_rows:
                x = np.hstack([np.ones((batch.num_rows, 1)), np.array(batch.column(1).to_pylist(), float)])
                label = batch.column(0).to_numpy(zero_copy_only=False)
                for k in (0, 1):
                    sums[k] += (x[label == k].T @ x[label == k]).ravel()
        yield pa.RecordBatch.from_pydict({"quality": [0, 1], "sums": list(sums)}, schema=pa.schema(
            [("quality", pa.int32()), ("sums", pa.list_(pa.float64()))]))

    totals = (known.mapInArrow(moments, "quality int, sums array<double>")
              .select("quality", F.posexplode("sums")).groupBy("quality", "pos").agg(F.sum("col").alias("total")).collect())
    sums = np.zeros((2, (d + 1) ** 2))
    for row in totals:
        sums[row.quality, row.pos] = row.total
    sums = sums.reshape(2, d + 1, d + 1)
    poor, good = (Gaussian.fit(s[0, 0], s[0, 1:], s[1:, 1:]) if s[0, 0] > 1 else None for s in sums)
    model = QualityModel(good, poor, Calibration(0.0, 1.0))
    width = 12 / BINS
    bins = (_scored(known, model, calibrated=False).groupBy("quality", F.floor(F.col("score") / width).alias("bin")).count().collect())
    return QualityModel(good, poor, calibrate([r.bin * width for r in bins], [r.quality == 1 for r in bins], [r["count"] for r in bins]))


def score(measured: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score)`` of every measured document; repeated rows stay repeated."""
    return _scored(measured, model, calibrated=True).select("doc_id", "score")
