"""Whitening of embedding vectors: components without correlation and of variance one.

The covariance matrix is summed where the vectors lie. Its eigenvectors are found in single precision, which is fast, and
then corrected in double precision by the iteration of Ogita and Aishima, which consists of matrix products and doubles
the number of right digits in each step. The correction divides by differences of eigenvalues, so eigenvectors whose
eigenvalues lie too close together are first told apart by a small eigenproblem of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors that a task turns into one matrix.
BLOCK_ROWS = 4096
#: Each step doubles the right digits, of which single precision has 7 or fewer; the others serve groups that split up.
STEPS = 6


def close_groups(values: np.ndarray, gap: float) -> list[np.ndarray]:
    """Positions of rising ``values`` that follow each other by at most ``gap``, in groups of two or more."""
    groups = np.split(np.arange(len(values)), np.flatnonzero(np.diff(values) > gap) + 1)
    return [group for group in groups if len(group) > 1]


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors (columns) of a symmetric matrix of doubles."""
    scale = np.abs(matrix).max(initial=0.0) or 1.0
    a = matrix / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    one, norm = np.eye(len(a)), np.linalg.norm(a, 2)
    for _ in range(STEPS):
        skew, turned = one - x.T @ x, x.T @ a @ x
        turned = (turned + turned.T) / 2
        values = np.diag(turned) / (1 - np.diag(skew))
        order = np.argsort(values)
        x, values = x[:, order], values[order]
        skew, turned = skew[np.ix_(order, order)], turned[np.ix_(order, order)]
        gap = 2 * (np.linalg.norm(turned - np.diag(values), 2) + norm * np.linalg.norm(skew, 2))
        near = np.abs(values[:, None] - values) <= gap
        step = np.where(near, skew / 2, (turned + values * skew) / np.where(near, 1, values - values[:, None]))
        x = x + x @ step
        for group in close_groups(values, gap):
            own = x[:, group]
            middle = values[group].mean()
            small = own.T @ (a @ own - middle * own)
            x[:, group] = own @ np.linalg.eigh((small + small.T) / 2)[1]
    x /= np.linalg.norm(x, axis=0)
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, x[:, order]


def matrix_of(column: pa.Array, kind: type) -> np.ndarray:
    """A column of lists of one length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


@dataclass(frozen=True)
class Whitening:
    """What turns vectors white: their number and sums, and the components with their variances, largest first."""

    count: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors less their mean. The whole part goes first, in integers, so large values lose no digits."""
        whole, rest = np.divmod(self.sums, self.count)
        return (vectors - whole) - rest / self.count

    def has_variance(self) -> np.ndarray:
        """Which components vary by more than rounding."""
        return self.variances > self.variances.max(initial=0.0) * len(self.sums) * np.finfo(float).eps

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        """Values of the components; NaN for those without variance."""
        real = self.has_variance()
        out = np.full((len(vectors), len(real)), np.nan)
        out[:, real] = self.centred(vectors) @ (self.components[:, real] / np.sqrt(self.variances[real]))
        return out

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Sums over the dimensions of (count * value - sum) squared, in integers; null beyond 64 bits."""
        whole, rest = np.divmod(self.sums, self.count)
        apart = self.count * (vectors - whole) - rest
        rough = self.count * self.centred(vectors)
        fits = np.einsum("ij,ij->i", rough, rough) < 2.0 ** 63 * (1 - 1e-9)
        return pa.array(np.einsum("ij,ij->i", apart, apart), mask=~fits)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with a vector of the table's most frequent length (of two, the longer) that lacks no entry."""
    whole = vectors.where(F.col("vector").isNotNull() & ~F.exists("vector", lambda v: v.isNull()) & (F.size("vector") > 0))
    length = whole.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return whole.where(F.size("vector") == (length["size"] if length else 0))


def covariance(vectors: DataFrame, size: int, count: int, centred) -> np.ndarray:
    """The covariance matrix (divisor ``count``) of what ``centred`` makes of a matrix of vectors, ``size`` columns wide."""
    upper = np.triu_indices(size)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                block = centred(matrix_of(batch.column("vector").slice(first, BLOCK_ROWS), np.int64))
                total += block.T @ block
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], ["cell", "value"])

    cells = vectors.select("vector").mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value"))
    out = np.zeros((size, size))
    for cell, value in cells.collect():
        i, j = upper[0][cell], upper[1][cell]
        out[i, j] = out[j, i] = value / count
    return out


def fit_whitening(vectors: DataFrame, most: int) -> Whitening | None:
    """Learn up to ``most`` components from all ``vectors`` (vector: array<bigint>, all of one length); None without any.

    Only sums go to the driver: one number for each pair of dimensions.
    """
    sums = (vectors.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("sum"), F.count("*").alias("n"))
            .orderBy("pos").collect())
    if not sums:
        return None
    plain = Whitening(sums[0].n, np.array([s["sum"] for s in sums]), np.zeros(0), np.zeros((len(sums), 0)), 0.0)
    matrix = covariance(vectors, len(sums), plain.count, plain.centred)
    variances, components = refined_eigenvectors(matrix)
    return Whitening(plain.count, plain.sums, variances[:most], components[:, :most], float(np.trace(matrix)))


def whiten_vectors(vectors: DataFrame, most: int = 32) -> DataFrame:
    """White components of fixed-point vectors, learned from all of them.

    ``vectors`` has ``vec_id`` and ``vector`` (array<bigint>: numbers in steps of one, as sums of those are exact in any
    order); other columns are dropped. Returns a row for each vector: vec_id, n (number of vectors), deviation (sum of
    (n * value - sum of values) squared over the dimensions, exact; null beyond 64 bits), whitened (array<double>, by
    falling variance), explained (each component's share of all variance) and identity_error (how far the covariance of
    ``whitened``, measured over all rows, is from the identity at most).

    Rows without a vector, with null entries or of another length than most are left out; an empty table gives no rows.
    Repeated rows count each time. Components without variance, as those of a single vector, are null.
    """
    vectors = usable(vectors.select("vec_id", "vector"))
    model = fit_whitening(vectors, most)
    schema = "vec_id {}, deviation bigint, whitened array<double>".format(dict(vectors.dtypes)["vec_id"])
    if model is None:
        empty = vectors.sparkSession.createDataFrame([], schema)
        return empty.selectExpr("vec_id", "0L AS n", "deviation", "whitened", "array(0D) AS explained", "0D AS identity_error")
    real = int(model.has_variance().sum())  # variances fall, so these come first
    spread = covariance(vectors, real, model.count, lambda block: model.whiten(block)[:, :real])
    error = float(np.abs(spread - np.eye(real)).max(initial=0.0))

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(first, BLOCK_ROWS)
                block = matrix_of(part.column("vector"), np.int64)
                values = model.whiten(block)
                flat = pa.array(values.ravel(), mask=np.isnan(values.ravel()))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(block) + 1, dtype=np.int32) * values.shape[1]), flat)
                yield pa.RecordBatch.from_arrays([part.column("vec_id"), model.deviations(block), lists],
                                                 ["vec_id", "deviation", "whitened"])

    shares = model.variances / (model.total_variance or 1.0)
    return vectors.mapInArrow(whitened, schema).select(
        "vec_id", F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        F.array(*(F.lit(float(s)) for s in shares)).alias("explained"), F.lit(error).alias("identity_error"))
