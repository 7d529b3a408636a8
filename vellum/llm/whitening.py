"""Whitening of embeddings, with components from a factor of their scatter.

The scatter of the centred vectors is summed on the executors, one small matrix for each
task, and factored by a Cholesky decomposition that always takes the largest remaining
diagonal entry next.  One-sided Jacobi rotations then turn the columns of that triangular
factor until they are orthogonal: the squares of their lengths are the eigenvalues, and
the columns at unit length are the components.

Vectors hold whole numbers, as quantised embeddings do, so sums and distances are exact.
Rows without a vector, or whose vector holds a null, are left out, as are vectors of another
length than most have.  Repeated rows count each time.  Directions in which the vectors do
not vary cannot be whitened and are no components; equal vectors thus have none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDING = 1e-13
LONGEST = 2**63 - 1


def pivoted_cholesky(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``factor`` and ``order`` so that ``factor @ factor.T`` is ``matrix`` with rows and columns in ``order``.

    The factor has as many columns as the matrix has rank.
    """
    rest, order = matrix.astype(np.float64).copy(), np.arange(len(matrix))
    factor = np.zeros_like(rest)
    least = ROUNDING * max(rest.diagonal().max(initial=0), 0)
    for k in range(len(rest)):
        best = k + int(rest.diagonal()[k:].argmax())
        if rest[best, best] <= least:
            return factor[:, :k], order
        for rows in (rest, rest.T, factor, order):
            rows[[k, best]] = rows[[best, k]]
        factor[k:, k] = rest[k:, k] / np.sqrt(rest[k, k])
        rest[k:, k:] -= np.outer(factor[k:, k], factor[k:, k])
    return factor, order


def orthogonal_columns(factor: np.ndarray, most_sweeps: int = 60) -> np.ndarray:
    """``factor`` with its columns rotated in pairs until all are orthogonal.

    A sweep meets every pair once, in rounds of pairs that have no column in common and
    so turn together.
    """
    n = factor.shape[1]
    columns = np.zeros((n + n % 2, len(factor)))
    columns[:n] = factor.T
    seats = np.arange(len(columns))
    for _ in range(most_sweeps):
        worst = 0.0
        for _ in range(len(seats) - 1):
            one, two = seats[: len(seats) // 2], seats[len(seats) // 2 :][::-1]
            a, b = columns[one], columns[two]
            aa, bb, ab = (a * a).sum(1), (b * b).sum(1), (a * b).sum(1)
            size = np.sqrt(aa * bb)
            turn = np.abs(ab) > 1e-16 * size
            worst = max(worst, float((np.abs(ab[turn]) / size[turn]).max(initial=0)))
            zeta = (bb - aa) / np.where(turn, 2 * ab, 1)
            tangent = np.where(turn, np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.hypot(1, zeta)), 0)
            cosine = 1 / np.hypot(1, tangent)
            sine = cosine * tangent
            columns[one], columns[two] = cosine[:, None] * a - sine[:, None] * b, sine[:, None] * a + cosine[:, None] * b
            seats = np.concatenate([seats[:1], np.roll(seats[1:], 1)])
        if worst < 1e-15 * max(n, 10):
            break
    return columns[:n].T


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above rounding, falling, and their unit eigenvectors as columns."""
    factor, order = pivoted_cholesky(covariance)
    turned = orthogonal_columns(factor)
    values = (turned**2).sum(0)
    falling = np.argsort(-values, kind="stable")
    falling = falling[values[falling] > ROUNDING * values.max(initial=0)]
    vectors = np.zeros((len(covariance), len(falling)))
    vectors[order] = turned[:, falling] / np.sqrt(values[falling])
    return values[falling], vectors


@dataclass
class Whitening:
    """``n`` fitted vectors with their exact ``sums``; ``variances`` and unit ``components`` (columns) of their covariance."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Rows less the mean, from whole quotients so that large means cost no digits."""
        near, over = self.sums // self.n, self.sums % self.n
        return (rows - near) - over / self.n

    def of(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ (self.components / np.sqrt(self.variances))

    def deviations(self, rows: np.ndarray) -> list[int | None]:
        """Squared distances from the mean, times ``n`` squared: whole numbers, None beyond 64 bits."""
        apart = np.abs(rows - self.sums // self.n).max(initial=0) + 1
        exact = np.int64 if len(self.sums) * (int(apart) * self.n) ** 2 <= LONGEST else object
        near, over = (self.sums // self.n).astype(exact), (self.sums % self.n).astype(exact)
        found = (((rows.astype(exact) - near) * self.n - over) ** 2).sum(1)
        return [x if x <= LONGEST else None for x in map(int, found)]


def matrix_of(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def usable(vectors: DataFrame, vector: str = "vector") -> DataFrame:
    """The rows whose vector has no null and the length of most vectors, the greater one of a tie."""
    whole = vectors.where(F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull()) & (F.size(vector) > 0))
    lengths = whole.groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return whole.where(F.size(vector) == (lengths["width"] if lengths else 0))


def _summed(vectors: DataFrame, vector: str, width: int, kind: str, work) -> np.ndarray:
    """``work`` gives an array for each batch of rows; their sum over all rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = work(matrix_of(batch.column(0), width)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["place", "value"])

    found = vectors.select(vector).mapInArrow(run, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    rows = found.toPandas().sort_values("place")
    return rows["value"].to_numpy()


def covariance(vectors: DataFrame, n: int, width: int, change, vector: str = "vector") -> np.ndarray:
    """Covariance of what ``change`` makes of the vectors, which is centred; divisor ``n``."""

    def scatter(rows: np.ndarray) -> np.ndarray:
        rows = change(rows)
        return rows.T @ rows

    sums = _summed(vectors, vector, width, "double", scatter)
    return sums.reshape(int(len(sums) ** 0.5), -1) / n


def fit_whitening(vectors: DataFrame, vector: str = "vector", most: int | None = None) -> Whitening | None:
    """Learn from all ``vectors`` (see :func:`usable`), at most ``most`` components; None without vectors."""
    shape = vectors.agg(F.count(vector).alias("n"), F.max(F.size(vector)).alias("width")).first()
    if not shape["n"]:
        return None
    n, width = shape["n"], shape["width"]
    sums = _summed(vectors, vector, width, "long", lambda rows: rows.sum(0)).astype(np.int64)
    fitted = Whitening(n, sums, np.zeros(0), np.zeros((width, 0)), 0.0)
    found = covariance(vectors, n, width, fitted.centred, vector)
    values, components = principal_components(found)
    return Whitening(n, sums, values[:most], components[:, :most], float(np.trace(found)))


def whiten(vectors: DataFrame, fitted: Whitening, key: str, vector: str = "vector") -> DataFrame:
    """A row for each vector and component: ``key``, ``component`` from 1, ``whitened``, and the vector's ``deviation``.

    ``deviation`` is the vector's squared distance from the mean times the square of the
    number of fitted vectors, an exact whole number; null beyond 64 bits.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(fitted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        count = len(model.variances)
        for batch in batches:
            if batch.num_rows:
                rows = matrix_of(batch.column(1), len(model.sums))
                who = pa.array(np.repeat(np.arange(len(rows)), count))
                component = np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))
                deviations = pa.array(model.deviations(rows), pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(who), pa.array(component), deviations.take(who), pa.array(model.of(rows).ravel())], names=["key", "component", "deviation", "whitened"])

    found = vectors.select(F.col(key).cast("long").alias("key"), vector).mapInArrow(run, "key long, component int, deviation long, whitened double")
    return found.withColumnRenamed("key", key)


def identity_error(vectors: DataFrame, fitted: Whitening, vector: str = "vector") -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    if not len(fitted.variances):
        return 0.0
    found = covariance(vectors, fitted.n, len(fitted.sums), fitted.of, vector)
    return float(np.abs(found - np.eye(len(found))).max())
