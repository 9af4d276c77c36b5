"""Whiten vectors: uncorrelated components of unit variance, largest variance first.

The scatter of the centred vectors is added up over all tasks and factored by
pivoted Cholesky. One-sided Jacobi rotations then make the columns of the
triangular factor orthogonal: their squared norms are the eigenvalues of the
covariance, and the columns scaled to unit length are its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.fixed_point import fixed_point
from salescope.llm.support import read_input, stored

#: Rows of a batch that are computed at once.
ROWS = 4096
#: Columns count as orthogonal, and a pivot as zero, at this multiple of their size.
PRECISION = 1e-15
MAX_SWEEPS = 60
WHITE_SCHEMA = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double"


class Whitening(NamedTuple):
    """A fitted model. ``sums`` are exact; ``components`` has one eigenvector in each column."""

    n: int
    sums: list[int]
    eigenvalues: np.ndarray
    components: np.ndarray
    total: float


def pivoted_cholesky(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower factor L and the order of rows with ``matrix[order][:, order] = L @ L.T``; as many columns as the rank."""
    rest, order = matrix.astype(np.float64).copy(), np.arange(len(matrix))
    factor = np.zeros_like(rest)
    least = PRECISION * len(matrix) * max(np.diag(matrix).max(initial=0), 0)
    for k in range(len(matrix)):
        pivot = k + int(np.argmax(np.diag(rest)[k:]))
        if rest[pivot, pivot] <= least:
            return factor[:, :k], order
        for rows in (rest, rest.T, factor):
            rows[[k, pivot]] = rows[[pivot, k]]
        order[[k, pivot]] = order[[pivot, k]]
        factor[k:, k] = rest[k:, k] / np.sqrt(rest[k, k])
        rest[k + 1 :, k + 1 :] -= np.outer(factor[k + 1 :, k], factor[k + 1 :, k])
    return factor, order


def one_sided_jacobi(factor: np.ndarray) -> np.ndarray:
    """Rotate the columns of ``factor`` until all are orthogonal to each other.

    Each sweep meets every pair of columns once, as many pairs at a time as
    don't share a column.
    """
    columns = factor.T.copy()
    width = len(columns)
    ring = np.arange(width + width % 2)
    for _ in range(MAX_SWEEPS):
        turned = False
        for _ in range(len(ring) - 1):
            pairs = np.stack([ring[: len(ring) // 2], ring[: len(ring) // 2 - 1 : -1]])
            i, j = pairs[:, (pairs < width).all(axis=0)]
            x, y = columns[i], columns[j]
            xx, yy, xy = (x * x).sum(axis=1), (y * y).sum(axis=1), (x * y).sum(axis=1)
            askew = np.abs(xy) > PRECISION * np.sqrt(xx * yy)
            if askew.any():
                turned = True
                slope = (yy - xx)[askew] / (2 * xy[askew])
                tangent = np.where(slope >= 0, 1.0, -1.0) / (np.abs(slope) + np.hypot(1, slope))
                cosine = 1 / np.hypot(1, tangent)
                sine = cosine * tangent
                columns[i[askew]] = cosine[:, None] * x[askew] - sine[:, None] * y[askew]
                columns[j[askew]] = sine[:, None] * x[askew] + cosine[:, None] * y[askew]
            ring[1:] = np.roll(ring[1:], 1)
        if not turned:
            break
    return columns.T


def principal(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric, non-negative matrix from the largest on, and its unit eigenvectors in columns. Zero ones are left out."""
    factor, order = pivoted_cholesky(scatter)
    rotated = one_sided_jacobi(factor)
    norms = np.sqrt((rotated**2).sum(axis=0))
    by_size = np.argsort(-norms, kind="stable")
    vectors = np.empty_like(rotated)
    vectors[order] = rotated / norms
    return norms[by_size] ** 2, vectors[:, by_size]


def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and vectors of a few thousand rows at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            yield part.column("vec_id"), part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def _centre(values: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``values`` less the mean: first its whole part, which is exact, then the fraction."""
    whole = np.array([s // n for s in sums], np.int64)
    return (values - whole).astype(np.float64) - np.array([s % n / n for s in sums])


def _deviations(values: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """Each row's sum of (n * x - sum)^2 over its dimensions, exact."""
    whole = np.array([s // n for s in sums], np.int64)
    offsets, fractions = values - whole, np.array([s % n for s in sums], np.int64)
    if values.shape[1] * (float(n) * (np.abs(offsets).max(initial=0) + 1.0)) ** 2 >= 2.0**62:
        offsets = offsets.astype(object)  # Python's whole numbers have no limit
    return pa.array(map(int, ((offsets * n - fractions) ** 2).sum(axis=1)), pa.decimal128(38, 0))


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's count of rows and sum of each dimension. Halves of the numbers are added apart, as their sums can't overflow."""
    n, high, low = 0, 0, 0
    for _, part in matrices(batches):
        n += len(part)
        high = high + (part >> 32).sum(axis=0)
        low = low + (part & 0xFFFFFFFF).sum(axis=0)
    if n:
        totals = high.astype(object) * (1 << 32) + low.astype(object)
        yield pa.RecordBatch.from_pydict({"i": pa.array(np.arange(len(totals))), "n": pa.array(np.full(len(totals), n)), "total": pa.array(map(int, totals), pa.decimal128(28, 0))})


def _products(rows: DataFrame, values: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Sum of ``v.T @ v`` over all rows' ``values``. Tasks add up their own rows first; each matrix row is then added up apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for _, part in matrices(batches):
            v = values(part)
            total += v.T @ v
        row, column = np.divmod(np.arange(width * width), width)
        yield pa.RecordBatch.from_pydict({"i": pa.array(row), "j": pa.array(column), "product": pa.array(total.ravel())})

    out = np.zeros((width, width))
    # One row for each pair of dimensions, whatever the number of vectors.
    for r in rows.mapInArrow(run, "i long, j long, product double").groupBy("i", "j").agg(F.sum("product").alias("product")).collect():
        out[r.i, r.j] = r["product"]
    return out


def fit(rows: DataFrame) -> Whitening | None:
    """The whitening of all ``rows`` (``vec_id``, ``vector`` of whole numbers, all of one length); None without rows."""
    sums = rows.mapInArrow(_sums, "i long, n long, total decimal(28,0)").groupBy("i").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("i").collect()
    if not sums:
        return None
    n, totals = sums[0].n, [int(r.total) for r in sums]
    covariance = _products(rows, lambda v: _centre(v, n, totals), len(totals)) / n
    return Whitening(n, totals, *principal(covariance), float(np.trace(covariance)))


def whiten(rows: DataFrame, model: Whitening, count: int) -> DataFrame:
    """Each row's projections on the first ``count`` components, scaled to unit variance; one row for each component.

    ``deviation`` is the sum over dimensions of (n * x - sum)^2, exact.
    ``explained`` is the component's share of the whole variance.
    """
    count = min(count, len(model.eigenvalues))
    weights = model.components[:, :count] / np.sqrt(model.eigenvalues[:count])
    shares = model.eigenvalues[:count] / model.total if count else np.zeros(0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values in matrices(batches):
            white = _centre(values, model.n, model.sums) @ weights
            row = np.repeat(np.arange(len(values)), count)
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": ids.take(pa.array(row)),
                    "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(values))),
                    "n": pa.array(np.full(len(row), model.n)),
                    "deviation": _deviations(values, model.n, model.sums).take(pa.array(row)),
                    "whitened": pa.array(white.ravel()),
                    "explained": pa.array(np.tile(shares, len(values))),
                }
            )

    return rows.mapInArrow(run, WHITE_SCHEMA)


def identity_error(rows: DataFrame, model: Whitening, count: int) -> float:
    """Largest absolute entry of the whitened rows' covariance minus the identity, measured over all rows."""
    count = min(count, len(model.eigenvalues))
    weights = model.components[:, :count] / np.sqrt(model.eigenvalues[:count])
    measured = _products(rows, lambda v: _centre(v, model.n, model.sums) @ weights, count) / model.n
    return float(np.abs(measured - np.eye(count)).max(initial=0))


def whitened_vectors(spark: SparkSession, base: str, count: int = 32, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """All ``embeddings`` in fixed point, whitened; one row for each vector and each of the first components.

    Repeated rows each count and each come back. Components without variance
    can't be scaled and are left out, so that equal vectors give no rows.
    ``deviation`` is null where it exceeds 64 bits.
    """
    rows = stored(fixed_point(read_input(spark, base, "embeddings"), scale, shift), "fixed-point-vectors")
    model = fit(rows)
    if model is None:
        return spark.createDataFrame([], WHITE_SCHEMA + ", identity_error double")
    white = whiten(rows, model, count).withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
    return white.withColumn("identity_error", F.lit(identity_error(rows, model, count)))
