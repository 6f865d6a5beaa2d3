"""Whitening of embeddings: uncorrelated components of equal variance.

Entries are counted in whole steps of 1/64.  Sums are then exact whatever the
partitioning, and vectors that differ by less than a step count as one: the
statistics cover every distinct vector once, so frequent copies carry no extra
weight.

The scatter matrix of the centred vectors is summed by the tasks; only that one
matrix, whose size depends on the dimension alone, reaches the driver.  There a
pivoted Cholesky factorisation gives a triangular factor, and one-sided Jacobi
rotations make its columns orthogonal.  Their squared norms are then the
eigenvalues of the covariance and their directions its eigenvectors.  This
keeps small eigenvalues accurate, also when entries differ widely in scale.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import map_batches, type_of
from tidemark.session import scratch_dir

STEPS_PER_UNIT = 64
# Entries of this many steps or more can't be told from their neighbours.
MOST_STEPS = 2.0**53


@dataclass(frozen=True)
class Whitening:
    """Mean and principal components of the distinct vectors of a table.

    ``count`` vectors have the exact ``sums`` of steps per dimension.
    ``components`` holds one unit column per entry of ``variances`` (falling);
    ``total_variance`` covers all dimensions.  ``identity_error`` is the largest
    entry by which the whitened vectors' covariance differs from the identity.
    """

    count: int
    sums: tuple[int, ...]
    variances: np.ndarray
    components: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def explained(self) -> list[float]:
        """Each component's share of the total variance."""
        return [float(v / self.total_variance) for v in self.variances]

    def centred(self, steps: np.ndarray) -> np.ndarray:
        """Rows of steps minus the mean, without rounding large sums first."""
        floors = np.array([s // self.count for s in self.sums], dtype=np.int64)
        rests = np.array([s % self.count / self.count for s in self.sums])
        return (steps - floors) - rests

    def transform(self, steps: np.ndarray) -> np.ndarray:
        """Whitened rows, one column per component."""
        return self.centred(steps) @ self.components / np.sqrt(self.variances)

    def deviations(self, steps: np.ndarray) -> list[int | None]:
        """Squared distances from the mean times ``count`` squared: whole numbers, null beyond 64 bits."""
        far = ((self.centred(steps) * self.count) ** 2).sum(axis=1) > 9.2e18
        floors = np.array([s // self.count for s in self.sums], dtype=np.int64)
        rests = np.array([s % self.count for s in self.sums], dtype=np.int64)
        near = np.where(far[:, None], floors, steps)
        exact = ((self.count * (near - floors) - rests) ** 2).sum(axis=1)
        return [None if beyond else int(value) for beyond, value in zip(far, exact, strict=True)]


def grid_steps(vectors: pa.ListArray) -> tuple[np.ndarray, pa.ListArray]:
    """Entries as whole steps, and which rows are usable (no null or non-finite entry)."""
    offsets = vectors.offsets.to_numpy()
    entries = np.floor(STEPS_PER_UNIT * vectors.values.cast(pa.float64()).to_numpy(zero_copy_only=False))
    bad = ~(np.abs(entries) < MOST_STEPS)
    before = np.concatenate([[0], np.cumsum(bad)])
    usable = vectors.is_valid().to_numpy(zero_copy_only=False) & (before[offsets[1:]] == before[offsets[:-1]])
    usable &= offsets[1:] > offsets[:-1]
    steps = np.where(bad, 0, entries).astype(np.int64)
    return usable, pa.ListArray.from_arrays(vectors.offsets, pa.array(steps))


def _distinct_steps(vectors: DataFrame) -> DataFrame:
    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, found = grid_steps(batch.column(0))
            yield pa.record_batch([found.filter(pa.array(usable))], ["steps"])

    distinct = map_batches(vectors, steps, "steps array<bigint>").distinct()
    folder = scratch_dir(vectors.sparkSession, "whitening")
    distinct.write.parquet(folder)
    return vectors.sparkSession.read.schema("steps array<bigint>").parquet(folder)


def _matrices(column: pa.ListArray) -> Iterator[np.ndarray]:
    """The rows of each length as one matrix."""
    lengths = np.diff(column.offsets.to_numpy())
    for length in np.unique(lengths):
        rows = column.filter(pa.array(lengths == length)).flatten()
        yield rows.to_numpy(zero_copy_only=False).reshape(-1, length)


def _sums(distinct: DataFrame) -> tuple[int, tuple[int, ...]]:
    """Number of vectors of the commonest length (the larger of equals) and their sums."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _matrices(batch.column(0)):
                # Halves of 64-bit numbers are summed apart, so neither sum overflows.
                high, low = (rows >> 26).sum(axis=0), (rows & (2**26 - 1)).sum(axis=0)
                totals = [Decimal((int(h) << 26) + int(w)) for h, w in zip(high, low, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([len(totals)] * len(totals), pa.int32()),
                        pa.array(range(len(totals)), pa.int32()),
                        pa.array(totals, pa.decimal128(38, 0)),
                        pa.array([len(rows)] * len(totals), pa.int64()),
                    ],
                    names=["length", "at", "total", "vectors"],
                )

    schema = "length int, at int, total decimal(38,0), vectors bigint"
    summed = map_batches(distinct, partial, schema).groupBy("length", "at")
    found = summed.agg(F.sum("total").cast("decimal(38,0)").alias("total"), F.sum("vectors").alias("vectors")).collect()
    if not found:
        return 0, ()
    count, length = max((r["vectors"], r["length"]) for r in found)
    return count, tuple(int(r["total"]) for r in sorted(found, key=lambda r: r["at"]) if r["length"] == length)


def _scatter(distinct: DataFrame, size: int, rows_of) -> np.ndarray:
    """Sum over all vectors of each row's products with itself; ``rows_of`` maps steps to rows."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for steps in _matrices(batch.column(0)):
                rows = rows_of(steps)
                total += rows.T @ rows
        yield pa.record_batch([pa.array(range(size), pa.int32()), pa.array(list(total))], ["i", "products"])

    sums = map_batches(distinct, partial, "i int, products array<double>")
    found = sums.select("i", F.posexplode("products").alias("j", "v")).groupBy("i", "j").agg(F.sum("v").alias("v"))
    total = np.zeros((size, size))
    for row in found.collect():
        total[row["i"], row["j"]] = row["v"]
    return total


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor ``g`` with ``g @ g.T`` equal to ``matrix``, triangular up to the order of its rows.

    Each step takes the row with the largest remaining diagonal entry.  It ends
    when what remains of every entry is rounding error, so dependent rows add no
    column.
    """
    rest = np.array(matrix, dtype=float)
    limits = np.diag(rest) * len(rest) * 8 * np.finfo(float).eps
    columns = []
    while len(columns) < len(rest):
        diagonal = np.where(np.diag(rest) > limits, np.diag(rest), 0.0)
        pivot = int(np.argmax(diagonal))
        if not diagonal[pivot]:
            break
        column = rest[:, pivot] / np.sqrt(diagonal[pivot])
        rest -= np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0.0
        columns.append(column)
    return np.array(columns).reshape(-1, len(rest)).T


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns (one-sided Jacobi) until all are orthogonal.

    Every round of a sweep rotates disjoint pairs at once, as in a round-robin
    tournament.
    """
    g = factor.copy()
    order = np.arange(g.shape[1] + g.shape[1] % 2)
    for _ in range(60):
        turned = False
        for _ in range(len(order) - 1):
            pairs = order.reshape(2, -1).copy()
            pairs = pairs[:, (pairs < g.shape[1]).all(axis=0)]
            p, q = g[:, pairs[0]], g[:, pairs[1]]
            a, b, c = (p * p).sum(axis=0), (q * q).sum(axis=0), (p * q).sum(axis=0)
            turn = np.abs(c) > 4 * np.finfo(float).eps * np.sqrt(a * b)
            if turn.any():
                turned = True
                zeta = (b - a)[turn] / (2 * c[turn])
                t = np.where(zeta < 0, -1.0, 1.0) / (np.abs(zeta) + np.hypot(1.0, zeta))
                cos = 1 / np.hypot(1.0, t)
                left, right = p[:, turn], q[:, turn]
                g[:, pairs[0][turn]] = cos * left - cos * t * right
                g[:, pairs[1][turn]] = cos * t * left + cos * right
            half = len(order) // 2
            top, bottom = order[:half], order[half:]
            order = np.concatenate([top[:1], bottom[:1], top[1:-1], bottom[1:], top[-1:]]) if half > 1 else order
        if not turned:
            break
    return g


def fit_whitening(df: DataFrame, vector: str = "embedding", components: int = 16) -> Whitening | None:
    """Fit the whitening of all distinct vectors of ``df``.

    Null vectors and those with a null, non-finite or extremely large entry are
    left out.  Vectors must share a length; if several occur, the commonest is
    fitted.  There are fewer ``components`` where the vectors span fewer
    dimensions, and None is returned where no two vectors differ.
    """
    distinct = _distinct_steps(df.select(vector))
    count, sums = _sums(distinct)
    if count < 2:
        return None
    distinct = distinct.where(F.size("steps") == len(sums))
    mean = Whitening(count, sums, np.ones(0), np.ones((len(sums), 0)), 0.0)
    covariance = _scatter(distinct, len(sums), mean.centred) / count
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    norms = np.sqrt((columns**2).sum(axis=0))
    largest = np.argsort(-norms, kind="stable")[:components]
    fitted = Whitening(count, sums, norms[largest] ** 2, columns[:, largest] / norms[largest], float(np.trace(covariance)))
    whitened = _scatter(distinct, len(largest), fitted.transform) / count
    error = float(np.abs(whitened - np.eye(len(largest))).max())
    return Whitening(count, sums, fitted.variances, fitted.components, fitted.total_variance, error)


def whiten(df: DataFrame, model: Whitening | None, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id, whitened, deviation`` for every usable vector of the fitted length.

    ``whitened`` has one entry per component.  ``deviation`` is the exact squared
    distance from the mean, in steps, times the squared number of fitted vectors;
    null if it exceeds 64 bits.  Repeated rows and null ids are kept.
    """
    id_type = type_of(df, id_column)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, steps = grid_steps(batch.column(1))
            usable &= np.diff(steps.offsets.to_numpy()) == len(model.sums)
            usable = pa.array(usable)
            rows = steps.filter(usable).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(model.sums))
            whitened = pa.array(list(model.transform(rows)), pa.list_(pa.float64()))
            deviations = pa.array(model.deviations(rows), pa.int64())
            yield pa.record_batch([batch.column(0).filter(usable), whitened, deviations], ["id", "whitened", "deviation"])

    rows = df.select(F.col(id_column).alias("id"), F.col(vector).alias("vector"))
    schema = f"id {id_type}, whitened array<double>, deviation bigint"
    if model is None:
        return df.sparkSession.createDataFrame([], schema)
    return map_batches(rows, transform, schema)
