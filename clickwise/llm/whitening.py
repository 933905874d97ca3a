"""Whitening of embeddings: uncorrelated components of unit variance.

Spark sums the centred products of all distinct vectors to their covariance, whose
size depends on the number of dimensions alone.  Householder reflections make that
matrix tridiagonal; counting sign changes of its Sturm sequence halves intervals
around the leading eigenvalues; and inverse iteration, kept orthogonal within
clusters of close eigenvalues, gives their components.  The rows are then projected
where they lie.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.maxscore import dense
from clickwise.session import fresh_dir, materialize

#: Eigenvalues below this share of the trace are rounding errors of the covariance.
LEAST_SHARE = 1e-12
#: Eigenvalues this close to the next larger one, as a share of the largest, form a cluster with it.
CLUSTER_GAP = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of ``q.T @ matrix @ q``, and ``q``, by Householder reflections."""
    a, d = np.array(matrix, float), len(matrix)
    q = np.eye(d)
    for k in range(d - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size == 0:
            continue
        v /= size
        rest = a[k + 1 :, k + 1 :]
        p = rest @ v
        w = 2 * (p - (v @ p) * v)
        rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1 :, k] -= 2 * v * (v @ a[k + 1 :, k])
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def count_below(diagonal: np.ndarray, off: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """For each limit, how many eigenvalues of the tridiagonal matrix are smaller."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    ratio = diagonal[0] - limits
    below = (ratio < 0).astype(np.int64)
    for value, square in zip(diagonal[1:], off**2):
        ratio = np.where(np.abs(ratio) < tiny, -tiny, ratio)
        ratio = value - limits - square / ratio
        below += ratio < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues in falling order, each to the last bit that bisection can tell."""
    reach = np.abs(np.concatenate(([0], off))) + np.abs(np.concatenate((off, [0])))
    margin = 1e-12 * (np.abs(diagonal) + reach).max() + np.finfo(float).tiny
    low, high = np.full(k, (diagonal - reach).min() - margin), np.full(k, (diagonal + reach).max() + margin)
    wanted = len(diagonal) - 1 - np.arange(k)  # how many are smaller
    while True:
        middle = low + (high - low) / 2
        if not ((low < middle) & (middle < high)).any():
            return middle
        above = count_below(diagonal, off, middle) > wanted
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray, least: float) -> np.ndarray:
    """``x`` in ``(T - shift) x = right`` by elimination with row exchange; pivots below ``least`` count as that."""
    d = len(diagonal)
    main, upper, second = diagonal - shift, np.append(off, 0.0), np.zeros(d)
    lower, x = off.copy(), right.copy()
    for i in range(d - 1):
        if abs(lower[i]) > abs(main[i]):
            main[i], upper[i], second[i], main[i + 1], upper[i + 1], lower[i] = lower[i], main[i + 1], upper[i + 1], upper[i], 0.0, main[i]
            x[i], x[i + 1] = x[i + 1], x[i]
        if abs(main[i]) < least:
            main[i] = least
        factor = lower[i] / main[i]
        main[i + 1] -= factor * upper[i]
        upper[i + 1] -= factor * second[i]
        x[i + 1] -= factor * x[i]
    if abs(main[-1]) < least:
        main[-1] = least
    for i in range(d - 1, -1, -1):
        x[i] = (x[i] - (upper[i] * x[i + 1] if i + 1 < d else 0) - (second[i] * x[i + 2] if i + 2 < d else 0)) / main[i]
    return x


def eigenvectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of the tridiagonal matrix for falling eigenvalues, as columns."""
    size = max(np.abs(diagonal).max(), np.abs(off).max(initial=0))
    out, first = np.zeros((len(diagonal), len(values))), 0
    draw = np.random.default_rng(0)
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER_GAP * size:
            first = k
        x = draw.standard_normal(len(diagonal))
        for _ in range(5):
            x = solve_shifted(diagonal, off, value, x, np.finfo(float).eps * size)
            x /= np.abs(x).max()
            for _ in range(2):  # a second pass removes what rounding left of the first
                x -= out[:, first:k] @ (out[:, first:k].T @ x)
            x /= np.linalg.norm(x)
        out[:, k] = x
    return out


def column_total(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum of ``measure(block)`` over blocks of all ``vectors``; tasks send only their own sums."""
    column = vectors.columns[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = measure(dense(pa.chunked_array([batch.column(0)]), width)).ravel()
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    kind = "double" if measure(np.zeros((1, width), np.int64)).dtype == float else "long"
    sums = vectors.select(column).mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    rows = sums.toArrow().sort_by("place")
    return rows["value"].to_numpy() if len(rows) else measure(np.zeros((0, width), np.int64)).ravel()


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening of vectors of whole numbers."""

    rows: int  # distinct vectors
    sums: np.ndarray  # of each dimension over them
    components: np.ndarray  # unit eigenvectors as columns
    eigenvalues: np.ndarray
    explained: np.ndarray  # share of all variance
    identity_error: float | None = None  # how far the whitened vectors' covariance is from the identity

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """``rows`` times each vector's difference to the mean, exactly."""
        return self.rows * vectors - self.sums

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) / self.rows @ self.components / np.sqrt(self.eigenvalues)

    def transform(self, rows: DataFrame, key: str, vector: str) -> DataFrame:
        """``key``, ``deviation`` and ``whitened`` for each row.

        ``deviation`` is the squared length of ``centred``, null beyond 64 bits.
        ``whitened`` has a value for each component.
        """

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                block = dense(pa.chunked_array([batch.column(1)]), len(self.sums))
                far = self.centred(block)
                if np.abs(far).max(initial=0).astype(float) ** 2 * max(1, far.shape[1]) < 2.0**62:
                    deviation = (far * far).sum(axis=1)
                else:
                    deviation = [d if d < 1 << 63 else None for d in (sum(x * x for x in row) for row in far.tolist())]
                white = self.project(block)
                offsets = pa.array(np.arange(len(block) + 1, dtype=np.int32) * white.shape[1])
                lists = pa.ListArray.from_arrays(offsets, pa.array(white.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(deviation, pa.int64()), lists], ["key", "deviation", "whitened"])

        kind = rows.schema[key].dataType.simpleString()
        out = rows.where(F.col(vector).isNotNull()).select(key, vector)
        return out.mapInArrow(run, f"key {kind}, deviation long, whitened array<double>").withColumnRenamed("key", key)


def fit_whitening(rows: DataFrame, vector: str, components: int = 16) -> Whitening:
    """Fit on the distinct values of ``vector``, arrays of whole numbers.

    Null vectors take no part; shorter ones end in zeros.  The covariance has a row and a
    column for each dimension and is solved on the driver, which suits some thousand
    dimensions.  Components without variance are left out, so there may be fewer than
    asked for: none for an empty table or where all vectors are equal.
    """
    # Grouping merges repeated vectors before they are shuffled.
    distinct = materialize(
        rows.select(F.col(vector).alias("vector")).where("vector is not null").distinct(), fresh_dir(rows.sparkSession, "distinct-vectors")
    )
    n, width = distinct.agg(F.count("vector"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    if not n or not width:
        return Whitening(n, np.zeros(width, np.int64), np.zeros((width, 0)), np.zeros(0), np.zeros(0))
    sums = column_total(distinct, lambda x: x.sum(axis=0), width)
    middle = Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), np.zeros(0))

    def products(x: np.ndarray) -> np.ndarray:
        far = middle.centred(x) / n
        return far.T @ far

    covariance = column_total(distinct, products, width).reshape(width, width) / n
    diagonal, off, q = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, off, min(components, width))
    trace = float(np.trace(covariance))
    values = values[values > LEAST_SHARE * trace]
    fitted = Whitening(n, sums, q @ eigenvectors(diagonal, off, values), values, values / trace if trace else values)

    def white_products(x: np.ndarray) -> np.ndarray:
        white = fitted.project(x)
        return white.T @ white

    if not len(values):
        return fitted
    measured = column_total(distinct, white_products, width).reshape(len(values), -1) / n
    error = float(np.abs(measured - np.eye(len(values))).max())
    return Whitening(n, sums, fitted.components, values, fitted.explained, error)
