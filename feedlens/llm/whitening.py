"""Whitening of embeddings along their leading principal components.

The covariance of the different vectors is summed in the tasks, centred before
multiplying. Its leading eigenvalues and eigenvectors come from a Householder
tridiagonalisation, bisection on Sturm counts and inverse iteration; the few
components found are sent to all tasks, which project every vector on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.graph import stored

_LIMIT = 2.0**62


def sound(vector: str = "embedding"):
    """Whether a vector and all its components are there and finite."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def scaled(column: pa.ListArray, scale: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Vectors as longs ``floor(scale * x)``, one matrix for each length: length, row numbers, matrix."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    flat = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    flat, starts = np.clip(flat, -_LIMIT, _LIMIT).astype(np.int64), np.cumsum(sizes) - sizes
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        yield size, rows, flat[starts[rows, None] + np.arange(size)]


# ---------------------------------------------------------------- eigenvectors


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(diagonal, off_diagonal, q)`` with ``matrix = q @ T @ q.T``, by Householder reflections."""
    a, q = matrix.astype(np.float64), np.eye(len(matrix))
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if not (length := np.linalg.norm(v)):
            continue
        v /= length
        a[k + 1 :, k:] -= 2 * np.outer(v, v @ a[k + 1 :, k:])
        a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def sturm_count(diagonal: np.ndarray, off_diagonal: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each value of ``at``."""
    squares, tiny = np.concatenate(([0.0], off_diagonal**2)), np.finfo(np.float64).tiny
    pivot, count = np.ones_like(at), np.zeros(at.shape, np.int64)
    for d, square in zip(diagonal, squares, strict=True):
        pivot = d - at - square / np.where(pivot == 0, tiny, pivot)
        count += pivot < 0
    return count


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` greatest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    n, scale = len(matrix), float(np.abs(matrix).max(initial=0)) or 1.0
    d, e, q = tridiagonal(matrix / scale)
    k = min(k, n)
    reach = float(np.abs(d).max(initial=0) + 2 * np.abs(e).max(initial=0)) or 1.0
    low, high, wanted = np.full(k, -reach), np.full(k, reach), n - 1 - np.arange(k)
    for _ in range(90):
        middle = (low + high) / 2
        above = sturm_count(d, e, middle) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    values, found = (low + high) / 2, np.zeros((n, k))
    t, rng = np.diag(d) + np.diag(e, 1) + np.diag(e, -1), np.random.default_rng(n)
    for j in range(k):
        close = found[:, :j][:, np.abs(values[:j] - values[j]) < 1e-3 * reach]
        shifted = t - (values[j] + (1 + close.shape[1]) * 4e-16 * reach) * np.eye(n)
        y = rng.standard_normal(n)
        for _ in range(5):
            y = np.linalg.solve(shifted, y)
            y /= np.abs(y).max()
            for _ in range(2):  # vectors of one cluster of eigenvalues are kept orthogonal
                y -= close @ (close.T @ y)
            y /= np.linalg.norm(y)
        found[:, j] = y
    return values * scale, q @ found


# ---------------------------------------------------------------- sums over the vectors


def _vectors(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    sizes = batch[0].to_numpy()
    for size in np.unique(sizes).tolist():
        yield size, np.frombuffer(b"".join(batch[1].filter(pa.array(sizes == size)).to_pylist()), "<i8").reshape(-1, size)


def _totals(fit: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """For each vector length: how many vectors there are, and their sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, x in _vectors(batch):
                sums[size] = sums.get(size, 0) + np.concatenate(([len(x)], x.sum(0)))
        for size, total in sums.items():
            yield pa.record_batch([pa.array([size] * len(total), pa.int32()), pa.array(range(len(total)), pa.int32()), pa.array(total)], ["size", "place", "total"])

    sums = fit.mapInArrow(run, "size int, place int, total long").groupBy("size", "place").agg(F.sum("total").alias("total")).toPandas()
    by_size = {int(size): rows.sort_values("place")["total"].to_numpy() for size, rows in sums.groupby("size")}
    return {size: (int(total[0]), total[1:]) for size, total in by_size.items()}


def _covariances(fit: DataFrame, maps: dict[int, tuple[np.ndarray, np.ndarray | None]], n: dict[int, int]) -> dict[int, np.ndarray]:
    """For each vector length: the covariance of the vectors less their mean, projected where a map is given."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, x in _vectors(batch):
                mean, components = maps[size]
                y = x - mean if components is None else (x - mean) @ components
                sums[size] = sums.get(size, 0) + y.T @ y
        for size, total in sums.items():
            yield pa.record_batch([pa.array([size] * len(total), pa.int32()), pa.array(range(len(total)), pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))], ["size", "place", "products"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.head(1).assign(products=[np.sum(np.stack(rows["products"]), axis=0)])

    ddl = "size int, place int, products array<double>"
    sums = fit.mapInArrow(run, ddl).groupBy("size", "place").applyInPandas(add, ddl).toPandas()
    return {int(size): np.stack(rows.sort_values("place")["products"]) / n[size] for size, rows in sums.groupby("size")}


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """Every vector on its table's leading components, with variance one on each.

    Takes ``vec_id`` and ``embedding``; other columns are ignored. Vectors that
    are null or hold null or non-finite entries have no row. An entry x counts
    as ``floor(scale * x)``, kept within 2^62. Repeated vectors count once in
    the fit. Vectors of different lengths are fitted apart; directions in which
    they don't vary are no components, so equal or empty vectors have none.

    Returns ``vec_id``, ``n`` (vectors of the fit), ``deviation`` (sum of the
    squares of n times the vector less the sum of all; null beyond a long),
    ``whitened`` and ``explained`` (arrays with one entry for each component,
    by falling variance) and ``identity_error`` (how far the covariance of the
    whitened fit is from the identity).
    """
    usable = vectors.where(sound()).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, _, x in scaled(batch[0], scale):
                yield pa.record_batch([pa.array([size] * len(x), pa.int32()), pa.array([v.tobytes() for v in x.astype("<i8")], pa.binary())], ["size", "x"])

    fit = stored(usable.select("embedding").mapInArrow(pack, "size int, x binary").where("size > 0").distinct(), "whitening")
    totals = _totals(fit)
    n = {size: count for size, (count, _) in totals.items()}
    means = {size: total / count for size, (count, total) in totals.items()}
    models = {}
    for size, covariance in _covariances(fit, {size: (mean, None) for size, mean in means.items()}, n).items():
        values, found = leading_eigenpairs(covariance, components)
        whole = float(np.trace(covariance))
        varied = values > 1e-12 * size * whole if whole else np.zeros(len(values), bool)
        models[size] = found[:, varied] / np.sqrt(values[varied]), values[varied] / (whole or 1.0)
    after = _covariances(fit, {size: (means[size], axes) for size, (axes, _) in models.items()}, n)
    errors = {size: float(np.abs(c - np.eye(len(c))).max(initial=0)) for size, c in after.items()}

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, rows, x in scaled(batch[1], scale):
                if not size:
                    continue
                (count, total), (axes, shares) = totals[size], models[size]
                spread = float(count) * np.abs(x).max() + np.abs(total).max()
                gaps = count * (x if size * spread**2 < _LIMIT else x.astype(object)) - total
                squares = [s if s < 1 << 63 else None for s in (gaps**2).sum(1).tolist()]
                white, k = (x - means[size]) @ axes, len(rows)
                yield pa.record_batch([
                    batch[0].take(pa.array(rows)), pa.array([count] * k, pa.int64()), pa.array(squares, pa.int64()), pa.array(white.tolist(), pa.list_(pa.float64())),
                    pa.array([shares.tolist()] * k, pa.list_(pa.float64())), pa.array([errors.get(size, 0.0)] * k, pa.float64()),
                ], ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.mapInArrow(project, "vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double")
