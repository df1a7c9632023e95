"""Whitening of embeddings: principal components scaled to unit variance.

Entries are read in steps of 1/256, as whole numbers, so that sums over them are exact.
The covariance of all distinct vectors is summed up by Spark, after the mean was taken off.
The driver gets only that matrix, a number for each pair of dimensions.  Its pivoted
Cholesky factor is turned by one-sided Jacobi rotations until its columns are
orthogonal: their squared norms are then the eigenvalues, their directions the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import new_work_dir

COMPONENTS = 4
STEPS = 256        # steps of an entry between one whole number and the next
SPLIT = 512        # partial matrices of a row are added up in so many groups first
EXACT = 1 << 62


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``factor`` with as many columns as ``matrix`` has rank and ``factor @ factor.T == matrix``.

    The largest remaining diagonal entry is eliminated first, so rows sorted by pivot make a triangle.
    """
    left, size = np.array(matrix, float), len(matrix)
    factor = np.zeros((size, size))
    least = np.diag(left).max(initial=0.0) * size * np.finfo(float).eps
    for k in range(size):
        pivot = int(np.argmax(np.diag(left)))
        if left[pivot, pivot] <= least:
            return factor[:, :k]
        factor[:, k] = left[:, pivot] / np.sqrt(left[pivot, pivot])
        left -= np.outer(factor[:, k], factor[:, k])
        left[pivot, :] = left[:, pivot] = 0.0
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """The factor after plane rotations of its columns that leave every two of them orthogonal.

    In each step all columns meet in disjoint pairs, as in a round-robin tournament.
    """
    columns = np.hstack([factor, np.zeros((len(factor), factor.shape[1] % 2))])
    n = columns.shape[1]
    places = np.arange(n)
    for _ in range(60):
        widest = 0.0
        for _ in range(n - 1):
            left, right = places[:n // 2], places[::-1][:n // 2]
            a, b = columns[:, left], columns[:, right]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            scale = np.sqrt(aa * bb)
            turn = np.abs(ab) > 1e-15 * scale
            widest = max(widest, np.divide(np.abs(ab), scale, out=np.zeros(len(ab)), where=turn).max(initial=0.0))
            ratio = np.divide(bb - aa, 2 * ab, out=np.zeros(len(ab)), where=turn)
            tangent = np.where(turn, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
            cosine = 1 / np.hypot(1, tangent)
            columns[:, left], columns[:, right] = cosine * (a - tangent * b), cosine * (b + tangent * a)
            places = np.r_[places[:1], np.roll(places[1:], 1)]
        if widest < 1e-14:
            break
    return columns


def principal_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` eigenvalues, falling, and their unit eigenvectors as columns; none for eigenvalues of zero."""
    turned = orthogonal_columns(pivoted_cholesky(covariance))
    norms = np.sqrt((turned * turned).sum(0))
    first = np.argsort(-norms, kind="stable")[:most]
    first = first[norms[first] > 0]
    return norms[first] ** 2, turned[:, first] / norms[first]


def stepped_vectors(embeddings: DataFrame) -> DataFrame:
    """``(vec_id, x)`` of the usable vectors, entries as whole numbers of steps."""
    entry = lambda c: c.cast("double")
    usable = embeddings.select("vec_id", "embedding").filter(
        F.col("embedding").isNotNull() & ~F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(entry(c)) == float("inf"))))
    rows = usable.select("vec_id", F.transform("embedding", lambda c: F.floor(entry(c) * STEPS)).alias("x"))
    sizes = usable.filter(F.size("embedding") > 0).groupBy(F.size("embedding").alias("size")).agg(F.count(F.lit(1)).alias("n"))
    usual = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    return rows.filter(F.size("x") == (usual.size if usual else -1))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of equal length as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """The number of vectors and the exact sum of each dimension."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, high, low = 0, 0, 0
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column(0))
                n, high, low = n + len(x), high + (x >> 32).sum(0), low + (x & 0xFFFFFFFF).sum(0)
        if n:
            totals = [n] + [(int(h) << 32) + int(l) for h, l in zip(high, low)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(totals)), pa.int32()), pa.array(
                [Decimal(t) for t in totals], pa.decimal128(38, 0))], ["place", "total"])
    rows = vectors.select("x").mapInArrow(run, "place int, total decimal(38,0)").groupBy("place").agg(F.sum("total").alias("total"))
    found = [int(r.total) for r in rows.orderBy("place").collect()]
    return (found[0], found[1:]) if found else (0, [])


def covariance(vectors: DataFrame, n: int, mean: np.ndarray, axes: np.ndarray | None = None) -> np.ndarray:
    """The covariance of ``x - mean``, or of its products with the columns of ``axes``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, slot = 0.0, TaskContext.get().partitionId() % SPLIT
        for batch in batches:
            if batch.num_rows:
                y = matrix(batch.column(0)) - mean
                y = y if axes is None else y @ axes
                total = total + y.T @ y
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(
                np.full(len(total), slot, np.int32)), pa.array(list(total), pa.list_(pa.float64()))], ["place", "slot", "total"])

    def add(rows: pa.Table) -> pa.Table:
        total = matrix(rows.column("total").combine_chunks()).sum(0)
        return rows.slice(0, 1).set_column(2, "total", pa.array([total], pa.list_(pa.float64())))

    kind = "place int, slot int, total array<double>"
    parts = vectors.select("x").mapInArrow(run, kind)
    rows = parts.groupBy("place", "slot").applyInArrow(add, kind).groupBy("place").applyInArrow(add, kind)
    return np.array([r.total for r in rows.orderBy("place").collect()]) / n


def whitened_rows(vectors: DataFrame, n: int, total: list[int], axes: np.ndarray, explained: np.ndarray, error: float) -> DataFrame:
    mean, k = np.array([t / n for t in total]), axes.shape[1]

    def deviations(x: np.ndarray) -> pa.Array:
        most = max(n * max(abs(int(x.min())), abs(int(x.max()))), *map(abs, total)) * 2
        if most ** 2 * x.shape[1] < EXACT:
            return pa.array(((n * x - np.array(total, np.int64)) ** 2).sum(1)).cast(pa.decimal128(38, 0))
        exact = ((n * x.astype(object) - np.array(total, object)) ** 2).sum(1)
        return pa.array([Decimal(e) if e < 10 ** 38 else None for e in exact], pa.decimal128(38, 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, rows = matrix(batch.column(1)), pa.array(np.repeat(np.arange(batch.num_rows), k))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                     pa.array(np.full(len(rows), n)), deviations(x).take(rows), pa.array(((x - mean) @ axes).ravel()),
                     pa.array(np.tile(explained, len(x))), pa.array(np.full(len(rows), error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return vectors.mapInArrow(run, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n bigint, "
                                   "deviation decimal(38,0), whitened double, explained double, identity_error double")


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)`` for each usable row and component.

    The components are fitted to each distinct vector once, ``n`` of them, so repeated rows don't weigh.
    ``deviation`` is the sum over dimensions of ``(n * x - sum) ** 2``, exactly, or null beyond 38 digits;
    ``whitened`` the vector's place along the component, in standard deviations; ``explained`` the
    component's share of all variance; ``identity_error`` how far the covariance of the fitted vectors'
    results is from the identity.  Rows are left out if the vector is null, empty, of another length than most,
    or holds null, NaN or infinite entries.  Components without variance are left out, so equal vectors and an empty
    table give no rows.  A null ``vec_id`` is kept; other columns are not read.
    """
    vectors = stepped_vectors(embeddings)
    path = new_work_dir(embeddings.sparkSession, "distinct-vectors")
    vectors.select("x").distinct().write.parquet(path)
    fitted = embeddings.sparkSession.read.schema("x array<bigint>").parquet(path)
    n, total = sums(fitted)
    if not n:
        return whitened_rows(vectors, 1, [0], np.zeros((1, 0)), np.zeros(0), 0.0)
    mean = np.array([t / n for t in total])
    matrix_of_all = covariance(fitted, n, mean)
    values, axes = principal_components(matrix_of_all, components)
    scaled = axes / np.sqrt(values)
    error = np.abs(covariance(fitted, n, mean, scaled) - np.eye(len(values))).max() if len(values) else 0.0
    return whitened_rows(vectors, n, total, scaled, values / max(np.trace(matrix_of_all), 1e-300), float(error))
