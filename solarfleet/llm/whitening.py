"""Whitening of vectors: uncorrelated components of unit variance, by falling variance.

Vectors are fixed-point numbers, so sums and distances from the mean are exact and don't
depend on how rows are spread over tasks. Only different vectors count for the fit, once
each, so copies don't pull the components. Rows are centred before they are multiplied:
a mean far from zero costs no digits.

Tasks add up the scatter of their centred rows; its size depends on the number of
dimensions alone. The driver factors it by a pivoted Cholesky decomposition and turns the
columns of the triangular factor until they are at right angles (one-sided Jacobi). Their
squared norms are then the eigenvalues and their directions the components, the small
ones as precise as the large ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarfleet.llm.storage import written

BLOCK_ROWS = 4_096
LARGEST = float(1 << 62)


def fixed_point(table: DataFrame, steps: int = 64) -> DataFrame:
    """vec_id and ``vector``, the embedding in whole steps of 1/``steps``, rounded down.

    Rows whose vector is null, empty or holds a null or non-finite component are left out,
    as are those of another length than most vectors have (ties: the shorter length).
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (table.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
            .where(F.coalesce(finite & (F.size("vector") > 0), F.lit(False))))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0)).select(
        "vec_id", F.transform("vector", lambda x: F.floor(x * steps)).alias("vector"))


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            yield part, part.column("vector").flatten().to_numpy().reshape(part.num_rows, -1)


def _added(vectors: DataFrame, total: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``total`` (a matrix of fixed size) over all blocks of vectors: added in each task, then row by row."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for _, rows in _matrices(batches):
            found = total(rows) if found is None else found + total(rows)
        if found is not None:
            line, place = np.indices(found.shape)
            yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (line, place, found)], ["line", "place", "value"])

    parts = vectors.select("vector").mapInArrow(add, f"line long, place long, value {kind}")
    lines = parts.groupBy("line", "place").agg(F.sum("value").alias("value")).groupBy("line").agg(
        F.sort_array(F.collect_list(F.struct("place", "value"))).alias("values")).select("line", "values.value").collect()
    return np.array([row["value"] for row in sorted(lines)])


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L with L @ L.T equal to a symmetric positive semidefinite matrix, one column for each rank.

    The largest remaining diagonal entry comes first; its rows in that order are triangular.
    """
    left, columns = np.diag(matrix).copy(), []
    least = left.max(initial=0) * len(matrix) * np.finfo(float).eps
    free = np.ones(len(matrix), dtype=bool)
    while free.any():
        pivot = int(np.argmax(np.where(free, left, -1)))
        if left[pivot] <= least:
            break
        column = matrix[:, pivot] - sum((c * c[pivot] for c in columns), np.zeros(len(matrix)))
        free[pivot] = False
        columns.append(np.where(free, column, 0) / np.sqrt(left[pivot]))
        columns[-1][pivot] = np.sqrt(left[pivot])
        left = left - columns[-1] ** 2
    return np.array(columns).reshape(-1, len(matrix)).T


def jacobi(factor: np.ndarray) -> np.ndarray:
    """The columns of ``factor`` turned until all are at right angles, by falling norm.

    Pairs that share no column are turned at once; each sweep meets every pair.
    """
    columns = factor.T.copy()
    odd = len(columns) % 2
    if odd:
        columns = np.concatenate([columns, np.zeros((1, columns.shape[1]))])
    seats, apart = np.arange(len(columns)), 1.0
    for _ in range(60):
        if len(columns) < 2 or apart < 1e-15:
            break
        apart = 0.0
        for _ in range(len(columns) - 1):
            a, b = seats[: len(seats) // 2], seats[len(seats) // 2:][::-1]
            x, y = columns[a], columns[b]
            xx, yy, xy = ((p * q).sum(axis=1) for p, q in ((x, x), (y, y), (x, y)))
            size = np.sqrt(xx * yy)
            turn = np.abs(xy) > 1e-16 * size
            apart = max(apart, (np.abs(xy[turn]) / size[turn]).max(initial=0))
            slope = np.divide(yy - xx, 2 * xy, out=np.zeros(len(xy)), where=turn)
            tangent = np.where(turn, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.sqrt(1 + slope**2)), 0)
            cosine = (1 / np.sqrt(1 + tangent**2))[:, None]
            sine = cosine * tangent[:, None]
            columns[a], columns[b] = cosine * x - sine * y, sine * x + cosine * y
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
    order = np.argsort(-(columns**2).sum(axis=1), kind="stable")
    return columns[order[: len(order) - odd]].T


@dataclass
class Whitening:
    """``sums`` over the ``n`` different vectors, unit ``components`` as columns, their ``variances``
    and share of all variance ``explained``."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (self.n * vectors - self.sums) / self.n

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.components / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Exact squared distance from the mean, times n squared; null where 64 bits can't hold it."""
        away = self.n * vectors - self.sums
        return pa.array((away * away).sum(axis=1), mask=(away.astype(float) ** 2).sum(axis=1) > LARGEST)


def fit(different: DataFrame, most: int) -> Whitening | None:
    """The first ``most`` components of a table of different vectors; None if all are equal or there are none.

    Components without variance are left out.
    """
    n = different.count()
    if not n:
        return None
    sums = _added(different, lambda rows: rows.sum(axis=0)[None, :], "long")[0]
    scatter = _added(different, lambda rows: (lambda x: x.T @ x)((n * rows - sums) / n), "double")
    turned = jacobi(pivoted_cholesky((scatter + scatter.T) / 2))
    squares = (turned**2).sum(axis=0)
    if not squares.sum():
        return None
    kept = slice(0, min(most, len(squares)))
    return Whitening(n, sums, turned[:, kept] / np.sqrt(squares[kept]), squares[kept] / n, squares[kept] / np.trace(scatter))


def whitened_vectors(vectors: DataFrame, most: int = 16) -> DataFrame:
    """A row for each vector and component, of which there are up to ``most``.

    ``vectors`` has vec_id and ``vector``, whole numbers of one length. Columns: vec_id,
    component (from 1, by falling variance), n (different vectors), deviation (exact squared
    distance from the mean times n squared), whitened, explained (share of all variance) and
    identity_error, the largest entry by which the covariance of the different vectors, once
    whitened, departs from the identity. Repeated and null ids keep their rows; without two
    different vectors there is no component and no row.
    """
    vectors = written(vectors.select("vec_id", "vector"), "whole_vectors")
    different = written(vectors.select("vector").distinct(), "different_vectors")
    model = fit(different, most)
    if model is None:
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    covariance = _added(different, lambda rows: (lambda x: x.T @ x)(model.whitened(rows)), "double") / model.n
    error = float(np.abs(covariance - np.eye(len(covariance))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in _matrices(batches):
            values = model.whitened(rows)
            row = pa.array(np.repeat(np.arange(len(values)), values.shape[1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(row), pa.array(np.tile(np.arange(1, values.shape[1] + 1, dtype=np.int32), len(values))),
                 model.deviations(rows).take(row), pa.array(values.ravel()), pa.array(np.tile(model.explained, len(values)))],
                ["vec_id", "component", "deviation", "whitened", "explained"])

    found = vectors.mapInArrow(project, "vec_id long, component int, deviation long, whitened double, explained double")
    return found.select("vec_id", "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", "explained",
                        F.lit(error).alias("identity_error"))
