"""Whiten embeddings: project them so that their components are uncorrelated, with variance 1.

The scatter of the distinct vectors around their mean is summed by all tasks.  It is a square
matrix of the vectors' length, whatever their number, so it is decomposed in one place: a
Cholesky factor with pivoting, whose columns are then rotated against each other until all are
orthogonal (one-sided Jacobi).  Their norms give the eigenvalues and their directions the
components, to high relative precision even where eigenvalues are tiny.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlife.llm.frames import without
from fleetlife.llm.vectors import all_below, as_matrix, of_usual_length
from fleetlife.session import cut_lineage

BATCH_ROWS = 4096
LIMIT = float(1 << 62)


def pivoted_cholesky(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A triangular factor ``L`` and an order ``p`` with ``scatter[p][:, p] = L @ L.T``.

    The largest remaining variance comes first.  ``L`` has as many columns as the rank.
    """
    left, size = scatter.copy(), len(scatter)
    order, factor = np.arange(size), np.zeros((size, size))
    least = np.finfo(float).eps * size * max(left.diagonal().max(initial=0.0), 0.0)
    for k in range(size):
        best = k + int(np.argmax(left.diagonal()[k:]))
        if left[best, best] <= least:
            return factor[:, :k], order
        for rows in (order, factor, left, left.T):
            rows[[k, best]] = rows[[best, k]]
        factor[k:, k] = left[k:, k] / np.sqrt(left[k, k])
        left[k + 1:, k + 1:] -= np.outer(factor[k + 1:, k], factor[k + 1:, k])
    return factor, order


def orthogonalise_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal.

    Each step rotates disjoint pairs together; over a sweep every column meets every other.
    """
    columns = factor.T.copy()
    count = len(columns)
    if count < 2:
        return columns.T
    players = np.arange(count + count % 2)
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(len(players) - 1):
            half = len(players) // 2
            a, b = players[:half], players[half:][::-1]
            real = np.maximum(a, b) < count
            a, b = a[real], b[real]
            x, y = columns[a], columns[b]
            xx, yy, xy = (np.einsum("ij,ij->i", u, v) for u, v in ((x, x), (y, y), (x, y)))
            size = np.sqrt(xx * yy)
            worst = max(worst, float(np.max(np.abs(xy) / np.where(size > 0, size, 1), initial=0.0)))
            turn = np.abs(xy) > np.finfo(float).eps * size
            ratio = (yy - xx) / np.where(turn, 2 * xy, 1)
            tangent = np.where(ratio < 0, -1.0, 1.0) / (np.abs(ratio) + np.hypot(1, ratio))
            cosine = np.where(turn, 1 / np.hypot(1, tangent), 1.0)[:, None]
            sine = np.where(turn[:, None], cosine * tangent[:, None], 0.0)
            columns[a], columns[b] = cosine * x - sine * y, sine * x + cosine * y
            players = np.concatenate([players[:1], players[-1:], players[1:-1]])
        if worst <= 4 * np.finfo(float).eps * np.sqrt(factor.shape[0]):
            break
    return columns.T


@dataclass
class Whitening:
    """A fitted projection; ``components`` has a row for each, by falling eigenvalue."""

    rows: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float
    identity_error: float | None

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.rows for s in self.sums])

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ self.components.T / np.sqrt(self.eigenvalues)

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """The exact sum of ``(rows * x - sum) ** 2`` over the dimensions; None beyond 64 bits."""
        furthest = self.rows * float(np.abs(vectors).max(initial=0)) + max(map(abs, self.sums), default=0)
        kind = np.int64 if furthest ** 2 * len(self.sums) < LIMIT else object
        away = vectors.astype(kind) * self.rows - np.array(self.sums, kind)
        return [int(d) if d < 1 << 63 else None for d in (away * away).sum(axis=1)]


def whole_vectors(df: DataFrame, vector_col: str, scale: int) -> DataFrame:
    """Add ``_x``: each entry times ``scale``, rounded down to an integer.

    Rows whose vector is null or empty, or has entries that are null, not finite or too large
    for 64 bits, are dropped.
    """
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    return (df.where(all_below(vector, LIMIT / scale))
            .withColumn("_x", F.transform(vector, lambda c: F.floor(c * scale))))


def _sum_over_tasks(vectors: DataFrame, products: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all tasks of a matrix that ``products`` makes of a batch of vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                total = total + products(as_matrix(batch.column(0).slice(at, BATCH_ROWS)))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total))], ["row", "sums"])

    def merge(table: pa.Table) -> pa.Table:
        parts = np.array(table.column("sums").to_pylist())
        return pa.table({"row": table.column("row")[:1], "sums": [parts.sum(axis=0)]})

    kinds = "row long, sums array<double>"
    rows = vectors.select("_x").mapInArrow(run, kinds).groupBy("row").applyInArrow(merge, kinds).collect()
    return np.array([r.sums for r in sorted(rows)])


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Fit on the distinct vectors ``_x``, each counted once; None without vectors.

    Fewer than ``components`` are found where the vectors span fewer dimensions.
    """
    distinct = cut_lineage(vectors.select("_x").distinct())
    sums = (distinct.select(F.posexplode("_x")).groupBy("pos")
            .agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("sum"), F.count("*").alias("n"))
            .orderBy("pos").collect())
    if not sums:
        return None
    n, totals = sums[0].n, [int(r["sum"]) for r in sums]
    mean = np.array([s / n for s in totals])

    def scatter(x: np.ndarray) -> np.ndarray:
        away = x - mean
        return away.T @ away

    covariance = _sum_over_tasks(distinct, scatter) / n
    factor, order = pivoted_cholesky(covariance)
    rotated = orthogonalise_columns(factor)
    norms = np.linalg.norm(rotated, axis=0)
    chosen = np.argsort(-norms, kind="stable")[:components]
    directions = np.zeros((len(chosen), len(mean)))
    directions[:, order] = (rotated[:, chosen] / norms[chosen]).T
    fitted = Whitening(n, totals, directions, norms[chosen] ** 2, float(np.trace(covariance)), None)
    if len(chosen):
        # The projected vectors' covariance, centred like any other; a column of ones gives their mean.
        def moments(x: np.ndarray) -> np.ndarray:
            y = np.column_stack([fitted.project(x), np.ones(len(x))])
            return y.T @ y

        found = _sum_over_tasks(distinct, moments) / n
        spread = found[:-1, :-1] - np.outer(found[-1, :-1], found[-1, :-1])
        fitted.identity_error = float(np.abs(spread - np.eye(len(chosen))).max())
    return fitted


def whiten(df: DataFrame, vector_col: str = "embedding", components: int = 4, scale: int = 256) -> DataFrame:
    """Project vectors on their first ``components`` principal components, scaled to variance 1.

    Entries are first multiplied by ``scale`` and rounded down.  Returns a row for each row of
    ``df`` and component, with all other columns of ``df`` and

    * ``component``: from 1, by falling variance,
    * ``n``: the number of distinct vectors, over which every mean and variance is taken,
    * ``deviation``: the sum over the dimensions of ``(n * x - sum of x) ** 2``, exact; null where
      it passes 64 bits,
    * ``whitened``: the projection; ``explained``: the component's share of the whole variance,
    * ``identity_error``: how far the covariance of all ``whitened`` is from the identity, at most.

    Rows whose vector is null or empty or has null, infinite or NaN entries are dropped, and so
    are vectors of another length than most.  Where vectors span fewer dimensions there are
    fewer components, and none for equal vectors.  Columns with the names of results are replaced.
    """
    kinds = ("component int, n long, deviation long, whitened double, explained double, identity_error double")
    results = StructType.fromDDL(kinds)
    rows = of_usual_length(whole_vectors(df, vector_col, scale), "_x")
    kept = without(df, [vector_col, *results.names]).columns
    fitted = fit_whitening(rows, components)
    schema = StructType([*df.select([f"`{c}`" for c in kept]).schema.fields, *results.fields])
    if fitted is None or not len(fitted.eigenvalues):
        return df.sparkSession.createDataFrame([], schema)
    shares = fitted.eigenvalues / fitted.trace

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = as_matrix(batch.column(0))
            count, size = len(shares), len(x)
            again = pa.array(np.repeat(np.arange(size), count))
            columns = [np.tile(np.arange(1, count + 1, dtype=np.int32), size), np.full(size * count, fitted.rows),
                       np.repeat(np.array(fitted.deviations(x), object), count), fitted.project(x).ravel(),
                       np.tile(shares, size), np.full(size * count, fitted.identity_error)]
            yield pa.RecordBatch.from_arrays(
                [*[c.take(again) for c in batch.columns[1:]],
                 *[pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), *[pa.float64()] * 3))]],
                schema.names)

    return rows.select("_x", *[F.col(f"`{c}`") for c in kept]).mapInArrow(run, schema)
