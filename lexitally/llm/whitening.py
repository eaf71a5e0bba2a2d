"""Whitening of embeddings: their main directions, scaled to unit variance.

The scatter matrix comes from two passes over the vectors: exact sums first, then products of
centred values.  A pivoted Cholesky factor of that matrix is rotated by one-sided Jacobi until
its columns are at right angles; their lengths give the variances, their directions the
components.  Only that last step, on a matrix as wide as a vector, runs on Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

# Entries become whole steps of 1/1024.  Where those are counted from makes no difference here.
STEPS = 1024.0
# No deviation within 64 bits involves larger steps; they would only overflow the sums.
LARGEST_STEP = float(1 << 40)
PARTS = "place int, vectors bigint, exact array<bigint>, products array<double>"


def whole_steps(batch: pa.RecordBatch, size: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(rows, steps): which rows have a usable vector, and its entries in whole steps.

    A row without a vector, or with a NULL or non-finite entry, is left out.  Vectors shorter
    than `size`, or than the longest of the batch, are filled up with zeros.
    """
    vectors = batch.column("embedding")
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    values = pc.cast(vectors.flatten(), pa.float64()).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    usable = vectors.is_valid().to_numpy(zero_copy_only=False)
    usable[row[~np.isfinite(values)]] = False
    table = np.zeros((len(lengths), max(size, int(lengths[usable].max(initial=0)))), np.int64)
    good = usable[row]
    table[row[good], place[good]] = np.clip(np.floor(values[good] * STEPS), -LARGEST_STEP, LARGEST_STEP)
    return np.flatnonzero(usable), table[usable]


def deviations(steps: np.ndarray, vectors: int, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """vectors * steps - sums, exactly modulo 2**64, and as the nearest doubles."""
    exact = steps * np.int64(vectors) - sums
    near = steps.astype(float) * vectors - sums
    return exact, np.where(np.abs(near) < 2.0**62, exact, near)


def _part(places: range, vectors: int, exact: list, products: list) -> pa.RecordBatch:
    types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64())]
    columns = [list(places), [vectors] * len(places), exact, products]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["place", "vectors", "exact", "products"])


def _sum_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    vectors, total = 0, np.zeros(0, np.int64)
    for batch in batches:
        rows, steps = whole_steps(batch, len(total))
        vectors += len(rows)
        total = np.pad(total, (0, steps.shape[1] - len(total))) + steps.sum(axis=0)
    yield _part(range(1), vectors, [total], [[]])


def _add_up(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each place, holding the sums of its rows."""
    total: dict[int, tuple[int, np.ndarray, np.ndarray]] = {}
    for part in parts:
        for row in part.to_pylist():
            exact, products = np.array(row["exact"], np.int64), np.array(row["products"], float)
            vectors, e, p = total.get(row["place"], (0, exact[:0], products[:0]))
            width = max(len(e), len(exact))
            e = np.pad(e, (0, width - len(e))) + np.pad(exact, (0, width - len(exact)))
            total[row["place"]] = vectors + row["vectors"], e, products if not len(p) else p + products
    for place, (vectors, exact, products) in total.items():
        yield _part(range(place, place + 1), vectors, [exact], [products])


def _added(parts: DataFrame) -> list:
    """The summed rows in order of place: as many as the matrix has."""
    return parts.repartition("place").mapInArrow(_add_up, PARTS).orderBy("place").collect()


def _products(rows: Iterator[np.ndarray], width: int) -> Iterator[pa.RecordBatch]:
    """One row for each row of the matrix of products, summed over a task's centred values."""
    total, vectors = np.zeros((width, width)), 0
    for values in rows:
        total += values.T @ values
        vectors += len(values)
    yield _part(range(width), vectors, [[]] * width, list(total))


def cholesky_factor(scatter: np.ndarray, least: float = 1e-11) -> np.ndarray:
    """L with L @ L.T = scatter, a column for each independent dimension, the largest rest first.

    A dimension whose rest is below `least` of its own scatter depends on those before it.
    """
    rest, columns = scatter.astype(float).copy(), []
    whole = np.diag(scatter)
    while True:
        left = np.where(np.diag(rest) > least * whole, np.diag(rest), 0.0)
        pivot = int(left.argmax()) if len(left) else 0
        if not len(left) or left[pivot] <= 0:
            return np.array(columns).reshape(len(columns), len(scatter)).T
        column = rest[:, pivot] / np.sqrt(left[pivot])
        # Dimensions that are used up stay exactly zero.
        column[whole == 0] = 0
        columns.append(column)
        rest -= np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """`factor` with its columns rotated in pairs until all are at right angles."""
    columns = factor.T.copy()
    n = len(columns)
    if n < 2:
        return columns.T
    order = np.arange(n + n % 2)
    for _ in range(sweeps):
        worst = 0.0
        # Every column meets every other once in a sweep, in rounds of separate pairs.
        for _ in range(len(order) - 1):
            a, b = order[: len(order) // 2], order[len(order) // 2 :][::-1]
            real = (a < n) & (b < n)
            a, b = a[real], b[real]
            x, y = columns[a], columns[b]
            xx, yy, xy = (np.einsum("ij,ij->i", u, v) for u, v in ((x, x), (y, y), (x, y)))
            angle = np.abs(xy) / np.sqrt(np.maximum(xx * yy, np.finfo(float).tiny))
            worst = max(worst, float(angle.max(initial=0)))
            turn = angle > 1e-16
            ratio = (yy - xx) / np.where(turn, 2 * xy, 1)
            tangent = np.where(turn, np.where(ratio >= 0, 1.0, -1.0) / (np.abs(ratio) + np.hypot(1, ratio)), 0.0)
            cosine = (1 / np.hypot(1, tangent))[:, None]
            sine = cosine * tangent[:, None]
            columns[a], columns[b] = cosine * x - sine * y, sine * x + cosine * y
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if worst < 1e-15:
            break
    return columns.T


def main_directions(scatter: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """(variances, directions) of a scatter matrix, largest first; one column for each direction."""
    columns = orthogonal_columns(cholesky_factor(scatter))
    variances = (columns**2).sum(axis=0)
    order = np.argsort(-variances, kind="stable")[:components]
    return variances[order], columns[:, order] / np.sqrt(variances[order])


def whitened_embeddings(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Each vector's place along the main directions of all vectors, in standard deviations.

    Returns (vec_id, component, n, deviation, whitened, explained, identity_error), one row for
    each usable vector and component.  `n` counts the vectors, `deviation` is the exact sum over
    dimensions of (n*x - S)**2 for steps x and their sum S, NULL beyond 64 bits.  `explained` is the
    component's share of the variance.  `identity_error` is how far the covariance of the result
    is from the identity matrix, measured on the result.

    Vectors that are NULL or have a NULL or non-finite entry give no rows; shorter ones are
    filled up with zeros.  Repeated rows and ids all count.  Directions without variance are no
    components, so equal vectors, or a single one, give no rows.
    """
    columns = vectors.select("vec_id", "embedding")
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    first = _added(columns.select("embedding").mapInArrow(_sum_steps, PARTS))
    count = first[0]["vectors"] if first else 0
    if not count:
        return vectors.sparkSession.createDataFrame([], schema)
    sums = np.array(first[0]["exact"], np.int64)
    width = len(sums)

    def scatter_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _products((deviations(whole_steps(b, width)[1], count, sums)[1] / count for b in batches), width)

    scatter = np.array([row["products"] for row in _added(columns.select("embedding").mapInArrow(scatter_of, PARTS))]).reshape(width, width)
    variances, directions = main_directions(scatter, components)
    found = len(variances)
    scale = directions / np.sqrt(variances / count)
    explained = variances / np.trace(scatter) if found else variances

    def whiten(steps: np.ndarray) -> np.ndarray:
        return deviations(steps, count, sums)[1] / count @ scale

    def covariance_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A column of ones beside the values adds up their means.
        values = (whiten(whole_steps(b, width)[1]) for b in batches)
        return _products((np.column_stack([v, np.ones(len(v))]) for v in values), found + 1)

    if not found:
        return vectors.sparkSession.createDataFrame([], schema)
    sums_of_products = np.array([row["products"] for row in _added(columns.select("embedding").mapInArrow(covariance_of, PARTS))]) / count
    means = sums_of_products[:found, found]
    error = float(np.abs(sums_of_products[:found, :found] - np.outer(means, means) - np.eye(found)).max())

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, steps = whole_steps(batch, width)
            exact, near = deviations(steps, count, sums)
            fits = (near**2).sum(axis=1) < 2.0**63 * (1 - 1e-12)
            deviation = pa.array(np.repeat((exact**2).sum(axis=1), found), mask=np.repeat(~fits, found))
            size = len(rows) * found
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(np.repeat(rows, found))),
                    pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(rows))),
                    pa.array(np.full(size, count)),
                    deviation,
                    pa.array(whiten(steps).ravel()),
                    pa.array(np.tile(explained, len(rows))),
                    pa.array(np.full(size, error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return columns.selectExpr("cast(vec_id as bigint) AS vec_id", "embedding").mapInArrow(rows_of, schema)


def whitened_table(spark: SparkSession, folder: str) -> DataFrame:
    """The eight main components of the stored embeddings."""
    return whitened_embeddings(spark.read.parquet(f"{folder}/embeddings.parquet"))
