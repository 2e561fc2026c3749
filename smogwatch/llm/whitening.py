"""Whitening of embeddings with covariances from exact sums of squares.

For any two dimensions, ``2 * cov(a, b) = var(a + b) - var(a) - var(b)``.  So no
products of different dimensions are needed: tasks add up the squares of every
centred dimension and of every sum of two, as integers.  The results do not
depend on how rows are spread over tasks, and large means cost no digits.

Entries become integers first: ``floor(STEPS * entry) + OFFSET``.  A vector that is
null, is empty, or holds null or non-finite entries is left out, and so is one of
another length than most.  Equal vectors each count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS, OFFSET = 1024, 100_000
#: Share of all variance under which a component counts as constant.
NO_VARIANCE = 1e-12
EXACT = pa.decimal128(38, 0)


def _integers(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Length of every vector (0: left out), and the entries of the others, one after another.

    The entries are 64-bit integers, or Python's where squares would not fit.
    """
    vectors = vectors.cast(pa.large_list(pa.float64()))
    sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    entries = vectors.flatten().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(sizes)), sizes)
    bad = np.unique(row[~np.isfinite(entries)])
    entries = entries[~np.isin(row, bad)]
    sizes[bad] = 0
    steps = np.floor(entries * STEPS)
    if np.abs(steps).max(initial=0) >= 2**28:
        return sizes, np.array([int(math.floor(Decimal(c) * STEPS)) for c in entries.tolist()], object) + OFFSET
    return sizes, steps.astype(np.int64) + OFFSET


def _rows(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows have vectors of ``size`` entries, and these as a matrix."""
    sizes, entries = _integers(batch.column("embedding"))
    fits = sizes == size
    return fits, entries[np.repeat(fits, sizes)].reshape(-1, size)


def _exact(values) -> pa.Array:
    return pa.array([Decimal(int(v)) for v in values], EXACT)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each length of vectors and each dimension, how many vectors there are and their sum."""
    totals: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        sizes, entries = _integers(batch.column("embedding"))
        for size in np.unique(sizes[sizes > 0]).tolist():
            matrix = entries[np.repeat(sizes == size, sizes)].reshape(-1, size)
            n, total = totals.get(size, (0, np.zeros(size, object)))
            totals[size] = n + len(matrix), total + matrix.sum(0).astype(object)
    for size, (n, total) in totals.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([size] * size), pa.array(range(size), pa.int64()), pa.array([n] * size), _exact(total)],
            names=["size", "dim", "n", "total"],
        )


def squares(centred: np.ndarray) -> np.ndarray:
    """Sum over rows of the square of every dimension (diagonal) and of every sum of two (above it)."""
    columns = np.ascontiguousarray(centred.T)
    if len(centred) * (2 * int(np.abs(columns).max(initial=0))) ** 2 >= 2**63:
        columns = columns.astype(object)
    out = np.zeros((len(columns),) * 2, object)
    for i, column in enumerate(columns):
        pairs = columns[i + 1 :] + column
        out[i, i] = int((column * column).sum())
        out[i, i + 1 :] = (pairs * pairs).sum(1) if columns.dtype == object else np.einsum("jr,jr->j", pairs, pairs)
    return out


def _squares(centre: np.ndarray) -> Callable:
    first, second = np.triu_indices(len(centre))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centre),) * 2, object)
        for batch in batches:
            total = total + squares(_rows(batch, len(centre))[1] - centre)
        yield pa.RecordBatch.from_arrays(
            [pa.array(first, pa.int64()), pa.array(second, pa.int64()), _exact(total[first, second])],
            names=["first", "second", "square"],
        )

    return run


@dataclass
class Whitening:
    """What whitening needs of the fitted vectors.

    ``centre`` holds the rounded mean of every dimension and ``rest`` the sums of all
    vectors after it is taken off.  ``axes`` has one unit eigenvector a column.
    """

    n: int
    centre: np.ndarray
    rest: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, rows: np.ndarray) -> np.ndarray:
        mean = np.array([r / self.n for r in self.rest.tolist()])
        return ((rows - self.centre).astype(float) - mean) @ self.axes / np.sqrt(self.variances)

    def deviations(self, rows: np.ndarray) -> np.ndarray:
        """Squared distance of every vector from the mean, times ``n * n``, exactly."""
        centred = rows - self.centre
        if centred.shape[1] * int(np.abs(centred).max(initial=0)) * max(self.n, int(np.abs(centred).max(initial=0))) >= 2**63:
            centred = centred.astype(object)
        square = (centred * centred).sum(1).astype(object)
        along = (centred * self.rest.astype(centred.dtype)).sum(1).astype(object)
        return self.n * self.n * square - 2 * self.n * along + sum(r * r for r in self.rest.tolist())


def covariance(n: int, rest: np.ndarray, square: np.ndarray) -> np.ndarray:
    """Covariances from ``squares`` of integers whose sums are ``rest``; each is rounded once."""
    sums = rest[:, None] + rest[None, :]
    np.fill_diagonal(sums, rest)
    spread = n * square - sums * sums
    own = np.diag(spread)
    out = np.zeros(square.shape)
    for i, j in zip(*np.triu_indices(len(rest))):
        twice = 2 * own[i] if i == j else spread[i, j] - own[i] - own[j]
        out[i, j] = out[j, i] = twice / (2 * n * n)
    return out


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """Fit on all rows of ``vectors(embedding, ...)``; None if no row is fit for it.

    The driver sees one row for each dimension and each pair of them.
    """
    rows = vectors.select("embedding")
    sums = (
        rows.mapInArrow(_sums, "size long, dim long, n long, total decimal(38,0)")
        .groupBy("size", "dim")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    )
    size = sums.where("dim = 0").orderBy(F.desc("n"), F.desc("size")).first()
    if size is None:
        return None
    totals = np.array([int(r.total) for r in sums.where(F.col("size") == size["size"]).orderBy("dim").collect()], object)
    n = size["n"]
    centre = (2 * totals + n) // (2 * n)
    rest = totals - n * centre
    if max(abs(c) for c in centre) < 2**60:
        centre = centre.astype(np.int64)
    square = np.zeros((len(totals),) * 2, object)
    added = rows.mapInArrow(_squares(centre), "first long, second long, square decimal(38,0)")
    for row in added.groupBy("first", "second").agg(F.sum("square").alias("square")).collect():
        square[row.first, row.second] = int(row.square)
    matrix = covariance(n, rest, square)
    values, axes = np.linalg.eigh(matrix)
    whole = np.trace(matrix)
    picked = [i for i in np.argsort(-values, kind="stable")[:components] if values[i] > NO_VARIANCE * whole]
    return Whitening(n, centre, rest, axes[:, picked], values[picked], values[picked] / whole if picked else values[:0])


def _products(model: Whitening) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(model.variances),) * 2)
        for batch in batches:
            white = model.apply(_rows(batch, len(model.centre))[1])
            total += white.T @ white
        first, second = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array(first.ravel()), pa.array(second.ravel()), pa.array(total.ravel())], names=["first", "second", "product"]
        )

    return run


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity matrix."""
    products = vectors.select("embedding").mapInArrow(_products(model), "first long, second long, product double")
    off = F.abs(F.sum("product") / model.n - F.when(F.col("first") == F.col("second"), 1.0).otherwise(0.0))
    found = products.groupBy("first", "second").agg(off.alias("off")).agg(F.max("off")).first()[0]
    return found or 0.0


def _whiten(model: Whitening) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(model.variances)
        for batch in batches:
            fits, rows = _rows(batch, len(model.centre))
            ids = batch.column("vec_id").filter(pa.array(fits))
            each = np.repeat(np.arange(len(rows)), width)
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(rows))),
                    _exact(model.deviations(rows)).take(pa.array(each)),
                    pa.array(model.apply(rows).ravel()),
                    pa.array(np.tile(model.explained, len(rows))),
                ],
                names=["vec_id", "component", "deviation", "whitened", "explained"],
            )

    return run


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """One row for each fitting vector of ``vectors(vec_id, embedding, ...)`` and each component.

    Components are numbered from 1 by falling variance; one without variance has no
    rows.  ``whitened`` is the coordinate scaled to variance 1, ``explained`` the
    component's share of all variance, ``deviation`` the squared distance from the
    mean times ``n * n``, with ``n`` the number of fitting vectors.  ``identity_error``
    measures the result as a whole.  An empty table gives an empty one.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    schema = "vec_id long, component int, deviation decimal(38,0), whitened double, explained double"
    model = fit(vectors, components)
    if model is None:
        white, n, error = rows.sparkSession.createDataFrame([], schema), 0, 0.0
    else:
        white, n, error = rows.mapInArrow(_whiten(model), schema), model.n, identity_error(vectors, model)
    return white.withColumns({"n": F.lit(n).cast("long"), "identity_error": F.lit(error).cast("double")})
