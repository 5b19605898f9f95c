"""Whitening of embeddings by Chebyshev-filtered subspace iteration.

The covariance is never formed.  Each pass over the vectors multiplies it with a
narrow basis: tasks centre their vectors, multiply them with the basis and the
result with the centred vectors again, and Spark adds the products up.

1. A Rayleigh-Ritz step turns the basis towards the eigenvectors.
2. Chebyshev polynomials of the covariance, one pass per degree, damp all
   directions below the smallest eigenvalue of the basis, and QR makes the
   basis orthonormal again.
3. Both repeat until every wanted pair solves the eigenvalue equation within
   ``TOLERANCE`` of the largest eigenvalue.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The largest error of an eigenvector times the covariance, in largest eigenvalues.
TOLERANCE = 2e-14

#: Eigenvalues below so much of the largest one are rounding errors.
RANK = 1e-11

#: Directions in the basis for each wanted component.
SPARE = 6

#: Degrees of one filter, and how much more it may favour the largest direction.
DEGREES, GAIN = 12, 1e8

#: Passes after which vectors whose spectrum does not separate are given up.
PASSES = 2_000

#: Vectors of a task that are multiplied at once.
ROWS = 4096


@dataclass
class Whitening:
    """A fitted model.

    ``sums`` holds the sum of the ``n`` vectors per dimension; ``components`` the
    unit eigenvectors of their covariance as columns, by falling ``eigenvalues``;
    ``trace`` the sum of all eigenvalues.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / self.n

    @property
    def whitener(self) -> np.ndarray:
        """Maps centred vectors to uncorrelated numbers of variance 1."""
        return self.components / np.sqrt(self.eigenvalues)


def rows_of(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The usable vectors as rows of a matrix, and which of all vectors they are.

    Usable vectors have ``size`` entries, all of them finite numbers.
    """
    right = pc.fill_null(pc.equal(pc.list_value_length(vectors), size), False)
    which = np.flatnonzero(right.to_numpy(zero_copy_only=False))
    values = vectors.filter(right).flatten().to_numpy(zero_copy_only=False)
    matrix = values.astype(np.float64, copy=False).reshape(len(which), size)
    finite = np.isfinite(matrix).all(axis=1)
    return (matrix, which) if finite.all() else (matrix[finite], which[finite])


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """The number of vectors and their sums; of the most frequent size, if several occur."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for size in pc.unique(pc.list_value_length(batch.column(0))).to_pylist():
                if size:
                    matrix, which = rows_of(batch.column(0), size)
                    n, sums = totals.get(size, (0, 0.0))
                    totals[size] = n + len(which), sums + matrix.sum(axis=0)
        for size, (n, sums) in totals.items():
            columns = [np.full(size, size), np.arange(size), np.full(size, n), sums]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["size", "at", "n", "total"])

    parts = vectors.mapInArrow(add, "size long, at long, n long, total double")
    totals = parts.groupBy("size", "at").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    most = totals.where("n > 0").select(F.max(F.struct("n", "size"))).first()[0]
    if most is None:
        return 0, np.empty(0)
    rows = totals.where(F.col("size") == most["size"]).orderBy("at").toArrow()
    return most["n"], rows["total"].to_numpy()


def covariance_times(vectors: DataFrame, n: int, mean: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, float]:
    """The covariance of ``vectors`` times ``basis``, and its trace, in one pass."""
    size, width = basis.shape

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, width + 1))
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                centred = rows_of(batch.column(0).slice(at, ROWS), size)[0] - mean
                total[:, :width] += centred.T @ (centred @ basis)
                total[:, width] += np.einsum("ij,ij->j", centred, centred)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "part"])

    parts = vectors.mapInArrow(multiply, "cell long, part double")
    cells = parts.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    product = np.empty(size * (width + 1))
    product[cells["cell"].to_numpy()] = cells["total"].to_numpy() / n
    product = product.reshape(size, width + 1)
    return product[:, :width], float(product[:, width].sum())


def fit(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """Fit on the first column of ``vectors``, arrays of numbers.

    Vectors that are NULL, hold NULL or non-finite entries, or have another
    size than most are left out.  There are fewer components than asked for when
    the vectors vary in fewer directions, and no model without vectors.
    """
    n, sums = _sums(vectors)
    if not n:
        return None
    size, mean = len(sums), sums / n
    width = min(size, SPARE * components)
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((size, width)))[0]
    for _ in range(PASSES):
        product, trace = covariance_times(vectors, n, mean, basis)
        inner = basis.T @ product
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, product = basis @ turn, product @ turn
        errors = np.linalg.norm(product - basis * values, axis=0)[:components]
        if errors.max() <= TOLERANCE * size * max(values[0], 0):
            kept = int((values[:components] > RANK * values[0]).sum())
            return Whitening(n, sums, basis[:, :kept], values[:kept], trace)
        basis = np.linalg.qr(_filtered(vectors, n, mean, basis, product, values))[0]
    raise ArithmeticError(f"the components are not certain after {PASSES} filters")


def _filtered(
    vectors: DataFrame, n: int, mean: np.ndarray, basis: np.ndarray, product: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """``basis`` under a Chebyshev polynomial that is small up to its least eigenvalue.

    ``product`` is the covariance times ``basis``.
    """
    centre = max(values[-1], 1e-6 * values[0]) / 2
    steepness = np.arccosh(max(values[0] / centre - 1, 1 + 1e-9))
    degree = int(np.clip(np.log(2 * GAIN) / steepness, 1, DEGREES))
    before, current = basis, product / centre - basis
    for _ in range(degree - 1):
        product = covariance_times(vectors, n, mean, current)[0]
        before, current = current, 2 * (product / centre - current) - before
    return current / np.linalg.norm(current, axis=0).clip(min=np.finfo(float).tiny)


def whitened(vector: Column, model: Whitening) -> Column:
    """The components of ``vector`` under ``model``; NULL where the vector is not usable."""
    mean, whitener = model.mean, model.whitener

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        matrix, which = rows_of(vectors, len(mean))
        values = (matrix - mean) @ whitener
        found = np.full(len(vectors), -1)
        found[which] = np.arange(len(which))
        width = whitener.shape[1]
        rows = pa.ListArray.from_arrays(np.arange(len(which) + 1, dtype=np.int32) * width, values.ravel())
        return rows.take(pa.array(found, mask=found < 0))

    return project(vector)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity at most."""
    whitener = model.whitener
    if not whitener.shape[1]:
        return 0.0
    product = covariance_times(vectors, model.n, model.mean, whitener)[0]
    return float(np.abs(whitener.T @ product - np.eye(whitener.shape[1])).max())
