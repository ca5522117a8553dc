"""Whiten embeddings: uncorrelated components of unit variance, by shifted Cholesky QR.

The centred vectors are the rows of a tall matrix. Each pass over them adds up
their Gram matrix on the executors, factors it as ``R' R`` on the caller's
machine and divides the rows by ``R``, which makes the columns more nearly
orthogonal. A small shift keeps the first factors positive when columns depend
on each other. The product of all factors is the matrix's own R factor, whose
singular values and vectors give the components. So the covariance, whose
condition is the square of the data's, is never decomposed itself.

Entries are put on a grid first. That makes sums exact, so equal data give
equal models, and lets near-equal copies of a vector count once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentinela.llm.common import write_and_read

#: Three passes do for any condition that doubles can express; more only guard against an endless loop.
MOST_PASSES = 8
#: How far columns may be from orthogonal; the last Gram matrix makes up for it exactly.
ORTHOGONAL = 1e-6
#: Components with less than this part of the largest singular value are rounding errors.
LEAST_SINGULAR = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What ``fit_whitening`` learned from ``n`` distinct vectors on the grid."""

    steps: int
    n: int
    sums: np.ndarray  #: per dimension, exact
    directions: np.ndarray  #: one unit column per component, by falling variance
    variances: np.ndarray
    total_variance: float
    identity_error: float  #: largest entry of the whitened vectors' covariance minus the identity

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        """Grid vectors as coordinates along the components, each with variance one."""
        return (vectors - self.sums / self.n) @ self.directions / np.sqrt(self.variances)


def on_grid(column: str, steps: int) -> Column:
    """The vector's entries in whole steps of ``1 / steps``, rounded down."""
    return F.transform(column, lambda c: F.floor(c.cast("double") * steps))


def is_usable(column: str) -> Column:
    """False for a null or empty vector and for one with null or non-finite entries."""
    odd = F.exists(column, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.coalesce((F.size(column) > 0) & ~odd, F.lit(False))


def fit_whitening(vectors: DataFrame, column: str = "embedding", steps: int = 256, components: int = 4) -> Whitening:
    """Learn the leading ``components`` from the distinct grid vectors of ``column``.

    Unusable vectors take no part. All others must have the same length, or an
    error is raised. There are fewer components where the vectors vary in fewer
    directions, and none at all for an empty table.
    """
    grid = vectors.where(is_usable(column)).select(on_grid(column, steps).alias("x"))
    fit = write_and_read(grid.distinct(), "whitening_vectors")
    lengths = [r["d"] for r in fit.select(F.size("x").alias("d")).distinct().limit(2).collect()]
    if not lengths:
        return Whitening(steps, 0, np.zeros(0, dtype=np.int64), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    if len(lengths) > 1:
        raise ValueError(f"vectors of {column} differ in length: {lengths}")
    d = lengths[0]
    counted = _summed(fit, lambda x: np.vstack([x.sum(axis=0), np.full(d, len(x))]), (2, d), "long")
    sums, n = counted[0], int(counted[1, 0])
    mean = sums / n

    factor, factors = np.eye(d), []
    for _ in range(MOST_PASSES):
        gram = _gram(fit, lambda x, done=tuple(factors): _divided(x - mean, done), d)
        # orthogonal columns give the identity, with zeros for those that depend on others
        if not gram.any() or np.abs(gram @ gram - gram).max() < ORTHOGONAL:
            break
        factors.append(_shifted_factor(gram, n))
        factor = factors[-1] @ factor
    # what the last Gram matrix lacks of the identity goes in as its root
    values, turned = np.linalg.eigh(gram)
    rest = np.sqrt(np.clip(values, 0, None))[:, None] * turned.T
    _, singular, directions = np.linalg.svd(rest @ factor)
    real = min(components, int((singular > LEAST_SINGULAR * max(singular[0], 1e-300)).sum()))
    model = Whitening(
        steps, n, sums, directions[:real].T, singular[:real] ** 2 / n, float((singular**2).sum() / n), 0.0
    )
    if not real:
        return model
    covariance = _gram(fit, model.whiten, real) / n
    return Whitening(**{**model.__dict__, "identity_error": float(np.abs(covariance - np.eye(real)).max())})


def _shifted_factor(gram: np.ndarray, n: int) -> np.ndarray:
    """Upper Cholesky factor of ``gram``, whose diagonal is raised by what rounding errors may have cost."""
    d = len(gram)
    part = min(11 * (n * d + d * (d + 1)) * np.finfo(float).eps / 2, 0.01)
    return np.linalg.cholesky(gram + part * np.linalg.norm(gram, 2) * np.eye(d)).T


def _divided(rows: np.ndarray, factors: tuple[np.ndarray, ...]) -> np.ndarray:
    """Rows times the inverse of each triangular factor in turn, by solving for them."""
    for r in factors:
        rows = np.linalg.solve(r.T, rows.T).T
    return rows


def _gram(fit: DataFrame, rows_of: Callable[[np.ndarray], np.ndarray], d: int) -> np.ndarray:
    def gram(x: np.ndarray) -> np.ndarray:
        rows = rows_of(x)
        return rows.T @ rows

    return _summed(fit, gram, (d, d), "double")


def _summed(fit: DataFrame, per_batch: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int], kind: str) -> np.ndarray:
    """Sum of a small matrix over all batches of vectors; only its entries leave the executors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(per_batch(_matrix(b.column("x"))) for b in batches if b.num_rows)
        if np.ndim(total):
            i, j = np.indices(shape, dtype=np.int32).reshape(2, -1)
            yield pa.RecordBatch.from_pydict({"i": i, "j": j, "value": total.ravel()})

    parts = fit.mapInArrow(run, f"i int, j int, value {kind}")
    result = np.zeros(shape, dtype=np.int64 if kind == "long" else np.float64)
    for r in parts.groupBy("i", "j").agg(F.sum("value").alias("value")).collect():
        result[r["i"], r["j"]] = r["value"]
    return result


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def whitened(model: Whitening, column: str = "embedding") -> Column:
    """Struct of a usable vector's ``coordinates`` along the components and its ``deviation`` from the mean.

    The deviation is the exact sum of ``(n * x - sums) ** 2`` over the
    dimensions, or null where a long can't hold it.
    """

    @F.arrow_udf("struct<coordinates:array<double>,deviation:long>")
    def whiten(vectors: pa.Array) -> pa.Array:
        x = _matrix(vectors)
        apart = model.n * x - model.sums
        too_far = (apart.astype(float) ** 2).sum(axis=1) > 9.2e18
        flat = pa.array(model.whiten(x).ravel())
        borders = pa.array(np.arange(len(x) + 1, dtype=np.int32) * model.directions.shape[1])
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(borders, flat), pa.array((apart**2).sum(axis=1), mask=too_far)], ["coordinates", "deviation"]
        )

    return whiten(on_grid(column, model.steps))
