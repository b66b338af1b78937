"""Whitening of embeddings: uncorrelated leading components of unit variance.

Spark sums the centred covariance matrix of all vectors; only this matrix, whose size depends on the
number of dimensions alone, reaches the driver. There it is reduced to tridiagonal form by
Householder reflections; counting sign changes (Sturm sequences) brackets its leading eigenvalues, and
inverse iteration finds their vectors. Tasks then project all vectors on them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

#: Eigenvalues closer than this share of the largest one get vectors that are made orthogonal to each other.
CLUSTER_GAP = 1e-3
#: Components with less than this share of the total variance are noise of the arithmetic.
LEAST_VARIANCE = 1e-12
_EPS = np.finfo(float).eps


@dataclass(frozen=True)
class Whitening:
    """Mean of all vectors, unit components in rows by falling variance, their variances, and the total variance."""

    n: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def usable_vectors(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """The rows whose vector is neither null nor empty and holds neither nulls nor infinite or undefined numbers."""
    sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return vectors.where(F.coalesce(sound & (F.size(vector_col) > 0), F.lit(False)))


def _matrix(column: pa.Array, dtype=float) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(column), -1)


def vector_sums(vectors: DataFrame, vector_col: str) -> tuple[int, list]:
    """Number of vectors and the sum of each dimension; sums of whole numbers are exact."""
    places = vectors.select(F.posexplode(vector_col).alias("i", "x")).groupBy("i").agg(F.count("*").alias("n"), F.sum("x").alias("s")).orderBy("i").collect()
    if len({r.n for r in places}) > 1:
        raise ValueError("the vectors differ in length")
    return (places[0].n if places else 0), [r.s for r in places]


def covariance(vectors: DataFrame, vector_col: str, n: int, mean: np.ndarray) -> np.ndarray:
    """Covariance matrix (divisor ``n``) of vectors with the given mean, centred before multiplying.

    Each task sums its own products and hands on one row per dimension; what rounding leaves of the
    centred mean is taken out at the end.
    """
    d = len(mean)

    def products(batches):
        total = np.zeros((d + 1, d))
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column(0)) - mean
                total[:d] += x.T @ x
                total[d] += x.sum(0)
        yield _rows(total)

    def _rows(total):
        return pa.RecordBatch.from_arrays([pa.array(np.arange(d + 1)), pa.array(list(total), pa.list_(pa.float64()))], ["i", "row"])

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, row in zip(batch.column(0).to_pylist(), _matrix(batch.column(1)) if len(batch) else ()):
                sums[i] = sums.get(i, 0.0) + row
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(list(sums.values()), pa.list_(pa.float64()))], ["i", "row"])

    schema = "i long, row array<double>"
    parts = vectors.select(vector_col).mapInArrow(products, schema)
    rows = {r.i: r.row for r in parts.repartition("i").mapInArrow(add, schema).collect()}
    total = np.array([rows[i] for i in range(d + 1)]) / n
    return total[:d] - np.outer(total[d], total[d])


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and the orthogonal ``q`` with ``matrix = q @ t @ q.T``, by Householder reflections."""
    a, n = matrix.copy(), len(matrix)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        length = np.linalg.norm(v)
        if length == 0:
            continue
        corner = -np.copysign(length, v[0])
        v[0] -= corner
        v /= np.linalg.norm(v)
        p = a[k + 1 :, k + 1 :] @ v
        w = 2 * (p - (v @ p) * v)
        a[k + 1 :, k + 1 :] -= np.outer(v, w) + np.outer(w, v)
        a[k + 1 :, k] = a[k, k + 1 :] = 0
        a[k + 1, k] = a[k, k + 1] = corner
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, by bisection on the number of eigenvalues below a point."""
    n = len(diagonal)
    reach = np.zeros(n)
    reach[:-1] += np.abs(beside)
    reach[1:] += np.abs(beside)
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    least = max(np.abs(diagonal).max() + np.abs(beside).max(initial=0), np.finfo(float).tiny) * _EPS**2
    place = n - np.arange(k)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high) | (high - low <= 2 * _EPS * np.maximum(np.abs(low), np.abs(high)))):
            return middle
        below, pivot = np.zeros(k, int), np.ones(k)
        for i in range(n):
            pivot = diagonal[i] - middle - (beside[i - 1] ** 2 / pivot if i else 0.0)
            pivot = np.where(np.abs(pivot) < least, -least, pivot)
            below += pivot < 0
        high, low = np.where(below >= place, middle, high), np.where(below >= place, low, middle)


def _solve_shifted(diagonal: np.ndarray, beside: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solves (t - shift) x = right by elimination with row exchanges."""
    n = len(diagonal)
    tiny = max(np.abs(diagonal).max() + np.abs(beside).max(initial=0), np.finfo(float).tiny) * _EPS
    main, up, far, x = diagonal - shift, np.append(beside, 0.0), np.zeros(n), right.copy()
    for i in range(n - 1):
        below = beside[i]
        if abs(below) > abs(main[i]):
            factor = main[i] / below
            main[i], up[i], far[i], main[i + 1], up[i + 1] = below, main[i + 1], up[i + 1], up[i] - factor * main[i + 1], -factor * up[i + 1]
            x[i], x[i + 1] = x[i + 1], x[i] - factor * x[i + 1]
        else:
            factor = below / main[i] if main[i] else 0.0
            main[i + 1] -= factor * up[i]
            x[i + 1] -= factor * x[i]
    main = np.where(np.abs(main) < tiny, tiny, main)
    for i in range(n - 1, -1, -1):
        x[i] = (x[i] - (up[i] * x[i + 1] if i + 1 < n else 0) - (far[i] * x[i + 2] if i + 2 < n else 0)) / main[i]
    return x


def leading_eigenvectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray, rounds: int = 4) -> np.ndarray:
    """Unit eigenvectors (rows) of given falling eigenvalues, by inverse iteration.

    Vectors of eigenvalues that lie close together are made orthogonal in every round.
    """
    rng, vectors, first = np.random.default_rng(0), [], 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > CLUSTER_GAP * abs(values[0]):
            first = i
        x = rng.standard_normal(len(diagonal))
        for _ in range(rounds):
            x = _solve_shifted(diagonal, beside, value, x / np.abs(x).max())
            for _ in range(2):
                for other in vectors[first:i]:
                    x -= (other @ x) * other
        vectors.append(x / np.linalg.norm(x))
    return np.array(vectors).reshape(len(values), len(diagonal))


def fit_whitening(vectors: DataFrame, k: int, vector_col: str = "embedding") -> Whitening:
    """Fits up to ``k`` components to all vectors, which ``usable_vectors`` must have passed.

    Dimensions or rows without variance give fewer components; no vectors or one vector give none.
    Vectors of different lengths raise an error.
    """
    n, sums = vector_sums(vectors, vector_col)
    mean = np.array([s / n for s in sums], float)
    if n < 2:
        return Whitening(n, mean, np.zeros((0, len(mean))), np.zeros(0), 0.0)
    matrix = covariance(vectors, vector_col, n, mean)
    total = float(np.trace(matrix))
    diagonal, beside, q = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, beside, min(k, len(mean)))
    values = values[values > LEAST_VARIANCE * total]
    return Whitening(n, mean, leading_eigenvectors(diagonal, beside, values) @ q.T, values, total)


def whiten(vectors: DataFrame, model: Whitening, vector_col: str = "embedding", out_col: str = "whitened") -> DataFrame:
    """Adds each vector's values on the components, each of mean 0 and variance 1 over the fitted vectors.

    The model is broadcast and has one number per dimension and component. The rows must have passed
    ``usable_vectors``; a column named ``out_col`` is replaced.
    """
    vectors = vectors.drop(out_col)
    at = vectors.columns.index(vector_col)
    shared = vectors.sparkSession.sparkContext.broadcast((model.mean, (model.components / np.sqrt(model.variances)[:, None]).T))

    def run(batches):
        mean, weights = shared.value
        for batch in batches:
            values = (_matrix(batch.column(at)) - mean) @ weights if len(batch) else np.zeros((0, weights.shape[1]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(values), pa.list_(pa.float64()))], [*batch.schema.names, out_col])

    return vectors.mapInArrow(run, StructType([*vectors.schema.fields, StructField(out_col, ArrayType(DoubleType()))]))


def identity_error(whitened: DataFrame, whitened_col: str = "whitened") -> float:
    """The largest difference between the covariance of whitened vectors and the identity matrix, measured on all of them."""
    n, sums = vector_sums(whitened, whitened_col)
    if not n:
        return 0.0
    matrix = covariance(whitened, whitened_col, n, np.array(sums) / n)
    return float(np.abs(matrix - np.eye(len(matrix))).max())
