"""Embeddings whitened along their strongest principal components.

Spark reduces the distinct vectors to their mean and covariance. The leading eigenvectors of
that small matrix are found by contour integration: solves with complex shifts around an
interval, added up by a quadrature rule, project random directions onto the eigenvectors whose
eigenvalues lie in the interval; the matrix restricted to that subspace gives them one by one.
Counts of positive and negative pivots tell how many eigenvalues an interval has, so none is
missed unnoticed. Spark then projects every vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from spindle.llm.common import read_table, stored, widened

#: Points of the quadrature on half of the circle, and rounds of projection at most.
NODES, TURNS = 12, 40
#: Error of an eigenvector, as a share of the largest entry, that is left to rounding.
EXACT = 1e-14
#: Entries from this size on count as not finite: sums of them would not be exact.
TOO_LARGE = 2.0**40


@dataclass
class Whitening:
    """``sums`` of the ``n`` vectors fitted on (exact for whole numbers), their covariance's
    ``eigenvalues`` from the largest on, unit eigenvectors as columns of ``components``, and
    the ``variance`` in all directions."""

    n: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    variance: float

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / max(1, self.n)) @ self.components / np.sqrt(self.eigenvalues)


def above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are larger than ``shift``.

    Eliminates one or two rows at a time, always around the largest entry; the signs of the
    pivots are those of the shifted eigenvalues.
    """
    a = matrix - shift * np.eye(len(matrix))
    count = 0
    while len(a):
        r, s = sorted(divmod(int(np.argmax(np.abs(a))), len(a)))
        k = int(np.argmax(np.abs(np.diag(a))))
        if a[r, s] == 0:
            return count
        if abs(a[k, k]) >= 0.64 * abs(a[r, s]):
            pivot = [k]
            count += a[k, k] > 0
        else:  # a pair of rows with one eigenvalue on each side
            pivot = [r, s]
            count += 1
        rest = np.delete(np.arange(len(a)), pivot)
        side = a[np.ix_(rest, pivot)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(pivot, pivot)], side.T)
    return int(count)


def leading_interval(matrix: np.ndarray, wanted: int) -> tuple[float, float]:
    """An interval with the ``wanted`` largest positive eigenvalues: fewer if there are no more,
    more where the last ones cannot be told apart."""
    high = 1.01 * float(np.abs(matrix).sum(1).max(initial=0))
    low = high * len(matrix) * 1e-15
    count, top = above(matrix, low), high
    for _ in range(60):
        if count <= wanted:
            break
        middle = (low + top) / 2
        found = above(matrix, middle)
        if found >= wanted:
            low, count = middle, found
        else:
            top = middle
    return low, high


def _project(matrix: np.ndarray, low: float, high: float, count: int, size: int) -> np.ndarray:
    """Unit eigenvectors of the ``count`` eigenvalues between ``low`` and ``high``, from a
    subspace of ``size`` directions."""
    start = np.random.default_rng(3).standard_normal((len(matrix), size))
    centre, radius = (low + high) / 2, (high - low) / 2
    points, weights = np.polynomial.legendre.leggauss(NODES)
    steps = radius * np.exp(0.5j * np.pi * (points + 1))
    inverses = [np.linalg.inv((centre + step) * np.eye(len(matrix)) - matrix) for step in steps]
    best, least = np.inf, start[:, :count]
    for _ in range(TURNS):
        projected = sum(w / 2 * (step * (inverse @ start)).real for w, step, inverse in zip(weights, steps, inverses))
        basis = np.linalg.qr(projected)[0]
        values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
        start = basis @ mix
        chosen = np.argsort(np.abs(values - centre))[:count]
        error = np.abs(matrix @ start[:, chosen] - start[:, chosen] * values[chosen]).max() / np.abs(matrix).max()
        if error < best:
            best, least = error, start[:, chosen]
            inside = (np.abs(values[chosen] - centre) <= radius * (1 + 1e-9)).all()
        if best <= EXACT:
            break
    if best > 1e-10 or not inside:
        raise ArithmeticError(f"not all of {count} eigenvalues between {low} and {high} were found")
    return least


def contour_eigenpairs(matrix: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues between ``low`` > 0 and ``high``, from the largest on, and their unit
    eigenvectors as columns.

    Eigenvalues just outside of an interval slow down the projection, unless the subspace has
    room for them. Where there are many, the interval is divided.
    """
    waiting, found = [(low, high, 0)], [np.zeros((len(matrix), 0))]
    while waiting:
        start, end, depth = waiting.pop()
        count = above(matrix, start) - above(matrix, end)
        margin = (end - start) / 4
        near = above(matrix, start - margin) - above(matrix, end + margin)
        if count and near > 2 * count + 24 and depth < 40:
            middle = (start * end) ** 0.5
            waiting += [(start, middle, depth + 1), (middle, end, depth + 1)]
        elif count:
            found.append(_project(matrix, start, end, count, min(len(matrix), near + 4)))
    basis = np.linalg.qr(np.concatenate(found, 1))[0]
    values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1], (basis @ mix)[:, ::-1]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all rows of a flat array that ``part`` makes of some rows' vectors."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + part(_matrix(batch.column(0)))
        if np.ndim(total):
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["place", "part"])

    parts = vectors.mapInArrow(sums, f"place long, part {kind}")
    return parts.groupBy("place").agg(F.sum("part").alias("total")).orderBy("place").toPandas().total.to_numpy()


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite."""
    return F.coalesce(F.forall(vector, lambda c: F.coalesce(F.abs(c) < TOO_LARGE, F.lit(False))), F.lit(False)) & (F.size(vector) > 0)


def fit(vectors: DataFrame, column: str, components: int = 16) -> tuple[Whitening, DataFrame]:
    """The whitening of the distinct vectors in ``column``, and the table of those vectors.

    Vectors must be usable and of one length. There are fewer components where the vectors
    vary in fewer directions: none without vectors, or with one only.
    """
    distinct = stored(vectors.select(column).distinct(), "distinct-vectors")
    whole = isinstance(distinct.schema[column].dataType.elementType, IntegralType)
    sums = _summed(distinct, lambda x: np.append(len(x), x.sum(0)), "long" if whole else "double")
    if not len(sums):
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0), distinct
    n, sums = int(sums[0]), sums[1:]
    mean = sums / n

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return (centred.T @ centred).ravel()

    covariance = _summed(distinct, products, "double").reshape(len(mean), -1) / n
    covariance = (covariance + covariance.T) / 2
    values, directions = contour_eigenpairs(covariance, *leading_interval(covariance, components))
    return Whitening(n, sums, values[:components], directions[:, :components], float(np.trace(covariance))), distinct


def identity_error(whitening: Whitening, distinct: DataFrame) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most."""
    size = len(whitening.eigenvalues)
    if not size:
        return 0.0

    def moments(x: np.ndarray) -> np.ndarray:
        white = whitening(x)  # has mean 0, so little is lost by centring afterwards
        return np.append(white.sum(0), (white.T @ white).ravel())

    total = _summed(distinct, moments, "double") / whitening.n
    mean, square = total[:size], total[size:].reshape(size, size)
    return float(np.abs(square - np.outer(mean, mean) - np.eye(size)).max())


def whiten(vectors: DataFrame, column: str, whitening: Whitening) -> DataFrame:
    """``vectors`` with ``whitened``, an array with a value per component; null for null. An
    own column of this name is replaced."""
    given = vectors.drop("whitened")
    position, shared = given.columns.index(column), vectors.sparkSession.sparkContext.broadcast(whitening)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            present = batch.column(position).is_valid()
            white = shared.value(_matrix(batch.column(position).filter(present))) if present.true_count else np.zeros((0, 0))
            sizes = np.where(present.to_numpy(zero_copy_only=False), white.shape[1], 0)
            offsets = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32), mask=np.append(~present.to_numpy(zero_copy_only=False), False))
            column_out = pa.ListArray.from_arrays(offsets, pa.array(white.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column_out], [*batch.schema.names, "whitened"])

    return given.mapInArrow(project, widened(given, whitened="array<double>"))


def whitened_embeddings(embeddings: DataFrame, components: int = 16) -> DataFrame:
    """One row per embedding and component: ``vec_id``, ``component`` (1 is the strongest),
    ``n`` vectors fitted on, ``deviation``, ``whitened``, ``explained`` (share of the variance)
    and ``identity_error``, one value that tells how exact the whole result is.

    Entries are first rounded down to 64ths, so that sums over any number of rows are exact.
    ``deviation`` is the squared distance to the mean in these steps, times n squared; null
    where that is beyond a long. Rows whose vector is null, empty, not finite, or of another
    length than most (the longest, if in doubt) are left out. Repeated vectors count once for
    the fit and are returned as often as given. Other columns are ignored.
    """
    entries = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    given = embeddings.where(usable(F.col("embedding"))).select("vec_id", F.size("embedding").alias("length"), entries.alias("x"))
    usual = given.groupBy("length").count().orderBy(F.desc("count"), F.desc("length")).first()
    given = given.where(F.col("length") == (usual.length if usual else 0)).select("vec_id", "x")
    whitening, distinct = fit(given, "x", components)
    error = identity_error(whitening, distinct)

    sums = F.array(*(F.lit(int(s)).cast("long") for s in whitening.sums)).cast("array<bigint>")
    apart = F.zip_with("x", sums, lambda x, s: whitening.n * x - s)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.array(*(F.lit(float(e / whitening.variance)) for e in whitening.eigenvalues)).cast("array<double>")
    return (
        whiten(given, "x", whitening)
        .select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
        .select(
            "vec_id",
            (F.col("at") + 1).alias("component"),
            F.lit(whitening.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(explained, F.col("at")).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )


def whitening_job(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along their 16 strongest components."""
    return whitened_embeddings(read_table(spark, folder, "embeddings"))
