"""Whitening: rotates and scales embeddings so that their components are uncorrelated and have unit variance.

The components come from a QR decomposition of the centred vectors by shifted
Cholesky (Fukaya et al., "Shifted Cholesky QR for computing the QR factorization
of ill-conditioned matrices", 2020). Each pass sums the vectors' products into one
small Gram matrix, factors it, and divides the vectors by its factor; three passes
make them orthogonal to working precision. The product R of the factors has the
singular values and right singular vectors of all vectors together, without the
loss of half the digits that an eigendecomposition of the covariance brings.

Only sums and matrices as wide as a vector reach the driver, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunedeck.session import ship_package
from tunedeck.sources.inputs import read_input

PASSES = 3
ROWS_AT_ONCE = 4096
# A direction with less than this share of the greatest variance holds rounding errors only.
NO_VARIANCE = 1e-20


@dataclass(frozen=True)
class Whitening:
    """Fitted components, as columns of ``axes`` by falling variance ``variances``.

    ``explained`` is each component's share of the total variance, and ``error``
    the largest difference of the whitened rows' covariance from the identity.
    """

    rows: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    error: float = 0.0


def _matrices(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Blocks of rows (id, vector), each with its vectors as a matrix of whole numbers."""
    for batch in batches:
        for i in range(0, batch.num_rows, ROWS_AT_ONCE):
            block = batch.slice(i, ROWS_AT_ONCE)
            yield block, block.column(1).flatten().to_numpy().reshape(-1, dims)


def _deviations(x: np.ndarray, rows: int, sums: np.ndarray) -> np.ndarray:
    """x minus the mean: whole numbers up to the last division, so that a large mean costs no digits."""
    mean = sums // rows
    return (x - mean) - (sums - mean * rows) / rows


def _gram(vectors: DataFrame, dims: int, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of the outer product of ``change(vector)`` with itself."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for _, x in _matrices(batches, dims):
            changed = change(x)
            total = total + changed.T @ changed
        if isinstance(total, np.ndarray):
            width = len(total)
            columns = [pa.array(np.arange(width, dtype=np.int32))] + [pa.array(c) for c in total.T.copy()]
            yield pa.RecordBatch.from_arrays(columns, names=["line"] + [f"c{i}" for i in range(width)])

    width = change(np.zeros((1, dims), np.int64)).shape[1]
    schema = ", ".join(["line int"] + [f"c{i} double" for i in range(width)])
    summed = vectors.mapInArrow(count, schema).groupBy("line").agg(*[F.sum(f"c{i}") for i in range(width)])
    return np.array([r[1:] for r in sorted(summed.collect())]).reshape(-1, width)


def _divide(a: np.ndarray, r: np.ndarray) -> np.ndarray:
    """a times the inverse of the upper triangular r, column by column."""
    q = np.empty_like(a)
    for j in range(len(r)):
        q[:, j] = (a[:, j] - q[:, :j] @ r[:j, j]) / r[j, j]
    return q


def _shifted_cholesky(gram: np.ndarray) -> np.ndarray:
    """Upper triangular r with r'r = gram, but for a shift just large enough to find it."""
    dims = len(gram)
    shift = 11 * dims * (dims + 1) * np.finfo(float).eps / 2 * np.linalg.norm(gram, 2)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(dims)).T
        except np.linalg.LinAlgError:
            shift *= 10


def fit_whitening(vectors: DataFrame, most: int) -> Whitening | None:
    """Fits up to ``most`` components to all rows (id, vector of longs); None without rows or dimensions.

    Vectors must have one length. Directions in which all rows are equal have no
    unit variance to be scaled to, and are no components.
    """
    ship_package(vectors.sparkSession)
    dims = vectors.select(F.max(F.size("vector"))).first()[0]
    if not dims:
        return None
    # Whole numbers add up exactly in any order.
    totals = vectors.select(F.count("*"), *[F.sum(F.col("vector")[i].cast("decimal(38,0)")) for i in range(dims)]).first()
    rows, sums = totals[0], np.array([int(s) for s in totals[1:]])

    factors: list[np.ndarray] = []

    def orthogonal(x: np.ndarray) -> np.ndarray:
        q = _deviations(x, rows, sums)
        for r in factors:
            q = _divide(q, r)
        return q

    for _ in range(PASSES):
        gram = _gram(vectors, dims, orthogonal)
        if not gram.any():  # all rows are equal
            return Whitening(rows, sums, np.zeros((dims, 0)), np.zeros(0), np.zeros(0))
        factors.append(_shifted_cholesky(gram))
    whole = factors[0]
    for r in factors[1:]:
        whole = r @ whole
    _, lengths, directions = np.linalg.svd(whole)
    variances = lengths**2 / rows
    held = min(int((variances > NO_VARIANCE * variances[0]).sum()), most)
    axes, explained = directions[:held].T, variances[:held] / variances.sum()
    fitted = Whitening(rows, sums, axes, variances[:held], explained)
    covariance = _gram(vectors, dims, lambda x: whiten(x, fitted)) / rows
    return Whitening(rows, sums, axes, variances[:held], explained, float(np.abs(covariance - np.eye(held)).max()))


def whiten(x: np.ndarray, fitted: Whitening) -> np.ndarray:
    """Rows of whole numbers as whitened components."""
    return _deviations(x, fitted.rows, fitted.sums) @ fitted.axes / np.sqrt(fitted.variances)


def _squared_deviation(x: np.ndarray, rows: int, sums: np.ndarray) -> list[int]:
    """Per row the sum of (rows * x - sums) squared, exactly; Python's own integers where 64 bits are too few."""
    reach = max(int(x.max()) * rows - int(sums.min()), int(sums.max()) - int(x.min()) * rows)
    wide = x.astype(object) if reach**2 * x.shape[1] >= 1 << 63 or int(np.abs(x).max()) * rows >= 1 << 63 else x
    return ((wide * rows - sums) ** 2).sum(axis=1).tolist()


def whitened_rows(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """One row (vec_id, deviation, whitened) per vector, the last an array with a value per component.

    ``deviation`` is the sum over dimensions of (rows * x - sum)^2, or null where a long cannot hold it.
    """
    ship_package(vectors.sparkSession)
    dims, shared = len(fitted.sums), vectors.sparkSession.sparkContext.broadcast(fitted)

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        f = shared.value
        for block, x in _matrices(batches, dims):
            spread = [d if d < 1 << 63 else None for d in _squared_deviation(x, f.rows, f.sums)]
            values = pa.array(whiten(x, f).ravel())
            offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * f.axes.shape[1])
            yield pa.RecordBatch.from_arrays(
                [block.column(0), pa.array(spread, pa.int64()), pa.ListArray.from_arrays(offsets, values)],
                names=["vec_id", "deviation", "whitened"],
            )

    return vectors.mapInArrow(change, "vec_id long, deviation long, whitened array<double>")


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector) with components floor(64x) + 1,000,000.

    Vectors that are null or hold a null, NaN or infinite component are left out.
    So are those shorter than the longest, which lack components. Repeated rows
    count as often as they occur, and a null vec_id stays null.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = embeddings.where(F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000).alias("vector")
    )
    longest = whole.select(F.max(F.size("vector"))).first()[0] or 0
    return whole.where(F.size("vector") == longest)


def whitened_embeddings(spark: SparkSession, folder: str, most: int = 32) -> DataFrame:
    """Every embedding's whitened components, with what each component explains."""
    vectors = whole_vectors(read_input(spark, folder, "embeddings"))
    fitted = fit_whitening(vectors, most)
    names = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None:
        return spark.createDataFrame([], names)
    return whitened_rows(vectors, fitted).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("_i", "whitened")
    ).select(
        "vec_id", (F.col("_i") + 1).alias("component"), F.lit(fitted.rows).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.lit(fitted.explained.tolist()).cast("array<double>"), "_i").alias("explained"), F.lit(fitted.error).alias("identity_error"),
    )
