"""Whitening of embeddings: uncorrelated components of unit variance, by shifted CholeskyQR.

The centred vectors are the rows of a tall matrix.  Each pass adds up the Gram
matrix of its rows on the executors.  A triangular solve with the matrix's
Cholesky factor makes the rows more nearly orthogonal for the next pass, and a
small shift keeps the factor defined where dimensions depend on each other.  The
factors compose to the triangle R of a QR decomposition, whose singular values
and vectors are those of all rows.  Only matrices of the vectors' length reach
the driver.

Vectors are read as fixed-point numbers, so that counts, sums and distances are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from inkwell.llm.rows import map_rows
from inkwell.sources.store import store_as

# Steps of a fixed-point number in 1.
SCALE = 256
COMPONENTS = 4
PASSES = 3
LONGEST = 1 << 63


def fixed_point(vector: Column) -> Column:
    """The vector in steps of 1 / ``SCALE``, rounded down; null if an entry is null or not finite."""
    sound = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))  # NaN is above infinity
    return F.when(sound, F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE)))


def matrix(batch: pa.RecordBatch, column: str = "x") -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    return batch.column(column).flatten().to_numpy().reshape(batch.num_rows, -1)


def total(vectors: DataFrame, products: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of the square matrices that ``products`` makes of the rows of ``vectors``."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sum(products(matrix(batch)) for batch in batches if batch.num_rows)
        if isinstance(found, np.ndarray):
            yield pa.RecordBatch.from_pydict({"line": pa.array(range(len(found)), pa.int32()),
                                              "sums": [row.tobytes() for row in found]})

    def added(rows: Iterator[tuple]) -> Iterator[tuple]:
        for line, group in groupby(rows, key=itemgetter(0)):
            yield line, sum(np.frombuffer(sums) for _, sums, _ in group).tobytes()

    # Parts are added in the order of their partitions, so reruns give the same bits.
    dealt = (vectors.mapInArrow(parts, "line int, sums binary").withColumn("part", F.spark_partition_id())
             .repartition("line").sortWithinPartitions("line", "part"))
    return np.stack([np.frombuffer(row.sums) for row in sorted(map_rows(dealt, added, "line int, sums binary").collect())])


def solve_rows(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular ``factor``."""
    found = np.empty_like(rows)
    for k in range(len(factor)):
        found[:, k] = (rows[:, k] - found[:, :k] @ factor[:k, k]) / factor[k, k]
    return found


def shifted_factor(gram: np.ndarray) -> np.ndarray:
    """The upper Cholesky factor of a Gram matrix plus the smallest shift that gives one."""
    shift = len(gram) * np.finfo(float).eps * gram.diagonal().max()
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift *= 16


@dataclass(frozen=True)
class Whitening:
    """What was learnt from ``n`` vectors: their sums and the components of their covariance.

    ``axes`` holds one component in each column, by falling variance.
    ``identity_error`` is the largest difference between the covariance of the
    whitened vectors and the identity.
    """

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        """The whitened components of fixed-point vectors."""
        return (vectors - self.sums / self.n) @ self.axes / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """``n`` times each vector's distance from the mean, squared: exact, or None if beyond a long."""
        largest = max(int(np.abs(vectors).max(initial=0)) * self.n, int(np.abs(self.sums).max(initial=0)))
        if 4 * largest * largest * len(self.sums) < LONGEST:
            return ((vectors * self.n - self.sums) ** 2).sum(axis=1).tolist()
        exact = ((vectors.astype(object) * self.n - self.sums.astype(object)) ** 2).sum(axis=1)
        return [value if value < LONGEST else None for value in exact]


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from the distinct fixed-point vectors ``x``, all of one length; None if there are not two.

    Components without variance are left out, so there may be fewer than asked for.
    """
    vectors = store_as(vectors.select("x").distinct(), "distinct-vectors")
    first = vectors.first()
    size = len(first.x) if first else 0
    n, *sums = vectors.agg(F.count("*"), *(F.sum(F.col("x")[k]) for k in range(size))).first()
    if n < 2 or not size:
        return None
    sums, factors = np.array(sums, np.int64), []

    def gram(found: np.ndarray) -> np.ndarray:
        rows = found - sums / n
        for factor in factors:
            rows = solve_rows(rows, factor)
        return rows.T @ rows

    triangle = np.eye(size)
    for _ in range(PASSES):
        factor = shifted_factor(total(vectors, gram))
        factors.append(factor)
        triangle = factor @ triangle
    _, values, axes = np.linalg.svd(triangle)
    variances = values ** 2 / n
    kept = min(components, int((variances > size * np.finfo(float).eps * variances.sum()).sum()))
    fitted = Whitening(n, sums, axes[:kept].T, variances[:kept], variances[:kept] / variances.sum())

    def moments(found: np.ndarray) -> np.ndarray:
        rows = np.column_stack([np.ones(len(found)), fitted(found)])
        return rows.T @ rows

    seen = total(vectors, moments) / n
    error = np.abs(seen[1:, 1:] - np.outer(seen[0, 1:], seen[0, 1:]) - np.eye(kept)).max()
    return Whitening(n, sums, fitted.axes, fitted.variances, fitted.explained, float(error))


def whiten(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", components: int = COMPONENTS) -> DataFrame:
    """The first whitened components of every sound vector, one row for each vector and component.

    Every distinct vector counts once in the fit, however often it occurs.
    Vectors that are null or hold null or non-finite entries are left out, and
    so are those of another length than most.  Fewer than two distinct vectors
    have no components.  Returns ``vec_id, component`` (from 1), ``n`` (vectors
    fitted), ``deviation`` (``n`` times the distance from the mean, squared),
    ``whitened, explained`` (share of the variance) and ``identity_error``.
    """
    sound = vectors.select(F.col(key).cast("bigint").alias("vec_id"), fixed_point(F.col(vector)).alias("x"))
    usual = sound.agg(F.mode(F.size("x"), True)).first()[0]
    sound = sound.where(F.col("x").isNotNull() & (F.size("x") == F.lit(usual)))
    fitted = fit_whitening(sound, components)
    schema = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
              "identity_error double")
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], schema)
    kept = len(fitted.variances)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = matrix(batch)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(found)), kept))),
                pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(found))),
                pa.array(np.full(len(found) * kept, fitted.n)),
                pa.array([value for value in fitted.deviations(found) for _ in range(kept)], pa.int64()),
                pa.array(fitted(found).reshape(-1)),
                pa.array(np.tile(fitted.explained, len(found))),
                pa.array(np.full(len(found) * kept, fitted.identity_error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return sound.mapInArrow(rows, schema)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The whitened components of all embeddings under ``root``."""
    return whiten(spark.read.parquet(f"{root}/embeddings.parquet"))
