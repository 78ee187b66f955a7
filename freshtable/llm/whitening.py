"""Whitening of embeddings: uncorrelated components of equal variance.

Vectors are put on a grid of whole numbers first.  Sums of whole numbers do not
depend on their order, so a fit gives the same result however the rows lie on
the cluster.  Tasks add up the sums and products of their vectors.  Only the
covariance, whose size is the square of a vector's length, reaches Spark's
driver, where it is split into components that go back to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshtable.llm.spectral import components_of
from freshtable.session import ship_package, table_path

STEPS = 64                       # grid steps to a unit
ORIGIN = 1_000_000               # where zero lies on the grid
COMPONENTS = 32
LARGEST = 2.0 ** 40              # larger entries do not fit the grid
LEAST_SHARE = 1e-12              # components with less of the variance are rounding errors


def grid_vectors(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold a usable vector, and those vectors on the grid, less the origin."""
    bounds = column.offsets.to_numpy().astype(np.int64)
    entries = column.values.to_numpy(zero_copy_only=False).astype(float)       # a null becomes NaN
    with np.errstate(invalid="ignore", over="ignore"):
        entries = np.floor(STEPS * entries)
        wrong = np.concatenate(([0], np.cumsum(~(np.abs(entries) < LARGEST))))
    good = (np.diff(bounds) == length) & (wrong[bounds[1:]] == wrong[bounds[:-1]])
    if column.null_count:
        good &= column.is_valid().to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(good)
    return rows, entries[bounds[rows][:, None] + np.arange(length)].astype(np.int64)


@dataclass
class Whitening:
    """What whitens a vector: all vectors' number and sums, and the components as columns.

    ``explained`` is each component's share of the whole variance.
    ``identity_error`` is the largest distance of an entry of the whitened
    vectors' covariance from the identity.
    """

    count: int
    sums: np.ndarray
    scaled: np.ndarray
    explained: np.ndarray
    identity_error: float

    @property
    def length(self) -> int:
        return len(self.sums)


def _vector_length(vectors: DataFrame) -> int:
    """The commonest length of a vector, the longer one of two; 0 if there is none."""
    sizes = vectors.where("vector IS NOT NULL").groupBy(F.size("vector").alias("size")).count()
    most = sizes.agg(F.max_by("size", F.struct("count", "size"))).first()[0]
    return most or 0


def _sums(vectors: DataFrame, length: int) -> tuple[int, np.ndarray]:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length + 1, np.int64)
        for batch in batches:
            rows, found = grid_vectors(batch.column(0), length)
            total += np.append(found.sum(0), len(rows))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(length + 1)), pa.array(total)], names=["at", "total"])

    rows = vectors.mapInArrow(add, "at long, total long").groupBy("at").agg(F.sum("total").alias("total"))
    sums = [row.total for row in rows.orderBy("at").collect()] or [0] * (length + 1)
    return sums[-1], np.array(sums[:-1], np.int64)


def _covariance(vectors: DataFrame, count: int, sums: np.ndarray) -> np.ndarray:
    """Covariance of all vectors, centred on the whole numbers next to the mean.

    What the mean is off these is taken off the sums of products, which are
    exact up to 2**53.
    """
    length = len(sums)
    middle = np.rint(sums / count).astype(np.int64)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length, length))
        for batch in batches:
            centred = (grid_vectors(batch.column(0), length)[1] - middle).astype(float)
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(length * length)), pa.array(total.ravel())],
                                         names=["at", "total"])

    rows = vectors.mapInArrow(multiply, "at long, total double").groupBy("at").agg(F.sum("total").alias("total"))
    found = rows.toArrow()                       # the square of a vector's length
    products = np.zeros(length * length)
    products[found["at"].to_numpy()] = found["total"].to_numpy()
    off = (sums - count * middle) / count
    return products.reshape(length, length) / count - np.outer(off, off)


def fit_whitening(rows: DataFrame, column: str = "embedding", *, components: int = COMPONENTS) -> Whitening:
    """Fit on every usable vector of ``rows``, keeping the ``components`` largest.

    A vector is not usable when it is null, holds a null or an entry that is not
    finite (or beyond 2**34), or has another length than most.  Components
    without variance are left out, so a single vector or equal ones have none.
    """
    ship_package(rows.sparkSession)
    vectors = rows.select(F.col(column).alias("vector"))
    length = _vector_length(vectors)
    count, sums = _sums(vectors, length) if length else (0, np.zeros(0, np.int64))
    if not count:
        return Whitening(0, sums, np.zeros((length, 0)), np.zeros(0), 0.0)
    covariance = _covariance(vectors, count, sums)
    whole = np.trace(covariance)
    values, axes = components_of(covariance)
    kept = np.flatnonzero(values > LEAST_SHARE * whole)[:components]
    scaled = axes[:, kept] / np.sqrt(values[kept])
    off = np.abs(scaled.T @ covariance @ scaled - np.eye(len(kept)))
    return Whitening(count, sums, scaled, values[kept] / whole, float(off.max(initial=0)))


def whitened(spark: SparkSession, model: Whitening, column: str | Column = "embedding") -> Column:
    """A struct of ``deviation`` and ``components``; null for a vector that is not usable.

    ``deviation`` is the exact squared distance from the mean, times the square
    of the number of vectors fitted; null where that does not fit a long.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    kind = pa.struct([("deviation", pa.int64()), ("components", pa.list_(pa.float64()))])

    @F.arrow_udf("deviation long, components array<double>")
    def whiten(vectors: pa.Array) -> pa.Array:
        fit = shared.value
        rows, found = grid_vectors(vectors, fit.length)
        apart = fit.count * found - fit.sums
        rough = (apart.astype(float) ** 2).sum(1)
        deviation = pa.array((apart * apart).sum(1), mask=rough > 9.2e18)
        values = apart / max(fit.count, 1) @ fit.scaled
        lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * values.shape[1], values.ravel())
        place = np.full(len(vectors), -1)
        place[rows] = np.arange(len(rows))
        whole = pa.StructArray.from_arrays([deviation, lists], fields=list(kind))
        return whole.take(pa.array(place, mask=place < 0))

    return whiten(column)


def vector_components(spark: SparkSession, tables: str) -> DataFrame:
    """The whitened components of every usable embedding, one row each."""
    rows = spark.read.parquet(table_path(tables, "embeddings"))
    model = fit_whitening(rows)
    explained = F.array(*(F.lit(float(share)) for share in model.explained)).cast("array<double>")
    found = rows.select("vec_id", whitened(spark, model).alias("found")).where("found IS NOT NULL")
    return (found.select("vec_id", "found.deviation", F.posexplode("found.components").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"),
                    "deviation", "whitened", F.get(explained, F.col("at")).alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))
