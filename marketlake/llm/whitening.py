"""Whiten embeddings with components computed from exact sums.

Entries become integers, 64 steps to one, so that the scatter of all vectors is
a matrix of integers without rounding, whatever the order in which tasks add.
Its eigenvalues come from its exact characteristic polynomial
(``exact_roots``).  Only that matrix, whose size is that of a vector squared,
and the components reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from . import exact_roots

#: Steps to which a difference of one in an entry is rounded down.
STEPS = 64
#: Entries must be smaller; what is larger is damage, as infinity is.
LARGEST = 2.0 ** 40


@dataclass
class Whitening:
    """What whitens vectors of one length."""
    count: int                  # vectors that it was fitted to
    sums: np.ndarray            # their exact sums, one integer for each dimension
    variances: np.ndarray       # of each component, largest first
    explained: np.ndarray       # its share of the variance of all dimensions
    components: np.ndarray      # unit vectors as rows

    def deviations(self, steps: np.ndarray) -> np.ndarray:
        """``count`` times the distance of each entry from its mean, exactly."""
        if self.count * int(abs(steps).max(initial=0)) + int(abs(self.sums).max(initial=0)) < 1 << 53:
            return steps * self.count - self.sums.astype(np.int64)
        return steps.astype(object) * self.count - self.sums

    def whitened(self, deviations: np.ndarray) -> np.ndarray:
        return (deviations / self.count).astype(np.float64) @ (self.components / np.sqrt(self.variances)[:, None]).T


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector has entries, all of them finite numbers."""
    return vectors.where(F.coalesce(F.size(column) > 0, F.lit(False))
                         & F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < LARGEST)))


def integer_blocks(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows of each vector length, and their entries in whole steps."""
    lengths = np.diff(column.offsets.to_numpy())
    entries = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * STEPS).astype(np.int64)
    starts = np.r_[0, lengths.cumsum()]
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, entries[starts[rows][:, None] + np.arange(length)]


def scatter(vectors: DataFrame, column: str) -> tuple[int, np.ndarray, np.ndarray] | None:
    """Number, sums and sums of products of the vectors of the commonest length (of several, the longest)."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, steps in integer_blocks(batch.column(0)):
                steps = np.c_[np.ones(len(steps), np.int64), steps]       # the first row and column count and sum
                exact = len(steps) * int(abs(steps).max()) ** 2 < 1 << 53
                own = steps.astype(np.float64 if exact else object)
                products = own.T @ own
                totals[steps.shape[1]] = totals.get(steps.shape[1], 0) + (products.astype(np.int64) if exact else products).astype(object)
        for size, products in totals.items():
            cells = np.flatnonzero(np.triu(np.ones((size, size), bool)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([size] * len(cells), pa.int32()), pa.array(cells, pa.int64()),
                 pa.array([Decimal(int(x)) for x in products.ravel()[cells]], pa.decimal128(38, 0))], names=["size", "cell", "total"])

    totals = (usable(vectors, column).select(F.col(column).cast("array<double>"))
              .mapInArrow(add, "size int, cell bigint, total decimal(38,0)")
              .groupBy("size", "cell").agg(F.sum("total").cast("decimal(38,0)").alias("total")))
    # Of vectors of several lengths, only the sums of the commonest one come here.
    best = F.broadcast(totals.where("cell = 0").orderBy(F.desc("total"), F.desc("size")).limit(1).select("size"))
    found = totals.join(best, "size").toArrow()
    if not found.num_rows:
        return None
    size = found["size"][0].as_py()
    products = np.zeros(size * size, object)
    products[found["cell"].to_numpy()] = [int(x) for x in found["total"].to_pylist()]
    products = products.reshape(size, size)
    products = products + np.triu(products, 1).T
    return products[0, 0], products[0, 1:], products[1:, 1:]


def in_tasks(spark: SparkSession, items: list[tuple[int, ...]], work, columns: str) -> list[tuple]:
    """Independent pieces of integer work, dealt out to tasks: ``work`` of each item, by position."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from work(row["id"], items[row["id"]])

    return [tuple(r) for r in spark.range(0, len(items), 1, min(len(items), spark.sparkContext.defaultParallelism))
            .mapInArrow(run, columns).orderBy("id").collect()]


def fit(vectors: DataFrame, column: str = "embedding", components: int = 32) -> Whitening | None:
    """Fit to all usable vectors; None if there are none.

    Directions in which the vectors don't differ have no component.
    """
    found = scatter(vectors, column)
    if found is None:
        return None
    count, sums, products = found
    matrix = count * products - np.outer(sums, sums)       # count squared times the covariance
    size, trace = len(matrix), int(matrix.trace())
    spark = vectors.sparkSession

    def polynomial(i: int, item: tuple[int]) -> Iterator[pa.RecordBatch]:
        values = exact_roots.polynomial_modulo(matrix, item[0])
        yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([values.tolist()])], names=["id", "values"])

    def vectors_of(i: int, item: tuple[int, int]) -> Iterator[pa.RecordBatch]:
        own = exact_roots.null_vectors(matrix, item[0], bits, item[1])
        yield pa.RecordBatch.from_arrays([pa.array([i] * len(own)), pa.array(own.tolist())], names=["id", "values"])

    primes = exact_roots.primes_below(1 << 31, exact_roots.polynomial_bits(trace, size))
    residues = in_tasks(spark, [(p,) for p in primes], polynomial, "id bigint, values array<bigint>")
    characteristic = exact_roots.combined(primes, np.array([values for _, values in residues]))
    roots, bits = exact_roots.largest_roots(characteristic, components)
    axes = [values for _, values in in_tasks(spark, roots, vectors_of, "id bigint, values array<double>")] if roots else []
    values = [root for root, times in roots for _ in range(times)][:components]
    return Whitening(count, sums, np.array([v / (count * count << bits) for v in values]),
                     np.array([v / (trace << bits) for v in values]),
                     np.array(axes[:components]).reshape(len(values), size))


def whiten(vectors: DataFrame, model: Whitening | None, column: str = "embedding", key: str = "vec_id") -> DataFrame:
    """Each usable vector on the model's components, scaled to variance one.

    Returns ``key``, ``deviation`` (the sum of squares of ``count`` times each
    entry's distance from its mean, in whole steps and exact) and ``whitened``,
    an array with one value for each component.

    Rows whose vector is NULL or empty, holds NULL, NaN or infinity, or has
    another length than most are left out.  Repeated rows each count and each
    give a row.  Without usable vectors the result is empty.
    """
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, steps in integer_blocks(batch.column(1)):
                if steps.shape[1] != len(model.sums):
                    continue
                far = model.deviations(steps)
                squares = (far.astype(object) if int(abs(far).max()) ** 2 * far.shape[1] >= 1 << 63 else far) ** 2
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array([Decimal(int(x)) for x in squares.sum(axis=1)], pa.decimal128(38, 0)),
                     pa.array(list(model.whitened(far)), pa.list_(pa.float64()))], names=[key, "deviation", "whitened"])

    rows = usable(vectors, column) if model else vectors.where("false")
    key_type = vectors.schema[key].dataType.simpleString()
    return rows.select(key, F.col(column).cast("array<double>")).mapInArrow(
        project, f"`{key}` {key_type}, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame, components: int, count: int) -> float:
    """The largest entry of the whitened vectors' covariance minus the identity."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((components + 1, components + 1))
        for batch in batches:
            own = np.c_[np.ones(batch.num_rows), batch.column(0).flatten().to_numpy().reshape(-1, components)]
            total += own.T @ own
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], names=["cell", "total"])

    if not components:
        return 0.0
    found = whitened.select("whitened").mapInArrow(add, "cell int, total double").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros((components + 1) ** 2)
    total[found["cell"].to_numpy()] = found["total"].to_numpy()
    total = total.reshape(components + 1, -1) / count
    return float(abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(components)).max())
