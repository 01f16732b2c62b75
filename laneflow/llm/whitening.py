"""Vectors turned so that their components are uncorrelated and vary alike.

Spark adds up the sums and the covariance of all vectors; one matrix of
dimension by dimension reaches the driver.  Its eigenvectors come from
``laneflow.llm.eigen`` and go to every task as a small matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneflow.llm.eigen import symmetric_eigen
from laneflow.llm.tables import read_table

STEPS = 64  # grid steps of a unit, for exact sums
OFFSET = 1_000_000
LARGEST_EXACT = 2.0**62
NO_VARIANCE = 1e-13  # of the largest eigenvalue


class Whitening(NamedTuple):
    n: int
    sums: np.ndarray  # of each dimension, exact
    total: float  # variance over all dimensions
    values: np.ndarray  # eigenvalues of the components, falling
    components: np.ndarray  # a column each

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """Distance from the mean in each dimension, times ``n``: exact for integers."""
        return vectors * self.n - self.sums

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return self.deviations(vectors) / self.n @ (self.components / np.sqrt(self.values))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _summed(table: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all vectors of an array that ``measure`` gives for a batch."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = measure(_matrix(batch["vector"]))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = table.select("vector").mapInArrow(add, f"cell long, value {kind}")
    rows = cells.groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").toArrow()  # no more than dimension squared
    return rows["value"].to_numpy()


def fit_whitening(table: DataFrame, n_components: int) -> Whitening | None:
    """The main components of column ``vector`` (array<long> or array<double>).

    Every vector counts, repeated ones too; none may be null or hold nulls, and
    all have one length.  Integers are summed exactly.  Components without
    variance are left out.  None if there are no vectors.
    """
    kind = table.schema["vector"].dataType.elementType.simpleString()
    found = _summed(table, lambda rows: np.append(rows.sum(axis=0), len(rows)), kind)
    if not len(found):
        return None
    sums, n = found[:-1], int(found[-1])

    def scatter(rows: np.ndarray) -> np.ndarray:
        centred = (rows * n - sums) / n
        return centred.T @ centred

    covariance = _summed(table, scatter, "double").reshape(len(sums), -1) / n
    values, vectors = symmetric_eigen(covariance)
    kept = slice(min(n_components, int((values > NO_VARIANCE * max(values[0], 0.0)).sum())))
    return Whitening(n, sums, float(np.trace(covariance)), values[kept], vectors[:, kept])


def identity_error(table: DataFrame, whitening: Whitening) -> float:
    """Largest difference between the whitened vectors' covariance and the identity."""

    def scatter(rows: np.ndarray) -> np.ndarray:
        found = whitening.apply(rows)
        return np.vstack([found.T @ found, found.sum(axis=0)])

    *products, sums = _summed(table, scatter, "double").reshape(-1, len(whitening.values)) / whitening.n
    return float(np.abs(products - np.outer(sums, sums) - np.eye(len(sums))).max(initial=0.0))


def _squares(deviations: np.ndarray) -> np.ndarray:
    """Sum of squares a row, exact for integers; one beyond 64 bits is an error later."""
    if deviations.dtype.kind == "i" and (deviations.astype(np.float64) ** 2).sum(axis=1).max(initial=0.0) > LARGEST_EXACT:
        deviations = deviations.astype(object)
    return (deviations**2).sum(axis=1)


def whiten(table: DataFrame, n_components: int = 32) -> DataFrame:
    """Each vector's whitened components, one row for each.

    ``table`` has ``vec_id`` and ``vector`` as ``fit_whitening`` takes it.
    Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n``,
    ``deviation`` (squared distance from the mean, times n squared),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error``.  Repeated rows and null ids keep their own rows; no
    vectors, or none that differ, give no rows.  Other columns are ignored.
    """
    kind = table.schema["vector"].dataType.elementType.simpleString()
    schema = (f"vec_id long, component int, n long, deviation {kind}, whitened double, explained double, identity_error double")
    model = fit_whitening(table, n_components)
    if model is None or not len(model.values):
        return table.sparkSession.createDataFrame([], schema)
    error, k = identity_error(table, model), len(model.values)
    explained = model.values / model.total

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                rows, size = _matrix(batch["vector"]), len(batch) * k
                of = pa.array(np.repeat(np.arange(len(batch)), k))
                yield pa.RecordBatch.from_arrays([
                    batch["vec_id"].take(of), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))),
                    pa.array(np.full(size, model.n)), pa.array(_squares(model.deviations(rows)).tolist(), batch["vector"].type.value_type).take(of),
                    pa.array(model.apply(rows).ravel()), pa.array(np.tile(explained, len(batch))), pa.array(np.full(size, error)),
                ], [field.split()[0] for field in schema.split(", ")])

    return table.select(F.col("vec_id").cast("long"), "vector").mapInArrow(apply, schema)


def on_grid(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``: embeddings in whole grid steps, so that sums are exact.

    Embeddings that are null, empty or hold null or non-finite entries are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS) + OFFSET)
    return table.where(finite & (F.size("embedding") > 0)).select("vec_id", steps.alias("vector"))


def whitened_vectors_query(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 main components of all embeddings."""
    return whiten(on_grid(read_table(spark, folder, "embeddings")))
