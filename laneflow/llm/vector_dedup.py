"""Near-duplicate embeddings through a pivot-permutation index.

A few well separated reference vectors (pivots) describe every vector by the
order of its nearest ones.  Each vector enters the inverted lists of its nearest
pivots.  Vectors that point the same way have nearly the same order, so pairs
that share enough pivots are candidates and are verified by cosine.

A pair meets in the list of every pivot that it shares.  It is verified in one
of them only: that of the pivot which completes the required number, in
ascending order.  Equal vectors enter once, with their number of copies.  Long
lists are cut into blocks and compared block by block, and only counts and the
links of a spanning forest leave a block, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneflow.llm.components import connected_components
from laneflow.llm.sampling import hash_sample
from laneflow.llm.storage import checkpointed
from laneflow.llm.tables import read_table
from laneflow.llm.vectors import as_matrix, usable_vectors, with_blocks

SAMPLE_ROWS = 20_000  # vectors from which the pivots are chosen
MAX_PIVOTS = 2048
MAX_PIVOT_COSINE = 0.5
LISTS = 8  # nearest pivots that describe a vector
MIN_SHARED = 2  # pivots that a candidate pair has in common
BLOCK_ROWS = 1024


def unit(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)  # keeps squares of huge values finite
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def choose_pivots(sample: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` vectors of a sample, none close to another.

    Without the distance a large group of near copies would supply many pivots,
    whose order within the group is arbitrary.
    """
    sample = unit(sample)
    chosen = np.zeros((0, sample.shape[1]))
    for row in sample:
        if len(chosen) < n and (chosen @ row < MAX_PIVOT_COSINE).all():
            chosen = np.append(chosen, [row], axis=0)
    return chosen


def _spread(adjacent: np.ndarray) -> np.ndarray:
    """The smallest row number that each row reaches."""
    labels = np.arange(len(adjacent))
    while True:
        lower = np.minimum(labels, np.where(adjacent, labels, len(labels)).min(axis=1, initial=len(labels)))
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def link_block(rows: pd.DataFrame, min_cosine: float, earlier: int) -> pd.DataFrame:
    """Links within a block of an inverted list: counts, and a spanning forest.

    ``lower`` holds a row's listed pivots before this one; a pair belongs here
    if it shares exactly ``earlier`` of them.
    """
    rows = rows.sort_values("rep", ignore_index=True)
    near = unit(as_matrix(rows["embedding"]))
    near = near @ near.T >= min_cosine
    np.fill_diagonal(near, False)
    if rows["first"].iloc[0] != rows["second"].iloc[0]:
        near &= rows["own"].to_numpy()[:, None] != rows["own"].to_numpy()
    sizes = rows["lower"].map(len).to_numpy()
    names, codes = np.unique(np.concatenate(rows["lower"].to_list()), return_inverse=True)
    listed = np.zeros((len(rows), len(names)), np.float32)
    listed[np.repeat(np.arange(len(rows)), sizes), codes] = 1
    near &= listed @ listed.T == earlier
    linked = np.flatnonzero(near.any(axis=1))
    near = near[np.ix_(linked, linked)]
    reps = rows["rep"].to_numpy()[linked]
    return pd.DataFrame({"rep": reps, "n_links": near @ rows["copies"].to_numpy()[linked], "low": reps[_spread(near)]})


def vector_groups(table: DataFrame, min_cosine: float = 0.9) -> DataFrame:
    """Links and groups of vectors whose cosine is at least ``min_cosine``.

    One row per input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest ``vec_id`` reachable, its own
    included) and ``kept`` (whether that is its own).  Vectors without a
    direction link with nothing.  Repeated rows count as vectors of their own.
    All vectors must have the same length; other columns are ignored.
    """
    distinct = usable_vectors(table).where("vec_id is not null").groupBy("embedding").agg(
        F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"))
    distinct = checkpointed(distinct)
    sample = hash_sample(distinct, SAMPLE_ROWS, "rep").select("embedding").toPandas()["embedding"]
    n_pivots = min(MAX_PIVOTS, max(128, distinct.count() // 200))
    pivots = choose_pivots(as_matrix(sample), n_pivots) if len(sample) else np.zeros((0, 0))
    n_lists = min(LISTS, len(pivots))
    min_shared = min(MIN_SHARED, n_lists)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            order = np.argsort(-(unit(as_matrix(batch["embedding"])) @ pivots.T), axis=1, kind="stable")
            order = np.sort(order[:, :n_lists], axis=1)
            for place in range(min_shared - 1, n_lists):
                yield batch.assign(pivot=order[:, place], lower=list(order[:, :place]))

    columns = "embedding array<double>, rep long, copies long, pivot long, lower array<long>"
    lists = with_blocks(distinct.mapInPandas(describe, columns), "pivot", BLOCK_ROWS)
    own = lists.withColumn("own", F.expr("int(pmod(xxhash64(rep), n_blocks))"))
    blocks = own.withColumn("other", F.explode(F.expr("sequence(0, n_blocks - 1)")))
    blocks = blocks.withColumns({"first": F.least("own", "other"), "second": F.greatest("own", "other")})
    links = checkpointed(blocks.groupBy("pivot", "first", "second").applyInPandas(
        lambda rows: link_block(rows, min_cosine, min_shared - 1), "rep long, n_links long, low long"))

    counts = links.groupBy("rep").agg(F.sum("n_links").alias("links"))
    groups = connected_components(links.select(F.col("rep").alias("a"), F.col("low").alias("b")))
    found = distinct.join(counts, "rep", "left").join(groups.withColumnRenamed("node", "rep"), "rep", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "rep").alias("component_id"))
    result = table.select("vec_id", "embedding").join(found, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def vector_groups_query(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings, whatever their labels."""
    return vector_groups(read_table(spark, folder, "embeddings"))
