"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed in the leaf
that it reaches by following the nearest centres down.  A query searches the
tree best bin first: a priority queue holds the branches not yet taken, and the
one whose centre has the largest inner product with the query is opened next.
The number of leaves to visit is widened until sample queries reach the wanted
recall, so data without clear clusters cost more visits, not recall.

Vectors and visiting queries meet leaf by leaf.  Leaves with many of either are
cut into blocks, each block gives its own nearest vectors, and those are merged.
A query's first leaves go first: what they hold is a bound that the vectors of
all its other leaves must reach to be returned.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laneflow.llm.sampling import hash_sample
from laneflow.llm.storage import checkpointed
from laneflow.llm.tables import read_table
from laneflow.llm.vectors import as_matrix, usable_vectors

BRANCHES = 8
MAX_LEAVES = 4096
MIN_SAMPLE, SAMPLE_PER_LEAF = 4096, 32  # vectors that the tree is fitted on
CALIBRATION_QUERIES = 256
BLOCK_ROWS = 8192
QUERIES_AT_ONCE = 256
FIRST_SHARE = 8  # one in so many of a query's leaves is searched first
SCORES = "query_id long, vec_id long, score double"


def k_means(rows: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centres of up to ``k`` clusters."""
    centers = rows[np.random.default_rng(0).choice(len(rows), min(k, len(rows)), replace=False)]
    for _ in range(rounds):
        nearest = closest(rows, centers)
        centers = np.stack([rows[nearest == c].mean(axis=0) for c in np.unique(nearest)])
    return centers


def closest(rows: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.argmax(rows @ centers.T - (centers**2).sum(axis=1) / 2, axis=1)


class KMeansTree:
    """Inner nodes have the centres of their children; leaves are numbered."""

    def __init__(self, sample: np.ndarray, n_leaves: int):
        self.nodes: list[tuple[np.ndarray, list[int]] | int] = []  # centres and children, or a leaf's number
        self.n_leaves = 0
        self._grow(sample, n_leaves)

    def _grow(self, rows: np.ndarray, n_leaves: int) -> int:
        """Adds a node for ``rows`` with about ``n_leaves`` leaves; larger clusters get more of them."""
        number = len(self.nodes)
        self.nodes.append(self.n_leaves)
        centers = k_means(rows, min(BRANCHES, n_leaves)) if n_leaves > 1 else rows[:0]
        nearest = closest(rows, centers) if len(centers) else np.zeros(0)
        if len(np.unique(nearest)) < 2:
            self.n_leaves += 1
            return number
        parts = [rows[nearest == c] for c in range(len(centers))]
        self.nodes[number] = (centers, [self._grow(part, round(n_leaves * len(part) / len(rows))) for part in parts])
        return number

    def file(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row."""
        leaves = np.zeros(len(rows), np.int64)
        waiting = [(0, np.arange(len(rows)))]
        while waiting:
            number, members = waiting.pop()
            node = self.nodes[number]
            if isinstance(node, int):
                leaves[members] = node
            elif len(members):
                nearest = closest(rows[members], node[0])
                waiting += [(child, members[nearest == c]) for c, child in enumerate(node[1])]
        return leaves

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in best-bin-first order."""
        queue = [(0.0, 0)]
        while queue:
            node = self.nodes[heapq.heappop(queue)[1]]
            if isinstance(node, int):
                yield node
            else:
                for product, child in zip(node[0] @ query, node[1], strict=True):
                    heapq.heappush(queue, (-float(product), child))


def calibrate(tree: KMeansTree, sample: np.ndarray, k: int, recall: float) -> int:
    """Leaves to visit until queries from the sample find ``recall`` of their nearest."""
    leaves, needed = tree.file(sample), []
    for i, query in enumerate(sample[:CALIBRATION_QUERIES]):
        products = sample @ query
        products[i] = -np.inf
        turn = np.empty(tree.n_leaves, np.int64)
        turn[list(tree.visit(query))] = np.arange(tree.n_leaves)
        needed.append(turn[leaves[np.argsort(-products)[: min(k, len(sample) - 1)]]])
    needed = np.sort(np.concatenate(needed))
    return int(needed[int(np.ceil(recall * len(needed))) - 1]) + 1 if len(needed) else tree.n_leaves


def nearest_in_block(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` largest inner products of each query that reach its ``least``; ties go to the smaller id.

    A matrix product finds the candidates.  Its last digits depend on a
    vector's place in the matrix, so candidates are scored again one by one:
    equal vectors then tie exactly.
    """
    ids, rows = vectors["vec_id"].to_numpy(), as_matrix(vectors["embedding"])
    names, wanted, least = queries["query_id"].to_numpy(), as_matrix(queries["embedding"]), queries["least"].to_numpy()
    slack = 1e-12 * np.abs(rows).max() * rows.shape[1] * np.abs(wanted).max(axis=1)
    found = []
    for first in range(0, len(wanted), QUERIES_AT_ONCE):
        some = slice(first, first + QUERIES_AT_ONCE)
        products = wanted[some] @ rows.T
        products[names[some, None] == ids] = -np.inf
        bound = least[some]
        if len(rows) > k:
            bound = np.maximum(bound, np.partition(products, -k, axis=1)[:, -k])
        query, near = np.nonzero((products >= (bound - slack[some])[:, None]) & (products > -np.inf))
        query += first
        scores = (rows[near] * wanted[query]).sum(axis=1)
        order = np.lexsort((ids[near], -scores, query))
        query, near, scores = query[order], near[order], scores[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = (rank < k) & (scores >= least[query])
        found.append(pd.DataFrame({"query_id": names[query[kept]], "vec_id": ids[near[kept]], "score": scores[kept]}))
    return pd.concat(found)


def nearest_vectors(table: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97) -> DataFrame:
    """The ``k`` nearest rows of ``table`` for each row of ``queries``, by inner product.

    Both have ``vec_id`` and ``embedding``; a row is never its own neighbour.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties to
    the smaller id; all candidates if there are fewer than ``k``.  Vectors
    without a direction take no part, and repeated rows count once.  All
    vectors must have the same length; other columns are ignored.
    """
    vectors = usable_vectors(table).where("vec_id is not null").distinct()
    n = vectors.count()
    n_leaves = min(MAX_LEAVES, max(1, int(n**0.5 / 4)))
    sample = hash_sample(vectors, max(MIN_SAMPLE, SAMPLE_PER_LEAF * n_leaves), "vec_id").select("embedding").toPandas()
    if not len(sample):
        return table.sparkSession.createDataFrame([], SCORES).select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    sample = as_matrix(sample["embedding"])
    tree = KMeansTree(sample, n_leaves)
    n_visits = calibrate(tree, sample, k, recall)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=tree.file(as_matrix(batch["embedding"])))

    filed = vectors.mapInPandas(file, "vec_id long, embedding array<double>, leaf int")
    held = {r["leaf"]: r["count"] for r in filed.groupBy("leaf").count().collect()}  # one row a leaf

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chosen = []
            for query in batch["embedding"]:
                leaves, seen = [], 0
                for leaf in tree.visit(np.asarray(query, np.float64)):
                    if len(leaves) >= n_visits and seen > k:
                        break
                    leaves.append(leaf)
                    seen += held.get(leaf, 0)
                chosen.append(leaves)
            yield batch.assign(leaf=chosen)

    wanted = usable_vectors(queries).where("vec_id is not null").distinct()
    asked = wanted.mapInPandas(visits, "vec_id long, embedding array<double>, leaf array<int>")
    asked = checkpointed(asked.select(F.col("vec_id").alias("query_id"), "embedding", "leaf"))
    n_first = -(-n_visits // FIRST_SHARE)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def best(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    opened = asked.withColumn("leaf", F.explode(F.slice("leaf", 1, n_first))).withColumn("least", F.lit(float("-inf")))
    found = checkpointed(best(_met(opened, filed, held, tree.n_leaves, k)).drop("rank"))
    least = found.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).otherwise(float("-inf")).alias("least"))
    others = asked.withColumn("leaf", F.explode(F.slice("leaf", n_first + 1, tree.n_leaves))).join(least, "query_id", "left")
    others = others.fillna(float("-inf"), ["least"])
    return best(found.union(_met(others, filed, held, tree.n_leaves, k))).select("query_id", "rank", "vec_id", "score")


def _met(asked: DataFrame, filed: DataFrame, held: dict[int, int], n_leaves: int, k: int) -> DataFrame:
    """What queries find in the leaves that they visit: query_id, vec_id, score.

    Every block of a leaf's vectors meets every block of its queries.
    """
    asking = {r["leaf"]: r["count"] for r in asked.groupBy("leaf").count().collect()}  # one row a leaf

    def blocks(counts: dict[int, int]) -> Column:
        sizes = [-(-counts.get(leaf, 0) // BLOCK_ROWS) or 1 for leaf in range(n_leaves)]
        return F.element_at(F.lit(sizes), F.col("leaf") + 1)

    def dealt(rows: DataFrame, own: str, counts: dict, other: str, others: dict, name: str) -> DataFrame:
        mine = F.pmod(F.xxhash64(name), blocks(counts)).cast("int")
        return rows.withColumn(own, mine).withColumn(other, F.explode(F.sequence(F.lit(0), blocks(others) - 1)))

    left = dealt(asked, "q", asking, "v", held, "query_id").groupBy("leaf", "q", "v")
    right = dealt(filed, "v", held, "q", asking, "vec_id").groupBy("leaf", "q", "v")

    def search(some: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if some.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest_in_block(some, rows, k)

    return left.cogroup(right).applyInPandas(search, SCORES)


def nearest_vectors_query(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding, among all others."""
    table = read_table(spark, folder, "embeddings")
    return nearest_vectors(table, table.where("vec_id % 20 = 0"))
