"""Shards of equal size whose documents are alike, from a k-d tree over metadata.

The tree cuts a cell of documents in two along the metadata column in which the
cell is widest, at the weighted median of its bytes, until the leaves hold the
wanted number of bytes.  A cell for an odd number of shards is cut in that
proportion.

Medians come from histograms that Spark aggregates: each pass narrows the range
around the median by a factor of ``BINS`` for all cells of a level at once.
What reaches the driver is one row for each cell.  Documents that agree in a
column are told apart by a hash, so a value that a third of all documents share
is cut like any other.

Everything runs in Spark SQL functions.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from laneflow.llm.storage import checkpointed
from laneflow.llm.tables import read_table

RECORD_BYTES = 8  # what a stored document takes besides its text
PLACES = 1 << 30  # resolution of a metadata column
TIES = 1 << 32  # documents at one place are told apart by a hash of this range
BINS = 4096
SLACK = 0.0002  # of a shard's size; a bin lighter than this is not cut further
SLOT_BLOCKS = 1024
LARGEST = 1e300

DOCUMENT_METADATA = ("lang", "source", "n_chars")
DOCUMENT_SHARDS = 24


class Search(NamedTuple):
    """Where the median of a cell is looked for."""

    dimension: int  # from 1
    wanted: float  # bytes left of the cut, less those known to be there
    low: int
    width: int  # of a bin


def _literal(values: list, kind: str) -> Column:
    return F.expr(f"cast(array({', '.join(map(repr, values))}) as array<{kind}>)")


def _at(values: list, index: Column, kind: str = "bigint") -> Column:
    """The value at an index from 0; null beyond the end."""
    return F.get(_literal(values, kind), index)


def _place(docs: DataFrame, name: str) -> Column:
    """A metadata value as a number: by size on a log scale, or by hash for text."""
    kind, value = docs.schema[name].dataType, F.col(name)
    if isinstance(kind, (DateType, TimestampType)):
        value = F.unix_timestamp(value.cast("timestamp"))
    elif not isinstance(kind, (NumericType, BooleanType)):
        return F.when(value.isNotNull(), F.pmod(F.xxhash64(value), F.lit(PLACES)).cast("double"))
    value = value.cast("double")
    bounded = F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), value))
    return F.when(value.isNotNull() & ~F.isnan(value), F.asinh(bounded))


class ShardTree:
    """The cuts; applies to any table with the same columns."""

    def __init__(self, dimensions: tuple[str, ...], extents: list[tuple[float, float]]):
        self.dimensions, self.extents, self.depth = dimensions, extents, 0
        self.cut_dimensions, self.cuts = [1], [0]
        self.children = [(0, 0)]  # of each node; a leaf is its own child
        self.shards = [0]  # number of each leaf

    def keys(self, places: Column) -> Column:
        """One sort key for each dimension: the place, then a hash."""
        tie = F.pmod(F.xxhash64("doc_id", places), F.lit(TIES))

        def key(number: int, low: float, high: float) -> Column:
            share = (places[number] - low) / ((high - low) or 1.0)
            place = F.greatest(F.lit(0.0), F.least(F.lit(1.0), share)) * (PLACES - 2) + 1
            return F.when(places[number].isNull(), tie).otherwise(place.cast("long") * TIES + tie)

        return F.array(*[key(i, low, high) for i, (low, high) in enumerate(self.extents)])

    def node(self, keys: Column) -> Column:
        """The leaf that a document falls into."""
        left, right = (_literal([pair[side] for pair in self.children], "int") for side in (0, 1))

        def step(node: Column, _: Column) -> Column:
            goes_left = F.element_at(keys, _at(self.cut_dimensions, node, "int")) < _at(self.cuts, node)
            return F.when(goes_left, F.get(left, node)).otherwise(F.get(right, node))

        return F.aggregate(F.array_repeat(F.lit(0), self.depth), F.lit(0), step)

    def shard(self, docs: DataFrame) -> Column:
        """The shard of each row of ``docs``, an int from 0."""
        keys = self.keys(F.array(*[_place(docs, name) for name in self.dimensions]))
        return F.transform(F.array(keys), lambda k: _at(self.shards, self.node(k), "int"))[0]


def measured(docs: DataFrame, dimensions: tuple[str, ...]) -> DataFrame:
    """Size, checksum and metadata of each document, without its text."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.array(*[_place(docs, name) for name in dimensions]).alias("places"), F.monotonically_increasing_id().alias("row"))


def _find_cuts(rows: DataFrame, searches: dict[int, Search], slack: float) -> dict[int, int]:
    """For each searched cell the key at which its right part starts."""
    cuts = dict.fromkeys(searches, 0)
    while searches:
        cells = range(max(searches) + 1)
        idle = Search(1, 0.0, 0, 0)
        dimension, wanted, low, width = ([getattr(searches.get(c, idle), f) for c in cells] for f in Search._fields)
        node = F.col("node")
        keyed = rows.where(node.isin(*searches)).select(
            "node", "size", F.element_at("keys", _at(dimension, node, "int")).alias("key"),
            _at(low, node).alias("low"), _at(width, node).alias("width"))
        bins = (keyed.withColumn("bin", F.expr("(key - low) div width")).where(f"key >= low and bin < {BINS}")
                .groupBy("node", "bin").agg(F.sum("size").alias("bytes"), F.min("key").alias("low"), F.max("key").alias("high")))
        upto = F.sum("bytes").over(Window.partitionBy("node").orderBy("bin"))  # at most BINS rows a cell
        over = bins.withColumn("upto", upto).where(F.col("upto") > _at(wanted, node, "double"))
        crossing = over.groupBy("node").agg(F.min_by(F.struct("bytes", "low", "high", "upto"), "bin").alias("bin"))
        following = {}
        for cell, found in crossing.collect():
            rest = searches[cell].wanted - (found.upto - found.bytes)
            if found.low == found.high or found.bytes <= slack:
                cuts[cell] = found.high + 1 if rest > found.bytes / 2 else found.low
            else:
                spread = found.high - found.low
                following[cell] = Search(searches[cell].dimension, rest, found.low, spread // BINS + 1)
        searches = following
    return cuts


def grow_tree(rows: DataFrame, dimensions: tuple[str, ...], n_shards: int | None = None,
              shard_bytes: int | None = None) -> ShardTree:
    """The tree for ``measured`` rows, with a number of shards or their size.

    With ``shard_bytes`` there are as many shards as that size needs.
    """
    ends = [F.struct(F.min(F.col("places")[i]), F.max(F.col("places")[i])) for i in range(len(dimensions))]
    total, *extents = rows.agg(F.sum("size"), *ends).first()
    n_shards = n_shards or max(1, math.ceil((total or 0) / shard_bytes))
    tree = ShardTree(dimensions, [(low or 0.0, high or 0.0) for low, high in extents])
    keyed = rows.select("size", tree.keys(F.col("places")).alias("keys"))
    leaves = {0: (0, n_shards)}  # node: first shard, number of shards
    while any(count > 1 for _, count in leaves.values()):
        placed = keyed.withColumn("node", tree.node(F.col("keys")))
        keys = [F.col("keys")[i] for i in range(len(dimensions))]
        ranges = placed.groupBy("node").agg(F.sum("size").alias("bytes"), *[F.struct(F.min(k), F.max(k)) for k in keys])
        searches = {}
        for node, size, *spans in ranges.collect():  # one row a cell
            first, count = leaves[node]
            if count > 1:
                widest = max(range(len(spans)), key=lambda i: spans[i][1] // TIES - spans[i][0] // TIES)
                low, high = spans[widest]
                searches[node] = Search(widest + 1, size * (count // 2) / count, low, (high - low) // BINS + 1)
        cuts = _find_cuts(placed, searches, SLACK * (total or 0) / n_shards)
        for node, (first, count) in list(leaves.items()):
            if count > 1:
                left = len(tree.children)
                tree.cut_dimensions[node] = searches[node].dimension if node in searches else 1
                tree.cuts[node] = cuts.get(node, 0)
                tree.children[node] = (left, left + 1)
                tree.children += [(left, left), (left + 1, left + 1)]
                tree.cut_dimensions += [1, 1]
                tree.cuts += [0, 0]
                del leaves[node]
                leaves |= {left: (first, count // 2), left + 1: (first + count // 2, count - count // 2)}
        tree.depth += 1
    tree.shards = [leaves.get(node, (0, 0))[0] for node in range(len(tree.children))]
    return tree


def with_slots(placed: DataFrame) -> DataFrame:
    """Adds ``slot``: each row's number within its ``shard``, from 0 without gaps.

    ``row`` must be unique.  Rows are numbered in blocks, so a shard is never
    sorted by one task.
    """
    blocked = placed.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(SLOT_BLOCKS)))
    counts = blocked.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("block")) - F.col("n")
    starts = counts.select("shard", "block", before.alias("start"))  # at most SLOT_BLOCKS rows a shard
    number = F.row_number().over(Window.partitionBy("shard", "block").orderBy("row")) - 1
    numbered = blocked.withColumn("number", number).join(F.broadcast(starts), ["shard", "block"])
    return numbered.withColumn("slot", F.col("start") + F.col("number")).drop("block", "start", "number")


def place_in_shards(docs: DataFrame, dimensions: tuple[str, ...] = DOCUMENT_METADATA, n_shards: int | None = None,
                    shard_bytes: int | None = None) -> DataFrame:
    """The shard of every document and its place there.

    One row per input row: ``doc_id``, ``size`` (bytes of the text and its
    record), ``text_crc32``, ``shard`` and ``slot``.  A null text counts as
    empty; null metadata lies below all other values.  Rows that agree in
    ``doc_id`` and all dimensions stay in one shard.  An empty table gives no
    rows.  Other columns are ignored.
    """
    rows = checkpointed(measured(docs, dimensions))
    tree = grow_tree(rows, dimensions, n_shards, shard_bytes)
    node = tree.node(F.col("keys"))
    placed = rows.withColumn("keys", tree.keys(F.col("places"))).withColumn("shard", _at(tree.shards, node, "int"))
    return with_slots(placed).select("doc_id", "size", "text_crc32", "shard", "slot")


def write_shards(docs: DataFrame, path: str, dimensions: tuple[str, ...] = DOCUMENT_METADATA,
                 n_shards: int | None = None, shard_bytes: int | None = None, files_per_shard: int = 1) -> ShardTree:
    """Write all rows with all columns as Parquet, one folder ``shard=N`` a shard.

    A column ``shard`` of the input's own is replaced.
    """
    tree = grow_tree(checkpointed(measured(docs, dimensions)), dimensions, n_shards, shard_bytes)
    dealt = docs.withColumn("shard", tree.shard(docs))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(files_per_shard))
    dealt.repartition(len(set(tree.shards)) * files_per_shard, "shard", part).write.partitionBy("shard").parquet(path)
    return tree


def document_shards_query(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in shards of near equal size."""
    placed = place_in_shards(read_table(spark, folder, "documents"), n_shards=DOCUMENT_SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
