"""Near-duplicate documents by SimHash and a binary trie self-join.

A fingerprint has 64 bits; each bit is the majority of that bit over the hashes
of a text's word shingles.  Documents whose fingerprints differ in a few bits
are linked.

Pairs are found by descending a binary trie of fingerprints in two places at
once: a pair of nodes carries the bits in which their paths differ, and is
given up when it has more than allowed.  To spread that work, fingerprints that
differ in at most k bits are brought together first: of k + 1 blocks of bits at
least one is equal, and of k + 1 parts of the rest another one, so each
fingerprint enters (k + 1)^2 small tries.  Equal fingerprints enter as one, so
the number of copies of a text does not matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laneflow.llm.components import connected_components
from laneflow.llm.storage import checkpointed
from laneflow.llm.tables import bound_text_batches, read_table
from laneflow.operators.joins import bounded_side, join_small

BITS = 64
PIECE = 1 << 18
BREAK = re.compile(rb"[ \t-\r]")
CODES_AT_ONCE = 1 << 17


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text; 0 where it has no words.

    Long texts are read in pieces, which share the words of a broken shingle.
    """
    raw = (text or "").encode().lower()  # on bytes, this and split() know ASCII only
    set_bits, n_shingles, start, words = np.zeros(BITS, np.int64), 0, 0, []
    while start < len(raw):
        end = BREAK.search(raw, start + PIECE)
        end = end.start() if end else len(raw)
        words += raw[start:end].split()
        start = end
        if len(words) >= shingle_words:
            hashes = _shingle_hashes(words, shingle_words)
            set_bits += _count_bits(hashes)
            n_shingles += len(hashes)
            words = words[len(words) - shingle_words + 1 :]
    if words and not n_shingles:
        set_bits, n_shingles = _count_bits(_shingle_hashes(words, len(words))), 1
    return int.from_bytes(np.packbits(2 * set_bits > n_shingles).tobytes(), "big")


def _shingle_hashes(words: list[bytes], n: int) -> np.ndarray:
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    firsts, lasts = [0, *(ends[: len(words) - n] + 1).tolist()], ends[n - 1 :].tolist()
    return np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(firsts, lasts, strict=True)], ">u8")


def _count_bits(hashes: np.ndarray) -> np.ndarray:
    """In how many hashes each bit is set."""
    return np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """Fingerprints as signed 64-bit integers."""
    bound_text_batches()

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return fingerprints(text)


def trie_pairs(codes: np.ndarray, groups: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a group's distinct codes that differ in at most ``max_bits`` bits.

    Sorted codes are the leaves of a trie, and a node is a range of them.  All
    node pairs of a level are expanded together.
    """
    order = np.lexsort((codes, groups))
    codes, groups = codes[order], groups[order]
    edges = np.flatnonzero(np.diff(groups, prepend=-1, append=-1))
    low, high = edges[:-1], edges[1:]
    # Columns: first and last leaf of either node, differing bits.
    pairs = np.stack([low, high, low, high, np.zeros_like(low)])
    for bit in reversed(range(BITS)):
        ones = np.concatenate([[0], np.cumsum((codes >> np.uint64(bit)) & np.uint64(1)).astype(np.int64)])
        a0, a1, b0, b1, used = pairs
        a, b = a1 - ones[a1] + ones[a0], b1 - ones[b1] + ones[b0]
        children = [(a0, a, b0, b, used), (a, a1, b, b1, used), (a0, a, b, b1, used + 1)]
        other = a0 != b0
        children.append(tuple(x[other] for x in (a, a1, b0, b, used + 1)))
        pairs = np.concatenate([np.stack(c) for c in children], axis=1)
        a0, a1, b0, b1, used = pairs
        alone = (a0 == b0) & (a1 - a0 == 1)
        pairs = pairs[:, (a0 < a1) & (b0 < b1) & (used <= max_bits) & ~alone]
    return codes[pairs[0]], codes[pairs[2]]


def _masks(max_bits: int) -> list[int]:
    """Bit masks of which any two codes within ``max_bits`` bits agree in one at least."""
    blocks = np.array_split(np.arange(BITS), max_bits + 1)
    rests = [np.array_split(np.setdiff1d(np.arange(BITS), block), max_bits + 1) for block in blocks]
    masks = [sum(1 << int(b) for b in [*block, *part]) for block, rest in zip(blocks, rests, strict=True) for part in rest]
    return [m - (1 << BITS) if m >= 1 << (BITS - 1) else m for m in masks]


def fingerprint_links(codes: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct ``code`` values within ``max_bits`` bits; a pair may repeat."""
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("code").bitwiseAND(F.lit(m)).alias("part"))
                     for i, m in enumerate(_masks(max_bits))])
    together = codes.select("code", F.explode(keys).alias("key")).groupBy("key").agg(F.collect_list("code").alias("codes"))

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["codes"].map(len).to_numpy()
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // CODES_AT_ONCE)) + 1
            for part in np.split(np.arange(len(sizes)), cuts):
                codes = np.concatenate(batch["codes"].iloc[part].to_numpy()).view(np.uint64)
                a, b = trie_pairs(codes, np.repeat(part, sizes[part]), max_bits)
                yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return together.where(F.size("codes") > 1).select("codes").mapInPandas(join, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Each document with its fingerprint and its group of near duplicates.

    One row per input row: ``doc_id``, ``code`` (the fingerprint as a signed
    integer) and ``component_id``, the smallest ``doc_id`` reachable through
    links.  Texts without words, null ones included, have the fingerprint zero
    and are linked like any other.  Rows with a null ``doc_id`` take part but
    never name a group.  Other columns are ignored.
    """
    marked = checkpointed(docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("code")))
    codes = marked.groupBy("code").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(fingerprint_links(codes.select("code"), max_bits))
    grouped = codes.join(linked.withColumnRenamed("node", "code"), "code", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "code"))
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(names, "component").select("code", "component_id")
    return marked.join(named, "code").select("doc_id", "code", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    Of rows that share an id one stays; rows without an id all stay.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    copies = join_small(docs, found.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti")
    shared, _ = bounded_side(found.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"))
    once = copies.join(shared, "doc_id", "left_anti")
    repeated = copies.join(shared, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(repeated)


def near_duplicate_query(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, with fingerprints in hexadecimal."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
