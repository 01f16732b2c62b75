"""Token ids in binary shards, with a minimal perfect hash index.

A store is a folder with two kinds of files:

* ``shards``: the ids of consecutive documents as one array of 16- or 32-bit
  integers (little-endian), ready to be memory-mapped for training.  A header
  of five 64-bit integers stands before it (shard number, bytes an id,
  documents, ids, zero), and a directory behind it: each document's key, copy
  number and number of ids.
* ``index``: for each bucket of keys a minimal perfect hash.  A key's slot
  holds a 32-bit fingerprint of the key and the place of its ids: shard,
  offset and length.  A lookup is one bucket, one slot and one range of bytes,
  whatever the size of the store.

Rows that share a key are stored one by one and numbered 0, 1, ... (copy);
rows without a key are numbered -1, -2, ...
"""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laneflow.llm import perfect_hash
from laneflow.llm.chunks import TextEncoder
from laneflow.llm.storage import read_binary_files, write_binary_files
from laneflow.llm.tables import read_table, tokenizer_file
from laneflow.session import new_run_dir

SHARD_BYTES = 8 << 20
KEYS_PER_BUCKET = 1 << 14
HEADER = 5 * 8


@lru_cache(2)
def _encoder(path: str) -> tuple[TextEncoder, int]:
    """The library's encoder for a file, and the bytes that an id needs."""
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    width = 2 if library.get_vocab_size() <= 1 << 16 else 4
    model = library.model

    def pack(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if width == 2 else 'I'}", *ids)

    def encode_word(word: str) -> bytes:
        return pack([token.id for token in model.tokenize(word)])  # a plain word needs no normalizing or splitting

    def encode_chunk(chunk: str) -> bytes:
        return pack(library.encode_batch_fast([chunk], add_special_tokens=False)[0].ids)  # keeps no offsets, which take time

    return TextEncoder(library, encode_word, encode_chunk), width


def _shard(number: int, width: int, ids: list[bytes], keys: list, copies: list[int]) -> bytes:
    sizes = [len(x) // width for x in ids]
    header = np.array([number, width, len(ids), sum(sizes), 0], "<i8").tobytes()
    directory = np.array([[0 if k is None else k for k in keys], copies, sizes], "<i8").tobytes()
    return b"".join([header, *ids, directory])


def _parse(content: bytes) -> tuple[int, np.ndarray, np.ndarray]:
    """A shard's number, its ids and its directory (keys, copies, sizes)."""
    number, width, n_docs, n_ids, _ = np.frombuffer(content, "<i8", 5).tolist()
    ids = np.frombuffer(content, f"<u{width}", n_ids, HEADER)
    directory = np.frombuffer(content, "<i8", 3 * n_docs, HEADER + n_ids * width).reshape(3, n_docs)
    return number, ids, directory


def write_shards(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Encode ``text`` and write shards in ascending ``doc_id`` order.

    Shards are numbered in the order of their documents.  A null text is
    empty; each document ends with ``end_id``.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, width = _encoder(tokenizer)
        end = np.array([end_id], f"<u{width}").tobytes()
        number = TaskContext.get().partitionId() << 32
        ids, keys, copies, size = [], [], [], 0
        last, copy, nameless = None, 0, 0
        for batch in batches:
            for key, text in zip(batch["doc_id"].array, batch["text"].array, strict=True):
                key = None if pd.isna(key) else int(key)
                if key is None:
                    nameless += 1
                else:
                    copy = copy + 1 if key == last else 0
                    last = key
                keys.append(key)
                copies.append(-nameless if key is None else copy)
                ids.append(encoder.encode(text) + end)
                size += len(ids[-1])
                if size >= SHARD_BYTES:
                    yield pd.DataFrame({"content": [_shard(number, width, ids, keys, copies)]})
                    number, ids, keys, copies, size = number + 1, [], [], [], 0
        if ids:
            yield pd.DataFrame({"content": [_shard(number, width, ids, keys, copies)]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    write_binary_files(ordered.mapInPandas(pack, "content binary"), "content", path)


def _key_hash(keys: np.ndarray, copies: np.ndarray) -> np.ndarray:
    return perfect_hash.mix(np.asarray(keys, np.int64).view(np.uint64) ^ perfect_hash.mix(copies.astype(np.int64).view(np.uint64), 7))


def read_directories(spark: SparkSession, path: str) -> DataFrame:
    """Each stored document's key hash and place: shard, offset, n_ids."""

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                number, _, (keys, copies, sizes) = _parse(content)
                yield pd.DataFrame({
                    "hash": _key_hash(keys, copies).view(np.int64), "shard": number,
                    "offset": np.cumsum(sizes) - sizes, "n_ids": sizes,
                })

    return read_binary_files(spark, path).mapInPandas(entries, "hash long, shard long, offset long, n_ids long")


def write_index(places: DataFrame, n_buckets: int, path: str) -> None:
    """A minimal perfect hash file for each bucket of keys."""

    def build(bucket: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        hashes = rows["hash"].to_numpy().view(np.uint64)
        sizes, taken = perfect_hash.build(hashes)
        slot = perfect_hash.slots(hashes, sizes, taken)
        table = np.empty((3, len(rows)), np.int64)
        table[:, slot] = rows[["shard", "offset", "n_ids"]].to_numpy().T
        prints = np.empty(len(rows), np.uint32)
        prints[slot] = perfect_hash.mix(hashes, 99).astype(np.uint32)
        file = io.BytesIO()
        np.savez(file, bucket=bucket[0], sizes=sizes, taken=np.packbits(taken), fingerprints=prints, places=table)
        return pd.DataFrame({"content": [file.getvalue()]})

    bucketed = places.withColumn("bucket", F.expr(f"pmod(hash, {n_buckets})"))
    write_binary_files(bucketed.groupBy("bucket").applyInPandas(build, "content binary"), "content", path)


def locate(keys: DataFrame, n_buckets: int, path: str) -> DataFrame:
    """Places of keys (``doc_id``, ``copy``) by the index; unknown keys are left out."""

    def add_hash(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            named = batch["doc_id"].fillna(0).astype("int64").to_numpy()
            yield batch.assign(hash=_key_hash(named, batch["copy"].to_numpy()).view(np.int64))

    def bucket_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                yield pd.DataFrame({"bucket": [int(np.load(io.BytesIO(content))["bucket"])], "content": [content]})

    def look_up(wanted: pd.DataFrame, files: pd.DataFrame) -> pd.DataFrame:
        if wanted.empty or files.empty:
            return pd.DataFrame({c: [] for c in ("doc_id", "shard", "offset", "n_ids")})
        file = np.load(io.BytesIO(files["content"].iloc[0]))
        hashes = wanted["hash"].to_numpy().view(np.uint64)
        taken = np.unpackbits(file["taken"], count=int(file["sizes"].sum())).astype(bool)
        slot = perfect_hash.slots(hashes, file["sizes"], taken)
        known = (slot >= 0) & (file["fingerprints"][slot] == perfect_hash.mix(hashes, 99).astype(np.uint32))
        shard, offset, n_ids = file["places"][:, slot[known]]
        return pd.DataFrame({"doc_id": wanted["doc_id"][known].array, "shard": shard, "offset": offset, "n_ids": n_ids})

    hashed = keys.mapInPandas(add_hash, "doc_id long, copy long, hash long")
    hashed = hashed.withColumn("bucket", F.expr(f"pmod(hash, {n_buckets})"))
    files = read_binary_files(keys.sparkSession, path).mapInPandas(bucket_of, "bucket long, content binary")
    return hashed.groupBy("bucket").cogroup(files.groupBy("bucket")).applyInPandas(
        look_up, "doc_id long, shard long, offset long, n_ids long")


def read_payloads(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Ids at every place of the shards: shard, offset, ids, ids_crc32.

    The checksum is over the ids as little-endian 32-bit integers.  Leave the
    ids out where only the checksum is needed: joins then move a few bytes a
    document.
    """

    def payloads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                number, ids, (_, _, sizes) = _parse(content)
                ends = np.cumsum(sizes)
                parts = [ids[a:b].astype("<u4") for a, b in zip(ends - sizes, ends, strict=True)]
                yield pd.DataFrame({
                    "shard": number, "offset": ends - sizes, "ids_crc32": [zlib.crc32(x) for x in parts],
                    **({"ids": [x.astype(np.int64) for x in parts]} if with_ids else {}),
                })

    kept = ", ids array<long>" if with_ids else ""
    return read_binary_files(spark, path).mapInPandas(payloads, f"shard long, offset long, ids_crc32 long{kept}")


class TokenStore:
    """A written store: ``read`` gets documents by key."""

    def __init__(self, spark: SparkSession, path: str, n_buckets: int):
        self.spark, self.path, self.n_buckets = spark, path, n_buckets

    def read(self, keys: DataFrame, with_ids: bool = True) -> DataFrame:
        """Rows of ``keys`` (doc_id, copy) that are stored, with their ids.

        ``start`` is the number of ids of all documents before it in the store.
        """
        shards = read_directories(self.spark, f"{self.path}/shards").groupBy("shard").agg(F.sum("n_ids").alias("total"))
        # One row a shard, so the running total is small work for one task.
        before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
        starts = shards.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("first"))
        found = locate(keys, self.n_buckets, f"{self.path}/index")
        payloads = read_payloads(self.spark, f"{self.path}/shards", with_ids)
        return found.join(payloads, ["shard", "offset"]).join(starts, "shard").select(
            "doc_id", (F.col("first") + F.col("offset")).alias("start"), F.col("n_ids").alias("n_tokens"),
            "ids_crc32", *(["ids"] if with_ids else []))


def write_store(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> TokenStore:
    """Write ``docs`` (doc_id, text) as a store in a new folder."""
    spark = docs.sparkSession
    write_shards(docs, tokenizer, end_id, f"{path}/shards")
    n_buckets = max(1, -(-docs.count() // KEYS_PER_BUCKET))
    write_index(read_directories(spark, f"{path}/shards"), n_buckets, f"{path}/index")
    return TokenStore(spark, path, n_buckets)


def document_keys(docs: DataFrame) -> DataFrame:
    """The store's keys of ``docs``: doc_id and copy, one for each row."""
    counts = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    copies = F.when(F.col("doc_id").isNull(), F.sequence(F.lit(-1), -F.col("n"), F.lit(-1)))
    return counts.select("doc_id", F.explode(copies.otherwise(F.sequence(F.lit(0), F.col("n") - 1))).alias("copy"))


def token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 2) -> DataFrame:
    """Write a store and read every document back from it by key.

    One row per input row: ``doc_id``, ``start``, ``n_tokens`` (with the end
    id) and ``ids_crc32``.  Null and empty texts hold only the end id; repeated
    and null keys keep a row each; no rows give an empty result.  Other columns
    are ignored.
    """
    store = write_store(docs, tokenizer, end_id, path)
    return store.read(document_keys(docs), with_ids=False)


def token_files_query(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token files below the shared checkpoint folder."""
    docs = read_table(spark, folder, "documents")
    return token_files(docs, tokenizer_file("word_bpe_49k.json"), new_run_dir(spark, "token_files"))
