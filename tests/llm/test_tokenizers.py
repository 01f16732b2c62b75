"""Encoders, counts and token files against the tokenizers library."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from laneflow.llm import bpe, perfect_hash, token_store, unigram
from laneflow.llm.tables import tokenizer_file

FILE = tokenizer_file("word_bpe_49k.json")
# Made-up texts: many scripts, odd white space, special tokens and contractions.
ALPHABET = [*"aAbBeéÉñß  \n\t\r\x1c\x85'’ś　İıΣς0123½!?.,▁", "😀", "中", "ﬁ", "́", "<|endoftext|>", "it's", "there"]


def _texts(n: int) -> list[str | None]:
    rng = random.Random(1)
    texts = ["".join(rng.choices(ALPHABET, k=rng.randint(0, 60))) for _ in range(n)]
    return [*texts, None, "", "   ", "a" * 5000, "hahaha" * 300, "thing " * 3000]


def _docs(spark, texts):
    return spark.createDataFrame([(i, "x", t) for i, t in enumerate(texts)], "doc_id long, ids string, text string")


def test_round_trip_matches_the_library(spark):
    library, texts = Tokenizer.from_file(FILE), _texts(3000)
    found = {r.doc_id: tuple(r)[1:] for r in bpe.bpe_round_trip(_docs(spark, texts), FILE).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        parts = " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        assert found[i] == (len(ids), *(hashlib.sha256(p.encode()).hexdigest() for p in parts)), text


def test_plain_lines_are_cut_straight_into_words(monkeypatch):
    """Accents and capitals included: the tokenizer's slower whole path is not needed."""
    library, (encoder, _) = Tokenizer.from_file(FILE), token_store._encoder(FILE)
    monkeypatch.setattr(encoder, "_encode_chunk", None)
    text = "Été à Köln, 42 Straßen.\nThe end"
    assert np.frombuffer(encoder.encode(text), "<u2").tolist() == library.encode(text, add_special_tokens=False).ids


def test_decoder_skips_unknown_ids_and_keeps_nulls(spark):
    rows = spark.createDataFrame([(0, [0, -5, 10**8, 1]), (1, []), (2, None)], "i int, ids array<int>")
    found = rows.select("i", bpe.decode_column(F.col("ids"), FILE).alias("text")).collect()
    assert sorted(map(tuple, found)) == [(0, '! "'), (1, ""), (2, None)]


def test_unigram_counts_match_the_library(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    library = Tokenizer(models.Unigram(unigram.read_pieces(path), unk_id=0, byte_fallback=True))
    library.pre_tokenizer = pre_tokenizers.Metaspace()
    texts = _texts(3000)
    found = dict(map(tuple, unigram.token_counts(_docs(spark, texts), path).collect()))
    assert found == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.unique(np.random.default_rng(0).integers(0, 2**63, 20_000).astype(np.uint64))
    sizes, taken = perfect_hash.build(keys)
    assert sorted(perfect_hash.slots(keys, sizes, taken)) == list(range(len(keys)))
    assert len(taken) < 6 * len(keys)
    with pytest.raises(ValueError):
        perfect_hash.build(np.array([7, 7], np.uint64))


def test_store_returns_every_document_by_key(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_store, "KEYS_PER_BUCKET", 100)
    library, texts = Tokenizer.from_file(FILE), _texts(500)
    rows = [(i * 3, t) for i, t in enumerate(texts)] + [(6, "a second text"), (6, "a second text"), (None, "no key"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    store = token_store.write_store(docs, FILE, 2, f"{scratch}/store")
    found = store.read(token_store.document_keys(docs)).collect()
    start, wanted = 0, []
    for key, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        wanted.append((key, start, len(ids), zlib.crc32(np.array(ids, "<u4")), ids))
        start += len(ids)
    assert sorted(map(tuple, found), key=lambda r: r[1]) == wanted
    assert store.read(spark.createDataFrame([(1, 0)], "doc_id long, copy long")).collect() == []


def test_store_of_no_documents(spark, scratch):
    assert token_store.token_files(_docs(spark, []).limit(0), FILE, f"{scratch}/store").collect() == []
