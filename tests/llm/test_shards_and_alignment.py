"""Shards, token alignment and whitening against plain versions."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from laneflow.llm import alignment, sharding, whitening
from laneflow.llm.eigen import symmetric_eigen
from laneflow.llm.incidence import Incidence, product
from laneflow.llm.tables import tokenizer_file

A, B = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
FIELDS = "doc_id long, text string, lang string, source string, n_chars long, shard string, size int"
# Made-up texts: many scripts, odd white space, special tokens and control characters.
ALPHABET = [*"aAbBeéñß  \n\t\x1c\x85'’İΣ01½!?.,▁\xa0", "😀", "中", "ﬁ", "́", "<|endoftext|>", "it's", " the", " the", " of", "<s>", "\x00"]


def _rows(n: int, hot: float) -> list[tuple]:
    """Made-up documents; a share of them is alike in all metadata."""
    rng = random.Random(n)
    rows = []
    for i in range(n):
        text = "é" * rng.choice([0, 5, 40, 300])
        rows.append((i, text, *(("en", "web", 7) if rng.random() < hot else (rng.choice(["de", None]), str(i % 9), len(text))), "x", 1))
    return [*rows, (n, None, None, None, None, None, None)]


@pytest.mark.parametrize(("hot", "n_shards"), [(0.4, 24), (1.0, 5), (0.0, 1)])
def test_shards_have_equal_sizes(spark, hot, n_shards):
    rows = _rows(4000, hot)
    found = sharding.place_in_shards(spark.createDataFrame(rows, FIELDS), n_shards=n_shards).collect()
    texts = {row[0]: (row[1] or "").encode() for row in rows}
    assert {r.doc_id: (r.size, r.text_crc32) for r in found} == {i: (len(t) + 8, zlib.crc32(t)) for i, t in texts.items()}
    sizes, slots = Counter(), {}
    for r in found:
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(sizes) == list(range(n_shards))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 608  # the largest document
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_written_shards_hold_every_row(spark, scratch):
    docs = spark.createDataFrame(_rows(500, 0.5), FIELDS)
    tree = sharding.write_shards(docs, f"{scratch}/shards", shard_bytes=20_000)
    written = spark.read.parquet(f"{scratch}/shards")
    total = docs.agg(F.sum(F.octet_length(F.coalesce("text", F.lit(""))) + 8)).first()[0]
    assert written.select("shard").distinct().count() == len(set(tree.shards)) == -(-total // 20_000)
    assert sorted(map(str, written.drop("shard").collect())) == sorted(map(str, docs.drop("shard").collect()))


def test_shards_of_odd_tables(spark):
    assert sharding.place_in_shards(spark.createDataFrame([], FIELDS), n_shards=24).collect() == []
    row = (None, "a" * 200_000, "en", "web", 1, "x", 1)  # the same row three times
    found = sharding.place_in_shards(spark.createDataFrame([row] * 3, FIELDS), n_shards=4).collect()
    assert len({r.shard for r in found}) == 1 and sorted(r.slot for r in found) == [0, 1, 2]


def test_product_of_matrices():
    rng = np.random.default_rng(1)
    left, right = rng.random((30, 40)) < 0.1, rng.random((40, 20)) < 0.2

    def rows(matrix):
        return Incidence(np.concatenate([[0], np.cumsum(matrix.sum(axis=1))]), np.nonzero(matrix)[1])

    found = product(rows(left), rows(right), 20)
    expected = left.astype(int) @ right.astype(int) > 0
    assert np.array_equal(found.starts, rows(expected).starts) and np.array_equal(found.columns, rows(expected).columns)
    assert np.array_equal(rows(right).transposed(20).columns, np.nonzero(right.T)[1])


def _plain_groups(tool: alignment.Aligner, text: str | None) -> list[tuple[list[int], list[int]]]:
    """Groups of a whole text from the places where tokens of both end."""
    if not text:
        return []
    ids = tool.a.encode(" " + text, add_special_tokens=False).ids, tool.b.encode(text)
    spelled = [[bytes(v.bytes[v.starts[i]:v.starts[i + 1]]) for i in some] for v, some in zip((tool.bytes_a, tool.bytes_b), ids, strict=True)]
    if not b"".join(spelled[0]) == b"".join(spelled[1]) == (" " + text).encode():
        return []
    ends = [np.cumsum([len(x) for x in tokens]).tolist() for tokens in spelled]
    groups, places = [], [0, 0]
    for end in sorted(set(ends[0]) & set(ends[1])):
        stops = [e.index(end) + 1 for e in ends]
        groups.append(tuple(some[i:j] for some, i, j in zip(ids, places, stops, strict=True)))
        places = stops
    return groups


@pytest.mark.parametrize("most_sent", [10**6, 0])
def test_alignment_matches_plain_version(spark, most_sent):
    rng = random.Random(5)
    texts = ["".join(rng.choices(ALPHABET, k=rng.randint(0, 30))) for _ in range(600)]
    texts += [None, "", " ", "of the thing " * 2000, "of the thing", "of the thing", "中" * 3000, "a" * 5000]
    rows = [(i if i % 50 else None, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string, link int")
    tool = alignment.aligner(A, B)
    groups = [_plain_groups(tool, t) for t in texts]
    links = [[(a, b) for part in found for a in part[0] for b in part[1]] for found in groups]
    held = Counter(link for some in links for link in set(some))
    best = {}
    for (a, _), n in held.items():
        best[a] = max(best.get(a, 0), n)
    expected = Counter(
        (i, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(some), sum(held[x] == best[x[0]] for x in some),
         sum(held[x] for x in some), ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found))
        for (i, *_), found, some in zip(rows, groups, links, strict=True))
    assert Counter(map(tuple, alignment.align_tokens(docs, A, B, most_sent).collect())) == expected


def test_words_to_encode():
    rng = random.Random(4)
    for _ in range(2000):
        text = "".join(rng.choices("ab  \n\t\u3000", k=rng.randint(1, 12)))
        assert alignment.split_words(text) == alignment.CUT.split(text)
    words = ["a"] * (alignment.BLOCK_WORDS + 1) + ["\nb", "c ", "d"]
    assert alignment.word_blocks(words) == [["a"] * alignment.BLOCK_WORDS, ["a"], ["\nb"], ["c "], ["d"]]
    assert alignment.word_blocks([]) == []


def test_alignment_of_no_documents(spark):
    for most_sent in (10, -1):
        assert alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), A, B, most_sent).collect() == []


@pytest.mark.parametrize("matrix", [
    np.zeros((5, 5)), np.eye(9), np.diag([1.0] * 4 + [3.0] * 5), np.diag(np.arange(12.0)), np.ones((7, 7)), np.cov(np.random.default_rng(2).random((40, 90)))])
def test_eigenvectors(matrix):
    values, vectors = symmetric_eigen(matrix)
    scale = max(1e-300, np.abs(matrix).max())
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], atol=1e-13 * scale, rtol=0)
    assert np.allclose(vectors.T @ vectors, np.eye(len(matrix)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13 * scale, rtol=0)


def test_whitening_matches_direct_decomposition(spark):
    rng = np.random.default_rng(3)
    kept = (rng.standard_normal((300, 6)) * [5, 3, 2, 1, 0.5, 0] + 2).tolist() + [[1.0] * 5 + [2.0]] * 40  # the last dimension never varies
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6]
    rows = [(i, v, "x", 1) for i, v in enumerate(kept + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, vector string, n int")
    found = whitening.whiten(whitening.on_grid(table), 32).orderBy("vec_id", "component").toPandas()

    x = np.floor(np.array(kept) * 64).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = (x * n - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ vectors[:, :0:-1] / np.sqrt(values[:0:-1])  # without the component that never varies
    whitened = found["whitened"].to_numpy().reshape(n, -1)
    assert found["component"].tolist() == [1, 2, 3, 4, 5] * n
    assert np.allclose(whitened * np.sign((whitened * expected).sum(axis=0)), expected, atol=1e-10)
    assert found["deviation"].tolist() == np.repeat(((x * n - sums) ** 2).sum(axis=1), 5).tolist()
    assert np.allclose(found["explained"][:5], values[:0:-1] / values.sum(), rtol=1e-9)
    assert found["identity_error"].max() < 1e-9


def test_whitening_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])] * 3):
        assert whitening.whiten(whitening.on_grid(spark.createDataFrame(rows, schema))).collect() == []
