"""Near-duplicate documents, lines and vectors against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from laneflow.llm import line_dedup, simhash, vector_dedup, vector_search
from laneflow.llm.edit_distance import within_edits


def _components(n: int, linked) -> list[int]:
    """For each item the first one that it reaches."""
    first = list(range(n))
    for _ in range(n):
        before = list(first)
        for i in range(n):
            for j in range(i):
                if linked(i, j):
                    first[i] = first[j] = min(first[i], first[j])
        if first == before:
            return first
    return first


def _simhash(text: str | None) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(spark):
    rng = random.Random(0)
    words = [*"abcdefghijklmnop", "É", "x y", "ÀB"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 2, 3, 200]))) for _ in range(60)]
    texts += [t + " q" for t in texts[:40]] + texts[:20] + [None, "", "\n\t", "W " * 70_000]
    ids = rng.sample(range(1000), len(texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], "doc_id long, text string, code string")
    rows = sorted(zip(ids, map(_simhash, texts)))
    first = _components(len(rows), lambda i, j: (rows[i][1] ^ rows[j][1]).bit_count() <= 2)
    found = sorted((r.doc_id, r.code % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert found == [(i, code, rows[f][0]) for (i, code), f in zip(rows, first)]
    kept = sorted(r.doc_id for r in simhash.without_near_duplicates(docs.union(docs.limit(5))).collect())
    assert kept == [rows[f][0] for f in sorted(set(first))]


def test_trie_join_finds_all_close_codes():
    rng = np.random.default_rng(0)
    base = rng.integers(0, 2**63, 50).astype(np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (2, 400)).astype(np.uint64)
    codes = np.unique(np.append(base, base[rng.integers(0, 50, 400)] ^ flips[0] ^ flips[1]))
    for limit in (0, 1, 3):
        a, b = simhash.trie_pairs(codes, np.zeros(len(codes), int), limit)
        wanted = {(x, y) for x in codes.tolist() for y in codes.tolist() if x < y and (x ^ y).bit_count() <= limit}
        assert len(a) == len(wanted) and {tuple(sorted(p)) for p in zip(a.tolist(), b.tolist())} == wanted


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        following = [i]
        for j, y in enumerate(b, 1):
            following.append(min(row[j] + 1, following[-1] + 1, row[j - 1] + (x != y)))
        row = following
    return row[-1]


def _edited(rng: random.Random, text: str, edits: int) -> str:
    for _ in range(edits):
        i = rng.randint(0, len(text))
        text = text[:i] + rng.choice(["", "é", "😀", "b"]) + text[i + rng.randint(0, 1) :]
    return text


def test_banded_distance_matches_the_full_table():
    rng = random.Random(0)
    left = ["".join(rng.choices("ab", k=rng.randint(0, 25))) for _ in range(2000)]
    right = [_edited(rng, t, rng.randint(0, 5)) for t in left]
    for limit in (0, 1, 2, 4):
        wanted = [_distance(a, b) <= limit for a, b in zip(left, right)]
        assert within_edits(left, right, limit).tolist() == wanted
        assert [bool(within_edits([a + "c" * 90], [b + "c" * 90], limit)[0]) for a, b in zip(left, right)] == [
            _distance(a + "c" * 9, b + "c" * 9) <= limit for a, b in zip(left, right)]


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(1)
    base = ["".join(rng.choices("abcdefgh ", k=rng.randint(6, 40))) for _ in range(30)]
    docs = [(i, "\n".join(_edited(rng, rng.choice(base), rng.choice([0, 0, 1, 2])) for _ in range(rng.randint(1, 8)))) for i in range(60)]
    docs += [(500, None), (501, ""), (502, "\n\n"), (503, docs[0][1]), (504, "The end.\n\nnew"), (505, "The end.\n\nnewer")]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, line string")
    for edits in (1, 2):
        seen, wanted = [], {}
        for i, text in docs:
            kept = []
            for line in (text or "").split("\n"):
                near = [x for x in seen if min(len(x), len(line)) >= 8 and abs(len(x) - len(line)) <= edits]
                if not line or (line not in seen and not any(_distance(x, line) <= edits for x in near)):
                    kept.append(line)
                seen.append(line)
            wanted[i] = None if text is None else "\n".join(kept)
        found = line_dedup.drop_repeated_lines(table, edits, 8).collect()
        assert {r.doc.doc_id: r.text for r in found} == wanted


def test_texts_are_shortened_once(spark):
    """Filtering the shortened texts doesn't shorten them a second time."""
    docs = spark.createDataFrame([(1, "a line\nanother"), (2, "a line"), (3, "a line\na third")], "doc_id long, text string")
    found = line_dedup.without_repeated_lines(docs)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert sorted(map(tuple, found.collect())) == [(1, "a line\nanother"), (3, "a third")]


def test_near_lines_share_a_key():
    rng = random.Random(4)
    classes = line_dedup.length_classes(1, 8)
    limits = {length: edits for first, end, edits in classes if first < 2000 for length in range(first, min(end, 2000))}
    for _ in range(1500):
        line = "".join(rng.choices("ab ", k=rng.choice([8, 30, 59, 61, 95, 130, 155, 190, 215, 245, 700])))
        other = _edited(rng, line, rng.randint(1, limits[len(line)]))
        if len(other) < 8 or not within_edits([line], [other], limits[min(len(line), len(other))])[0]:
            continue
        keys, owners = line_dedup.segment_keys([line, other], classes)
        assert set(keys[owners == 0].tolist()) & set(keys[owners == 1].tolist())


def test_longer_lines_may_differ_by_more_edits(spark):
    rng = random.Random(2)
    lines, wanted = [], []
    for length in (30, 59, 60, 89, 90, 130, 170, 200, 209, 210, 300, 419, 420, 900):
        for edits in (1, 2, 4, 7, 9):
            for _ in range(3):
                line = "".join(rng.choices("abcdefgh ", k=length))
                lines += [line, _edited(rng, line, edits)]
                shorter = min(map(len, lines[-2:]))
                near = shorter >= 30 and _distance(*lines[-2:]) <= min(7, shorter // 30)
                wanted += [0, int(near)]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = {r.doc.doc_id: r.n_dropped for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert [found[i] for i in range(len(lines))] == wanted and sum(wanted) > 80


def test_large_groups_of_near_lines_are_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BLOCK_ROWS", 8)
    rng = random.Random(3)
    start, ends = "".join(rng.choices("abcdefgh ", k=40)), ["".join(rng.choices("abcdefgh ", k=40)) for _ in range(12)]
    lines = list(dict.fromkeys(_edited(rng, start + rng.choice(ends), rng.choice([0, 1, 2, 3])) for _ in range(90)))
    wanted = [int(any(_distance(a, b) <= min(len(a), len(b)) // 30 for a in lines[:i])) for i, b in enumerate(lines)]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = {r.doc.doc_id: r.n_dropped for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert [found[i] for i in range(len(lines))] == wanted and 10 < sum(wanted) < len(lines) - 10


def _vectors():
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(400, 16)).astype(np.float32)
    rows[200:300] = rows[:100] + rng.normal(size=(100, 16)) * 0.1  # near copies
    rows[300:] = rows[7]  # copies
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15]
    return rows, [(i, r.tolist(), 1) for i, r in enumerate(rows)] + [(1000 + i, r, 1) for i, r in enumerate(odd)]


def test_vector_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 50)
    rows, table = _vectors()
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    first = _components(len(rows), lambda i, j: near[i, j])
    wanted = [(i, int(near[i].sum()) - 1, first[i], first[i] == i) for i in range(len(rows))]
    found = vector_dedup.vector_groups(spark.createDataFrame(table, "vec_id long, embedding array<float>, rep int"))
    assert sorted(map(tuple, found.collect())) == wanted + [(1000 + i, 0, 1000 + i, True) for i in range(6)]


def test_nearest_vectors_reach_the_recall(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 60)
    rows, table = _vectors()
    docs = spark.createDataFrame(table, "vec_id long, embedding array<float>, leaf int")
    found = vector_search.nearest_vectors(docs, docs.where("vec_id % 20 = 0"), 20).collect()
    hits = 0
    for query in range(0, 400, 20):
        scores = (rows.astype(float) * rows[query].astype(float)).sum(axis=1)
        wanted = [i for i in np.lexsort((np.arange(400), -scores)) if i != query][:20]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 21))
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        hits += len({r.vec_id for r in own} & set(wanted))
    assert hits >= 0.9 * 400
    few = docs.where("vec_id < 3 or vec_id > 999")
    assert vector_search.nearest_vectors(few, few, 20).count() == 6
    assert vector_search.nearest_vectors(docs.limit(0), docs, 20).count() == 0
