"""Which tokens of two tokenizers belong together.

Texts are encoded by a byte-level tokenizer (A, ``tokenizers`` format) and by a
piece tokenizer (B, ``sentencepiece`` format).  Two sparse matrices say which
bytes each token covers.  The product A·Bᵀ gives the tokens that overlap.
Tokens joined by overlaps form a group, which starts and ends where tokens of
both do; the product of the two token-by-group matrices links all A and B
tokens of a group.

No token of either crosses a single blank between two words, so the distinct
words of a batch are encoded and aligned once each.  A cut at every other place
(line ends, several blanks) could change the tokens, so such places stay inside
a word.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from laneflow.llm.incidence import Incidence, expand, product
from laneflow.llm.storage import checkpointed
from laneflow.llm.tables import bound_text_batches, read_table, tokenizer_file

CUT = re.compile(r"(?<=\S) (?=\S)")
OTHER_BLANK = re.compile(r" (?:(?<!\S )|(?!\S))")  # at which CUT does not match
BLOCK_WORDS = 500  # encoded at once
SLICE_WORDS = 10_000  # aligned at once, to bound a worker's memory
SLICE_DOCS = 250  # whose links are counted at once
MOST_SENT = 2_000_000  # link counts that are sent to every task, of 17 bytes each
COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def _spelled_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes of Latin-1 stand for themselves; the others follow from 256
    on, in order.
    """
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Words(NamedTuple):
    """Distinct words, aligned."""

    whole: np.ndarray  # do both tokenizers give back the word's bytes?
    sizes: np.ndarray  # a row a word: numbers of A tokens, B tokens, groups and links
    groups: pa.Array  # a1,a2|b1;a3|b2;
    starts: np.ndarray  # of each word's links
    links: np.ndarray  # a pair of ids as one number

    @classmethod
    def joined(cls, parts: list[Words]) -> Words:
        whole, sizes, groups, starts, links = zip(*parts, strict=True)
        before = np.cumsum([0, *map(len, links)])
        starts = [part[:-1] + n for part, n in zip(starts, before, strict=False)]
        return cls(np.concatenate(whole), np.concatenate(sizes), pa.concat_arrays(groups),
                   np.concatenate([*starts, before[-1:]]), np.concatenate(links))


class Tokens(NamedTuple):
    """Token ids of a list of words; word i has ``ids[ends[i]:ends[i + 1]]``."""

    ids: np.ndarray
    ends: np.ndarray

    def only(self, words: np.ndarray) -> Tokens:
        """No tokens for the words that are false."""
        sizes = np.diff(self.ends)
        return Tokens(self.ids[np.repeat(words, sizes)], np.concatenate([[0], np.cumsum(sizes * words)]))


class Vocabulary:
    """The bytes of all tokens of a tokenizer."""

    def __init__(self, tokens: list[bytes]):
        self.starts = np.cumsum([0, *map(len, tokens)])
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.diff(self.starts)

    def spells(self, tokens: Tokens, words: pa.Array) -> np.ndarray:
        """Are the joined tokens of a word the bytes of that word?"""
        starts = np.frombuffer(words.buffers()[1], np.int32, len(words) + 1).astype(np.int64)
        text = np.frombuffer(words.buffers()[2] or b"", np.uint8)
        upto = np.concatenate([[0], np.cumsum(self.sizes[tokens.ids])])
        same = np.diff(upto[tokens.ends]) == np.diff(starts)
        found = self.bytes[expand(self.starts, tokens.only(same).ids)[0]]
        places, lengths = expand(starts, np.flatnonzero(same))
        same[np.repeat(np.flatnonzero(same), lengths)[found != text[places]]] = False
        return same

    def encode(self, blocks: list[list[str]], n_bytes: np.ndarray, encode: Callable[[list[str]], list[list[int]]]) -> Tokens:
        """Tokens of each word of all blocks; a block is encoded as one text.

        Where its tokens don't add up to its words, they are encoded one by one.
        ``n_bytes`` has the size of each word with a blank.
        """
        all_ids, sizes, first = [], [[0]], 0
        for block in blocks:
            ids = np.array(encode([" ".join(block)])[0], np.int64)
            upto = np.cumsum(self.sizes[ids])
            ends = np.cumsum(n_bytes[first : first + len(block)])
            first += len(block)
            places = np.searchsorted(upto, ends)
            if upto[-1] == ends[-1] and (upto[places] == ends).all():
                all_ids.append(ids)
                sizes.append(np.diff(places + 1, prepend=0))
            else:
                words = encode(block)
                all_ids += [np.array(word) for word in words]
                sizes.append([len(word) for word in words])
        return Tokens(np.concatenate([np.zeros(0, np.int64), *all_ids]), np.cumsum(np.concatenate(sizes)))


def split_words(text: str) -> list[str]:
    """The text cut at single blanks between words."""
    return CUT.split(text) if OTHER_BLANK.search(text) else text.split(" ")


def word_blocks(words: list[str]) -> list[list[str]]:
    """Runs of words to encode at once; a word that starts or ends with white space stands alone."""
    alone = [i for i, word in enumerate(words) if word != word.strip()]
    edges = [0, *(edge for i in alone for edge in (i, i + 1)), len(words)]
    return [words[i : min(i + BLOCK_WORDS, end)] for start, end in itertools.pairwise(edges) for i in range(start, end, BLOCK_WORDS)]


class Aligner:
    """Both tokenizers with the bytes of all their tokens."""

    def __init__(self, path_a: str, path_b: str):
        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        self.a.no_truncation()
        self.a.no_padding()
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        spelled = _spelled_bytes()
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.bytes_a = Vocabulary([bytes(spelled[c] for c in n) if spelled.keys() >= set(n) else n.encode() for n in names])
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.b.vocab_size())]
        self.bytes_b = Vocabulary([bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces])
        self.size_b = len(pieces)
        # An id as text, followed by what stands after it: inside a group, and at the end of A's and B's part.
        self.written = pa.array([f"{i}{mark}" for i in range(max(len(names), len(pieces))) for mark in ",|;"])

    def align(self, words: pa.Array) -> Words:
        blocks, n_bytes = word_blocks(words.to_pylist()), pc.binary_length(words).to_numpy().astype(np.int64) + 1
        a = self.bytes_a.encode(blocks, n_bytes, lambda texts: [
            found.ids for found in self.a.encode_batch_fast([" " + text for text in texts], add_special_tokens=False)])
        b = self.bytes_b.encode(blocks, n_bytes, lambda texts: self.b.encode(texts, num_threads=1))
        spaced = pc.binary_join_element_wise("", words, " ")
        whole = self.bytes_a.spells(a, spaced) & self.bytes_b.spells(b, spaced)
        a, b = a.only(whole), b.only(whole)
        if not len(a.ids):
            return Words(whole, np.zeros((len(words), 4), np.int64), pa.array([""] * len(words)), a.ends, a.ids)

        covers_a, covers_b = Incidence.of_runs(self.bytes_a.sizes[a.ids]), Incidence.of_runs(self.bytes_b.sizes[b.ids])
        overlaps = product(covers_a, covers_b.transposed(covers_a.starts[-1]), len(b.ids))
        first, last = overlaps.columns[overlaps.starts[:-1]], overlaps.columns[overlaps.starts[1:] - 1]
        group_a = np.cumsum(np.concatenate([[False], first[1:] != last[:-1]]))
        overlapping = overlaps.transposed(len(b.ids))
        group_b = group_a[overlapping.columns[overlapping.starts[:-1]]]
        in_a, in_b = (Incidence(np.arange(len(g) + 1), g) for g in (group_a, group_b))
        links = product(in_a, in_b.transposed(group_a[-1] + 1), len(b.ids))

        group_ends = np.append(group_a, group_a[-1] + 1)[a.ends]  # no group goes on in the next word
        starts = links.starts[a.ends]
        return Words(whole, np.stack([np.diff(x) for x in (a.ends, b.ends, group_ends, starts)], axis=1),
                     self._written(a, b, group_a, group_b), starts, a.ids[links.rows()] * self.size_b + b.ids[links.columns])

    def _written(self, a: Tokens, b: Tokens, group_a: np.ndarray, group_b: np.ndarray) -> pa.Array:
        """The groups of each word as text."""
        places = np.concatenate([a.ids * 3 + np.diff(group_a, append=-1).astype(bool), b.ids * 3 + 2 * np.diff(group_b, append=-1).astype(bool)])
        order = np.argsort(np.concatenate([group_a * 2, group_b * 2 + 1]), kind="stable")
        return pc.binary_join(pa.ListArray.from_arrays((a.ends + b.ends).astype(np.int32), self.written.take(pa.array(places[order]))), "")


@lru_cache(1)
def aligner(path_a: str, path_b: str) -> Aligner:
    return Aligner(path_a, path_b)


class Batch:
    """Some documents as numbers of distinct words."""

    def __init__(self, texts: pa.Array, tool: Aligner):
        split = [split_words(t) if t else [] for t in texts.to_pylist()]
        self.ends = np.cumsum([0, *map(len, split)])
        flat = pa.array(itertools.chain.from_iterable(split), pa.string(), size=int(self.ends[-1])).dictionary_encode()
        del split
        self.numbers, words = flat.indices.to_numpy(), flat.dictionary
        slices = range(0, max(1, len(words)), SLICE_WORDS)
        self.words = Words.joined([tool.align(words.slice(i, SLICE_WORDS)) for i in slices])
        self.whole = self.sums(~self.words.whole) == 0

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum over each document's words of a value (or row) a word."""
        totals = np.cumsum(values[self.numbers], axis=0, dtype=np.int64)
        totals = np.concatenate([np.zeros_like(totals, shape=(1, *totals.shape[1:])), totals])
        return totals[self.ends[1:]] - totals[self.ends[:-1]]

    def groups(self) -> pa.Array:
        words = pa.ListArray.from_arrays(self.ends.astype(np.int32), self.words.groups.take(pa.array(self.numbers)))
        return pc.if_else(pa.array(self.whole), pc.utf8_rtrim(pc.binary_join(words, ""), ";"), "")

    def links(self) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, ...]]]:
        """All distinct links, and runs of documents with theirs: document, place in the first array, how often."""
        names, places = np.unique(self.words.links, return_inverse=True)
        return names, (self._links(i, len(names), places) for i in range(0, max(1, len(self.whole)), SLICE_DOCS))

    def _links(self, start: int, n_names: int, names: np.ndarray) -> tuple[np.ndarray, ...]:
        ends = self.ends[start : start + SLICE_DOCS + 1]
        docs, numbers = np.repeat(np.arange(start, start + len(ends) - 1), np.diff(ends)), self.numbers[ends[0] : ends[-1]]
        kept, n_words = self.whole[docs], len(self.words.groups)
        held, times = np.unique(docs[kept] * n_words + numbers[kept], return_counts=True)
        places, lengths = expand(self.words.starts, held % max(1, n_words))
        cells = np.repeat(held // max(1, n_words), lengths) * n_names + names[places]
        found, inverse = np.unique(cells, return_inverse=True)
        often = np.bincount(inverse, np.repeat(times, lengths), len(found)).astype(np.int64)
        return found // max(1, n_names), found % max(1, n_names), often


def link_counts(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """How many documents hold each pair of linked token ids.

    Columns ``a`` and ``b`` (ids), ``n_docs`` and ``best``: is it the highest
    count of the A id?  That makes ``best`` rows a dictionary from A to B.
    """
    bound_text_batches()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(path_a, path_b)
        for batch in batches:
            links, runs = Batch(batch["text"], tool).links()
            n = np.zeros(len(links), np.int64)
            for _, places, _ in runs:
                n += np.bincount(places, minlength=len(n))
            links, n = links[n > 0], n[n > 0]  # some stand only in texts without tokens
            yield pa.RecordBatch.from_pydict({"a": links // tool.size_b, "b": links % tool.size_b, "n": n})

    found = docs.select("text").mapInArrow(count, "a long, b long, n long")
    counts = found.groupBy("a", "b").agg(F.sum("n").alias("n_docs"))
    highest = F.max("n_docs").over(Window.partitionBy("a"))  # at most B's vocabulary
    return counts.withColumn("best", F.col("n_docs") == highest)


def align_tokens(docs: DataFrame, path_a: str, path_b: str, most_sent: int = MOST_SENT) -> DataFrame:
    """Token groups and links of every document.

    One row per input row: ``doc_id``, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``n_links``, ``n_best`` (links whose id pair has its A id's
    highest document count), ``count_sum`` (these counts over all links) and
    ``groups`` (ids as ``a1,a2|b1;a3|b2``).  Null and empty texts, and those
    that a tokenizer does not give back byte by byte, have zeros and empty
    groups.  Repeated rows and null ids keep their own rows and count as
    documents; other columns are ignored.

    Tasks look counts up in a table of at most ``most_sent`` pairs.  If there
    are more, links are joined with their counts instead.
    """
    counts = checkpointed(link_counts(docs, path_a, path_b))
    counts = counts.withColumn("link", F.col("a") * aligner(path_a, path_b).size_b + F.col("b"))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    if counts.count() <= most_sent:
        return _with_sent_counts(texts, counts, path_a, path_b)
    return _with_joined_counts(texts, counts, path_a, path_b)


def _measured(batch: pa.RecordBatch, aligned: Batch) -> dict[str, pa.Array]:
    sizes = aligned.sums(aligned.words.sizes) * aligned.whole[:, None]
    return {"doc_id": batch["doc_id"], **dict(zip(COUNTS, sizes.T, strict=False)), "groups": aligned.groups()}


def _with_sent_counts(texts: DataFrame, counts: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Documents with counts that every task looks up in a small table."""
    table = counts.select("link", "n_docs", "best").orderBy("link").toArrow()
    keys, n_docs, best = (np.append(table[c].to_numpy(), 0) for c in table.column_names)  # the last one: unknown

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(path_a, path_b)
        for batch in batches:
            aligned = Batch(batch["text"], tool)
            found, places = _measured(batch, aligned), np.searchsorted(keys[:-1], aligned.words.links)
            for name, values in (("n_best", best), ("count_sum", n_docs)):
                upto = np.concatenate([[0], np.cumsum(values[places], dtype=np.int64)])
                found[name] = aligned.sums(np.diff(upto[aligned.words.starts])) * aligned.whole
            yield pa.RecordBatch.from_pydict({name: found[name] for name in ("doc_id", *COUNTS, "groups")})

    return texts.mapInArrow(align, f"doc_id long, {' long, '.join(COUNTS)} long, groups string")


def _with_joined_counts(texts: DataFrame, counts: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Documents whose links are joined with their counts, however many there are."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(path_a, path_b)
        for batch in batches:
            aligned = Batch(batch["text"], tool)
            names, runs = aligned.links()
            of, places, times = map(np.concatenate, zip(*runs, strict=True))
            ends = pa.array(np.searchsorted(of, np.arange(len(batch) + 1)).astype(np.int32))
            lists = {name: pa.ListArray.from_arrays(ends, pa.array(x)) for name, x in (("link", names[places]), ("times", times))}
            yield pa.RecordBatch.from_pydict(_measured(batch, aligned) | lists)

    fields = f"doc_id long, {' long, '.join(COUNTS[:4])} long, groups string, link array<long>, times array<long>"
    found = checkpointed(texts.mapInArrow(align, fields).withColumn("row", F.monotonically_increasing_id()))
    each = found.select("row", F.inline(F.arrays_zip("link", "times"))).join(counts, "link")
    sums = each.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                   F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"))
    return found.join(sums, "row", "left").fillna(0, ["n_best", "count_sum"]).select("doc_id", *COUNTS, "groups")


def token_alignment_query(spark: SparkSession, folder: str) -> DataFrame:
    """All documents aligned between the byte-level and the piece vocabulary."""
    docs = read_table(spark, folder, "documents")
    found = align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return found.select("doc_id", *COUNTS, digest.alias("groups_sha256"))
