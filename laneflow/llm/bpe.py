"""Byte-pair encoding by backtracking, and decoding through an offset table.

Encoding.  An Aho-Corasick automaton lists every vocabulary token at every
position of a word.  The encoder takes the longest token at each position that
may stand after the previous one, and steps back when none may.  Two tokens
may stand side by side if replaying their merges never joins symbols across
the boundary.  A sequence in which all neighbours are compatible is exactly
what applying the merges in order gives, and every position is settled once,
so the time is linear in the length of a word.

Decoding.  All token texts lie in one byte buffer; an offset table turns a
list of ids into one gather from that buffer.

White space, case and word boundaries follow the tokenizer file's own
normalizer and splitter, which the ``tokenizers`` library applies.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laneflow.llm.chunks import TextEncoder
from laneflow.llm.tables import bound_text_batches, read_table, tokenizer_file

WORD_END = " "  # stands for the end-of-word suffix; never part of a word
IDS_AT_ONCE = 1 << 18


def read_model(path: str) -> dict:
    """The contents of a tokenizer file with a plain BPE model."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model = spec["model"]
    odd = [k for k in ("dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges") if model.get(k)]
    if model["type"] != "BPE" or odd or spec.get("decoder"):
        raise ValueError(f"{path}: only plain BPE models without a decoder are supported {odd}")
    return spec


class BpeEncoder:
    """Encoder for a tokenizer file with a plain BPE model."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(path)
        spec = read_model(path)
        self._normalize = library.normalizer.normalize_str if library.normalizer else str
        self._split = library.pre_tokenizer.pre_tokenize_str
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        marks = sorted(map(re.escape, self._special), key=len, reverse=True)
        self._special_pattern = re.compile(f"({'|'.join(marks)})") if marks else None
        self._suffix = spec["model"].get("end_of_word_suffix") or ""
        self._read_merges(spec["model"])
        self.compatible = lru_cache(1 << 17)(self.compatible)
        self._texts = TextEncoder(library, self._pack_word, self._encode_chunk)

    def _read_merges(self, model: dict) -> None:
        vocab = model["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self._rank_of_pair = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(pairs)}
        self._formed = dict.fromkeys((i for t, i in vocab.items() if t not in self._special), -1)
        self._parts = {}
        for rank, (a, b) in enumerate(pairs):
            whole = vocab[a + b]
            self._formed[whole], self._parts[whole] = rank, (vocab[a], vocab[b])
        names = {i: t for t, i in vocab.items()}
        reachable = {}
        for token, rank in self._formed.items():
            if rank >= 0 and not self.compatible(*self._parts[token], before=rank):
                continue  # other merges come first, so this token never appears
            text = names[token]
            if self._suffix and text.endswith(self._suffix):
                text = text[: -len(self._suffix)] + WORD_END
            reachable[text] = token
        self._matches = ahocorasick.Automaton()
        self._width = [0] * (max(names) + 1)
        self._shorter = [-1] * (max(names) + 1)  # the next shorter token that begins a token
        for text, token in reachable.items():
            self._matches.add_word(text, token)
            self._width[token] = len(text)
            self._shorter[token] = next((reachable[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in reachable), -1)
        self._matches.make_automaton()

    def compatible(self, left: int, right: int, before: float = float("inf")) -> bool:
        """Whether no merge ranked below ``before`` joins the two tokens' edges.

        Takes the tokens apart, latest merge first.  Symbols that face each
        other stay neighbours until one of them is merged away.  Of two equal
        merges the left one happens first, so a right token's own merge is too
        late to prevent an equally ranked one across the boundary.
        """
        while True:
            if self._rank_of_pair.get((left, right), before) < before:
                return False
            if self._formed[left] > self._formed[right]:
                before, left = self._formed[left], self._parts[left][1]
            elif self._formed[right] >= 0:
                before, right = self._formed[right] + 1, self._parts[right][0]
            else:
                return True

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word, given in the model's own alphabet."""
        text = word + WORD_END if self._suffix else word
        width, shorter = self._width, self._shorter
        untried = [-1] * len(text)  # the longest token at each position that was not tried yet
        for end, token in self._matches.iter(text):
            untried[end + 1 - width[token]] = token
        tokens: list[int] = []
        at = 0
        while at < len(text):
            token = untried[at]
            if token >= 0:
                untried[at] = shorter[token]
                if not tokens or self.compatible(tokens[-1], token):
                    tokens.append(token)
                    at += width[token]
            elif tokens:
                at -= width[tokens.pop()]
            else:
                raise ValueError(f"the vocabulary does not cover {word[:40]!r}")
        return tokens

    def _pack_word(self, word: str) -> bytes:
        return array("i", self.encode_word(word)).tobytes()

    def _encode_chunk(self, chunk: str) -> bytes:
        packed = []
        for part in self._special_pattern.split(chunk) if self._special_pattern else [chunk]:
            if part in self._special:
                packed.append(array("i", [self._special[part]]).tobytes())
            elif part:
                packed += [self._texts.words[word] for word, _ in self._split(self._normalize(part))]
        return b"".join(packed)

    def encode(self, text: str | None) -> np.ndarray:
        return np.frombuffer(self._texts.encode(text), np.int32)

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Ids of a column of texts, which become Python objects one at a time."""
        packed = [self._texts.encode(text.as_py()) for text in texts]
        ends = np.cumsum([0, *(len(ids) // 4 for ids in packed)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))


class BpeDecoder:
    """All token texts in one buffer, and where each begins."""

    def __init__(self, path: str):
        spec = read_model(path)
        vocab = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
        texts = [b""] * (max(vocab.values()) + 1)
        for token, i in vocab.items():
            texts[i] = token.encode() + b" "
        self._offsets = np.cumsum([0, *map(len, texts)])
        self._buffer = np.frombuffer(b"".join(texts), np.uint8)

    def decode(self, ids: np.ndarray) -> str:
        """Token texts joined by one space; ids outside the vocabulary are skipped."""
        ids = np.asarray(ids, np.int64)
        ids = ids[(ids >= 0) & (ids < len(self._offsets) - 1)]
        parts = []
        for first in range(0, len(ids), IDS_AT_ONCE):
            some = ids[first : first + IDS_AT_ONCE]
            widths = self._offsets[some + 1] - self._offsets[some]
            shift = self._offsets[some] - (np.cumsum(widths) - widths)
            parts.append(self._buffer[np.arange(widths.sum()) + np.repeat(shift, widths)].tobytes())
        return b"".join(parts)[:-1].decode()

    def decode_all(self, lists: pa.ListArray) -> pa.Array:
        """Texts of a column of id lists; null stays null."""
        return pa.array((self.decode(ids.values.to_numpy()) if ids.is_valid else None for ids in lists), pa.string())


@lru_cache(2)
def encoder(path: str) -> BpeEncoder:
    """The encoder of a file, built once in each Python worker."""
    return BpeEncoder(path)


@lru_cache(2)
def decoder(path: str) -> BpeDecoder:
    return BpeDecoder(path)


def encode_column(text: Column, path: str) -> Column:
    """Token ids (array<int>) of a text column; a null text gives no ids."""
    bound_text_batches()

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield encoder(path).encode_all(texts)

    return encode(text)


def decode_column(ids: Column, path: str) -> Column:
    """Text of an array<int> column of token ids; null stays null."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield decoder(path).decode_all(ids)

    return decode(ids)


def bpe_round_trip(docs: DataFrame, path: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to.

    One row per input row with ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the
    decimal ids joined by a space) and ``decoded_sha256``.  Null and empty
    texts have no tokens and decode to the empty text.  Repeated rows and null
    ids keep their own rows; other columns are ignored.
    """
    bound_text_batches()

    @F.arrow_udf("ids array<int>, text string")
    def both_ways(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            ids = encoder(path).encode_all(texts)
            yield pa.StructArray.from_arrays([ids, decoder(path).decode_all(ids)], ["ids", "text"])

    found = docs.select("doc_id", both_ways("text").alias("found")).select("doc_id", "found.ids", "found.text")
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def bpe_round_trip_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded with the word-end vocabulary."""
    return bpe_round_trip(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
