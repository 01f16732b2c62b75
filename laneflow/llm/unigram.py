"""Token counts of a unigram tokenizer, without making the tokens.

An Aho-Corasick automaton lists the vocabulary pieces that end at each position
of a word.  One pass over the positions keeps the best total score and the
number of pieces on that path.  Ties go to the longest last piece, and a
character without a piece of its own costs the unknown score and counts as its
UTF-8 bytes: the rules of the ``tokenizers`` library's unigram model with byte
fallback.  Words start at spaces and carry a mark in front, as in
SentencePiece.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laneflow.llm.chunks import ChunkMemory
from laneflow.llm.tables import read_table, tokenizer_file

SPACE = "▁"
UNKNOWN_PENALTY = 10.0


def read_pieces(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece file.

    Files of the byte-pair kind rank their pieces instead of scoring them.  For
    those a piece's score is its log-probability under Zipf's law: minus the
    logarithm of its place in the list.
    """
    from sentencepiece import SentencePieceProcessor

    file = SentencePieceProcessor(model_file=path)
    scores = [file.get_score(i) for i in range(file.get_piece_size())]
    if min(scores) < -1000:  # ranks; log-probabilities are never that small
        scores = [-math.log(i + 1) for i in range(len(scores))]
    return [(file.id_to_piece(i), score) for i, score in enumerate(scores)]


class UnigramCounter:
    def __init__(self, pieces: list[tuple[str, float]]):
        self._unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self._single = {piece for piece, _ in pieces if len(piece) == 1}
        self._matches = ahocorasick.Automaton()
        for piece, score in pieces:
            self._matches.add_word(piece, (len(piece), score))
        self._matches.make_automaton()
        self._words = ChunkMemory(lambda word: self.count_word(SPACE + word))

    def count_word(self, word: str) -> int:
        endings: list[list[tuple[int, float]]] = [[] for _ in word]
        for last, piece in self._matches.iter(word):
            endings[last].append(piece)  # longest first
        best, counts = [0.0], [0]
        for end, (char, pieces) in enumerate(zip(word, endings, strict=True), 1):
            top, count = -math.inf, 0
            for width, score in pieces:
                if best[end - width] + score > top:
                    top, count = best[end - width] + score, counts[end - width] + 1
            if char not in self._single and best[-1] + self._unknown > top:
                top, count = best[-1] + self._unknown, counts[-1] + len(char.encode())
            best.append(top)
            counts.append(count)
        return counts[-1]

    def count(self, text: str | None) -> int:
        """Number of tokens of a whole text; none for a null or empty one."""
        if not text:
            return 0
        return sum(map(self._words.__getitem__, text.replace(SPACE, " ").removeprefix(" ").split(" ")))


@lru_cache(2)
def _counter(path: str) -> UnigramCounter:
    return UnigramCounter(read_pieces(path))


def token_count_column(text: Column, path: str) -> Column:
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([_counter(path).count(t) for t in texts], dtype="int64")

    return count(text)


def token_counts(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row of ``docs``.

    Null and empty texts count 0.  Repeated rows and null ids keep their own
    rows; other columns are ignored.
    """
    return docs.select("doc_id", token_count_column(F.col("text"), path).alias("n_tokens"))


def token_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram token counts of all documents."""
    return token_counts(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
