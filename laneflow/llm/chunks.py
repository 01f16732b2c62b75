"""A bounded memory for work that repeats with the words of a text."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import Any

MAX_CHUNKS = 150_000
LONGEST_KEPT = 64


class ChunkMemory(dict):
    """Results of a function of a chunk of text, remembering recent chunks.

    Words repeat, so most chunks are found in memory.  When ``MAX_CHUNKS``
    chunks are held they become the older generation and the one before is
    forgotten; chunks that are used again move back.  Chunks longer than
    ``LONGEST_KEPT`` are never kept.
    """

    def __init__(self, compute: Callable[[str], Any]):
        super().__init__()
        self._compute = compute
        self._older: dict[str, Any] = {}

    def __missing__(self, chunk: str) -> Any:
        result = self._older.get(chunk)
        if result is None:
            result = self._compute(chunk)
        if len(chunk) <= LONGEST_KEPT:
            if len(self) >= MAX_CHUNKS:
                self._older = dict(self)
                self.clear()
            self[chunk] = result
        return result


# Plain text has printable ASCII but no apostrophe, and the letters of Latin-1.
PLAIN = re.compile("[ -&(-~À-ÖØ-öø-ÿ]*")
PLAIN_WORDS = re.compile("[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9 ]+")
PLAIN_CHARS = [chr(c) for c in range(33, 256) if PLAIN.fullmatch(chr(c))]


class TextEncoder:
    """Packed token ids of whole texts, for tokenizers that drop white space.

    No token, normal form or special token crosses a blank, so each chunk
    between blanks can be encoded by itself, and remembered.  Lines and chunks
    of plain text are cut straight into words, which repeat more often; that is
    done only if the tokenizer itself cuts every pair of such characters that way.

    ``encode_word`` gets plain words, in the model's own alphabet, and
    ``encode_chunk`` all other chunks.
    """

    def __init__(self, tokenizer, encode_word: Callable[[str], bytes], encode_chunk: Callable[[str], bytes]):
        self.words = ChunkMemory(encode_word)
        self._plain_words = ChunkMemory(lambda word: encode_word(word.translate(self._spelling)))
        self._chunks = ChunkMemory(self._encode)
        self._encode_chunk = encode_chunk
        specials = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(specials) or "(?!)")

        def words(text: str) -> list[str]:
            text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
            return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

        self._spelling = {ord(c): "".join(words(c)) for c in PLAIN_CHARS}  # in the model's alphabet
        pairs = " ".join(a + b for a in PLAIN_CHARS for b in PLAIN_CHARS)
        self._plain = words(pairs) == [word.translate(self._spelling) for word in PLAIN_WORDS.findall(pairs.lower())]

    def _plain_ids(self, part: str) -> bytes | None:
        """Ids of a plain line or chunk; None for any other."""
        if self._plain and PLAIN.fullmatch(part) and not self._special.search(part):
            return b"".join(map(self._plain_words.__getitem__, PLAIN_WORDS.findall(part.lower())))
        return None

    def _encode(self, chunk: str) -> bytes:
        ids = self._plain_ids(chunk)
        return self._encode_chunk(chunk) if ids is None else ids

    def _encode_line(self, line: str) -> bytes:
        ids = self._plain_ids(line)
        return b"".join(map(self._chunks.__getitem__, line.split(" "))) if ids is None else ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; a null text counts as empty."""
        return b"".join(map(self._encode_line, text.split("\n"))) if text else b""
