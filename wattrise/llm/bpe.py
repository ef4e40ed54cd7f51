"""Byte-pair encoding and decoding of whole texts with reuse of repeated chunks.

Texts are cut into chunks where a rolling hash of the last bytes meets a fixed
value, so equal passages in different documents fall into equal chunks whatever
stands around them. A worker encodes each distinct chunk once, as long as its table
holds it. A cut may split a word, so a chunk's first and last words are left open; at
every join the pieces are put together and encoded again as one word, through as many
chunks as the word spans. The tokenizer never merges across blanks, which makes the
joined ids equal to those of the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from wattrise.llm.common import append_columns

#: A chunk ends where the hash of this many bytes is 0 in its low CHUNK_BITS bits.
WINDOW_BYTES = 8
CHUNK_BITS = 9
#: Most entries of a task's word and chunk tables; a full table starts anew.
WORD_ENTRIES = 700_000
CHUNK_ENTRIES = 24_000
#: The tokenizer always parts letters from these marks, so they are encoded apart. Letters
#: whose lower case ends in an accent of its own (as that of İ) are not: it joins the marks.
TRAILING_MARKS = b".,;:!?*#&$%"


def chunk_ends(data: bytes) -> np.ndarray:
    """Content-defined cut positions inside ``data``, never within a UTF-8 character."""
    a = np.frombuffer(data, dtype=np.uint8)
    if len(a) <= WINDOW_BYTES:
        return np.empty(0, dtype=np.int64)
    n = len(a) - WINDOW_BYTES
    h = np.zeros(n, dtype=np.uint32)
    for k in range(WINDOW_BYTES):
        h *= np.uint32(0x01000193)
        h += a[k : k + n]
    h *= np.uint32(0x9E3779B1)
    ends = np.flatnonzero((h >> np.uint32(32 - CHUNK_BITS)) == 0) + WINDOW_BYTES
    return ends[(a[ends] & 0xC0) != 0x80]


class ChunkEncoder:
    """Encodes texts to little-endian 32-bit ids, exactly as the tokenizer itself does."""

    def __init__(self, tokenizer) -> None:
        self.tokenizer = tokenizer
        self._words: dict[bytes, bytes] = {b"": b""}
        self._chunks: dict[bytes, tuple[bytes, bytes, bytes | None]] = {}

    def _learn(self, words: Iterable[bytes]) -> None:
        """Encode words that the table lacks; letters apart from the marks that follow them."""
        table, split, new = self._words, {}, set()
        for word in words:
            letters = word.rstrip(TRAILING_MARKS)
            if letters and len(letters) < len(word) and letters.decode().lower().isalpha():
                parts = (letters.lower(), word[len(letters) :])
            else:
                parts = (word,)
            split[word] = parts
            new.update(p for p in parts if p not in table)
        order = list(new)
        found = self.tokenizer.encode_batch_fast([w.decode() for w in order], add_special_tokens=False)
        table.update((w, np.array(e.ids, dtype="<u4").tobytes()) for w, e in zip(order, found))
        for word, parts in split.items():
            if word not in table:
                table[word] = b"".join([table[p] for p in parts])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        if len(self._words) > WORD_ENTRIES:
            self._words = {b"": b""}
        if len(self._chunks) > CHUNK_ENTRIES:
            self._chunks = {}
        cut: list[list[bytes]] = []
        for text in texts:
            data = (text or "").encode()
            ends = [0, *chunk_ends(data).tolist(), len(data)]
            cut.append([data[a:b] for a, b in zip(ends, ends[1:])])
        self._encode_chunks({c for chunks in cut for c in chunks if c not in self._chunks})
        return self._join(cut)

    def _encode_chunks(self, chunks: set[bytes]) -> None:
        """Encode each new chunk's inner words; its outer words stay open."""
        parts = {c: c.replace(b"\n", b" ").split(b" ") for c in chunks}
        words = self._words
        self._learn(set().union(*(p[1:-1] for p in parts.values())).difference(words))
        for chunk, p in parts.items():
            inner = b"".join([words[w] for w in p[1:-1]])
            self._chunks[chunk] = (p[0], inner, p[-1] if len(p) > 1 else None)

    def _join(self, cut: list[list[bytes]]) -> list[bytes]:
        """Put chunks together, encoding anew each word that a cut may have split."""
        pieces: list[list[tuple[bytes, bytes]]] = []
        for chunks in cut:
            own: list[tuple[bytes, bytes]] = []  # an outer word and the ids that follow it
            open_word = [b""]
            for head, inner, tail in map(self._chunks.__getitem__, chunks):
                open_word.append(head)
                if tail is not None:
                    own.append((b"".join(open_word), inner))
                    open_word = [tail]
            own.append((b"".join(open_word), b""))
            pieces.append(own)
        words = self._words
        self._learn({w for own in pieces for w, _ in own if w not in words})
        return [b"".join([x for w, inner in own for x in (words[w], inner)]) for own in pieces]


def tokenizer_path(path: str | None) -> str:
    """A tokenizer file, or ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@lru_cache(maxsize=1)
def chunk_encoder(path: str) -> ChunkEncoder:
    """One encoder in each Python worker, whose tables serve its later tasks too."""
    return ChunkEncoder(_load(path))


def _load(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task owns one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def _decoded(tokenizer, column: Iterable[bytes | None]) -> list[str]:
    lists = [np.frombuffer(x or b"", dtype="<u4").tolist() for x in column]
    return tokenizer.decode_batch(lists, skip_special_tokens=False)


def encode_texts(
    df: DataFrame, text: str = "text", ids: str = "ids", decoded: str | None = None, tokenizer: str | None = None
) -> DataFrame:
    """Add ``ids``: the token ids of each whole text as little-endian 32-bit integers.

    ``tokenizer`` is the path of a tokenizer file whose split drops blanks, present
    on every worker. A null or empty text has no ids. With ``decoded``, a column of
    that name holds what the ids decode to, as ``decode_ids`` would add it.
    """
    path = tokenizer_path(tokenizer)

    def start() -> Callable[[list], Iterable[tuple]]:
        encoder = chunk_encoder(path)

        def encode(texts: list[str | None]) -> Iterable[tuple]:
            found = encoder.encode(texts)
            return zip(found, _decoded(encoder.tokenizer, found)) if decoded else zip(found)

        return encode

    return append_columns(df, [text], start, f"`{ids}` binary" + (f", `{decoded}` string" if decoded else ""))


def decode_ids(df: DataFrame, ids: str = "ids", text: str = "decoded", tokenizer: str | None = None) -> DataFrame:
    """Add ``text``: the decoded string of an ids column, special tokens included (null ids: empty)."""
    path = tokenizer_path(tokenizer)

    def start() -> Callable[[list], Iterable[tuple]]:
        loaded = _load(path)
        return lambda column: zip(_decoded(loaded, column))

    return append_columns(df, [ids], start, f"`{text}` string")
