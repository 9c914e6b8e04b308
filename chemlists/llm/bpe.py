"""Byte-level BPE encoding that reuses the ids of repeated passages, and decoding.

A text is cut where a rolling hash of its last 32 bytes has its low bits zero,
so a passage gets the same cuts wherever it stands. Ids of a chunk are
kept in a bounded store of the worker process, which outlives a task, and are looked up when
the chunk comes again, in whichever document.

A cut may fall inside a word, where ids depend on both sides. The tokenizer
always starts a new token between a printable ASCII character and a following space or line
feed, so encodings agree at such places. Each cut is therefore repaired: what lies between the
last such place before it and the next one after it, over further cuts where there is none
between, is encoded as one piece of its own.
"""

from __future__ import annotations

import json
import re
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from chemlists.llm.rows import add_by_batch

#: Mean bytes of a chunk: a power of two.
CHUNK_BYTES = 512
#: Bytes of chunks and ids that a worker keeps at most.
STORE_BYTES = 32_000_000

#: How byte-level BPE splits a text before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: From so many white space characters on, a run is taken out before the split, whose lookahead fails on about a million.
LONG_SPACE = 500_000
#: White space as the split sees it: Python counts four control characters more.
_SPACE = re.compile(r"[^\S\x1c-\x1f]+")

_GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, dtype=np.uint32)


def cuts(data: np.ndarray) -> np.ndarray:
    """Positions after which the rolling hash asks for a cut."""
    rolling = _GEAR[data]
    for step in (1, 2, 4, 8, 16):  # the hash of 2, 4, ... 32 bytes from two halves
        older = rolling[:-step] << np.uint32(step)
        rolling = rolling.copy()
        rolling[step:] += older
    # A byte falls out of the high bits after 32 steps; these hold all 32.
    return np.flatnonzero(rolling >> np.uint32(32 - (CHUNK_BYTES.bit_length() - 1)) == 0) + 1


def pieces(text: bytes) -> list[bytes]:
    """The text in pieces whose encodings, one after the other, are the text's encoding."""
    if len(text) < CHUNK_BYTES:
        return [text] if text else []
    data = np.frombuffer(text, np.uint8)
    gap = (data[1:] == 0x20) | (data[1:] == 0x0A)
    agreed = np.flatnonzero(gap & (data[:-1] > 0x20) & (data[:-1] < 0x7F)) + 1
    agreed = np.concatenate(([0], agreed, [len(data)]))
    at = cuts(data)
    edges = np.unique(np.concatenate((agreed[np.searchsorted(agreed, at, "right") - 1],
                                      agreed[np.minimum(np.searchsorted(agreed, at), len(agreed) - 1)],
                                      [0, len(data)])))
    return [text[a:b] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]


def load_encoding(path: str, words: str = WORDS) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizer file in the tokenizers library's JSON format, splitting by ``words``.

    Such a file writes each byte of a token as a printable character: those that are
    printable in Latin-1 as themselves, the others in order from U+0100 on. A token's id is its merge rank.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    split = content["pre_tokenizer"] or {}
    if content["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space"):
        raise ValueError(f"{path} is not a plain byte-level BPE")
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): rank for token, rank in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=words, mergeable_ranks=ranks, special_tokens=special)


class ChunkStore:
    """Encodes pieces, and keeps the ids of recent ones within a number of bytes."""

    def __init__(self, path: str, most_bytes: int = STORE_BYTES):
        self.path = path
        self.encoding = load_encoding(path)
        self.most = most_bytes // 2
        self.new: dict[bytes, np.ndarray] = {}
        self.old: dict[bytes, np.ndarray] = {}
        self.held = self.encoded = self.reused = 0

    @cached_property
    def space_encoding(self) -> tiktoken.Encoding:
        """Takes white space as one word of any length."""
        return load_encoding(self.path, r"\s+")

    def fresh_ids(self, text: str) -> np.ndarray:
        """The ids of a text, however long its runs of white space are."""
        runs = [m.span() for m in _SPACE.finditer(text) if m.end() - m.start() >= LONG_SPACE] if len(text) >= LONG_SPACE else []
        parts, done = [], 0
        for start, end in runs:
            # The last character goes with the word that follows, if one does.
            if end < len(text) and not text.startswith(tuple(self.encoding.special_tokens_set), end):
                end -= 1
            parts += [self.encoding.encode_to_numpy(text[done:start], allowed_special="all"),
                      self.space_encoding.encode_to_numpy(text[start:end], disallowed_special=())]
            done = end
        parts.append(self.encoding.encode_to_numpy(text[done:], allowed_special="all"))
        return np.concatenate(parts).astype(np.int32)

    def ids(self, piece: bytes) -> np.ndarray:
        ids = self.new.get(piece)
        if ids is None:
            ids = self.old.get(piece)
            if ids is None:
                ids = self.fresh_ids(piece.decode())
                self.encoded += 1
            else:
                self.reused += 1
            self.held += len(piece) + ids.nbytes + 200
            self.new[piece] = ids
            if self.held > self.most:
                self.old, self.new, self.held = self.new, {}, 0
        else:
            self.reused += 1
        return ids

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        none = np.empty(0, np.int32)
        return [np.concatenate([none, *map(self.ids, pieces(text))]) for text in texts]


@lru_cache(maxsize=2)
def _store(path: str) -> ChunkStore:
    return ChunkStore(path)


def encode(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``docs`` plus ``ids`` (array of int): each whole text as the tokenizer file encodes it.

    Special tokens are not added; their strings in a text become their ids, as
    the tokenizers library has it by default. A null or empty text has no
    ids. A column named ids is replaced. ``tokenizer`` is read on each executor.
    """
    def ids(texts: pa.Array) -> list[pa.Array]:
        rows = _store(tokenizer).encode([(t.as_py() or "").encode("utf-8", "replace") for t in texts])
        ends = np.cumsum([0, *map(len, rows)])
        values = np.concatenate(rows) if rows else np.empty(0, np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))]

    return add_by_batch(docs, text, [T.StructField("ids", T.ArrayType(T.IntegerType(), True))], ids)


def decode(docs: DataFrame, tokenizer: str, ids: str = "ids") -> DataFrame:
    """``docs`` plus ``decoded``: the text of each row's ids, special tokens included; null ids give an empty text."""
    def texts(values: pa.Array) -> list[pa.Array]:
        decode_bytes = _store(tokenizer).encoding.decode_bytes
        return [pa.array([decode_bytes(v.as_py() or []).decode("utf-8", "replace") for v in values], pa.string())]

    return add_by_batch(docs, ids, [T.StructField("decoded", T.StringType())], texts)
