"""Byte-pair encoding and decoding of whole texts.

A text is split by the vocabulary's word pattern, and each word is encoded on
its own.  Text without a split point (a long run of letters, digits, signs or
spaces) is encoded by tree concatenation: halves are encoded in parallel, then
a growing window around each join is encoded again until its first and last
tokens are those the halves have there.  Every neighbouring pair of tokens then
stems from a real encoding, which makes the joined sequence the exact one.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How the vocabulary splits text into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
VOCABULARY = "byte_bpe_50k.tiktoken"

# Characters without a split point that are encoded in one piece.
PIECE = 512


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class Codec:
    """Encoder and decoder over a file of base64 tokens and their ranks."""

    def __init__(self, path: str, piece: int = PIECE):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.piece = piece
        self.words = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
        self.whole = tiktoken.Encoding("whole", pat_str=r"(?s:.)+", mergeable_ranks=ranks, special_tokens={})
        self.unsplit = re.compile(rf"\S{{{piece + 1}}}|\s{{{piece + 1}}}")
        self.special = re.compile("(" + "|".join(map(re.escape, SPECIAL)) + ")")
        self.split = regex.compile(SPLIT.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of the whole text; special tokens written out in it become their own ids."""
        if not self.unsplit.search(text):
            return self.words.encode_to_numpy(text, allowed_special="all")
        ids: list[int] = []
        for part in self.special.split(text):
            if part in SPECIAL:
                ids.append(SPECIAL[part])
                continue
            for word in self.split.findall(part):
                ids += self.encode_unsplit(word)
        return np.array(ids, dtype=np.uint32)

    def encode_unsplit(self, text: str) -> list[int]:
        """Encode one word of any length: pieces in parallel, then joined pairwise up the tree."""
        pieces = [text[i : i + self.piece] for i in range(0, len(text), self.piece)]
        level = self.whole.encode_ordinary_batch(pieces) if len(pieces) > 1 else [self.whole.encode_ordinary(text)]
        while len(level) > 1:
            level = [self.join(*level[i : i + 2]) if i + 1 < len(level) else level[i] for i in range(0, len(level), 2)]
        return level[0]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two neighbouring texts from their own encodings."""
        size = 1
        while True:
            a, b = left[-size:], right[:size]
            # A window may cut a character in two only where the halves do, which is nowhere.
            middle = self.encode_bytes(self.whole.decode_bytes(a + b))
            left_done = size >= len(left) or middle[0] == a[0]
            right_done = size >= len(right) or middle[-1] == b[-1]
            if left_done and right_done:
                return left[:-size] + middle + right[size:]
            size *= 2

    def encode_bytes(self, data: bytes) -> list[int]:
        """Encode bytes as one word, also where they begin or end inside a character."""
        return self.whole._encode_single_piece(data)

    def decode(self, ids: Sequence[int]) -> str:
        """The text of ``ids``, special tokens written out; bytes that are no UTF-8 become U+FFFD."""
        return self.words.decode(ids, errors="replace")


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """One codec per Python worker and file."""
    return Codec(path)


def encode(text: Column, path: str) -> Column:
    """Token ids of every text, as an array of ints; null is encoded like an empty text."""

    def run(texts: pa.Array) -> pa.Array:
        ids = [codec(path).encode(t or "") for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*ids, np.zeros(0, np.uint32)]).astype(np.int32)))

    # Marked so that a plan that uses the ids more than once still encodes only once.
    return F.arrow_udf(run, T.ArrayType(T.IntegerType())).asNondeterministic()(text)


def decode(ids: Column, path: str) -> Column:
    """The text of every array of token ids; null gives null."""

    def run(arrays: pa.Array) -> pa.Array:
        return pa.array([codec(path).decode(x.as_py()) if x.is_valid else None for x in arrays], pa.string())

    return F.arrow_udf(run, T.StringType()).asNondeterministic()(ids)
