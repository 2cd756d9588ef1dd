"""Byte-level BPE as a tree reduction: encode halves, then mend the seam between them."""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm.words import slices

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
LEAF_BYTES = 6


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a ``.tiktoken`` file."""
    lines = Path(path).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}


class ByteEncoder:
    """Encodes and decodes texts by the ranks of a byte-level BPE vocabulary.

    A sequence of tokens is the encoding of its bytes exactly if every two
    neighbours are the encoding of theirs. So two encoded halves are joined by
    encoding again a window around the seam, which grows on either side until its
    outer tokens agree with their neighbours; the tokens beyond cannot change.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens: list[bytes] = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        # The rank file's library takes \s as the Unicode property, without the ASCII separators 1C to 1F.
        white = pattern.replace(r"\S", r"\P{White_Space}").replace(r"\s", r"\p{White_Space}")
        self.pieces = regex.compile(white).findall
        # Leaves and seams repeat far more than words do.
        self.merge = lru_cache(1 << 17)(self._merge)
        self.agree = lru_cache(1 << 16)(self._agree)

    def _merge(self, piece: bytes) -> list[int]:
        """Join the pair of lowest rank, leftmost first, until none has a rank."""
        parts, get = [piece[i:i + 1] for i in range(len(piece))], self.ranks.get
        pairs = [get(a + b, 1 << 31) for a, b in zip(parts, parts[1:])]
        while pairs and (low := min(pairs)) < 1 << 31:
            i = pairs.index(low)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = get(parts[i - 1] + parts[i], 1 << 31)
            if i < len(pairs):
                pairs[i] = get(parts[i] + parts[i + 1], 1 << 31)
        return [self.ranks[p] for p in parts]

    def _agree(self, left: int, right: int) -> bool:
        return self.merge(self.tokens[left] + self.tokens[right]) == [left, right]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two neighbouring runs of bytes from theirs."""
        if not left or not right or self.agree(left[-1], right[0]):
            return left + right
        i = j = 1
        while True:
            i, j = min(i, len(left)), min(j, len(right))
            window = self.merge(self.decode(left[-i:] + right[:j]))
            good_left = i == len(left) or self.agree(left[-i - 1], window[0])
            good_right = j == len(right) or self.agree(window[-1], right[j])
            if good_left and good_right:
                return left[:-i] + window + right[j:]
            i, j = i * (1 if good_left else 2), j * (1 if good_right else 2)

    def reduce(self, piece: bytes) -> list[int]:
        if len(piece) <= LEAF_BYTES:
            return self.merge(piece)
        half = len(piece) // 2
        return self.join(self.reduce(piece[:half]), self.reduce(piece[half:]))

    def encode_piece(self, piece: bytes) -> list[int]:
        """A piece that is itself a token is that token."""
        rank = self.ranks.get(piece)
        return self.reduce(piece) if rank is None else [rank]

    def encode(self, text: str) -> list[int]:
        """Token ids of a text: each match of the split pattern on its own."""
        return [i for piece in self.pieces(text) for i in self.encode_piece(piece.encode())]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class _Pieces(dict):
    """Ids of pieces as the bytes of 32-bit integers, made when first asked for."""

    def __init__(self, encoder: ByteEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, piece: str) -> bytes:
        self[piece] = ids = array("i", self.encoder.encode_piece(piece.encode())).tobytes()
        return ids


class TextEncoder:
    """Encodes many texts and remembers up to ``limit`` pieces.

    Broadcast as its settings: every Python worker builds its own and keeps it,
    with what it has learned, from task to task.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, limit: int = 600_000):
        self.settings, self.limit = (ranks, pattern, limit), limit
        self.encoder = ByteEncoder(ranks, pattern)
        self.known = _Pieces(self.encoder)

    def __reduce__(self):
        return TextEncoder, self.settings

    def __call__(self, text: str) -> np.ndarray:
        if len(self.known) > self.limit:
            self.known = _Pieces(self.encoder)
        return np.frombuffer(b"".join(map(self.known.__getitem__, self.encoder.pieces(text))), np.int32)


def encode_documents(spark: SparkSession, documents: DataFrame, ranks: dict[bytes, int],
                     pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every whole text of ``documents`` (doc_id, text).

    Returns doc_id and ``ids`` (an array, empty for a null or empty text). No special
    tokens are read or added. Repeated rows are each encoded.
    """
    shared = spark.sparkContext.broadcast(TextEncoder(ranks, pattern))

    def run(frames):
        for piece in slices(frames):
            ids = [shared.value(t or "") for t in piece["text"]]
            yield pd.DataFrame({"doc_id": piece["doc_id"], "ids": ids})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", documents["text"].cast("string").alias("text")).mapInPandas(
        run, f"doc_id {kind}, ids array<int>")


def decoder(spark: SparkSession, ranks: dict[bytes, int]):
    """A column function from arrays of token ids to the bytes they stand for; null gives null."""
    shared = spark.sparkContext.broadcast(ByteEncoder(ranks).tokens)

    @F.pandas_udf("binary")
    def decode(batch: pd.Series) -> pd.Series:
        token = shared.value.__getitem__
        return batch.map(lambda ids: None if ids is None else b"".join(map(token, ids.tolist())))

    return decode
