"""Word-level helpers shared by the corpus operators.

Words are maximal runs of bytes other than ASCII white space, which is what
``bytes.split()`` yields, so texts travel to Python as UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F


class _Ids(dict):
    """Numbers words in the order in which they are first asked for."""

    def __init__(self):
        super().__init__()
        self.new: list = []

    def __missing__(self, word):
        self[word] = number = len(self)
        self.new.append(word)
        return number


class WordTable:
    """Values of words, computed once per distinct word of a task.

    ``describe`` maps a list of new words to an array with one row each. The
    table starts afresh once it holds ``limit`` words, which bounds its memory
    and changes no result.
    """

    def __init__(self, describe: Callable[[list], np.ndarray], limit: int = 250_000):
        self.describe, self.limit = describe, limit
        self._clear()

    def _clear(self) -> None:
        self.ids, self.values = _Ids(), None

    def __getitem__(self, words: list) -> np.ndarray:
        if len(self.ids) > self.limit:
            self._clear()
        at = np.fromiter(map(self.ids.__getitem__, words), np.int64, len(words))
        if self.ids.new or self.values is None:
            fresh = self.describe(self.ids.new)
            self.values = fresh if self.values is None else np.concatenate([self.values, fresh])
            self.ids.new = []
        return self.values[at]


def hash_words(words: list[bytes]) -> np.ndarray:
    """64-bit XXH64 hashes of words."""
    return np.fromiter((xxhash.xxh64_intdigest(w) for w in words), np.uint64, len(words))


def slices(frames: Iterable[pd.DataFrame], column: str = "text",
           size: int = 1_000_000) -> Iterator[pd.DataFrame]:
    """Cut Arrow batches so that each piece holds about ``size`` bytes of text.

    A text longer than that is a piece of its own: texts are never cut.
    """
    for frame in frames:
        if len(frame):
            ends = frame[column].map(lambda t: len(t) if t is not None else 0).cumsum()
            for _, piece in frame.groupby((ends // size).to_numpy(), sort=False):
                yield piece


def text_bytes(column: str = "text") -> Column:
    """The UTF-8 bytes of a text column, empty for null."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary").alias(column)


def fold_of(key: str, folds: int) -> Column:
    """The fold a row belongs to: CRC-32 of its key as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(0)) % folds


def starts_of(counts: np.ndarray) -> np.ndarray:
    """Offsets of consecutive runs with the given lengths, with the total at the end."""
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def run_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs; an empty run sums to zero."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=float)])
    return total[starts[1:]] - total[starts[:-1]]
