"""Packing of documents into sequences: best-fit decreasing, with certified bin counts."""

from __future__ import annotations

from functools import reduce
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm.archive import WordTokenizer
from citypulse.llm.words import slices, text_bytes
from citypulse.session import work_dir


def token_pieces(spark: SparkSession, documents: DataFrame, tokenizer_file: str, capacity: int = 4096,
                 end_id: int = 1) -> DataFrame:
    """The token ids of every whole text of ``documents`` (doc_id, text), cut into pieces that fit a sequence.

    Returns doc_id, ``piece`` (from 0), ``start`` (the document's ids before it), ``length``
    and ``ids`` (little-endian unsigned 32-bit integers). ``end_id`` follows each document.
    Only documents of more than ``capacity`` ids have several pieces, all full but the last.
    A null text is empty, that is ``end_id`` alone; repeated rows are each cut.
    """
    shared = spark.sparkContext.broadcast(WordTokenizer(Path(tokenizer_file).read_text(encoding="utf-8")))
    kind, end = documents.schema["doc_id"].dataType.simpleString(), np.array([end_id], np.int32)

    def cut(frames):
        for frame in slices(frames):
            found = []
            for doc_id, ids in zip(frame["doc_id"], shared.value(list(frame["text"]))):
                ids = np.concatenate([ids, end]).astype("<u4")
                found += [(doc_id, i // capacity, i, min(capacity, len(ids) - i), ids[i:i + capacity].tobytes())
                          for i in range(0, len(ids), capacity)]
            yield pd.DataFrame(found, columns=["doc_id", "piece", "start", "length", "ids"])

    return documents.select("doc_id", text_bytes()).mapInPandas(
        cut, f"doc_id {kind}, piece int, start long, length int, ids binary")


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that items of these lengths need, by dual feasible functions.

    Such a function maps lengths so that any items that fit one bin still sum to one
    bin at most; the mapped total then bounds the number of bins. Two families are
    tried: one lets items above ``capacity - e`` fill a bin and drops those below e,
    the other rounds lengths to multiples of 1 / k.
    """
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1)
    above, total = np.cumsum(counts[::-1])[::-1], np.append(0, np.cumsum(counts * size))
    small = np.arange(capacity // 2 + 1)
    filled = np.append(above, 0)[capacity - small + 1]
    best = int((-(-(filled * capacity + total[capacity - small + 1] - total[small]) // capacity)).max())
    for k in range(1, 33):
        whole, steps = (k + 1) * size % capacity == 0, (k + 1) * size // capacity
        exact, rounded = int((counts * size)[whole].sum()), int((counts * steps)[~whole].sum())
        best = max(best, -(-(exact * k + rounded * capacity) // (capacity * k)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Best-fit decreasing: the bin of each item, its place there, and the number of bins.

    Open bins are stacked by the room they have left. A number with one bit for each
    room in use finds the fullest bin that an item fits.
    """
    bins, places = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    stacks: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            own = stacks[room].pop()
            if not stacks[room]:
                rooms ^= 1 << room
        else:
            room, own, used = capacity, used, used + 1
        bins[item], places[item] = own, capacity - room
        if room > length:
            stacks[room - length].append(own)
            rooms |= 1 << room - length
    return bins, places, used


def pack_pieces(spark: SparkSession, pieces: DataFrame, capacity: int = 4096, share: int = 20_000,
                rounds: int = 8) -> DataFrame:
    """Place the rows of ``pieces`` (``length`` and any other columns) in as few sequences as possible.

    Rows are dealt out in order of length, one to each part in turn, so that all parts get
    the same mix of about ``share`` rows. Each is packed by best-fit decreasing. A part whose number of sequences equals its lower bound is
    certified: it passes on its emptiest sequence only. A part with a gap passes on all
    that are not full. What is passed on is dealt anew and packed again, until one part
    holds it all or a round saves no sequence; such a round is dropped. Only keys and
    lengths take part in this, whatever else the rows hold.

    Returns the rows with ``sequence_id`` and ``offset``, their place in it without gaps
    from 0. Lengths are 1 to ``capacity``; any other value is an error. Repeated rows are
    each placed, and columns that already have these names are replaced.
    """
    path = work_dir(spark, "packing")
    row = F.struct(*[c for c in pieces.columns if c not in ("sequence_id", "offset")]).alias("row")
    pieces.select(F.monotonically_increasing_id().alias("key"), row).write.parquet(f"{path}/pieces")
    rows = spark.read.parquet(f"{path}/pieces")

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        keys, lengths = frame["key"].to_numpy(), frame["length"].to_numpy(np.int64)
        if lengths.min() < 1 or lengths.max() > capacity:
            raise ValueError(f"a length is not within 1 to {capacity}")
        bins, offsets, used = best_fit(lengths, capacity)
        first = np.full(used, keys.max())
        np.minimum.at(first, bins, keys)
        passed = np.bincount(bins, lengths, used) < capacity
        if used == fewest_bins(lengths, capacity):
            passed &= np.arange(used) == np.bincount(bins, lengths, used).argmin()
        return pd.DataFrame({"key": keys, "length": lengths, "sequence_id": first[bins], "offset": offsets,
                             "passed": passed[bins]})

    def sequences(placed: DataFrame) -> int:
        return placed.filter("offset = 0").count()

    settled, standing = [], None
    waiting = rows.select("key", "row.length")
    for turn in range(rounds):
        parts = max(1, round(waiting.count() / share))
        ordered = waiting.select("key", "length").repartitionByRange("length", "key").sortWithinPartitions("length", "key")
        dealt = ordered.withColumn("part", F.monotonically_increasing_id() % parts)
        dealt.groupBy("part").applyInPandas(
            pack, "key long, length int, sequence_id long, offset int, passed boolean").write.parquet(f"{path}/{turn}")
        placed = spark.read.parquet(f"{path}/{turn}")
        if standing and sequences(placed) >= sequences(standing):
            break
        if parts == 1:
            standing = placed
            break
        settled.append(placed.filter("not passed"))
        standing = waiting = placed.filter("passed")
    places = reduce(DataFrame.unionAll, [*settled, standing]).select("key", "sequence_id", "offset")
    return rows.join(places, "key").select("row.*", "sequence_id", "offset")
