"""Removal of word sequences that occur more than once in a corpus."""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm.fm_index import repeated_windows
from citypulse.llm.words import WordTable, hash_words, slices, starts_of, text_bytes
from citypulse.session import work_dir

ANCHOR_WORDS = 6
LONGEST_RUN = 64
ODD = np.uint64(0xD6E8FEB86659FD93)
INVERSE = np.uint64(pow(int(ODD), -1, 1 << 64))


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * ODD
    return values ^ (values >> np.uint64(29))


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def cut_runs(words: np.ndarray, text: np.ndarray, window: int, crowded: np.ndarray) -> dict[str, np.ndarray]:
    """Cut texts, given as word hashes and text numbers, into runs of windows with one anchor.

    The anchor of a window is its lowest hash of a few consecutive words. Equal
    windows have equal anchors, so only runs with equal anchors need comparing.
    ``places`` says at how many places a run has its anchor. A run of a ``crowded``
    anchor is cut into single windows, told apart by their outer words as well.
    """
    size = min(ANCHOR_WORDS, window)
    if len(words) < window:
        return {k: np.zeros(0, np.int64) for k in ("anchor", "digest", "row", "start", "windows", "places")}
    grams = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        grams = grams * ODD + words[i:len(words) - size + 1 + i]
    grams, width = _mix(grams), window - size + 1
    anchor = _lowest(grams, width)
    low = np.uint64((1 << 28) - 1)
    place = _lowest((grams & ~low) | np.arange(len(grams), dtype=np.uint64), width)
    whole = text[:len(anchor)] == text[window - 1:]
    new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | ~whole[:-1]])
    if len(crowded):
        at = np.minimum(np.searchsorted(crowded, anchor), len(crowded) - 1)
        single = crowded[at] == anchor
        new |= single
        anchor = np.where(single, _mix(anchor ^ _mix(words[:len(anchor)]) * ODD ^ words[window - 1:]), anchor)
    first = np.flatnonzero(new & whole)
    last = np.flatnonzero(np.concatenate([new[1:] | ~whole[1:], [True]]) & whole)
    # Texts that repeat a word or phrase over and over give long runs.
    parts = -(-(last - first + 1) // LONGEST_RUN)
    part = np.arange(parts.sum()) - np.repeat(starts_of(parts)[:-1], parts)
    first = np.repeat(first, parts) + part * LONGEST_RUN
    last = np.minimum(np.repeat(last, parts), first + LONGEST_RUN - 1)
    moves = np.concatenate([[0], np.cumsum(place[1:] != place[:-1])])
    power = np.cumprod(np.full(len(words), ODD))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * power)])
    back = np.cumprod(np.full(len(words), INVERSE))
    digest = _mix((total[last + window] - total[first]) * back[first] + (last - first).astype(np.uint64))
    return {"anchor": anchor[first].view(np.int64), "digest": digest.view(np.int64), "row": text[first],
            "start": first, "windows": last - first + 1, "places": moves[last] - moves[first] + 1}


def _runs(documents: DataFrame, window: int, crowded: np.ndarray) -> DataFrame:
    def cut(frames):
        table = WordTable(hash_words)
        for piece in slices(frames):
            words = [t.split() for t in piece["text"]]
            starts = starts_of([len(w) for w in words])
            runs = cut_runs(table[[w for ws in words for w in ws]], np.repeat(np.arange(len(piece)), np.diff(starts)),
                            window, crowded)
            row = runs.pop("row")
            yield pd.DataFrame({**runs, "start": runs["start"] - starts[row], "doc_id": piece["doc_id"].to_numpy()[row]})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", text_bytes()).mapInPandas(
        cut, f"anchor long, digest long, start long, windows long, places long, doc_id {kind}")


def _packed(documents: DataFrame) -> DataFrame:
    """Texts compressed for the shuffle."""
    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        return texts.map(zstandard.ZstdCompressor().compress)

    return documents.select("doc_id", pack(text_bytes()).alias("packed"))


def _words(packed: bytes) -> list[bytes]:
    return zstandard.ZstdDecompressor().decompress(packed).split()


def _search(frames, window: int):
    """Index the sequences of one shard and stream them through it."""
    frames = [f for f in frames if len(f)]
    if not frames:
        return
    frame = pd.concat(frames)
    words = [t.split() for t in frame["words"]]
    hashes = WordTable(hash_words)[[w for ws in words for w in ws]]
    known, numbers = np.unique(hashes, return_inverse=True)
    lengths = np.array([len(w) for w in words])
    starts = starts_of(lengths + 1)
    symbols = np.zeros(starts[-1], np.int64)
    symbols[np.arange(len(hashes)) + np.repeat(np.arange(len(words)), lengths)] = numbers + 1
    counts = frame["windows"].to_numpy()
    found = repeated_windows(symbols, np.repeat(frame["copies"].to_numpy(), lengths + 1), starts[:-1], counts, window)
    marks = [np.packbits(found[s:s + n]).tobytes() for s, n in zip(starts, counts)]
    result = frame[["anchor", "digest"]].assign(marks=marks)
    yield result[[any(m) for m in marks]]


def remove_repeats(spark: SparkSession, documents: DataFrame, window: int = 35, shard: int = 20_000) -> DataFrame:
    """Remove every word covered by ``window`` words in a row that also start anywhere else.

    Words are runs of anything but ASCII white space. Copies count within one document
    too, and all of them go. Returns doc_id, ``text`` (the words that are left, joined
    by one space), ``n_words`` and ``n_removed``; a null text has no words. Texts
    that differ must have different doc_ids; a repeated row is a copy like any other.

    Texts are cut into runs that share an anchor. Anchors that occur once are done with.
    The distinct runs of the others are dealt out by anchor in shards of about ``shard``
    runs. Each shard builds a compressed index of its runs, and the runs are searched
    backwards in it for windows that occur twice. Anchors with more distinct runs
    than that, such as the edge of a passage that everyone quotes, are cut finer first.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    documents = documents.select("doc_id", "text")

    def written(crowded: np.ndarray) -> DataFrame:
        path = work_dir(spark, "runs")
        _runs(documents, window, crowded).write.parquet(path)
        return spark.read.parquet(path)

    def repeated(runs: DataFrame) -> DataFrame:
        shared = runs.groupBy("anchor").agg(F.sum("places").alias("n")).filter("n > 1").select("anchor")
        return runs.join(shared, "anchor", "left_semi").groupBy("anchor", "digest").agg(
            F.count("*").alias("copies"), F.first("doc_id").alias("doc_id"), F.first("start").alias("start"),
            F.first("windows").alias("windows"))

    def saved(runs: DataFrame) -> DataFrame:
        path = work_dir(spark, "repeated-runs")
        repeated(runs).write.parquet(path)
        return spark.read.parquet(path)

    runs = written(np.zeros(0, np.uint64))
    wanted = saved(runs)
    total = wanted.count()
    # At most 10,000 anchors can hold more than a ten-thousandth of the runs.
    crowded = wanted.groupBy("anchor").count().filter(F.col("count") > max(shard, total // 10_000)).toPandas()
    if len(crowded):
        runs = written(np.sort(crowded["anchor"].to_numpy().view(np.uint64)))
        wanted = saved(runs)
        total = wanted.count()

    def fetch(frames):
        fields = ["anchor", "digest", "copies", "windows"]
        for frame in frames:
            cut = []
            for packed, starts, windows in zip(frame["packed"], frame["start"], frame["windows"]):
                words = _words(packed)
                cut += [b" ".join(words[a:b]) for a, b in zip(starts, starts + windows + window - 1)]
            yield pd.DataFrame({**{c: np.concatenate(frame[c]) for c in fields}, "words": cut} if len(frame) else
                               {c: [] for c in [*fields, "words"]})

    parts = wanted.groupBy("doc_id").agg(F.collect_list(
        F.struct("anchor", "digest", "copies", "start", "windows")).alias("parts"))
    sequences = _packed(documents).join(parts, "doc_id").select(
        "packed", "parts.anchor", "parts.digest", "parts.copies", "parts.start", "parts.windows").mapInPandas(
        fetch, "anchor long, digest long, copies long, windows long, words binary")
    marks = sequences.repartition(max(1, ceil(total / shard)), "anchor").mapInPandas(
        lambda frames: _search(frames, window), "anchor long, digest long, marks binary")
    marked = runs.join(marks, ["anchor", "digest"]).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "windows", "marks")).alias("parts"))

    def strip(frames):
        for frame in frames:
            rows = []
            for doc_id, packed, *parts in frame.itertuples(index=False):
                words = _words(packed)
                change = np.zeros(len(words) + 1, np.int64)
                for start, windows, marks in zip(*parts) if parts[0] is not None else ():
                    at = start + np.flatnonzero(np.unpackbits(np.frombuffer(marks, np.uint8), count=windows))
                    change[at] += 1
                    change[at + window] -= 1
                kept = [w for w, covered in zip(words, np.cumsum(change)) if not covered]
                rows.append((doc_id, b" ".join(kept).decode("utf-8", "replace"), len(words), len(words) - len(kept)))
            yield pd.DataFrame(rows, columns=["doc_id", "text", "n_words", "n_removed"])

    return _packed(documents).join(marked, "doc_id", "left").select(
        "doc_id", "packed", "parts.start", "parts.windows", "parts.marks").mapInPandas(
        strip, f"doc_id {kind}, text string, n_words long, n_removed long")
