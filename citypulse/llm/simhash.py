"""SimHash near-duplicates: exact comparison of 64-bit fingerprints in tiles."""

from __future__ import annotations

from itertools import repeat
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from citypulse.llm.components import connected_components
from citypulse.llm.words import text_bytes
from citypulse.session import work_dir

SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text's word shingles: a bit is set if it is in over half their hashes."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(words) - width + 1)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """doc_id and fingerprint (its 64 bits as a long) of every whole text of ``documents``.

    Words are runs of anything but ASCII white space, with A-Z in lower case; a text
    of fewer words is one shingle, and one without words (or null) has fingerprint zero.
    """
    def compute(frames):
        for frame in frames:
            values = np.array([fingerprint(t, shingle_words) for t in frame["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "fingerprint": values.view(np.int64)})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", text_bytes()).mapInPandas(compute, f"doc_id {kind}, fingerprint long")


def _roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while not np.array_equal(up := parent[nodes], nodes):
        nodes = up
    return nodes


def link_tile(own: np.ndarray, other: np.ndarray, radius: int) -> np.ndarray:
    """Links between ``own`` and all of ``own`` and ``other``, as few as keep the same components.

    Returns pairs of positions in the two arrays laid end to end.
    """
    values = np.concatenate([own, other]).view(np.uint64)
    parent = np.arange(len(values))
    rows = max(1, (1 << 18) // max(len(values), 1))
    for at in range(0, len(own), rows):
        near = np.bitwise_count(values[at:at + rows, None] ^ values[None, at:]) <= radius
        if np.count_nonzero(near) == len(near):
            continue  # each is near itself alone
        left, right = np.nonzero(near)
        left, right = left + at, right + at
        while True:
            parent[left], parent[right] = _roots(parent, left), _roots(parent, right)
            a, b = parent[left], parent[right]
            apart = a != b
            if not apart.any():
                break
            left, right = a[apart], b[apart]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
    below = np.flatnonzero(parent != np.arange(len(values)))
    return np.column_stack([below, _roots(parent, below)])


def near_fingerprints(values: DataFrame, max_distance: int = 4, tile: int = 300_000) -> DataFrame:
    """Links a, b between the distinct fingerprints of ``values`` that differ in few bits.

    Two fingerprints within ``max_distance`` bits also have population counts of
    their upper and lower halves that differ by no more than that in sum. So each
    fingerprint meets only the cells of such counts. What meets in a cell is
    compared exactly, by exclusive-or and bit count. Cells are split into strips
    once there are more than ``tile`` fingerprints. Links that tie together what a
    tile has already tied are left out, so a large group of copies stays small.
    """
    strips = max(1, ceil(values.count() / tile))
    halves = [F.bit_count(F.shiftrightunsigned("fingerprint", 32)).alias("high"),
              F.bit_count(F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))).alias("low")]
    steps = [(i, j) for i in range(max_distance + 1) for j in range(-max_distance, max_distance + 1)
             if i + abs(j) <= max_distance and (i, j) >= (0, 0 if strips > 1 else 1)]
    strip = F.pmod(F.xxhash64("fingerprint"), F.lit(strips))
    every = F.sequence(F.lit(0), F.lit(strips - 1))
    cells = values.select("fingerprint", *halves, strip.cast("int").alias("strip"))
    # A row meets its own cell as "own" (it is compared there) and the cells below it as a guest.
    own = cells.select("fingerprint", "high", "low", F.lit(True).alias("own"), F.col("strip").alias("row"),
                       F.explode(every).alias("column"))
    guests = cells.select("fingerprint", "strip", F.explode(F.array(*[
        F.struct((F.col("high") - i).alias("high"), (F.col("low") - j).alias("low")) for i, j in steps])).alias("to"))
    guests = guests.select("fingerprint", "to.high", "to.low", F.lit(False).alias("own"),
                           F.explode(every).alias("row"), F.col("strip").alias("column"))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        value = np.sort(frame.loc[frame["own"], "fingerprint"].to_numpy())
        other = frame.loc[~frame["own"], "fingerprint"].to_numpy()
        other = np.sort(other[~np.isin(other, value)])
        both = np.concatenate([value, other])
        pairs = link_tile(value, other, max_distance) if len(value) else np.zeros((0, 2), int)
        return pd.DataFrame({"a": both[pairs[:, 0]], "b": both[pairs[:, 1]]})

    return own.union(guests).groupBy("high", "low", "row", "column").applyInPandas(compare, "a long, b long")


def simhash_groups(spark: SparkSession, documents: DataFrame, shingle_words: int = 4,
                   max_distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_distance`` bits.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest
    doc_id of the group. Equal fingerprints are compared once, whatever their number.
    A repeated row is answered as often as it occurs.
    """
    path = work_dir(spark, "fingerprints")
    fingerprints(documents, shingle_words).write.parquet(path)
    marked = spark.read.parquet(path)
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = connected_components(spark, near_fingerprints(first.select("fingerprint"), max_distance))
    member = first.join(groups, first["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    lowest = member.groupBy("component").agg(F.min("first").alias("component_id"))
    answer = member.join(lowest, "component").select("fingerprint", "component_id")
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return marked.join(answer, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")
