"""Benchmark decontamination: rare n-gram seeds, then Smith-Waterman alignment."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import repeat
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm.words import slices, starts_of, text_bytes
from citypulse.session import work_dir

SEED_WORDS = 3
STRETCH = 20
MATCH, MISMATCH, GAP = 2, -1, -1
WHITE_SPACE = b" \t\n\r\v\f"
ASCII_MARKS = bytes(c for c in range(128) if not chr(c).isalnum() and c not in WHITE_SPACE)
MARKS = re.compile(r"[^\w \t\n\r\v\f]|_")


def plain_words(text: bytes) -> list[bytes]:
    """Words in lower case without what is neither letter nor digit; words with neither are left out."""
    if text.isascii():
        return text.lower().translate(None, ASCII_MARKS).split()
    return MARKS.sub("", text.decode("utf-8", "replace").lower()).encode().split()


def align(passage: np.ndarray, item: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment of two word sequences: its score, and its range in ``passage``.

    Smith-Waterman with two points for an equal word and minus one for a changed,
    missing or added one. Gaps along a row come from a running maximum.
    """
    along = np.arange(len(passage) + 1) * -GAP
    score = np.zeros(len(passage) + 1, np.int64)
    start = np.arange(len(passage) + 1)
    best = (0, 0, 0)
    for word in item:
        step = np.where(passage == word, MATCH, MISMATCH)
        diagonal, up = score[:-1] + step, score[1:] + GAP
        new = np.concatenate([[0], np.maximum(np.maximum(diagonal, up), 0)])
        begin = np.concatenate([[0], np.where(new[1:] == 0, np.arange(1, len(new)),
                                              np.where(diagonal >= up, start[:-1], start[1:]))])
        raised = new + along
        top = np.maximum.accumulate(raised)
        source = np.maximum.accumulate(np.where(raised == top, np.arange(len(top)), 0))
        score = top - along
        start = begin[source]
        end = int(score.argmax())
        if score[end] > best[0]:
            best = (int(score[end]), int(start[end]), end)
    return best


def _codes(words: np.ndarray, size: int) -> np.ndarray:
    """One number for each run of SEED_WORDS words out of ``size``; -1 if one has a negative number."""
    if len(words) < SEED_WORDS:
        return np.zeros(0, np.int64)
    runs = [words[i:len(words) - SEED_WORDS + 1 + i].astype(np.int64) for i in range(SEED_WORDS)]
    code, known = runs[0], runs[0] >= 0
    for run in runs[1:]:
        code, known = code * size + run, known & (run >= 0)
    return np.where(known, code, -1)


@dataclass
class ItemBlock:
    """Test items as word numbers, with the places of their rare word triples."""

    vocabulary: dict[bytes, int]
    items: list[np.ndarray]
    ids: list
    seeds: np.ndarray
    seed_item: np.ndarray
    seed_at: np.ndarray


def _number_items(rows: list) -> ItemBlock:
    """Items with all their triples as seeds."""
    vocabulary: dict[bytes, int] = {}
    items = [np.array([vocabulary.setdefault(w, len(vocabulary)) for w in plain_words(r["text"].encode())], np.int64)
             for r in rows]
    codes = [_codes(words, len(vocabulary)) for words in items]
    n = [len(c) for c in codes]
    seeds = np.concatenate([*codes, np.zeros(0, np.int64)])
    order = np.argsort(seeds, kind="stable")
    at = np.arange(len(seeds)) - np.repeat(starts_of(n)[:-1], n)
    return ItemBlock(vocabulary, items, [r["item_id"] for r in rows], seeds[order],
                     np.repeat(np.arange(len(items)), n)[order], at[order])


def _write_candidates(spark: SparkSession, documents: DataFrame, kind: str, block: ItemBlock) -> DataFrame:
    """Documents that hold any triple of an item, and how often every word of the items occurs in all documents.

    Both come from one reading of the documents and are written as one table. A row is
    either a document (doc_id, text, numbers) or a count (word, n), where word -1 stands for all others.
    """
    shared = spark.sparkContext.broadcast((block.vocabulary, np.unique(block.seeds)))

    def scan(frames):
        vocabulary, seeds = shared.value
        total = np.zeros(len(vocabulary) + 1, np.int64)
        for piece in slices(frames):
            texts = [plain_words(t) for t in piece["text"]]
            starts = starts_of([len(t) + 1 for t in texts])
            numbers = np.full(starts[-1], -1, np.int32)
            for start, words in zip(starts, texts):
                numbers[start:start + len(words)] = np.fromiter(
                    map(vocabulary.get, words, repeat(-1)), np.int32, len(words))
            total += np.bincount(numbers + 1, minlength=len(total))
            total[0] -= len(texts)
            codes = _codes(numbers, len(vocabulary))
            known = np.flatnonzero(codes >= 0)
            hits = known[np.isin(codes[known], seeds)]
            rows = np.unique(np.searchsorted(starts, hits, "right") - 1)
            found = piece.iloc[rows].assign(word=None, n=None)
            found.insert(2, "numbers", [numbers[starts[r]:starts[r + 1] - 1].tobytes() for r in rows])
            yield found
        at = np.flatnonzero(total)
        yield pd.DataFrame({"doc_id": None, "text": None, "numbers": None, "word": at - 1, "n": total[at]})

    path = work_dir(spark, "benchmark-candidates")
    documents.mapInPandas(scan, f"doc_id {kind}, text binary, numbers binary, word long, n long").write.parquet(path)
    return spark.read.parquet(path)


def _keep_rare_seeds(block: ItemBlock, counts: pd.DataFrame) -> ItemBlock:
    """Keep as seeds the triples that chance would not repeat.

    A triple is rare if its words, at their frequency in all documents, would meet
    less than once by chance. The rarest quarter of every STRETCH triples counts as rare in any
    case, so items of common words are found too, and so are copied parts of long
    items. How often the triple itself occurs plays no part: a passage that leaked
    thousands of times is as easy to find.
    """
    total = max(counts["n"].sum(), 1)
    share = np.full(len(block.vocabulary), 1 / total)
    known = counts[counts["word"] >= 0]
    share[known["word"].astype(int)] = known["n"] / total
    words = [block.items[i][at:at + SEED_WORDS] for i, at in zip(block.seed_item, block.seed_at)]
    expected = total * np.prod(share[np.array(words, np.int64).reshape(-1, SEED_WORDS)], axis=1)
    stretches = pd.Series(expected).groupby([block.seed_item, block.seed_at // STRETCH])
    rare = expected <= np.maximum(1.0, stretches.transform("quantile", 0.25).to_numpy())
    return ItemBlock(block.vocabulary, block.items, block.ids,
                     block.seeds[rare], block.seed_item[rare], block.seed_at[rare])


def _passages(block: ItemBlock, words: np.ndarray):
    """Item and range of words for every passage of a document that holds seeds of an item."""
    codes = _codes(words, len(block.vocabulary))
    first, last = np.searchsorted(block.seeds, codes), np.searchsorted(block.seeds, codes, "right")
    hits = np.flatnonzero((last > first) & (codes >= 0))
    if not len(hits):
        return
    n = last[hits] - first[hits]
    seed = np.repeat(first[hits] - starts_of(n)[:-1], n) + np.arange(n.sum())
    found = pd.DataFrame({"item": block.seed_item[seed], "begin": np.repeat(hits, n) - block.seed_at[seed]})
    for item, begins in found.groupby("item")["begin"]:
        length, begins = len(block.items[item]), np.sort(begins.to_numpy())
        margin = length // 2 + 1
        for run in np.split(begins, np.flatnonzero(np.diff(begins) > length) + 1):
            yield item, max(0, run[0] - margin), min(len(words), run[-1] + length + margin)


def find_contamination(spark: SparkSession, documents: DataFrame, items: DataFrame, min_similarity: float = 0.5,
                       min_copied: int = 30, block_words: int = 1_000_000) -> DataFrame:
    """Passages of ``documents`` (doc_id, text) that copy ``items`` (item_id, text), edited or not.

    Words are compared in lower case without punctuation. Rare word triples of the
    items mark passages of the documents. Each passage is aligned with its
    item, and the alignment's share of the item's full score is the similarity.
    Returns doc_id, item_id, similarity and ``first_word`` and ``n_words`` of the best
    passage, one row for each pair of at least ``min_similarity``. A part of a long item is
    reported at any similarity if it scores as much as ``min_copied`` equal words in a row.

    The first reading keeps the documents with any triple of an item, as word numbers in a written
    table; only those are searched. Items are sent to the tasks in blocks of at most about
    ``block_words`` words; a larger benchmark takes several readings. Items of fewer than three
    words, or null, match nothing. Repeated documents are each reported, repeated items once.
    """
    items = items.select("item_id", F.col("text").cast("string").alias("text")).filter(
        F.col("text").isNotNull()).distinct()
    size = items.agg(F.sum(F.length("text") / 5)).first()[0] or 0
    blocks = max(1, ceil(size / block_words))
    kind, item_kind = (t.schema[c].dataType.simpleString() for t, c in ((documents, "doc_id"), (items, "item_id")))
    texts = documents.select("doc_id", text_bytes())

    def search(number: int) -> DataFrame:
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).orderBy("item_id", "text").collect()
        every = _number_items(rows)
        candidates = _write_candidates(spark, texts, kind, every)
        counts = candidates.filter("word is not null").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
        shared = spark.sparkContext.broadcast(_keep_rare_seeds(every, counts))

        def align_passages(frames):
            block = shared.value
            for frame in frames:
                found = []
                for doc_id, text, numbers in zip(frame["doc_id"], frame["text"], frame["numbers"]):
                    own, best = np.frombuffer(numbers, np.int32), {}
                    for item, begin, end in _passages(block, own):
                        score, first, last = align(own[begin:end], block.items[item])
                        similarity, item_id = score / (MATCH * len(block.items[item])), block.ids[item]
                        if ((similarity >= min_similarity or score >= MATCH * min_copied)
                                and similarity > best.get(item_id, (0,))[0]):
                            best[item_id] = similarity, begin + first, begin + last - 1
                    if best:
                        place = np.flatnonzero([bool(plain_words(w)) for w in text.split()])
                        found += [(doc_id, item_id, similarity, place[first], place[last] - place[first] + 1)
                                  for item_id, (similarity, first, last) in best.items()]
                yield pd.DataFrame(found, columns=["doc_id", "item_id", "similarity", "first_word", "n_words"])

        return candidates.filter("word is null").select("doc_id", "text", "numbers").mapInPandas(
            align_passages, f"doc_id {kind}, item_id {item_kind}, similarity double, first_word long, n_words long")

    found = search(0)
    for number in range(1, blocks):
        found = found.union(search(number))
    return found
