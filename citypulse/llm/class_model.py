"""Class-based bigram language model with classes from exchange clustering."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm.words import WordTable, hash_words, run_sums, slices, starts_of, text_bytes
from citypulse.session import work_dir

#: Stands for the end of a text; no word is empty.
END = b""
ENDING_BYTES = 3
#: How often the words of a part of the vocabulary stand beside a class: one before, or one after if it is raised by
#: the number of classes. ``start`` is the class that the word has so far.
BESIDE = np.dtype([("word", np.int64), ("start", np.int16), ("beside", np.int16), ("n", np.int32)])
PARTS_LOG2 = 9


def _entropy(n: np.ndarray) -> np.ndarray:
    return n * np.log(np.maximum(n, 1))


def exchange_clusters(pairs: np.ndarray, classes: int, rounds: int = 10) -> np.ndarray:
    """Assign units to classes so that the class bigrams explain ``pairs`` best.

    ``pairs[i, j]`` counts unit j after unit i. Starting from units dealt out in turn,
    most frequent first, each unit moves to the class that raises the likelihood of
    the pairs most, over and over, until none moves or after ``rounds`` rounds.
    """
    units, order = len(pairs), np.argsort(-pairs.sum(axis=0), kind="stable")
    member = np.empty(units, np.int64)
    member[order] = np.arange(units) % classes
    one = np.eye(classes)[member]
    table = one.T @ pairs @ one
    every = np.arange(classes)
    for _ in range(rounds):
        moved = False
        for unit in order:
            own, self_pairs = member[unit], pairs[unit, unit]
            after = np.bincount(member, pairs[unit], classes)
            before = np.bincount(member, pairs[:, unit], classes)
            after[own] -= self_pairs
            before[own] -= self_pairs
            table[own] -= after
            table[:, own] -= before
            table[own, own] -= self_pairs
            rows = _entropy(table + after) - _entropy(table)
            columns = _entropy(table + before[:, None]) - _entropy(table)
            corner = table[every, every]
            gain = (rows.sum(axis=1) - rows[every, every] + columns.sum(axis=0) - columns[every, every]
                    + _entropy(corner + after + before + self_pairs) - _entropy(corner))
            for total, more in ((table.sum(axis=1), after.sum()), (table.sum(axis=0), before.sum())):
                gain -= _entropy(total + more + self_pairs) - _entropy(total)
            best = int(gain.argmax())
            if gain[best] <= gain[own] + 1e-6:
                best = own
            table[best] += after
            table[:, best] += before
            table[best, best] += self_pairs
            member[unit], moved = best, moved or best != own
        if not moved:
            break
    return member


def _follow(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smoothed probability of each column after each row, and that of each column alone."""
    share = (table.sum(axis=0) + 1) / (table.sum() + table.shape[1])
    return (table + 5 * share) / (table.sum(axis=1, keepdims=True) + 5), share


def choose_classes(beside: np.ndarray, table: np.ndarray, cells: int = 50_000) -> pd.DataFrame:
    """Find the class of each word that makes the classes beside it most likely; returns word, n and kind.

    ``beside`` has the dtype BESIDE, and ``table[i, j]`` counts class j after class i. It
    includes the words themselves, in their first classes, where they do not speak for
    themselves. About ``cells`` counts are compared at a time.
    """
    classes, size = len(table), table.sum(axis=0)
    near = np.hstack([table.T, table])
    (before, share_before), (after, share_after) = _follow(table.T), _follow(table)
    likely, share = np.log(np.hstack([before, after])), np.concatenate([share_before, share_after])
    words, first, at = np.unique(beside["word"], return_index=True, return_inverse=True)
    cell, at = np.unique(at * 2 * classes + beside["beside"], return_inverse=True)
    n, word, column = np.bincount(at, beside["n"]), cell // (2 * classes), cell % (2 * classes)
    start, starts = beside["start"][first].astype(np.int64), np.searchsorted(word, np.arange(len(words) + 1))
    total, kind, home, a = np.add.reduceat(n, starts[:-1]) / 2, start.copy(), start[word], 0
    others = np.maximum(near[home, column] - n, 0) + 5 * share[column]
    stay = np.log(others / (np.maximum(size[home] - total[word], 0) + 5))
    while a < len(words):
        b = max(a + 1, int(np.searchsorted(starts, starts[a] + cells, side="right")) - 1)
        part = slice(starts[a], starts[b])
        gain = likely[:, column[part]].T.copy()
        gain[np.arange(len(gain)), home[part]] = stay[part]
        gain = np.add.reduceat(gain * n[part, None], starts[a:b] - starts[a], axis=0)
        each, best = np.arange(b - a), gain.argmax(axis=1)
        kind[a:b] = np.where(gain[each, best] > gain[each, start[a:b]] + 1e-6, best, start[a:b])
        a = b
    return pd.DataFrame({"word": words, "n": total.astype(np.int64), "kind": kind})


@dataclass
class ClassModel:
    """A class bigram model in which every learned word has a class of its own.

    ``words`` (sorted hashes) are the most frequent words, with their ``counts``. ``kinds``
    has their classes and then, from the end backwards, those of the endings, which stand
    in for words that were never seen. ``gains[i, j]`` is the log probability of class j after
    class i, less the log size of class j.
    """

    words: np.ndarray
    counts: np.ndarray
    endings: int
    total: int
    distinct: int
    kinds: np.ndarray | None = None
    gains: np.ndarray | None = None

    def describe(self, words: list[bytes]) -> np.ndarray:
        """Place in ``words``, or -1 less the number of its ending, and hash of each word."""
        hashes = hash_words(words)
        code = -1 - _endings(words, self.endings)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            code = np.where(self.words[at] == hashes, at, code)
        return np.column_stack([code, hashes.view(np.int64)])

    def marked(self, codes: np.ndarray) -> np.ndarray:
        """Classes of words; -1 less the class of its ending for a word that the model does not carry."""
        kinds = self.kinds[codes]
        return np.where(codes < 0, -1 - kinds, kinds).astype(np.int8)

    def fit(self, table: np.ndarray, size: np.ndarray) -> None:
        """Smooth the transitions between classes, ``table``; ``size`` is what the words of a class share."""
        self.gains = np.log10(_follow(table)[0]) - np.log10(size)


def _endings(words: list[bytes], endings: int) -> np.ndarray:
    return (hash_words([w[-ENDING_BYTES:] for w in words]) % np.uint64(endings)).astype(np.int64)


def _tokens(frames, describe):
    """For pieces of a table: the piece, values of all tokens (end tokens included), and offsets."""
    table = WordTable(describe)
    for piece in slices(frames):
        words = [[*t.lower().split(), END] for t in piece["text"]]
        yield piece, table[[w for ws in words for w in ws]], starts_of([len(w) for w in words])


def _cut(values: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    return [values[a:b] for a, b in zip(starts, starts[1:])]


def _joined(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def _find_rare(texts: DataFrame, words: DataFrame, classes: int) -> DataFrame:
    """Look up the ``rare`` words of texts, those that the model does not carry, in the table of all words.

    Adds ``late`` (place among the text's rare words times ``classes``, plus class), ``more``
    (how many were found) and ``gain`` (the sum of the logs of their counts plus one).
    """
    found = (texts.select("row", F.posexplode("rare").alias("place", "word")).join(words, "word").groupBy("row").agg(
        F.collect_list(F.col("place").cast("long") * classes + F.col("kind")).alias("late"),
        F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("gain")))
    return texts.drop("rare").join(found, "row", "left")


def _all_kinds(frame: pd.DataFrame, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all tokens of texts from ``_find_rare``, and offsets."""
    kinds, starts = _joined(frame["kinds"], np.int8).astype(np.int64), starts_of(frame["kinds"].map(len))
    rare = np.flatnonzero(kinds < 0)
    kinds[rare] = -1 - kinds[rare]
    late = [np.zeros(0, np.int64) if x is None else x for x in frame["late"]]
    first, late = np.repeat(np.searchsorted(rare, starts[:-1]), [len(x) for x in late]), np.concatenate(late)
    kinds[rare[first + late // classes]] = late % classes
    return kinds, starts


def _count_pairs(tokens: np.ndarray, kinds: int) -> pd.DataFrame:
    """Count neighbours. Before a text's first token stands an end token: that of the text before, or the last."""
    n = np.bincount(np.roll(tokens, 1) * kinds + tokens, minlength=1)
    return pd.DataFrame({"pair": np.flatnonzero(n).astype(np.int32), "n": n[n > 0]})


def _collected(rows: DataFrame) -> pd.DataFrame:
    """``rows`` by way of Arrow: as Python objects, each row would take many times the memory."""
    return rows.toArrow().to_pandas()


def _pair_table(pairs: DataFrame, kinds: int) -> np.ndarray:
    found, table = _collected(pairs.groupBy("pair").agg(F.sum("n").alias("n"))), np.zeros(kinds * kinds)
    table[found["pair"]] = found["n"]
    return table.reshape(kinds, kinds)


def learn_classes(spark: SparkSession, documents: DataFrame, classes: int = 64, clustered_words: int = 1000,
                  endings: int = 250, counted_words: int = 300_000) -> tuple[ClassModel, DataFrame]:
    """Learn a class model from every text of ``documents``; returns it with a table of all words.

    Exchange clustering needs the pairs of all units at hand, so it starts from a bounded
    number: the ``clustered_words`` most frequent words, and the others by their last
    letters. Then each of the others moves from the class of its ending to the one that
    explains its own neighbours best, and transitions are counted between the classes that
    all words have in the end. The model carries the ``counted_words`` most frequent words; the
    table (word, n, kind) has all but the clustered ones. ``classes`` is at most 128.
    """
    texts = documents.select(text_bytes())

    def count(frames):
        for _, values, _ in _tokens(frames, lambda words: np.column_stack(
                [hash_words(words).view(np.int64), _endings(words, endings)])):
            word, first, n = np.unique(values[:, 0], return_index=True, return_counts=True)
            yield pd.DataFrame({"word": word, "ending": values[first, 1], "n": n})

    path = work_dir(spark, "word-counts")
    texts.mapInPandas(count, "word long, ending int, n long").groupBy("word", "ending").agg(
        F.sum("n").alias("n")).write.parquet(path)
    counts = spark.read.parquet(path)
    # The frequent words, by a threshold: sorting all words would send candidates of every task here.
    level = F.floor(F.log2("n") * 16)
    levels = counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).toPandas()
    lowest = levels["level"][levels["words"].cumsum() <= counted_words].min() if len(levels) else 0
    carried = level >= F.lit(float(lowest))
    top = _collected(counts.filter(carried)).sort_values(["n", "word"], ascending=[False, True])
    sums = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    own = min(clustered_words, len(top))
    unit = top["ending"].to_numpy(np.int64, copy=True)
    unit[:own] = endings + np.arange(own)
    hashes = top["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    model = ClassModel(hashes[order], top["n"].to_numpy()[order], endings, int(sums[0]), int(sums[1]))
    units, classes = endings + own, min(classes, endings + own)
    unit = np.concatenate([unit[order], np.arange(endings)[::-1]])
    shared = spark.sparkContext.broadcast((model, unit))

    def code(frames):
        row = TaskContext.get().partitionId() << 40
        for piece, values, starts in _tokens(frames, shared.value[0].describe):
            codes, rare = values[:, 0].astype(np.int32), np.flatnonzero(values[:, 0] < 0)
            yield pd.DataFrame({"row": row + np.arange(len(piece)), "codes": [x.tobytes() for x in _cut(codes, starts)],
                                "rare": _cut(values[rare, 1], np.searchsorted(rare, starts))})
            row += len(piece)

    path = work_dir(spark, "coded-texts")
    texts.mapInPandas(code, "row long, codes binary, rare array<long>").write.parquet(path)
    coded = spark.read.parquet(path)

    def pair(frames):
        for frame in slices(frames, "codes", 4_000_000):
            yield _count_pairs(shared.value[1][_joined(frame["codes"], np.int32)], units)

    pairs = _pair_table(coded.select("codes").mapInPandas(pair, "pair int, n long"), units)
    member = exchange_clusters(pairs, classes)
    one = np.eye(classes)[member]
    table = one.T @ pairs @ one

    def look_beside(frames):
        (m, units_of), shift = shared.value, np.uint64(64 - PARTS_LOG2)
        for frame in slices(frames, "codes", 4_000_000):
            codes = _joined(frame["codes"], np.int32).astype(np.int64)
            kinds = member[units_of[codes]]
            beside = np.stack([np.roll(kinds, 1), np.roll(kinds, -1) + classes])
            known = np.flatnonzero((codes >= 0) & (units_of[codes] < endings))
            cell, n = np.unique(codes[known] * 2 * classes + beside[:, known], return_counts=True)
            at, rare = cell // (2 * classes), np.flatnonzero(codes < 0)
            word = np.concatenate(list(frame["rare"])).astype(np.int64).view(np.uint64)
            order = np.argsort(word)
            rare, word = np.repeat(rare[order], 2), np.repeat(word[order], 2)
            for words, values in ((m.words[at], (member[units_of[at]], cell % (2 * classes), n)),
                                  (word, (kinds[rare], beside[:, rare[::2]].T.ravel(), 1))):
                found = np.empty(len(words), BESIDE)
                found["word"] = words.view(np.int64)
                found["start"], found["beside"], found["n"] = values
                part, first = np.unique(words >> shift, return_index=True)
                yield pd.DataFrame({"part": part.astype(np.int32),
                                    "found": [x.tobytes() for x in _cut(found, [*first, len(found)])]})

    def choose(part):
        return choose_classes(_joined(part["found"], BESIDE), table)

    path = work_dir(spark, "word-classes")
    coded.select("codes", "rare").mapInPandas(look_beside, "part int, found binary").groupBy("part").applyInPandas(
        choose, "word long, n long, kind int").write.parquet(path)
    words = spark.read.parquet(path)
    model.kinds = member[unit]
    moved = _collected(words.filter(carried).select("word", "kind"))
    model.kinds[np.searchsorted(model.words, moved["word"].to_numpy().view(np.uint64))] = moved["kind"]

    # Every word counts once more than it was seen, and so does one unseen word of each class.
    size = 1 + np.bincount(member[endings:], top["n"][:own] + 1, classes)
    sizes = words.groupBy("kind").agg(F.sum(F.col("n") + 1).alias("n")).toPandas()
    size[sizes["kind"]] += sizes["n"]
    final = spark.sparkContext.broadcast(model)

    def mark(frames):
        for frame in slices(frames, "codes", 4_000_000):
            kinds = final.value.marked(_joined(frame["codes"], np.int32))
            starts = starts_of(frame["codes"].map(len) // 4)
            yield pd.DataFrame({"row": frame["row"], "kinds": [x.tobytes() for x in _cut(kinds, starts)]})

    def follow(frames):
        for frame in slices(frames, "kinds"):
            yield _count_pairs(_all_kinds(frame, classes)[0], classes)

    marked = coded.select("row", "codes").mapInPandas(mark, "row long, kinds binary")
    found = _find_rare(coded.select("row", "rare"), words, classes).select("row", "late")
    model.fit(_pair_table(marked.join(found, "row").mapInPandas(follow, "pair int, n long"), classes), size)
    return model, words


def score_texts(spark: SparkSession, documents: DataFrame, model: ClassModel, words: DataFrame) -> DataFrame:
    """Log10 probability of every whole text of ``documents`` (doc_id, text) under a class model.

    A text is its words, with A-Z in lower case, and an end token. A word's probability is
    that of its class after the class before it, times its share of the class, where one
    unseen word counts as seen once; an unseen word is in the class of its ending. Returns
    doc_id, n_tokens, n_known (tokens seen in learning), base_score (each word on its own, by
    counts plus one) and score. A null text is empty: an end token. Repeated rows are each scored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    shared, classes = spark.sparkContext.broadcast(model), len(model.gains)

    def read(frames):
        m, row = shared.value, TaskContext.get().partitionId() << 40
        seen = np.append(np.log10(m.counts + 1), 0)
        for piece, values, starts in _tokens(frames, m.describe):
            codes, rare = values[:, 0], np.flatnonzero(values[:, 0] < 0)
            sums = run_sums(np.column_stack([seen[np.maximum(codes, -1)], codes >= 0]), starts)
            yield pd.DataFrame({
                "row": row + np.arange(len(piece)), "doc_id": piece["doc_id"].to_numpy(), "n_tokens": np.diff(starts),
                "n_known": sums[:, 1].astype(np.int64), "seen": sums[:, 0],
                "kinds": [x.tobytes() for x in _cut(m.marked(codes), starts)],
                "rare": _cut(values[rare, 1], np.searchsorted(rare, starts))})
            row += len(piece)

    path = work_dir(spark, "scores")
    documents.select("doc_id", text_bytes()).mapInPandas(
        read, f"row long, doc_id {kind}, n_tokens long, n_known long, seen double, kinds binary, "
              "rare array<long>").write.parquet(path)

    def follow(frames):
        for frame in slices(frames, "kinds"):
            kinds, starts = _all_kinds(frame, classes)
            sums = run_sums(shared.value.gains[np.roll(kinds, 1), kinds][:, None], starts)
            yield frame.drop(columns=["kinds", "late"]).assign(score=frame["seen"] + sums[:, 0])

    # Unseen words are not in the table and add nothing.
    scale = float(np.log10(model.total + model.distinct + 1))
    return _find_rare(spark.read.parquet(path), words, classes).select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (F.col("seen") + F.coalesce("gain", F.lit(0.0))).alias("seen"), "kinds", "late").mapInPandas(
        follow, f"doc_id {kind}, n_tokens long, n_known long, seen double, score double").select(
        "doc_id", "n_tokens", "n_known", (F.col("seen") - F.col("n_tokens") * scale).alias("base_score"), "score")
