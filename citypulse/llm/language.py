"""Language identification with interpolated Kneser-Ney character models."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm.words import WordTable, run_sums, slices, starts_of

UNDETERMINED = "und"
LETTERS = re.compile(r"[^\W\d_]+")
START, END = "\x02", "\x03"
MIX = np.uint64(0x9E3779B97F4A7C15)


def _hashes(codes: np.ndarray) -> np.ndarray:
    """One 64-bit hash per row of character codes."""
    out = np.full(len(codes), codes.shape[1] + 1, np.uint64)
    for column in codes.T:
        out = (out ^ column.astype(np.uint64)) * MIX
        out ^= out >> np.uint64(29)
    return out


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``wanted`` in the sorted ``keys``, and which of them are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class CharacterModel:
    """Interpolated Kneser-Ney probabilities of one language's character n-grams.

    Every order keeps two sorted hash arrays: its n-grams with their discounted
    share, and their contexts with the weight given to the next lower order.
    Orders below the highest count in how many contexts an n-gram occurs.
    """

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        self.floor = 1.0 / (len(np.unique(codes[:, -1])) + 1)
        self.levels: list[tuple[np.ndarray, ...]] = []
        counts = counts.astype(float)
        while codes.shape[1]:
            ones, twos = (counts == 1).sum(), (counts == 2).sum()
            discount = min(max(ones / max(ones + 2 * twos, 1), 0.1), 0.9)
            contexts, group = np.unique(_hashes(codes[:, :-1]), return_inverse=True)
            total, kinds = np.bincount(group, counts), np.bincount(group)
            grams = _hashes(codes)
            order = np.argsort(grams)
            self.levels.append((grams[order], ((counts - discount) / total[group])[order],
                                contexts, discount * kinds / total))
            _, first, counts = np.unique(_hashes(codes[:, 1:]), return_index=True, return_counts=True)
            codes, counts = codes[first, 1:], counts.astype(float)
        self.levels.reverse()

    def log_probability(self, codes: np.ndarray) -> np.ndarray:
        """Log probability of each row's last character after those before it."""
        p, width = np.full(len(codes), self.floor), codes.shape[1]
        for k, (grams, shares, contexts, weights) in enumerate(self.levels, 1):
            at, known = _find(contexts, _hashes(codes[:, width - k:-1]))
            p = np.where(known, weights[at] * p, p)
            at, known = _find(grams, _hashes(codes[:, width - k:]))
            p = p + np.where(known, shares[at], 0.0)
        return np.log(p)


@dataclass
class LanguageModels:
    """Character models of several languages, with the highest order tabulated for all.

    ``usual`` and ``slack`` calibrate rejection: the mean cross-entropy of a
    language's own documents, and how far above it a document may lie.
    """

    order: int
    models: dict[str, CharacterModel]
    keys: np.ndarray
    table: np.ndarray
    usual: dict[str, float] = field(default_factory=dict)
    slack: dict[str, float] = field(default_factory=dict)

    @classmethod
    def build(cls, grams: pd.DataFrame, order: int) -> LanguageModels:
        """``grams``: lang, gram (``order`` characters) and n."""
        codes = np.frombuffer("".join(grams["gram"]).encode("utf-32-le"), np.uint32).reshape(-1, order)
        models = {lang: CharacterModel(codes[at], grams["n"].to_numpy()[at])
                  for lang, at in sorted(grams.groupby("lang").indices.items())}
        keys, first = np.unique(_hashes(codes), return_index=True)
        table = np.stack([m.log_probability(codes[first]) for m in models.values()], axis=1) \
            if models else np.zeros((0, 0))
        return cls(order, models, keys, table)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word under each language, then its length with the end mark."""
        pad = START * (self.order - 1)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        codes = np.frombuffer("".join(pad + w + END for w in words).encode("utf-32-le"), np.uint32)
        if not len(words):
            return np.zeros((0, len(self.models) + 1))
        windows = np.lib.stride_tricks.sliding_window_view(codes, self.order)
        starts = starts_of(lengths)
        first = np.arange(len(words)) * (self.order - 1)
        windows = windows[np.arange(starts[-1]) + np.repeat(first, lengths)]
        at, known = _find(self.keys, _hashes(windows))
        scores = self.table[at]
        if not known.all():
            rest = windows[~known]
            scores[~known] = np.stack([m.log_probability(rest) for m in self.models.values()], axis=1)
        return np.column_stack([run_sums(scores, starts), lengths])


def _words(text: str | None) -> list[str]:
    return LETTERS.findall(text.lower()) if text else []


def _cross_entropies(models: LanguageModels, frames):
    """For pieces of a table: the piece, cross-entropy per language, and letters per document."""
    table = WordTable(models.word_scores)
    for piece in slices(frames):
        words = [_words(t) for t in piece["text"]]
        starts = starts_of([len(w) for w in words])
        sums = run_sums(table[[w for ws in words for w in ws]], starts)
        letters = sums[:, -1]
        yield piece, -sums[:, :-1] / np.maximum(letters, 1)[:, None], letters


def _damping(letters):
    """Short texts vary more, so their excess counts for less."""
    return np.sqrt(np.minimum(letters, 200) / 200)


def learn_languages(spark: SparkSession, labelled: DataFrame, order: int = 5,
                    sample_documents: int = 3000, rejected_share: float = 0.001) -> LanguageModels:
    """Learn one character model per language from ``labelled`` (doc_id, text, lang).

    Each language is learned from about ``sample_documents`` documents, chosen by
    a hash of doc_id; with fewer, from all. That bounds the n-grams, which are
    counted by Spark and gathered here. Rejection is calibrated on the same
    documents: ``slack`` is one and a half times the excess over the language's
    usual cross-entropy that ``rejected_share`` of them exceed, plus 0.2.
    """
    rows = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModels(order, {}, np.zeros(0, np.uint64), np.zeros((0, 0)))
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, sample_documents / n)])
    sample = rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < shares[F.col("lang")] * (1 << 20))
    sample = sample.select("lang", "text")

    def count(frames):
        for piece in slices(frames):
            for lang, texts in piece.groupby("lang")["text"]:
                words = pd.Series([w for t in texts for w in _words(t)], dtype=object).value_counts()
                yield pd.DataFrame({"lang": lang, "word": words.index, "n": words.to_numpy()})

    words = (sample.mapInPandas(count, "lang string, word string, n long")
             .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    padded = F.concat(F.lit(START * (order - 1)), "word", F.lit(END))
    grams = (words.select("lang", "n", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("word") + 1), lambda i: F.substr(padded, i, F.lit(order)))).alias("gram"))
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    models = LanguageModels.build(grams, order)
    known, shared = list(models.models), spark.sparkContext.broadcast(models)

    def measure(frames):
        for piece, entropy, letters in _cross_entropies(shared.value, frames):
            own = entropy[np.arange(len(piece)), [known.index(x) for x in piece["lang"]]]
            yield pd.DataFrame({"lang": piece["lang"], "entropy": own, "letters": letters})[letters > 0]

    measured = sample.filter(F.col("lang").isin(known)).mapInPandas(
        measure, "lang string, entropy double, letters double").toPandas()
    for lang, part in measured.groupby("lang"):
        usual = float(np.average(part["entropy"], weights=part["letters"]))
        excess = (part["entropy"] - usual) * _damping(part["letters"])
        models.usual[lang] = usual
        models.slack[lang] = 1.5 * max(float(excess.quantile(1 - rejected_share)), 0.0) + 0.2
    return models


def identify_languages(spark: SparkSession, documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Predict the language of every whole text of ``documents`` (doc_id, text).

    Returns doc_id, ``lang_pred`` (the language with the lowest cross-entropy per
    letter, ties to the first name; ``und`` if the text is null or has no letter,
    or if no language was learned), ``score`` (0 to 1, that language's share of
    the evidence), ``cross_entropy`` and ``accepted``: false for ``und`` and for
    texts that lie further above their language's usual cross-entropy than
    calibration allows. Repeated rows are each answered.
    """
    names = np.array([*models.models, UNDETERMINED], dtype=object)
    shared = spark.sparkContext.broadcast(models)

    def predict(frames):
        m = shared.value
        usual = np.array([m.usual.get(n, np.inf) for n in names[:-1]])
        slack = np.array([m.slack.get(n, 0.0) for n in names[:-1]])
        for piece, entropy, letters in _cross_entropies(m, frames):
            best = entropy.argmin(axis=1)
            low = entropy[np.arange(len(piece)), best]
            odds = np.exp(-(entropy - low[:, None]) * np.minimum(letters, 30)[:, None])
            excess = (low - usual[best]) * _damping(letters)
            some = letters > 0
            yield pd.DataFrame({
                "doc_id": piece["doc_id"], "lang_pred": names[np.where(some, best, len(names) - 1)],
                "score": np.where(some, 1 / odds.sum(axis=1), 0.0),
                "cross_entropy": np.where(some, low, np.nan), "accepted": some & (excess <= slack[best])})

    if not models.models:
        return documents.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"),
                                F.lit(None).cast("double").alias("cross_entropy"), F.lit(False).alias("accepted"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInPandas(
        predict, f"doc_id {kind}, lang_pred string, score double, cross_entropy double, accepted boolean")
