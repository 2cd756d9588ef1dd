"""Text-quality classifier: hashed word n-grams, logistic regression, FTRL updates."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm.words import WordTable, run_sums, slices, starts_of

TOKENS = re.compile(r"\w+|[^\w\s]+")
SEED = np.uint64(0x9E3779B97F4A7C15)
SAME = np.uint64(0xD6E8FEB86659FD93)


def _shape(token: str) -> str:
    if token.isdigit():
        return "0"
    if not token[0].isalnum():
        return token[:4]
    return "A" if token.isupper() else "Aa" if token[0].isupper() else "a"


def _describe(tokens: list[str]) -> np.ndarray:
    """Hashes of a token's lower-case form and of its shape."""
    from xxhash import xxh64_intdigest as digest

    values = [(digest(t.lower()), digest(_shape(t), 1)) for t in tokens]
    return np.array(values, np.uint64).reshape(-1, 2)


def features(table: WordTable, texts: list[str | None], bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse rows of the texts: offsets, feature numbers and values.

    Features are words, word pairs, and triples of word shapes (upper case,
    punctuation, number ...); a word that repeats the one before it counts as
    "same word". Values are a feature's share of the text, scaled to unit length.
    """
    tokens = [TOKENS.findall(t) if t else [] for t in texts]
    starts = starts_of([len(t) for t in tokens])
    values = table[[t for ts in tokens for t in ts]]
    row = np.repeat(np.arange(len(texts)), np.diff(starts))
    word, shape = values[:, 0], values[:, 1]
    pair = np.flatnonzero(row[1:] == row[:-1]) + 1
    triple = np.flatnonzero(row[2:] == row[:-2]) + 2
    same = word[pair] == word[pair - 1]
    pairs = np.where(same, SAME, (word[pair - 1] * SEED) ^ word[pair])
    shapes = ((shape[triple - 2] * SEED ^ shape[triple - 1]) * SEED) ^ shape[triple]
    found = np.concatenate([word, pairs, shapes]) * SEED >> np.uint64(64 - bits)
    key = (np.concatenate([row, row[pair], row[triple]]) << bits) | found.astype(np.int64)
    key, n = np.unique(key, return_counts=True)
    rows, weight = key >> bits, np.sqrt(n)
    starts = np.searchsorted(rows, np.arange(len(texts) + 1))
    norm = np.sqrt(run_sums(n.astype(float), starts))
    return starts, key & ((1 << bits) - 1), weight / norm[rows]


def _fit(texts: list[str], labels: np.ndarray, bits: int, epochs: int,
         alpha: float, beta: float, l1: float, l2: float) -> np.ndarray:
    """FTRL-proximal: one update per document; the last weight is the intercept."""
    z, n = np.zeros((1 << bits) + 1), np.zeros((1 << bits) + 1)
    starts, index, value = features(WordTable(_describe), texts, bits)

    def weights(i):
        return np.where(np.abs(z[i]) <= l1, 0.0,
                        -(z[i] - np.sign(z[i]) * l1) / ((beta + np.sqrt(n[i])) / alpha + l2))

    for epoch in range(epochs):
        for d in np.random.default_rng(epoch).permutation(len(labels)):
            i = np.append(index[starts[d]:starts[d + 1]], 1 << bits)
            x = np.append(value[starts[d]:starts[d + 1]], 1.0)
            w = weights(i)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - labels[d]) * x
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
            n[i] += g * g
    return weights(np.arange(len(z)))


def train_quality(labelled: DataFrame, sample_documents: int = 6000, sample_chars: int = 20_000_000,
                  bits: int = 18, epochs: int = 3, alpha: float = 0.3, beta: float = 1.0,
                  l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Fit weights on ``labelled`` (doc_id, text, label 0 or 1).

    FTRL updates are sequential, so one task fits the model on a bounded sample:
    about ``sample_documents`` labelled documents chosen by a hash of doc_id,
    in that order, without those that would take the sample beyond ``sample_chars``
    characters in all. Rows with a null
    label are left out and a null text is empty. Without rows, all weights are zero.
    """
    rows = labelled.filter(F.col("label").isNotNull()).select(
        F.xxhash64("doc_id").alias("key"), F.coalesce("text", F.lit("")).alias("text"),
        F.col("label").cast("double").alias("label"))
    share = sample_documents / max(rows.count(), 1)
    rows = rows.filter(F.pmod("key", F.lit(1 << 20)) < share * (1 << 20))

    def fit(frames):
        texts, labels, size = [], [], 0
        for frame in frames:
            for text, label in zip(frame["text"], frame["label"]):
                if size + len(text) <= sample_chars:
                    size += len(text)
                    texts.append(text)
                    labels.append(label)
        weights = _fit(texts, np.array(labels), bits, epochs, alpha, beta, l1, l2)
        yield pd.DataFrame({"weights": [weights.astype(np.float32).tobytes()]})

    fitted = (rows.repartition(1).sortWithinPartitions("key", "text")
              .mapInPandas(fit, "weights binary").collect())
    return np.frombuffer(fitted[0]["weights"], np.float32) if fitted \
        else np.zeros((1 << bits) + 1, np.float32)


def score_quality(spark: SparkSession, documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Probability (0 to 1) of label 1 for every whole text of ``documents`` (doc_id, text).

    A null or empty text gets the score of the intercept alone; repeated rows are
    each scored.
    """
    shared, bits = spark.sparkContext.broadcast(weights), len(weights).bit_length() - 1

    def score(frames):
        w, table = shared.value.astype(float), WordTable(_describe)
        for piece in slices(frames):
            starts, index, value = features(table, list(piece["text"]), bits)
            total = run_sums(w[index] * value, starts) + w[-1]
            yield pd.DataFrame({"doc_id": piece["doc_id"], "score": 1 / (1 + np.exp(-np.clip(total, -35, 35)))})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInPandas(
        score, f"doc_id {kind}, score double")
