"""A training corpus from raw documents: language, copies, repeats, benchmark leaks, token ids.

``run(spark, data_dir)`` applies the stages to the table ``documents``. Each takes the
documents that the one before has kept, and returns a table with the same columns;
the last returns token ids. Between stages the table is written as Parquet in the
session's shared folder, so that a lost executor costs at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm.byte_bpe import encode_documents, read_ranks
from citypulse.llm.decontaminate import find_contamination
from citypulse.llm.language import identify_languages, learn_languages
from citypulse.llm.queries import tokenizer_file
from citypulse.llm.repeats import remove_repeats
from citypulse.llm.simhash import simhash_groups
from citypulse.session import work_dir
from citypulse.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in none of the languages that the labelled ones are written in."""
    models = learn_languages(spark, docs)
    accepted = identify_languages(spark, docs, models).filter("accepted").select("doc_id")
    return docs.join(accepted, "doc_id", "left_semi")


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every group of near copies, once if its row is repeated."""
    first = simhash_groups(spark, docs).filter("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that several documents share from all of them."""
    kept = remove_repeats(spark, docs).filter("n_removed > 0").select("doc_id", F.col("text").alias("left_over"))
    text = F.coalesce("left_over", "text")
    return docs.join(kept, "doc_id", "left").select(
        *[text.alias(c) if c == "text" else F.length(text).cast("long").alias(c) if c == "n_chars" else F.col(c)
          for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item, copied or edited."""
    leaks = find_contamination(spark, docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti")


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document that is left."""
    return encode_documents(spark, docs, read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_copy),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE encoding and decoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of ``data_dir``; returns doc_id and token ids."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, "corpus-" + "-".join(name.lower().split()))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
