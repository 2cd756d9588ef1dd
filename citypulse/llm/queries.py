"""Corpus jobs over a folder of Parquet tables: each applies one operator to a whole table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm.archive import read_archive, write_archive
from citypulse.llm.byte_bpe import decoder, encode_documents, read_ranks
from citypulse.llm.centroids import cluster_vectors
from citypulse.llm.class_model import learn_classes, score_texts
from citypulse.llm.decontaminate import find_contamination
from citypulse.llm.infill import cut_infill, restore_infill
from citypulse.llm.language import identify_languages, learn_languages
from citypulse.llm.nearest import nearest_vectors
from citypulse.llm.packing import pack_pieces, token_pieces
from citypulse.llm.perspective import rotate_perspectives
from citypulse.llm.quality import score_quality, train_quality
from citypulse.llm.repeats import remove_repeats
from citypulse.llm.simhash import simhash_groups
from citypulse.llm.words import fold_of
from citypulse.session import work_dir
from citypulse.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public tokenizer's file, in ``folder`` or else in ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation rendered once per participant, with the spans to train on."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    documents = read_table(spark, data_dir, "documents")
    held_out = fold_of("doc_id", 5) == 0
    models = learn_languages(spark, documents.filter(~held_out))
    return identify_languages(spark, documents, models).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "cross_entropy", "accepted")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four fifths of them."""
    documents = read_table(spark, data_dir, "documents")
    held_out = fold_of("doc_id", 5) == 0
    labels = read_table(spark, data_dir, "labels").filter(~held_out).select(
        "doc_id", F.col("quality").alias("label"))
    weights = train_quality(documents.select("doc_id", "text").join(labels, "doc_id"))
    return score_quality(spark, documents, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    return simhash_groups(spark, read_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Length and digest of every document's byte-level BPE ids, and digest of the bytes decoded from them."""
    ranks = read_ranks(tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    ids = encode_documents(spark, read_table(spark, data_dir, "documents"), ranks)
    return ids.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decoder(spark, ranks)("ids"), 256).alias("decoded_sha256"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all embeddings."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(spark, vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, copied or edited."""
    return find_contamination(spark, read_table(spark, data_dir, "documents"),
                              read_table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat elsewhere, and the digest of what is left without them."""
    kept = remove_repeats(spark, read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a class model learned from six sevenths of them."""
    documents = read_table(spark, data_dir, "documents")
    held_out = fold_of("doc_id", 7) == 2
    model, counts = learn_classes(spark, documents.filter(~held_out))
    return score_texts(spark, documents, model, counts).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")


def token_archive(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as a token archive, and return place, length and checksum of each as read back."""
    path = work_dir(spark, "token-archive")
    write_archive(spark, read_table(spark, data_dir, "documents"),
                  tokenizer_file("word_bpe_49k.json", tokenizer_dir), path)
    return read_archive(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every document, or piece of a long one, in sequences of at most 4096 tokens."""
    pieces = token_pieces(spark, read_table(spark, data_dir, "documents"),
                          tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    return pack_pieces(spark, pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))).select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "sequence_id",
        F.col("offset").cast("long").alias("offset"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding, its squared distance to the centroid, and how far all vectors lie from theirs."""
    found, centroids = cluster_vectors(spark, read_table(spark, data_dir, "embeddings"))
    inertia = {r["cluster"]: r["inertia"] for r in
               found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = spark.createDataFrame(  # one row for each centroid
        [(i, inertia[i], sum(inertia.values()), digests[i]) for i in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def infill_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of the example and of the text rebuilt from it."""
    return cut_infill(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_infill(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
