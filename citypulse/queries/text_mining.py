"""Accident-report jobs over a folder of landed tables: each takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.operators.relational import top_n_per_group
from citypulse.plans import tagging, text_models, title_models
from citypulse.plans import text_mining as tm
from citypulse.session import work_dir
from citypulse.sources.sinks import overwrite_table, write_delimited
from citypulse.sources.tables import read_table


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accident_reports")


def _content(spark, data_dir):
    return tm.content_tokens(tm.tokenize(_reports(spark, data_dir)))


def _vocab(spark, data_dir):
    reports = _reports(spark, data_dir)
    n = tm.document_count(reports)
    return reports, tm.content_tokens(tm.tokenize(reports)), n


def normalize_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return tm.normalize_reports(_reports(spark, data_dir))


def tokenize_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return tm.tokenize(_reports(spark, data_dir))


def content_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return _content(spark, data_dir)


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return tm.stem_vocabulary(_content(spark, data_dir))


def stem_surface_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return tm.stem_surface_forms(_content(spark, data_dir))


def ngram_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    _, content, n = _vocab(spark, data_dir)
    return tm.ngram_vocabulary(content, n)


def report_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    _, content, n = _vocab(spark, data_dir)
    return tm.report_tfidf(content, tm.ngram_vocabulary(content, n), n)


def extract_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return tm.extract_labels(_reports(spark, data_dir))


def cause_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tm.cause_counts(tm.extract_labels(_reports(spark, data_dir)), tm.taxonomy(spark))


def count_victims(spark: SparkSession, data_dir: str) -> DataFrame:
    return tm.count_victims(_reports(spark, data_dir))


def extract_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return tm.extract_dates(_reports(spark, data_dir))


def accident_extractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victims, dates and cause per report, exported as one delimited file with a header."""
    ex = tm.accident_extractions(_reports(spark, data_dir))
    path = os.path.join(work_dir(spark, "accident_extractions"), "csv")
    write_delimited(ex, path)
    return spark.read.schema(ex.schema).option("header", True).csv(path)


def extraction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return tm.extraction_coverage(_reports(spark, data_dir))


def _tagged(spark, data_dir):
    reports = _reports(spark, data_dir)
    return reports, tagging.tag_tokens(reports, tagging.lexicon_table(spark))


def tag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tagged(spark, data_dir)[1]


def extract_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tagging.extract_causes(*_tagged(spark, data_dir))


def extract_occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    return tagging.extract_occupations(*_tagged(spark, data_dir))


def extract_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    return tagging.extract_activities(*_tagged(spark, data_dir))


def _vectors(spark, data_dir):
    reports, content, n = _vocab(spark, data_dir)
    return reports, _stored_vectors(spark, reports, content, tm.ngram_vocabulary(content, n), n)


def _stored_vectors(spark: SparkSession, *parts) -> DataFrame:
    """TF-IDF vectors, written once: models read them again and again."""
    path = os.path.join(work_dir(spark, "report_vectors"), "vectors")
    overwrite_table(text_models.tfidf_vectors(*parts), path)
    return spark.read.parquet(path)


def cluster_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    _, vectors = _vectors(spark, data_dir)
    return text_models.cluster_reports(vectors)


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    reports, vectors = _vectors(spark, data_dir)
    labels = tm.extract_labels(reports).select("case_id", F.col("cause").alias("label"))
    return text_models.silhouette(vectors, labels)


def cluster_top_terms(spark: SparkSession, data_dir: str, n_terms: int = 12) -> DataFrame:
    """Per cause, the heaviest terms by mean TF-IDF weight over the cause's reports."""
    reports, content, n = _vocab(spark, data_dir)
    weights = tm.report_tfidf(content, tm.ngram_vocabulary(content, n), n)
    labels = tm.extract_labels(reports).where(F.col("cause").isNotNull())
    return _top_terms(weights, labels, "cause", n_terms)


def _top_terms(weights: DataFrame, labels: DataFrame, group: str, n_terms: int = 12) -> DataFrame:
    sizes = labels.groupBy(group).agg(F.count(F.lit(1)).alias("size"))
    sums = weights.join(labels, ["case_id"]).groupBy(group, "term").agg(F.sum("weight").alias("w"))
    mean = sums.join(sizes, [group]).withColumn("mean_weight", F.col("w") / F.col("size"))
    top = top_n_per_group(mean, [group], [F.desc("mean_weight"), F.asc("term")], n_terms)
    return top.select(group, F.col("rank").cast("int"), "term", "mean_weight", "size")


def cluster_reports_lsa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eleven clusters of reports by their two-dimensional latent semantic vectors.

    Titles and clusters are exported as a delimited file; the mean silhouette and the
    twelve heaviest terms of each cluster are written beside it.
    """
    reports, content, n = _vocab(spark, data_dir)
    out, vocabulary = work_dir(spark, "lsa_clusters"), tm.ngram_vocabulary(content, n)
    overwrite_table(text_models.lsa_projection(_stored_vectors(spark, reports, content, vocabulary, n)),
                    os.path.join(out, "points"))
    points = VectorAssembler(inputCols=["dim_1", "dim_2"], outputCol="features").transform(
        spark.read.parquet(os.path.join(out, "points")))
    clusters = text_models.cluster_reports(points.select("case_id", "features"))
    overwrite_table(text_models.circle_silhouette(points, clusters), os.path.join(out, "silhouette"))
    overwrite_table(_top_terms(tm.report_tfidf(content, vocabulary, n), clusters, "cluster"), os.path.join(out, "terms"))
    titled = reports.select("case_id", "title").join(clusters, "case_id")
    write_delimited(titled, os.path.join(out, "clusters"))
    return titled


def lsa_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    _, vectors = _vectors(spark, data_dir)
    return text_models.lsa_projection(vectors)


def classify_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cause for every report (learned from titles where unlabelled), exported as a delimited file."""
    reports = _reports(spark, data_dir)
    labelled = title_models.classify_reports(reports, tm.extract_labels(reports), tm.taxonomy(spark))
    path = os.path.join(work_dir(spark, "classified_reports"), "csv")
    write_delimited(labelled, path)
    return spark.read.schema(labelled.schema).option("header", True).csv(path)


def check_cause_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every report's cause label from other reports, to find labels that may be wrong.

    Also writes the reports whose prediction differs as a review list, and the share
    of agreeing predictions for each cause.
    """
    reports = _reports(spark, data_dir)
    out = work_dir(spark, "cause_label_check")
    overwrite_table(title_models.check_labels(reports, tm.extract_labels(reports)), os.path.join(out, "predictions"))
    checked = spark.read.parquet(os.path.join(out, "predictions"))
    differs = checked.where(F.col("predicted") != F.col("cause"))
    write_delimited(differs.join(reports.select("case_id", "title"), ["case_id"]), os.path.join(out, "review"))
    overwrite_table(checked.groupBy("cause").agg(
        F.count(F.lit(1)).alias("reports"),
        F.avg((F.col("predicted") == F.col("cause")).cast("double")).alias("agreement")), os.path.join(out, "agreement"))
    return checked
