"""Readers for the landed input tables and the raw text feeds."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed Parquet table of ``data_dir`` by name."""
    return spark.read.parquet(table_path(data_dir, name))


def all_text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def read_as_text(spark: SparkSession, data_dir: str, name: str,
                 columns: list[str]) -> DataFrame:
    """Read a raw table with a declared all-text schema (bulk-load semantics)."""
    return spark.read.schema(all_text_schema(columns)).parquet(table_path(data_dir, name))


def scan_csv(spark: SparkSession, path: str, schema: T.StructType,
             sep: str = ",") -> DataFrame:
    """Delimited files with a header row each; quoted fields may hold separators and line breaks.

    Empty fields are null, quoted or not. A file is read by one task, so large
    extracts should come in several.
    """
    rows = (spark.read.schema(schema).option("header", True).option("sep", sep).option("multiLine", True)
            .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE").csv(path))
    return rows.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType)
                         else F.col(f.name) for f in schema])


def scan_text(spark: SparkSession, glob: str) -> DataFrame:
    """Every line of the matching text files with its file path."""
    return (spark.read.text(glob)
            .select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line")))


def scan_text_numbered(spark: SparkSession, glob: str) -> DataFrame:
    """Lines with their 1-based number inside each file.

    Each file is read whole (``wholetext``) so numbering needs no global
    ordering; a single file must fit in one task, which holds for rolled logs.
    """
    whole = spark.read.option("wholetext", True).text(glob).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value"))
    lines = whole.select("file_path", F.posexplode(F.split(F.col("value"), "\r?\n")).alias("pos", "line"))
    return lines.select("file_path", (F.col("pos") + 1).cast("long").alias("line_no"), "line")
