"""Writers: create-if-absent, overwrite, append, delimited export, partition backfill.

Every writer targets a path given by the caller. Merges never overwrite a
path that the plan being written reads from; they write a new snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_if_absent(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Create and fill the table only when it does not exist; a rerun changes nothing."""
    writer = df.write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the table's whole content (truncate and refill)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                 fmt: str = "parquet") -> None:
    writer = df.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Results as CSV or TSV with a header row (one folder of part files)."""
    df.write.mode("overwrite").option("header", True).option("sep", sep).csv(path)


def to_json_records(df: DataFrame, column: str = "record") -> DataFrame:
    """Each row as one JSON object text; null fields are kept as JSON null."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias(column))


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Dynamic partition overwrite: only partitions present in ``df`` are replaced."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def read_back(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)
