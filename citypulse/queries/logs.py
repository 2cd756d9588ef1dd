"""Log-analytics jobs over a folder of landed tables: each takes (spark, data_dir)."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.plans import logs
from citypulse.session import work_dir
from citypulse.sources.sinks import overwrite_partitions, overwrite_table
from citypulse.sources.tables import read_table

BACKFILL_START = dt.date(2026, 3, 10)
BACKFILL_END = dt.date(2026, 3, 12)


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse access lines; quarantine failures; write records partitioned by date."""
    lines = _logs(spark, data_dir)
    out = work_dir(spark, "access_log")
    overwrite_table(logs.access_quarantine(lines), os.path.join(out, "quarantine"))
    path = os.path.join(out, "records")
    overwrite_table(logs.parse_access_log(lines).withColumn("date", F.to_date("ts")), path, ["date"])
    return spark.read.parquet(path).select("file_path", "line_no", "host", "ts", "url", "status",
                                           "seconds")


def hourly_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.hourly_latency_report(_logs(spark, data_dir))


def hourly_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.hourly_latency_quantiles(_logs(spark, data_dir))


def hourly_timeout_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.hourly_timeout_rate(_logs(spark, data_dir))


def route_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy lines into marker extracts, one folder per extract, partitioned by date."""
    routed = logs.route_log_lines(_logs(spark, data_dir))
    path = os.path.join(work_dir(spark, "log_extracts"), "extracts")
    overwrite_table(routed.withColumn("date", F.to_date("hour")), path, ["extract", "date"])
    return spark.read.parquet(path).select("extract", "file_path", "line_no", "hour", "line")


def hourly_signal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.hourly_signal_counts(_logs(spark, data_dir))


def server_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.server_health(_logs(spark, data_dir))


def hourly_resource_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.hourly_resource_means(_logs(spark, data_dir))


def disk_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.disk_usage_report(_logs(spark, data_dir))


def replace_dates(rows: DataFrame, path: str, start: dt.date, end: dt.date) -> None:
    """Make the date partitions of [start, end] in the table at ``path`` hold exactly ``rows``.

    Dates without rows are emptied, which a dynamic partition overwrite alone would not do.
    """
    overwrite_partitions(rows, path, ["date"])
    filled = {r["date"] for r in rows.select("date").distinct().collect()}
    for day in (start + dt.timedelta(days=n) for n in range((end - start).days + 1)):
        if day not in filled:
            overwrite_table(rows.drop("date").limit(0), os.path.join(path, f"date={day}"))


def backfill_log_partitions(spark: SparkSession, data_dir: str,
                            start: dt.date = BACKFILL_START, end: dt.date = BACKFILL_END) -> DataFrame:
    """Rewrite the date partitions of [start, end] of a parsed access-log table in one job.

    The target first holds a full load; the backfill then replaces the range's
    partitions and leaves all others untouched.
    """
    cols = ["file_path", "line_no", "ts", "url", "seconds", "date"]
    parsed = logs.parse_access_log(_logs(spark, data_dir)).withColumn("date", F.to_date("ts"))
    path = os.path.join(work_dir(spark, "access_backfill"), "records")
    overwrite_table(parsed.select(*cols), path, ["date"])
    in_range = parsed.where(F.col("date").between(F.lit(start), F.lit(end))).select(*cols)
    replace_dates(in_range, path, start, end)
    table = spark.read.parquet(path)
    return table.where(F.col("date").between(F.lit(start), F.lit(end))).select(*cols)


def hourly_operations_board(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.hourly_operations_board(_logs(spark, data_dir))
