"""Streaming jobs run to completion over the landed tables: each takes (spark, data_dir).

Each job starts its stream with an ``availableNow`` trigger on a table of
``data_dir``, waits until the input is drained, and returns the sink read
back. Sinks and checkpoints live under a fresh folder of the shared root.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.session import work_dir
from citypulse.sources.streams import run_available, stream_files
from citypulse.sources.tables import read_table, table_path
from citypulse.streaming import logs as log_streams
from citypulse.streaming import traffic as traffic_streams
from citypulse.streaming import transit as transit_streams

POLL_COLUMNS = ["poll_id", "polled_at", "stop_id", "service_no", "status", "operator", "origin_id",
                "terminal_id"] + [f"{f}_{k}" for k in (1, 2, 3)
                                  for f in ("eta", "lat", "lon", "visit", "load", "feature")]


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    schema = read_table(spark, data_dir, name).schema
    return stream_files(spark, table_path(data_dir, name), schema)


def land_arrival_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "poll_archive")
    archive = os.path.join(root, "archive")
    run_available(transit_streams.land_arrival_polls(
        _stream(spark, data_dir, "arrival_polls"), archive, os.path.join(root, "checkpoint")))
    return spark.read.parquet(archive).select(*POLL_COLUMNS, "poll_date")


def stream_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "headway_stream")
    sink = os.path.join(root, "sink")
    run_available(transit_streams.stream_headways(
        _stream(spark, data_dir, "arrival_polls"), sink, os.path.join(root, "checkpoint")))
    return spark.read.parquet(sink).select("poll_id", "service_no", "polled_at", "gap_12_min",
                                           "gap_23_min")


def stream_bunching_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "alert_stream")
    sink = os.path.join(root, "sink")
    run_available(transit_streams.stream_bunching_alerts(
        spark, _stream(spark, data_dir, "arrival_polls"), table_path(data_dir, "bus_schedules"),
        sink, os.path.join(root, "checkpoint")))
    return spark.read.parquet(sink).select(
        "poll_id", "service_no", "polled_at", "band", "limit_min", "gap_12_min", "gap_23_min",
        "alert_bus", "lat", "lon")


def stream_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "congestion_stream")
    table = os.path.join(root, "table")
    run_available(traffic_streams.stream_congestion(
        spark, _stream(spark, data_dir, "road_speeds"), table_path(data_dir, "road_incidents"),
        table_path(data_dir, "places"), table, os.path.join(root, "feed"),
        os.path.join(root, "checkpoint")))
    return spark.read.parquet(table).select(*traffic_streams.STREAM_COLUMNS)


def stream_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "hourly_stream")
    sink = os.path.join(root, "sink")
    run_available(log_streams.stream_hourly_stats(
        _stream(spark, data_dir, "log_lines"), sink, os.path.join(root, "checkpoint")))
    return spark.read.parquet(sink).select("hour", "requests", "slow")
