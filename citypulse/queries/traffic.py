"""Traffic jobs over a folder of landed tables: each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citypulse.plans import traffic
from citypulse.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "road_speeds"),
            read_table(spark, data_dir, "road_incidents"),
            read_table(spark, data_dir, "places"))


def congestion_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.congestion_context(*_inputs(spark, data_dir))


def congestion_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.congestion_layers(congestion_context(spark, data_dir))


def congestion_board(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.congestion_board(congestion_context(spark, data_dir))


def congestion_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.congestion_json(congestion_context(spark, data_dir))


def link_nearest_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    speeds, incidents, _ = _inputs(spark, data_dir)
    return traffic.link_nearest_incident(speeds, incidents)


def link_gantry_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    speeds, _, places = _inputs(spark, data_dir)
    return traffic.link_gantry_pairs(speeds, places)


def incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    speeds, incidents, _ = _inputs(spark, data_dir)
    return traffic.incident_impact(speeds, incidents)


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each arterial road link was congested, from its first slow reading until it cleared."""
    speeds, incidents, _ = _inputs(spark, data_dir)
    return traffic.congestion_episodes(speeds, incidents)
