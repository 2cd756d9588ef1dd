"""Transit jobs over a folder of landed tables: each takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from citypulse.plans import transit
from citypulse.session import work_dir
from citypulse.sources.feeds import (SCHEDULE_FIELDS, SPEED_FIELDS, announced_buses, listed_items,
                                     unreadable_arrivals, unreadable_lists)
from citypulse.sources.sinks import append_table, overwrite_table
from citypulse.sources.tables import read_table, scan_text


def _polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "arrival_polls")


def clean_arrival_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and type polls; write the quarantine and the typed table, return the latter."""
    raw = _polls(spark, data_dir)
    out = work_dir(spark, "clean_arrival_polls")
    overwrite_table(transit.quarantined_polls(raw), os.path.join(out, "quarantine"))
    typed_path = os.path.join(out, "polls")
    overwrite_table(transit.clean_arrival_polls(raw), typed_path)
    return spark.read.parquet(typed_path).select(*transit.CLEAN_COLUMNS)


def arrival_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    return transit.arrival_headways(transit.clean_arrival_polls(_polls(spark, data_dir)))


def bunching_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of polls whose first two buses arrive too close together, per band."""
    return transit.bunching_rate(arrival_headways(spark, data_dir))


def bunching_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return transit.bunching_report(bunching_rate(spark, data_dir))


def daily_service_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    return transit.daily_service_bunching(arrival_headways(spark, data_dir))


def excess_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much longer passengers wait for each service than its timetable promises, by day and band."""
    return transit.excess_wait(arrival_headways(spark, data_dir), read_table(spark, data_dir, "bus_schedules"))


def current_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return transit.current_schedule(read_table(spark, data_dir, "bus_schedules"))


def latest_bus_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return transit.latest_bus_positions(_polls(spark, data_dir))


def bunching_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live alert rule over all polls at once, to compare the live alerts with."""
    gaps = transit.gaps_in_minutes(transit.clean_arrival_polls(_polls(spark, data_dir)))
    validity = transit.schedule_validity(read_table(spark, data_dir, "bus_schedules"))
    return transit.bunching_alerts(gaps, validity).select(
        "poll_id", "service_no", "polled_at", "band", "limit_min", "gap_12_min", "gap_23_min", "alert_bus", "lat", "lon")


def load_arrival_responses(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Append every announced bus of the landed answers to the arrivals table below ``root``.

    Unreadable answers go to the quarantine beside it, as landed. Returns the rows of this load.
    """
    responses = read_table(spark, data_dir, "arrival_responses")
    root = root or work_dir(spark, "arrival_responses")
    append_table(unreadable_arrivals(responses), os.path.join(root, "quarantine"))
    batch = os.path.join(work_dir(spark, "arrival_batch"), "buses")
    overwrite_table(announced_buses(responses), batch)
    append_table(spark.read.parquet(batch), os.path.join(root, "arrivals"))
    return spark.read.parquet(batch)


def load_poll_archive(spark: SparkSession, archive: str, root: str | None = None) -> DataFrame:
    """Typed polls of the text files in ``archive``; lines of another shape go to a quarantine below ``root``."""
    lines = scan_text(spark, archive)
    overwrite_table(transit.misshapen_lines(lines),
                    os.path.join(root or work_dir(spark, "poll_archive"), "quarantine"))
    return transit.archived_polls(lines)


def _load_lists(spark: SparkSession, data_dir: str, name: str, fields: list, table: str, root: str | None) -> DataFrame:
    """Append the items of landed list answers to ``table`` below ``root``, and unreadable answers to its quarantine."""
    responses, root = read_table(spark, data_dir, name), root or work_dir(spark, name)
    append_table(unreadable_lists(responses), os.path.join(root, "quarantine"))
    batch = os.path.join(work_dir(spark, f"{table}_batch"), table)
    overwrite_table(listed_items(responses, fields), batch)
    append_table(spark.read.parquet(batch), os.path.join(root, table))
    return spark.read.parquet(batch)


def load_schedule_responses(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Timetable lines of the landed service lists: one for each service and direction of an answer."""
    return _load_lists(spark, data_dir, "schedule_responses", SCHEDULE_FIELDS, "schedule", root)


def load_speed_responses(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Speed readings of the landed road-speed answers: one for each road link of an answer."""
    return _load_lists(spark, data_dir, "speed_responses", SPEED_FIELDS, "road_speeds", root)


def schedule_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of unchanged frequencies of every bus service and direction."""
    return transit.timetable_periods(listed_items(read_table(spark, data_dir, "schedule_responses"), SCHEDULE_FIELDS))
