"""Live transit streams: landing the poll feed, headways and bunching alerts.

Each stream applies the same transforms as its batch twin in
``citypulse.plans.transit`` to every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citypulse.plans import transit
from citypulse.sources.streams import keyed_batch_writer


def poll_date() -> F.Column:
    """Date from the first 10 characters of polled_at; null when not a valid yyyy-MM-dd."""
    head = F.substring("polled_at", 1, 10)
    parsed = F.try_to_timestamp(head, F.lit("yyyy-MM-dd"))
    return F.when(F.date_format(parsed, "yyyy-MM-dd") == head, F.to_date(parsed))


def land_arrival_polls(stream: DataFrame, archive: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Append every landed poll, unchanged, to a poll_date-partitioned archive.

    The file sink with a checkpoint commits each micro-batch exactly once, so
    a restart neither loses nor repeats rows.
    """
    rows = stream.withColumn("poll_date", poll_date())
    return (rows.writeStream.format("parquet").outputMode("append").partitionBy("poll_date")
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
            .start(archive))


def _with_dates(df: DataFrame) -> DataFrame:
    return df.withColumn("poll_date", F.to_date("polled_at"))


def headway_rows(batch: DataFrame) -> DataFrame:
    clean = transit.clean_polls_rows(transit.validate_polls(batch))
    g = transit.gaps_in_minutes(clean)
    return _with_dates(g.select("poll_id", "service_no", "polled_at", "gap_12_min", "gap_23_min"))


def stream_headways(stream: DataFrame, sink: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Gaps in minutes for every well-formed poll, each poll_id written once."""
    writer = keyed_batch_writer(sink, ["poll_id"], "poll_date", headway_rows)
    return (stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def stream_bunching_alerts(spark: SparkSession, stream: DataFrame, schedule_path: str, sink: str,
                           checkpoint: str, factor: int = 10,
                           trigger: dict | None = None) -> StreamingQuery:
    """Alerts for polls closer than ``factor`` x the scheduled minimum frequency.

    The schedule table is read again in every micro-batch, so new schedule
    lines are used without a restart.
    """
    def gaps(batch: DataFrame) -> DataFrame:
        clean = transit.clean_polls_rows(transit.validate_polls(batch))
        return _with_dates(transit.gaps_in_minutes(clean).select(
            "poll_id", "service_no", "polled_at", "gap_12_min", "gap_23_min", "lat_1", "lon_1", "lat_3", "lon_3"))

    def alerts(polls: DataFrame) -> DataFrame:
        validity = transit.schedule_validity(spark.read.parquet(schedule_path))
        return _with_dates(transit.bunching_alerts(polls.drop("poll_date"), validity, factor))
    writer = keyed_batch_writer(sink, ["poll_id"], "poll_date", gaps, alerts)
    return (stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
