"""Live hourly request counts from access-log lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citypulse.plans import logs

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
SLOW_SECONDS = 25


def ntz_to_instant(ts: Column) -> Column:
    """Read a wall-clock ``timestamp_ntz`` as the same clock time in UTC (zone-independent)."""
    micros = F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), ts)
    return F.timestamp_micros(micros)


def instant_to_ntz(ts: Column) -> Column:
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(EPOCH_NTZ))


def stream_hourly_stats(lines: DataFrame, sink: str, checkpoint: str, delay: str = "10 minutes",
                        trigger: dict | None = None) -> StreamingQuery:
    """Append one row per hour once the watermark (latest time minus ``delay``) passes its end.

    Repeated lines are dropped within the watermark; a closed hour is never
    revisited, so lines arriving later than the delay are not counted.
    """
    parsed = logs.access_records(lines).where(F.col("failure").isNull())
    timed = parsed.withColumn("event_time", ntz_to_instant(F.col("ts"))).withWatermark("event_time", delay)
    unique = timed.dropDuplicatesWithinWatermark(["file_path", "line_no"])
    hourly = unique.groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("seconds") > SLOW_SECONDS).alias("slow"))
    out = hourly.select(instant_to_ntz(F.col("w.start")).alias("hour"), "requests", "slow")
    return (out.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
            .start(sink))
