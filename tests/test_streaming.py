import datetime as dt
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from citypulse.plans import logs, transit
from citypulse.queries.streams import stream_bunching_alerts
from citypulse.sources.streams import run_available, stream_files
from citypulse.sources.tables import read_table
from citypulse.streaming import logs as log_streams
from citypulse.streaming import transit as transit_streams


def _landing(spark, small_dir, parts):
    """Split the poll table into ``parts`` files in a fresh landing folder; returns (folder, files)."""
    polls = read_table(spark, small_dir, "arrival_polls")
    root = tempfile.mkdtemp(prefix="citypulse-stream-")
    chunks = polls.withColumn("_part", F.pmod(F.col("poll_id"), F.lit(parts)))
    staging = os.path.join(root, "staging")
    chunks.write.partitionBy("_part").parquet(staging)
    return root, polls, staging


def _land(spark, root, staging, part, schema):
    df = spark.read.parquet(os.path.join(staging, f"_part={part}"))
    df.select(*schema.fieldNames()).coalesce(1).write.mode("append").parquet(os.path.join(root, "landing"))


def test_headways_stream_equals_batch_across_restart(spark, small_dir):
    root, polls, staging = _landing(spark, small_dir, 3)
    schema = polls.schema
    sink, ck = os.path.join(root, "sink"), os.path.join(root, "ck")
    for part in (0, 1):
        _land(spark, root, staging, part, schema)
    run_available(transit_streams.stream_headways(stream_files(spark, os.path.join(root, "landing"), schema),
                                                  sink, ck))
    _land(spark, root, staging, 2, schema)
    _land(spark, root, staging, 0, schema)      # a redelivered file
    run_available(transit_streams.stream_headways(stream_files(spark, os.path.join(root, "landing"), schema),
                                                  sink, ck))
    got = spark.read.parquet(sink).select("poll_id", "gap_12_min", "gap_23_min")
    want = transit.gaps_in_minutes(transit.clean_arrival_polls(polls)).select("poll_id", "gap_12_min", "gap_23_min")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_replayed_batch_writes_nothing_twice(spark, small_dir):
    from citypulse.sources.streams import keyed_batch_writer
    polls = read_table(spark, small_dir, "arrival_polls")
    sink = os.path.join(tempfile.mkdtemp(prefix="citypulse-replay-"), "sink")
    write = keyed_batch_writer(sink, ["poll_id"], "poll_date", transit_streams.headway_rows)
    write(polls, 0)
    write(polls, 0)      # replay of the same batch
    write(polls, 1)      # the same polls again in a later batch
    assert spark.read.parquet(sink).count() == transit.clean_arrival_polls(polls).count()


def test_a_batch_is_worked_out_once_and_written_in_few_files(spark):
    from citypulse.sources.streams import keyed_batch_writer
    worked = spark.sparkContext.accumulator(0)

    def count(batches):
        for pdf in batches:
            worked.add(len(pdf))
            yield pdf

    sink = os.path.join(tempfile.mkdtemp(prefix="citypulse-once-"), "sink")
    batch = spark.range(0, 400, 1, 4).withColumn("day", F.col("id") % 5)
    keyed_batch_writer(sink, ["id"], "day", lambda b: b.mapInPandas(count, b.schema))(batch, 0)
    written = spark.read.parquet(sink)
    assert written.count() == 400 and len(written.inputFiles()) == 5
    assert worked.value == 400


def test_polls_are_kept_before_they_meet_the_timetable(spark, small_dir, monkeypatch):
    """The join reads the polls twice at once: if they were not kept by then, each reader would work them out."""
    def kept():
        return {r.id() for r in spark.sparkContext._jsc.sc().getRDDStorageInfo() if r.numCachedPartitions() == r.numPartitions()}

    join, before, during = transit.bunching_alerts, kept(), []

    def watched(polls, *args):
        during.append(len(kept() - before))
        assert "eta_1" not in polls.columns and "lat_2" not in polls.columns
        return join(polls, *args)

    monkeypatch.setattr(transit, "bunching_alerts", watched)
    assert stream_bunching_alerts(spark, small_dir).count() > 0
    assert during == [1] and not kept() - before


def test_live_alerts_of_odd_polls(spark, tmp_path):
    """Made-up polls: no service, a cut-off time, an unknown service, a repeated row, and one sent again later."""
    def poll(number, service="36", at="2026-03-02 10:00:00.000000"):
        return (number, at, service, *[f"2026-03-02T10:{m}:00+08:00" for m in ("00", "05", "09")], *[1.0, 2.0, 3.0, 4.0, 5.0, 6.0])

    schema = ("poll_id long, polled_at string, service_no string, eta_1 string, eta_2 string, eta_3 string, lat_1 double, "
              "lon_1 double, lat_2 double, lon_2 double, lat_3 double, lon_3 double, stop_id string")
    timetable, landing, sink = (str(tmp_path / name) for name in ("timetable", "landing", "sink"))
    spark.createDataFrame([("36", dt.datetime(2026, 3, 1), 1, *["08-12"] * 4)],
                          "service_no string, polled_at timestamp_ntz, direction int, am_peak string, am_offpeak string, "
                          "pm_peak string, pm_offpeak string").write.parquet(timetable)
    for polls in ([poll(1), poll(1), poll(2, None), poll(3, at="2026-03-02 10:00"), poll(4, "99"), poll(5, at=None)],
                  [poll(2, None)], [poll(1), poll(6), poll(None), poll(None)]):
        spark.createDataFrame([(*p, None) for p in polls], schema).coalesce(1).write.mode("append").parquet(landing)
        run_available(transit_streams.stream_bunching_alerts(
            spark, stream_files(spark, landing, spark.read.parquet(landing).schema), timetable, sink, str(tmp_path / "ck")))
    alerts = spark.read.parquet(sink).select("poll_id", "limit_min", "gap_12_min", "alert_bus", "lat", "lon").collect()
    assert Counter(map(tuple, alerts)) == Counter((i, 80, 5.0, 1, 1.0, 2.0) for i in (1, 6, None))


def test_archive_keeps_every_landed_row(spark, small_dir):
    root, polls, staging = _landing(spark, small_dir, 2)
    schema = polls.schema
    archive, ck = os.path.join(root, "archive"), os.path.join(root, "ck")
    _land(spark, root, staging, 0, schema)
    run_available(transit_streams.land_arrival_polls(stream_files(spark, os.path.join(root, "landing"), schema),
                                                     archive, ck))
    _land(spark, root, staging, 1, schema)
    run_available(transit_streams.land_arrival_polls(stream_files(spark, os.path.join(root, "landing"), schema),
                                                     archive, ck))
    got = spark.read.parquet(archive).drop("poll_date")
    assert got.count() == polls.count()
    assert got.select(*polls.columns).exceptAll(polls).count() == 0


def test_hourly_stats_match_closed_batch_hours(spark, small_dir):
    lines = read_table(spark, small_dir, "log_lines")
    root = tempfile.mkdtemp(prefix="citypulse-hourly-")
    src = os.path.join(root, "landing")
    lines.coalesce(1).write.parquet(src)
    sink = os.path.join(root, "sink")
    run_available(log_streams.stream_hourly_stats(stream_files(spark, src, lines.schema), sink,
                                                  os.path.join(root, "ck")))
    got = {r.hour: (r.requests, r.slow) for r in spark.read.parquet(sink).collect()}
    parsed = logs.parse_access_log(lines)
    max_ts = parsed.agg(F.max("ts")).first()[0]
    batch = parsed.groupBy(F.date_trunc("HOUR", "ts").cast("timestamp_ntz").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("seconds") > 25).alias("s")).collect()
    want = {r.hour: (r.n, r.s) for r in batch
            if r.hour + dt.timedelta(hours=1, minutes=10) <= max_ts}
    assert got == want
