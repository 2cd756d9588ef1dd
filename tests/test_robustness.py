"""Cases that landed data brings sooner or later: quiet periods, reopened stores, bad values."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from citypulse.functions.text import ascii_fold
from citypulse.operators.neighbours import k_nearest
from citypulse.plans import logs, tagging
from citypulse.plans import warehouse as wh
from citypulse.queries.logs import replace_dates
from citypulse.queries.text_mining import cluster_reports_lsa
from citypulse.queries.transit import bunching_alerts, load_arrival_responses
from citypulse.queries.streams import stream_bunching_alerts
from citypulse.queries.warehouse import build_property_dim, property_access_metrics
from citypulse.sources.feeds import announced_buses, unreadable_arrivals
from citypulse.sources.sinks import overwrite_table
from citypulse.sources.streams import keyed_batch_writer
from citypulse.sources.tables import read_table


def test_fold_covers_all_of_unicode(spark):
    cases = {"\U0001D400bc": "Abc", "Café ﬁne ½ 漢": "Cafe fine 12 ", "plain": "plain", "": "", None: None}
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", ascii_fold("t").alias("f")).collect()
    assert {r["t"]: r["f"] for r in rows} == cases


def test_sink_survives_quiet_and_replayed_batches(spark, tmp_path):
    sink = str(tmp_path / "sink")
    write = keyed_batch_writer(sink, ["k"], "day", lambda b: b.where("k > 0"))
    day = dt.date(2026, 3, 2)
    batches = [[(0, day)], [(1, day), (1, day)], [(0, day)], [(1, day), (2, day)]]
    for number in (0, 1, 2, 3, 3, 1):
        write(spark.createDataFrame(batches[number], "k int, day date"), number)
    assert sorted(r["k"] for r in spark.read.parquet(sink).collect()) == [1, 2]


def test_replaced_dates_without_rows_are_emptied(spark, tmp_path):
    path, days = str(tmp_path / "t"), [dt.date(2026, 3, d) for d in (1, 2, 3, 4)]
    table = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "n int, date date")
    overwrite_table(table, path, ["date"])
    replace_dates(spark.createDataFrame([(9, days[1])], "n int, date date"), path, days[1], days[2])
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [(0, days[0]), (3, days[3]), (9, days[1])]


def test_equal_points_give_k_neighbours(spark):
    points = spark.createDataFrame([(i, [1.0]) for i in range(60)], "id long, x array<double>")
    found = k_nearest(points.select(F.col("id").alias("qid"), F.col("x").alias("qx")),
                      points.select(F.col("id").alias("cid"), F.col("x").alias("cx")), 3).collect()
    assert sorted((r["qid"], r["cid"]) for r in found) == [(q, c) for q in range(60) for c in range(3)]


def test_disk_lines_need_a_mount_and_areas_may_be_zero(spark, small_dir):
    lines = ["=== h1 2026-03-02T10:00 ===", "sda 10G 91% /data", "usage 50% full"]
    table = spark.createDataFrame([("/srv/logs/h1/disk.txt.1", "h1", i, t) for i, t in enumerate(lines, 1)],
                                  "file_path string, host string, line_no long, line string")
    assert [(r["mount"], r["status"]) for r in logs.disk_usage_report(table).collect()] == [("/data", "red")]
    zones = read_table(spark, small_dir, "subzones").withColumn("shape_area", F.lit(0.0))
    assert wh.density_index(zones).where("density IS NOT NULL").count() == 0


@pytest.mark.parametrize(("title", "summary", "job"), [
    ("Welder Falls From Roof And Dies", "", "Welder"), ("Employee Is Caught In Conveyor", "", None),
    ("Employee Dies", "An employer said that the painter was hurt.", "painter")])
def test_occupations(spark, title, summary, job):
    report = spark.createDataFrame([(1, title, summary)], "case_id long, title string, summary string")
    found = tagging.extract_occupations(report, tagging.tag_tokens(report, tagging.lexicon_table(spark))).first()
    assert (found["occupation"] or "").split(" ")[-1] == (job or "")


def test_merge_keeps_the_whole_dimension(spark):
    schema = ("property_id long, property_class string, tenure string, previous_tenure string, tenure_date date, "
              "subzone_id long, lat double")
    day = [dt.date(2024, 1, d) for d in (1, 2)]
    dim = spark.createDataFrame([(1, "c", "old", None, day[0], 5, 1.5)], schema)
    batch = spark.createDataFrame([(1, "c", "new", None, day[1], 5, 9.9), (2, "c", "new", None, day[1], 6, 2.5)], schema)
    merged = wh.merge_scd3(wh.merge_scd3(dim, batch), batch)
    assert merged.columns == dim.columns
    assert sorted((r["property_id"], r["previous_tenure"], r["lat"]) for r in merged.collect()) == [
        (1, "old", 1.5), (2, None, 2.5)]


def test_dimension_is_created_once(spark, small_dir, tmp_path):
    path = str(tmp_path / "dim")
    build_property_dim(spark, small_dir, path)
    before = sorted(os.listdir(path))
    build_property_dim(spark, small_dir, path)
    assert sorted(os.listdir(path)) == before


def test_arrival_answers(spark, small_dir):
    # Made-up answers: a missing bus, a cut-off body, an error message and a repeated landing.
    bus = '{"EstimatedArrival":"2026-03-02T08:00:00+08:00","Latitude":"0","Longitude":"x","Load":"SEA"}'
    good = '{"BusStopID":"11","Services":[{"ServiceNo":"7A","NextBus":null,"SubsequentBus":%s}]}' % bus
    bodies = [good, good[:60], '{"error":"busy"}', '{"BusStopID":"12","Services":[]}', "[1]"]
    rows = [(i, "2026-03-02 07:59:00.5", b) for i, b in enumerate(bodies)] + [(0, "2026-03-02 07:59:00.5", good)]
    table = spark.createDataFrame(rows, "response_id long, polled_at string, body string")
    only = announced_buses(table).collect()
    assert [(r["response_id"], r["bus_no"], r["stop_id"], r["service_no"], r["eta"].hour, r["lat"], r["lon"])
            for r in only] == [(0, 2, "11", "7A", 8, 0.0, None)]
    assert sorted(r["response_id"] for r in unreadable_arrivals(table).collect()) == [1, 2, 4]
    assert load_arrival_responses(spark, small_dir).count() > 0


def test_alerts_of_all_polls_equal_the_live_ones(spark, odd_dir):
    batch, live = bunching_alerts(spark, odd_dir), stream_bunching_alerts(spark, odd_dir)
    assert sorted(r["poll_id"] for r in batch.collect()) == sorted(r["poll_id"] for r in live.collect())


def test_access_metrics_cover_every_property_once(spark, odd_dir):
    found = property_access_metrics(spark, odd_dir).collect()
    assert len({r["property_id"] for r in found}) == len(found) == build_property_dim(spark, odd_dir).count()
