import math
import random

from pyspark.sql import functions as F

from citypulse.functions.columns import geo_distance
from citypulse.queries import traffic as traffic_q
from citypulse.queries.sql_statements import available
from oracle import assert_same


def _haversine(a, b):
    r = 6_371_000.0
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * r * math.asin(math.sqrt(min(1.0, h)))


def _points(rng, n, lat, lon, spread):
    return [(i, lat + rng.uniform(-spread, spread), lon + rng.uniform(-spread, spread)) for i in range(n)]


def test_geo_distance_matches_haversine(spark):
    pts = [(1.3, 103.8, 1.31, 103.81), (0.0, 0.0, 0.0, 1.0)]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(geo_distance("a", "b", "c", "d")).collect()]
    for g, p in zip(got, pts):
        assert abs(g - _haversine(p[:2], p[2:])) < 1e-6


def test_radius_enrich_last_and_nearest(spark):
    from citypulse.plans import traffic
    # Three incidents 0.002, 0.008 and 0.010 degrees north of a link end (222, 890 and 1,112 m).
    speeds = spark.createDataFrame(
        [(1, "1.0 103.0 1.3 103.8", "50", 40, "B", "Road", 1)],
        "link_id long, location string, max_speed string, min_speed int, road_category string, "
        "road_name string, speed_band int").withColumn("polled_at", F.lit("2026-03-02 10:00:00").cast("timestamp_ntz"))
    incidents = spark.createDataFrame(
        [(0, "A", "first", 1.302, 103.8), (1, "B", "second", 1.308, 103.8), (2, "C", "third", 1.310, 103.8)],
        "position int, type string, message string, lat double, lon double").withColumn(
        "polled_at", F.lit("2026-03-02 10:00:00").cast("timestamp_ntz"))
    places = spark.createDataFrame([(9, "gantry", "G", 1.3, 103.8, "Toll Road", "D1")],
                                   "object_id long, feed string, name string, lat double, lon double, street string, district string")
    ctx = traffic.congestion_context(speeds, incidents, places).collect()[0]
    assert ctx.incident_message == "second" and ctx.gantry_road == "Toll Road"
    near = traffic.link_nearest_incident(speeds, incidents).collect()[0]
    assert near.position == 0 and abs(near.distance_m - 222.4) < 1


def test_traffic_queries_match_sql_statements(spark, small_dir, odd_dir):
    sql = available()
    for d in (small_dir, odd_dir):
        assert_same(traffic_q.link_gantry_pairs(spark, d), sql["link_gantry_pairs"], d)
        assert_same(traffic_q.link_nearest_incident(spark, d), sql["link_nearest_incident"], d)
