"""Traffic congestion context: slow arterial links with a nearby incident and gantry.

Road-speed snapshots are filtered to slow arterial links; each link's end
point is matched to incidents of the same snapshot and to toll gantries by
a grid radius join (see ``citypulse.operators.spatial``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citypulse.operators.relational import top_n_per_group
from citypulse.operators.spatial import radius_join

ARTERIAL_CATEGORIES = ["B", "C", "D"]
SLOW_BAND_MAX = 2
ENRICH_RADIUS_M = 1000.0
# Incident messages begin with the time of the report, as in "(2/3)17:47 ".
REPORT_TIME = r"^\(\d{1,2}/\d{1,2}\)\d{2}:\d{2} "

CONTEXT_COLUMNS = ["link_id", "polled_at", "road_name", "road_category", "speed_band",
                   "min_speed", "max_speed", "end_lat", "end_lon", "incident_type",
                   "incident_message", "incident_lat", "incident_lon", "gantry_district",
                   "gantry_road", "gantry_lat", "gantry_lon"]


def location_point(loc: str, index: int):
    """The ``index``-th number (0-based) of a space-separated location text."""
    return F.get(F.split(F.trim(F.col(loc)), r"\s+"), index).try_cast("double")


def slow_links(speeds: DataFrame) -> DataFrame:
    """Slow arterial links, one row per (link_id, polled_at), with the end point."""
    links = speeds.where(F.col("road_category").isin(ARTERIAL_CATEGORIES)
                         & (F.col("speed_band") <= SLOW_BAND_MAX))
    links = links.dropDuplicates(["link_id", "polled_at"])
    return links.select("link_id", "polled_at", "road_name", "road_category", "speed_band",
                        "min_speed", "max_speed",
                        location_point("location", 2).alias("end_lat"),
                        location_point("location", 3).alias("end_lon"))


def gantries(places: DataFrame) -> DataFrame:
    return places.where(F.col("feed") == "gantry").select(
        F.col("object_id").alias("gantry_id"), F.col("district").alias("gantry_district"),
        F.col("street").alias("gantry_road"), F.col("lat").alias("gantry_lat"),
        F.col("lon").alias("gantry_lon")).distinct()


def incident_points(incidents: DataFrame) -> DataFrame:
    return incidents.select(
        F.col("polled_at").alias("snapshot"), "position",
        F.col("type").alias("incident_type"), F.col("message").alias("incident_message"),
        F.col("lat").alias("incident_lat"), F.col("lon").alias("incident_lon"))


def _link_points(links: DataFrame) -> DataFrame:
    return links.select("link_id", F.col("polled_at").alias("snapshot"), "end_lat", "end_lon").where(
        F.col("end_lat").isNotNull() & F.col("end_lon").isNotNull())


def incident_pairs(links: DataFrame, incidents: DataFrame,
                   metres: float = ENRICH_RADIUS_M) -> DataFrame:
    """(link, snapshot, incident) pairs of the same snapshot closer than ``metres``."""
    return radius_join(_link_points(links), incident_points(incidents), metres,
                       ("end_lat", "end_lon"), ("incident_lat", "incident_lon"),
                       extra_keys=["snapshot"])


def nearest_gantry_by_point(links: DataFrame, gantry: DataFrame,
                            metres: float = ENRICH_RADIUS_M) -> DataFrame:
    """Per distinct link end point, the in-range gantry with the greatest id.

    Gantries do not change between snapshots, so the search runs once per
    distinct end point rather than once per link and snapshot.
    """
    pts = links.select("end_lat", "end_lon").where(
        F.col("end_lat").isNotNull() & F.col("end_lon").isNotNull()).distinct()
    pairs = radius_join(pts, gantry, metres,
                        ("end_lat", "end_lon"), ("gantry_lat", "gantry_lon"))
    return pairs.groupBy("end_lat", "end_lon").agg(
        F.max_by(F.struct("gantry_district", "gantry_road", "gantry_lat", "gantry_lon"),
                 F.col("gantry_id")).alias("g"))


def congestion_context(speeds: DataFrame, incidents: DataFrame, places: DataFrame,
                       metres: float = ENRICH_RADIUS_M) -> DataFrame:
    """Slow links with the in-range incident of greatest position and the gantry of greatest id."""
    links = slow_links(speeds)
    inc = incident_pairs(links, incidents, metres).groupBy("link_id", "snapshot").agg(
        F.max_by(F.struct("incident_type", "incident_message", "incident_lat", "incident_lon"),
                 F.col("position")).alias("i"))
    gan = nearest_gantry_by_point(links, gantries(places), metres)
    keyed = links.withColumnRenamed("polled_at", "snapshot")
    out = keyed.join(inc, ["link_id", "snapshot"], "left").join(gan, ["end_lat", "end_lon"], "left")
    return out.select(
        "link_id", F.col("snapshot").alias("polled_at"), "road_name", "road_category",
        "speed_band", "min_speed", "max_speed", "end_lat", "end_lon",
        "i.incident_type", "i.incident_message", "i.incident_lat", "i.incident_lon",
        "g.gantry_district", "g.gantry_road", "g.gantry_lat", "g.gantry_lon")


def congestion_layers(context: DataFrame) -> DataFrame:
    """Three rows per enriched link: Road, TrafficIncident and ERP layers."""
    speeds = F.concat(F.coalesce(F.col("min_speed").cast("string"), F.lit("")), F.lit(" - "),
                      F.coalesce(F.col("max_speed"), F.lit("")))
    layers = F.array(
        F.struct(F.lit("Road").alias("layer"), F.col("road_name").alias("name"),
                 F.col("end_lat").alias("lat"), F.col("end_lon").alias("lon"),
                 F.lit(None).cast("string").alias("tf_type"),
                 F.lit(None).cast("string").alias("district")),
        F.struct(F.lit("TrafficIncident").alias("layer"), F.col("incident_message").alias("name"),
                 F.col("incident_lat").alias("lat"), F.col("incident_lon").alias("lon"),
                 F.col("incident_type").alias("tf_type"),
                 F.lit(None).cast("string").alias("district")),
        F.struct(F.lit("ERP").alias("layer"), F.col("gantry_road").alias("name"),
                 F.col("gantry_lat").alias("lat"), F.col("gantry_lon").alias("lon"),
                 F.lit(None).cast("string").alias("tf_type"),
                 F.col("gantry_district").alias("district")))
    rows = context.select("link_id", "polled_at", "speed_band", speeds.alias("speeds"),
                          F.inline(layers))
    return rows.select("link_id", "polled_at", "layer", "name", "lat", "lon",
                       F.coalesce("tf_type", "layer").alias("tf_type"), "district",
                       "speed_band", "speeds")


def congestion_board(context: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` links of each snapshot by link_id."""
    top = top_n_per_group(context, ["polled_at"], [F.col("link_id")], n)
    return top.select("polled_at", F.col("rank").cast("int"), "link_id", "road_name",
                      "incident_message", "gantry_road")


def link_nearest_incident(speeds: DataFrame, incidents: DataFrame,
                          metres: float = ENRICH_RADIUS_M) -> DataFrame:
    """Nearest same-snapshot incident within range; ties to the smallest position."""
    pairs = incident_pairs(slow_links(speeds), incidents, metres)
    best = pairs.groupBy("link_id", "snapshot").agg(
        F.min_by(F.struct("position", "incident_type", "distance_m"),
                 F.struct("distance_m", "position")).alias("b"))
    return best.select("link_id", F.col("snapshot").alias("polled_at"), "b.position",
                       "b.incident_type", "b.distance_m")


def link_gantry_pairs(speeds: DataFrame, places: DataFrame,
                      metres: float = ENRICH_RADIUS_M) -> DataFrame:
    """All (link location, gantry) pairs closer than ``metres`` over every distinct link location."""
    links = speeds.select("link_id", "location").distinct().select(
        "link_id", "location", location_point("location", 2).alias("end_lat"),
        location_point("location", 3).alias("end_lon")).where(
        F.col("end_lat").isNotNull() & F.col("end_lon").isNotNull())
    g = gantries(places)
    pairs = radius_join(links, g, metres, ("end_lat", "end_lon"),
                        ("gantry_lat", "gantry_lon"))
    return pairs.select("link_id", "location", "gantry_id", "gantry_road", "distance_m")


def congestion_json(context: DataFrame) -> DataFrame:
    """Context rows as JSON object text with nulls kept (times as ISO text)."""
    record = F.to_json(F.struct(*CONTEXT_COLUMNS), {"ignoreNullFields": "false"})
    return context.select("link_id", "polled_at", record.alias("record"))


def incident_impact(speeds: DataFrame, incidents: DataFrame, metres: float = ENRICH_RADIUS_M) -> DataFrame:
    """Mean speed band of the links near each incident, just before it and while it lasted.

    The distance search runs once for each link end point; its readings are then found by key.
    """
    seen = incidents.groupBy(F.regexp_replace("message", REPORT_TIME, "").alias("description"), "lat", "lon").agg(
        F.min("polled_at").alias("first_seen"), F.max("polled_at").alias("last_seen"))
    readings = speeds.dropDuplicates(["link_id", "polled_at"]).select(
        "link_id", "polled_at", "speed_band",
        location_point("location", 2).alias("end_lat"), location_point("location", 3).alias("end_lon"))
    point = ["link_id", "end_lat", "end_lon"]
    near = radius_join(readings.select(*point).distinct(), seen, metres, ("end_lat", "end_lon"), ("lat", "lon"))
    incident, when = ["description", "lat", "lon", "first_seen", "last_seen"], F.col("polled_at")
    links = readings.join(near, point).groupBy(*incident, "link_id").agg(
        F.max_by("speed_band", F.when(when < F.col("first_seen"), when)).alias("before"),
        F.avg(F.when(when.between(F.col("first_seen"), F.col("last_seen")), F.col("speed_band"))).alias("during"))
    both = links.where(F.col("before").isNotNull() & F.col("during").isNotNull())
    return both.groupBy(*incident).agg(
        F.count(F.lit(1)).alias("links"), F.avg("before").alias("band_before"), F.avg("during").alias("band_during"),
        (F.avg("before") - F.avg("during")).alias("slowdown"))


def congestion_episodes(speeds: DataFrame, incidents: DataFrame) -> DataFrame:
    """Runs of consecutive slow readings of each arterial link, with the readings near an incident.

    A run ends at the link's next reading that is not slow; a missing snapshot does not end it.
    """
    readings = speeds.where(F.col("road_category").isin(ARTERIAL_CATEGORIES)).select(
        "link_id", "polled_at", "road_name", "speed_band").dropDuplicates(["link_id", "polled_at"])
    in_time = Window.partitionBy("link_id").orderBy("polled_at")
    slow = F.col("speed_band") <= SLOW_BAND_MAX
    runs = readings.select("*", F.lead("polled_at").over(in_time).alias("next_at"),
                           F.count_if(~slow).over(in_time).alias("run")).where(slow)
    near = incident_pairs(slow_links(speeds), incidents).select(
        "link_id", F.col("snapshot").alias("polled_at"), F.lit(1).alias("incident")).distinct()
    return runs.join(near, ["link_id", "polled_at"], "left").groupBy("link_id", "run").agg(
        F.min("polled_at").alias("started_at"), F.max("polled_at").alias("last_slow_at"),
        F.max_by("next_at", "polled_at").alias("cleared_at"), F.min_by("road_name", "polled_at").alias("road_name"),
        F.count(F.lit(1)).alias("readings"), F.min("speed_band").cast("int").alias("worst_band"),
        F.count("incident").alias("incident_readings")).drop("run")
