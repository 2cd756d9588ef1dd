"""Property data warehouse: staging, dimensions, facts, area indices and merges.

Raw transactions arrive as all-text rows. Staging types them (quarantining
rows without a usable key or date), the property dimension takes each
property's latest sale or, for never-sold properties, its latest rental, and
facts carry one row per staged transaction. Area indices score subzones on
amenities, density, disease clusters and crime. Increments merge a batch of
newer transactions into the dimension (type 3), the facts (insert-only) and
the yearly price aggregate (update or insert, never delete).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.functions.columns import (bucket_scores, compose_address, decode_codes,
                                         null_text, parse_date)
from citypulse.operators.relational import latest_per_key, union_prefer
from citypulse.operators.spatial import radius_join

SALE_COLUMNS = ["id", "property_id", "type_code", "tenure_code", "floors", "units",
                "completion_year", "subzone_id", "lat", "lon", "postal_sector",
                "postal_district", "floor_no", "bedrooms", "price_psf", "txn_type", "txn_date"]
RENTAL_COLUMNS = SALE_COLUMNS[:12] + ["area_lo", "area_hi", "bedrooms", "monthly_rent", "txn_date"]

DEFAULT_CUTOFF = dt.date(2025, 1, 1)
BRIDGE_RADIUS_M = 500.0

# Tenure codes and property-class codes of the source system.
TENURE_LABELS = {"1": "Freehold", "2": "Leasehold"}
CLASS_LABELS = {("1", "2", "7"): "Private", "4": "Public"}

# Amenity feeds: feed -> (id prefix, amenity type). Stops use the feed name as type.
AMENITY_FEEDS = {
    "community_club": ("CC", "Community Club"),
    "gym": ("GY", "Gyms"),
    "hawker_centre": ("HC", "Hawker Centre"),
    "kindergarten": ("KG", "Kinder garten"),
    "park": ("PA", "Park"),
    "sports_field": ("SP", "Sport"),
    "rail_stop": ("T", "rail_stop"),
    "bus_stop": ("T", "bus_stop"),
}
STOP_FEEDS = ["rail_stop", "bus_stop"]

# Amenity index weights by amenity type, divided by AMENITY_WEIGHT_TOTAL.
AMENITY_WEIGHTS = [("gyms", "Gyms", 3), ("parks", "Park", 3), ("hawker_centres", "Hawker Centre", 2),
                   ("community_clubs", "Community Club", 2), ("sports", "Sport", 1),
                   ("kindergartens", "Kinder garten", 1)]
AMENITY_WEIGHT_TOTAL = 12


# ---------------------------------------------------------------- staging

def _int(c: str) -> Column:
    return null_text(c).try_cast("int")


def _money(c: str) -> Column:
    return F.round(null_text(c).try_cast("decimal(38,10)"), 2).cast("decimal(18,2)")


def _staging_reason() -> Column:
    return (F.when(F.col("id").isNull(), "id").when(F.col("property_id").isNull(), "property_id")
            .when(F.col("txn_date").isNull(), "txn_date"))


def type_sales(raw: DataFrame) -> DataFrame:
    """Typed sale rows (all, including those that fail) with a ``reject_reason`` column."""
    typed = raw.select(
        null_text("id").try_cast("bigint").alias("id"),
        null_text("property_id").try_cast("bigint").alias("property_id"),
        _int("type_code").alias("type_code"), _int("tenure_code").alias("tenure_code"),
        _int("floors").alias("floors"), _int("units").alias("units"),
        _int("completion_year").alias("completion_year"),
        null_text("subzone_id").try_cast("bigint").alias("subzone_id"),
        null_text("lat").try_cast("double").alias("lat"),
        null_text("lon").try_cast("double").alias("lon"),
        null_text("floor_no").alias("floor_no"), _int("bedrooms").alias("bedrooms"),
        _money("price_psf").alias("price_psf"), null_text("txn_type").alias("txn_type"),
        parse_date(null_text("txn_date")).alias("txn_date"))
    return typed.withColumn("reject_reason", _staging_reason())


def type_rentals(raw: DataFrame) -> DataFrame:
    typed = raw.select(
        null_text("id").try_cast("bigint").alias("id"),
        null_text("property_id").try_cast("bigint").alias("property_id"),
        _int("type_code").alias("type_code"), _int("tenure_code").alias("tenure_code"),
        _int("completion_year").alias("completion_year"),
        null_text("subzone_id").try_cast("bigint").alias("subzone_id"),
        null_text("lat").try_cast("double").alias("lat"),
        null_text("lon").try_cast("double").alias("lon"),
        _int("area_lo").alias("area_lo"), _int("area_hi").alias("area_hi"),
        _int("bedrooms").alias("bedrooms"), _money("monthly_rent").alias("monthly_rent"),
        parse_date(null_text("txn_date")).alias("txn_date"))
    return typed.withColumn("reject_reason", _staging_reason())


def stage(typed: DataFrame) -> DataFrame:
    """Accepted rows, one per id (repeated raw rows are copies)."""
    return typed.where(F.col("reject_reason").isNull()).drop("reject_reason").dropDuplicates(["id"])


def rejected(typed: DataFrame) -> DataFrame:
    """Quarantine: rejected rows as typed, with the reason."""
    return typed.where(F.col("reject_reason").isNotNull())


SALE_STAGE_COLUMNS = ["id", "property_id", "type_code", "tenure_code", "floors", "units",
                      "completion_year", "subzone_id", "lat", "lon", "floor_no", "bedrooms",
                      "price_psf", "txn_type", "txn_date"]
RENTAL_STAGE_COLUMNS = ["id", "property_id", "type_code", "tenure_code", "subzone_id",
                        "area_lo", "area_hi", "bedrooms", "monthly_rent", "txn_date"]


# ---------------------------------------------------------------- property dimension

_LATEST_ORDER = ["txn_date", "id"]
_SOURCE_COLUMNS = ["property_id", "id", "txn_date", "type_code", "tenure_code", "subzone_id",
                   "completion_year", "lat", "lon"]


def latest_sale_per_property(sales: DataFrame) -> DataFrame:
    return latest_per_key(sales.select(*_SOURCE_COLUMNS, "price_psf"), ["property_id"], _LATEST_ORDER)


def rental_only_properties(sales: DataFrame, rentals: DataFrame) -> DataFrame:
    """Latest rental of each property that appears among rentals but never among sales."""
    never_sold = rentals.join(sales.select("property_id"), ["property_id"], "left_anti")
    return latest_per_key(never_sold.select(*_SOURCE_COLUMNS), ["property_id"], _LATEST_ORDER)


def property_source_rows(sales: DataFrame, rentals: DataFrame) -> DataFrame:
    """Latest sale per property, or the latest rental for properties never sold."""
    latest_sales = latest_per_key(sales.select(*_SOURCE_COLUMNS), ["property_id"], _LATEST_ORDER)
    latest_rentals = latest_per_key(rentals.select(*_SOURCE_COLUMNS), ["property_id"], _LATEST_ORDER)
    return union_prefer(latest_sales, latest_rentals, ["property_id"])


def tenure_label(code: str | Column) -> Column:
    c = F.col(code) if isinstance(code, str) else code
    return decode_codes(c.cast("string"), TENURE_LABELS, "Unknown")


def class_label(code: str | Column) -> Column:
    c = F.col(code) if isinstance(code, str) else code
    return decode_codes(c.cast("string"), CLASS_LABELS, "Landed")


DIM_COLUMNS = ["property_id", "property_class", "tenure", "previous_tenure", "tenure_date",
               "subzone_id", "subzone_code", "completion_year", "lat", "lon"]


def build_property_dim(sales: DataFrame, rentals: DataFrame, subzones: DataFrame) -> DataFrame:
    src = property_source_rows(sales, rentals)
    zones = subzones.select("subzone_id", F.col("code").alias("subzone_code"))
    joined = src.join(zones, ["subzone_id"], "inner")
    return joined.select(
        "property_id", class_label("type_code").alias("property_class"),
        tenure_label("tenure_code").alias("tenure"),
        F.lit(None).cast("string").alias("previous_tenure"),
        F.col("txn_date").alias("tenure_date"), "subzone_id", "subzone_code",
        "completion_year", "lat", "lon")


# ---------------------------------------------------------------- other dimensions and facts

ACCESS_NUMBERS = ["schools_500m", "rail_stops_500m", "bus_stops_500m", "centre_car_s", "centre_transit_s",
                  "airport_car_s", "airport_transit_s"]
ACCESS_LISTS = ["rail_stops_nearby", "bus_stops_nearby"]
ACCESS_COLUMNS = ["property_id", *ACCESS_NUMBERS, *ACCESS_LISTS]


def with_access_metrics(dim: DataFrame, access: DataFrame) -> DataFrame:
    """The property dimension with its access metrics; null where a property has none.

    Counts and travel times are whole numbers as text, null if unreadable. The lists of
    stops stay text, without the comma they begin with.
    """
    metrics = access.dropDuplicates(["property_id"]).select(
        "property_id",
        *[F.when(F.trim(c).rlike(r"^[+-]?\d+$"), F.trim(c)).try_cast("int").alias(c) for c in ACCESS_NUMBERS],
        *[F.regexp_replace(c, "^,", "").alias(c) for c in ACCESS_LISTS])
    return dim.join(metrics, "property_id", "left")


def build_amenity_dim(places: DataFrame, subzones: DataFrame) -> DataFrame:
    feeds = list(AMENITY_FEEDS)
    p = places.where(F.col("feed").isin(feeds))
    prefix = decode_codes("feed", {f: v[0] for f, v in AMENITY_FEEDS.items()}, None)
    a_type = decode_codes("feed", {f: v[1] for f, v in AMENITY_FEEDS.items()}, None)
    address = (F.when(F.col("feed") == "park", F.lit(""))
               .when(F.col("feed").isin(STOP_FEEDS), F.col("name"))
               .otherwise(compose_address([("", "unit"), ("", "building"), ("", "street"),
                                           ("#", "floor"), ("BLK", "block"), ("", "postcode")])))
    rows = p.select(F.concat(prefix, F.col("object_id").cast("string")).alias("amenity_id"),
                    "name", a_type.alias("amenity_type"), address.alias("address"),
                    "lat", "lon", "subzone_code")
    zones = subzones.select("subzone_id", F.col("code").alias("subzone_code"))
    return rows.join(zones, ["subzone_code"], "inner").select(
        "amenity_id", "name", "amenity_type", "address", "lat", "lon", "subzone_id").distinct()


def build_date_dim(sales: DataFrame, rentals: DataFrame) -> DataFrame:
    dates = sales.select("txn_date").unionByName(rentals.select("txn_date")).distinct()
    keys = dates.select(F.make_date(F.year("txn_date"), F.lit(1), F.lit(1)).alias("txn_date"))
    all_dates = dates.unionByName(keys).distinct().where(F.col("txn_date").isNotNull())
    return all_dates.select(F.col("txn_date").alias("date_key"),
                            F.dayofmonth("txn_date").alias("day"),
                            F.month("txn_date").alias("month"), F.year("txn_date").alias("year"))


def sales_fact(sales: DataFrame, dim: DataFrame) -> DataFrame:
    kept = sales.join(dim.select("property_id"), ["property_id"], "left_semi")
    return kept.select(F.col("id").alias("sale_id"), "property_id", "txn_date", "price_psf",
                       "txn_type", "floor_no", "bedrooms", F.year("txn_date").alias("year"))


def rentals_fact(rentals: DataFrame, dim: DataFrame) -> DataFrame:
    kept = rentals.join(dim.select("property_id"), ["property_id"], "left_semi")
    return kept.select(F.col("id").alias("rental_id"), "property_id", "txn_date", "monthly_rent",
                       "area_lo", "area_hi", "bedrooms", F.year("txn_date").alias("year"))


def property_amenity_bridge(dim: DataFrame, amenities: DataFrame,
                            metres: float = BRIDGE_RADIUS_M) -> DataFrame:
    """Property-amenity pairs closer than ``metres``; one row per pair at its smallest distance."""
    props = dim.select("property_id", F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon")).where(
        F.col("p_lat").isNotNull() & F.col("p_lon").isNotNull())
    ams = amenities.select("amenity_id", F.col("lat").alias("a_lat"), F.col("lon").alias("a_lon")).where(
        F.col("a_lat").isNotNull() & F.col("a_lon").isNotNull())
    pairs = radius_join(props, ams, metres, ("p_lat", "p_lon"), ("a_lat", "a_lon"))
    best = pairs.groupBy("property_id", "amenity_id").agg(F.min("distance_m").alias("d"))
    return best.select("property_id", "amenity_id",
                       F.round(F.col("d"), 0).cast("int").alias("distance_m"))


def yearly_price_fact(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Mean price per square foot by subzone, year and class over non-null prices."""
    j = facts.where(F.col("price_psf").isNotNull()).join(
        dim.select("property_id", "subzone_id", "property_class"), ["property_id"], "inner")
    g = j.groupBy("subzone_id", "year", "property_class").agg(
        F.count("price_psf").alias("sales"), F.avg("price_psf").cast("double").alias("avg_price_psf"))
    return g.select("subzone_id", "year", "property_class",
                    F.make_date("year", F.lit(1), F.lit(1)).alias("date_key"), "sales",
                    "avg_price_psf")


# ---------------------------------------------------------------- area indices

def amenity_index(amenities: DataFrame, subzones: DataFrame) -> DataFrame:
    counted = amenities.where(~F.col("amenity_type").isin(STOP_FEEDS))
    per = counted.groupBy("subzone_id").agg(*[
        F.count_distinct(F.when(F.col("amenity_type") == t, F.col("amenity_id"))).alias(name)
        for name, t, _ in AMENITY_WEIGHTS])
    base = subzones.select("subzone_id").join(per, ["subzone_id"], "left")
    counts = [F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name) for name, _, _ in AMENITY_WEIGHTS]
    filled = base.select("subzone_id", *counts)
    weighted = sum(F.col(name) * w for name, _, w in AMENITY_WEIGHTS)
    idx = (weighted / F.lit(float(AMENITY_WEIGHT_TOTAL))).cast("double")
    return filled.withColumn("amenity_index", idx).withColumn(
        "amenity_score", bucket_scores("amenity_index", [0.5, 1, 2, 3], [1, 2, 3, 4], 5))


def _band_sum(arr: str, first: int, last: int) -> Column:
    part = F.slice(F.col(arr), first, last - first + 1)
    return F.aggregate(part, F.lit(0).cast("long"), lambda acc, x: acc + x.cast("long"))


def density_index(subzones: DataFrame) -> DataFrame:
    density = F.round(F.try_divide("population", "shape_area") * F.lit(1_000_000.0), 3)
    return subzones.select(
        "subzone_id", density.alias("density"),
        bucket_scores(density, [10_000, 20_000, 30_000, 40_000], [1, 2, 3, 4], 5).alias("density_score"),
        _band_sum("age_counts", 1, 6).alias("young"),
        _band_sum("age_counts", 7, 12).alias("middle"),
        _band_sum("age_counts", 13, 18).alias("old"))


def _cluster_ratio(arr: str) -> Column:
    covered = F.aggregate(F.col(arr), F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    return F.when(F.col(arr).isNull() | (covered == 0), F.lit(0.0)).otherwise(
        F.col("shape_area") / covered)


def health_index(subzones: DataFrame) -> DataFrame:
    s = subzones.select("subzone_id", _cluster_ratio("dengue_cluster_areas").alias("dengue_ratio"),
                        _cluster_ratio("malaria_cluster_areas").alias("malaria_ratio"))
    s = s.withColumn("mean_ratio", (F.col("dengue_ratio") + F.col("malaria_ratio")) / 2)
    score = (F.when(F.col("mean_ratio") <= 1, 5).when(F.col("mean_ratio") <= 5, 4)
             .when(F.col("mean_ratio") <= 15, 3).when(F.col("mean_ratio") <= 50, 2).otherwise(1))
    return s.withColumn("health_score", score.cast("int"))


def _district_key(c: Column) -> Column:
    return F.upper(F.trim(c))


def safety_index(subzones: DataFrame, crimes: DataFrame) -> DataFrame:
    """Crime cases of overlapping districts per resident, over residents per area."""
    cases = crimes.groupBy(_district_key(F.col("district")).alias("dkey")).agg(
        F.sum(F.coalesce(F.col("cases"), F.lit(0.0))).alias("district_cases"))
    pairs = subzones.select("subzone_id", F.explode("police_districts").alias("d")).select(
        "subzone_id", _district_key(F.col("d")).alias("dkey")).distinct()
    per_zone = pairs.join(cases, ["dkey"], "left").groupBy("subzone_id").agg(
        F.sum(F.coalesce("district_cases", F.lit(0.0))).alias("cases"))
    z = subzones.select("subzone_id", "population", "shape_area").join(per_zone, ["subzone_id"], "left")
    pop = F.col("population").cast("double")
    ratio = F.try_divide(F.try_divide(F.col("cases"), pop), F.try_divide(pop, F.col("shape_area")))
    idx = F.coalesce(ratio, F.lit(0.0))
    return z.select("subzone_id", F.coalesce("cases", F.lit(0.0)).alias("cases"),
                    idx.alias("safety_index"),
                    bucket_scores(idx, [100, 1_000, 10_000, 100_000], [1, 2, 3, 4], 5).alias("safety_score"))


def build_subzone_dim(subzones: DataFrame, amenity: DataFrame, density: DataFrame,
                      health: DataFrame, safety: DataFrame) -> DataFrame:
    base = subzones.select("subzone_id", "code", "name", "area_name")
    for df, col in ((amenity, "amenity_score"), (density, "density_score"),
                    (health, "health_score"), (safety, "safety_score")):
        base = base.join(df.select("subzone_id", col), ["subzone_id"], "left")
    return base


# ---------------------------------------------------------------- prices and yields

def price_by_area_score(facts: DataFrame, dim: DataFrame, zones: DataFrame) -> DataFrame:
    """Mean sale price at each level of each of the four area scores.

    Sales are summed up by subzone first, so only one row for each meets its scores.
    """
    per_zone = facts.where(F.col("price_psf").isNotNull()).join(dim.select("property_id", "subzone_id"), ["property_id"]) \
        .groupBy("subzone_id").agg(F.count(F.lit(1)).alias("n"), F.sum("price_psf").alias("total"))
    scores = F.explode(F.array(*[F.struct(F.lit(area).alias("area_index"), F.col(f"{area}_score").alias("score"))
                                 for area in ("amenity", "density", "health", "safety")]))
    levels = per_zone.join(zones, ["subzone_id"]).select("subzone_id", "n", "total", scores.alias("s"))
    return levels.where(F.col("s.score").isNotNull()).groupBy("s.area_index", "s.score").agg(
        F.count_distinct("subzone_id").alias("subzones"), F.sum("n").alias("sales"),
        (F.sum("total").cast("double") / F.sum("n")).alias("avg_price_psf"))


def rental_yield(sales: DataFrame, rentals: DataFrame, dim: DataFrame) -> DataFrame:
    """Yearly rent in percent of the sale price, both per square foot, by subzone, year and class."""
    group = ["subzone_id", "year", "property_class"]
    area = (F.col("area_lo").cast("double") + F.col("area_hi")) / 2
    rent = F.when(area > 0, F.lit(12) * F.col("monthly_rent").cast("double") / area)
    rents = rentals.withColumn("rent_psf", rent).where(F.col("rent_psf").isNotNull()).join(
        dim.select("property_id", "subzone_id", "property_class"), ["property_id"]).groupBy(*group).agg(
        F.count(F.lit(1)).alias("rentals"), F.avg("rent_psf").alias("avg_rent_psf"))
    return yearly_price_fact(sales, dim).join(rents, group).select(
        *group, "sales", "rentals", "avg_price_psf", "avg_rent_psf",
        F.try_divide(F.lit(100) * F.col("avg_rent_psf"), F.col("avg_price_psf")).alias("yield_pct"))


# ---------------------------------------------------------------- constraint reports

def key_report(df: DataFrame, table: str, key: Column) -> DataFrame:
    """Key values on more than one row (and null keys, when any), with distinct full rows."""
    full = F.struct(*[F.col(c) for c in df.columns])
    g = df.select(key.alias("key_value"), full.alias("_row")).groupBy("key_value").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("_row").alias("distinct_rows"))
    return g.where((F.col("rows") > 1) | F.col("key_value").isNull()).select(
        F.lit(table).alias("table_name"), "key_value", "rows", "distinct_rows")


def check_keys(raw_sales: DataFrame, raw_rentals: DataFrame, places: DataFrame) -> DataFrame:
    return (key_report(raw_sales, "property_sales", F.trim("id"))
            .unionByName(key_report(raw_rentals, "property_rentals", F.trim("id")))
            .unionByName(key_report(places, "places",
                                    F.concat_ws(":", "feed", F.col("object_id").cast("string")))))


def _orphans(child: DataFrame, child_col: str, parent_values: DataFrame, relation: str) -> DataFrame:
    v = F.trim(F.col(child_col))
    c = child.select(v.alias("child_value")).where(
        F.col("child_value").isNotNull() & (F.col("child_value") != "")
        & (F.upper(F.col("child_value")) != "NULL"))
    orphans = c.join(parent_values, ["child_value"], "left_anti")
    return orphans.groupBy("child_value").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(relation).alias("relation"), "child_value", "rows")


def check_foreign_keys(raw_sales: DataFrame, raw_rentals: DataFrame, places: DataFrame,
                       subzones: DataFrame) -> DataFrame:
    ids = subzones.select(F.col("subzone_id").cast("decimal(38,0)").cast("string").alias("child_value")).distinct()
    codes = subzones.select(F.trim("code").alias("child_value")).distinct()
    return (_orphans(raw_sales, "subzone_id", ids, "property_sales.subzone_id->subzones.subzone_id")
            .unionByName(_orphans(raw_rentals, "subzone_id", ids,
                                  "property_rentals.subzone_id->subzones.subzone_id"))
            .unionByName(_orphans(places, "subzone_code", codes, "places.subzone_code->subzones.code")))


# ---------------------------------------------------------------- merges

SCD_COLUMNS = ["property_id", "property_class", "tenure", "previous_tenure", "tenure_date", "subzone_id"]


def merge_scd3(dim: DataFrame, batch: DataFrame) -> DataFrame:
    """Type-3 merge on tenure: a changed and strictly newer tenure moves the old one to previous.

    Existing keys keep their other attributes; new keys are inserted with a
    null previous tenure. The result is a new snapshot of the whole dimension.
    """
    others = [c for c in dim.columns if c not in SCD_COLUMNS]
    d = dim.select("*", F.lit(True).alias("_in_dim"))
    b = batch.select("property_id", *[F.col(c).alias(f"b_{c}") for c in [*SCD_COLUMNS[1:], *others]])
    j = d.join(b, ["property_id"], "full_outer")
    exists = F.col("_in_dim").isNotNull()
    is_new = ~exists
    changed = exists & F.col("b_tenure").isNotNull() & ~F.col("tenure").eqNullSafe(F.col("b_tenure")) \
        & (F.col("b_tenure_date") > F.col("tenure_date"))
    return j.select(
        "property_id",
        F.when(is_new, F.col("b_property_class")).otherwise(F.col("property_class")).alias("property_class"),
        F.when(is_new | changed, F.col("b_tenure")).otherwise(F.col("tenure")).alias("tenure"),
        F.when(is_new, F.lit(None).cast("string")).when(changed, F.col("tenure"))
        .otherwise(F.col("previous_tenure")).alias("previous_tenure"),
        F.when(is_new | changed, F.col("b_tenure_date")).otherwise(F.col("tenure_date")).alias("tenure_date"),
        *[F.when(is_new, F.col(f"b_{c}")).otherwise(F.col(c)).alias(c) for c in ["subzone_id", *others]])


def merge_insert_only(target: DataFrame, batch: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """(inserted rows, whole table after the merge): batch rows whose key is not in the target."""
    inserted = batch.join(target.select(*keys).distinct(), keys, "left_anti")
    return inserted, target.unionByName(inserted)


def refresh_aggregate(old: DataFrame, fresh: DataFrame, keys: list[str]) -> DataFrame:
    """Every fresh group with its new values, plus old groups absent from it; none deleted."""
    kept = old.join(fresh.select(*keys), keys, "left_anti")
    return fresh.unionByName(kept)


def split_at(df: DataFrame, cutoff: dt.date, date_col: str = "txn_date") -> tuple[DataFrame, DataFrame]:
    c = F.lit(cutoff)
    return df.where(F.col(date_col) < c), df.where(F.col(date_col) >= c)


def with_year_key(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("txn_date"))

