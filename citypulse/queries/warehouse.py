"""Warehouse jobs over a folder of landed tables: each takes (spark, data_dir).

Jobs that must persist tables write them under a fresh folder of the shared
checkpoint root (see ``citypulse.session.work_dir``) and return what they
wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.plans import warehouse as wh
from citypulse.session import work_dir
from citypulse.sources.sinks import (append_table, create_if_absent, overwrite_table)
from citypulse.sources.tables import all_text_schema, read_as_text, read_table, scan_csv

CUTOFF = wh.DEFAULT_CUTOFF


def _raw_sales(spark, d):
    return read_as_text(spark, d, "property_sales", wh.SALE_COLUMNS)


def _raw_rentals(spark, d):
    return read_as_text(spark, d, "property_rentals", wh.RENTAL_COLUMNS)


def _staged(spark: SparkSession, d: str) -> tuple[DataFrame, DataFrame]:
    return (wh.stage(wh.type_sales(_raw_sales(spark, d))),
            wh.stage(wh.type_rentals(_raw_rentals(spark, d))))


def _subzones(spark, d):
    return read_table(spark, d, "subzones")


def _dim(spark, d, sales=None, rentals=None):
    if sales is None:
        sales, rentals = _staged(spark, d)
    return wh.build_property_dim(sales, rentals, _subzones(spark, d))


def stage_property_sales(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Type raw sales; quarantine rejects with the reason; overwrite the staging table."""
    typed = wh.type_sales(_raw_sales(spark, data_dir))
    out = root or work_dir(spark, "stage_property_sales")
    overwrite_table(wh.rejected(typed), os.path.join(out, "quarantine"))
    path = os.path.join(out, "staging")
    overwrite_table(wh.stage(typed), path)
    return spark.read.parquet(path).select(*wh.SALE_STAGE_COLUMNS)


def stage_property_rentals(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    typed = wh.type_rentals(_raw_rentals(spark, data_dir))
    out = root or work_dir(spark, "stage_property_rentals")
    overwrite_table(wh.rejected(typed), os.path.join(out, "quarantine"))
    path = os.path.join(out, "staging")
    overwrite_table(wh.stage(typed), path)
    return spark.read.parquet(path).select(*wh.RENTAL_STAGE_COLUMNS)


def latest_sale_per_property(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, _ = _staged(spark, data_dir)
    return wh.latest_sale_per_property(sales).select(
        "property_id", "id", "txn_date", "type_code", "tenure_code", "subzone_id", "price_psf")


def rental_only_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, rentals = _staged(spark, data_dir)
    return wh.rental_only_properties(sales, rentals).select(
        "property_id", "id", "txn_date", "type_code", "tenure_code", "subzone_id")


def build_property_dim(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Create the property dimension at ``path`` (a new folder by default) only if absent; return it read back."""
    path = path or os.path.join(work_dir(spark, "property_dim"), "dim")
    create_if_absent(_dim(spark, data_dir), path)
    return spark.read.parquet(path).select(*wh.DIM_COLUMNS)


def property_access_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access metrics of every property, written with its dimension as a new snapshot."""
    path = os.path.join(work_dir(spark, "property_dim_access"), "snapshot")
    overwrite_table(wh.with_access_metrics(_dim(spark, data_dir), read_table(spark, data_dir, "property_access")), path)
    return spark.read.parquet(path).select("property_id", *wh.ACCESS_NUMBERS, *wh.ACCESS_LISTS)


def build_amenity_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.build_amenity_dim(read_table(spark, data_dir, "places"), _subzones(spark, data_dir))


def build_date_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.build_date_dim(*_staged(spark, data_dir))


def sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact written partitioned by year, read back."""
    sales, rentals = _staged(spark, data_dir)
    path = os.path.join(work_dir(spark, "sales_fact"), "fact")
    overwrite_table(wh.sales_fact(sales, _dim(spark, data_dir, sales, rentals)), path, ["year"])
    return spark.read.parquet(path).select("sale_id", "property_id", "txn_date", "price_psf",
                                           "txn_type", "floor_no", "bedrooms", "year")


def rentals_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, rentals = _staged(spark, data_dir)
    path = os.path.join(work_dir(spark, "rentals_fact"), "fact")
    overwrite_table(wh.rentals_fact(rentals, _dim(spark, data_dir, sales, rentals)), path, ["year"])
    return spark.read.parquet(path).select("rental_id", "property_id", "txn_date", "monthly_rent",
                                           "area_lo", "area_hi", "bedrooms", "year")


def property_amenity_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    amenities = wh.build_amenity_dim(read_table(spark, data_dir, "places"), _subzones(spark, data_dir))
    return wh.property_amenity_bridge(_dim(spark, data_dir), amenities)


def yearly_price_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, rentals = _staged(spark, data_dir)
    dim = _dim(spark, data_dir, sales, rentals)
    return wh.yearly_price_fact(wh.sales_fact(sales, dim), dim)


def amenity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    zones = _subzones(spark, data_dir)
    return wh.amenity_index(wh.build_amenity_dim(read_table(spark, data_dir, "places"), zones), zones)


def density_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.density_index(_subzones(spark, data_dir))


def health_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.health_index(_subzones(spark, data_dir))


def safety_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.safety_index(_subzones(spark, data_dir), read_table(spark, data_dir, "district_crimes"))


def build_subzone_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    zones = _subzones(spark, data_dir)
    return wh.build_subzone_dim(zones, amenity_index(spark, data_dir), wh.density_index(zones),
                                wh.health_index(zones), safety_index(spark, data_dir))


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.check_keys(_raw_sales(spark, data_dir), _raw_rentals(spark, data_dir),
                         read_table(spark, data_dir, "places"))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.check_foreign_keys(_raw_sales(spark, data_dir), _raw_rentals(spark, data_dir),
                                 read_table(spark, data_dir, "places"), _subzones(spark, data_dir))


def price_by_area_score(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, rentals = _staged(spark, data_dir)
    dim = _dim(spark, data_dir, sales, rentals)
    return wh.price_by_area_score(wh.sales_fact(sales, dim), dim, build_subzone_dim(spark, data_dir))


def rental_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, rentals = _staged(spark, data_dir)
    dim = _dim(spark, data_dir, sales, rentals)
    return wh.rental_yield(wh.sales_fact(sales, dim), wh.rentals_fact(rentals, dim), dim)


RAW_TABLES = {"property_sales": wh.SALE_COLUMNS, "property_rentals": wh.RENTAL_COLUMNS,
              "property_access": wh.ACCESS_COLUMNS}


def load_raw_extracts(spark: SparkSession, extracts: str, root: str | None = None) -> DataFrame:
    """Load the comma-separated files below ``extracts``, a folder for each raw table, as text.

    Each raw table below ``root`` is replaced. Returns its name and fields for every record.
    """
    root, loaded = root or work_dir(spark, "raw"), []
    for name, columns in RAW_TABLES.items():
        path = os.path.join(root, name)
        overwrite_table(scan_csv(spark, os.path.join(extracts, name), all_text_schema(columns)), path)
        loaded.append(spark.read.parquet(path).select(F.lit(name).alias("raw_table"), F.array(*columns).alias("fields")))
    return reduce(DataFrame.unionByName, loaded)


# ---------------------------------------------------------------- increments

def _split_inputs(spark: SparkSession, data_dir: str, cutoff: dt.date):
    sales, rentals = _staged(spark, data_dir)
    old_s, new_s = wh.split_at(sales, cutoff)
    old_r, new_r = wh.split_at(rentals, cutoff)
    return sales, rentals, old_s, new_s, old_r, new_r


def _merged_dim(spark, data_dir, old_s, new_s, old_r, new_r) -> DataFrame:
    zones = _subzones(spark, data_dir)
    return wh.merge_scd3(wh.build_property_dim(old_s, old_r, zones),
                         wh.build_property_dim(new_s, new_r, zones))


def merge_property_scd3(spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Merge newer transactions into the dimension; the result is written as a new snapshot."""
    _, _, old_s, new_s, old_r, new_r = _split_inputs(spark, data_dir, cutoff)
    path = os.path.join(work_dir(spark, "property_dim_scd3"), "snapshot")
    overwrite_table(_merged_dim(spark, data_dir, old_s, new_s, old_r, new_r), path)
    return spark.read.parquet(path).select(*wh.SCD_COLUMNS)


def _fact_merge(spark, fact: DataFrame, name: str, key_cols, out_cols, cutoff) -> DataFrame:
    """Write the target fact, append only the inserted batch rows, read the result back."""
    target, batch = wh.split_at(fact, cutoff)
    path = os.path.join(work_dir(spark, name), "fact")
    overwrite_table(target, path, ["year"])
    current = spark.read.parquet(path)
    inserted, _ = wh.merge_insert_only(current, batch.select(*current.columns), key_cols)
    # The inserted rows are computed against the written target before appending.
    staged = os.path.join(os.path.dirname(path), "inserted")
    overwrite_table(inserted, staged)
    append_table(spark.read.parquet(staged), path, ["year"])
    return spark.read.parquet(path).select(*out_cols)


def merge_new_sales(spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    sales, rentals = _staged(spark, data_dir)
    fact = wh.sales_fact(sales, _dim(spark, data_dir, sales, rentals))
    return _fact_merge(spark, fact, "sales_fact_merge", ["property_id", "txn_date"],
                       ["sale_id", "property_id", "txn_date", "price_psf", "year"], cutoff)


def merge_new_rentals(spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    sales, rentals = _staged(spark, data_dir)
    fact = wh.rentals_fact(rentals, _dim(spark, data_dir, sales, rentals))
    return _fact_merge(spark, fact, "rentals_fact_merge", ["property_id", "txn_date"],
                       ["rental_id", "property_id", "txn_date", "monthly_rent", "year"], cutoff)


def refresh_price_aggregate(spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    sales, rentals, old_s, new_s, old_r, new_r = _split_inputs(spark, data_dir, cutoff)
    zones = _subzones(spark, data_dir)
    old_dim = wh.build_property_dim(old_s, old_r, zones)
    old_agg = wh.yearly_price_fact(wh.sales_fact(old_s, old_dim), old_dim)
    full_fact = wh.sales_fact(sales, wh.build_property_dim(sales, rentals, zones))
    target, batch = wh.split_at(full_fact, cutoff)
    _, merged_fact = wh.merge_insert_only(target, batch, ["property_id", "txn_date"])
    merged_dim = wh.merge_scd3(old_dim, wh.build_property_dim(new_s, new_r, zones))
    fresh = wh.yearly_price_fact(merged_fact, merged_dim)
    return wh.refresh_aggregate(old_agg, fresh, ["subzone_id", "year", "property_class"])


def _summary(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    parts = [spark.read.parquet(p).groupBy().count().select(F.lit(n).alias("table_name"),
                                                            F.col("count").alias("rows"))
             for n, p in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def warehouse_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, build dimensions, bridge, facts, indices, aggregate and constraint reports.

    Every table is written under one fresh folder; the result lists each
    table with its row count, read back from what was written.
    """
    root = work_dir(spark, "warehouse")
    p = {n: os.path.join(root, n) for n in (
        "staging_sales", "staging_rentals", "quarantine_sales", "quarantine_rentals",
        "dim_property", "dim_amenity", "dim_date", "dim_subzone", "bridge_property_amenity",
        "fact_sales", "fact_rentals", "agg_yearly_price", "report_keys", "report_foreign_keys")}
    typed_s = wh.type_sales(_raw_sales(spark, data_dir))
    typed_r = wh.type_rentals(_raw_rentals(spark, data_dir))
    overwrite_table(wh.rejected(typed_s), p["quarantine_sales"])
    overwrite_table(wh.rejected(typed_r), p["quarantine_rentals"])
    overwrite_table(wh.stage(typed_s), p["staging_sales"])
    overwrite_table(wh.stage(typed_r), p["staging_rentals"])
    sales, rentals = spark.read.parquet(p["staging_sales"]), spark.read.parquet(p["staging_rentals"])
    zones = _subzones(spark, data_dir)
    places = read_table(spark, data_dir, "places")
    create_if_absent(wh.build_property_dim(sales, rentals, zones), p["dim_property"])
    dim = spark.read.parquet(p["dim_property"])
    overwrite_table(wh.build_amenity_dim(places, zones), p["dim_amenity"])
    amenities = spark.read.parquet(p["dim_amenity"])
    overwrite_table(wh.build_date_dim(sales, rentals), p["dim_date"])
    overwrite_table(wh.property_amenity_bridge(dim, amenities), p["bridge_property_amenity"])
    overwrite_table(wh.sales_fact(sales, dim), p["fact_sales"], ["year"])
    overwrite_table(wh.rentals_fact(rentals, dim), p["fact_rentals"], ["year"])
    crimes = read_table(spark, data_dir, "district_crimes")
    overwrite_table(wh.build_subzone_dim(zones, wh.amenity_index(amenities, zones),
                                         wh.density_index(zones), wh.health_index(zones),
                                         wh.safety_index(zones, crimes)), p["dim_subzone"])
    overwrite_table(wh.yearly_price_fact(spark.read.parquet(p["fact_sales"]), dim),
                    p["agg_yearly_price"])
    raw_s, raw_r = _raw_sales(spark, data_dir), _raw_rentals(spark, data_dir)
    overwrite_table(wh.check_keys(raw_s, raw_r, places), p["report_keys"])
    overwrite_table(wh.check_foreign_keys(raw_s, raw_r, places, zones), p["report_foreign_keys"])
    return _summary(spark, p)


def incremental_load(spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Restage the batch, then merge dimension, both facts and the aggregate, in that order.

    The initial state is the load of everything dated before ``cutoff``; the
    batch is everything on or after it. Each merge writes a new snapshot.
    """
    root = work_dir(spark, "incremental")
    p = {n: os.path.join(root, n) for n in (
        "batch_sales", "batch_rentals", "dim_property", "fact_sales", "fact_rentals",
        "agg_yearly_price")}
    sales, rentals, old_s, new_s, old_r, new_r = _split_inputs(spark, data_dir, cutoff)
    zones = _subzones(spark, data_dir)
    overwrite_table(new_s, p["batch_sales"])
    overwrite_table(new_r, p["batch_rentals"])
    b_s, b_r = spark.read.parquet(p["batch_sales"]), spark.read.parquet(p["batch_rentals"])
    old_dim = wh.build_property_dim(old_s, old_r, zones)
    overwrite_table(wh.merge_scd3(old_dim, wh.build_property_dim(b_s, b_r, zones)), p["dim_property"])
    dim = spark.read.parquet(p["dim_property"])
    for fact_name, old_fact, batch_fact in (
            ("fact_sales", wh.sales_fact(old_s, old_dim), wh.sales_fact(b_s, dim)),
            ("fact_rentals", wh.rentals_fact(old_r, old_dim), wh.rentals_fact(b_r, dim))):
        overwrite_table(old_fact, p[fact_name], ["year"])
        target = spark.read.parquet(p[fact_name])
        inserted, _ = wh.merge_insert_only(target, batch_fact.select(*target.columns),
                                           ["property_id", "txn_date"])
        tmp = p[fact_name] + "_inserted"
        overwrite_table(inserted, tmp)
        append_table(spark.read.parquet(tmp), p[fact_name], ["year"])
    old_agg = wh.yearly_price_fact(wh.sales_fact(old_s, old_dim), old_dim)
    fresh = wh.yearly_price_fact(spark.read.parquet(p["fact_sales"]), dim)
    overwrite_table(wh.refresh_aggregate(old_agg, fresh, ["subzone_id", "year", "property_class"]),
                    p["agg_yearly_price"])
    return _summary(spark, p)
