import datetime as dt

from pyspark.sql import functions as F

from citypulse.plans import warehouse as wh

ZONE_SCHEMA = ("subzone_id long, code string, name string, area_name string, shape_area double, "
               "population long, age_counts array<int>, dengue_cluster_areas array<double>, "
               "malaria_cluster_areas array<double>, police_districts array<string>")


def _zones(spark, rows):
    return spark.createDataFrame(rows, ZONE_SCHEMA)


def test_area_scores(spark):
    bands = [1] * 18
    zones = _zones(spark, [
        (1, "Z1", "ONE", "A", 1e6, 10_000, bands, None, None, [" north ", "South"]),
        (2, "Z2", "TWO", "A", 1e6, 10_001, bands[:5] + [None] + bands[6:], [], None, []),
        (3, "Z3", "THREE", "A", 1_000.0, 500, None, [60.0, 40.0], None, None),
        (4, "Z4", "FOUR", "A", 1e6, 500, bands, None, None, ["NORTH", "South", "north"]),
    ])
    dens = {r.subzone_id: r for r in wh.density_index(zones).collect()}
    assert (dens[1].density_score, dens[2].density_score) == (1, 2)
    assert dens[1].young == 6 and dens[2].young is None and dens[3].old is None
    health = {r.subzone_id: r for r in wh.health_index(zones).collect()}
    assert (health[1].mean_ratio, health[1].health_score) == (0.0, 5)
    assert (health[3].mean_ratio, health[3].health_score) == (5.0, 4)
    crimes = spark.createDataFrame([(2020, "D", "North", "x", 30.0), (2021, "D", "south ", "y", 20.0),
                                    (2021, "D", "South", "z", None)],
                                   "year int, division string, district string, offence string, cases double")
    safety = {r.subzone_id: r for r in wh.safety_index(zones, crimes).collect()}
    assert abs(safety[4].safety_index - 200.0) < 1e-9 and safety[4].safety_score == 2
    assert safety[2].safety_index == 0.0 and safety[2].safety_score == 1


def test_amenity_index_hand_cases(spark):
    zones = _zones(spark, [(1, "Z1", "A", "A", 1.0, 1, None, None, None, None),
                           (2, "Z2", "B", "A", 1.0, 1, None, None, None, None),
                           (3, "Z3", "C", "A", 1.0, 1, None, None, None, None)])
    amen = spark.createDataFrame([("GY1", "Gyms", 2), ("GY2", "Gyms", 2), ("GY1", "Gyms", 3),
                                  ("GY2", "Gyms", 3), ("SP1", "Sport", 3), ("T1", "bus_stop", 3)],
                                 "amenity_id string, amenity_type string, subzone_id long")
    got = {r.subzone_id: r.amenity_score for r in wh.amenity_index(amen, zones).collect()}
    assert got == {1: 1, 2: 1, 3: 2}


def test_staging_types_and_quarantine(spark):
    cols = wh.SALE_COLUMNS
    raw = spark.createDataFrame([
        ["1", "10", "1", "1", "", "", "", "7", "1.3", "103.8", "", "", "01 to 05", "NULL", "100.005", "New", "2020-01-31"],
        ["1", "10", "1", "1", "", "", "", "7", "1.3", "103.8", "", "", "01 to 05", "NULL", "100.005", "New", "2020-01-31"],
        ["2", "11", "4", "x", "", "", "", "7", "", "", "", "", "", "", "5", "New", "2020-02-31"],
        ["3", " NULL ", "4", "2", "", "", "", "7", "", "", "", "", "", "", "5", "New", "2020-02-01"],
    ], ", ".join(f"{c} string" for c in cols))
    typed = wh.type_sales(raw)
    staged = wh.stage(typed).collect()
    assert len(staged) == 1 and staged[0].price_psf == __import__("decimal").Decimal("100.01")
    assert staged[0].bedrooms is None and staged[0].txn_date == dt.date(2020, 1, 31)
    assert {r.id: r.reject_reason for r in wh.rejected(typed).collect()} == {2: "txn_date", 3: "property_id"}


def test_property_dim_prefers_latest_sale(spark):
    schema = "id long, property_id long, txn_date date, type_code int, tenure_code int, subzone_id long, " \
             "completion_year int, lat double, lon double"
    sales = spark.createDataFrame([(1, 10, dt.date(2020, 1, 1), 1, 1, 7, 2000, 1.3, 103.8),
                                   (2, 10, dt.date(2021, 1, 1), 4, 2, 7, 2000, 1.3, 103.8),
                                   (3, 10, dt.date(2021, 1, 1), 9, 3, 7, 2000, 1.3, 103.8)], schema)
    rentals = spark.createDataFrame([(9, 10, dt.date(2025, 1, 1), 1, 1, 7, 2000, 1.3, 103.8),
                                     (8, 11, dt.date(2025, 1, 1), 2, 2, 7, 2000, 1.3, 103.8),
                                     (7, 12, dt.date(2025, 1, 1), 2, 2, 99, 2000, 1.3, 103.8)], schema)
    zones = _zones(spark, [(7, "Z7", "S", "A", 1.0, 1, None, None, None, None)])
    dim = {r.property_id: r for r in wh.build_property_dim(sales, rentals, zones).collect()}
    assert set(dim) == {10, 11}
    assert (dim[10].property_class, dim[10].tenure, dim[10].tenure_date) == ("Landed", "Unknown", dt.date(2021, 1, 1))
    assert (dim[11].property_class, dim[11].tenure) == ("Private", "Leasehold")


def test_scd3_merge_cases_and_idempotence(spark):
    schema = "property_id long, property_class string, tenure string, previous_tenure string, " \
             "tenure_date date, subzone_id long"
    dim = spark.createDataFrame([(1, "Private", "Freehold", None, dt.date(2020, 1, 1), 7),
                                 (2, "Private", "Freehold", None, dt.date(2020, 1, 1), 7),
                                 (3, "Private", "Freehold", None, dt.date(2020, 1, 1), 7)], schema)
    batch = spark.createDataFrame([(1, "Public", "Leasehold", None, dt.date(2021, 1, 1), 8),
                                   (2, "Public", "Leasehold", None, dt.date(2020, 1, 1), 8),
                                   (3, "Public", "Freehold", None, dt.date(2021, 1, 1), 8),
                                   (4, "Public", "Leasehold", None, dt.date(2021, 1, 1), 8)], schema)
    merged = wh.merge_scd3(dim, batch)
    got = {r.property_id: tuple(r)[1:] for r in merged.collect()}
    assert got[1] == ("Private", "Leasehold", "Freehold", dt.date(2021, 1, 1), 7)
    assert got[2] == ("Private", "Freehold", None, dt.date(2020, 1, 1), 7)
    assert got[3] == ("Private", "Freehold", None, dt.date(2020, 1, 1), 7)
    assert got[4] == ("Public", "Leasehold", None, dt.date(2021, 1, 1), 8)
    again = {r.property_id: tuple(r)[1:] for r in wh.merge_scd3(merged, batch).collect()}
    assert again == got


def test_insert_only_merge(spark):
    schema = "sale_id long, property_id long, txn_date date"
    target = spark.createDataFrame([(1, 10, dt.date(2020, 1, 1))], schema)
    batch = spark.createDataFrame([(2, 10, dt.date(2020, 1, 1)), (3, 11, dt.date(2021, 1, 1)),
                                   (4, 11, dt.date(2021, 1, 1))], schema)
    inserted, merged = wh.merge_insert_only(target, batch, ["property_id", "txn_date"])
    assert sorted(r.sale_id for r in inserted.collect()) == [3, 4]
    again, _ = wh.merge_insert_only(merged, batch, ["property_id", "txn_date"])
    assert again.count() == 0


def test_key_and_foreign_key_reports(spark):
    raw = spark.createDataFrame([(" 1", "99"), ("1", "99"), ("2", "NULL"), ("3", "7"), ("4", "8")],
                                "id string, subzone_id string")
    keys = wh.key_report(raw.select("id"), "t", F.trim("id")).collect()
    assert [(r.key_value, r.rows, r.distinct_rows) for r in keys] == [("1", 2, 2)]
    zones = spark.createDataFrame([(7, "Z7")], "subzone_id long, code string")
    ids = zones.select(F.col("subzone_id").cast("string").alias("child_value"))
    orphans = {r.child_value: r.rows for r in wh._orphans(raw, "subzone_id", ids, "r").collect()}
    assert orphans == {"99": 2, "8": 1}
