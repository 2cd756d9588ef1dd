"""Reports that combine several jobs, against plain recalculation and hand-worked cases."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from citypulse.plans.logs import hourly_operations_board
from citypulse.plans.transit import archived_polls, misshapen_lines
from citypulse.queries import customers, warehouse
from citypulse.sources.tables import all_text_schema, scan_csv


def test_board_counts_each_colour(spark):
    # Made-up log lines: one pool message, two disk reports, a heap sample without a time.
    lines = [("app.log.1", "2026-03-02 10:15:00 pool is full"), ("disk.txt.1", "=== h1 2026-03-02T10:00 ==="),
             ("disk.txt.1", "sda 10G 80% /data"), ("disk.txt.1", "sdb 10G 10% /home"), ("heap.txt.1", "s1 soon x 50")]
    table = spark.createDataFrame([(f"/srv/{f}", "h1", i, t) for i, (f, t) in enumerate(lines, 1)] * 2,
                                  "file_path string, host string, line_no long, line string")
    board = {r["area"]: tuple(r)[2:] for r in hourly_operations_board(table).collect()}
    assert board == {"signals": (3, 1, 0, "amber"), "disks": (1, 1, 0, "amber")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_prices_and_yields(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    dim = warehouse.build_property_dim(spark, d).toPandas()[["property_id", "subzone_id", "property_class"]]
    sales = warehouse.sales_fact(spark, d).toPandas().dropna(subset="price_psf").merge(dim, on="property_id")
    sales["price_psf"] = sales["price_psf"].astype(float)
    zones = warehouse.build_subzone_dim(spark, d).toPandas()
    scored = sales.merge(zones, on="subzone_id")
    found = {(r["area_index"], r["score"]): (r["subzones"], r["sales"], r["avg_price_psf"])
             for r in warehouse.price_by_area_score(spark, d).collect()}
    want = {(area, score): (g["subzone_id"].nunique(), len(g), pytest.approx(g["price_psf"].mean()))
            for area in ("amenity", "density", "health", "safety") for score, g in scored.groupby(f"{area}_score")}
    assert found == want and found

    rentals = warehouse.rentals_fact(spark, d).toPandas().merge(dim, on="property_id")
    area = (rentals["area_lo"] + rentals["area_hi"]) / 2
    rentals["rent_psf"] = 12 * pd.to_numeric(rentals["monthly_rent"]) / area.where(area > 0)
    group = ["subzone_id", "year", "property_class"]
    price, rent = sales.groupby(group)["price_psf"].mean(), rentals.groupby(group)["rent_psf"].mean().dropna()
    both = price.index.intersection(rent.index)
    found = {tuple(r)[:3]: r["yield_pct"] for r in warehouse.rental_yield(spark, d).collect()}
    assert found == {key: pytest.approx(100 * rent[key] / price[key]) for key in both}


def test_campaign_ranks_the_most_profitable_customers(spark, mid_dir):
    plan = customers.plan_campaign(spark, mid_dir).toPandas()
    ranked = plan.dropna(subset="campaign_rank").sort_values("campaign_rank")
    best = plan.dropna(subset="profit").sort_values(["profit", "id"], ascending=[False, True]).head(400)
    assert list(ranked["id"]) == list(best["id"]) and plan["id"].is_unique
    assert (plan["predicted"] == plan["decision"]).mean() >= plan["decision"].value_counts(normalize=True).max()


def test_archived_lines_need_all_their_fields(spark):
    good, short = ',"7A",' + "," * 21, "a,b"
    lines = spark.createDataFrame([(good,), (good + ",",), (short,)], "line string")
    assert [r["service_no"] for r in archived_polls(lines).collect()] == ["7A"]
    assert sorted(r["line"] for r in misshapen_lines(lines).collect()) == sorted([good + ",", short])


def test_archived_lines_of_odd_bytes(spark, tmp_path):
    """Quotes go after bytes that are no UTF-8 were replaced, so what they part never becomes one letter."""
    # Made-up, deliberately corrupted lines: a letter cut in two by a quote, a stray byte, no text (null here), too many fields.
    rest = b"," * 22
    (tmp_path / "polls.txt").write_bytes(b"\n".join([
        b'\xc3"\xa9,7"' + rest, b'\xff"",""' + rest, b"", b'"x"' + rest + b',"y",', b'"' + b'","' * 23 + b'"']))
    lines = spark.read.text(str(tmp_path)).select(F.nullif("value", F.lit("")).alias("line"))
    polls = archived_polls(lines)
    assert [tuple(r)[:3] for r in polls.collect()] == [("\ufffd\ufffd", "7", None), ("\ufffd", None, None), (None, None, None)]
    assert sorted(len(r["fields"]) for r in misshapen_lines(lines).collect()) == [25]
    plan = polls._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("replace(") + plan.count("translate(") == 1, "quotes are taken out once, not again to count the fields"


def test_quoted_fields_come_back_unchanged(spark, tmp_path):
    values = ['a,"b"', " x\r\ny ", "007", "NULL", "é\\", None, "tail\n"]
    table = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "k string, v string").coalesce(1)
    (table.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(str(tmp_path / "t")))
    found = scan_csv(spark, str(tmp_path / "t"), all_text_schema(["k", "v"])).orderBy(F.col("k")).collect()
    assert [r["v"] for r in found] == values
