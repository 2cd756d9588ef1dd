import json

from citypulse.plans.transit import timetable_periods
from citypulse.queries.transit import load_schedule_responses, load_speed_responses, schedule_history
from citypulse.sources.feeds import SCHEDULE_FIELDS, SPEED_FIELDS, listed_items, unreadable_lists

RESPONSES = "response_id long, polled_at string, body string"


def answer(*items):
    return json.dumps({"value": list(items)})


def test_items_of_made_up_answers(spark):
    link = {"LinkID": "12", "MaximumSpeed": 60, "MinimumSpeed": 50, "SpeedBand": "x", "RoadName": ""}
    table = spark.createDataFrame([
        (1, "2026-03-02 08:00:00.000001", answer(link, 7, None, {"LinkID": 13, "MinimumSpeed": 1.5, "SpeedBand": 4})),
        (1, "2026-03-02 08:00:00.000001", answer(link, 7, None, {"LinkID": 13, "MinimumSpeed": 1.5, "SpeedBand": 4})),
        (2, "never", answer({})), (3, None, answer()), (4, None, answer(link)[:-3]), (5, None, "busy"),
        (6, None, '{"value": {"LinkID": 1}}'), (7, None, None), (8, None, "[1]")], RESPONSES)
    found = sorted(listed_items(table, SPEED_FIELDS).collect())
    assert [(r["response_id"], r["position"], r["link_id"], r["max_speed"], r["min_speed"], r["road_name"], r["speed_band"])
            for r in found] == [(1, 0, 12, "60", 50, "", None), (1, 3, 13, None, None, None, 4), (2, 0, *[None] * 5)]
    assert found[0]["polled_at"].microsecond == 1 and found[2]["polled_at"] is None
    assert sorted(r["response_id"] for r in unreadable_lists(table).collect()) == [4, 5, 6, 7, 8]


def test_periods_of_unchanged_frequencies(spark):
    def line(peak, **more):
        return {"ServiceNo": "7", "Direction": 1, "AM_Peak_Freq": peak, "PM_Peak_Freq": "-"} | more

    days = [("02", answer(line("08-12"), line("9-12", Direction="2"))), ("03", answer(line("8-14"))), ("04", answer()),
            ("05", answer(line("10-12"), line("5-9"))), ("06", answer(line("-"))), ("07", answer(line(None))),
            ("08", answer(line("8-12"), line("8-12", ServiceNo=None)))]
    table = spark.createDataFrame([(i, f"2026-03-{day} 08:00:00", body) for i, (day, body) in enumerate(days)], RESPONSES)
    found = timetable_periods(listed_items(table, SCHEDULE_FIELDS)).orderBy("direction", "valid_from").collect()
    assert [(r["direction"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["am_peak_min"], r["polls"])
            for r in found] == [(1, 2, 5, 8, 2), (1, 5, 6, 5, 1), (1, 6, 8, None, 2), (1, 8, None, 8, 1), (2, 2, None, 9, 1)]


def test_loads_append_lines_and_quarantine_the_rest(spark, odd_dir, tmp_path):
    for load, name, table in ((load_schedule_responses, "schedule_responses", "schedule"),
                              (load_speed_responses, "speed_responses", "road_speeds")):
        rows = load(spark, odd_dir, str(tmp_path)).count()
        load(spark, odd_dir, str(tmp_path))
        assert rows and spark.read.parquet(str(tmp_path / table)).count() == 2 * rows
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() > 0
    assert schedule_history(spark, odd_dir).count() > 0
