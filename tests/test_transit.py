import datetime as dt

from citypulse.plans import transit
from citypulse.queries import transit as transit_q
from citypulse.queries.sql_statements import available
from oracle import assert_same


def _polls(spark, rows):
    cols = ["poll_id", "polled_at", "stop_id", "service_no", "eta_1", "eta_2", "eta_3",
            "lat_1", "lon_1", "lat_2", "lon_2", "lat_3", "lon_3"]
    return spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'poll_id' else 'double' if c.startswith(('lat', 'lon')) else 'string'}" for c in cols))


def fmt(t):
    return t.strftime("%Y-%m-%dT%H:%M:%S") + "+08:00"


def _row(pid, polled, gap12, gap23=60, day="2026-03-02"):
    base = dt.datetime.fromisoformat(f"{day} 10:00:00")
    e1 = base
    e2 = e1 + dt.timedelta(seconds=gap12)
    e3 = e2 + dt.timedelta(seconds=gap23)
    return (pid, f"{day} {polled}", "S1", "36", fmt(e1), fmt(e2), fmt(e3), 1.3, 103.8, 1.31, 103.81, 1.32, 103.82)


def test_bunching_rate_hand_case(spark):
    rows = [_row(1, "07:00:00.000000", 239), _row(2, "07:00:00.000000", 240),
            _row(3, "07:00:00.000000", -5), _row(4, "07:00:00.000000", 600),
            _row(4, "07:00:00.000000", 600)]  # a repeated poll counts once
    rates = {r.band: r for r in transit.bunching_rate(
        transit.arrival_headways(transit.clean_arrival_polls(_polls(spark, rows)))).collect()}
    assert rates["am_peak"].polls == 4 and rates["am_peak"].bunched == 2
    assert rates["am_peak"].rate == 0.5
    assert {b: rates[b].rate for b in ("am_offpeak", "pm_peak", "pm_offpeak")} == {
        "am_offpeak": 0.0, "pm_peak": 0.0, "pm_offpeak": 0.0}


def test_band_boundaries(spark):
    times = ["06:29:59", "06:30:00", "08:30:00", "17:00:00", "19:00:00", "23:59:59"]
    df = spark.createDataFrame([(dt.datetime.fromisoformat(f"2026-03-02 {t}"),) for t in times],
                               "ts timestamp_ntz")
    got = df.select(transit.batch_band("ts").alias("b"), transit.live_band("ts").alias("l")).collect()
    assert [r.b for r in got] == [None, "am_peak", "am_peak", "pm_peak", "pm_peak", None]
    assert [r.l for r in got] == [None, "am_peak", "am_offpeak", "pm_peak", "pm_offpeak", "pm_offpeak"]


def test_malformed_polls_are_quarantined(spark):
    good = _row(1, "07:00:00.123456", 100)
    short = _row(2, "07:00:00", 100)                      # whole-second poll time: 19 characters
    missing = list(_row(3, "07:00:00.123456", 100))
    missing[6] = ""                                         # no third bus
    raw = _polls(spark, [good, short, tuple(missing)])
    assert [r.poll_id for r in transit.clean_arrival_polls(raw).collect()] == [1]
    reasons = {r.poll_id: r.failure for r in transit.quarantined_polls(raw).collect()}
    assert reasons == {2: "polled_at_length", 3: "eta_3_length"}


def test_alert_rules(spark):
    sched = spark.createDataFrame(
        [(dt.datetime(2026, 3, 1), "36", 1, "08-12", "08-12", "08-12", "08-12")],
        "polled_at timestamp_ntz, service_no string, direction int, am_peak string, "
        "am_offpeak string, pm_peak string, pm_offpeak string")
    rows = [_row(1, "10:00:00.000000", 79 * 60, 5 * 60), _row(2, "10:00:00.000000", 80 * 60, 79 * 60),
            _row(3, "10:00:00.000000", 80 * 60, 80 * 60)]
    gaps = transit.gaps_in_minutes(transit.clean_arrival_polls(_polls(spark, rows)))
    alerts = {r.poll_id: r.alert_bus for r in transit.bunching_alerts(
        gaps, transit.schedule_validity(sched)).collect()}
    assert alerts == {1: 1, 2: 3}


def test_a_poll_meets_one_line_of_a_long_timetable_history(spark):
    """The newest line of the service counts, and lines are not compared one by one with each poll."""
    lines = [(dt.datetime(2026, 3, 1) + dt.timedelta(hours=h), "36", 1, *["01-02" if h == 34 else "99-99"] * 4)
             for h in range(100)]
    sched = spark.createDataFrame([*lines, (None, "36", 1, *["50-60"] * 4), (dt.datetime(2026, 3, 1), None, 1, *["50-60"] * 4)],
                                  "polled_at timestamp_ntz, service_no string, direction int, am_peak string, "
                                  "am_offpeak string, pm_peak string, pm_offpeak string")
    rows = [_row(1, "10:00:00.000000", 9 * 60, 5 * 60), _row(2, "10:59:59.000000", 11 * 60, 11 * 60),
            _row(3, "11:00:00.000000", 11 * 60, 11 * 60)]
    gaps = transit.gaps_in_minutes(transit.clean_arrival_polls(_polls(spark, rows)))
    alerts = transit.bunching_alerts(gaps, transit.schedule_validity(sched))
    assert {r.poll_id: r.limit_min for r in alerts.collect()} == {1: 10, 3: 990}
    assert "valid_to" not in alerts._jdf.queryExecution().optimizedPlan().toString()


def test_current_schedule_minimums(spark):
    sched = spark.createDataFrame(
        [(dt.datetime(2026, 3, 1), "7", 1, "08-12", "-", "8-12", "x"),
         (dt.datetime(2026, 3, 2), "7", 1, "05-09", "-", "8-12", "x"),
         (dt.datetime(2026, 3, 2), "7", 2, "04-09", "10-12", "8-12", None)],
        "polled_at timestamp_ntz, service_no string, direction int, am_peak string, "
        "am_offpeak string, pm_peak string, pm_offpeak string")
    (r,) = transit.current_schedule(sched).collect()
    assert (r.direction, r.am_peak_min, r.am_offpeak_min, r.pm_peak_min, r.pm_offpeak_min) == (2, 4, 10, 8, None)


def test_bunching_rate_matches_sql_statements(spark, small_dir):
    assert_same(transit_q.bunching_rate(spark, small_dir), available()["bunching_rate"], small_dir)
