"""Bus bunching: poll validation, headways, time-of-day bands and rates.

A poll records the next three buses of one service at one stop. Buses are
"bunched" when the gap between the first two is below a band-specific limit.
All jobs share ``clean_arrival_polls`` so batch and stream read polls alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.functions.columns import (hms_micros, micros_of_day, parse_local_time,
                                         seconds_between)
from citypulse.operators.relational import attach_latest

POLL_TIME_LEN = 26   # yyyy-MM-dd HH:mm:ss.SSSSSS
ETA_LEN = 25         # yyyy-MM-ddTHH:mm:ss+hh:mm
ETA_LOCAL_LEN = 19   # the estimate without its offset

# Batch bands: (name, start, end, start inclusive, end inclusive, limit seconds).
BATCH_BANDS = [
    ("am_peak", (6, 30, 0), (8, 30, 0), True, True, 240),
    ("am_offpeak", (8, 30, 0), (17, 0, 0), False, False, 1800),
    ("pm_peak", (17, 0, 0), (19, 0, 0), True, True, 420),
    ("pm_offpeak", (19, 0, 0), (23, 59, 59), False, False, 780),
]

# Live bands are half-open [start, end); the last one runs to midnight.
LIVE_BANDS = [
    ("am_peak", (6, 30, 0), (8, 30, 0)),
    ("am_offpeak", (8, 30, 0), (17, 0, 0)),
    ("pm_peak", (17, 0, 0), (19, 0, 0)),
    ("pm_offpeak", (19, 0, 0), (24, 0, 0)),
]

BAND_NAMES = [b[0] for b in BATCH_BANDS]
SCHEDULE_BANDS = ["am_peak", "am_offpeak", "pm_peak", "pm_offpeak"]

CLEAN_COLUMNS = ["poll_id", "service_no", "stop_id", "polled_at", "eta_1", "eta_2", "eta_3",
                 "lat_1", "lon_1", "lat_2", "lon_2", "lat_3", "lon_3"]


def typed_poll_columns() -> list[Column]:
    return [
        parse_local_time("polled_at").alias("polled_at_ts"),
        parse_local_time("eta_1", ETA_LOCAL_LEN).alias("eta_1_ts"),
        parse_local_time("eta_2", ETA_LOCAL_LEN).alias("eta_2_ts"),
        parse_local_time("eta_3", ETA_LOCAL_LEN).alias("eta_3_ts"),
    ]


def poll_failure() -> Column:
    """Name of the first failed well-formedness check, null for a good poll."""
    checks = [
        (F.coalesce(F.length("polled_at"), F.lit(0)) != POLL_TIME_LEN, "polled_at_length"),
        (F.col("polled_at_ts").isNull(), "polled_at_parse"),
    ]
    for k in (1, 2, 3):
        checks.append((F.coalesce(F.length(f"eta_{k}"), F.lit(0)) != ETA_LEN, f"eta_{k}_length"))
        checks.append((F.col(f"eta_{k}_ts").isNull(), f"eta_{k}_parse"))
    expr = None
    for cond, name in checks:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def validate_polls(raw: DataFrame) -> DataFrame:
    """Raw polls with typed times and a ``failure`` column (null when well formed)."""
    typed = raw.select("*", *typed_poll_columns())
    return typed.withColumn("failure", poll_failure())


def clean_polls_rows(validated: DataFrame) -> DataFrame:
    """Well-formed rows typed, not yet deduplicated (stream-friendly)."""
    return validated.where(F.col("failure").isNull()).select(
        "poll_id", "service_no", "stop_id",
        F.col("polled_at_ts").alias("polled_at"),
        F.col("eta_1_ts").alias("eta_1"), F.col("eta_2_ts").alias("eta_2"),
        F.col("eta_3_ts").alias("eta_3"),
        "lat_1", "lon_1", "lat_2", "lon_2", "lat_3", "lon_3")


def clean_arrival_polls(raw: DataFrame) -> DataFrame:
    """One typed row per distinct well-formed poll_id.

    Repeats of a poll_id are identical copies, so ``dropDuplicates`` on the
    key keeps any one of them; Spark deduplicates partially before the shuffle.
    """
    return clean_polls_rows(validate_polls(raw)).dropDuplicates(["poll_id"])


def quarantined_polls(raw: DataFrame) -> DataFrame:
    """Malformed polls as landed, with the name of the failed check."""
    return (validate_polls(raw).where(F.col("failure").isNotNull())
            .select(*raw.columns, "failure"))


def with_gaps_seconds(clean: DataFrame) -> DataFrame:
    return clean.select(
        "*",
        seconds_between("eta_1", "eta_2").alias("gap_12_s"),
        seconds_between("eta_2", "eta_3").alias("gap_23_s"))


def arrival_headways(clean: DataFrame) -> DataFrame:
    """Signed whole seconds from bus 1 to bus 2 and from bus 2 to bus 3."""
    return with_gaps_seconds(clean).select("poll_id", "service_no", "polled_at",
                                           "gap_12_s", "gap_23_s")


def batch_band(ts: str | Column) -> Column:
    """Batch time-of-day band, to the microsecond; null outside every band."""
    t = micros_of_day(ts)
    expr = None
    for name, start, end, start_in, end_in, _ in BATCH_BANDS:
        lo, hi = hms_micros(*start), hms_micros(*end)
        cond = (t >= lo if start_in else t > lo) & (t <= hi if end_in else t < hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def batch_limit_seconds(band: str | Column) -> Column:
    b = F.col(band) if isinstance(band, str) else band
    expr = None
    for name, *_, limit in BATCH_BANDS:
        expr = F.when(b == name, F.lit(limit)) if expr is None else expr.when(b == name, F.lit(limit))
    return expr


def live_band(ts: str | Column) -> Column:
    """Live band: half-open intervals, the last one up to midnight."""
    t = micros_of_day(ts)
    expr = None
    for name, start, end in LIVE_BANDS:
        cond = (t >= hms_micros(*start)) & (t < hms_micros(*end))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def banded_headways(headways: DataFrame) -> DataFrame:
    """Headways with band, limit and the bunched flag (gap strictly under the limit)."""
    banded = headways.withColumn("band", batch_band("polled_at"))
    return banded.withColumn("limit_s", batch_limit_seconds("band")).withColumn(
        "is_bunched", F.col("gap_12_s") < F.col("limit_s"))


def bunching_rate(headways: DataFrame) -> DataFrame:
    """Four rows, one per band: polls, bunched polls and their fraction.

    A single conditional aggregate reads the polls once; ``stack`` turns the
    one-row result into band rows so an empty band still appears with 0.
    """
    banded = banded_headways(headways)
    aggs = []
    for name in BAND_NAMES:
        in_band = F.col("band") == name
        aggs.append(F.count_if(in_band).alias(f"{name}_polls"))
        aggs.append(F.count_if(in_band & F.col("is_bunched")).alias(f"{name}_bunched"))
    totals = banded.agg(*aggs)
    stack_args = ", ".join(f"'{n}', {n}_polls, {n}_bunched" for n in BAND_NAMES)
    rows = totals.selectExpr(f"stack({len(BAND_NAMES)}, {stack_args}) as (band, polls, bunched)")
    return rows.select(
        "band", F.col("polls").cast("long"), F.col("bunched").cast("long"),
        F.coalesce(F.try_divide(F.col("bunched"), F.col("polls")), F.lit(0.0)).cast("double")
        .alias("rate"))


def bunching_report(rates: DataFrame) -> DataFrame:
    """AM and PM rows with peak and off-peak columns."""
    r = rates.select(
        F.when(F.col("band").startswith("am"), "AM").otherwise("PM").alias("period"),
        F.when(F.col("band").endswith("offpeak"), "offpeak").otherwise("peak").alias("kind"),
        "rate")
    return (r.groupBy("period").pivot("kind", ["peak", "offpeak"]).agg(F.first("rate"))
            .select("period", F.col("peak").cast("double"), F.col("offpeak").cast("double")))


def daily_service_bunching(headways: DataFrame) -> DataFrame:
    """Rate per service, poll date and band; polls outside every band are left out.

    The group key includes the date, so even a service holding a large share of
    polls spreads over many groups, and partial aggregation runs before the shuffle.
    """
    banded = banded_headways(headways).where(F.col("band").isNotNull())
    g = banded.groupBy("service_no", F.to_date("polled_at").alias("poll_date"), "band").agg(
        F.count(F.lit(1)).alias("polls"), F.count_if("is_bunched").alias("bunched"))
    return g.select("service_no", "poll_date", "band", "polls", "bunched",
                    (F.col("bunched") / F.col("polls")).cast("double").alias("rate"))


def min_frequency(c: str | Column) -> Column:
    """Integer before the hyphen of ``lo-hi``; null for ``-`` or unparsable text."""
    x = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract(x, r"^\s*(\d+)\s*-", 1).try_cast("int")


def current_schedule(schedules: DataFrame) -> DataFrame:
    """Newest line per service: latest polled_at, then highest direction.

    ``max_by`` over a struct ordering key is a plain hash aggregate with
    partial aggregation, cheaper than a window over the whole table.
    """
    s = schedules.select("service_no", "polled_at", "direction", *SCHEDULE_BANDS,
                         *[min_frequency(b).alias(f"{b}_min") for b in SCHEDULE_BANDS])
    # Different lines sharing time and direction are ordered by their band texts, for determinism.
    order = F.struct("polled_at", "direction", *SCHEDULE_BANDS)
    picked = s.groupBy("service_no").agg(
        F.max_by(F.struct("polled_at", "direction", *[f"{b}_min" for b in SCHEDULE_BANDS]), order).alias("r"))
    return picked.select("service_no", "r.polled_at", "r.direction",
                         *[f"r.{b}_min" for b in SCHEDULE_BANDS])


def latest_bus_positions(raw: DataFrame) -> DataFrame:
    """Distinct bus positions at each service's newest parsable poll time."""
    t = F.when(F.length("polled_at").isin(19, POLL_TIME_LEN), parse_local_time("polled_at"))
    polls = raw.select("service_no", t.alias("polled_at"),
                       "lat_1", "lon_1", "lat_2", "lon_2", "lat_3", "lon_3").where(
        F.col("polled_at").isNotNull())
    newest = polls.groupBy("service_no").agg(F.max("polled_at").alias("polled_at"))
    at_newest = polls.join(newest, ["service_no", "polled_at"], "left_semi")
    buses = at_newest.select(
        "service_no", "polled_at",
        F.explode(F.array(*[F.struct(F.col(f"lat_{k}").alias("lat"), F.col(f"lon_{k}").alias("lon"))
                            for k in (1, 2, 3)])).alias("b"))
    return (buses.where(F.col("b.lat").isNotNull() & (F.col("b.lat") != 0.0))
            .select("service_no", "polled_at", "b.lat", "b.lon").distinct())


def gaps_in_minutes(clean: DataFrame) -> DataFrame:
    """Signed gaps in minutes, not rounded."""
    g = with_gaps_seconds(clean)
    return g.select("*", (F.col("gap_12_s") / 60.0).alias("gap_12_min"),
                    (F.col("gap_23_s") / 60.0).alias("gap_23_min"))


def schedule_validity(schedules: DataFrame) -> DataFrame:
    """Schedule lines as validity intervals per service for an as-of join.

    Among lines of one time the highest direction wins; each kept line is
    valid from its polled_at until the next line's. The schedule is small
    (services x snapshots), so the window over it is cheap.
    """
    s = schedules.select("service_no", "polled_at", "direction", *SCHEDULE_BANDS,
                         *[min_frequency(b).alias(f"{b}_min") for b in SCHEDULE_BANDS])
    per_time = s.groupBy("service_no", "polled_at").agg(
        F.max_by(F.struct(*[f"{b}_min" for b in SCHEDULE_BANDS]),
                 F.struct("direction", *SCHEDULE_BANDS)).alias("m"))
    w = Window.partitionBy("service_no").orderBy("polled_at")
    return per_time.select(
        "service_no", F.col("polled_at").alias("valid_from"),
        F.lead("polled_at").over(w).alias("valid_to"),
        *[F.col(f"m.{b}_min").alias(f"{b}_min") for b in SCHEDULE_BANDS])


def bunching_alerts(gaps: DataFrame, validity: DataFrame, factor: int = 10) -> DataFrame:
    """Alert rows for polls whose buses run closer than ``factor`` x the minimum frequency.

    ``validity`` comes from ``schedule_validity``. Polls and lines are merged in time order, so each
    poll meets at most one line, however long the history of its service is.
    """
    banded = gaps.withColumn("band", live_band("polled_at")).where(
        F.col("band").isNotNull() & F.col("service_no").isNotNull())
    lines = validity.where(F.col("valid_from").isNotNull()).select(
        "service_no", F.col("valid_from").alias("polled_at"), F.struct(*[f"{b}_min" for b in SCHEDULE_BANDS]).alias("line"))
    joined = attach_latest(banded, lines, "service_no", "polled_at", "line").select("*", "line.*")
    freq = None
    for b in SCHEDULE_BANDS:
        cond = F.col("band") == b
        freq = (F.when(cond, F.col(f"{b}_min")) if freq is None
                else freq.when(cond, F.col(f"{b}_min")))
    with_limit = joined.withColumn("limit_min", (freq * factor).cast("int")).where(
        F.col("limit_min").isNotNull())
    alert_bus = (F.when(F.col("gap_12_min") < F.col("limit_min"), F.lit(1))
                 .when(F.col("gap_23_min") < F.col("limit_min"), F.lit(3)))
    alerts = with_limit.withColumn("alert_bus", alert_bus).where(F.col("alert_bus").isNotNull())
    return alerts.select(
        "poll_id", "service_no", "polled_at", "band", "limit_min", "gap_12_min", "gap_23_min",
        "alert_bus",
        F.when(F.col("alert_bus") == 1, F.col("lat_1")).otherwise(F.col("lat_3")).alias("lat"),
        F.when(F.col("alert_bus") == 1, F.col("lon_1")).otherwise(F.col("lon_3")).alias("lon"))


def excess_wait(headways: DataFrame, schedules: DataFrame) -> DataFrame:
    """Mean wait of passengers who come at random, against the timetable, by service, day and band.

    Uneven gaps make people wait longer than half the mean gap: more of them arrive
    in the long ones. Each poll is held against the newest timetable line of its time.
    """
    bands = F.struct(*[F.max(F.struct("direction", b))[b].alias(b) for b in SCHEDULE_BANDS])
    lines = schedules.groupBy("service_no", "polled_at").agg(bands.alias("line"))
    polls = attach_latest(headways.withColumn("band", batch_band("polled_at")).where(F.col("band").isNotNull()),
                          lines, "service_no", "polled_at", "line")
    text = F.coalesce(*[F.when(F.col("band") == b, F.col(f"line.{b}")) for b in SCHEDULE_BANDS])
    bounds = [F.regexp_extract(text, r"^(\d+)-(\d+)$", i).try_cast("double") for i in (1, 2)]
    gaps = polls.select("service_no", F.to_date("polled_at").alias("poll_date"), "band",
                        ((bounds[0] + bounds[1]) / 2).alias("scheduled"),
                        F.explode(F.array("gap_12_s", "gap_23_s")).alias("gap_s")).where(
        (F.col("gap_s") > 0) & F.col("scheduled").isNotNull())
    waits = gaps.groupBy("service_no", "poll_date", "band").agg(
        F.count(F.lit(1)).alias("headways"),
        # Whole seconds add up to the same sum in any order.
        (F.sum(F.col("gap_s") * F.col("gap_s")) / (120 * F.sum("gap_s"))).alias("wait_min"),
        (F.avg("scheduled") / 2).alias("scheduled_wait_min"))
    return waits.withColumn("excess_min", F.col("wait_min") - F.col("scheduled_wait_min"))


# ---------------------------------------------------------------- archived text records

#: Fields of an archived poll, in their order on the line.
ARCHIVE_FIELDS = [(name, "string") for name in (
    "polled_at", "service_no", "status", "operator", "origin_id", "terminal_id")] + [
    (f"{name}_{bus}", kind) for bus in (1, 2, 3) for name, kind in (
        ("eta", "string"), ("lat", "double"), ("lon", "double"), ("visit", "int"), ("load", "string"),
        ("feature", "string"))]


def archived_fields(lines: DataFrame) -> DataFrame:
    """Adds the ``fields`` of each line: comma-separated text, without double quotes."""
    return lines.withColumn("fields", F.split(F.regexp_replace("line", '"', ""), ",", -1))


def has_all_fields() -> Column:
    """Whether a line has the right number of fields; double quotes make no difference to that."""
    return F.size(F.split("line", ",", -1)) == len(ARCHIVE_FIELDS)


def archived_polls(lines: DataFrame) -> DataFrame:
    """Typed polls of the lines with the right number of fields; an empty field is null."""
    whole = archived_fields(lines.where(has_all_fields()))
    return whole.select(*[F.nullif(F.col("fields")[i], F.lit("")).try_cast(kind).alias(name)
                          for i, (name, kind) in enumerate(ARCHIVE_FIELDS)])


def misshapen_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: lines with too few or too many fields."""
    return archived_fields(lines.where(~has_all_fields()))


def timetable_periods(lines: DataFrame) -> DataFrame:
    """When each service's timetable changed: one row for each period with the same minimum frequencies.

    ``lines`` are listed timetable lines. Of several for one poll, service and direction, the
    last landed counts. A period lasts until the next begins, even if answers leave the
    service out meanwhile; the last one is open.
    """
    bands, key = ["am_peak", "am_offpeak", "pm_peak", "pm_offpeak"], ["service_no", "direction"]
    least = [F.regexp_extract(b, r"^(\d+)-\d+$", 1).try_cast("int").alias(f"{b}_min") for b in bands]
    polls = (lines.where("polled_at IS NOT NULL AND service_no IS NOT NULL AND direction IS NOT NULL")
             .groupBy(*key, "polled_at").agg(F.max_by(F.struct(*least), F.struct("response_id", "position")).alias("least")))
    in_time = Window.partitionBy(*key).orderBy("polled_at")
    changed = ~F.lag("least").over(in_time).eqNullSafe(F.col("least"))
    periods = (polls.withColumn("changed", changed.cast("int")).withColumn("period", F.sum("changed").over(in_time))
               .groupBy(*key, "period").agg(F.min("polled_at").alias("valid_from"), F.first("least").alias("least"),
                                            F.count("*").alias("polls")))
    following = F.lead("valid_from").over(Window.partitionBy(*key).orderBy("valid_from"))
    return periods.select(*key, "valid_from", following.alias("valid_to"), "least.*", "polls")
