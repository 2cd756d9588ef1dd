"""Server-log reports over landed log lines.

Input rows are ``(file_path, host, line_no, line)``; a file's kind comes from
its name (``access.log.N``, ``app.log.N``, ``threads.txt.N`` ...). Lines
repeated with the same ``(file_path, line_no)`` are copies and count once.
Each report reads its lines once and computes every measure in a single
conditional aggregate per hour.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.functions.columns import (hour_from_text, hour_start, round_half_up, traffic_light_count,
                                         truncate_decimal)

# Pages whose latency is reported, and the limits in seconds.
LATENCY_URL_MARKERS = ["/portal/acct/", "/portal/loggedout/", "/portal/pay/"]
LATENCY_LIMITS = [1, 2, 3, 5, 10, 15, 20, 25, 30, 35]
STATUS_LIMITS = [25, 30, 35]

# Application-log markers (matched ignoring case).
RENDER_SERVICE = "docrendergateway"
RENDER_TIMEOUT = "docrender_readtimeout_fault"
EXPORT_START = "statementexport_begin"
EXTRACTS = [("render_service", RENDER_SERVICE), ("render_timeout", RENDER_TIMEOUT),
            ("export_start", EXPORT_START)]
SIGNALS = [("stuck", "stuck"), ("no_idle", "no idle thread"), ("access_denied", "access denied"),
           ("pool_full", "pool is full")]

ACCESS_TS = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
SAMPLE_TS = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"


def file_name(c: str = "file_path") -> Column:
    return F.regexp_extract(F.col(c), r"([^/]+)$", 1)


def lines_of(logs: DataFrame, prefix: str) -> DataFrame:
    """Lines of files whose name starts with ``prefix``, repeated ones included."""
    return logs.where(file_name().startswith(prefix))


def once(rows: DataFrame) -> DataFrame:
    """One row for each line; called on parsed columns, so that whole lines are not shuffled."""
    return rows.dropDuplicates(["file_path", "line_no"])


def fields(c: str = "line") -> Column:
    """Whitespace-separated fields of a line (runs of spaces count once)."""
    return F.split(F.trim(F.col(c)), r"\s+")


def field(arr: str, n: int) -> Column:
    """1-based field ``n`` of a split line, null when absent."""
    return F.get(F.col(arr), n - 1)


def contains_ci(c: str | Column, marker: str) -> Column:
    x = F.col(c) if isinstance(c, str) else c
    return F.lower(x).contains(marker.lower())


def _strict_time(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


# ---------------------------------------------------------------- access log

def access_records(logs: DataFrame) -> DataFrame:
    """Every access-log line, repeated ones included, with parsed fields and a ``failure`` reason."""
    lines = lines_of(logs, "access.log").withColumn("_f", fields())
    ts = _strict_time(F.concat_ws(" ", field("_f", 1), field("_f", 2)), ACCESS_TS)
    seconds = F.when(field("_f", 7) == "-", F.lit(None).cast("double")).otherwise(
        field("_f", 7).try_cast("double"))
    parsed = lines.select(
        "file_path", "line_no", "host", "line", ts.alias("ts"), field("_f", 5).alias("url"),
        field("_f", 6).try_cast("int").alias("status"), seconds.alias("seconds"),
        F.size("_f").alias("_n"))
    failure = F.when(F.col("_n") < 8, "too_few_fields").when(F.col("ts").isNull(), "bad_timestamp")
    return parsed.withColumn("failure", failure).drop("_n")


def parse_access_log(logs: DataFrame) -> DataFrame:
    return once(access_records(logs).where(F.col("failure").isNull()).select(
        "file_path", "line_no", "host", "ts", "url", "status", "seconds"))


def access_quarantine(logs: DataFrame) -> DataFrame:
    return once(access_records(logs).where(F.col("failure").isNotNull()).select(
        "file_path", "line_no", "host", "line", "failure"))


def status_within(c: str) -> Column:
    x = F.col(c)
    return F.when(x > 95, "green").when(x > 85, "amber").otherwise("red")


def hourly_latency_report(logs: DataFrame) -> DataFrame:
    """Per hour: chosen-page hits, share within each limit, and samples with no idle thread.

    Access records and thread samples are unioned into one narrow row shape so
    one ``groupBy(hour)`` computes every column in a single shuffle.
    """
    access = parse_access_log(logs)
    chosen = None
    for m in LATENCY_URL_MARKERS:
        cond = F.col("url").contains(m)
        chosen = cond if chosen is None else (chosen | cond)
    a = access.select(hour_start("ts").alias("hour"),
                      F.coalesce(chosen, F.lit(False)).alias("chosen"), "seconds",
                      F.lit(False).alias("no_idle"))
    threads = lines_of(logs, "threads.txt").withColumn("_f", fields())
    t = once(threads.select(
        "file_path", "line_no", hour_start(_strict_time(field("_f", 2), SAMPLE_TS)).alias("hour"),
        F.lit(False).alias("chosen"), F.lit(None).cast("double").alias("seconds"),
        (field("_f", 8).try_cast("int") == 0).alias("no_idle")).where(F.col("hour").isNotNull()))
    rows = a.unionByName(t.drop("file_path", "line_no"))
    aggs = [F.count_if("chosen").alias("hits")]
    aggs += [F.count_if(F.col("chosen") & (F.col("seconds") <= lim)).alias(f"_le_{lim}")
             for lim in LATENCY_LIMITS]
    aggs.append(F.count_if(F.coalesce(F.col("no_idle"), F.lit(False))).alias("no_idle"))
    g = rows.groupBy("hour").agg(*aggs)
    denom = F.greatest(F.col("hits"), F.lit(1))
    shares = [round_half_up(F.lit(100.0) * F.col(f"_le_{lim}") / denom, 2).alias(f"within_{lim}")
              for lim in LATENCY_LIMITS]
    out = g.select("hour", "hits", *shares, F.col("no_idle").cast("long"))
    return out.select("*", *[status_within(f"within_{s}").alias(f"status_{s}") for s in STATUS_LIMITS],
                      traffic_light_count("no_idle").alias("status_no_idle"))


def hourly_latency_quantiles(logs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 per hour; rank error is at most requests / accuracy."""
    access = parse_access_log(logs).where(F.col("seconds").isNotNull())
    g = access.groupBy(hour_start("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return g.select("hour", "requests", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


# ---------------------------------------------------------------- application log

def app_lines(logs: DataFrame) -> DataFrame:
    return lines_of(logs, "app.log").withColumn("hour", hour_from_text("line"))


def hourly_timeout_rate(logs: DataFrame) -> DataFrame:
    timeout = contains_ci("line", RENDER_SERVICE) & contains_ci("line", RENDER_TIMEOUT)
    lines = once(app_lines(logs).where(F.col("hour").isNotNull()).select(
        "file_path", "line_no", "hour", timeout.alias("timeout"), contains_ci("line", EXPORT_START).alias("start")))
    g = lines.groupBy("hour").agg(F.count_if("timeout").alias("errors"), F.count_if("start").alias("starts"))
    rate = truncate_decimal(F.col("errors") * F.lit(100) / F.greatest("starts", F.lit(1)), 2, 12)
    return g.select("hour", "errors", "starts", rate.alias("rate"))


def route_log_lines(logs: DataFrame) -> DataFrame:
    """One row per (extract, line) for every extract whose marker the line contains."""
    lines = app_lines(logs)
    tagged = F.size("tags") > 0
    tags = F.filter(F.array(*[F.when(contains_ci("line", m), F.lit(name)) for name, m in EXTRACTS]),
                    lambda x: x.isNotNull())
    marked = once(lines.withColumn("tags", tags).where(tagged))
    return marked.select(F.explode("tags").alias("extract"), "file_path", "line_no", "hour", "line")


def hourly_signal_counts(logs: DataFrame) -> DataFrame:
    lines = once(app_lines(logs).where(F.col("hour").isNotNull()).select(
        "file_path", "line_no", "hour", *[contains_ci("line", m).alias(name) for name, m in SIGNALS]))
    g = lines.groupBy("hour").agg(*[F.count_if(name).alias(name) for name, _ in SIGNALS])
    stack = ", ".join(f"'{name}', {name}" for name, _ in SIGNALS)
    rows = g.selectExpr("hour", f"stack({len(SIGNALS)}, {stack}) as (signal, lines)")
    x = F.col("lines")
    status = (F.when(F.col("signal") == "access_denied",
                     F.when(x < 100, "green").when(x <= 300, "amber").otherwise("red"))
              .otherwise(traffic_light_count(x)))
    return rows.select("hour", "signal", F.col("lines").cast("long"), status.alias("status"))


# ---------------------------------------------------------------- samples

def server_health(logs: DataFrame) -> DataFrame:
    threads = lines_of(logs, "threads.txt").withColumn("kind", F.lit("threads"))
    heap = lines_of(logs, "heap.txt").withColumn("kind", F.lit("heap"))
    lines = threads.unionByName(heap).withColumn("_f", fields())
    is_t = F.col("kind") == "threads"
    out = once(lines.select(
        "file_path", "line_no", "kind", field("_f", 1).alias("server"),
        _strict_time(field("_f", 2), SAMPLE_TS).alias("ts"),
        F.when(is_t, field("_f", 5).try_cast("int")).alias("total"),
        F.when(is_t, field("_f", 8).try_cast("int")).alias("idle"),
        F.when(is_t, field("_f", 12).try_cast("int")).alias("pending"),
        F.when(~is_t, field("_f", 4).try_cast("int")).alias("free_heap_pct")))
    heap_status = (F.when(F.col("free_heap_pct") > 30, "green")
                   .when(F.col("free_heap_pct") >= 20, "amber")
                   .when(F.col("free_heap_pct").isNotNull(), "red"))
    pending_status = F.when(F.col("pending").isNotNull(), traffic_light_count("pending"))
    return out.withColumn("status", F.when(is_t, pending_status).otherwise(heap_status))


def hourly_resource_means(logs: DataFrame) -> DataFrame:
    lines = lines_of(logs, "proc.txt").withColumn("_f", fields())
    s = once(lines.select("file_path", "line_no", field("_f", 1).alias("server"),
                     field("_f", 2).try_cast("double").alias("cpu"),
                     field("_f", 3).try_cast("double").alias("mem"),
                     hour_start(_strict_time(field("_f", 5), SAMPLE_TS)).alias("hour")))
    return s.groupBy("server", "hour").agg(
        F.count(F.lit(1)).alias("samples"), F.avg("cpu").alias("cpu_mean"),
        F.avg("mem").alias("mem_mean"))


DISK_HEADER = r"^\s*===\s*(\S+)\s+(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})\s*===\s*$"
DISK_USE = r"(\d+)%\s+(/\S*)\s*$"


def disk_usage_report(logs: DataFrame) -> DataFrame:
    """Host, report time and mount usage from concatenated disk reports.

    A header line names the host and time for the lines after it in the
    same file; ``last(..., ignorenulls)`` over the file's line order carries
    it forward. Windows are per file, and a disk report file is small.
    """
    lines = once(lines_of(logs, "disk.txt"))
    is_header = F.col("line").rlike(DISK_HEADER)
    header = F.when(is_header, F.struct(
        F.regexp_extract("line", DISK_HEADER, 1).alias("host"),
        F.concat(F.regexp_extract("line", DISK_HEADER, 2), F.lit(":00")).try_cast("timestamp_ntz")
        .alias("report_time")))
    w = Window.partitionBy("file_path").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    tagged = lines.select("file_path", "line_no", "line", is_header.alias("is_header"),
                          F.last(header, ignorenulls=True).over(w).alias("h"))
    usage = tagged.where(~F.col("is_header") & F.col("line").rlike(DISK_USE) & F.col("h").isNotNull())
    u = usage.select("h.host", "h.report_time", F.regexp_extract("line", DISK_USE, 2).alias("mount"),
                     F.regexp_extract("line", DISK_USE, 1).try_cast("int").alias("used_pct"),
                     "line_no", "file_path")
    last = u.groupBy("host", "report_time", "mount").agg(
        F.max_by("used_pct", F.struct("file_path", "line_no")).alias("used_pct"))
    x = F.col("used_pct")
    return last.select("host", "report_time", "mount", "used_pct",
                       F.when(x < 75, "green").when(x < 90, "amber").otherwise("red").alias("status"))


# ---------------------------------------------------------------- all areas

def hourly_operations_board(logs: DataFrame) -> DataFrame:
    """Green, amber and red checks per hour and area, with the worst colour among them."""
    latency = hourly_latency_report(logs)
    statuses = F.explode(F.array(*[f"status_{s}" for s in STATUS_LIMITS], "status_no_idle"))
    checks = [("latency", latency.select("hour", statuses.alias("check"))),
              ("signals", hourly_signal_counts(logs).select("hour", F.col("status").alias("check"))),
              ("servers", server_health(logs).select(hour_start("ts").alias("hour"), F.col("status").alias("check"))),
              ("disks", disk_usage_report(logs).select(hour_start("report_time").alias("hour"),
                                                       F.col("status").alias("check")))]
    rows = reduce(DataFrame.unionByName, [c.withColumn("area", F.lit(area)) for area, c in checks])
    counts = rows.where(F.col("hour").isNotNull() & F.col("check").isNotNull()).groupBy("hour", "area").agg(
        *[F.count_if(F.col("check") == colour).alias(colour) for colour in ("green", "amber", "red")])
    return counts.withColumn("status", F.when(F.col("red") > 0, "red").when(F.col("amber") > 0, "amber")
                             .otherwise("green"))
