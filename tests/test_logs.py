import datetime as dt
from decimal import Decimal

from citypulse.plans import logs


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_path string, host string, line_no long, line string")


def test_latency_shares_and_no_idle(spark):
    access = "/srv/logs/h/access.log.1"
    rows = [(access, "h", i + 1, f"2026-03-02 10:0{i}:00 1.2.3.4 GET /portal/acct/x 200 {s} 10")
            for i, s in enumerate(["1.0", "1.5", "30", "36"])]
    rows.append((access, "h", 1, rows[0][3]))                                     # repeated line
    rows.append((access, "h", 9, "2026-03-02 10:09:00 1.2.3.4 GET /other 200 0.1 10"))
    rows.append((access, "h", 10, "garbage"))
    rows.append(("/srv/logs/h/threads.txt.1", "h", 1,
                 "h 2026-03-02T10:15:00 state RUNNING 40 threads; idle 0 hogging 0 pending 2"))
    (r,) = logs.hourly_latency_report(_lines(spark, rows)).collect()
    assert r.hits == 4 and r.within_1 == 25.0 and r.within_2 == 50.0 and r.within_25 == 50.0
    assert r.within_30 == 75.0 and r.within_35 == 75.0 and r.no_idle == 1
    assert (r.status_25, r.status_35, r.status_no_idle) == ("red", "red", "amber")
    bad = logs.access_quarantine(_lines(spark, rows)).collect()
    assert [(b.line_no, b.failure) for b in bad] == [(10, "too_few_fields")]


def test_timeout_rate_truncates(spark):
    app = "/srv/logs/h/app.log.1"
    rows = [(app, "h", 1, "2026-03-02 10:00:01,000 ERROR DocRenderGateway docRender_readTimeout_Fault"),
            (app, "h", 2, "2026-03-02 10:00:02,000 ERROR DOCRENDERGATEWAY DOCRENDER_READTIMEOUT_FAULT"),
            (app, "h", 3, "2026-03-02 10:00:03,000 INFO statementExport_begin"),
            (app, "h", 4, "2026-03-02 10:00:04,000 INFO statementexport_begin"),
            (app, "h", 5, "2026-03-02 10:00:05,000 INFO statementexport_begin"),
            (app, "h", 6, "2026-03-02 11:00:05,000 ERROR docrendergateway docrender_readtimeout_fault")]
    got = {r.hour.hour: (r.errors, r.starts, r.rate) for r in logs.hourly_timeout_rate(_lines(spark, rows)).collect()}
    assert got == {10: (2, 3, Decimal("66.66")), 11: (1, 0, Decimal("100.00"))}


def test_disk_usage_statuses(spark):
    f = "/srv/logs/h/disk.txt.1"
    rows = [(f, "h", 1, "=== hostA 2026-03-02T00:00 ==="),
            (f, "h", 2, "Filesystem      Size  Used Avail Use% Mounted on"),
            (f, "h", 3, "/dev/a  10G 74% /a"), (f, "h", 4, "/dev/b  10G 75% /b"),
            (f, "h", 5, "/dev/c  10G 89% /c"), (f, "h", 6, "/dev/d  10G 90% /d"),
            (f, "h", 7, ""), (f, "h", 8, "=== hostB 2026-03-02T01:00 ==="),
            (f, "h", 9, "/dev/a  10G 10% /a"), (f, "h", 10, "/dev/a  10G 20% /a")]
    got = {(r.host, r.mount): (r.used_pct, r.status) for r in logs.disk_usage_report(_lines(spark, rows)).collect()}
    assert got == {("hostA", "/a"): (74, "green"), ("hostA", "/b"): (75, "amber"),
                   ("hostA", "/c"): (89, "amber"), ("hostA", "/d"): (90, "red"),
                   ("hostB", "/a"): (20, "green")}


def test_signal_counts_have_four_rows_per_hour(spark):
    app = "/srv/logs/h/app.log.1"
    rows = [(app, "h", 1, "2026-03-02 10:00:01,000 WARN thread STUCK"),
            (app, "h", 2, "2026-03-02 10:00:02,000 WARN Pool Is Full")]
    got = {r.signal: (r.lines, r.status) for r in logs.hourly_signal_counts(_lines(spark, rows)).collect()}
    assert got == {"stuck": (1, "amber"), "no_idle": (0, "green"), "access_denied": (0, "green"),
                   "pool_full": (1, "amber")}


def test_server_health_and_resource_means(spark):
    rows = [("/srv/logs/h/heap.txt.1", "h", 1, "s1 2026-03-02T10:00:00 heap 19 100 MB"),
            ("/srv/logs/h/heap.txt.1", "h", 2, "s1 2026-03-02T10:30:00 heap 30 100 MB"),
            ("/srv/logs/h/proc.txt.1", "h", 1, "s1 10 20 1 2026-03-02T10:00:00"),
            ("/srv/logs/h/proc.txt.1", "h", 2, "s1 20 40 1 2026-03-02T10:30:00")]
    df = _lines(spark, rows)
    assert [r.status for r in logs.server_health(df).orderBy("line_no").collect()] == ["red", "amber"]
    (m,) = logs.hourly_resource_means(df).collect()
    assert (m.samples, m.cpu_mean, m.mem_mean, m.hour) == (2, 15.0, 30.0, dt.datetime(2026, 3, 2, 10))
