"""Log parsing and sessionization on small rows written here.

The log lines below are made up for these tests; addresses use documentation
ranges and agents are invented.
"""

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from marketlake.operators import accesslog
from marketlake.plans import weblog
from marketlake.sources import files

AGENT = '"Mozilla/5.0 (X11; Linux x86_64) Test/1.0"'


def tracker_line(guid, ts, url="/a.html", status="200", nbytes="10", ref='"-"'):
    return f'{guid} 192.0.2.1 - - {ts} "GET {url} HTTP/1.1" {status} {nbytes} {ref} {AGENT}'


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "source_file string, line_no long, line string")


def test_tracker_parse_edge_cases(spark):
    rows = [
        ("tracker/n/2024-02-11.log", 1, tracker_line("g1", "2024-02-11 10:00:00")),
        ("tracker/n/2024-02-11.log", 2, tracker_line("g1", "2024-02-30 10:00:00")),   # no such day
        ("tracker/n/2024-02-11.log", 3, tracker_line("g1", "2024-02-11 25:00:00")),   # hour 25
        ("tracker/n/2024-02-11.log", 4, tracker_line("g1", "2024-02-11 10:00:00", status="-", nbytes="-")),
        ("tracker/n/2024-02-11.log", 5, tracker_line("g1", "2024-02-11 10:00:00", status="399")),
        ("tracker/n/2024-02-11.log", 6, tracker_line("g1", "2024-02-11 10:00:00", status="400")),
        ("tracker/n/2024-02-11.log", 7, "g1 192.0.2.1 - - 2024-02-11 10:00:00 \"GET / HTTP/1.1\" 200 1 \"-\""),  # 12 tokens
        ("tracker/n/2024-02-11.log", 8, ""),
        ("tracker/n/2024-02-11.log", 9, tracker_line("g1", "2024-02-11 10:00:00") + "   "),
    ]
    out = {r.line_no: r for r in accesslog.parse_tracker(lines_df(spark, rows)).collect()}
    assert set(out) == {1, 2, 3, 4, 5, 6, 9}
    assert out[1].ts == dt.datetime(2024, 2, 11, 2, 0, 0)  # +08:00 -> UTC
    assert out[1].agent == "Mozilla/5.0 (X11; Linux x86_64) Test/1.0"
    assert out[1].method == "GET" and out[1].url == "/a.html" and out[1].referrer == "-"
    assert out[2].ts is None and not out[2].valid
    assert out[3].ts is None and not out[3].valid
    assert out[4].status is None and out[4].bytes is None and not out[4].valid
    assert out[5].valid and not out[6].valid
    assert out[9].valid and out[9].agent == out[1].agent


def test_edge_parse(spark):
    line = f'198.51.100.7 - - [09/Feb/2024:17:30:54 +0800] "GET /x?q=1 HTTP/1.1" 404 15 "https://r.example/" {AGENT}'
    rows = [("edge/w/access.log.2024-02-09", 1, line),
            ("edge/w/access.log.2024-02-09", 2, line.replace("Feb", "Fbb"))]
    out = {r.line_no: r for r in accesslog.parse_edge(lines_df(spark, rows)).collect()}
    assert out[1].ts == dt.datetime(2024, 2, 9, 9, 30, 54)
    assert out[1].status == 404 and not out[1].valid and out[1].referrer == "https://r.example/"
    assert out[2].ts is None


def test_page_filter_exact_match(spark):
    hits = spark.createDataFrame([("/favicon.ico",), ("/favicon.ico?v=2",), (None,)], "url string")
    dropped = [r.url for r in accesslog.filter_pages(hits, weblog.STATIC_PAGES).collect()]
    kept = [r.url for r in accesslog.filter_pages(hits, weblog.STATIC_PAGES, keep=True).collect()]
    assert sorted(dropped, key=str) == sorted(["/favicon.ico?v=2", None], key=str)
    assert kept == ["/favicon.ico"]


def _hits(spark, rows):
    return spark.createDataFrame(
        [("f", i, g, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=s), f"/p{i}") for i, (g, s) in enumerate(rows)],
        "source_file string, line_no long, guid string, ts timestamp, url string")


GAPS = [("a", 0), ("a", 29 * 60 + 59), ("a", 2 * 1799 + 1), ("a", 2 * 1799 + 1 + 1801),
        ("a", 2 * 1799 + 1 + 1801), ("b", 100), ("c", 0), ("c", 5000), ("c", 5000 + 1800)]


def test_visits_laws(spark, sf001):
    v = weblog.visits(spark, sf001)
    pv = weblog.page_views(spark, sf001)
    assert v.agg(F.sum("pages")).first()[0] == pv.count()
    one = v.where("pages = 1")
    assert one.where("in_time != out_time or entry_url != exit_url").count() == 0


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_visits_plan_splits_the_busiest_visitor(spark, sf001):
    plan = plan_text(weblog.visits(spark, sf001))
    exchanges = [l.split("hashpartitioning(")[1].split(")")[0]
                 for l in plan.splitlines() if "Exchange hashpartitioning" in l]
    # hits are shuffled by (visitor, time slice) and sessions by (visitor,
    # session); the visitor alone keys only the per-slice summary table
    assert any("guid" in k and "_slice" in k for k in exchanges)
    assert any("guid" in k and "session_no" in k for k in exchanges)
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan


def test_daily_job_equals_visits_and_reruns_one_day(spark, sf001, tmp_out):
    daily = weblog.weblog_visits_daily(spark, sf001, out_dir=tmp_out)
    plain = weblog.visits(spark, sf001)
    cols = plain.columns
    assert daily.select(*cols).exceptAll(plain).count() == 0
    assert plain.exceptAll(daily.select(*cols)).count() == 0
    assert daily.where(F.to_date(F.from_utc_timestamp("in_time", "+08:00")) != F.col("dt")).count() == 0
    days = sorted(r.dt for r in daily.select("dt").distinct().collect())
    # spoil two days, rerun one of them: it is right again, and the other stays spoilt
    for day in days[:2]:
        files.replace_day(plain.limit(1), f"{tmp_out}/visits", str(day))
    again = weblog.weblog_visits_daily(spark, sf001, out_dir=tmp_out, dt=str(days[1]))
    want = plain.where(F.to_date(F.from_utc_timestamp("in_time", "+08:00")) == F.lit(days[1]))
    assert want.count() > 1 and again.select(*cols).exceptAll(want).count() == want.exceptAll(again.select(*cols)).count() == 0
    after = spark.read.parquet(f"{tmp_out}/visits").groupBy("dt").count().collect()
    assert {r.dt: r["count"] for r in after}[days[0]] == 1 and len(after) == len(days)
    assert weblog.weblog_visits_daily(spark, sf001, out_dir=tmp_out, dt="2031-01-01").count() == 0


def test_visits_read_the_raw_log_once(spark, sf001):
    plan = plan_text(weblog.visits(spark, sf001))
    assert "weblog_lines" not in plan and "page_views" in plan  # both branches start from the written hits
