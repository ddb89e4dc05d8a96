"""The daily run over log files, for days in mixed order and files that come in between."""

import datetime as dt
import random

from pyspark.sql import functions as F
from marketlake.plans import clickstream, weblog

rng = random.Random(3)


def lines_over_midnights():
    """Made-up hits of a few visitors around midnight; some sessions last for days."""
    start, out = dt.datetime(2024, 3, 1, 22, 0), []
    for guid in range(12):
        at = start + dt.timedelta(minutes=rng.randint(0, 60))
        for _ in range(220 if guid < 3 else 25):
            at += dt.timedelta(seconds=rng.choice([0, 60, 1799, 1800, 1200, 1801, 40_000] if guid >= 3 else [1200, 1700, 1800] * 20 + [1801]))
            page = rng.choice(["/a", "/b", "/c"] + ["/img/logo.png"] * (guid >= 3))
            out.append((at, f'g{guid} 10.0.0.{guid} u - {at:%Y-%m-%d %H:%M:%S} "GET {page} HTTP/1.1" 200 5 "ref{at:%d%H}" "agent"'))
    out.append((start, "cut off"))
    rows = [(f"tracker/node-{i % 2}/{at + dt.timedelta(days=i % 9 == 0):%Y-%m-%d}.log", i + 1, line) for i, (at, line) in enumerate(out)]
    return rows + rows[:40]


def test_days_in_any_order_give_all_visits(spark, tmp_out):
    lines = spark.createDataFrame(lines_over_midnights(), "source_file string, line_no long, line string")
    lines.write.parquet(f"{tmp_out}/root/weblog_lines.parquet")
    weblog.weblog_visits_daily(spark, f"{tmp_out}/root", out_dir=f"{tmp_out}/all")
    want = {name: spark.read.parquet(f"{tmp_out}/all/{name}") for name in ("hits", "page_views", "visits")}
    days = [str(r[0]) for r in want["hits"].select("dt").distinct().collect()]
    assert len(days) > 4 and not want["visits"].where("out_time > in_time + interval 24 hours").isEmpty()

    logs, out = f"{tmp_out}/logs", f"{tmp_out}/days"
    late = F.col("source_file").contains("node-1")
    lines.where(~late).write.partitionBy("source_file").json(logs)
    clickstream.clickstream_day(spark, logs, out, days[1])  # without the other node's files
    lines.where(late).write.mode("append").partitionBy("source_file").json(logs)
    rng.shuffle(days)
    found = {day: set(map(tuple, clickstream.clickstream_day(spark, logs, out, day).collect())) for day in days}
    assert set().union(*found.values()) == set(map(tuple, want["visits"].select(*clickstream.VISIT_COLUMNS).collect()))
    assert all(row[-1] == dt.date.fromisoformat(day) for day, rows in found.items() for row in rows)
    for name, table in want.items():
        mine = spark.read.parquet(f"{out}/{name}").select(*table.columns)
        assert mine.exceptAll(table).isEmpty() and table.exceptAll(mine).isEmpty(), name
    assert clickstream.clickstream_day(spark, logs, out, "2030-01-01").collect() == []
