"""Exports into catalog tables, and the dashboard as one table."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marketlake.plans import warehouse
from marketlake.sources.files import escaped, read_delimited

TEXTS = [None, "", "\\N", "\\", "a\tb", "two\nlines\r", '"quoted", \\t not a tab', "\\\\n", " padded ", "é 東京", "NULL"]  # made up for the test


def test_delimited_text_keeps_every_value(spark, tmp_out):
    rows = spark.createDataFrame([(i, t, Decimal("1.50"), t) for i, t in enumerate(TEXTS)], "i long, a string, d decimal(10,2), b string")
    lines = rows.select(F.concat_ws("\t", *[escaped(F.col(c)) for c in rows.columns]).alias("value"))
    lines.union(spark.createDataFrame([("1\ttoo few",), ("x\ta\t2\tb",)], "value string")).write.text(tmp_out + "/x")
    back, rejects = read_delimited(spark, tmp_out + "/x", "i long, a string, d decimal(10,2), b string")
    assert sorted(back.where("i is not null").collect()) == sorted(rows.collect())
    assert back.where("i is null").collect() == [(None, "a", Decimal("2.00"), "b")]
    assert [r.value for r in rejects.collect()] == ["1\ttoo few"]


def exports(spark, folder, orders, lines, members):
    for name, table in (("orders", orders), ("order_lines", lines)):
        table.select(F.concat_ws("\t", *[escaped(F.col(c)) for c in table.columns])).write.text(f"{folder}/{name}")
    members.write.json(f"{folder}/members")
    return folder


def test_warehouse_days(spark, sf001, tmp_out):
    orders, lines, members = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("shop_orders", "order_goods", "members"))
    folder, out, days = exports(spark, f"{tmp_out}/in", orders, lines, members), f"{tmp_out}/out", ["2024-01-15", "2024-02-29"]
    found = {}
    for day in [*days, days[0]]:
        found[day] = sorted(warehouse.load_warehouse_day(spark, folder, out, "warehouse_test", day).collect())
    for day in days:
        last = dt.datetime.fromisoformat(day) + dt.timedelta(hours=16)  # local midnight in UTC
        stored = spark.table("warehouse_test.orders").where(F.col("dt") == day)
        want = orders.distinct().where(F.timestamp_seconds("add_time") < F.lit(last.isoformat() + "Z").cast("timestamp"))
        assert stored.drop("dt").exceptAll(want).isEmpty() and want.exceptAll(stored.drop("dt")).isEmpty()
        assert spark.table("warehouse_test.members").where(F.col("dt") == day).drop("dt").exceptAll(members).isEmpty()
        counts = want.groupBy(F.date_trunc("hour", F.timestamp_seconds("add_time")).alias("h"), "area_id", "order_status").agg(
            F.count(F.lit(1)), F.sum("order_amount"))
        assert found[day] == sorted(counts.collect()) and found[day]
    kept = spark.table("warehouse_test.order_lines").groupBy("dt").count().collect()
    assert len(kept) == 2 and max(r["count"] for r in kept) <= lines.distinct().count()
    none = exports(spark, f"{tmp_out}/none", orders.limit(0), lines.limit(0), members.limit(0))
    assert warehouse.load_warehouse_day(spark, none, out, "warehouse_test", days[0]).collect() == []
    assert spark.table("warehouse_test.orders").select("dt").distinct().collect() == [(dt.date.fromisoformat(days[1]),)]
