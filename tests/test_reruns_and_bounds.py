"""Reruns, rejects, pushed filters and stream joins exactly on their bounds."""
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlake.plans import  profiles, shop
from marketlake.streaming import io, orders


def rows_like(spark, sf, table, changes):
    """Made-up rows: the table's first row with other values."""
    source = spark.read.parquet(f"{sf}/{table}.parquet")
    first = source.head().asDict()
    return spark.createDataFrame([tuple((first | c)[f] for f in source.columns) for c in changes], source.schema)


def test_only_a_missing_log_reads_as_empty(spark, tmp_path):
    assert io.read_log(spark, str(tmp_path / "none"), "a long").count() == 0
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part-0.parquet").write_text("no parquet")
    with pytest.raises(Exception):
        io.read_log(spark, str(tmp_path / "bad"), "a long").count()


@pytest.mark.parametrize("job,column", [
    (lambda s, d: shop.orders_key_range(s, d), "order_sn"),
    (lambda s, d: profiles.rfm_scores(s, d, as_of=1709300000), "order_status")])
def test_order_filters_reach_the_scan(spark, sf001, job, column):
    plan = job(spark, sf001)._jdf.queryExecution().toString()
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any(f"({column}," in line for line in pushed)


def click(spark, sf, root, clicks):
    """Made-up clicks (member, goods, time in ms) written as the topic."""
    source = spark.read.parquet(f"{sf}/click_messages.parquet").where("message like '{%}' and message like '%userID%'")
    body = json.loads(source.head().message)
    made = [(1, ts, json.dumps(body | {"userID": member, "produceID": goods, "entryTime": ts, "leaveTime": ts + n}))
            for n, (member, goods, ts) in enumerate(clicks)]
    spark.createDataFrame(made, "count long, ts_ms long, message string").write.parquet(f"{root}/click_messages.parquet")


def test_stream_joins_on_their_bounds(spark, sf001, tmp_path):
    root, at, minute = str(tmp_path), 1_706_780_400_000, 60_000  # a full hour
    rows_like(spark, sf001, "shop_orders", [{"order_id": 1, "order_sn": "A", "member_id": 5}]).write.parquet(f"{root}/shop_orders.parquet")
    rows_like(spark, sf001, "order_goods", [{"og_id": 1, "order_sn": "A", "goods_id": 9, "goods_number": 3, "goods_price": Decimal("2.50"), "add_time_ms": at}]) \
        .write.parquet(f"{root}/order_goods.parquet")
    times = [at - 30 * minute - 1, at - 30 * minute, at - 1, at, at + 10 * minute - 1, at + 10 * minute]
    click(spark, sf001, root, [(5, 9, t) for t in times] + [(6, 9, at - 1), (5, 8, at - 1)])
    before = orders.click_to_order_interval_join(spark, root, out_dir=f"{root}/i").collect()
    assert sorted(r.gap_ms for r in before) == [1, 30 * minute]
    same = orders.goods_click_window_join(spark, root, out_dir=f"{root}/w").collect()
    assert sorted(int(r.click_ts.timestamp() * 1000) for r in same) == [at, at + 10 * minute - 1] and same[0].total == Decimal("7.50")
