"""Streaming jobs over several micro-batches, across stop and restart, and
with a replayed batch, compared with their batch forms.

Each test copies a table from the sf0.01 folder into a fresh root as several
files, so the file stream sees one file per micro-batch.
"""

import glob
import json
import os
import shutil
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlake.plans import clicks as click_batch
from marketlake.streaming import clicks as click_streams
from marketlake.streaming import orders as order_streams


def split_table(spark, src_root, dst_root, name, parts, order="ts_ms"):
    """Write ``name`` as ``parts`` files b001.parquet ... in ``order`` inside
    ``dst_root/<name>.parquet``, one file per micro-batch."""
    df = spark.read.parquet(f"{src_root}/{name}.parquet")
    folder = f"{dst_root}/{name}.parquet"
    os.makedirs(folder)
    rows = df.withColumn("_k", F.ntile(parts).over(Window.orderBy(order)))
    for i in range(1, parts + 1):
        tmp = f"{dst_root}/_{name}-{i}"
        rows.where(F.col("_k") == i).drop("_k").coalesce(1).write.parquet(tmp)
        (part,) = glob.glob(f"{tmp}/part-*.parquet")
        shutil.move(part, f"{folder}/b{i:03d}.parquet")
        time.sleep(0.05)
    return folder


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_pv_uv_stream_equals_batch_over_batches_and_restart(spark, sf001, tmp_out):
    root = f"{tmp_out}/root"
    split_table(spark, sf001, root, "click_messages", 4)
    batch = click_batch.channel_pv_uv(spark, sf001)
    out = f"{tmp_out}/job"
    # first run sees only two of the four files, then the job restarts
    hidden = f"{tmp_out}/hidden"
    os.makedirs(hidden)
    for b in ("b003.parquet", "b004.parquet"):
        shutil.move(f"{root}/click_messages.parquet/{b}", f"{hidden}/{b}")
    click_streams.channel_pv_uv_stream(spark, root, out_dir=out, max_files=1)
    for b in ("b003.parquet", "b004.parquet"):
        shutil.move(f"{hidden}/{b}", f"{root}/click_messages.parquet/{b}")
    got = click_streams.channel_pv_uv_stream(spark, root, out_dir=out, max_files=1)
    assert same(got.select(*batch.columns), batch)


def test_replayed_batch_is_not_counted_twice(spark, sf001, tmp_out):
    root = f"{tmp_out}/root"
    split_table(spark, sf001, root, "click_messages", 3)
    out = f"{tmp_out}/job"
    first = click_streams.channel_pv_uv_stream(spark, root, out_dir=out, max_files=1)
    expected = first.collect()
    # forget the last commit of the PV query: the batch runs again on restart
    commits = sorted(os.listdir(f"{out}/checkpoint_pv/commits"), key=lambda x: (len(x), x))
    last = [c for c in commits if not c.startswith(".")][-1]
    os.remove(f"{out}/checkpoint_pv/commits/{last}")
    if os.path.exists(f"{out}/checkpoint_pv/commits/.{last}.crc"):
        os.remove(f"{out}/checkpoint_pv/commits/.{last}.crc")
    again = click_streams.channel_pv_uv_stream(spark, root, out_dir=out, max_files=1)
    assert sorted(again.collect()) == sorted(expected)


def test_exactly_once_load_keeps_multiset(spark, sf001, tmp_out):
    root = f"{tmp_out}/root"
    split_table(spark, sf001, root, "click_messages", 3)
    out = f"{tmp_out}/job"
    click_streams.click_exactly_once_load(spark, root, out_dir=out)
    got = click_streams.click_exactly_once_load(spark, root, out_dir=out)  # restart: nothing new
    src = spark.read.parquet(f"{sf001}/click_messages.parquet")
    assert same(got, src)


def test_running_totals_and_windows_equal_batch(spark, sf001, tmp_out):
    root = f"{tmp_out}/root"
    split_table(spark, sf001, root, "click_messages", 3)
    rows = click_batch.clicks(spark, sf001)
    totals = click_streams.goods_click_running_totals(spark, root, out_dir=f"{tmp_out}/t")
    want = rows.where("goods_id is not null").groupBy("goods_id").agg(
        F.sum("count").cast("long").alias("clicks"), F.count(F.lit(1)).alias("messages"))
    assert same(totals.select(*want.columns), want)
    windows = click_streams.click_tumbling_windows(spark, root, out_dir=f"{tmp_out}/w")
    assert same(windows.select(*click_batch.tumbling(rows).columns), click_batch.tumbling(rows))


def test_channel_heat_totals(spark, sf001, tmp_out):
    out = f"{tmp_out}/heat"
    heat = click_streams.channel_heat(spark, sf001, out_dir=out)
    rows = click_batch.clicks(spark, sf001).where("channel_id is not null")
    sums = {r.channel_id: r.s for r in rows.groupBy("channel_id").agg(F.sum("count").alias("s")).collect()}
    top = {r.channel_id: r.m for r in heat.groupBy("channel_id").agg(F.max("total_heat").alias("m")).collect()}
    assert top == sums
    counters = {r.channel_id: r.heat for r in click_streams.channel_totals(spark, out).collect()}
    assert counters == sums


def test_finished_orders_topic(spark, sf001, tmp_out):
    got = order_streams.finished_orders_topic(spark, sf001, out_dir=tmp_out)
    src = spark.read.parquet(f"{sf001}/shop_orders.parquet").where("order_status = 2")
    assert got.count() == src.count()
    assert got.where(F.col("key") != F.col("order_id").cast("string")).count() == 0
    want = src.select("order_id", "order_sn", "member_id", "finish_time", "order_amount")
    assert same(got.drop("key"), want)


def test_review_timeouts_match_batch_definition(spark, sf001, tmp_out):
    got = order_streams.order_review_timeouts(spark, sf001, out_dir=tmp_out)
    orders = (spark.read.parquet(f"{sf001}/shop_orders.parquet").dropDuplicates(["order_id"])
              .where("order_status = 2 and finish_time > 0"))
    reviews = spark.read.parquet(f"{sf001}/order_reviews.parquet").dropDuplicates(["review_id"])
    pairs = orders.join(reviews, "order_sn").where(
        F.col("review_time_ms") <= F.col("finish_time") * 1000 + 24 * 3_600_000)
    best = pairs.groupBy("order_id").agg(F.min_by("score", F.struct("review_time_ms", "review_id")).alias("s"))
    want = {r.order_id: r.s for r in orders.join(best, "order_id", "left").collect()}
    rows = got.collect()
    assert len(rows) == len(want)
    for r in rows:
        assert r.reviewed == (want[r.order_id] is not None)
        assert r.score == (want[r.order_id] if r.reviewed else 5)
        assert r.auto_rated == (not r.reviewed)


def test_leaderboard_refreshes_while_it_runs(spark, sf001, tmp_out):
    # lines made up for this test
    def add(line):
        lines = spark.read.parquet(f"{sf001}/order_goods.parquet").limit(1)
        og_id, cat1, price = line
        (lines.withColumn("og_id", F.lit(og_id).cast("long")).withColumn("cat1", F.lit(cat1))
         .withColumn("goods_price", F.lit(price).cast("decimal(10,2)")).withColumn("goods_number", F.lit(1))
         .withColumn("add_time_ms", F.lit(1_704_100_000_000)).write.mode("append").parquet(f"{tmp_out}/root/order_goods.parquet"))

    def board(batch):
        return [(r.rank, r.cat1, int(r.sales), int(r.day_total)) for r in
                spark.read.parquet(f"{tmp_out}/job/board/batch_id={batch}").orderBy("rank").collect()]

    add((1, 10, 50))
    query = order_streams.daily_sales_leaderboard(spark, f"{tmp_out}/root", refresh="1 second", out_dir=f"{tmp_out}/job")
    try:
        query.processAllAvailable()
        assert board(0) == [(1, 10, 50, 50)]
        add((2, 20, 70))
        query.processAllAvailable()
        assert board(1) == [(1, 20, 70, 120), (2, 10, 50, 120)]
        add((3, 10, 30))
        query.processAllAvailable()
        assert board(2) == [(1, 10, 80, 150), (2, 20, 70, 150)]
    finally:
        query.stop()


def test_late_routing_at_the_bounds(spark, tmp_out):
    # clicks made up for this test: the first batch sets the watermark to 12:00,
    # so a window is late from an end at 11:30 on
    def add(*clicks):
        rows = [(1, ms, json.dumps({"channelID": c, "categoryID": 1, "produceID": 1, "userID": 1, "country": "c", "province": "p",
                                    "city": "t", "network": "n", "source": "s", "browserType": "b", "entryTime": ms, "leaveTime": ms}))
                for c, ms in clicks]
        spark.createDataFrame(rows, "count long, ts_ms long, message string").coalesce(1) \
            .write.mode("append").parquet(f"{tmp_out}/clicks")

    half = 1_800_000
    noon = 12 * 2 * half
    add((1, noon + 600_000))
    time.sleep(1.1)  # file times tell the batches apart
    add((2, noon - half - 1), (3, noon - half), (4, noon - 1))
    routed = click_streams.click_late_routing(spark, f"{tmp_out}/clicks", size_ms=half, out_dir=f"{tmp_out}/job")
    assert {(r.channel_id, r.route) for r in routed.collect()} == {(1, "window"), (2, "late"), (3, "window"), (4, "window")}


def test_leaderboard_matches_batch(spark, sf001, tmp_out):
    root = f"{tmp_out}/root"
    split_table(spark, sf001, root, "order_goods", 3, order="add_time_ms")
    got = order_streams.daily_sales_leaderboard(spark, root, out_dir=f"{tmp_out}/job")
    lines = spark.read.parquet(f"{sf001}/order_goods.parquet").dropDuplicates(["og_id"])
    day = F.to_date(F.from_utc_timestamp(F.timestamp_millis("add_time_ms"), "+08:00"))
    per = lines.groupBy(day.alias("day"), "cat1").agg(
        F.sum(F.col("goods_price") * F.col("goods_number")).alias("sales"))
    rows = {}
    for r in per.collect():
        rows.setdefault(r.day, []).append((r.sales, r.cat1))
    want = set()
    for d, cats in rows.items():
        total = sum(s for s, _ in cats)
        for rank, (s, c) in enumerate(sorted(cats, key=lambda x: (-x[0], x[1]))[:3], start=1):
            want.add((d, rank, c, s, total))
    assert {(r.day, r.rank, r.cat1, r.sales, r.day_total) for r in got.collect()} == want


def test_running_max_state_equals_batch(spark, sf001, tmp_out):
    root = f"{tmp_out}/root"
    split_table(spark, sf001, root, "click_messages", 3)
    got = click_streams.click_running_max_stream(spark, root, out_dir=f"{tmp_out}/job", max_files=1)
    want = click_batch.click_running_max(spark, sf001)
    assert same(got.select(*want.columns), want)


def test_count_window_state_equals_batch(spark, sf001, tmp_out):
    root = f"{tmp_out}/root"
    split_table(spark, sf001, root, "click_messages", 4)
    got = click_streams.click_count_windows_stream(spark, root, out_dir=f"{tmp_out}/job", max_files=1)
    want = click_batch.click_count_windows(spark, sf001)
    assert same(got.select(*want.columns), want)


def test_topic_restart_does_not_republish(spark, sf001, tmp_out):
    root = f"{tmp_out}/root"
    split_table(spark, sf001, root, "shop_orders", 3, order="order_id")
    out = f"{tmp_out}/job"
    first = order_streams.finished_orders_topic(spark, root, out_dir=out).count()
    again = order_streams.finished_orders_topic(spark, root, out_dir=out)
    src = spark.read.parquet(f"{sf001}/shop_orders.parquet").where("order_status = 2").count()
    assert first == again.count() == src


def test_archive_restart_keeps_multiset(spark, sf001, tmp_out):
    root = f"{tmp_out}/root"
    split_table(spark, sf001, root, "click_messages", 3)
    hidden = f"{tmp_out}/hidden"
    os.makedirs(hidden)
    shutil.move(f"{root}/click_messages.parquet/b003.parquet", f"{hidden}/b003.parquet")
    out = f"{tmp_out}/job"
    click_streams.click_hourly_archive(spark, root, out_dir=out)
    shutil.move(f"{hidden}/b003.parquet", f"{root}/click_messages.parquet/b003.parquet")
    got = click_streams.click_hourly_archive(spark, root, out_dir=out)
    src = spark.read.parquet(f"{sf001}/click_messages.parquet")
    assert same(got.select("count", "ts_ms", "message"), src)
