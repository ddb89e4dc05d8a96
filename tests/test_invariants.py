"""Jobs whose results SQL cannot state exactly, checked by their laws."""

from pyspark.sql import Window
from pyspark.sql import functions as F
from marketlake.plans import clicks
from marketlake.streaming import clicks as click_streams


def test_uv_approx_within_bound(spark, sf001):
    approx = clicks.channel_uv_approx(spark, sf001)
    rows = clicks.clicks(spark, sf001).where("channel_id is not null and user_id is not null")
    day = F.to_date(F.from_utc_timestamp("event_ts", "+08:00"))
    exact = rows.groupBy("channel_id", day.alias("day")).agg(
        F.count_distinct("user_id").alias("exact"), F.count(F.lit(1)).alias("pv_exact"))
    j = approx.join(exact, ["channel_id", "day"], "full_outer").collect()
    assert all(r.uv_approx is not None and r.exact is not None for r in j)
    for r in j:
        assert abs(r.uv_approx - r.exact) <= max(2, 0.05 * r.exact)
        assert r.pv == r.pv_exact


def test_late_routing_conserves_rows(spark, sf001, tmp_out):
    # the click table arriving as four files in time order, with every row
    # whose ts_ms is a multiple of 7 arriving three days late
    env = spark.read.parquet(f"{sf001}/click_messages.parquet")
    arrival = F.col("ts_ms") + F.when(F.col("ts_ms") % 7 == 0, F.lit(3 * 86_400_000)).otherwise(F.lit(0))
    ranked = env.withColumn("_k", F.ntile(4).over(Window.orderBy(arrival, "message")))
    for i in range(1, 5):
        ranked.where(F.col("_k") == i).drop("_k").coalesce(1).write.mode("append").parquet(f"{tmp_out}/arrivals")
    routed = click_streams.click_late_routing(spark, f"{tmp_out}/arrivals", out_dir=f"{tmp_out}/job")
    total = clicks.clicks(spark, sf001).where("channel_id is not null").count()
    assert routed.agg(F.sum("messages")).first()[0] == total
    assert {r.route for r in routed.select("route").distinct().collect()} == {"window", "late"}
