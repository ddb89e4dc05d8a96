"""Streaming jobs over orders, order lines, reviews and clicks.

* a continuous SQL query publishing finished orders to a message topic;
* stream-stream joins of order lines and clicks (same window, or an
  interval before the line);
* review time-outs: each finished order gets its review score or a default;
* a daily sales leaderboard refreshed every trigger.

Sinks are file sinks or batch-id folders, so a restart from the checkpoint
neither repeats nor loses output.  Stream-stream joins take an optional
watermark delay: without one, join state is kept for the whole stream and the
result equals the batch definition exactly; with one, state is bounded and
rows later than the delay are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.times import local_date
from marketlake.sources.tables import load
from marketlake.streaming import io
from marketlake.streaming.clicks import click_stream

ORDER_MESSAGE_SCHEMA = "order_id long, order_sn string, member_id long, finish_time long, order_amount decimal(10,2)"

_FINISHED_SQL = """
SELECT CAST(order_id AS STRING) AS key,
       to_json(named_struct('order_id', order_id, 'order_sn', order_sn, 'member_id', member_id,
                            'finish_time', finish_time, 'order_amount', order_amount)) AS value
FROM {orders}
WHERE order_status = 2
"""


def finished_orders_topic(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publish finished orders (repeats included) as keyed JSON messages by a
    continuous SQL query, then read the topic back.  The topic here is a
    JSON file sink; on a cluster the same (key, value) frame is written with
    ``format("kafka")``."""
    out = io.job_folder(spark, "finished_orders_topic", out_dir)
    messages = spark.sql(_FINISHED_SQL, orders=io.stream_table(spark, root, "shop_orders"))
    io.run_once(messages.writeStream.format("json").option("path", f"{out}/topic"), f"{out}/checkpoint")
    topic = spark.read.schema("key string, value string").json(f"{out}/topic")
    m = F.from_json("value", ORDER_MESSAGE_SCHEMA)
    return topic.select("key", m.alias("m")).select("key", "m.order_id", "m.order_sn", "m.member_id",
                                                    "m.finish_time", "m.order_amount")


def _line_stream(spark: SparkSession, root: str, delay: str | None) -> DataFrame:
    orders = load(spark, root, "shop_orders").dropDuplicates(["order_id"]).select("order_sn", "member_id")
    lines = (io.stream_table(spark, root, "order_goods").dropDuplicates(["og_id"])
             .join(orders, "order_sn")  # stream-static join on the order table
             .withColumn("line_ts", F.timestamp_millis("add_time_ms")))
    return lines.withWatermark("line_ts", delay) if delay else lines


def _click_side(spark: SparkSession, root: str, delay: str | None) -> DataFrame:
    c = (click_stream(spark, root)
         .where(F.col("user_id").isNotNull() & F.col("goods_id").isNotNull())
         .select(F.col("user_id").alias("c_user"), F.col("goods_id").alias("c_goods"),
                 F.col("event_ts").alias("click_ts"), F.col("message").alias("click_message")))
    return c.withWatermark("click_ts", delay) if delay else c


def goods_click_window_join(spark: SparkSession, root: str, size: str = "10 minutes",
                            delay: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Order lines paired with the same member's clicks on the same goods in
    the same event-time window, with the line total."""
    out = io.job_folder(spark, "goods_click_window_join", out_dir)
    lines = _line_stream(spark, root, delay).withColumn("window_start", F.window("line_ts", size).start)
    clicks = _click_side(spark, root, delay).withColumn("c_window", F.window("click_ts", size).start)
    cond = ((F.col("member_id") == F.col("c_user")) & (F.col("goods_id") == F.col("c_goods"))
            & (F.col("window_start") == F.col("c_window")))
    pairs = lines.join(clicks, cond).select(
        "og_id", "order_sn", "member_id", "goods_id", "line_ts", "click_ts", "click_message",
        "window_start", (F.col("goods_price") * F.col("goods_number")).cast("decimal(20,2)").alias("total"))
    io.run_once(pairs.writeStream.format("parquet").option("path", f"{out}/pairs"), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/pairs")


def click_to_order_interval_join(spark: SparkSession, root: str, minutes: int = 30,
                                 delay: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Each order line with the member's clicks on that goods item in the
    ``minutes`` before it (lower bound included, upper excluded)."""
    out = io.job_folder(spark, "click_to_order_interval_join", out_dir)
    lines = _line_stream(spark, root, delay)
    clicks = _click_side(spark, root, delay)
    cond = ((F.col("member_id") == F.col("c_user")) & (F.col("goods_id") == F.col("c_goods"))
            & (F.col("click_ts") >= F.col("line_ts") - F.expr(f"INTERVAL {int(minutes)} MINUTES"))
            & (F.col("click_ts") < F.col("line_ts")))
    pairs = lines.join(clicks, cond).select(
        "og_id", "order_sn", "member_id", "goods_id", "line_ts", "click_ts", "click_message",
        ((F.unix_micros("line_ts") - F.unix_micros("click_ts")) / 1000).cast("long").alias("gap_ms"))
    io.run_once(pairs.writeStream.format("parquet").option("path", f"{out}/pairs"), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/pairs")


def order_review_timeouts(spark: SparkSession, root: str, wait_hours: int = 24,
                          out_dir: str | None = None) -> DataFrame:
    """Finished orders with their review score, or an automatic 5 when no
    review arrived by finish time + ``wait_hours`` (each order its own
    deadline; reviews before finishing count).

    The stream joins finished orders to reviews under the deadline condition
    and lands both the orders and the counting pairs; the rating per order is
    the earliest counting review (then the smallest review id).
    """
    out = io.job_folder(spark, "order_review_timeouts", out_dir)
    wait_ms = int(wait_hours) * 3_600_000
    orders = (io.stream_table(spark, root, "shop_orders")
              .where((F.col("order_status") == 2) & (F.col("finish_time") > 0))
              .dropDuplicates(["order_id"]).select("order_id", "order_sn", "finish_time"))
    reviews = (io.stream_table(spark, root, "order_reviews").dropDuplicates(["review_id"])
               .select(F.col("order_sn").alias("r_sn"), "review_id", "score", "review_time_ms"))
    pairs = orders.join(reviews, (F.col("order_sn") == F.col("r_sn"))
                        & (F.col("review_time_ms") <= F.col("finish_time") * 1000 + wait_ms)) \
                  .select("order_id", "review_id", "score", "review_time_ms")
    io.run_once(orders.writeStream.format("parquet").option("path", f"{out}/orders"), f"{out}/checkpoint_orders")
    io.run_once(pairs.writeStream.format("parquet").option("path", f"{out}/pairs"), f"{out}/checkpoint_pairs")
    done = spark.read.parquet(f"{out}/orders")
    got = spark.read.schema(pairs.schema).parquet(f"{out}/pairs")
    first = got.groupBy("order_id").agg(F.min_by("score", F.struct("review_time_ms", "review_id")).alias("_s"))
    return (done.join(first, "order_id", "left")
            .select("order_id", "order_sn", F.timestamp_seconds("finish_time").alias("finish_ts"),
                    F.col("_s").isNotNull().alias("reviewed"), F.col("_s").isNull().alias("auto_rated"),
                    F.coalesce("_s", F.lit(5)).cast("int").alias("score")))


def _board(totals: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("day").orderBy(F.desc("sales"), "cat1")
    day = Window.partitionBy("day")
    return (totals.withColumn("day_total", F.round(F.sum("sales").over(day), 2).cast("decimal(20,2)"))
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("day", "rank", "cat1", F.round("sales", 2).cast("decimal(20,2)").alias("sales"), "day_total"))


def daily_sales_leaderboard(spark: SparkSession, root: str, k: int = 3, refresh: str | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Per local day: sales per top category so far, the day's total and the
    top ``k`` categories.  Each micro-batch merges its category totals into the
    snapshot of the batch before and rebuilds the board from the result; ``refresh`` (e.g. '1 second') sets a
    processing-time trigger for a continuously running board."""
    out = io.job_folder(spark, "daily_sales_leaderboard", out_dir)
    lines = io.stream_table(spark, root, "order_goods").dropDuplicates(["og_id"])
    totals = (lines.groupBy(local_date(F.timestamp_millis("add_time_ms")).alias("day"), "cat1")
              .agg(F.sum((F.col("goods_price") * F.col("goods_number")).cast("decimal(20,2)"))
                   .cast("decimal(20,2)").alias("sales")))
    keep = io.batch_writer(f"{out}/totals")

    def refresh_board(df: DataFrame, batch_id: int) -> None:
        if batch_id:  # batches are numbered without gaps, so a missing one is an error
            before = spark.read.parquet(f"{out}/totals/batch_id={batch_id - 1}")
            same = before.day.eqNullSafe(df.day) & before.cat1.eqNullSafe(df.cat1)
            df = df.unionByName(before.join(df, same, "left_anti"))
        keep(df, batch_id)
        now = spark.read.parquet(f"{out}/totals/batch_id={batch_id}")
        _board(now, k).write.mode("overwrite").parquet(f"{out}/board/batch_id={batch_id}")

    writer = totals.writeStream.outputMode("update").foreachBatch(refresh_board) \
        .option("checkpointLocation", f"{out}/checkpoint")
    if refresh:
        q = writer.trigger(processingTime=refresh).start()
        return q  # a running board; callers stop it
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    log = io.read_log(spark, f"{out}/board", "day date, rank int, cat1 int, sales decimal(20,2), "
                      "day_total decimal(20,2), batch_id int")
    return log.where(F.col("batch_id") == log.agg(F.max("batch_id")).first()[0]).drop("batch_id")
