"""Daily warehouse load: shop exports as files into catalog tables, and the hourly order summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.times import local_date
from marketlake.sources.catalog import replace_catalog_day
from marketlake.sources.files import read_delimited, read_json

ORDERS = ("order_id long, order_sn string, member_id long, order_status int, payment_code string, payment_name string, "
          "add_time long, pay_time long, finish_time long, product_amount decimal(10,2), shipping_amount decimal(10,2), "
          "coupon_code_value decimal(10,2), order_amount decimal(10,2), paid_amount decimal(10,2), area_id int")
LINES = ("og_id long, order_sn string, goods_id long, goods_name string, goods_price decimal(10,2), goods_number int, og_color string, "
         "product_type string, cat1 int, cat2 int, cat3 int, shop_id long, add_time_ms long")
MEMBERS = ("id long, username string, email string, mobile string, qq string, gender int, birthday date, job int, politicalface int, "
           "marriage int, nationality int, register_time long, last_login_ip string")


def load_warehouse_day(spark: SparkSession, exports: str, out: str, database: str, dt: str) -> DataFrame:
    """Loads one day's exports and returns orders and sales per hour, area and status.

    ``exports`` holds orders and order_lines as delimited text and members as JSON
    lines.  They are stored as the ``dt`` partition of the tables orders, order_lines
    and members in ``database``, whose files are under ``out``.  Lines with too few
    fields are set aside in ``out``/rejects, and other days stay as they are.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    day = F.lit(dt).cast("date")
    orders, bad_orders = read_delimited(spark, f"{exports}/orders", ORDERS)
    lines, bad_lines = read_delimited(spark, f"{exports}/order_lines", LINES)
    for name, bad in (("orders", bad_orders), ("order_lines", bad_lines)):
        bad.write.mode("overwrite").parquet(f"{out}/rejects/{name}/dt={dt}")
    orders = orders.where(local_date(F.timestamp_seconds("add_time")) <= day).dropDuplicates(["order_id"])
    lines = lines.where(local_date(F.timestamp_millis("add_time_ms")) <= day).dropDuplicates(["og_id"])
    stored = {name: replace_catalog_day(rows, f"{database}.{name}", f"{out}/{name}", dt) for name, rows in (
        ("orders", orders), ("order_lines", lines), ("members", read_json(spark, f"{exports}/members", MEMBERS)))}
    hour = F.timestamp_seconds(F.floor(F.col("add_time") / 3600) * 3600)
    summary = (stored["orders"].groupBy(hour.alias("hour_start"), "area_id", "order_status")
               .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_amount").cast("decimal(20,2)").alias("sales")))
    return replace_catalog_day(summary, f"{database}.order_summary", f"{out}/order_summary", dt).drop("dt")
