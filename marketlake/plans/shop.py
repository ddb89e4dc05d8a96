"""Order and goods jobs: rankings, look-ups, joins and text counts over
``shop_orders``, ``order_goods`` and ``order_reviews``.

Source rows that repeat whole are reduced to one per id first.  Rankings
that cover every member use a distributed ordinal; top-k reports use
``orderBy().limit(k)``, which Spark plans as a per-partition top-k followed by
a merge of k rows per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.times import iso_weekday, local_date, local_text
from marketlake.operators.keyed import global_ordinal
from marketlake.sources.tables import load
from marketlake.workspace import kept


def _orders(spark: SparkSession, root: str, wanted: Column | bool = True) -> DataFrame:
    """One row per wanted order; repeats are whole copies, so the filter comes first."""
    rows = load(spark, root, "shop_orders")
    return (rows if wanted is True else rows.where(wanted)).dropDuplicates(["order_id"])


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "order_goods").dropDuplicates(["og_id"])


def _line_amount():
    return (F.col("goods_price") * F.col("goods_number")).cast("decimal(20,2)")


def top_goods_by_sales(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` goods items with the most units sold."""
    per = (_lines(spark, root).groupBy("goods_id")
           .agg(F.sum("goods_number").cast("long").alias("units"),
                F.sum(_line_amount()).cast("decimal(20,2)").alias("sales"),
                F.min_by("goods_name", "og_id").alias("goods_name")))
    top = per.orderBy(F.desc("units"), "goods_id").limit(k)
    w = Window.orderBy(F.desc("units"), "goods_id")  # over the k kept rows only
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "goods_id", "goods_name",
                      "units", "sales")


def goods_name_search(spark: SparkSession, root: str, needle: str = "pro",
                      pattern: str = " (dress|skirt) ") -> DataFrame:
    """Goods whose lower-cased name contains ``needle`` (with the number of
    non-overlapping hits) or whose name matches ``pattern``."""
    goods = _lines(spark, root).select("goods_id", "goods_name").distinct()
    low = F.lower("goods_name")
    nd = F.lower(F.lit(needle))
    contains = F.contains(low, nd)
    hits = ((F.length(low) - F.length(F.replace(low, nd, F.lit("")))) / F.length(nd)).cast("int")
    rx = F.col("goods_name").rlike(pattern)
    return (goods.select("goods_id", "goods_name", contains.alias("contains"),
                         hits.alias("hits"), rx.alias("regex"))
            .where(F.col("contains") | F.col("regex")))


def orders_key_range(spark: SparkSession, root: str, keys=(), start: str = "20240301",
                     stop: str = "20240308") -> DataFrame:
    """Orders whose order_sn is listed or lies in [start, stop)."""
    sn = F.col("order_sn")
    cond = (sn >= start) & (sn < stop)
    if keys:
        cond = cond | sn.isin(list(keys))
    return _orders(spark, root, cond).select(
        "order_id", "order_sn", "member_id", "order_status", "order_amount")


def _spend(spark: SparkSession, root: str) -> DataFrame:
    return _orders(spark, root).groupBy("member_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_amount").cast("decimal(20,2)").alias("spend"))


def frequent_buyers(spark: SparkSession, root: str, min_orders: int = 20) -> DataFrame:
    """Members with more than ``min_orders`` orders, with their spend."""
    return _spend(spark, root).where(F.col("orders") > min_orders)


def member_spend_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Every member by spend descending, then member id, with its position."""
    ranked = global_ordinal(_spend(spark, root), [F.desc("spend"), F.asc("member_id")], "pos")
    return ranked.select("pos", "member_id", "spend")


def order_time_fields(spark: SparkSession, root: str) -> DataFrame:
    """Order times normalized across formats with calendar and elapsed fields
    (+08:00 calendar)."""
    o = _orders(spark, root)
    add = F.timestamp_seconds("add_time")
    d = local_date(add)
    done = F.col("finish_time") != 0
    elapsed = F.when(done, F.col("finish_time") - F.col("add_time"))
    return o.select(
        "order_id", add.alias("add_ts"),
        local_text(add, "yyyy-MM-dd HH:mm:ss").alias("add_text"),
        local_text(add, "yyyyMMdd").alias("add_ymd"),
        (F.col("add_time") * 1000).alias("add_ms"),
        iso_weekday(d).alias("weekday"),
        F.trunc(d, "month").alias("month_first"), F.last_day(d).alias("month_last"),
        F.dayofmonth(F.last_day(d)).alias("month_days"),
        F.when(done, F.timestamp_seconds("finish_time")).alias("finish_ts"),
        elapsed.alias("elapsed_s"),
        F.floor(elapsed / 86400).cast("long").alias("whole_days"),
        F.add_months(d, 1).alias("due_date"))


def top_line_per_order(spark: SparkSession, root: str) -> DataFrame:
    """Each order's most expensive line (ties to the smaller og_id)."""
    lines = _lines(spark, root).withColumn("line_amount", _line_amount())
    best = F.max_by(F.struct("og_id", "goods_id", "goods_name", "line_amount"),
                    F.struct(F.col("line_amount"), (-F.col("og_id")).alias("o")))
    return (lines.groupBy("order_sn").agg(best.alias("b"))
            .select("order_sn", "b.og_id", "b.goods_id", "b.goods_name", "b.line_amount"))


def member_with_orders(spark: SparkSession, root: str) -> DataFrame:
    """One row per member id on either side, with its distinct order numbers."""
    members = load(spark, root, "members").select(F.col("id").alias("member_id"), "username")
    per = (_orders(spark, root).groupBy("member_id")
           .agg(F.array_sort(F.collect_set("order_sn")).alias("order_sns")))
    j = members.join(per, "member_id", "full_outer")
    sns = F.coalesce("order_sns", F.array().cast("array<string>"))
    return j.select("member_id", "username", sns.alias("order_sns"),
                    F.size(sns).cast("long").alias("orders"))


def orphan_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines whose order_sn is not in the order table."""
    return (_lines(spark, root)
            .join(load(spark, root, "shop_orders").select("order_sn"), "order_sn", "left_anti")
            .select("og_id", "order_sn", "goods_id", "add_time_ms"))


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """(goods_a, goods_b, member_id): a row for each member and two goods that they bought.

    A member with very many goods is split across tasks by adaptive skew-join
    handling rather than built in one task.
    """
    bought = (_lines(spark, root).select("order_sn", "goods_id")
              .join(_orders(spark, root).select("order_sn", "member_id"), "order_sn")
              .select("member_id", "goods_id").distinct())
    bought = kept(bought, "bought_together")  # both sides of the join
    a = bought.select("member_id", F.col("goods_id").alias("goods_a"))
    b = bought.select("member_id", F.col("goods_id").alias("goods_b"))
    return a.join(b, "member_id").where(F.col("goods_a") < F.col("goods_b")).select("goods_a", "goods_b", "member_id")


def co_purchase_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Per unordered goods pair, the members who bought both."""
    return (bought_together(spark, root).groupBy("goods_a", "goods_b")
            .agg(F.array_sort(F.collect_list("member_id")).alias("members"))
            .withColumn("buyers", F.size("members").cast("long")))


def order_detail_wide(spark: SparkSession, root: str) -> DataFrame:
    """Order lines widened with their order's member, status, time and area."""
    o = _orders(spark, root).select("order_sn", "order_id", "member_id", "order_status",
                                   "add_time", "area_id")
    return (_lines(spark, root).join(o, "order_sn", "left")
            .select("og_id", "order_sn", "order_id", "member_id", "order_status", "add_time",
                    "area_id", "goods_id", "goods_name", "cat1", "cat2", "cat3", "shop_id",
                    "goods_number", "goods_price", _line_amount().alias("line_amount")))


def word_count(texts: DataFrame, text: str, stop_word: str | None = None) -> DataFrame:
    """Counts of words split on single spaces after removing trailing white
    space; empty tokens and the stop word are dropped; case-sensitive."""
    words = texts.where(F.col(text).isNotNull()).select(
        F.explode(F.split(F.regexp_replace(F.col(text), r"\s+$", ""), " ")).alias("word"))
    words = words.where(F.col("word") != "")
    if stop_word is not None:
        words = words.where(F.col("word") != stop_word)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def review_word_count(spark: SparkSession, root: str, stop_word: str | None = None) -> DataFrame:
    reviews = load(spark, root, "order_reviews").dropDuplicates(["review_id"])
    return word_count(reviews, "content", stop_word)
