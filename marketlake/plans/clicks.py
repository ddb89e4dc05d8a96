"""Batch jobs over the click topic (table ``click_messages``).

All of them start from :func:`clicks` - decoded, de-duplicated click rows -
and are pure DataFrame plans.  The streaming counterparts live in
:mod:`marketlake.streaming.clicks` and produce the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.times import local_date, local_text
from marketlake.operators import clicks as decode
from marketlake.operators import keyed, sequences, sessions
from marketlake.sources.tables import load
from marketlake.workspace import kept, new_folder

CLICK_ORDER = ["event_ts", "message", "count"]
COUNTER_SPLIT = "2024-02-15 00:00:00"


def clicks(spark: SparkSession, root: str) -> DataFrame:
    """Decoded click rows, one per distinct envelope."""
    rows, _ = decode.unwrap(load(spark, root, "click_messages"))
    return rows


def _user_clicks(spark: SparkSession, root: str, *more: str) -> DataFrame:
    """Clicks of known users with the columns that order them and ``more``, written
    first: the operators on sequences use their input twice, which would decode the
    topic twice."""
    rows = clicks(spark, root).where(F.col("user_id").isNotNull())
    return kept(rows.select("user_id", *CLICK_ORDER, *more), "user_clicks")


def click_relay_prefix_strip(spark: SparkSession, root: str) -> DataFrame:
    """Every message with its relay prefix removed, and whether it had one."""
    env = load(spark, root, "click_messages")
    body, has = decode.strip_relay_prefix(F.col("message"))
    return env.select("count", "ts_ms", body.alias("body"), has.alias("stripped"))


def click_message_unwrap(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Typed click rows; bodies that are not JSON objects are quarantined."""
    out = out_dir or new_folder(spark, "click_message_unwrap")
    rows, bad = decode.unwrap(load(spark, root, "click_messages"))
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return rows


def with_period_keys(df: DataFrame) -> DataFrame:
    return (df.withColumn("hour_key", local_text(F.col("event_ts"), "yyyyMMddHH"))
              .withColumn("day_key", local_text(F.col("event_ts"), "yyyyMMdd"))
              .withColumn("month_key", local_text(F.col("event_ts"), "yyyyMM")))


VISITOR = ["user_id", "channel_id"]
FIRST_VISITS = {"is_hourly_new": "hour_key", "is_daily_new": "day_key", "is_monthly_new": "month_key"}
WIDE_COLUMNS = [*VISITOR, "event_ts", "count", "goods_id", "address", "network", "source", "browser_type",
                *FIRST_VISITS.values(), "is_new", *FIRST_VISITS, "message"]


def visits_of_channels(rows: DataFrame) -> DataFrame:
    """Clicks with user and channel, with their address and period keys."""
    base = rows.where(F.col("user_id").isNotNull() & F.col("channel_id").isNotNull())
    return with_period_keys(base).withColumn(
        "address", F.concat(F.coalesce("country", F.lit("")), F.coalesce("province", F.lit("")),
                            F.coalesce("city", F.lit(""))))


def widen(rows: DataFrame) -> DataFrame:
    """Address, period keys and first-visit flags per (user, channel)."""
    return sequences.first_in_period_flags(visits_of_channels(rows), VISITOR, CLICK_ORDER, FIRST_VISITS).select(*WIDE_COLUMNS)


def click_widen(spark: SparkSession, root: str) -> DataFrame:
    return widen(_user_clicks(spark, root, "channel_id", "goods_id", "country", "province", "city", "network", "source", "browser_type"))


def grains(df: DataFrame) -> DataFrame:
    g = F.explode(F.array(
        F.struct(F.lit("hour").alias("grain"), F.col("hour_key").alias("period")),
        F.struct(F.lit("day").alias("grain"), F.col("day_key").alias("period")),
        F.struct(F.lit("month").alias("grain"), F.col("month_key").alias("period"))))
    return df.select("*", g.alias("_g")).select("*", "_g.grain", "_g.period").drop("_g")


def pv_uv(rows: DataFrame) -> DataFrame:
    """PV (rows) and UV (distinct users) per channel, grain and period."""
    keyed_rows = grains(with_period_keys(rows.where(F.col("channel_id").isNotNull())))
    return keyed_rows.groupBy("channel_id", "grain", "period").agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("user_id").alias("uv"))


def channel_pv_uv(spark: SparkSession, root: str) -> DataFrame:
    return pv_uv(clicks(spark, root))


def pv_clicks(rows: DataFrame) -> DataFrame:
    keyed_rows = grains(with_period_keys(rows.where(F.col("channel_id").isNotNull())))
    return keyed_rows.groupBy("channel_id", "grain", "period").agg(
        F.count(F.lit(1)).alias("pv"), F.sum("count").cast("long").alias("clicks"))


def channel_counter_add(spark: SparkSession, root: str, split: str = COUNTER_SPLIT) -> DataFrame:
    """Stored counters (before ``split``) plus per-batch deltas (after)."""
    rows = clicks(spark, root)
    cut = F.to_timestamp(F.lit(split + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
    stored = pv_clicks(rows.where(F.col("event_ts") < cut))
    deltas = pv_clicks(rows.where(F.col("event_ts") >= cut))
    return keyed.add_counters(stored, deltas, ["channel_id", "grain", "period"], ["pv", "clicks"])


def channel_uv_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per channel and local day (HyperLogLog++,
    relative standard deviation ``rsd``); pv is exact.  Sketches merge, so
    the estimate does not depend on how the input is split."""
    rows = clicks(spark, root).where(F.col("channel_id").isNotNull() & F.col("user_id").isNotNull())
    return (rows.groupBy("channel_id", local_date(F.col("event_ts")).alias("day"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("uv_approx"),
                 F.count(F.lit(1)).alias("pv")))


def click_tumbling_windows(spark: SparkSession, root: str, size: str = "1 hour") -> DataFrame:
    """Per channel and epoch-aligned window: clicks, messages, first and last time."""
    return tumbling(clicks(spark, root), size)


def tumbling(rows: DataFrame, size: str = "1 hour") -> DataFrame:
    return (rows.where(F.col("channel_id").isNotNull())
            .groupBy("channel_id", F.window("event_ts", size).alias("w"))
            .agg(F.sum("count").cast("long").alias("clicks"), F.count(F.lit(1)).alias("messages"),
                 F.min("event_ts").alias("min_ts"), F.max("event_ts").alias("max_ts"))
            .select("channel_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "clicks", "messages", "min_ts", "max_ts"))


def click_sliding_windows(spark: SparkSession, root: str, size: str = "2 hours",
                          slide: str = "1 hour") -> DataFrame:
    """Per channel, clicks over ``size`` windows starting every ``slide``."""
    return sliding(clicks(spark, root), size, slide)


def sliding(rows: DataFrame, size: str = "2 hours", slide: str = "1 hour") -> DataFrame:
    return (rows.where(F.col("channel_id").isNotNull())
            .groupBy("channel_id", F.window("event_ts", size, slide).alias("w"))
            .agg(F.sum("count").cast("long").alias("clicks"), F.count(F.lit(1)).alias("messages"))
            .select("channel_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "clicks", "messages"))


def click_window_contents(spark: SparkSession, root: str, size: str = "1 hour") -> DataFrame:
    """Bounds of each window per channel and the sorted event times in it."""
    rows = clicks(spark, root).where(F.col("channel_id").isNotNull()) \
        .withColumn("ts_ms", F.unix_millis("event_ts"))
    return (rows.groupBy("channel_id", F.window("event_ts", size).alias("w"))
            .agg(F.array_sort(F.collect_list("ts_ms")).alias("event_times"))
            .select("channel_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "event_times"))


def click_session_totals(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Per user, clicks per burst of activity closed by ``gap_minutes`` of
    silence; a row exactly that long after the previous one still joins.

    Sessions are numbered per (user, day slice) and stitched across slices
    (see :func:`marketlake.operators.sessions.page_views_sliced`), so the
    busiest member is never one task; a session ends ``gap`` after its last
    row.
    """
    return session_totals(_user_clicks(spark, root), gap_minutes)


def session_totals(rows: DataFrame, gap_minutes: int = 30) -> DataFrame:
    gap_ms = gap_minutes * 60_000
    numbered = sessions.page_views_sliced(rows, user="user_id", ts="event_ts", order=("message", "count"),
                                          dedup=(), gap_ms=gap_ms, slice_ms=sequences.DAY_MS)
    return (numbered.groupBy("user_id", "session_no")
            .agg(F.min("event_ts").alias("session_start"), F.max("event_ts").alias("_last"),
                 F.sum("count").cast("long").alias("clicks"), F.count(F.lit(1)).alias("messages"))
            .select("user_id", "session_start",
                    (F.col("_last") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("session_end"),
                    "clicks", "messages"))


def click_running_max(spark: SparkSession, root: str) -> DataFrame:
    """Each click with its user's longest stay so far and that stay's goods."""
    rows = _user_clicks(spark, root, "goods_id", "entry_time", "leave_time").where("entry_time is not null and leave_time is not null")
    rows = rows.withColumn("stay_ms", (F.unix_millis("leave_time") - F.unix_millis("entry_time")))
    out = sequences.running_max_by(rows, ["user_id"], CLICK_ORDER, "stay_ms", "goods_id",
                                   max_name="max_stay_ms", carry_name="max_goods_id")
    return out.select("user_id", "event_ts", "message", "stay_ms", "max_stay_ms", "max_goods_id")


def click_count_windows(spark: SparkSession, root: str, size: int = 5) -> DataFrame:
    """Per user, clicks of each consecutive group of ``size`` messages."""
    return sequences.count_windows(_user_clicks(spark, root), ["user_id"], CLICK_ORDER, "count", size) \
        .select("user_id", "group_no", "clicks", "first_ts", "last_ts")


def click_sliding_count_windows(spark: SparkSession, root: str, size: int = 5,
                                slide: int = 3) -> DataFrame:
    """At every ``slide``-th message of a user, clicks of its last ``size``."""
    return sequences.sliding_count_windows(_user_clicks(spark, root), ["user_id"], CLICK_ORDER, "count", size, slide) \
        .select("user_id", "n", "at_ts", "clicks")


def route_by_network(rows: DataFrame) -> DataFrame:
    net = F.upper(F.col("network"))
    route = F.when(net == "WIFI", "wifi").when(net.isin("3G", "4G", "5G"), "cellular").otherwise("other")
    return rows.select(route.alias("route"), "user_id", "channel_id", "event_ts", "network", "message")


def click_split_by_network(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clicks written to one output folder per network route, read back."""
    out = out_dir or new_folder(spark, "click_split_by_network")
    route_by_network(clicks(spark, root)).write.mode("overwrite").partitionBy("route").parquet(out)
    return spark.read.parquet(out).select("route", "user_id", "channel_id", "event_ts", "network", "message")


def unified_activity_feed(spark: SparkSession, root: str) -> DataFrame:
    """Clicks and orders mapped to one activity shape and concatenated."""
    c = clicks(spark, root).where(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("member_id"), F.lit("click").alias("kind"), F.col("event_ts").alias("ts"),
        F.col("goods_id").cast("string").alias("ref"), F.lit(None).cast("decimal(10,2)").alias("amount"))
    o = load(spark, root, "shop_orders").dropDuplicates(["order_id"]).select(
        "member_id", F.lit("order").alias("kind"), F.timestamp_seconds("add_time").alias("ts"),
        F.col("order_sn").alias("ref"), F.col("order_amount").alias("amount"))
    return c.unionByName(o)


def known_active_members(spark: SparkSession, root: str) -> DataFrame:
    """Distinct member ids seen in orders, clicks or the site log."""
    o = load(spark, root, "shop_orders").select(F.col("member_id"), F.lit(1).alias("o"),
                                                F.lit(0).alias("c"), F.lit(0).alias("s"))
    c = clicks(spark, root).where(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("member_id"), F.lit(0).alias("o"), F.lit(1).alias("c"), F.lit(0).alias("s"))
    uid = F.trim(F.col("global_user_id"))
    s = load(spark, root, "site_log").where(uid.rlike(r"^[0-9]+$")).select(
        uid.try_cast("long").alias("member_id"), F.lit(0).alias("o"), F.lit(0).alias("c"), F.lit(1).alias("s"))
    return (o.unionByName(c).unionByName(s).where(F.col("member_id").isNotNull())
            .groupBy("member_id")
            .agg((F.max("o") == 1).alias("in_orders"), (F.max("c") == 1).alias("in_clicks"),
                 (F.max("s") == 1).alias("in_site")))
