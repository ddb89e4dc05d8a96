"""Clickstream jobs over raw access-log lines (table ``weblog_lines``).

The chain is parse -> filter static pages -> sessionize -> summarize, one
lazy plan per output.  Tracker lines carry a visitor id (guid); edge lines
are keyed by client IP.  Each function takes (spark, root) where ``root`` is
the folder holding the tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.ip import ip_to_num
from marketlake.functions.times import local_date
from marketlake.operators import accesslog, sessions
from marketlake.operators.ranges import ip_range_join, numbered_ranges
from marketlake.sources.files import replace_day
from marketlake.sources.tables import load
from marketlake.workspace import new_folder

# Static resources dropped before sessionizing (exact url match).
STATIC_PAGES = [
    "/static/css/main.css",
    "/static/js/app.js",
    "/img/logo.png",
    "/favicon.ico",
    "/static/js/vendor.js",
]

HIT_COLUMNS = ["source_file", "line_no", "guid", "ip", "ts", "url", "status",
               "bytes", "referrer", "agent"]
VIEW_COLUMNS = ["guid", "session_no", "step", "ts", "ip", "url", "referrer",
                "agent", "status", "bytes", "stay_ms"]


def _lines(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    return load(spark, root, "weblog_lines").where(F.col("source_file").startswith(prefix))


def tracker_log_clean(spark: SparkSession, root: str) -> DataFrame:
    """Tracker lines -> typed hits with a validity flag (repeats kept)."""
    return accesslog.parse_tracker(_lines(spark, root, "tracker/"))


def edge_log_clean(spark: SparkSession, root: str) -> DataFrame:
    """Edge (combined format) lines -> typed hits with a validity flag."""
    return accesslog.parse_edge(_lines(spark, root, "edge/"))


def weblog_page_filter(spark: SparkSession, root: str, pages=None,
                       keep: bool = False) -> DataFrame:
    """Valid tracker hits with static pages dropped (or kept with keep=True)."""
    hits = tracker_log_clean(spark, root).where("valid")
    return accesslog.filter_pages(hits, STATIC_PAGES if pages is None else pages,
                                  keep=keep).select(*HIT_COLUMNS)


def page_views(spark: SparkSession, root: str, slice_ms: int = 3_600_000) -> DataFrame:
    """Tracker hits sessionized per guid (30-minute gap, inclusive).

    One client makes a large share of all lines, so the work is split by
    (guid, hour slice); the rows equal the one-window-per-guid definition.
    Slices and their summary both need the hits, so these are written first
    and the raw log is read and parsed once.
    """
    folder = new_folder(spark, "page_views")
    weblog_page_filter(spark, root).write.parquet(folder)
    views = sessions.page_views_sliced(spark.read.parquet(folder), slice_ms=slice_ms)
    return views.select(*VIEW_COLUMNS)


def page_views_skewed(spark: SparkSession, root: str, slice_ms: int = 3_600_000) -> DataFrame:
    """The rows of page_views, computed per (guid, hour slice) so that no task
    holds all hits of the busiest visitor."""
    return page_views(spark, root, slice_ms)


def visits(spark: SparkSession, root: str, slice_ms: int = 3_600_000) -> DataFrame:
    """One row per tracker session (sessions computed per guid and hour
    slice, then summarized with partial aggregation)."""
    return sessions.visits(page_views(spark, root, slice_ms))


def weblog_visits_daily(spark: SparkSession, root: str, out_dir: str | None = None,
                        slice_ms: int = 3_600_000, dt: str | None = None) -> DataFrame:
    """Whole tracker job: hits, page views and visits written as dt partitions.

    Each stage reads the previous stage's written table, so lineage is cut at
    every step and a lost executor only repeats the current stage.  Outputs
    are partitioned by local date with dynamic partition overwrite, so a
    rerun replaces only the days present in the run.  A visit belongs to the
    day it starts.

    With ``dt`` (a local date) the run replaces and returns that day only.  It
    still reads the days before, since sessions cross midnight and a visitor's
    sessions are numbered from the first one on.
    """
    target = out_dir or new_folder(spark, "weblog_visits_daily")
    out = new_folder(spark, "weblog_visits_daily") if dt else target

    def write(df: DataFrame, name: str) -> DataFrame:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("dt").parquet(f"{out}/{name}"))
        return spark.read.parquet(f"{out}/{name}")

    hits = write(weblog_page_filter(spark, root).withColumn("dt", local_date(F.col("ts"))), "hits")
    views = sessions.page_views_sliced(hits.drop("dt"), slice_ms=slice_ms).select(*VIEW_COLUMNS)
    views = write(views.withColumn("dt", local_date(F.col("ts"))), "page_views")
    vis = sessions.visits(views.drop("dt")).withColumn("dt", local_date(F.col("in_time")))
    back = write(vis, "visits")
    if dt:
        day = F.col("dt") == F.lit(dt).cast("date")
        for name, table in (("hits", hits), ("page_views", views), ("visits", back)):
            back = replace_day(table.where(day).drop("dt"), f"{target}/{name}", dt)
    return back.select("guid", "session_no", "ip", "in_time", "out_time", "entry_url",
                       "exit_url", "referrer", "pages", "dt")


def edge_log_visits(spark: SparkSession, root: str, out_dir: str | None = None,
                    slice_ms: int = 3_600_000) -> DataFrame:
    """Whole edge job: hits -> page views -> visits keyed by client IP.

    The client IP is the visitor; a NAT address can carry a large share of all
    hits, so sessionization runs per (ip, hour slice).
    """
    out = out_dir or new_folder(spark, "edge_log_visits")
    hits = accesslog.filter_pages(edge_log_clean(spark, root).where("valid"), STATIC_PAGES)
    hits = hits.select("source_file", "line_no", "ip", "ts", "url", "status", "bytes",
                       "referrer", "agent")
    return _edge_job(spark, hits, out, slice_ms)


def _edge_visits(views: DataFrame) -> DataFrame:
    return (views.groupBy("ip", "session_no")
               .agg(F.min_by(F.struct("url", "referrer"), F.col("step")).alias("_f"),
                    F.max_by("url", "step").alias("exit_url"),
                    F.min("ts").alias("in_time"), F.max("ts").alias("out_time"),
                    F.count(F.lit(1)).alias("pages"))
               .select("ip", "session_no", "in_time", "out_time",
                       F.col("_f.url").alias("entry_url"), "exit_url",
                       F.col("_f.referrer").alias("referrer"), "pages",
                       (F.unix_seconds("out_time") - F.unix_seconds("in_time")).alias("stay_s")))


def _edge_job(spark: SparkSession, hits: DataFrame, out: str, slice_ms: int) -> DataFrame:
    hits.write.mode("overwrite").parquet(f"{out}/hits")
    hits = spark.read.parquet(f"{out}/hits")
    views = sessions.page_views_sliced(hits, user="ip", slice_ms=slice_ms)
    views.write.mode("overwrite").parquet(f"{out}/page_views")
    summary = _edge_visits(spark.read.parquet(f"{out}/page_views"))
    summary.write.mode("overwrite").parquet(f"{out}/visits")
    return spark.read.parquet(f"{out}/visits")


def _both_kinds(spark: SparkSession, root: str) -> DataFrame:
    tracker = tracker_log_clean(spark, root).select(
        F.lit("tracker").alias("kind"), F.col("guid").alias("visitor"), "ip", "ts", "url",
        "status", "bytes", "source_file", "line_no", "valid")
    edge = edge_log_clean(spark, root).select(
        F.lit("edge").alias("kind"), F.col("ip").alias("visitor"), "ip", "ts", "url",
        "status", "bytes", "source_file", "line_no", "valid")
    return tracker.unionByName(edge)


def all_log_hits(spark: SparkSession, root: str) -> DataFrame:
    """Valid hits of both log kinds in one shape, repeats kept."""
    return _both_kinds(spark, root).where("valid").drop("valid")


def visitor_traffic_totals(spark: SparkSession, root: str) -> DataFrame:
    """Requests, ok requests, bytes and first/last time per client IP over
    both kinds; a repeated line counts once."""
    rows = _both_kinds(spark, root).dropDuplicates(["source_file", "line_no"])
    return rows.groupBy("ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") < 400).alias("ok_requests"),
        F.sum(F.coalesce(F.col("bytes"), F.lit(0))).cast("long").alias("bytes"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def weblog_audit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per log kind and file day: lines read, parsed, valid, repeated lines and
    distinct visitors.

    Every line is parsed in place (short lines flagged, not dropped), so one
    aggregation per (file, line) counts copies and a second one per (kind,
    day) sums them; no join is needed.
    """
    day = F.to_date(F.regexp_extract("source_file", r"(\d{4}-\d{2}-\d{2})(\.log)?$", 1))
    tracker = accesslog.parse_tracker(_lines(spark, root, "tracker/"), keep_short=True).select(
        F.lit("tracker").alias("kind"), "source_file", "line_no", "parsed", "valid",
        F.col("guid").alias("visitor"))
    edge = accesslog.parse_edge(_lines(spark, root, "edge/"), keep_short=True).select(
        F.lit("edge").alias("kind"), "source_file", "line_no", "parsed", "valid",
        F.col("ip").alias("visitor"))
    # copies of a line are whole copies, so their flags agree
    per_line = (tracker.unionByName(edge)
                .groupBy("kind", "source_file", "line_no")
                .agg(F.count(F.lit(1)).alias("copies"), F.max("parsed").alias("parsed"),
                     F.max("valid").alias("valid"), F.max("visitor").alias("visitor")))
    return (per_line.groupBy("kind", day.alias("file_day"))
            .agg(F.sum("copies").cast("long").alias("lines_read"),
                 F.sum(F.when(F.col("parsed"), F.col("copies")).otherwise(0)).cast("long").alias("parsed"),
                 F.sum(F.when(F.col("valid"), F.col("copies")).otherwise(0)).cast("long").alias("valid"),
                 F.sum(F.col("copies") - 1).cast("long").alias("repeated"),
                 F.count_distinct(F.when(F.col("valid"), F.col("visitor"))).alias("visitors")))


def weblog_ip_locate(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct client IP of both logs placed through the IP ranges."""
    ips = _both_kinds(spark, root).select("ip").distinct()
    ranges = numbered_ranges(load(spark, root, "ip_ranges"))
    payload = ["country", "area", "region", "city", "longitude", "latitude"]
    placed = ip_range_join(ips.withColumn("ip_num", ip_to_num(F.col("ip"))), "ip_num",
                           ranges, payload, prefix="_r_")
    return placed.select(
        "ip", "ip_num",
        F.coalesce(F.col("_r_country"), F.lit("unknown")).alias("country"),
        *[F.col("_r_" + p).alias(p) for p in payload[1:]])
