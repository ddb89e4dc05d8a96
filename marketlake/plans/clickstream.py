"""Daily clickstream run over collected log files.

Each log file is parsed once, by the first run that finds it, and its hits are
stored by local date, whatever file they were in.  A day has a small summary per
visitor: how many bursts of activity it had, and when the first and last of them
began and ended.  A run for one day reads that day's hits and all summaries.  These
tell how many sessions a visitor had before, whether the first one of the day began
the day before, and how far the last one runs on.  So days can be run in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.times import local_date
from marketlake.operators import accesslog, sessions
from marketlake.plans.weblog import HIT_COLUMNS, STATIC_PAGES, VIEW_COLUMNS
from marketlake.sources.files import replace_day, write_partition
from marketlake.streaming.io import run_once

LOG_LINES = "source_file string, line_no long, line string"
VISIT_COLUMNS = ["guid", "session_no", "ip", "in_time", "out_time", "entry_url", "exit_url", "referrer", "pages", "dt"]
_HITS = ("source_file string, line_no long, guid string, ip string, ts timestamp, url string, status int, bytes long, "
         "referrer string, agent string, batch_id int, dt date")
_SUMMARIES = ("guid string, bursts int, first_ts timestamp, last_ts timestamp, "
              "head struct<out_time:timestamp,exit_url:string,pages:long>, tail_pages long, dt date")
GAP_MS = 30 * sessions.MINUTE_MS


def _hits(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(_HITS).parquet(f"{out}/landed")


def _bursts(hits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Page views and visits as if each visitor started anew every day."""
    views = sessions.page_views_sliced(hits.withColumn("visitor", F.struct("guid", "dt")), user="visitor", gap_ms=GAP_MS)
    return views, sessions.visits(views, user="visitor")


def collect_hits(spark: SparkSession, logs: str, out: str) -> None:
    """Stores the tracker hits of all files in ``logs`` that no run has read yet, and
    works out the summaries of the days that they belong to.

    ``logs`` holds JSON lines (line_no, line) in one folder per source_file.
    """
    lines = spark.readStream.schema(LOG_LINES).json(logs).where(F.col("source_file").startswith("tracker/"))
    hits = accesslog.filter_pages(accesslog.parse_tracker(lines).where("valid"), STATIC_PAGES)

    def land(df: DataFrame, batch_id: int) -> None:
        (df.withColumn("dt", local_date(F.col("ts"))).write.mode("overwrite").partitionBy("dt")
         .parquet(f"{out}/landed/batch_id={batch_id}"))
        landed = _hits(df.sparkSession, out)
        days = [r.dt for r in landed.where(F.col("batch_id") == batch_id).select("dt").distinct().collect()]
        if days:
            bursts = sessions.session_bounds_sliced(landed.where(F.col("dt").isin(days)), user=("guid", "dt"), gap_ms=GAP_MS)
            write_partition(bursts.groupBy("guid", "dt").agg(
                F.max("session_no").alias("bursts"), F.min("in_time").alias("first_ts"), F.max("out_time").alias("last_ts"),
                F.min_by(F.struct("out_time", "exit_url", "pages"), "session_no").alias("head"),
                F.max_by("pages", "session_no").alias("tail_pages")).hint("rebalance", "dt"),  # few files per day
                f"{out}/summaries")

    run_once(hits.select(*HIT_COLUMNS).writeStream.foreachBatch(land), f"{out}/checkpoint")


def _between_days(summaries: DataFrame) -> DataFrame:
    """Adds to each visitor's day what the days around it say about its sessions.

    joined         its first burst goes on with a session of the day before
    through        it is nothing but a part of that session
    sessions_before, steps_before   sessions begun on earlier days; hits of the session that goes on
    next_ts        the first hit of the next day, if that goes on with the last session
    """
    days = Window.partitionBy("guid").orderBy("dt")
    before = days.rowsBetween(Window.unboundedPreceding, -1)
    gap = (F.unix_micros("first_ts") - F.unix_micros(F.lag("last_ts").over(days))) / 1000
    return (summaries.withColumn("joined", F.coalesce(gap <= GAP_MS, F.lit(False)))
            .withColumn("through", F.col("joined") & (F.col("bursts") == 1))
            .withColumn("sessions_before", F.coalesce(F.sum(F.col("bursts") - F.col("joined").cast("int")).over(before), F.lit(0)))
            .withColumn("tails", F.coalesce(F.sum("tail_pages").over(before), F.lit(0)))
            .withColumn("steps_before", F.when(F.col("joined"), F.col("tails") - F.max(F.when(~F.col("through"), F.col("tails"))).over(before))
                        .otherwise(0))
            .withColumn("next_ts", F.when(F.lead("joined").over(days), F.lead("first_ts").over(days))))


def _carried_over(summaries: DataFrame, day) -> DataFrame:
    """(guid, later): how the last session of ``day`` ends on later days."""
    later = Window.partitionBy("guid").orderBy("dt").rowsBetween(Window.unboundedPreceding, -1)
    cut = F.coalesce(F.max(~F.col("through")).over(later), F.lit(False))
    return (summaries.where(F.col("dt") > day).withColumn("cut", cut).where("joined and not cut").groupBy("guid")
            .agg(F.struct(F.max("head.out_time").alias("out_time"), F.max_by("head.exit_url", "dt").alias("exit_url"),
                          F.sum("head.pages").alias("pages")).alias("later")))


def clickstream_day(spark: SparkSession, logs: str, out: str, dt: str) -> DataFrame:
    """Reads new log files, then replaces the hits, page views and visits of one local date.

    Returns the visits that start on ``dt``.  Other days' partitions stay as they are.
    """
    collect_hits(spark, logs, out)
    day = F.lit(dt).cast("date")
    hits = _hits(spark, out).where(F.col("dt") == day)
    days = _between_days(spark.read.schema(_SUMMARIES).parquet(f"{out}/summaries"))
    today = days.where(F.col("dt") == day).select("guid", "bursts", "joined", "sessions_before", "steps_before", "next_ts", "tail_pages")
    views, bursts = _bursts(hits)
    session_no = (F.col("sessions_before") + F.col("session_no") - F.col("joined").cast("int")).cast("int")
    first, last = F.col("joined") & (F.col("session_no") == 1), F.col("session_no") == F.col("bursts")

    replace_day(hits.select(*HIT_COLUMNS), f"{out}/hits", dt)
    stay = F.when(last & (F.col("step") == F.col("tail_pages")) & F.col("next_ts").isNotNull(),
                  ((F.unix_micros("next_ts") - F.unix_micros("ts")) / 1000).cast("long")).otherwise(F.col("stay_ms"))
    replace_day(views.join(today, "guid").select(*[c for c in views.columns if c not in ("session_no", "step", "stay_ms")],
                                                 session_no.alias("session_no"), stay.alias("stay_ms"),
                                                 (F.col("step") + F.when(first, F.col("steps_before")).otherwise(0)).cast("int").alias("step"))
                .select(*VIEW_COLUMNS), f"{out}/page_views", dt)
    visits = (bursts.withColumn("guid", F.col("visitor.guid")).join(today, "guid").where(~first)
              .join(_carried_over(days, day), "guid", "left").withColumn("later", F.when(last, F.col("later")))
              .select("guid", session_no.alias("session_no"), "ip", "in_time", F.coalesce("later.out_time", "out_time").alias("out_time"),
                      "entry_url", F.coalesce("later.exit_url", "exit_url").alias("exit_url"), "referrer",
                      (F.col("pages") + F.coalesce("later.pages", F.lit(0))).alias("pages")))
    return replace_day(visits, f"{out}/visits", dt).select(*VISIT_COLUMNS)
