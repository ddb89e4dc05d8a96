"""Streaming jobs over the click topic.

The topic is read as a stream with the table's fixed schema, decoded with the
same expressions as the batch jobs, and de-duplicated with streaming state
keyed by the whole envelope (a redelivered message is a whole copy).  No
event-time watermark drops rows here, because the jobs promise that no row is
lost for lateness; the de-duplication state therefore grows with distinct
messages, and on a cluster it belongs in the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).

Counters are kept exactly once: each micro-batch writes its deltas (or the
updated absolute values) to a folder named by its batch id with overwrite, so
a replayed batch replaces its own output, and reads sum or compact the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.times import local_text
from marketlake.operators import clicks as decode
from marketlake.plans import clicks as batch
from marketlake.sources.tables import load
from marketlake.streaming import io

KEY3 = ["channel_id", "grain", "period"]


def message_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Click envelopes as a stream, redelivered ones once.  The state holds a
    128-bit digest of each message, however long it is."""
    env = io.stream_table(spark, root, "click_messages", max_files)
    whole = F.concat_ws(" ", F.coalesce("count", F.lit("-")), F.coalesce("ts_ms", F.lit("-")), "message")
    return env.withColumn("digest", F.unhex(F.md5(whole))).dropDuplicates(["digest"]).drop("digest")


def click_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Decoded, de-duplicated click rows as a stream."""
    return decode.unwrap(message_stream(spark, root, max_files), dedup=False)[0]


def goods_click_running_totals(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Running clicks and messages per goods item (update mode, upsert log)."""
    out = io.job_folder(spark, "goods_click_running_totals", out_dir)
    agg = (click_stream(spark, root).where(F.col("goods_id").isNotNull())
           .groupBy("goods_id").agg(F.sum("count").cast("long").alias("clicks"),
                                    F.count(F.lit(1)).alias("messages")))
    io.run_once(agg.writeStream.outputMode("update").foreachBatch(io.batch_writer(f"{out}/totals")),
                f"{out}/checkpoint")
    return io.read_latest(spark, f"{out}/totals", ["goods_id"],
                          "goods_id long, clicks long, messages long, batch_id int")


def click_tumbling_windows(spark: SparkSession, root: str, size: str = "1 hour",
                           out_dir: str | None = None) -> DataFrame:
    """Per channel and window: clicks, messages, first and last time, kept
    current in update mode; late rows still update their window."""
    out = io.job_folder(spark, "click_tumbling_windows", out_dir)
    agg = (click_stream(spark, root).where(F.col("channel_id").isNotNull())
           .groupBy("channel_id", F.window("event_ts", size).alias("w"))
           .agg(F.sum("count").cast("long").alias("clicks"), F.count(F.lit(1)).alias("messages"),
                F.min("event_ts").alias("min_ts"), F.max("event_ts").alias("max_ts"))
           .select("channel_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                   "clicks", "messages", "min_ts", "max_ts"))
    io.run_once(agg.writeStream.outputMode("update").foreachBatch(io.batch_writer(f"{out}/windows")),
                f"{out}/checkpoint")
    return io.read_latest(spark, f"{out}/windows", ["channel_id", "window_start"])


def _heat_queries(rows: DataFrame, out: str) -> list:
    windows = (rows.where(F.col("channel_id").isNotNull())
               .groupBy("channel_id", F.window("event_ts", "10 seconds").alias("w"))
               .agg(F.sum("count").cast("long").alias("heat"))
               .select("channel_id", F.col("w.start").alias("window_start"),
                       F.col("w.end").alias("window_end"), "heat"))

    def totals(df: DataFrame, batch_id: int) -> None:
        # all-time counter table: this batch's clicks per channel as a delta
        df.where(F.col("channel_id").isNotNull()).groupBy("channel_id") \
          .agg(F.sum("count").cast("long").alias("heat")) \
          .write.mode("overwrite").parquet(f"{out}/channel_totals/batch_id={batch_id}")

    return [
        (windows.writeStream.outputMode("update").foreachBatch(io.batch_writer(f"{out}/heat_windows")),
         f"{out}/checkpoint_windows"),
        (rows.writeStream.foreachBatch(totals), f"{out}/checkpoint_totals"),
    ]


def _heat_result(spark: SparkSession, out: str) -> DataFrame:
    windows = io.read_latest(spark, f"{out}/heat_windows", ["channel_id", "window_start"])
    return io.cumulative(windows, ["channel_id"], "window_start", "heat", "total_heat") \
        .select("channel_id", "window_start", "window_end", "heat", "total_heat")


def channel_heat(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Click heat per channel in 10-second windows plus the running all-time
    total; a counter table holds each channel's total."""
    out = io.job_folder(spark, "channel_heat", out_dir)
    for writer, ck in _heat_queries(click_stream(spark, root), out):
        io.run_once(writer, ck)
    return _heat_result(spark, out)


def channel_totals(spark: SparkSession, out: str) -> DataFrame:
    """The all-time heat counter table of a channel_heat run."""
    return io.read_summed(spark, f"{out}/channel_totals", ["channel_id"], ["heat"])


def _grain_rows(rows: DataFrame) -> DataFrame:
    keyed = batch.with_period_keys(rows.where(F.col("channel_id").isNotNull()))
    g = F.explode(F.array(
        F.struct(F.lit("hour").alias("grain"), F.col("hour_key").alias("period")),
        F.struct(F.lit("day").alias("grain"), F.col("day_key").alias("period")),
        F.struct(F.lit("month").alias("grain"), F.col("month_key").alias("period"))))
    return keyed.select("channel_id", "user_id", "count", g.alias("g")) \
                .select("channel_id", "user_id", "count", "g.grain", "g.period")


def _pv_uv_queries(rows: DataFrame, out: str) -> list:
    grains = _grain_rows(rows)
    # a user is new in a period the first time (channel, grain, period, user)
    # is seen, whatever the arrival order; the count of firsts is the UV
    firsts = grains.where(F.col("user_id").isNotNull()) \
                   .dropDuplicates(["channel_id", "grain", "period", "user_id"])

    def pv_deltas(df: DataFrame, batch_id: int) -> None:
        df.groupBy(*KEY3).agg(F.count(F.lit(1)).alias("pv"), F.sum("count").cast("long").alias("clicks")) \
          .write.mode("overwrite").parquet(f"{out}/pv/batch_id={batch_id}")

    def uv_deltas(df: DataFrame, batch_id: int) -> None:
        df.groupBy(*KEY3).agg(F.count(F.lit(1)).alias("uv")) \
          .write.mode("overwrite").parquet(f"{out}/uv/batch_id={batch_id}")

    return [
        (grains.writeStream.foreachBatch(pv_deltas), f"{out}/checkpoint_pv"),
        (firsts.writeStream.foreachBatch(uv_deltas), f"{out}/checkpoint_uv"),
    ]


def _pv_uv_result(spark: SparkSession, out: str) -> DataFrame:
    pv = io.read_summed(spark, f"{out}/pv", KEY3, ["pv", "clicks"])
    uv = io.read_summed(spark, f"{out}/uv", KEY3, ["uv"])
    return pv.join(uv, KEY3, "left").select(*KEY3, "pv", F.coalesce("uv", F.lit(0)).cast("long").alias("uv"),
                                            "clicks")


def channel_pv_uv_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Cumulative PV and UV per channel, grain and period, kept as per-batch
    delta counters; restarts resume from the checkpoints."""
    out = io.job_folder(spark, "channel_pv_uv_stream", out_dir)
    for writer, ck in _pv_uv_queries(click_stream(spark, root, max_files), out):
        io.run_once(writer, ck)
    return _pv_uv_result(spark, out).select(*KEY3, "pv", "uv")


def click_exactly_once_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Land the raw click stream in a table exactly once.  The file sink
    commits each batch in its metadata log, so a restart neither loses nor
    repeats rows."""
    out = io.job_folder(spark, "click_exactly_once_load", out_dir)
    env = io.stream_table(spark, root, "click_messages")
    io.run_once(env.writeStream.format("parquet").option("path", f"{out}/table"), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/table").select("count", "ts_ms", "message")


def click_hourly_archive(spark: SparkSession, root: str, out_dir: str | None = None,
                         max_records_per_file: int = 1_000_000) -> DataFrame:
    """Archive raw clicks under one folder per local event hour
    ('yyyy-MM-dd--HH'); files roll over with each trigger and at
    ``max_records_per_file`` rows."""
    out = io.job_folder(spark, "click_hourly_archive", out_dir)
    env = io.stream_table(spark, root, "click_messages")
    bucket = local_text(F.timestamp_millis("ts_ms"), "yyyy-MM-dd--HH")
    w = (env.withColumn("bucket", bucket).writeStream.format("parquet").partitionBy("bucket")
         .option("maxRecordsPerFile", max_records_per_file).option("path", f"{out}/archive"))
    io.run_once(w, f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/archive").select(
        "count", "ts_ms", "message", F.col("bucket").cast("string"))


def click_enrich_members(spark: SparkSession, root: str, out_dir: str | None = None,
                         reload_seconds: float = 60.0) -> DataFrame:
    """Clicks enriched with member attributes from a member table that is
    re-read every ``reload_seconds`` inside the micro-batch function (a
    left join, so unknown or missing users are kept)."""
    import time
    out = io.job_folder(spark, "click_enrich_members", out_dir)
    cache: dict = {}

    def members() -> DataFrame:
        if "df" not in cache or time.monotonic() - cache["at"] > reload_seconds:
            m = load(spark, root, "members").select(
                F.col("id").alias("user_id"), F.lit(True).alias("member_known"),
                "gender", "birthday", "job", "nationality")
            cache["df"] = m.hint("broadcast") if m.count() <= 5_000_000 else m
            cache["at"] = time.monotonic()
        return cache["df"]

    def enrich(df: DataFrame, batch_id: int) -> None:
        (df.select("user_id", "channel_id", "goods_id", "event_ts")
         .join(members(), "user_id", "left")
         .select("user_id", "channel_id", "goods_id", "event_ts",
                 F.coalesce("member_known", F.lit(False)).alias("member_known"),
                 "gender", "birthday", "job", "nationality")
         .write.mode("overwrite").parquet(f"{out}/clicks/batch_id={batch_id}"))

    io.run_once(click_stream(spark, root).writeStream.foreachBatch(enrich), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/clicks").drop("batch_id")


def click_split_by_network(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stream form of the network split: every batch writes all three route
    outputs."""
    out = io.job_folder(spark, "click_split_by_network_stream", out_dir)

    def split(df: DataFrame, batch_id: int) -> None:
        routed = batch.route_by_network(df)
        for route in ("wifi", "cellular", "other"):
            routed.where(F.col("route") == route).drop("route").write.mode("overwrite") \
                  .parquet(f"{out}/routes/route={route}/batch_id={batch_id}")

    io.run_once(click_stream(spark, root).writeStream.foreachBatch(split), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/routes").select(
        "route", "user_id", "channel_id", "event_ts", "network", "message")


def click_late_routing(spark: SparkSession, source: str, size_ms: int = 3_600_000,
                       delay_ms: int = 600_000, lateness_ms: int = 1_800_000,
                       out_dir: str | None = None, max_files: int = 1) -> DataFrame:
    """Windowed click counts with an allowed lateness and a side output.

    ``source`` is a folder that click envelopes arrive in as files (the same
    columns as the click table); each micro-batch takes ``max_files`` files
    in arrival order.  Before each batch the watermark is the largest event
    time of earlier batches minus ``delay_ms``.  A row whose window ended at
    least ``lateness_ms`` before the watermark goes to the late output; other
    rows update their window.  Each batch saves its high-water mark under its
    batch id, so a replayed batch recomputes the same split.
    Returns (route, channel_id, window_start, window_end, messages, clicks).
    """
    out = io.job_folder(spark, "click_late_routing", out_dir)
    env = io.stream_folder(spark, source, "count long, ts_ms long, message string", max_files)
    rows, _ = decode.unwrap(env, dedup=False)
    rows = rows.dropDuplicates(["count", "event_ts", "message"]).where(F.col("channel_id").isNotNull())

    def route(df: DataFrame, batch_id: int) -> None:
        marks = io.read_log(spark, f"{out}/marks", "max_ms long, batch_id int")
        prev = marks.where(F.col("batch_id") < batch_id).agg(F.max("max_ms")).scalar()
        ev = F.unix_millis("event_ts")
        w_end = (F.floor(ev / size_ms) + 1) * size_ms
        late = F.coalesce(w_end + lateness_ms <= prev - delay_ms, F.lit(False))
        staged = df.withColumn("route", F.when(late, "late").otherwise("window")) \
                   .withColumn("window_start", F.timestamp_millis(w_end - size_ms)) \
                   .withColumn("window_end", F.timestamp_millis(w_end))
        staged.groupBy("route", "channel_id", "window_start", "window_end") \
              .agg(F.count(F.lit(1)).alias("messages"), F.sum("count").cast("long").alias("clicks")) \
              .write.mode("overwrite").parquet(f"{out}/routed/batch_id={batch_id}")
        df.agg(F.max(F.unix_millis("event_ts")).alias("max_ms")) \
          .write.mode("overwrite").parquet(f"{out}/marks/batch_id={batch_id}")

    io.run_once(rows.writeStream.foreachBatch(route), f"{out}/checkpoint")
    return io.read_summed(spark, f"{out}/routed", ["route", "channel_id", "window_start", "window_end"],
                          ["messages", "clicks"],
                          "route string, channel_id long, window_start timestamp, window_end timestamp, "
                          "messages long, clicks long, batch_id int")


_MAX_STATE = "max_stay_ms long, max_goods_id long"
_MAX_OUT = ("user_id long, event_ts timestamp, message string, stay_ms long, "
            "max_stay_ms long, max_goods_id long")


def click_running_max_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Each click with its user's longest stay so far, kept as per-user state
    across micro-batches (``applyInPandasWithState``).  Rows of a batch are
    taken in event-time order; on input that arrives in event-time order per
    user the result equals the batch job."""
    from pyspark.sql.streaming.state import GroupStateTimeout

    def running_max(key, batches, state):
        # carry the user's longest stay (and its goods) through this batch's
        # rows in (event time, message) order; defined here so it ships with
        # the task by value
        import pandas as pd

        best, goods = state.get if state.exists else (None, None)
        frames = list(batches)
        if not frames:
            return
        pdf = pd.concat(frames).sort_values(["event_ts", "message"], kind="mergesort")
        out_max, out_goods = [], []
        for stay, g in zip(pdf["stay_ms"].tolist(), pdf["goods_id"].tolist()):
            if best is None or stay > best:
                best, goods = stay, g
            out_max.append(best)
            out_goods.append(goods)
        state.update((int(best), None if goods is None or pd.isna(goods) else int(goods)))
        yield pdf.assign(max_stay_ms=out_max, max_goods_id=out_goods)[
            ["user_id", "event_ts", "message", "stay_ms", "max_stay_ms", "max_goods_id"]]

    out = io.job_folder(spark, "click_running_max_stream", out_dir)
    rows = (click_stream(spark, root, max_files)
            .where(F.col("user_id").isNotNull() & F.col("entry_time").isNotNull()
                   & F.col("leave_time").isNotNull())
            .withColumn("stay_ms", F.unix_millis("leave_time") - F.unix_millis("entry_time"))
            .select("user_id", "event_ts", "message", "stay_ms", "goods_id"))
    result = rows.groupBy("user_id").applyInPandasWithState(
        running_max, _MAX_OUT, _MAX_STATE, "append", GroupStateTimeout.NoTimeout)
    io.run_once(result.writeStream.outputMode("append").format("parquet").option("path", f"{out}/rows"),
                f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/rows")


_COUNT_STATE = "groups long, pending string"
_COUNT_OUT = "user_id long, group_no long, clicks long, first_ts timestamp, last_ts timestamp"


def click_count_windows_stream(spark: SparkSession, root: str, size: int = 5,
                               out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Per user, clicks of each consecutive group of ``size`` messages, kept
    across micro-batches with ``applyInPandasWithState``: the state holds the
    number of groups emitted and the rows of the incomplete group, which is
    never emitted.  On input that arrives in event-time order per user the
    result equals the batch job."""
    from pyspark.sql.streaming.state import GroupStateTimeout

    def groups_of(key, batches, state):
        # defined here so it ships with the task by value
        import json

        import pandas as pd

        done, pending = (state.get[0], json.loads(state.get[1])) if state.exists else (0, [])
        frames = list(batches)
        if not frames:
            return
        pdf = pd.concat(frames).sort_values(["event_ts", "message", "count"], kind="mergesort")
        rows = pending + [[int(c), int(t.value // 1000)] for c, t in zip(pdf["count"], pdf["event_ts"])]
        out = []
        while len(rows) >= size:
            chunk, rows = rows[:size], rows[size:]
            done += 1
            out.append((int(key[0]), done, sum(c for c, _ in chunk),
                        pd.Timestamp(chunk[0][1], unit="us"), pd.Timestamp(chunk[-1][1], unit="us")))
        state.update((done, json.dumps(rows)))
        if out:
            yield pd.DataFrame(out, columns=["user_id", "group_no", "clicks", "first_ts", "last_ts"])

    out = io.job_folder(spark, "click_count_windows_stream", out_dir)
    rows = click_stream(spark, root, max_files).where(F.col("user_id").isNotNull()) \
        .select("user_id", "event_ts", "message", "count")
    result = rows.groupBy("user_id").applyInPandasWithState(
        groups_of, _COUNT_OUT, _COUNT_STATE, "append", GroupStateTimeout.NoTimeout)
    io.run_once(result.writeStream.outputMode("append").format("parquet").option("path", f"{out}/groups"),
                f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/groups")
