"""The real-time channel job: widened clicks, channel heat and visitor counters.

One stream reads the click topic once.  Each micro-batch appends its clicks and
adds to four small tables (see :mod:`marketlake.streaming.ledger`): messages and
clicks per channel and period, clicks per channel and 10 seconds, and each user's
first click per channel and hour.  First-visit flags and unique visitors follow
from the first clicks.  When an older click arrives late it takes the place of the
first one, and with that all flags are right again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import clicks as decode
from marketlake.operators import sequences
from marketlake.plans import clicks as batch
from marketlake.streaming import io, ledger
from marketlake.streaming.clicks import KEY3, message_stream

_CLICKS = ("user_id long, channel_id long, event_ts timestamp, count long, goods_id long, address string, network string, "
           "source string, browser_type string, hour_key string, day_key string, month_key string, message string")
_PERIODS = list(batch.FIRST_VISITS.values())


def _tables(out: str) -> dict[str, ledger.Ledger]:
    return {
        "visits": ledger.Ledger(f"{out}/visits", "channel_id long, grain string, period string, pv long, clicks long",
                                KEY3, {"pv": "sum", "clicks": "sum"}),
        "heat": ledger.Ledger(f"{out}/heat", "channel_id long, window_start timestamp, heat long",
                              ["channel_id", "window_start"], {"heat": "sum"}),
        "firsts": ledger.Ledger(f"{out}/firsts", "user_id long, channel_id long, hour_key string, day_key string, month_key string, "
                                "_first struct<event_ts:timestamp,message:string,count:long>",
                                [*batch.VISITOR, *_PERIODS], {"_first": "min"}),
    }


def start_channel_job(spark: SparkSession, root: str, out: str, max_files: int | None = None, every: str = "1 second"):
    """Starts the job on the click topic under ``root``; the returned query runs until it is stopped.

    Unreadable messages are set aside in ``out``/quarantine.
    """
    tables = _tables(out)

    def step(messages: DataFrame, batch_id: int) -> None:
        rows, unreadable = decode.unwrap(messages, dedup=False)
        unreadable.write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        clicks = batch.visits_of_channels(rows)
        clicks.select(*[c for c in batch.WIDE_COLUMNS if c in clicks.columns]) \
              .write.mode("overwrite").parquet(f"{out}/clicks/batch_id={batch_id}")
        tables["firsts"].add(sequences.first_rows(clicks, batch.VISITOR, batch.CLICK_ORDER, _PERIODS), batch_id)
        tables["visits"].add(batch.pv_clicks(rows), batch_id)
        tables["heat"].add(rows.where("channel_id is not null").select(
            "channel_id", F.window("event_ts", "10 seconds").start.alias("window_start"), F.col("count").alias("heat")), batch_id)

    return ledger.run(message_stream(spark, root, max_files), out, step, every)


def widened_clicks(spark: SparkSession, out: str) -> DataFrame:
    """All clicks so far with address, period keys and first-visit flags."""
    last = ledger.last_batch(spark, out)
    return sequences.flag_first_rows(
        ledger.batches(spark, f"{out}/clicks", _CLICKS, last), _tables(out)["firsts"].read(spark, last),
        batch.VISITOR, batch.CLICK_ORDER, batch.FIRST_VISITS).select(*batch.WIDE_COLUMNS)


def channel_counters(spark: SparkSession, out: str) -> DataFrame:
    """Messages, unique visitors and clicks per channel and hour, day and month so far."""
    last, tables = ledger.last_batch(spark, out), _tables(out)
    visitors = (batch.grains(tables["firsts"].read(spark, last)).select(*KEY3, "user_id").distinct()
                .groupBy(*KEY3).agg(F.count(F.lit(1)).alias("uv")))
    return (tables["visits"].read(spark, last).join(visitors, KEY3, "left")
            .select(*KEY3, "pv", F.coalesce("uv", F.lit(0)).alias("uv"), "clicks"))


def heat_so_far(spark: SparkSession, out: str) -> DataFrame:
    """Clicks per channel in windows of 10 seconds, and the channel's total up to each."""
    heat = _tables(out)["heat"].read(spark, ledger.last_batch(spark, out))
    return io.cumulative(heat, ["channel_id"], "window_start", "heat", "total_heat")


def channel_clicks_live(spark: SparkSession, root: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Runs the channel job until all messages are processed and returns the widened clicks."""
    out = io.job_folder(spark, "channel_clicks_live", out_dir)
    ledger.catch_up(start_channel_job(spark, root, out, max_files))
    return widened_clicks(spark, out)


def channel_traffic_realtime(spark: SparkSession, root: str, out_dir: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Runs the channel job until all messages are processed and returns its counters."""
    out = io.job_folder(spark, "channel_traffic_realtime", out_dir)
    ledger.catch_up(start_channel_job(spark, root, out, max_files))
    return channel_counters(spark, out)
