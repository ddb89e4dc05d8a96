"""Access logs as they arrive: parsed, placed by client IP and published hit by hit.

Log files are delivered more than once, so a line may come again at any time.  What
has been seen is kept as one bitmap for every 32,768 line numbers of a file (see
:mod:`marketlake.streaming.ledger`), not as a row per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.ip import ip_to_num
from marketlake.operators import accesslog
from marketlake.operators.ranges import ip_range_join, numbered_ranges
from marketlake.sources.tables import load
from marketlake.streaming import io, ledger

_HITS = ("source_file string, line_no long, kind string, ts timestamp, ip string, url string, status int, bytes long, "
         "country string, area string, region string, city string")
_PLACE = ["country", "area", "region", "city"]


def seen_lines(path: str) -> ledger.Ledger:
    return ledger.Ledger(path, "source_file string, bucket long, lines binary", ["source_file", "bucket"], {"lines": "bitmap_or_agg"})


def _holds(bitmap: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.call_function("shiftright", byte, (position % 8).cast("int")).bitwiseAND(1) == 1


def new_lines(lines: DataFrame, seen: DataFrame) -> DataFrame:
    """Lines whose (source_file, line_no) neither ``seen`` nor an earlier row holds."""
    placed = (lines.dropDuplicates(["source_file", "line_no"]).withColumn("bucket", F.bitmap_bucket_number("line_no"))
              .join(seen, ["source_file", "bucket"], "left"))
    known = F.coalesce(_holds(F.col("lines"), F.bitmap_bit_position("line_no")), F.lit(False))
    return placed.where(~known).select(*lines.columns)


def start_hit_feed(spark: SparkSession, root: str, out: str, max_files: int | None = None, every: str = "1 second"):
    """Starts the feed; the returned query runs until it is stopped.

    Hits go to ``out``/hits and as JSON messages to ``out``/topic, short and invalid
    lines to ``out``/rejected.
    """
    seen = seen_lines(f"{out}/seen")

    def step(lines: DataFrame, batch_id: int) -> None:
        session = lines.sparkSession
        lines = new_lines(lines, seen.read(session, batch_id - 1)).withColumn("text", F.col("line"))
        kinds = {"tracker": accesslog.parse_tracker, "edge": accesslog.parse_edge}
        columns = ["source_file", "line_no", "text", "ts", "ip", "url", "status", "bytes", "valid"]
        parsed = [parse(lines.where(F.col("source_file").startswith(kind + "/")), keep_short=True)
                  .select(F.lit(kind).alias("kind"), *columns) for kind, parse in kinds.items()]
        rows = parsed[0].unionByName(parsed[1]).withColumn("valid", F.coalesce("valid", F.lit(False))).persist()
        try:
            rows.where(~F.col("valid")).select("source_file", "line_no", F.col("text").alias("line")) \
                .write.mode("overwrite").parquet(f"{out}/rejected/batch_id={batch_id}")
            found = ip_range_join(rows.where("valid"), ip_to_num(F.col("ip")), numbered_ranges(load(session, root, "ip_ranges")), _PLACE)
            found = found.withColumn("country", F.coalesce("country", F.lit("unknown")))
            found.select("source_file", "line_no", "kind", "ts", "ip", "url", "status", "bytes", *_PLACE) \
                 .write.mode("overwrite").parquet(f"{out}/hits/batch_id={batch_id}")
            seen.add(rows.groupBy("source_file", F.bitmap_bucket_number("line_no").alias("bucket"))
                     .agg(F.bitmap_construct_agg(F.bitmap_bit_position("line_no")).alias("lines")), batch_id)
        finally:
            rows.unpersist()
        hits = session.read.parquet(f"{out}/hits/batch_id={batch_id}")
        (hits.select(F.concat_ws(":", "source_file", "line_no").alias("key"), F.to_json(F.struct(*hits.columns)).alias("value"))
         .write.mode("overwrite").json(f"{out}/topic/batch_id={batch_id}"))

    return ledger.run(io.stream_table(spark, root, "weblog_lines", max_files), out, step, every)


def placed_hits(spark: SparkSession, out: str) -> DataFrame:
    """All hits published so far."""
    return ledger.batches(spark, f"{out}/hits", _HITS, ledger.last_batch(spark, out))


def access_log_live_places(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Runs the feed until all lines are processed and returns the placed hits."""
    out = io.job_folder(spark, "access_log_live_places", out_dir)
    ledger.catch_up(start_hit_feed(spark, root, out))
    return placed_hits(spark, out)
