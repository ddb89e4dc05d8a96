"""Order jobs that run until they are stopped: review deadlines, and order figures per area.

Both keep their tables in ledgers (see :mod:`marketlake.streaming.ledger`), so
rows may arrive in any order and a batch may run twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.plans.changes import POSITION, normalize_changes
from marketlake.sources.tables import load
from marketlake.streaming import io, ledger

_SETTLED = "order_sn:string,deadline:timestamp,reviewed:boolean,auto_rated:boolean,score:int"


def _review_tables(out: str) -> dict[str, ledger.Ledger]:
    return {
        "orders": ledger.Ledger(f"{out}/orders", "order_id long, order_sn string, finished_ms long",
                                ["order_id"], {"order_sn": "min", "finished_ms": "min"}),
        "reviews": ledger.Ledger(f"{out}/reviews", "order_sn string, review struct<review_time_ms:long,review_id:long,score:int>",
                                 ["order_sn"], {"review": "min"}),
        "clock": ledger.Ledger(f"{out}/clock", "clock int, now_ms long", ["clock"], {"now_ms": "max"}),
        "settled": ledger.Ledger(f"{out}/settled", f"order_id long, latest struct<batch:int,{_SETTLED}>", ["order_id"], {"latest": "max"}),
    }


def start_review_watch(spark: SparkSession, root: str, out: str, max_files: int | None = None, wait_hours: int = 24,
                       every: str = "1 second"):
    """Starts the review watch; the returned query runs until it is stopped.

    The clock is the latest time in the data of both tables.  Each batch settles the
    orders whose deadline the clock has passed since the batch before, and settles
    again those whose order or review came in late.  Rows are never dropped for
    being late, as a watermark would do.
    """
    tables, wait_ms = _review_tables(out), int(wait_hours) * 3_600_000
    finished = (io.stream_table(spark, root, "shop_orders", max_files).where("order_status = 2 and finish_time > 0")
                .select("order_id", "order_sn", (F.col("finish_time") * 1000).alias("at_ms"), F.lit(None).cast(
                    "struct<review_time_ms:long,review_id:long,score:int>").alias("review")))
    reviews = (io.stream_table(spark, root, "order_reviews", max_files)
               .select(F.lit(None).cast("long").alias("order_id"), "order_sn", F.col("review_time_ms").alias("at_ms"),
                       F.struct("review_time_ms", "review_id", F.col("score").cast("int").alias("score")).alias("review")))

    def clock(session: SparkSession, batch_id: int) -> int:
        row = tables["clock"].read(session, batch_id).first()
        return row.now_ms if row and row.now_ms is not None else -1

    def step(rows: DataFrame, batch_id: int) -> None:
        session = rows.sparkSession
        tables["orders"].add(rows.where("review is null").withColumnRenamed("at_ms", "finished_ms"), batch_id)
        tables["reviews"].add(rows.where("review is not null"), batch_id)
        tables["clock"].add(rows.select(F.lit(0).alias("clock"), F.col("at_ms").alias("now_ms")), batch_id)
        before, now = clock(session, batch_id - 1), clock(session, batch_id)
        arrived = rows.select("order_sn", F.lit(True).alias("arrived")).distinct()
        deadline = F.col("finished_ms") + wait_ms
        due = (tables["orders"].read(session, batch_id).where(deadline <= now)
               .join(arrived, "order_sn", "left").where((deadline > before) | F.col("arrived"))
               .join(tables["reviews"].read(session, batch_id), "order_sn", "left"))
        in_time = F.coalesce(F.col("review.review_time_ms") <= deadline, F.lit(False))
        tables["settled"].add(due.select("order_id", F.struct(
            F.lit(batch_id).alias("batch"), "order_sn", F.timestamp_millis(deadline).alias("deadline"), in_time.alias("reviewed"),
            (~in_time).alias("auto_rated"), F.when(in_time, F.col("review.score")).otherwise(5).alias("score")).alias("latest")), batch_id)

    return ledger.run(finished.unionByName(reviews), out, step, every)


def settled_orders(spark: SparkSession, out: str) -> DataFrame:
    """Orders whose review deadline has passed, with their score or a default of 5."""
    return (_review_tables(out)["settled"].read(spark, ledger.last_batch(spark, out))
            .select("order_id", "latest.order_sn", "latest.deadline", "latest.reviewed", "latest.auto_rated", "latest.score"))


def order_review_deadlines_live(spark: SparkSession, root: str, wait_hours: int = 24, out_dir: str | None = None) -> DataFrame:
    """Runs the review watch until all rows are processed and returns the settled orders."""
    out = io.job_folder(spark, "order_review_deadlines_live", out_dir)
    ledger.catch_up(start_review_watch(spark, root, out, wait_hours=wait_hours))
    return settled_orders(spark, out)


_CHANGE = ("logfile_name:string,logfile_offset:long,row_index:int,event_type:string,"
           "has_status:boolean,order_status:int,has_amount:boolean,order_amount:decimal(10,2)")
_GROUP = ["area_id", "order_status"]


def _area_tables(out: str) -> dict[str, ledger.Ledger]:
    return {
        "changes": ledger.Ledger(f"{out}/changes", f"order_id long, change struct<{_CHANGE}>", ["order_id"], {"change": "max"}),
        "figures": ledger.Ledger(f"{out}/figures", "area_id int, order_status int, orders long, sales decimal(20,2)",
                                 _GROUP, {"orders": "sum", "sales": "sum"}),
    }


def _order_changes(entries: DataFrame) -> DataFrame:
    """(order_id, change): what each captured change says about an order's status and amount."""
    columns = F.col("columns")

    def held(name: str) -> Column:
        return F.map_contains_key(columns, F.lit(name))

    return (normalize_changes(entries)
            .where((F.col("table_name") == "shop_orders") & F.col("event_type").isin("insert", "update", "delete"))
            .select(columns["order_id"].try_cast("long").alias("order_id"), F.struct(
                *POSITION, "event_type", held("order_status").alias("has_status"),
                columns["order_status"].try_cast("int").alias("order_status"), held("order_amount").alias("has_amount"),
                columns["order_amount"].try_cast("decimal(10,2)").alias("order_amount")).alias("change"))
            .where("order_id is not null"))


def _standing(base: DataFrame, changes: DataFrame, sign: int) -> DataFrame:
    """What orders add to the figures (or take away, with -1) after their last change.

    ``base`` has the orders as first loaded, ``changes`` the last change per order.
    """
    def value(name: str, has: str) -> Column:
        return F.when(F.col(f"change.{has}"), F.col(f"change.{name}")).otherwise(F.col(name)).alias(name)

    return (base.join(changes, "order_id", "full").where("change is not null or known")
            .where("change is null or change.event_type <> 'delete'")
            .select("area_id", value("order_status", "has_status"), value("order_amount", "has_amount"))
            .select(*_GROUP, F.lit(sign).cast("long").alias("orders"),
                    (sign * F.coalesce("order_amount", F.lit(0))).cast("decimal(20,2)").alias("sales")))


def start_area_status(spark: SparkSession, root: str, out: str, max_files: int | None = None, every: str = "1 second"):
    """Starts the upkeep of order figures per area; the returned query runs until it is stopped.

    The first batch loads the order table.  After that, each batch takes the orders
    that changed out of the figures as they stood and adds them as they stand now.
    Log positions decide which change is the last one, not the order of arrival.
    """
    tables = _area_tables(out)

    def step(entries: DataFrame, batch_id: int) -> None:
        session = entries.sparkSession
        if batch_id == 0:
            (load(session, root, "shop_orders").dropDuplicates(["order_id"])
             .select("order_id", "area_id", "order_status", "order_amount", F.lit(True).alias("known"))
             .write.mode("overwrite").parquet(f"{out}/loaded"))
        loaded = session.read.parquet(f"{out}/loaded")
        tables["changes"].add(_order_changes(entries), batch_id)
        touched = _order_changes(entries).select("order_id").distinct()
        base = loaded.join(touched, "order_id", "left_semi")
        before, now = (tables["changes"].read(session, n).join(touched, "order_id", "left_semi") for n in (batch_id - 1, batch_id))
        rows = _standing(base, before, -1).unionByName(_standing(base, now, 1))
        if batch_id == 0:
            rows = rows.unionByName(_standing(loaded, before, 1))
        tables["figures"].add(rows, batch_id)

    return ledger.run(io.stream_table(spark, root, "binlog_entries", max_files), out, step, every)


def area_order_figures(spark: SparkSession, out: str) -> DataFrame:
    """Current orders per area and status, with their share of the area's orders and their sales."""
    rows = _area_tables(out)["figures"].read(spark, ledger.last_batch(spark, out)).where("orders > 0")
    areas = rows.groupBy(F.col("area_id").alias("area")).agg(F.sum("orders").alias("all_orders"))
    return (rows.join(areas, F.col("area_id").eqNullSafe(F.col("area")))
            .select(*_GROUP, "orders", (F.col("orders") / F.col("all_orders")).alias("share"), "sales"))


def area_order_status_live(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Applies all captured order changes as they arrive and returns the figures per area."""
    out = io.job_folder(spark, "area_order_status_live", out_dir)
    ledger.catch_up(start_area_status(spark, root, out))
    return area_order_figures(spark, out)
