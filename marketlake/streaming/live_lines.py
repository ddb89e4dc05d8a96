"""Order lines widened with their orders, kept current from captured changes.

The stream keeps the last change of each order and of each line, by log position (see
:mod:`marketlake.streaming.ledger`).  Orders and lines as first loaded, with these
changes applied, are joined when the table is read, so a change to an order shows on
all its lines at once and rewrites none of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.plans.changes import POSITION, apply_changes, normalize_changes
from marketlake.sources.tables import load
from marketlake.streaming import io, ledger

#: Columns kept of each table, its key first.
TYPES = {
    "shop_orders": {"order_id": "long", "order_sn": "string", "member_id": "long", "order_status": "int"},
    "order_goods": {"og_id": "long", "order_sn": "string", "goods_id": "long", "goods_name": "string", "goods_number": "int",
                    "goods_price": "decimal(10,2)", "cat1": "int", "cat2": "int", "cat3": "int", "shop_id": "long"},
}
WIDE_COLUMNS = ["og_id", "order_sn", "goods_id", "goods_name", "goods_number", "goods_price", "line_amount", "cat1", "cat2", "cat3",
                "shop_id", "order_id", "member_id", "order_status", "area_id"]


def _changes(out: str, table: str) -> ledger.Ledger:
    place = "logfile_name:string,logfile_offset:long,row_index:int"
    return ledger.Ledger(f"{out}/changes/{table}", f"id long, change struct<{place},event_type:string,image:string>", ["id"], {"change": "max"})


def start_wide_lines(spark: SparkSession, root: str, out: str, max_files: int | None = None, every: str = "1 second"):
    """Starts the upkeep; the returned query runs until it is stopped.  The first batch loads both tables."""
    def step(entries: DataFrame, batch_id: int) -> None:
        rows = normalize_changes(entries).where(F.col("event_type").isin("insert", "update", "delete"))
        for table, types in TYPES.items():
            key = next(iter(types))
            if batch_id == 0:
                area = ["area_id"] if table == "shop_orders" else []
                load(entries.sparkSession, root, table).dropDuplicates([key]).select(*types, *area) \
                    .write.mode("overwrite").parquet(f"{out}/loaded/{table}")
            _changes(out, table).add(
                rows.where(F.col("table_name") == table)
                .select(F.col("columns")[key].try_cast("long").alias("id"),
                        F.struct(*POSITION, "event_type", F.to_json("columns", {"ignoreNullFields": "false"}).alias("image")).alias("change"))
                .where("id is not null"), batch_id)

    return ledger.run(io.stream_table(spark, root, "binlog_entries", max_files), out, step, every)


def wide_lines(spark: SparkSession, out: str) -> DataFrame:
    """One row per current order line, with the order that has its number (the smallest id if several)."""
    last = ledger.last_batch(spark, out)

    def current(table: str) -> DataFrame:
        changes = _changes(out, table).read(spark, last).select(
            F.col("id").alias(next(iter(TYPES[table]))), "change.event_type", F.from_json("change.image", "map<string,string>").alias("columns"))
        return apply_changes(spark.read.parquet(f"{out}/loaded/{table}"), changes, TYPES[table])

    areas = spark.read.parquet(f"{out}/loaded/shop_orders").select("order_id", "area_id")
    orders = (current("shop_orders").join(areas, "order_id", "left").where("order_sn is not null").groupBy("order_sn")
              .agg(F.min(F.struct("order_id", "member_id", "order_status", "area_id")).alias("order")))
    amount = (F.col("goods_price") * F.col("goods_number")).cast("decimal(20,2)")
    return (current("order_goods").join(orders, "order_sn", "left").select("*", "order.*", amount.alias("line_amount"))
            .select(*WIDE_COLUMNS))


def order_lines_wide_live(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Applies all captured changes as they arrive and returns the widened lines."""
    out = io.job_folder(spark, "order_lines_wide_live", out_dir)
    ledger.catch_up(start_wide_lines(spark, root, out))
    return wide_lines(spark, out)
