"""Warehouse tables in the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def load_catalog_table(df: DataFrame, name: str, mode: str = "append",
                       partition_by: list[str] | None = None) -> None:
    """Write ``df`` to catalog table ``name``: ``append`` adds rows by column
    position to an existing table (creating it first when absent),
    ``overwrite`` replaces it."""
    spark = df.sparkSession
    if mode == "append" and spark.catalog.tableExists(name):
        df.write.insertInto(name)
        return
    w = df.write.mode(mode).format("parquet")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(name)


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def replace_catalog_day(rows: DataFrame, name: str, path: str, dt: str) -> DataFrame:
    """Stores ``rows`` as the ``dt`` partition of catalog table ``name`` and reads it back.

    The table lives at ``path`` and is created, or found again there, when the
    catalog doesn't know it.  The old partition goes even if there are no rows.
    """
    spark = rows.sparkSession
    known = spark.catalog.tableExists(name)
    if not known:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        spark.sql(f"CREATE TABLE {name} ({columns}, dt DATE) USING parquet PARTITIONED BY (dt) LOCATION '{path}'")
    columns = ", ".join(f"`{c}`" for c in rows.columns)
    spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (dt = DATE'{dt}') SELECT {columns} FROM {{rows}}", rows=rows)
    if not known:
        spark.catalog.recoverPartitions(name)
    return spark.table(name).where(F.col("dt") == F.lit(dt).cast("date"))
