"""Relational database tables through JDBC.

Reads push a sub-query down to the database and split the scan on a numeric
column so that executors read ranges in parallel; writes append in batches.
The database driver jar must be on the cluster's class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table_or_query: str, properties: dict | None = None,
               partition_column: str | None = None, lower: int | None = None,
               upper: int | None = None, partitions: int = 8) -> DataFrame:
    """A table, or a sub-query given as '(SELECT ...) AS t', read in parallel
    ranges of ``partition_column`` when given."""
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(url, table_or_query, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table_or_query, properties=props)


def append_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                 batch_size: int = 5000) -> None:
    """Append rows to a database table."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode="append", properties=props)
