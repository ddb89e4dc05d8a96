"""Streaming sources and exactly-once sinks.

Sources: a table folder read as a file stream with its stored schema (the
Kafka source takes its place on a cluster; the rest of each job is the same).

Sinks: ``foreachBatch`` functions that write each micro-batch to its own
``batch_id=N`` folder with overwrite.  A replayed batch after a failure
rewrites the same folder, so every input affects the output once.  Two read
forms compact the log:

* :func:`read_latest` - the row from the highest batch per key (upserted
  absolute values, e.g. update-mode aggregates);
* :func:`read_summed` - the sum of per-batch deltas per key (counters).

Progress lives in the query's checkpoint folder under the shared root.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.sources.tables import load, table_path
from marketlake.workspace import new_folder


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` as a file stream."""
    reader = spark.readStream.schema(load(spark, root, name).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(root, name) + "*")


def stream_folder(spark: SparkSession, path: str, schema,
                  max_files_per_trigger: int | None = 1) -> DataFrame:
    """Files arriving in ``path`` as a stream, ``max_files_per_trigger`` per
    micro-batch in arrival order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def batch_writer(path: str, partition_by: list[str] | None = None):
    """A foreachBatch function writing each batch to ``path/batch_id=N``."""
    def write(df: DataFrame, batch_id: int) -> None:
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(f"{path}/batch_id={batch_id}")
    return write


def run_once(writer, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop.  A rerun with
    the same checkpoint resumes after the last committed batch."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def read_log(spark: SparkSession, path: str, schema: str | None) -> DataFrame | None:
    """All batches written under ``path`` so far; an empty frame of
    ``schema`` before the first batch."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":  # a real failure must not look like an empty log
            raise
        return spark.createDataFrame([], schema) if schema else None


def read_latest(spark: SparkSession, path: str, key: list[str], schema: str | None = None) -> DataFrame:
    """Compact an upsert log: per key, the row of the highest batch id."""
    log = read_log(spark, path, schema)
    if "batch_id" not in log.columns:
        return log
    cols = [c for c in log.columns if c not in key and c != "batch_id"]
    last = log.groupBy(*key).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_l"))
    return last.select(*key, *[F.col("_l." + c).alias(c) for c in cols])


def read_summed(spark: SparkSession, path: str, key: list[str], counters: list[str],
                schema: str | None = None) -> DataFrame:
    """Compact a delta log: per key, the sum of all batches' deltas."""
    log = read_log(spark, path, schema)
    return log.groupBy(*key).agg(*[F.sum(c).cast("long").alias(c) for c in counters])


def job_folder(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or new_folder(spark, job)


def cumulative(df: DataFrame, key: list[str], order: str, value: str, out: str) -> DataFrame:
    """Running total of ``value`` per key in ``order``."""
    w = Window.partitionBy(*key).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(value).over(w).cast("long"))


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "latest") -> DataFrame:
    """A message topic as a stream of (key, value, ts) text rows; offsets are
    kept in the query's checkpoint, so a restart resumes where it stopped.
    Needs the Kafka connector on the class path."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", starting).load()
            .selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value",
                        "timestamp AS ts"))


def write_topic(messages: DataFrame, servers: str, topic: str, checkpoint: str):
    """Publish a stream of (key, value) text rows to a topic."""
    return (messages.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
            .writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("topic", topic).option("checkpointLocation", checkpoint).start())
