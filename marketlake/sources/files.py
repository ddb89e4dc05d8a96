"""File readers and writers: lines, delimited text, JSON, LIBSVM, small-file
packing, partitioned and routed Parquet outputs, delimited exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a file, folder or compressed file (column ``value``)."""
    return spark.read.option("lineSep", "\n").text(path)


def escaped(value: Column) -> Column:
    """A value as one field of delimited text: null is \\N, and tabs, line breaks and backslashes are escaped."""
    text = value.cast("string")
    for raw, code in (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(raw), F.lit(code))
    return F.coalesce(text, F.lit("\\N"))


def _unescaped(field: Column) -> Column:
    # a doubled backslash is put aside first, so that what follows it is not read as a code
    text = F.replace(field, F.lit("\\\\"), F.lit("\0"))
    for raw, code in (("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"), ("\\", "\0")):
        text = F.replace(text, F.lit(code), F.lit(raw))
    return F.when(field != "\\N", text)


def read_delimited(spark: SparkSession, path: str, schema: str) -> tuple[DataFrame, DataFrame]:
    """Typed rows of tab-delimited text whose fields are written by :func:`escaped`.

    Returns (rows, rejects); rejects are the lines (column ``value``) that have not
    as many fields as ``schema``.  A field that doesn't fit its type becomes null.
    """
    fields = StructType.fromDDL(schema).fields
    lines = read_lines(spark, path).withColumn("_f", F.split("value", "\t", -1))
    whole = F.size("_f") == len(fields)
    rows = [_unescaped(F.get("_f", F.lit(k))).try_cast(f.dataType).alias(f.name) for k, f in enumerate(fields)]
    return lines.where(whole).select(*rows), lines.where(~whole).select("value")


def read_json(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.json(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Label and sparse feature vector per line."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)


def compact_files(spark: SparkSession, src: str, dst: str, name_column: str | None = None) -> DataFrame:
    """Pack every file under ``src`` into one (file_name, content, size)
    record and write the records as Parquet to ``dst``.

    ``binaryFile`` reads whole files as rows in parallel; with
    ``name_column`` the file name comes from that partition column of the
    folder layout, otherwise it is the file path.
    """
    files = spark.read.format("binaryFile").load(src)
    name = F.col(name_column) if name_column else F.col("path")
    packed = files.select(name.alias("file_name"), "content", F.col("length").alias("size"))
    packed.write.mode("overwrite").parquet(dst)
    return spark.read.parquet(dst)


def write_partition(df: DataFrame, path: str, column: str = "dt") -> None:
    """Replace only the partitions of ``column`` present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


def export_delimited(df: DataFrame, path: str, headers: dict[str, str], sep: str = ",") -> None:
    """Delimited text with display headers (columns renamed in order)."""
    df.select(*[F.col(c).alias(h) for c, h in headers.items()]) \
      .write.mode("overwrite").option("header", True).option("sep", sep) \
      .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def write_routed(df: DataFrame, path: str, route: str = "route") -> None:
    """One output folder per value of ``route``."""
    df.write.mode("overwrite").partitionBy(route).parquet(path)


def replace_day(rows: DataFrame, path: str, dt: str, compression: str = "snappy") -> DataFrame:
    """Writes ``rows`` as the ``dt`` partition of the table at ``path`` and reads it back.

    The old partition goes even if there are no rows; other days stay as they are.
    """
    rows.write.mode("overwrite").option("compression", compression).parquet(f"{path}/dt={dt}")
    return (rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/dt={dt}")
            .withColumn("dt", F.lit(dt).cast("date")))
