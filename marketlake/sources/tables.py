"""Loading the raw tables.

Each table is Parquet under one root folder, ``<root>/<name>.parquet``.  The
loader only names the table; Catalyst prunes columns and pushes filters into
the scan from whatever the job selects later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "weblog_lines", "ad_log", "ip_ranges", "geo_replies", "click_messages",
    "members", "shop_orders", "order_goods", "order_reviews", "site_log",
    "binlog_entries", "tag_defs",
)


# Fixed schemas of the raw feeds: reading with them means a file that lacks
# a column yields nulls and a file with extra columns changes nothing.
_AD_LONGS = ["advertisersid", "adorderid", "adcreativeid", "adplatformproviderid", "requestmode",
             "processnode", "iseffective", "isbilling", "isbid", "iswin", "adspacetype", "client"]
_AD_STRINGS = ["adspacetypename", "appid", "appname", "networkmannername", "ispname", "keywords",
               "channelid", "sex", "age"]
_AD_DOUBLES = ["bidprice", "winprice", "adpayment"]
_AD_IDS = [f"{base}{form}" for base in ("imei", "mac", "idfa", "openudid", "androidid")
           for form in ("", "md5", "sha1")]

SCHEMAS = {
    "weblog_lines": "source_file string, line_no long, line string",
    "click_messages": "count long, ts_ms long, message string",
    "ad_log": ", ".join(
        ["uuid string", "sessionid string", "requestdate string", "ip string"]
        + [f"{c} long" for c in _AD_LONGS] + [f"{c} string" for c in _AD_STRINGS]
        + [f"{c} double" for c in _AD_DOUBLES] + [f"{c} string" for c in _AD_IDS]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root`` (raw feeds with their
    fixed schema)."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(root, name))


def table_schema(spark: SparkSession, root: str, name: str):
    """The stored schema of a table, used to read it as a stream."""
    return load(spark, root, name).schema
