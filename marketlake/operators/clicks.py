"""Decoding click messages.

A click message is an envelope (count, ts_ms, message) whose ``message`` is
itself JSON, sometimes behind a relay prefix ending in '>>>'.  Decoding is
two JVM-side steps: strip the prefix, then parse the body with a fixed
schema.  Bodies that are not JSON objects are returned separately so jobs
can quarantine them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RELAY_MARK = ">>>"

# Field name in the message -> output column and type.
CLICK_FIELDS = [
    ("channelID", "channel_id", "long"),
    ("categoryID", "category_id", "long"),
    ("produceID", "goods_id", "long"),
    ("userID", "user_id", "long"),
    ("country", "country", "string"),
    ("province", "province", "string"),
    ("city", "city", "string"),
    ("network", "network", "string"),
    ("source", "source", "string"),
    ("browserType", "browser_type", "string"),
    ("entryTime", "entry_time", "ms"),
    ("leaveTime", "leave_time", "ms"),
]

UNWRAPPED_COLUMNS = ["count", "event_ts", "channel_id", "category_id", "goods_id", "user_id",
                     "country", "province", "city", "network", "source", "browser_type",
                     "entry_time", "leave_time", "message"]


def strip_relay_prefix(message: Column) -> tuple[Column, Column]:
    """(body, stripped): the trimmed text after the first '>>>' when present,
    else the message unchanged."""
    has = F.contains(message, F.lit(RELAY_MARK))
    after = message.substr(F.instr(message, RELAY_MARK) + len(RELAY_MARK), F.lit(1 << 30))
    body = F.when(has, F.regexp_replace(after, r"^\s+|\s+$", "")).otherwise(message)
    return body, has


def _int_text(c: Column) -> Column:
    # integers only: "12" -> 12, "1.5" / "1e3" / "abc" -> null
    return F.when(c.rlike(r"^-?[0-9]+$"), c.try_cast("long"))


def unwrap(envelopes: DataFrame, dedup: bool = True) -> tuple[DataFrame, DataFrame]:
    """Envelopes -> (typed click rows, quarantined rows).

    Identical envelopes are one redelivered message and count once.  Every
    field is read as text first so a non-integer number nulls only its own
    field.
    """
    env = envelopes.dropDuplicates(["count", "ts_ms", "message"]) if dedup else envelopes
    body, _ = strip_relay_prefix(F.col("message"))
    schema = "struct<" + ",".join(f"{f}:string" for f, _, _ in CLICK_FIELDS) + ">"
    staged = env.select("count", "ts_ms", body.alias("message"))
    is_obj = F.json_object_keys(F.col("message")).isNotNull()
    good = staged.where(is_obj).withColumn("_j", F.from_json("message", schema))
    cols = []
    for field, name, kind in CLICK_FIELDS:
        raw = F.col("_j." + field)
        if kind == "long":
            cols.append(_int_text(raw).alias(name))
        elif kind == "ms":
            cols.append(F.timestamp_millis(_int_text(raw)).alias(name))
        else:
            cols.append(raw.alias(name))
    rows = good.select("count", F.timestamp_millis("ts_ms").alias("event_ts"), *cols, "message") \
               .select(*UNWRAPPED_COLUMNS)
    bad = staged.where(~is_obj | is_obj.isNull())
    return rows, bad
