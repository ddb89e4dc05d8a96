"""Keyed-table maintenance on DataFrames.

Each operator takes the current snapshot and a set of changes and returns the
next snapshot; callers write it to a new path and never overwrite the input.
Changes should already be reduced to one row per key (see
:func:`last_per_key`).  All of them are joins or unions on the key, so they
shuffle once on the key and scale with the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.workspace import ensure_checkpoint_dir


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def last_per_key(rows: DataFrame, key, order: list[str]) -> DataFrame:
    """One row per key: the row that is largest in ``order`` (a log position).

    A grouped ``max_by`` over a struct, so it is partially aggregated before
    the shuffle and a key with very many changes is combined map-side.
    """
    k = _keys(key)
    other = [c for c in rows.columns if c not in k]
    picked = rows.groupBy(*k).agg(
        F.max_by(F.struct(*other), F.struct(*order)).alias("_last"))
    return picked.select(*k, *[F.col("_last." + c).alias(c) for c in other])


def insert_new(base: DataFrame, rows: DataFrame, key) -> tuple[DataFrame, DataFrame]:
    """Add rows whose key is new.  Returns (next snapshot with an ``is_new``
    flag, rejected rows whose key already exists)."""
    k = _keys(key)
    added = rows.join(base.select(*k), k, "left_anti")
    rejects = rows.join(base.select(*k), k, "left_semi")
    nxt = base.withColumn("is_new", F.lit(False)).unionByName(
        added.select(*base.columns).withColumn("is_new", F.lit(True)))
    return nxt, rejects


def upsert(base: DataFrame, rows: DataFrame, key) -> DataFrame:
    """Replace rows of matching keys and add the rest."""
    k = _keys(key)
    return base.join(rows.select(*k), k, "left_anti").unionByName(rows.select(*base.columns))


def update_existing(base: DataFrame, rows: DataFrame, key, flag: str = "updated") -> DataFrame:
    """Change rows of matching keys only; keys only in ``rows`` are ignored."""
    k = _keys(key)
    r = rows.select(*k, *[F.col(c).alias("_r_" + c) for c in base.columns if c not in k],
                    F.lit(True).alias("_hit"))
    j = base.join(r, k, "left")
    cols = [F.col(c) if c in k else F.when(F.col("_hit"), F.col("_r_" + c)).otherwise(F.col(c)).alias(c)
            for c in base.columns]
    return j.select(*cols, F.coalesce(F.col("_hit"), F.lit(False)).alias(flag))


def delete_keys(base: DataFrame, keys: DataFrame, key) -> DataFrame:
    """Remove rows whose key is listed."""
    k = _keys(key)
    return base.join(keys.select(*k).distinct(), k, "left_anti")


def merge_columns(base: DataFrame, patch: DataFrame, key) -> DataFrame:
    """Full outer merge: patch values win when not null, base values are kept
    otherwise; columns only in the patch are added."""
    k = _keys(key)
    b = base.select(*k, *[F.col(c).alias("_b_" + c) for c in base.columns if c not in k])
    p = patch.select(*k, *[F.col(c).alias("_p_" + c) for c in patch.columns if c not in k])
    j = b.join(p, k, "full_outer")
    out = [F.col(c) for c in k]
    for c in [c for c in base.columns if c not in k]:
        out.append(F.coalesce(F.col("_p_" + c), F.col("_b_" + c)).alias(c)
                   if c in patch.columns else F.col("_b_" + c).alias(c))
    for c in [c for c in patch.columns if c not in k and c not in base.columns]:
        out.append(F.col("_p_" + c).alias(c))
    return j.select(*out)


def add_counters(base: DataFrame, deltas: DataFrame, key, counters: list[str]) -> DataFrame:
    """Stored value plus delta per key, a missing side counting as zero."""
    k = _keys(key)
    u = base.select(*k, *counters).unionByName(deltas.select(*k, *counters))
    return u.groupBy(*k).agg(*[F.sum(F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c)
                               for c in counters])


def duplicate_keys(df: DataFrame, key, required: list[str], ids: str | None = None) -> DataFrame:
    """Import check: fail if a required column is missing, then list keys held
    by more than one row (every row counted) with the sorted distinct ids."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"required columns missing: {', '.join(missing)}")
    k = _keys(key)
    aggs = [F.count(F.lit(1)).alias("n")]
    if ids:
        aggs.append(F.array_sort(F.collect_set(ids)).alias(ids + "s"))
    return df.groupBy(*k).agg(*aggs).where(F.col("n") > 1)


def to_cells(df: DataFrame, key: str, family: str) -> DataFrame:
    """Wide rows -> (row_key, family, qualifier, value) string cells, one per
    non-null value of a non-key column; the key becomes decimal text."""
    cols = [c for c in df.columns if c != key]
    stacked = df.select(
        F.col(key).cast("string").alias("row_key"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("qualifier"), F.col(c).cast("string").alias("value"))
                            for c in cols])).alias("_c"))
    return (stacked.where(F.col("row_key").isNotNull() & F.col("_c.value").isNotNull())
            .select("row_key", F.lit(family).alias("family"),
                    F.col("_c.qualifier").alias("qualifier"), F.col("_c.value").alias("value")))


def global_ordinal(df: DataFrame, order: list[Column | str], name: str = "ord",
                   partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in a total order without moving them to one task.

    Rows are range-partitioned and sorted on ``order``; each row gets
    ``monotonically_increasing_id`` (partition index in the high bits), the
    per-partition row counts (one small row per partition) give each
    partition's offset, and the offset is broadcast back.  The partitioned
    rows are checkpointed first so both passes see the same layout.
    ``order`` must be a total order (break every tie).
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
            .withColumn("_mid", F.monotonically_increasing_id())
            .withColumn("_part", F.shiftright("_mid", 33))
            .checkpoint())
    # one row per partition, so the window below runs over a bounded table
    counts = laid.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_part",
        F.sum("_cnt").over(Window.orderBy("_part")
                           .rowsBetween(Window.unboundedPreceding, -1)).alias("_off"))
    offsets = offsets.fillna(0, ["_off"])
    out = laid.join(F.broadcast(offsets), "_part")
    local = F.col("_mid") - F.shiftleft(F.col("_part"), 33)
    return out.withColumn(name, (F.col("_off") + local + 1).cast("long")).drop("_mid", "_part", "_off")
