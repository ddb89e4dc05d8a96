"""Tag rules and the tag tree.

The tag taxonomy (``tag_defs``) is a parent/child table: level 4 rows are
tags, level 5 rows their values, whose ``rule`` is either a literal value
('1', 'alipay') or an inclusive range 'lo-hi'.  Rules are read from the table
at run time and joined to the data; no rule is compiled into the code.

Range rules are joined like IP ranges: each bucket of width ``bucket`` lists
the rules that touch it, facts join on their bucket, and the bounds are checked
within the list, so a fact stays one row.  A rule whose start is after its end
wraps around (month-day ranges over the year end) and is listed under the
buckets of both pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it against ``limit``;
    above the limit the planner keeps a shuffle join."""
    return F.broadcast(df) if df.count() <= limit else df


def values_of(tags: DataFrame, tag_id: int) -> DataFrame:
    """Level-5 values of one tag: (value_id, rule, seq)."""
    return tags.where((F.col("level") == 5) & (F.col("pid") == tag_id)).select(
        F.col("id").alias("value_id"), "rule", "seq")


def match_rule(facts: DataFrame, value: Column, tags: DataFrame, tag_ids: Column | int,
               out: str = "value_tag_id") -> DataFrame:
    """Left-join facts to the value whose rule equals ``value`` exactly under
    the tag ``tag_ids`` (a column or a constant).  When several values share
    a rule, the smallest (seq, id) wins."""
    rules = (tags.where(F.col("level") == 5)
             .groupBy(F.col("pid").alias("_tag"), F.col("rule").alias("_rule"))
             .agg(F.min(F.struct("seq", "id"))["id"].alias(out)))
    rules = broadcast_if_small(rules)
    tag = tag_ids if isinstance(tag_ids, Column) else F.lit(tag_ids)
    f = facts.withColumn("_tag", tag).withColumn("_rule", value)
    return f.join(rules, ["_tag", "_rule"], "left").drop("_tag", "_rule")


def range_rules(tags: DataFrame, tag_id: int) -> DataFrame:
    """Values of ``tag_id`` whose rule is 'lo-hi', as (value_id, seq, lo, hi)
    with integer bounds."""
    v = values_of(tags, tag_id)
    parts = F.split(F.trim(F.col("rule")), "-")
    return v.select("value_id", "seq",
                    F.get(parts, 0).try_cast("long").alias("lo"),
                    F.get(parts, 1).try_cast("long").alias("hi")) \
            .where(F.col("lo").isNotNull() & F.col("hi").isNotNull())


def range_rule_join(facts: DataFrame, value: str, rules: DataFrame,
                    bucket: int, wrap_low: int | None = None, wrap_high: int | None = None,
                    out: str = "value_tag_id") -> DataFrame:
    """Left-join each fact to the rule range holding ``value``; among several
    matches the smallest (seq, value_id) wins.

    ``rules`` has (value_id, seq, lo, hi).  With ``wrap_low``/``wrap_high``
    set, a rule with lo > hi holds [lo, wrap_high] and [wrap_low, hi].
    """
    if wrap_low is not None:
        straight = rules.where(F.col("lo") <= F.col("hi"))
        wrapped = rules.where(F.col("lo") > F.col("hi"))
        rules = straight.unionByName(
            wrapped.select("value_id", "seq", "lo", F.lit(wrap_high).cast("long").alias("hi"))
        ).unionByName(
            wrapped.select("value_id", "seq", F.lit(wrap_low).cast("long").alias("lo"), "hi"))
    listed = (rules.select(
        F.struct("seq", "value_id", "lo", "hi").alias("_rule"),
        F.explode(F.sequence(F.floor(F.col("lo") / bucket), F.floor(F.col("hi") / bucket))).alias("_b"))
        .groupBy("_b").agg(F.collect_list("_rule").alias("_rules")))
    listed = broadcast_if_small(listed)
    v = F.col(value).cast("long")
    holding = F.filter("_rules", lambda r: (v >= r["lo"]) & (v <= r["hi"]))
    return (facts.withColumn("_b", F.floor(v / bucket)).join(listed, "_b", "left")
            .withColumn(out, F.array_min(holding)["value_id"]).drop("_b", "_rules"))


_TREE_SQL = """
WITH RECURSIVE tree(id, pid, level, path, group_id, tag_id) AS (
  SELECT id, pid, level, name, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT)
  FROM {tags} WHERE pid IS NULL
  UNION ALL
  SELECT c.id, c.pid, c.level, concat(p.path, ' / ', c.name),
         CASE WHEN c.level = 3 THEN c.id ELSE p.group_id END,
         CASE WHEN c.level = 4 THEN c.id ELSE p.tag_id END
  FROM {tags} c JOIN tree p ON c.pid = p.id
)
SELECT id, pid, level, path, group_id, tag_id FROM tree
"""

_DESCENDANTS_SQL = """
WITH RECURSIVE down(chosen, id) AS (
  SELECT id, id FROM {tags} WHERE array_contains({chosen}, id)
  UNION ALL
  SELECT d.chosen, c.id FROM {tags} c JOIN down d ON c.pid = d.id
)
SELECT chosen, id FROM down
"""


def tag_paths(tags: DataFrame) -> DataFrame:
    """Every tag with its root-to-tag name path, level-3 group and level-4 tag."""
    spark = tags.sparkSession
    return spark.sql(_TREE_SQL, tags=tags.select("id", "pid", "level", "name"))


def descendants(tags: DataFrame, chosen: list[int]) -> DataFrame:
    """(chosen, id) for each chosen tag id and itself plus all descendants."""
    spark = tags.sparkSession
    arr = "array(" + ",".join(str(int(c)) for c in chosen) + ")" if chosen else "array()"
    sql = _DESCENDANTS_SQL.replace("{chosen}", f"CAST({arr} AS ARRAY<BIGINT>)")
    return spark.sql(sql, tags=tags.select("id", "pid"))
