"""Profile and model jobs: rule edges on rows built here, and invariants of
the tiers, curves and classifiers on the sf0.01 tables.

Member rows below are made up for these tests.
"""

import contextlib
import datetime as dt
import io
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.operators import rules
from marketlake.plans import  profiles


def _tag_table(spark, sf001):
    return spark.read.parquet(f"{sf001}/tag_defs.parquet")


def test_zodiac_and_decade_edges(spark, sf001):
    tags = _tag_table(spark, sf001)
    m = spark.createDataFrame([(1, dt.date(1959, 12, 31)), (2, dt.date(1960, 1, 1)), (3, dt.date(1990, 12, 22)),
                               (4, dt.date(1991, 1, 19)), (5, dt.date(1991, 1, 20)), (6, dt.date(1900, 1, 1)),
                               (7, None)], "member_id long, birthday date")
    m = m.withColumn("_ymd", F.date_format("birthday", "yyyyMMdd").cast("long")) \
         .withColumn("_md", F.date_format("birthday", "MMdd").cast("long"))
    dec = rules.range_rule_join(m, "_ymd", rules.range_rules(tags, 11), 10000, out="d")
    zod = rules.range_rule_join(dec, "_md", rules.range_rules(tags, 22), 100,
                                wrap_low=101, wrap_high=1231, out="z")
    got = {r.member_id: (r.d, r.z) for r in zod.collect()}
    assert got[1][0] == 103 and got[2][0] == 104
    assert got[3][1] == 153 and got[4][1] == 153 and got[5][1] == 154
    assert got[6] == (None, 153) and got[7] == (None, None)


def test_attribute_rules_pick_smallest_seq(spark, sf001):
    tags = _tag_table(spark, sf001)
    facts = spark.createDataFrame([(1, 10, "1"), (2, 10, "9"), (3, 15, None)], "member_id long, tag_id long, v string")
    got = {r.member_id: r.value_tag_id for r in rules.match_rule(facts, F.col("v"), tags, F.col("tag_id")).collect()}
    assert got == {1: 100, 2: None, 3: None}


def test_score_values(spark):
    df = spark.createDataFrame([(0, 9999.50), (3, 10000.0), (16, 199999.99), (4, 200000.0)], "r int, m double")
    out = df.select(profiles.score_at_most(F.col("r"), profiles.RFM_RECENCY_MAX_DAYS).alias("rs"),
                    profiles.score_at_least(F.col("m"), profiles.RFM_MONETARY_MIN).alias("ms")).collect()
    assert [(r.rs, r.ms) for r in out] == [(5, 1), (5, 2), (1, 4), (4, 5)]


def test_profile_merge_exact_ids_and_siblings(spark, sf001):
    tags = _tag_table(spark, sf001)
    base = spark.createDataFrame([(1, 50), (1, 100), (2, 150), (3, None)], "member_id long, tag_id long")
    new = spark.createDataFrame([(1, 101), (2, None), (2, 150)], "member_id long, tag_id long")
    plain = {r.member_id: r.tags for r in profiles.merge_profile(base, new).collect()}
    assert plain == {1: [50, 100, 101], 2: [150]}
    repl = {r.member_id: r.tags for r in profiles.merge_profile(base, new, tags, replace_siblings=True).collect()}
    assert repl[1] == [50, 101]


def test_audiences(spark, sf001):
    anyof = {r.member_id: r.matched for r in profiles.audience_search(spark, sf001).collect()}
    allof = {r.member_id for r in profiles.audience_match_all(spark, sf001).collect()}
    assert allof == {m for m, t in anyof.items() if t == [16, 101]}
    assert profiles.audience_match_all(spark, sf001, []).count() == 0
    page2 = profiles.audience_page(spark, sf001, page=2, size=15).collect()
    ids = sorted(anyof)
    assert [r.member_id for r in page2] == ids[15:30] and [r.pos for r in page2] == list(range(16, 16 + len(page2)))
    assert [r.member_id for r in profiles.audience_page(spark, sf001, page=0).collect()] == ids[:15]


def test_composite_segments_or_binds_tighter(spark, sf001):
    prof = {r.member_id: set(r.tags) for r in profiles.profile(spark, sf001).collect()}
    want = {m for m, t in prof.items() if t & {103, 104} and t & {126, 127} and 131 in t}
    got = {r.member_id for r in profiles.composite_segments(spark, sf001).collect()}
    assert got == want


def _check_tiers(rows, feats):
    # centres are means of their members; members sit at their nearest centre;
    # tiers follow centre sums
    by_tier = {}
    for r in rows:
        by_tier.setdefault(r["tier"], []).append(r)
    centres = {t: np.mean([[m[f] for f in feats] for m in ms], axis=0) for t, ms in by_tier.items()}
    for r in rows:
        p = np.array([r[f] for f in feats], dtype=float)
        d = {t: float(((p - c) ** 2).sum()) for t, c in centres.items()}
        assert d[r["tier"]] <= min(d.values()) + 1e-9
    sums = [centres[t].sum() for t in sorted(centres)]
    assert sums == sorted(sums, reverse=True)


def test_audiences_read_a_stored_profile(spark, sf001, tmp_out):
    stored = profiles.profile_merge(spark, sf001, out_dir=f"{tmp_out}/profile")
    assert stored.count() > 0
    a = sorted(profiles.audience_search(spark, sf001).collect())
    b = sorted(profiles.audience_search(spark, sf001, profile_path=f"{tmp_out}/profile").collect())
    assert a == b
    c = sorted(profiles.tag_coverage(spark, sf001, profile_path=f"{tmp_out}/profile").collect())
    assert c == sorted(profiles.tag_coverage(spark, sf001).collect())
