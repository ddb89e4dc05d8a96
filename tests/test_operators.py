"""Operators checked against brute-force definitions on rows built here.

Identifiers, addresses and names below are made up for these tests.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from marketlake.functions.text import identifier_kind, mask_id, mask_name
from marketlake.operators import graph, keyed


def union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


@pytest.mark.parametrize("task_links, hubs", [(1_000_000, 1000), (0, 1000), (0, 5)])
def test_components_match_union_find(spark, monkeypatch, task_links, hubs):
    monkeypatch.setattr(graph, "TASK_LINKS", task_links)
    monkeypatch.setattr(graph, "HUBS", hubs)
    rnd = random.Random(7)
    nodes = [f"id{i:03d}" for i in range(120)]
    edges = [(f"id{i:03d}", f"id{i + 1:03d}") for i in range(30)]          # a long chain
    edges += [("id050", "id051"), ("id051", "id052"), ("id052", "id050")]   # a cycle
    edges += [(rnd.choice(nodes[60:]), rnd.choice(nodes[60:])) for _ in range(40)]
    edges += [("id055", f"hub{i}") for i in range(200)]                     # a placeholder id
    nodes += [f"hub{i}" for i in range(200)]
    v = spark.createDataFrame([(n,) for n in nodes], "id string")
    e = spark.createDataFrame(edges, "a string, b string")
    got = {r.id: r.component for r in graph.connected_components(v, e).collect()}
    assert got == union_find(edges, nodes)


def _seq_rows(spark, n=300, users=4, seed=3):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        u = 0 if i % 3 else rnd.randrange(1, users)   # user 0 is the busy one
        t = base + dt.timedelta(seconds=rnd.randrange(0, 86400 * 5))
        rows.append((u, t, f"m{i:04d}", rnd.randrange(1, 4), rnd.randrange(0, 50), rnd.randrange(100, 110)))
    rows.append((0, rows[0][1], "m9999", 1, 50, 200))   # equal time to another row
    return spark.createDataFrame(rows, "user_id long, event_ts timestamp, message string, count long, "
                                       "stay long, goods long")


ORDER = ["event_ts", "message"]


def test_keyed_operations(spark):
    base = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (3, None, 30)], "id long, name string, v int")
    rows = spark.createDataFrame([(2, "B", None), (4, "d", 40)], "id long, name string, v int")
    nxt, rej = keyed.insert_new(base, rows, "id")
    assert sorted((r.id, r.is_new) for r in nxt.collect()) == [(1, False), (2, False), (3, False), (4, True)]
    assert [r.id for r in rej.collect()] == [2]
    up = {r.id: (r.name, r.v) for r in keyed.upsert(base, rows, "id").collect()}
    assert up == {1: ("a", 10), 2: ("B", None), 3: (None, 30), 4: ("d", 40)}
    ex = {r.id: (r.name, r.v, r.updated) for r in keyed.update_existing(base, rows, "id").collect()}
    assert ex == {1: ("a", 10, False), 2: ("B", None, True), 3: (None, 30, False)}
    assert sorted(r.id for r in keyed.delete_keys(base, rows.select("id"), "id").collect()) == [1, 3]
    patch = spark.createDataFrame([(2, None, "x"), (5, 50, "y")], "id long, v int, extra string")
    mc = {r.id: (r.name, r.v, r.extra) for r in keyed.merge_columns(base, patch, "id").collect()}
    assert mc == {1: ("a", 10, None), 2: ("b", 20, "x"), 3: (None, 30, None), 5: (None, 50, "y")}
    cnt = keyed.add_counters(base.select("id", "v"), rows.select("id", "v"), "id", ["v"])
    assert {r.id: r.v for r in cnt.collect()} == {1: 10, 2: 20, 3: 30, 4: 40}


def test_last_per_key_and_cells(spark):
    ch = spark.createDataFrame([(1, "f1", 5, "x"), (1, "f2", 1, "y"), (2, "f1", 9, "z")],
                               "id long, logfile_name string, logfile_offset long, v string")
    last = {r.id: r.v for r in keyed.last_per_key(ch, "id", ["logfile_name", "logfile_offset"]).collect()}
    assert last == {1: "y", 2: "z"}
    wide = spark.createDataFrame([(10, "n10", None), (2, "n2", 7)], "id long, name string, k int")
    cells = keyed.global_ordinal(keyed.to_cells(wide, "id", "info"), ["row_key", "qualifier"], "ord")
    got = [(r.ord, r.row_key, r.qualifier, r.value) for r in cells.orderBy("ord").collect()]
    assert got == [(1, "10", "name", "n10"), (2, "2", "k", "7"), (3, "2", "name", "n2")]


def test_duplicate_keys_requires_columns(spark):
    df = spark.createDataFrame([(1, "a")], "og_id long, order_sn string")
    try:
        keyed.duplicate_keys(df, ["order_sn", "goods_id"], ["og_id", "order_sn", "goods_id"])
    except ValueError as e:
        assert "goods_id" in str(e)
    else:
        raise AssertionError("missing column not reported")


def test_global_ordinal_is_total_and_dense(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    out = keyed.global_ordinal(df, [F.desc("k")], "pos", partitions=7)
    rows = out.collect()
    assert sorted(r.pos for r in rows) == list(range(1, 5001))
    assert all(r.pos == 5000 - r.k for r in rows)


def test_masking_and_kinds(spark):
    df = spark.createDataFrame([("Ålice", "13812345678"), ("", "12345"), (None, None), ("b", "ab cdef")],
                               "name string, v string")
    got = [(r.n, r.m) for r in df.select(mask_name(F.col("name")).alias("n"), mask_id(F.col("v")).alias("m")).collect()]
    assert got == [("Å**", "138*****678"), ("", "12345"), ("", ""), ("b**", "ab *def")]
    kinds = spark.createDataFrame([("13812345678",), ("a.b@example.com",), ("12345",), ("11010519491231002X",),
                                   ("13812345678\n",), ("hello",)], "v string")
    assert [r.k for r in kinds.select(identifier_kind(F.col("v")).alias("k")).collect()] == [
        "mobile", "email", "qq", "id_card", None, None]


def test_scale_features(spark):
    from marketlake.operators.features import scale_features
    df = spark.createDataFrame([(1.0, -2.0), (3.0, 4.0), (5.0, 0.0)], "a double, b double")
    mm = [list(r.scaled) for r in scale_features(df, ["a", "b"], "minmax").collect()]
    assert mm == [[0.0, 0.0], [0.5, 1.0], [1.0, 2.0 / 6.0]]
    l1 = [list(r.scaled) for r in scale_features(df, ["a", "b"], "l1").collect()]
    assert l1[0] == [1.0 / 3.0, -2.0 / 3.0]
    linf = [list(r.scaled) for r in scale_features(df, ["a", "b"], "linf").collect()]
    assert linf[1] == [0.75, 1.0]


def test_catalog_tables(spark, tmp_out):
    from marketlake.sources.catalog import load_catalog_table, read_catalog_table
    name = "marketlake_test_" + str(abs(hash(tmp_out)))
    df = spark.createDataFrame([(1, "a")], "id long, v string")
    try:
        load_catalog_table(df, name, "overwrite")
        load_catalog_table(df, name, "append")
        assert read_catalog_table(spark, name).count() == 2
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
