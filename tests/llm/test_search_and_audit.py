"""Licence scan, ranked search and filter audit against plain versions, on small tables made up for the tests and on given ones."""
import random
import re
from pathlib import Path

import duckdb
import numpy as np
import pytest

from marketlake.llm import filter_audit, license_scan, queries, ranked_search

rng = random.Random(11)
WORDS = "the of und la the the of licence CC by all rights RESERVED general Public license é ß 東京 x1 $5 a|b".split()


def write(spark, folder, documents, labels=(), benchmark=()):
    spark.createDataFrame(documents, "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(benchmark), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def by_sql(name, folder):
    con = duckdb.connect()
    for t in ("documents", "labels", "benchmark"):
        path = Path(f"{folder}/{t}.parquet")
        con.execute(f"create view {t} as select * from '{path}{'/*.parquet' if path.is_dir() else ''}'")
    found = con.execute(queries.reference_sql(name))
    return [d[0] for d in found.description], sorted(found.fetchall())


def check(df, name, folder):
    columns, rows = by_sql(name, folder)
    assert df.columns == columns and sorted(map(tuple, df.collect())) == rows
    return rows


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    """Repeated and empty texts, long ones, missing values and ties."""
    texts = [None, "", " ", "\x0b\x1c x", "the of", "The OF", "the of", "long words " * 30_000]
    texts += [" ".join(rng.choices(WORDS, k=rng.choice([3, 99, 100, 101, 400]))) for _ in range(150)]
    texts += [rng.choice(texts) for _ in range(60)] + ["same old text"] * 90
    rng.shuffle(texts)
    documents = [(i * 3, t, rng.choice([None, "de", "en"])) for i, t in enumerate(texts)]
    labels = [(i * 3, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(texts), 2)]
    items = [(i, " ".join(rng.choices(WORDS, k=k))) for i, k in enumerate([1, 2, 5, 9, 30, 30, 30])] + [(7, None), (8, "unseen"), (9, "")]
    return write(spark, str(tmp_path_factory.mktemp("run") / "tables"), documents, labels, items)


@pytest.mark.parametrize("group", [2, 4096])
def test_filter_orders_equal_sql(spark, small, sf001, monkeypatch, group):
    monkeypatch.setattr(filter_audit, "GROUP", group)
    rows = check(queries.filter_orders(spark, small), "filter_orders", small)
    assert len(rows) == 3 * 600 and {r[0] for r in rows} == {"", "de", "en"}
    check(queries.filter_orders(spark, sf001), "filter_orders", sf001)


def test_repeated_rows_and_ids_are_audited_once_each(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (1, "b", "x"), (None, "a", "x"), (2, "b", None)], "doc_id long, text string, part string")
    rows = {(r.doc_id, r.n, r.failed & 16) for r in filter_audit.failures(docs).collect()}
    assert rows == {(1, 2, 0), (1, 1, 0), (None, 1, 0), (2, 1, 16)}


@pytest.mark.parametrize("block", [12, 100_000])
def test_ranked_search_equals_sql(spark, small, sf001, monkeypatch, block):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block)
    rows = check(queries.benchmark_search(spark, small), "benchmark_search", small)
    assert {r[0] for r in rows} == set(range(7))
    if block > 12:
        check(queries.benchmark_search(spark, sf001), "benchmark_search", sf001)


def test_shared_sums_equal_plain_sums():
    gen = np.random.default_rng(1)
    sets = [set(gen.integers(0, 40, gen.integers(1, 30)).tolist()) for _ in range(25)]
    sets += [sets[0], {3}]
    sums, values = ranked_search.SharedSums(sets, 40), gen.integers(0, 1000, (40, 7))
    assert (sums(values) == np.array([values[sorted(s)].sum(0) for s in sets])).all()
    plain = sum(len(s) - 1 for s in sets)
    assert sum(level.shape[1] for level in sums.levels) + len(sums.parts) - len(sets) < plain  # fewer additions


def test_empty_tables(spark, tmp_out):
    folder = write(spark, tmp_out + "/none", [], [], [(1, "the")])
    for job in (queries.license_labels, queries.benchmark_search, queries.filter_orders):
        assert job(spark, folder).collect() == []
    folder = write(spark, tmp_out + "/no-items", [(1, "the", "en")])
    assert queries.benchmark_search(spark, folder).collect() == []


def phrases_in(text):
    """Number of words, and (start, label) of each fixed phrase, by looking at every place."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    known = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    return len(words), [(i, label) for i in range(len(words)) for p, label in known.items() if tuple(words[i:i + len(p)]) == p]


def test_fixed_phrases_are_found_everywhere(spark, small):
    texts = {r.doc_id: r.text for r in spark.read.parquet(small + "/documents.parquet").collect()}
    rows, hits = queries.license_labels(spark, small).collect(), 0
    assert len(rows) == len(texts)
    for r in rows:
        n, found = phrases_in(texts[r.doc_id])
        at = [i for i, _ in found]
        labels = {label for _, label in found}
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (n, len(at), min(at, default=None), max(at, default=None))
        assert r.base_labels == ",".join(sorted(labels)) and labels <= set(r.labels.split(",")) and (r.score > 0) == bool(r.labels)
        hits += len(at)
    assert hits > 20


@pytest.mark.parametrize("text, found", [
    ("Licensed under the Apache License, Version 2.0", {("apache-2.0", "grant")}),
    ("SPDX-License-Identifier: GPL-3.0-or-later", {("gpl-3.0-or-later", "identifier")}),
    ("You may use it under the GNU Lesser General Public License v2.1", {("lgpl-2.1", "name"), ("gpl", "phrase")}),
    ("BSD-3-Clause license", {("bsd-3-clause", "name")}),
    ("https://creativecommons.org/licenses/by-sa/4.0/", {("cc-by-sa", "text")}),
    ("released under the MIT license. Redistribution and use in source and binary forms, with or without modification, are permitted",
     {("mit", "grant"), ("bsd", "text")}),
    ("mit der Lizenz", set()), ("Apache helicopters", set()), ("", set())])
def test_surer_detections_cover_weaker_ones(text, found):
    assert {d[:2] for d in license_scan.detect(text.encode())[1]} == found


def test_many_detections_in_one_text_are_all_kept():
    n, found = license_scan.detect(b"All rights reserved. MIT license. " * 30_000)
    assert n == 150_000 and len(found) == 60_000
    assert sorted(d[2] for d in found)[:4] == [0, 3, 5, 8]


def test_added_column_replaces_one_of_the_same_name(spark):
    docs = spark.createDataFrame([(1, "MIT license", "old", 5)], "doc_id long, text string, Licenses string, found long")
    row = license_scan.add_licenses(docs).head()
    assert row.found == 5 and [d.label for d in row.licenses] == ["mit"]
