"""Operators over documents, pages and chats on small tables made up for the tests."""
import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from marketlake.llm import (
    chat_windows, decontamination, id_planes, imatch, language_id, near_duplicates, quality, queries, warc)
from marketlake.llm.vocabulary import BYTE_BPE, WORD_BPE, Memo, load, read_definition
from marketlake.llm.words import word_hashes

rng = random.Random(5)
VOCABULARY = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(3000)]


def prose(words):
    return " ".join(rng.choices(VOCABULARY, k=words))


def docs_of(spark, texts, kind="doc_id long, text string"):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], kind)


@settings(max_examples=150, deadline=None)
@given(st.text(max_size=50))
def test_ids_by_chunk_equal_the_library(text):
    d = read_definition(None, WORD_BPE)
    assert np.frombuffer(id_planes.encode_text(text, d), "<i4").tolist() == load(d).encode(text, add_special_tokens=False).ids


def test_texts_encoded_together_equal_the_library():
    # made-up texts of letters, signs and special strings in odd places
    odd = ["<|endo", "ftext|>", None, "", "a<|endoftext|>b", "<|ENDOFTEXT|>", "T\u0308 =\u0338", "it's 'tis", "\u0130x \u212a", "x\x1cy\x85z\xa0"]
    pieces = [*"abST'  \n\t.,-<|>01", "É", "ß", "\u0301", "«", "東", "\xa0", "'re", "<|endoftext|>"]
    texts = pa.array(odd + ["".join(rng.choices(pieces, k=9)) for _ in range(3000)])
    d = read_definition(None, WORD_BPE)
    for part in (texts, texts[5:]):
        got = [np.frombuffer(ids.as_py(), "<i4").tolist() for ids in id_planes.encode_texts(part, d)]
        assert got == [load(d).encode(t.as_py() or "", add_special_tokens=False).ids for t in part]


def test_new_words_are_merged_together(monkeypatch):
    def alone(memo, word):
        raise AssertionError(f"{word} was merged alone")

    d = read_definition(None, WORD_BPE)
    id_planes._encoder.cache_clear()
    monkeypatch.setattr(Memo, "__missing__", alone)
    text = " ".join(VOCABULARY).title() + " été"
    assert np.frombuffer(id_planes.encode_text(text, d), "<i4").tolist() == load(d).encode(text, add_special_tokens=False).ids


def test_portions_hold_all_rows_in_order():
    texts = pa.array(["ab", None, "c" * 30, "", "de", "fghijklm", "n"])
    found = list(id_planes._portions(pa.array(range(7)), texts, 10))
    assert [i for ids, _ in found for i in ids.to_pylist()] == list(range(7)) and len(found) > 2
    assert [t for _, part in found for t in part.to_pylist()] == texts.to_pylist()
    assert not list(id_planes._portions(pa.array([], pa.int64()), texts[:0]))


def test_id_files_hold_all_documents_in_order(spark, tmp_out):
    texts = [None, "", "One two, three.", "<|endoftext|> x", "long words " * 50_000, "É ß 東京"]
    docs = docs_of(spark, texts).union(spark.createDataFrame([(None, "no id")], "doc_id long, text string"))
    id_planes.write_ids(docs.orderBy(F.rand(1)), tmp_out + "/a", end_id=2)
    rows = (id_planes.read_ids(spark, tmp_out + "/a").join(id_planes.read_index(spark, tmp_out + "/a"), ["doc_id", "start"])
            .orderBy("doc_id").collect())
    tokenizer, start = load(read_definition(None, WORD_BPE)), 0
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    for r, text in zip(rows, texts):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (r.start, r.ids, r.n_tokens, r.ids_crc32) == (start, want, len(want), zlib.crc32(np.array(want, "<u4").tobytes()))
        start += len(want)


def test_archives_share_payloads_and_push_filters(spark, tmp_out):
    big = "é" * 60 + "\r\n\r\nWARC/1.1\r\n"
    pages = spark.createDataFrame([(5, "http://a/\r\nX: y", big), (3, None, big), (4, "http://b/1", "short"), (6, "http://b/2", "short"),
                                   (7, "http://c/", None)], "id long, url string, payload string")
    warc.write_archives(pages, tmp_out + "/w")
    records = warc.read_archives(spark, tmp_out + "/w")
    rows = {r.record_id: r for r in records.collect()}
    assert {k: r.record_type for k, r in rows.items()} == {f"urn:page:{i}": "revisit" if i == 5 else "response" for i in range(3, 8)}
    assert rows["urn:page:5"].refers_to == "urn:page:3" and rows["urn:page:5"].payload is None
    assert rows["urn:page:5"].payload_bytes == len(big.encode()) and bytes(rows["urn:page:3"].payload) == big.encode()
    assert rows["urn:page:3"].payload_digest == rows["urn:page:5"].payload_digest == "sha256:" + hashlib.sha256(big.encode()).hexdigest()
    some = warc.read_archives(spark, tmp_out + "/w", payloads=False).where("record_type = 'response' and url like 'http://b/%'")
    assert sorted(r.record_id for r in some.collect()) == ["urn:page:4", "urn:page:6"]
    reader = warc._Reader([], True)
    assert list(reader.pushFilters([warc.EqualTo(("record_type",), "revisit"), warc.EqualTo(("payload_bytes",), 1)])) \
        == [warc.EqualTo(("payload_bytes",), 1)]


def test_signatures_estimate_the_weighted_overlap():
    gen = np.random.default_rng(3)
    runs = gen.integers(1, 2**63, 400, dtype=np.uint64)
    a, b = gen.integers(0, 6, 400), gen.integers(0, 6, 400)
    first = near_duplicates.signatures([(runs[w > 0], w[w > 0]) for w in (a, b)], 4000)
    assert abs((first[0] == first[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def edited(text, changes):
    words = text.split()
    for i in rng.sample(range(len(words)), changes):
        words[i] = rng.choice(VOCABULARY)
    return " ".join(words)


@pytest.mark.parametrize("groups, copies", [(20, 3), (1, 90)])
def test_classes_equal_brute_force(spark, monkeypatch, groups, copies):
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    base = [prose(300) for _ in range(groups)]
    texts = base + [edited(t, k % 9) for k, t in enumerate(base * copies)] + [None, "", "", "one", "one", "!!"] + [base[0]] * 30
    texts = texts[::-1]  # the leaders with the smallest ids are then edited copies
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs_of(spark, texts)).collect()}
    want = list(range(len(texts)))
    sets = []
    for t in texts:
        run, count = near_duplicates.bag(t)
        sets.append({(r, k) for r, n in zip(run.tolist(), count.tolist()) for k in range(n)})
    for i in range(len(texts)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if (texts[i] or "") == (texts[j] or "") or common and common >= 0.8 * len(sets[i] | sets[j]):
                low, high = sorted((want[i], want[j]))
                want = [low if w == high else w for w in want]
    assert got == dict(enumerate(want))


def test_one_row_of_each_class_stays_whatever_the_ids(spark):
    a, b, c, d = (prose(40) for _ in range(4))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (None, d), (None, d), (None, a)]
    kept = corpus_pipeline.keep_one_copy(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, a), (2, b), (3, c), (0, d)])


@pytest.mark.parametrize("loss", [decontamination.LOSS, decontamination.PART_LOSS])
def test_alignment_equals_the_plain_recurrence(loss):
    for _ in range(60):
        a, b = (np.array(rng.choices(range(4), k=rng.randint(1, 9))) for _ in range(2))
        h = np.zeros((len(a) + 1, len(b) + 1), int)
        for i in range(1, len(a) + 1):
            for j in range(1, len(b) + 1):
                same = decontamination.MATCH if a[i - 1] == b[j - 1] else -loss
                h[i, j] = max(0, h[i - 1, j - 1] + same, h[i - 1, j] - loss, h[i, j - 1] - loss)
        assert decontamination.align(a, b, loss)[0] == h.max()


def test_finds_whole_and_edited_items_only(spark):
    items = [prose(30) for _ in range(8)] + [None, "", "!"]
    texts = [f"{prose(100)} {edited(items[k % 8], k % 4)} {prose(100)}" for k in range(16)] + [prose(200) for _ in range(20)] + [None, ""]
    benchmark = docs_of(spark, items, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.benchmark_overlaps(docs_of(spark, texts), benchmark).collect()}
    assert got == {(k, k % 8) for k in range(16)}


def test_item_in_every_document_is_still_found(spark):
    item = prose(25)
    got = decontamination.benchmark_overlaps(docs_of(spark, [f"{prose(50)} {item}" for _ in range(30)]), docs_of(spark, [item], "item_id long, text string"))
    assert got.count() == 30


@pytest.mark.parametrize("copies, others", [(1, 199), (150, 50)])
def test_edited_copy_is_found_however_many_share_it(spark, copies, others):
    item = prose(30)
    copy = " ".join("changed" if k % 5 == 2 else w for k, w in enumerate(item.split()))
    texts = [f"{prose(50)} {copy} {prose(50)}" for _ in range(copies)] + [prose(130) for _ in range(others)]
    got = decontamination.benchmark_overlaps(docs_of(spark, texts), docs_of(spark, [item], "item_id long, text string")).collect()
    assert {r.doc_id for r in got} == set(range(copies)) and all(r.score >= 0.7 for r in got)


def test_search_equals_aligning_everything(spark):
    words = VOCABULARY[:60]  # few words, so that most seeds are common
    items = [" ".join(rng.choices(words, k=k)) for k in [1, 1, 2, 3, 5, 6, 7, *range(8, 70, 2)]] + ["la " * 9]
    texts = []
    for _ in range(80):
        text = rng.choices(words, k=60)
        for w in reversed(rng.choice(items).split()[rng.randint(0, 20):]):  # an item or its end, with words put in between
            text[20:20] = [w, *rng.choices(VOCABULARY, k=rng.random() < 0.4)]
        texts.append(" ".join(text))
    texts += texts[:5] + [words[0], None, ""]
    want = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items)
            if decontamination.overlap(word_hashes(item), word_hashes(text), 0.6)}
    found = decontamination.benchmark_overlaps(docs_of(spark, texts), docs_of(spark, items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want and len(want) == len(found) > 80


def test_short_items_and_verbatim_parts(spark):
    long_item, words = prose(60), "alpha beta"
    part = " ".join(long_item.split()[10:44])
    texts = [f"{prose(80)} {part} {prose(2000)}", "one alpha beta two", "alpha two beta", "alpha beta", prose(100), " ".join(long_item.split()[:12])]
    benchmark = docs_of(spark, [long_item, words], "item_id long, text string")
    docs = docs_of(spark, texts).withColumn("Found", F.lit(1)).withColumn("digest", F.lit("own")).withColumn("items", F.lit(2))
    rows = decontamination.add_overlaps(docs, benchmark, "found").collect()
    assert {r.doc_id: [o.item_id for o in r.found] for r in rows} == {0: [0], 1: [1], 2: [], 3: [1], 4: [], 5: []}
    assert rows[0].digest == "own" and rows[0].__fields__ == ["doc_id", "text", "digest", "items", "found"]


def test_factorisation_machine_pairs_and_learning(spark):
    gen = np.random.default_rng(1)
    x, n = gen.normal(size=(5, 4100)), 4100
    fm = quality.FactorisationMachine(0.5, gen.normal(size=n), gen.normal(size=(n, 3)), np.zeros(4), np.ones(4))
    some = np.zeros_like(x)
    some[:, :6] = x[:, :6]
    pairs = sum((fm.factors[i] @ fm.factors[j]) * some[:, i] * some[:, j] for i in range(6) for j in range(i))
    assert np.allclose(fm.margin(some), 0.5 + some @ fm.weights + pairs)
    texts = [prose(40) if k % 2 else " ".join(w.upper() + "!!$$" for w in prose(40).split()) for k in range(240)] + [None, ""]
    docs = docs_of(spark, texts).withColumn("score", F.lit("clash"))
    labels = spark.createDataFrame([(k, k % 2) for k in range(0, 160)] + [(9999, 1), (3, None)], "doc_id long, quality int")
    scored = quality.add_scores(docs, quality.fit(docs, labels)).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    held = [(r.score >= 0.5) == bool(r.doc_id % 2) for r in scored if 160 <= r.doc_id < 240]
    assert sum(held) >= 0.95 * len(held)
    nothing = quality.fit(docs, labels.limit(0))
    assert {r.score for r in quality.add_scores(docs, nothing).collect()} == {0.5}


def test_languages_by_compression(spark):
    kinds = {"xx": VOCABULARY[:300], "yy": ["ü" + w[::-1] + "ø" for w in VOCABULARY[:300]]}
    rows = [(lang, " ".join(rng.choices(words, k=60))) for lang, words in kinds.items() for _ in range(60)]
    dictionaries = language_id.fit(spark.createDataFrame(rows + [(None, "x"), ("xx", None)], "lang string, text string"))
    tests = [(lang, " ".join(rng.choices(words, k=40))) for lang, words in kinds.items() for _ in range(20)]
    tests += [("und", t) for t in (None, "", "123 !?")]
    got = spark.createDataFrame(tests, "lang string, text string").select("lang", language_id.identify(F.col("text"), dictionaries).alias("f")).collect()
    assert all(r.lang == r.f.lang and r.f.rejected == (r.lang == "und") and 0 <= r.f.score <= 1 for r in got)


def test_language_of_long_documents_only_is_learned(spark):
    kinds = {"xx": (VOCABULARY[:300], 60), "yy": (["ü" + w[::-1] + "ø" for w in VOCABULARY[:300]], 3000)}
    rows = [(lang, "1. " * 5000 * (n > 60) + " ".join(rng.choices(words, k=n))) for lang, (words, n) in kinds.items() for _ in range(10)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    got = docs.select("lang", language_id.identify(F.col("text"), language_id.fit(docs)).alias("f")).collect()
    assert all(r.lang == r.f.lang for r in got)


def test_documents_stay_where_no_language_is_known(spark):
    docs = docs_of(spark, [prose(20), prose(30)]).withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 2


def test_chats_read_back_and_targets_count_once(spark):
    tricky = r"\</turn> <turn user>" + "\n</turn>\n\\\\ end\\"  # made-up control strings inside a text
    chats = [(1, 0, "system", "Be kind."), *((1, t, ("user", "assistant")[t % 2 == 0], f"{t} {prose(40)} {tricky}") for t in range(1, 60)),
             (2, 0, "assistant", None), (2, 0, "assistant", None), (3, None, None, tricky), (3, 1, "a>b\\", ""), (None, 1, "user", "x")]
    df = spark.createDataFrame(chats, "conv_id long, turn long, role string, text string")
    windows = chat_windows.format_chats(df, budget=1000, history=400).collect()
    first = sorted((w for w in windows if w.conv_id == 1), key=lambda w: w.window)
    assert len(first) > 5 and all(next(chat_windows.parse_window(w.text)) == ("system", "Be kind.") for w in first)
    assert all(w.n_repeated > 1 for w in first[1:])
    targets = [chat_windows.unescape(w.text[s.first:s.last]) for w in first for s in w.loss_spans]
    assert targets == [t for c, _, r, t in chats if c == 1 and r == "assistant"]
    report = {r.conv_id: r for r in chat_windows.restored_chats(chat_windows.format_chats(df, budget=1000, history=400)).collect()}
    for c in (1, 2, 3):
        turns = "".join(f"{r or ''}\n{t or ''}\n" for k, _, r, t in chats if k == c)
        assert report[c].turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
    assert len(report) == 3


def test_windows_keep_to_the_budget(spark):
    # made-up chats; sizes are about the tokens of each turn
    chats = {1: [1000, 1500], 2: [50, 1000, 1500, 30, 40, 900, 900, 1700, 20], 3: [900, 100, 900, 300, 200, 1000, 60]}
    rows = [(c, k, "system" if c > 1 and k == 0 else ("user", "assistant")[k % 2], "the " * n) for c, sizes in chats.items() for k, n in enumerate(sizes)]
    windows = chat_windows.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert max(w.n_tokens for w in windows) <= 2048
    new = [(w.conv_id, text) for w in sorted(windows, key=lambda w: (w.conv_id, w.window)) for _, text in list(chat_windows.parse_window(w.text))[w.n_repeated:]]
    assert new == [(c, text) for c, _, _, text in rows]


def test_fingerprints_tell_edits_from_other_texts(spark):
    texts = [prose(200) for _ in range(60)]
    docs = docs_of(spark, texts + texts[:5] + [None, "", "zz"])
    lexicon = imatch.learn_lexicon(docs, least=0.01, most=0.3)
    rows = docs.select("doc_id", "text", imatch.fingerprint(F.col("text"), lexicon).alias("a"),
                       imatch.fingerprint(F.concat(F.col("text"), F.lit(" " + VOCABULARY[0])), lexicon).alias("b")).collect()
    prints = {r.doc_id: r.a for r in rows}
    assert all(prints[i] == prints[60 + i] for i in range(5)) and len(set(prints.values())) == 62
    near = docs_of(spark, [r.a for r in rows[:60]], "k long, a string").join(docs_of(spark, [r.b for r in rows[:60]], "k long, b string"), "k")
    far = near.select("k", "a").join(near.select((F.col("k") + 1).alias("k"), F.col("a").alias("b")), "k")
    mean = [df.agg(F.avg(imatch.likeness(F.col("a"), F.col("b")))).head()[0] for df in (near, far)]
    assert mean[0] > 0.8 and mean[1] < 0.1


def test_empty_tables(spark, tmp_out):
    none = docs_of(spark, ["x"]).limit(0)
    assert near_duplicates.near_duplicate_classes(none).count() == 0
    assert decontamination.benchmark_overlaps(none, docs_of(spark, ["a b c"], "item_id long, text string")).count() == 0
    id_planes.write_ids(none, tmp_out + "/a", end_id=2)
    assert id_planes.read_ids(spark, tmp_out + "/a").count() == 0
    assert language_id.fit(none.withColumn("lang", F.lit("x"))) == {}
    assert none.select(imatch.fingerprint(F.col("text"), imatch.learn_lexicon(none))).count() == 0
    warc.write_archives(none.select(F.col("doc_id").alias("id"), F.lit("u").alias("url"), F.col("text").alias("payload")), tmp_out + "/w")
    assert warc.read_archives(spark, tmp_out + "/w").count() == 0
    chats = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_windows.restored_chats(chat_windows.format_chats(chats)).count() == 0


def test_quality_and_languages_on_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = queries.quality_scores(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)
    langs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    rows = queries.language_predictions(spark, sf001).where("held_out").join(langs, "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.95 * len(rows)


def test_fingerprints_equal_a_plain_version(spark):
    docs = docs_of(spark, [prose(n) for n in (1, 5, 60, 60, 60, 400)] * 4 + ["É b_c ÉB", "x" * 200_000, None])
    texts, least, most = [(r.text or "") for r in docs.orderBy("doc_id").collect()], 0.05, 0.2
    terms = [set(re.split(r"[^\w]+|_", t.lower())) for t in texts]
    held = Counter(w for t in terms for w in t)
    band = {w for w, n in held.items() if least * len(texts) < n <= most * len(texts)}
    rows = docs.select("doc_id", imatch.fingerprint(F.col("text"), imatch.learn_lexicon(docs, least=least, most=most)).alias("f")).collect()
    found = {r.doc_id: r.f for r in rows}
    for a in range(len(texts)):  # the first part hashes all terms in the band, so equal sets give equal parts
        for b in range(a):
            if terms[a] & band and terms[b] & band:
                same = terms[a] & band == terms[b] & band
                assert (found[a] == found[b]) == same


def test_archives_equal_a_plain_version(spark, tmp_out):
    payloads = [rng.choice(["", "short", "long " * 30, "é" * 50, "x" * 99, "x" * 100, prose(40)]) for _ in range(120)] + [None, "y" * 3_000_000]
    pages = spark.createDataFrame([(i * 7 % 1000, f"http://h/{i}", p) for i, p in enumerate(payloads)], "page_id long, url string, html string")
    pages.write.parquet(f"{tmp_out}/pages.parquet")
    first = {}
    for page, _, html in sorted(map(tuple, pages.collect())):
        first.setdefault(html or "", page)
    want = set()
    for page, _, html in map(tuple, pages.collect()):
        data = (html or "").encode()
        again = len(data) >= 100 and first[html] != page
        want.add((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", first[html] if again else None))
    assert set(map(tuple, queries.archive_round_trip(spark, tmp_out).collect())) == want


def test_pipeline_on_a_small_corpus(spark, tmp_out):
    """Made-up documents of known fate: good ones, junk, a near copy, a benchmark item, and nothing at all."""
    good = [prose(150) for _ in range(60)]
    junk = [" ".join(rng.choices(["$$$", "buy", "now", "###", "9999"], k=120)) for _ in range(60)]
    item = prose(40)
    texts = good + junk + [edited(good[0], 2), good[1], f"{prose(80)} {item} {prose(80)}"]
    docs = docs_of(spark, texts).select("*", F.lit("en").alias("lang"), F.lit("s").alias("source"), F.length("text").cast("long").alias("n_chars"),
                                        F.lit(7).alias("_quality"), F.lit("x").alias("_Language"), F.lit(None).cast("int").alias("_overlaps"))
    docs.write.parquet(f"{tmp_out}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "doc_id long, quality int").write.parquet(f"{tmp_out}/labels.parquet")
    docs_of(spark, [item], "item_id long, text string").write.parquet(f"{tmp_out}/benchmark.parquet")
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, tmp_out).collect()}
    assert set(rows) == set(range(60))
    assert all((r.text, r._quality, r._Language, r._overlaps) == (texts[i], 7, "x", None) for i, r in rows.items())
    tokenizer = load(read_definition(None, BYTE_BPE))
    assert all(r.token_ids == tokenizer.encode(texts[i], add_special_tokens=False).ids for i, r in rows.items())
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), tmp_out).count() == 0
