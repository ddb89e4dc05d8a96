"""Token counts and the BPE automaton against the tokenizers library and plain merging."""
import itertools

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from marketlake.llm import bpe_automaton, token_counts
from marketlake.llm.vocabulary import BYTE_BPE, ChunkMap, load, read_definition

TEXTS = [  # made up for the test
    None, "", " ", "\n", "plain words here.\nNext line", "two  spaces\n\n\nand\t tabs \n", "it's <|endoftext|> inside",
    "x<|endoftext|><|endoftext|> y ", "naïve café 東京 ١٢٣ 😀 é", "a\x1cb   wide\u0085next", "aaaaaaaaaaaaa" * 300, "!?" * 999 + " end",
    "word " * 20000, "Käse*** l'été, it's'll «ß» 12²½ª÷x 'tis §§§ weiß&&& \nöl%%%"]


def expected(texts):
    t = load(read_definition(None, BYTE_BPE))
    return [e.ids for e in t.encode_batch([x or "" for x in texts], add_special_tokens=False)]


def test_counts_and_ids_equal_the_library(spark):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens string")
    want = expected(TEXTS)
    got = token_counts.count_tokens(docs).orderBy("doc_id").collect()
    assert [r.n_tokens for r in got] == [len(w) for w in want]
    coded = bpe_automaton.encode(docs).withColumn("back", bpe_automaton.decode_ids(F.col("token_ids")))
    rows = coded.orderBy("doc_id").collect()
    assert [r.token_ids for r in rows] == want
    assert [r.back for r in rows] == [t or "" for t in TEXTS]


def test_a_word_is_worked_out_once_whatever_signs_follow():
    seen = []
    pieces = ChunkMap(lambda chunk: seen.append(chunk) or [chunk])("so käse käse*** käse, käse&&&")
    assert sum(pieces, []) == ["so", " käse", " käse", "***", " käse", ",", " käse", "&&&"]
    assert seen == ["so", " käse", "***", ",", "&&&"]


def test_decoding_broken_bytes_equals_the_library(spark):
    t = load(read_definition(None, BYTE_BPE))
    ids = [[i, j] for i, j in itertools.product((0, 127, 128, 187, 222, 240, 50256), repeat=2)]
    got = spark.createDataFrame([(i,) for i in ids], "ids array<int>").select(bpe_automaton.decode_ids(F.col("ids"))).collect()
    assert [r[0] for r in got] == [t.decode(i, skip_special_tokens=False) for i in ids]


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count_tokens(none).count() == bpe_automaton.encode(none).count() == 0


@settings(max_examples=150, deadline=None)
@given(st.text(max_size=60))
def test_chunked_counting_equals_whole_texts(text):
    d = read_definition(None, BYTE_BPE)
    n = len(load(d).encode(text, add_special_tokens=False).ids)
    assert sum(token_counts._counter(d, token_counts.whole_tokens(d))(text)) == n
    assert len(b"".join(bpe_automaton._encoder(d)(text))) == 4 * n


def plain_merging(word, merges):
    parts = list(word)
    for a, b in merges:
        i = 0
        while i < len(parts) - 1:
            if (parts[i], parts[i + 1]) == (a, b):
                parts[i:i + 2] = [a + b]
            i += 1
    return parts


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=14), st.text("abc", min_size=1, max_size=14))
def test_automaton_accepts_what_merging_gives(picks, word):
    tokens, merges = ["a", "b", "c"], []
    for i, j in picks:
        a, b = tokens[i % len(tokens)], tokens[j % len(tokens)]
        if a + b not in tokens:
            tokens.append(a + b)
            merges.append((a, b))
    auto = bpe_automaton.TokenAutomaton({t: i for i, t in enumerate(tokens)}, merges)
    assert [tokens[i] for i in auto.encode(word)] == plain_merging(word, merges)


def test_two_merges_for_one_token_are_refused():
    with pytest.raises(ValueError):
        bpe_automaton.TokenAutomaton({"a": 0, "aa": 1, "aaa": 2}, [("a", "a"), ("a", "aa"), ("aa", "a")])
