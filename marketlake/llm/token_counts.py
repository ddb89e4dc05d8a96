"""Token counts without encoding: most words are one token of the vocabulary.

Before the job starts, every vocabulary string is merged once to prove which of
them encode alone as a single token.  While counting, a pre-token found in that
set counts as one at once; only the others run through the merges.
"""

from __future__ import annotations

import functools

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.vocabulary import (
    BYTE_BPE, ChunkMap, byte_level_parts, load, read_definition, special_pattern, splitter)


@functools.lru_cache(maxsize=2)
def whole_tokens(definition: str) -> frozenset[str]:
    """The vocabulary strings that the merges turn into exactly their own token."""
    vocabulary, _, specials = byte_level_parts(definition)
    merge = load(definition).model.tokenize
    return frozenset(s for s, i in vocabulary.items()
                     if s not in specials and [t.id for t in merge(s)] == [i])


@functools.lru_cache(maxsize=2)
def _counter(definition: str, whole: frozenset[str]) -> ChunkMap:
    split, merge = splitter(definition), load(definition).model.tokenize
    specials = special_pattern(byte_level_parts(definition)[2])

    def count(chunk: str) -> int:
        parts = specials.split(chunk)  # every second part is a special string, one token
        return len(parts) // 2 + sum(1 if word in whole else len(merge(word))
                                     for part in parts[::2] for word in split(part))

    return ChunkMap(count)


def count_tokens(docs: DataFrame, text: str = "text", name: str = "n_tokens",
                 tokenizer: str | None = None) -> DataFrame:
    """Adds ``name`` (long): the number of tokens of the whole ``text``.

    ``tokenizer`` is the path of a byte-level BPE file.  Special strings inside
    a text count as their one token; nothing is added, cut or padded.  A null or
    empty text has 0 tokens, and an existing column ``name`` is replaced.
    """
    definition = read_definition(tokenizer, BYTE_BPE)
    whole = whole_tokens(definition)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counts = _counter(definition, whole)
        return pa.array([sum(counts(t.as_py() or "")) for t in texts], pa.int64())

    return docs.withColumn(name, count(F.col(text)))
