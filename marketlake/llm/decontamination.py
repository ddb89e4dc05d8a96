"""Finds benchmark items inside training documents, also edited ones.

Smith-Waterman alignment scores the words of a document against those of an item.
It costs too much for all pairs, so seeds come first: pairs of adjacent words, of
items and documents, are joined as tables.  Every point that an alignment loses can
part one pair of neighbours at most, so a text that is close enough shares a known
number of them with the item.  The commonest seeds of each item are left out, and
that number falls by as many.  Texts with fewer shared seeds can't reach the limit;
all others are aligned.

Documents send only those seeds that may belong to an item, by a table of bits of
fixed size, and equal texts are searched once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from marketlake.llm.files import stored
from marketlake.llm.words import shingles, word_hashes
from marketlake.workspace import new_folder

#: Items of fewer words count only where they stand word for word.
SHORT = 6
#: A part of an item counts by itself if it is about this many words long and hardly edited.
PART = 25
MATCH, LOSS, PART_LOSS = 2, 1, 4
PART_SCORE = int(0.9 * MATCH * PART)
#: Word pairs of a text that make up such a part, with room for pairs that repeat.
PART_SEEDS = 15
SLOT_BITS = 20
_FOUND = "array<struct<item_id:long,score:double,end_word:int>>"


def align(item: np.ndarray, text: np.ndarray, loss: int = LOSS) -> tuple[int, int]:
    """Best local alignment score of two word sequences, and where it ends in ``text``.

    A common word gains MATCH; one that differs, is missing or is too many costs ``loss``.
    A gap running along the text is a running maximum, so each item word is one
    pass over the whole row.
    """
    at = np.arange(len(text) + 1) * loss
    row, best = np.zeros(len(text) + 1, np.int64), (0, 0)
    for word in item:
        step = np.maximum(row - loss, 0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(text == word, MATCH, -loss))
        row = np.maximum.accumulate(step + at) - at
        top = int(row.argmax())
        best = max(best, (int(row[top]), top))
    return best


def _promising(item: np.ndarray, text: np.ndarray, least: float, loss: int) -> list[tuple[int, int]]:
    """Stretches [low, high) of a text outside which no alignment reaches ``least``.

    An alignment gains at most MATCH at each word of the item and loses at every other
    word, so it lies in a stretch whose sum of these reaches ``least``.
    """
    sums = np.concatenate([[0], np.cumsum(np.where(np.isin(text, item), MATCH, -loss))])
    most = np.maximum.accumulate(sums[::-1])[::-1][1:] - np.minimum.accumulate(sums)[:-1]  # of a stretch over each word
    edges = np.flatnonzero(np.diff(np.concatenate([[False], most >= least, [False]]).astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def best_alignment(item: np.ndarray, text: np.ndarray, least: float, loss: int = LOSS) -> tuple[int, int]:
    """The best alignment and its end if its score reaches ``least``, else (0, 0)."""
    found = [(score, low + end) for low, high in _promising(item, text, least, loss) for score, end in [align(item, text[low:high], loss)]]
    return max((f for f in found if f[0] >= least), default=(0, 0))


def overlap(item: np.ndarray, text: np.ndarray, min_score: float, known: np.ndarray | None = None) -> tuple[float, int] | None:
    """Share of a full copy's score and the last word, if the text holds the item or a long part of it.

    ``known`` are the sorted distinct words of the text, if they are at hand.
    """
    known = np.unique(text) if known is None else known
    if not len(known):
        return None
    full = MATCH * len(item)
    most = MATCH * np.count_nonzero(known[np.minimum(np.searchsorted(known, item), len(known) - 1)] == item)
    for least, loss in ((full if len(item) < SHORT else min_score * full, LOSS), (PART_SCORE, PART_LOSS)):
        if most >= least:
            score, end = best_alignment(item, text, least, loss)
            if score:
                return score / full, end
    return None


@F.arrow_udf(ArrayType(LongType()))
def _words(texts: pa.Array) -> pa.Array:
    return pa.array([word_hashes(t.as_py()).view(np.int64) for t in texts], pa.list_(pa.int64()))


@F.arrow_udf(ArrayType(LongType()))
def _pairs(rows: pa.Array) -> pa.Array:
    """Distinct seeds of a word sequence: pairs of neighbours, or its only word."""
    return pa.array([np.unique(shingles(r.values.to_numpy().view(np.uint64), 2)).view(np.int64) for r in rows], pa.list_(pa.int64()))


def _slot(seeds: np.ndarray) -> np.ndarray:
    return (seeds >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _seeds_in(text: Column, items: DataFrame) -> Column:
    """The distinct seeds of a text that may be seeds of an item."""
    slot = F.explode(F.transform("seeds", lambda s: F.shiftrightunsigned(s, 64 - SLOT_BITS)))
    wanted = np.zeros(2 ** SLOT_BITS, bool)  # at most this many slots come back
    wanted[[r[0] for r in items.select(slot).distinct().collect()]] = True
    bits, single = np.packbits(wanted), not items.where("size(words) = 1").isEmpty()

    @F.arrow_udf("array<long>")
    def seeds_in(texts: pa.Array) -> pa.Array:
        held, out = np.unpackbits(bits).astype(bool), []
        for t in texts:
            words = word_hashes(t.as_py())
            seeds = shingles(words, 2)
            if single:
                seeds = np.concatenate([seeds, shingles(words, 1)])
            out.append(np.unique(seeds[held[_slot(seeds)]]).view(np.int64))
        return pa.array(out, pa.list_(pa.int64()))

    return seeds_in(text)


def _candidates(texts: DataFrame, items: DataFrame, min_score: float, folder: str) -> DataFrame:
    """(digest, item): texts that share enough seeds with an item to be close to it."""
    known = items.select(F.explode("seeds").alias("seed")).distinct()
    held = texts.select("digest", F.explode(_seeds_in(F.col("text"), items)).alias("seed")).join(known, "seed")
    held = stored(held.distinct(), f"{folder}/seeds")
    n_words, n_seeds = F.size("words"), F.size("seeds")
    near = F.greatest(F.least(n_seeds - F.floor(MATCH * n_words * (1 - min_score) / LOSS + 1e-6), F.lit(PART_SEEDS)), F.lit(1))
    need = F.when(n_words < SHORT, n_seeds).otherwise(near)
    rarest_first = Window.partitionBy("item").orderBy("texts", "seed")
    seeds = (items.select("item", need.cast("int").alias("need"), n_seeds.alias("n_seeds"), F.explode("seeds").alias("seed"))
             .join(held.groupBy("seed").agg(F.count(F.lit(1)).alias("texts")), "seed")
             .withColumn("left_out", F.floor(F.col("need") / 2))
             .withColumn("nth", F.row_number().over(rarest_first) + F.col("n_seeds") - F.count(F.lit(1)).over(Window.partitionBy("item")))
             .where(F.col("nth") <= F.col("n_seeds") - F.col("left_out")).select("item", "seed", (F.col("need") - F.col("left_out")).alias("need")))
    return (held.join(stored(seeds, f"{folder}/rare_seeds"), "seed").groupBy("digest", "item")
            .agg(F.count(F.lit(1)).alias("shared"), F.first("need").alias("need")).where("shared >= need").select("digest", "item"))


def _overlaps(texts: DataFrame, benchmark: DataFrame, min_score: float) -> DataFrame:
    """(digest, found) for the distinct texts that hold an item."""
    folder = new_folder(texts.sparkSession, "decontamination")
    items = (benchmark.where(F.col("item_id").isNotNull())
             .select(F.monotonically_increasing_id().alias("item"), F.col("item_id").cast("long"), _words("text").alias("words"))
             .where(F.size("words") > 0))
    items = stored(stored(items, f"{folder}/words").withColumn("seeds", _pairs("words")), f"{folder}/items")
    near = (_candidates(texts, items, min_score, folder).join(items.select("item", "item_id", "words"), "item")
            .groupBy("digest").agg(F.collect_list(F.struct("item_id", "words")).alias("items")))

    @F.arrow_udf(_FOUND)
    def aligned(texts: pa.Array, items: pa.Array) -> pa.Array:
        out = []
        for t, near in zip(texts, items):
            words, rows = word_hashes(t.as_py()), []
            known = np.unique(words)
            for item in near:
                found = overlap(item["words"].values.to_numpy().view(np.uint64), words, min_score, known)
                if found:
                    rows.append({"item_id": item["item_id"].as_py(), "score": found[0], "end_word": found[1]})
            out.append(sorted(rows, key=lambda r: (r["item_id"], r["end_word"])))
        return pa.array(out, pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("end_word", pa.int32())])))

    return stored(texts.join(stored(near, f"{folder}/near"), "digest").dropDuplicates(["digest"])
                  .select("digest", aligned("text", "items").alias("found")), f"{folder}/found").where(F.size("found") > 0)


def add_overlaps(docs: DataFrame, benchmark: DataFrame, name: str = "overlaps", min_score: float = 0.6) -> DataFrame:
    """Adds ``name``: an array of (item_id, score, end_word), the items found in ``text``.

    ``score`` is the alignment score over that of a full copy, and ``end_word``
    the word of the document at which the best alignment ends.  An item is found
    if its score reaches ``min_score``, or if the text holds a hardly edited part of
    it of about PART words.  Items of fewer than SHORT words must be held word for word.
    Null and empty texts get an empty array; items without words or id match
    nothing.  An existing column ``name`` is replaced.
    """
    digest = F.md5(F.coalesce("text", F.lit("")))
    found = _overlaps(docs.select(digest.alias("digest"), "text"), benchmark, min_score)
    rows = docs.select(F.struct(*[c for c in docs.columns if c.lower() != name.lower()]).alias("doc"), digest.alias("digest"))
    return (rows.join(found, "digest", "left")
            .select("doc.*", F.coalesce("found", F.array().cast(_FOUND)).alias(name)))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.6) -> DataFrame:
    """(doc_id, item_id, score, end_word): a row for each item in each document."""
    docs = docs.select("doc_id", "text", F.md5(F.coalesce("text", F.lit(""))).alias("digest"))
    found = _overlaps(docs.select("digest", "text"), benchmark, min_score)
    return docs.select("doc_id", "digest").join(found, "digest").select("doc_id", F.inline("found"))
