"""Near-duplicate documents by weighted MinHash (BagMinHash) and banding.

A document is the bag of its five-word runs, and two documents are near copies
if their bags overlap by 0.8 or more (weighted Jaccard: common runs over all
runs, with repeats).

Signatures follow Ertl, "BagMinHash" (KDD 2018).  Every run owns Poisson
processes over the discretised weight axis, in intervals that double in length:
[0, 1), [1, 2), [2, 4), ...  A point hits one part of the signature at some time,
and counts if it lies below the run's weight; each part keeps its earliest hit.
The chance that two documents share a part is exactly their overlap.  Points come
in order of time, so a document is done once its latest part precedes the next.

Groups of copies cost little: equal texts are one class from the start, and in a
large bucket of a band documents are first compared with two leaders only.  Links
join into classes.  Where a large bucket still holds several classes, all documents
outside its largest one are then compared with the whole bucket, block by block, so
no link is lost.  That last step grows with (documents outside) x (bucket).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from marketlake.llm.files import stored
from marketlake.llm.words import mix, shingles, word_hashes
from marketlake.operators.graph import connected_components
from marketlake.workspace import new_folder

RUN_WORDS = 5
BANDS, ROWS = 25, 5
#: Buckets of up to this many documents are compared pair by pair.
SMALL_BUCKET = 8
#: Documents of a block, where a large bucket is compared block by block.
BLOCK = 2048


def bag(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of a text and how often each occurs."""
    return np.unique(shingles(word_hashes(text), RUN_WORDS), return_counts=True)


def signatures(bags: list[tuple[np.ndarray, np.ndarray]], parts: int = BANDS * ROWS) -> np.ndarray:
    """A row of ``parts`` hit times per bag; infinite for an empty bag."""
    doc = np.repeat(np.arange(len(bags)), [len(b[0]) for b in bags])
    run, weight = (np.concatenate([b[k] for b in bags]) if bags else np.zeros(0) for k in (0, 1))
    levels = np.ceil(np.log2(np.maximum(weight, 1))).astype(np.int64) + 1  # intervals that start below the weight
    doc, run, weight = (np.repeat(x, levels) for x in (doc, run, weight))
    level = np.arange(len(doc)) - np.repeat(np.cumsum(levels) - levels, levels)
    length = np.where(level > 1, 2.0 ** (level - 1), 1.0)
    start = np.where(level > 0, length, 0.0)
    state, time = mix(run.astype(np.uint64) + mix(level.astype(np.uint64))), np.zeros(len(doc))
    first = np.full((len(bags), parts), np.inf)
    while len(doc):
        state = state + np.uint64(0x9E3779B97F4A7C15)
        a, b = mix(state), mix(state ^ np.uint64(0xD1B54A32D192ED03))
        time = time - np.log(((a >> np.uint64(11)) + 1.0) * 2.0 ** -53) / length
        place = start + (b >> np.uint64(40)) * 2.0 ** -24 * length
        hit = place < weight
        part = ((b & np.uint64(0xFFFFFFFF)) * np.uint64(parts)) >> np.uint64(32)
        np.minimum.at(first.reshape(-1), doc[hit] * parts + part[hit].astype(np.int64), time[hit])
        going = time < first.max(1)[doc]
        doc, weight, length, start, state, time = (x[going] for x in (doc, weight, length, start, state, time))
    return first


def band_keys(first: np.ndarray) -> np.ndarray:
    """A 64-bit key per band from the parts of the signature in it."""
    parts = first.astype(np.float32).view(np.uint32).astype(np.uint64).reshape(len(first), BANDS, ROWS)
    keys = np.broadcast_to(mix(np.arange(1, BANDS + 1, dtype=np.uint64)), parts.shape[:2])
    for k in range(ROWS):
        keys = mix(keys ^ parts[:, :, k]) + np.uint64(k)
    return keys


def _bands_of(bags: list[tuple[np.ndarray, np.ndarray]]) -> list:
    out: list = [[]] * len(bags)
    order = sorted((i for i, b in enumerate(bags) if len(b[0])), key=lambda i: len(bags[i][0]))
    while order:  # texts of like length together, about 200,000 runs at once
        many = max(1, min(2000, 200_000 // len(bags[order[-1]][0])))
        now, order = order[-many:], order[:-many]
        for i, keys in zip(now, band_keys(signatures([bags[i] for i in now])).view(np.int64)):
            out[i] = keys
    return out


@F.arrow_udf(StructType().add("size", IntegerType()).add("keys", ArrayType(LongType())))
def _bands(texts: pa.Array) -> pa.Array:
    """The number of runs, with repeats, and the keys of all bands."""
    out = []
    for low in range(0, len(texts), 1000):  # so that few bags are held at once
        bags = [bag(t.as_py()) for t in texts[low:low + 1000]]
        out += [{"size": int(count.sum()), "keys": keys} for (_, count), keys in zip(bags, _bands_of(bags))]
    return pa.array(out, pa.struct([("size", pa.int32()), ("keys", pa.list_(pa.int64()))]))


@F.arrow_udf(ArrayType(IntegerType()))
def _runs(texts: pa.Array) -> pa.Array:
    """The bag as a set: the k-th occurrence of a run is an element of its own."""
    out = []
    for t in texts:
        run, count = bag(t.as_py())
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        out.append((mix(np.repeat(run, count) + nth.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32).view(np.int32))
    return pa.array(out, pa.list_(pa.int32()))


def _shared_buckets(texts: DataFrame) -> DataFrame:
    """(id, size, key, leaders, n): the places of texts in buckets with others."""
    spark = texts.sparkSession
    buckets = texts.select("id", "size", F.explode("keys").alias("key"))  # keys of different bands differ
    member = F.struct("id", "size")
    leaders = (buckets.groupBy("key").agg(F.min(member).alias("first"), F.min_by(member, F.xxhash64("id", "key")).alias("other"),
                                          F.count(F.lit(1)).alias("n")).where("n > 1")
               .select("key", "n", F.array("first", "other").alias("leaders")))
    # written, so that Spark knows their size and splits hot keys in the join
    leaders = stored(leaders, new_folder(spark, "near_duplicates/leaders"))
    return stored(buckets.join(leaders, "key"), new_folder(spark, "near_duplicates/shared"))


def _candidates(shared: DataFrame, min_overlap: float) -> DataFrame:
    """Pairs (a, b) to compare: with the leaders of each bucket, and all of a small one.

    An overlap can't exceed the smaller bag over the larger, which rules out many pairs.
    """
    member = F.struct("id", "size")
    small = (shared.where(F.col("n").between(3, SMALL_BUCKET)).groupBy("key").agg(F.collect_list(member).alias("all"))
             .select(F.explode("all").alias("x"), "all").select("x", F.explode("all").alias("y")))
    return (shared.select(member.alias("x"), F.explode("leaders").alias("y")).union(small).where("x.id < y.id or x.id > y.id")
            .where(F.least("x.size", "y.size") >= min_overlap * F.greatest("x.size", "y.size"))
            .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())


def _links_in_block(min_overlap: float):
    """Pairs of classes with a near copy in common, from the documents that ask and those that are held."""
    def links(block: pa.Table) -> pa.Table:
        asks, classes = block["asks"].to_numpy(), block["class_id"].to_numpy()
        sizes = np.array([len(r.values) for r in block["runs"]])
        _, runs = np.unique(np.concatenate([r.values.to_numpy() for r in block["runs"]]), return_inverse=True)
        rows = np.split(runs, np.cumsum(sizes)[:-1])
        held = np.flatnonzero(~asks)
        found = set()
        if len(held):
            all_held, starts = np.concatenate([rows[k] for k in held]), np.cumsum(sizes[held]) - sizes[held]
            known = np.zeros(len(runs), np.int64)
            for k in np.flatnonzero(asks):
                known[rows[k]] = 1
                common = np.add.reduceat(known[all_held], starts)
                known[rows[k]] = 0
                near = common >= min_overlap * (sizes[k] + sizes[held] - common)
                found |= {(int(classes[k]), int(c)) for c in np.unique(classes[held[near]]) if c != classes[k]}
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return links


def _links_between_classes(shared: DataFrame, classes: DataFrame, runs: DataFrame, min_overlap: float) -> DataFrame:
    """Pairs (a, b) of classes that the leaders of large buckets left apart."""
    met = shared.where(F.col("n") > SMALL_BUCKET).select("key", "id", "n").join(classes, "id")
    mixed = (met.groupBy("key", "class_id").agg(F.count(F.lit(1)).alias("here"), F.first("n").alias("n"))
             .groupBy("key").agg(F.max(F.struct("here", "class_id")).alias("largest"), F.first("n").alias("n"))
             .where(F.col("n") > F.col("largest.here"))
             .select("key", F.col("largest.class_id").alias("largest"),
                     F.ceil((F.col("n") - F.col("largest.here")) / BLOCK).alias("ask_blocks"), F.ceil(F.col("n") / BLOCK).alias("held_blocks")))
    mixed = stored(mixed, new_folder(shared.sparkSession, "near_duplicates/mixed"))

    def places(asks: bool, ask_block, held_block):
        return F.struct(ask_block.alias("i"), held_block.alias("j"), F.lit(asks).alias("asks"))

    def own(blocks: str):
        return F.pmod(F.xxhash64("id"), F.col(blocks))

    asking = F.transform(F.sequence(F.lit(0).cast("long"), F.col("held_blocks") - 1), lambda j: places(True, own("ask_blocks"), j))
    held = F.transform(F.sequence(F.lit(0).cast("long"), F.col("ask_blocks") - 1), lambda i: places(False, i, own("held_blocks")))
    return (met.drop("n").join(mixed, "key").join(runs.withColumnRenamed("doc_id", "id"), "id")
            .select("key", "class_id", "runs", F.inline(F.when(F.col("class_id") != F.col("largest"), F.concat(asking, held)).otherwise(held)))
            .groupBy("key", "i", "j").applyInArrow(_links_in_block(min_overlap), "a long, b long").distinct())


def near_duplicate_classes(docs: DataFrame, min_overlap: float = 0.8) -> DataFrame:
    """(doc_id, class_id): the smallest doc_id among each document's near copies.

    ``docs`` has doc_id (long) and text.  Null texts count as empty, equal texts
    share a class, and texts without words join nothing else.  Rows without a
    doc_id are left out; rows that repeat one give one row.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", text.alias("text"))
    folder = new_folder(docs.sparkSession, "near_duplicates")

    signed = stored(docs.select("doc_id", F.md5("text").alias("digest"), _bands("text").alias("bands")), f"{folder}/signed")
    texts = stored(signed.groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"))
                   .select("digest", "id", "bands.*"), f"{folder}/texts")
    shared = _shared_buckets(texts)
    pairs = stored(_candidates(shared, min_overlap), f"{folder}/pairs")

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).union(shared.where(F.col("n") > SMALL_BUCKET).select("id"))
    wanted = stored(wanted.distinct(), f"{folder}/wanted")
    runs = stored(docs.join(wanted, "doc_id", "left_semi").select("doc_id", _runs("text").alias("runs")), f"{folder}/runs")
    common = F.size(F.array_intersect("x", "y"))
    links = (pairs.join(runs.select(F.col("doc_id").alias("a"), F.col("runs").alias("x")), "a")
             .join(runs.select(F.col("doc_id").alias("b"), F.col("runs").alias("y")), "b")
             .where(common >= min_overlap * (F.size("x") + F.size("y") - common)).select("a", "b"))
    linked = connected_components(texts.select("id"), stored(links, f"{folder}/links"))
    linked = stored(linked.withColumnRenamed("component", "class_id"), f"{folder}/linked")
    apart = stored(_links_between_classes(shared, linked, runs, min_overlap), f"{folder}/apart")
    joined = connected_components(apart.select(F.explode(F.array("a", "b")).alias("id")), apart).withColumnRenamed("id", "class_id")
    classes = (texts.select("digest", "id").join(linked, "id").join(joined, "class_id", "left")
               .select("digest", F.coalesce("component", "class_id").alias("class_id")))
    classes = stored(classes, f"{folder}/classes")
    return signed.select("doc_id", "digest").join(classes, "digest").groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
