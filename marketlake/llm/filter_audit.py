"""How quality filters share the documents that they remove.

A document may fail several filters, so what a filter removes depends on those
before it.  Each document gets one bit per filter that it fails, and only the
counts of equal bit combinations (32 per part) are worked out for all orders.

Filters, by the texts that fail:

A   under 100 words (words stand between ASCII white space)
B   distinct words are under 80 % of all words
C   capital letters A-Z are over 10 % of the characters
D   holds one of # $ % & * |
E   a smaller doc_id has the identical text
"""

from __future__ import annotations

from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from marketlake.llm.files import stored
from marketlake.workspace import new_folder

FILTERS = "ABCDE"
CAPITALS, SIGNS = bytes(range(65, 91)), b"#$%&*|"
#: Copies of one text that are looked up together; larger groups are cut into parts.
GROUP = 4096


@F.arrow_udf(IntegerType())
def _failed(texts: pa.Array) -> pa.Array:
    """Bits of the filters A to D that each text fails."""
    out = []
    for t in texts:
        text = t.as_py()
        raw = text.encode()
        words = raw.split()
        out.append((len(words) < 100) + 2 * (100 * len(set(words)) < 80 * len(words))
                   + 4 * (100 * (len(raw) - len(raw.translate(None, CAPITALS))) > 10 * len(text))
                   + 8 * (len(raw.translate(None, SIGNS)) < len(raw)))
    return pa.array(out, pa.int32())


def later_copies(texts: DataFrame, hashes: DataFrame) -> DataFrame:
    """(doc_id, hash) of the texts that a smaller doc_id has too.

    ``texts`` has doc_id, hash and text, ``hashes`` the hash of each row.  Only texts
    whose hash repeats are moved and compared.
    """
    parts = F.ceil(F.col("n") / GROUP)
    repeated = hashes.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash", parts.alias("parts"))
    # written, so that Spark knows its size when it chooses the join
    repeated = stored(repeated, new_folder(texts.sparkSession, "filter_audit/repeated"))
    copies = texts.join(repeated, "hash").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
    first = (copies.groupBy("hash", "text", "parts").agg(F.min("doc_id").alias("first_id"))
             .select("hash", "text", "first_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")))
    a, b = copies.alias("a"), first.alias("b")
    same = (F.col("a.hash") == F.col("b.hash")) & (F.col("a.part") == F.col("b.part")) & (F.col("a.text") == F.col("b.text"))
    return a.join(b, same & (F.col("b.first_id") < F.col("a.doc_id")), "left_semi").select("doc_id", "hash").distinct()


def failures(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failed, n): the filters that documents fail, as bits, A being 1 and E 16.

    ``docs`` has doc_id, text and part.  Null texts count as empty.  Rows that repeat
    doc_id and text give one row with their number ``n`` and the largest part.
    """
    docs = docs.select("doc_id", F.coalesce("part", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("hash", F.xxhash64("text"))
    rows = stored(docs.select("doc_id", "hash", "part", _failed("text").alias("failed"), F.lit(1).alias("n")),
                  new_folder(docs.sparkSession, "filter_audit/rows"))
    copies = later_copies(docs.select("doc_id", "hash", "text"), rows.select("hash"))
    marks = copies.select("doc_id", "hash", F.lit(None).cast("string").alias("part"), F.lit(16).alias("failed"), F.lit(0).alias("n"))
    return (rows.union(marks).groupBy("doc_id", "hash")
            .agg(F.max("part").alias("part"), F.bit_or("failed").alias("failed"), F.sum("n").alias("n")).drop("hash"))


def _orders() -> list:
    """A struct for each step of each order: its filter's bit and those of the filters before it."""
    bit = {f: 1 << k for k, f in enumerate(FILTERS)}
    return [F.struct(F.lit("".join(order)).alias("filter_order"), F.lit(k + 1).alias("step"), F.lit(bit[f]).alias("bit"),
                     F.lit(sum(bit[g] for g in order[:k])).alias("before"))
            for order in permutations(FILTERS) for k, f in enumerate(order)]


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A row for each part of ``docs``, order of the filters and step, with counts of documents.

    kept            pass this filter and all before it
    removed         fail this filter first
    redundant       fail it, but are removed before
    unique_fails    fail no other filter
    good_lost, toxic_lost   removed here though labelled of good quality; removed here and labelled toxic
    shapley         removed by this filter, summed over all orders

    ``labels`` has doc_id, quality and toxic; if it repeats a doc_id, the largest values count.
    """
    labels = labels.groupBy("doc_id").agg(*[F.max((F.col(c) == 1).cast("int")).alias(c) for c in ("quality", "toxic")])
    combined = (failures(docs).join(labels, "doc_id", "left").groupBy("part", "failed")
                .agg(F.sum("n").alias("n"), *[F.sum(F.col("n") * F.coalesce(c, F.lit(0))).alias(c) for c in ("quality", "toxic")]))
    fails, earlier = F.col("failed").bitwiseAND(F.col("bit")) > 0, F.col("failed").bitwiseAND(F.col("before")) > 0

    def count(which, what="n"):
        return F.sum(F.when(which, F.col(what)).otherwise(0))

    return (combined.select("*", F.inline(F.array(*_orders()))).groupBy("part", "filter_order", "step", "bit")
            .agg(count(~fails & ~earlier).alias("kept"), count(fails & ~earlier).alias("removed"),
                 count(fails & earlier).alias("redundant"), count(F.col("failed") == F.col("bit")).alias("unique_fails"),
                 count(fails & ~earlier, "quality").alias("good_lost"), count(fails & ~earlier, "toxic").alias("toxic_lost"))
            .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "bit"))).drop("bit"))
