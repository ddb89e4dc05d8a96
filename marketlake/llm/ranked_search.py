"""Ranks all documents for many queries at once.

Queries have many words in common, so the sums that make up their scores have
common parts.  Pairs of terms that stand together in several queries become a
node; so do pairs of nodes, until nothing is shared.  For each document every node
is summed once, from the two below it, and queries add up the nodes left to them.

Queries are taken in blocks of bounded size.  For each block the documents are read
once, and their counts of the block's terms are stored; document frequencies and
scores both come from those.  A task keeps only the best documents of each query.

The score is a form of BM25 in whole numbers, so it doesn't depend on the order of
sums.  With N documents that have terms, L terms in all, and n in the document:

    weight of a term    floor(1000 ln((2 N + 2) / (2 df + 1))), df documents hold it
    score               sum of weight * (10^9 tf div (1000 tf + 20 m)), m = 50 + 50 n N div L
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.files import stored
from marketlake.llm.words import plain_words
from marketlake.workspace import new_folder

#: Terms of a block of queries, each query's counted apart.
BLOCK_TERMS = 100_000
_COUNTS = pa.struct([("n", pa.int64()), ("term", pa.list_(pa.int32())), ("tf", pa.list_(pa.int32()))])
_FOUND = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])


class SharedSums:
    """Sums over sets of terms, each common part worked out once."""

    def __init__(self, sets: list[set[int]], terms: int):
        held = Counter(t for s in sets for t in s)
        rows = [sorted(s, key=lambda t: (-held[t], t)) for s in sets]  # common terms side by side
        self.levels, self.nodes = [], terms
        while True:
            pairs = Counter(p for row in rows for p in zip(row, row[1:]))
            node = {p: self.nodes + k for k, p in enumerate(p for p, n in pairs.items() if n > 1)}
            if not node:
                break
            self.levels.append(np.array(list(node)).T)
            self.nodes += len(node)
            rows = [self._joined(row, node) for row in rows]
        self.parts = np.array([t for row in rows for t in row], np.int64)
        self.starts = np.cumsum([0] + [len(row) for row in rows[:-1]])

    @staticmethod
    def _joined(row: list[int], node: dict[tuple[int, int], int]) -> list[int]:
        out, k = [], 0
        while k < len(row):
            both = node.get((row[k], row[k + 1])) if k + 1 < len(row) else None
            out.append(row[k] if both is None else both)
            k += 1 if both is None else 2
        return out

    def __call__(self, terms: np.ndarray) -> np.ndarray:
        """A row of sums per set from a row of values per term."""
        sums = np.empty((self.nodes, terms.shape[1]), np.int64)
        sums[:len(terms)] = terms
        low = len(terms)
        for left, right in self.levels:
            np.add(sums[left], sums[right], out=sums[low:low + len(left)])
            low += len(left)
        return np.add.reduceat(sums[self.parts], self.starts, axis=0)


class Best:
    """The ``top`` best (score, doc_id) of each query among those shown so far."""

    def __init__(self, queries: int, top: int):
        self.top, self.least = top, np.ones(queries, np.int64)
        self.found = [np.zeros(0, np.int64)] * 3
        self.waiting: list[tuple] = []

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        query, doc = np.nonzero(scores >= self.least[:, None])
        self.waiting.append((query, doc_ids[doc], scores[query, doc]))
        if sum(len(w[0]) for w in self.waiting) > 4 * self.top * len(self.least):
            self.settle()

    def settle(self) -> list[np.ndarray]:
        """Queries, documents and scores, best first."""
        query, doc, score = (np.concatenate(x) for x in zip(self.found, *self.waiting))
        order = np.lexsort((doc, -score, query))
        nth = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order, last = order[nth < self.top], order[nth == self.top - 1]
        self.least[query[last]] = score[last]
        self.found, self.waiting = [query[order], doc[order], score[order]], []
        return self.found


def _blocks(queries: DataFrame) -> Iterator[list[tuple[int, set[bytes]]]]:
    block, size = [], 0
    rows = queries.where("item_id is not null").groupBy("item_id").agg(F.concat_ws(" ", F.collect_set("text")).alias("text"))
    for r in rows.toLocalIterator():
        terms = set(plain_words(r.text.encode()))
        if block and size + len(terms) > BLOCK_TERMS:
            yield block
            block, size = [], 0
        if terms:
            block.append((r.item_id, terms))
            size += len(terms)
    if block:
        yield block


def _term_counts(known: dict[bytes, int]):
    @F.arrow_udf("struct<n:long,term:array<int>,tf:array<int>>")
    def counts(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts:
            words = plain_words((t.as_py() or "").encode())
            found = np.fromiter(map(known.get, words, repeat(-1)), np.int32, len(words))
            term, tf = np.unique(found[found >= 0], return_counts=True)
            out.append({"n": len(words), "term": term, "tf": tf})
        return pa.array(out, _COUNTS)

    return counts


def _scorer(item_ids: list[int], sums: SharedSums, weights: np.ndarray, documents: int, length: int, top: int):
    many = max(1, 4_000_000 // (sums.nodes + len(sums.parts)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(item_ids), top)
        for batch in batches:
            for low in range(0, len(batch), many):
                rows = batch.slice(low, many)
                doc_ids, n = rows["doc_id"].to_numpy(), rows["n"].to_numpy()
                term, tf = (rows[c].flatten().to_numpy().astype(np.int64) for c in ("term", "tf"))
                doc = np.repeat(np.arange(len(rows)), rows["term"].value_lengths().to_numpy())
                m = 50 + 50 * n * documents // length
                values = np.zeros((len(weights), len(rows)), np.int64)
                values[term, doc] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * m[doc]))
                best.add(sums(values), doc_ids)
        query, doc, score = best.settle()
        yield pa.RecordBatch.from_arrays([pa.array(np.array(item_ids, np.int64)[query]), pa.array(doc), pa.array(score)], schema=_FOUND)

    return search


def search(docs: DataFrame, queries: DataFrame, top: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` best documents of each query.

    ``docs`` has doc_id and text, ``queries`` item_id and text.  Only documents with
    a score above 0 are ranked, equal ones by doc_id.  Texts without terms count for
    nothing.  Queries that repeat an item_id are taken together.  Rows without an id
    are left out, and repeated documents are ranked beside each other.
    """
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "ranked_search")
    docs, found = docs.where(F.col("doc_id").isNotNull()), spark.createDataFrame([], "item_id long, doc_id long, score long")
    for k, block in enumerate(_blocks(queries)):
        known = {t: i for i, t in enumerate(sorted(set().union(*(terms for _, terms in block))))}
        counts = docs.select(F.col("doc_id").cast("long"), _term_counts(known)("text").alias("counts")).select("doc_id", "counts.*")
        counts = stored(counts, f"{folder}/counts-{k}").where("n > 0")
        documents, length = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).head()
        weights = np.full(len(known), math.floor(1000 * math.log(2 * documents + 2)))
        for term, df in counts.select(F.explode("term").alias("term")).groupBy("term").count().toLocalIterator():
            weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
        sums = SharedSums([{known[t] for t in terms} for _, terms in block], len(known))
        task = _scorer([item_id for item_id, _ in block], sums, weights, documents, length, top)
        found = found.union(stored(counts.where("size(term) > 0").mapInArrow(task, found.schema), f"{folder}/found-{k}"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
