"""Text quality with a factorisation machine.

The inputs of a document are its hashed words, statistics of its structure, and
numeric metadata columns.  The machine weighs each input and each pair of inputs,
the latter through short factor vectors, so that all pairs cost linear time:

    sum over i<j of <v_i, v_j> x_i x_j  =  1/2 * sum over f of
        (sum over i of v_if x_i)^2  -  sum over i of (v_if x_i)^2
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.words import word_hashes

WORD_BUCKETS = 4096
#: Kinds of byte: 0 other, 1 upper case, 2 digit, 3 sign, 4 space, 5 line end.
_KIND = np.zeros(256, np.uint8)
_KIND[33:127] = 3
_KIND[ord("A"):ord("Z") + 1], _KIND[ord("a"):ord("z") + 1], _KIND[ord("0"):ord("9") + 1] = 1, 0, 2
_KIND[ord(" ")], _KIND[ord("\n")] = 4, 5


def _structure(text: str, words: np.ndarray) -> list[float]:
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    kinds = np.bincount(_KIND[data], minlength=6) / max(len(data), 1)
    lines = text.split("\n")
    return [np.log1p(len(data)), *kinds[1:5], len(data) / (len(words) + 1),
            len(np.unique(words)) / max(len(words), 1), 1 - len(set(lines)) / len(lines), np.log1p(len(lines))]


def features(text: str | None, metadata: list[float]) -> np.ndarray:
    """Word shares of unit length, then structure and metadata as they are."""
    words = word_hashes(text)
    counts = np.bincount((words >> np.uint64(20)).astype(np.int64) % WORD_BUCKETS, minlength=WORD_BUCKETS)
    counts = counts / max(np.sqrt(np.square(counts).sum()), 1)
    return np.concatenate([counts, _structure(text or "", words), metadata]).astype(np.float32)


@dataclass(frozen=True)
class FactorisationMachine:
    bias: float
    weights: np.ndarray  # an input each
    factors: np.ndarray  # inputs x factors
    centre: np.ndarray  # of the inputs after the words
    spread: np.ndarray

    def scaled(self, x: np.ndarray) -> np.ndarray:
        rest = np.clip((x[:, WORD_BUCKETS:] - self.centre) / self.spread, -4, 4)
        return np.hstack([x[:, :WORD_BUCKETS], rest])

    def margin(self, x: np.ndarray) -> np.ndarray:
        pairs = np.square(x @ self.factors).sum(1) - np.square(x) @ np.square(self.factors).sum(1)
        return self.bias + x @ self.weights + pairs / 2

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(self.scaled(x)), -30, 30)))


def train(x: np.ndarray, y: np.ndarray, factors: int = 8, epochs: int = 30, batch: int = 256,
          rate: float = 0.01, decay: float = 1e-4, seed: int = 7) -> FactorisationMachine:
    """Fits by Adam steps on the logistic loss.  Without rows every score is 0.5."""
    rng, n = np.random.default_rng(seed), x.shape[1]
    rest = x[:, WORD_BUCKETS:] if len(x) else np.zeros((1, n - WORD_BUCKETS))
    fm = FactorisationMachine(0.0, np.zeros(n), rng.normal(0, 0.01 if len(x) else 0, (n, factors)), rest.mean(0), rest.std(0) + 1e-3)
    x = fm.scaled(x)
    params = [np.zeros(1), fm.weights, fm.factors]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(epochs if len(x) else 0):
        order = rng.permutation(len(x))
        for at in range(0, len(x), batch):
            rows = order[at:at + batch]
            b, step = x[rows], step + 1
            now = FactorisationMachine(params[0][0], params[1], params[2], fm.centre, fm.spread)
            off = (1 / (1 + np.exp(-np.clip(now.margin(b), -30, 30))) - y[rows]) / len(rows)
            pairs = b.T @ (off[:, None] * (b @ params[2])) - (np.square(b).T @ off)[:, None] * params[2]
            for i, slope in enumerate((np.array([off.sum()]), b.T @ off + decay * params[1], pairs + decay * params[2])):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope ** 2
                params[i] = params[i] - rate * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return FactorisationMachine(float(params[0][0]), params[1], params[2], fm.centre, fm.spread)


def _numbers(metadata: list[str]):
    """Metadata as one array column on a logarithmic scale; null counts as 0."""
    return F.array(*[F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))) for c in metadata]) \
        if metadata else F.array().cast("array<double>")


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", metadata: list[str] | None = None,
        max_rows: int = 3000) -> FactorisationMachine:
    """Learns ``label`` (0 or 1) of ``labels`` from the texts of ``docs``, joined by doc_id.

    At most ``max_rows`` labelled documents are used, chosen by a hash of their
    id; their inputs, not their texts, come to the driver.  Null labels and
    labels without a document are left out.
    """
    metadata = metadata or []

    @F.arrow_udf("binary")
    def inputs(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py(), m.as_py()).tobytes() for t, m in zip(texts, numbers)], pa.binary())

    chosen = (labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("_label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "_label").limit(max_rows))
    rows = (docs.select("doc_id", F.col("text"), _numbers(metadata).alias("_numbers"))
            .join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "_label", inputs("text", "_numbers").alias("x")).collect())
    rows.sort(key=lambda r: (r.doc_id, r.x))
    n = len(features("", [0.0] * len(metadata)))
    y = np.array([float(r._label) for r in rows])
    x = np.frombuffer(b"".join(r.x for r in rows), np.float32).reshape(len(rows), n)
    del rows  # their inputs are in x
    return train(x, y)


def add_scores(docs: DataFrame, model: FactorisationMachine, metadata: list[str] | None = None,
               name: str = "score") -> DataFrame:
    """Adds ``name`` (double, 0 to 1): how likely the whole text has label 1.

    Null texts score as empty ones; an existing column ``name`` is replaced.
    ``metadata`` must name the columns the model was fitted with.
    """
    @F.arrow_udf("double")
    def score(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(texts), 256):
            rows = zip(texts[at:at + 256], numbers[at:at + 256])
            out.append(model.score(np.stack([features(t.as_py(), m.as_py()) for t, m in rows])))
        return pa.array(np.concatenate(out) if out else [], pa.float64())

    return docs.withColumn(name, score(F.col("text"), _numbers(metadata or [])))
