"""Feature scaling with Spark ML transformers."""

from __future__ import annotations

from pyspark.ml.feature import MinMaxScaler, Normalizer, VectorAssembler
from pyspark.sql import DataFrame


def scale_features(df: DataFrame, cols: list[str], method: str = "minmax",
                   out: str = "scaled") -> DataFrame:
    """Assemble ``cols`` into a vector and scale it.

    ``minmax`` rescales each column to [0, 1] over all rows; ``l1`` and
    ``linf`` divide each row by its L1 or L-infinity norm.
    """
    vec = VectorAssembler(inputCols=cols, outputCol="_features").transform(df)
    if method == "minmax":
        model = MinMaxScaler(inputCol="_features", outputCol=out).fit(vec)
        return model.transform(vec).drop("_features")
    p = {"l1": 1.0, "linf": float("inf")}[method]
    return Normalizer(inputCol="_features", outputCol=out, p=p).transform(vec).drop("_features")
