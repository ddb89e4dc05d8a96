"""Files of a shared folder: opening them from tasks, and tables between steps."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import DataFrame


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it that a Hadoop-style URI or a path names."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", uri))


def stored(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` and reads it back, so that later steps neither repeat nor lose it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
