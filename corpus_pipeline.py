"""From raw documents to token ids of a clean training corpus.

Five stages run in order.  Each takes (spark, docs, root), where ``root`` holds
the tables, and returns the documents that it keeps with their columns as they
were; the last one adds the token ids.  Each result is written and read again, so
that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import bpe_automaton, decontamination, language_id, near_duplicates, quality
from marketlake.llm.files import stored
from marketlake.workspace import new_folder


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, longer if the documents already have a column of that name."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that a model of the quality labels scores below 0.5."""
    model = quality.fit(docs, spark.read.parquet(f"{root}/labels.parquet"), metadata=["n_chars"])
    score = _unused(docs, "_quality")
    return quality.add_scores(docs, model, ["n_chars"], score).where(F.col(score) >= 0.5).select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents without letters and those that fit two languages alike.

    Keeps all if no document tells its language, since nothing can be learned then.
    """
    dictionaries = language_id.fit(docs)
    if not dictionaries:
        return docs
    language = _unused(docs, "_language")
    return (docs.withColumn(language, language_id.identify(F.col("text"), dictionaries))
            .where(~F.col(language)["rejected"]).select(*docs.columns))


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one row of each class of near copies, with the smallest doc_id if any has one."""
    # written, since a row's number may change when the rows are read anew
    rows = stored(docs.select(F.monotonically_increasing_id().alias("_row"), F.struct(*docs.columns).alias("doc")), new_folder(spark, "one_copy"))
    classes = near_duplicates.near_duplicate_classes(rows.select(F.col("_row").alias("doc_id"), "doc.text")).withColumnRenamed("doc_id", "_row")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    kept = (rows.select("_row", "doc.doc_id").join(classes, "_row")
            .groupBy("class_id").agg(F.min(order)["_row"].alias("_row")))
    return rows.join(kept, "_row", "left_semi").select("doc.*")


def keep_clean_of_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold a benchmark item, whole or edited."""
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    overlaps = _unused(docs, "_overlaps")
    return decontamination.add_overlaps(docs, benchmark, overlaps).where(F.size(overlaps) == 0).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Adds ``token_ids``, the byte-level BPE ids of the whole text."""
    return bpe_automaton.encode(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_copy),
    ("benchmark decontamination", keep_clean_of_benchmark),
    ("BPE encoding", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the table documents."""
    docs, folder = spark.read.parquet(f"{root}/documents.parquet"), new_folder(spark, "corpus_pipeline")
    for n, (_, stage) in enumerate(STAGES):
        kept = stage(spark, docs, root)
        kept.write.parquet(f"{folder}/{n}")
        docs = spark.read.schema(kept.schema).parquet(f"{folder}/{n}")
    return docs
