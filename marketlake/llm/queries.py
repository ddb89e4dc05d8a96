"""Jobs over whole tables of documents, pages and chats: (spark, root) -> DataFrame."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import (
    bpe_automaton, decontamination, filter_audit, id_planes, language_id, license_scan, near_duplicates, quality, ranked_search,
    token_counts, warc)
from marketlake.workspace import new_folder


def reference_sql(name: str) -> str:
    """DuckDB SQL over the raw tables that returns the rows of the job ``name``."""
    return (Path(__file__).parent / f"{name}.sql").read_text()


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def token_count_report(spark: SparkSession, root: str, limit: int = 1024) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it passes the context limit."""
    docs = _read(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return token_counts.count_tokens(docs).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encodes every document, decodes the ids again and returns digests of both."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    return (bpe_automaton.encode(docs, name="ids")
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                    F.sha2(bpe_automaton.decode_ids(F.col("ids")), 256).alias("decoded_sha256")))


def _remainder(n: int):
    """Spreads documents over folds by their id."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document by a model that never saw the held-out fold."""
    docs = _read(spark, root, "documents").select("doc_id", "text", "n_chars")
    model = quality.fit(docs, _read(spark, root, "labels").where(_remainder(3) != 1), metadata=["n_chars"])
    return (quality.add_scores(docs, model, ["n_chars"])
            .select("doc_id", (_remainder(3) == 1).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document by dictionaries that never saw the held-out fold."""
    docs = _read(spark, root, "documents").select("doc_id", "text", "lang")
    dictionaries = language_id.fit(docs.where(_remainder(5) != 0))
    return (docs.select("doc_id", (_remainder(5) == 0).alias("held_out"),
                        language_id.identify(F.col("text"), dictionaries).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return near_duplicates.near_duplicate_classes(_read(spark, root, "documents"))


def benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or edited."""
    return decontamination.benchmark_overlaps(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents to binary id files and lists what the files hold."""
    folder = new_folder(spark, "token_files")
    id_planes.write_ids(_read(spark, root, "documents"), folder, end_id=2)
    return id_planes.read_index(spark, folder)


def archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Archives all web pages, reads the archives back and lists their records."""
    folder = new_folder(spark, "archives")
    warc.write_archives(_read(spark, root, "pages").select(F.col("page_id").alias("id"), "url", F.col("html").alias("payload")), folder)

    def page(urn: str):
        return F.regexp_extract(urn, "^urn:page:(.*)$", 1).cast("long")

    stored = F.coalesce(F.sha2("payload", 256), F.regexp_replace("payload_digest", "^sha256:", ""))
    return warc.read_archives(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes", stored.alias("payload_digest"), "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licences and rights notices of every document, and where its fixed phrases stand."""
    found = F.col("found.licenses")
    phrases = F.filter(found, lambda d: d["rule"] == "phrase")

    def labels(rows):
        return F.array_join(F.array_sort(F.array_distinct(rows["label"])), ",")

    return (_read(spark, root, "documents").select("doc_id", license_scan.licenses(F.col("text")).alias("found"))
            .select("doc_id", "found.n_words", F.size(phrases).cast("long").alias("n_base"),
                    F.array_min(phrases["first_word"]).alias("first_word"), F.array_max(phrases["first_word"]).alias("last_word"),
                    labels(phrases).alias("base_labels"), labels(found).alias("labels"),
                    F.coalesce(F.array_max(found["confidence"]), F.lit(0.0)).alias("score")))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The documents that fit each benchmark item best."""
    return ranked_search.search(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def filter_orders(spark: SparkSession, root: str) -> DataFrame:
    """What each quality filter removes per language, for every order of the filters."""
    return filter_audit.audit(_read(spark, root, "documents").withColumnRenamed("lang", "part"), _read(spark, root, "labels"))
