"""Web archives (WARC 1.1): writing with SQL functions, reading as a data source.

Writing keeps one copy of each larger payload: the record with the smallest id is
a response, and later ones with the same payload are revisit records that refer
to it.  Reading plans a partition per file.  A record's headers are parsed first;
if a pushed-down filter on them fails, or no payloads are wanted, the reader
moves on to the next record without touching the payload.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, StringStartsWith)

from marketlake.llm.files import locate, stored
from marketlake.workspace import new_folder

#: Shorter payloads are always stored, as a reference would save nothing.
MIN_SHARED_BYTES = 100
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_COLUMNS = {"record_id": "string", "record_type": "string", "url": "string", "refers_to": "string",
            "payload_digest": "string", "payload_bytes": "long", "payload": "binary"}
_HEADERS = {"record_id": b"warc-record-id", "record_type": b"warc-type", "url": b"warc-target-uri",
            "refers_to": b"warc-refers-to", "payload_digest": b"warc-payload-digest"}


def _line(name: str, value, before: str = "", after: str = ""):
    """A header line; none for a null value.  Line ends inside a value become spaces."""
    value = F.regexp_replace(value.cast("string"), r"[\r\n]+", " ")
    return F.coalesce(F.concat(F.lit(f"{name}: {before}"), value, F.lit(f"{after}\r\n")), F.lit(""))


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Writes a record for every row of (id, url, payload), where payload is text.

    ``id`` must be unique; it is stored as a URN.  A null payload counts as
    empty, and a null url gives a record without target.  ``date`` is the time of
    capture.
    """
    payload = F.coalesce("payload", F.lit(""))
    pages = (pages.select("id", "url", payload.alias("payload"))
             .withColumn("size", F.octet_length("payload")).withColumn("digest", F.sha2("payload", 256)))
    shared = (pages.where(F.col("size") >= MIN_SHARED_BYTES).groupBy("digest")
              .agg(F.min("id").alias("original"), F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    # written, so that the join is between plain tables, and Spark can split a hot payload
    shared = stored(shared.select("digest", "original"), new_folder(pages.sparkSession, "warc/shared"))
    records = pages.join(shared, "digest", "left")
    revisit = F.coalesce(F.col("original") != F.col("id"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), _line("Content-Length", F.col("size")), F.lit("\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    head = F.concat(
        F.lit("WARC/1.1\r\n"), _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", F.col("id"), "<urn:page:", ">"), _line("WARC-Date", F.lit(date)),
        _line("WARC-Target-URI", F.col("url")), _line("WARC-Payload-Digest", F.col("digest"), "sha256:"),
        _line("WARC-Refers-To", F.when(revisit, F.col("original")), "<urn:page:", ">"),
        _line("WARC-Profile", F.when(revisit, _PROFILE)), F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _line("Content-Length", F.octet_length("block")), F.lit("\r\n"))
    # two line ends close a record, which is what the text writer puts after each row
    (records.withColumn("block", block).select(F.concat(head, F.col("block")).alias("value"))
     .write.option("lineSep", "\r\n\r\n").text(folder))


class _Archive(InputPartition):
    def __init__(self, path: str):
        self.path = path


class _Reader(DataSourceReader):
    def __init__(self, paths: list[str], payloads: bool):
        self.paths, self.payloads, self.filters = paths, payloads, []

    def pushFilters(self, filters: list[Filter]):
        """Takes comparisons of header columns and leaves the rest to Spark."""
        for f in filters:
            if isinstance(f, (EqualTo, In, StringStartsWith)) and f.attribute[0] in _HEADERS:
                self.filters.append(f)
            else:
                yield f

    def partitions(self) -> list[_Archive]:
        return [_Archive(p) for p in self.paths]

    def _wanted(self, headers: dict[str, str | None]) -> bool:
        for f in self.filters:
            value = headers[f.attribute[0]]
            if value is None or not (value.startswith(f.value) if isinstance(f, StringStartsWith)
                                     else value in (f.value if isinstance(f, In) else (f.value,))):
                return False
        return True

    def read(self, partition: _Archive | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # there are no files
            return
        kinds = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
        schema = pa.schema([(name, kinds[kind]) for name, kind in _COLUMNS.items()])
        system, path = locate(partition.path)
        rows, held = [], 0
        with system.open_input_file(path) as raw, io.BufferedReader(raw, 1 << 20) as source:
            end, at = raw.size(), 0
            while at < end:
                source.seek(at)
                head, start = _headers(source)
                length = int(head[b"content-length"])
                at += start + length + 4
                found = {c: head[h].decode().strip("<>") if h in head else None for c, h in _HEADERS.items()}
                if not self._wanted(found):
                    continue
                http, body = _headers(source)
                payload = source.read(length - body) if self.payloads and found["record_type"] == "response" else None
                rows.append((*found.values(), int(http.get(b"content-length", length - body)), payload))
                held += len(payload or b"") + 500
                if held > 16_000_000:
                    yield pa.RecordBatch.from_pylist([dict(zip(_COLUMNS, r)) for r in rows], schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist([dict(zip(_COLUMNS, r)) for r in rows], schema)


def _headers(source) -> tuple[dict[bytes, bytes], int]:
    """Header fields up to the empty line, names in lower case, and their length."""
    fields, size = {}, 0
    while True:
        line = source.readline()
        size += len(line)
        if not line.strip():
            return fields, size
        name, _, value = line.partition(b":")
        fields[name.strip().lower()] = value.strip()


class WarcSource(DataSource):
    """Format "warc".  Options: ``paths`` (one per line) and ``payloads`` (true or false)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} {kind}" for name, kind in _COLUMNS.items())

    def reader(self, schema) -> _Reader:
        paths = [p for p in self.options["paths"].split("\n") if p]
        return _Reader(paths, self.options.get("payloads", "true").lower() == "true")


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all uncompressed archives in ``folder``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload of revisits
    too, whose ``payload`` is null.  Turns on Spark's filter push-down for Python
    sources in this session.
    """
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("path").collect()  # names only
    return (spark.read.format("warc").option("paths", "\n".join(sorted(r.path for r in files)))
            .option("payloads", str(payloads)).load())
