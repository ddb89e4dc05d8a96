"""Token ids in binary files: byte planes, each compressed, with an index.

A file holds the ids of consecutive documents in blocks of 65,536.  A block is
transposed, so that all lowest bytes stand together, then all second ones, and
so on; each plane is compressed with zstandard.  High bytes hardly vary and all
but vanish.  Layout:

    planes of all blocks
    index (zstandard): number of documents and blocks, then the doc_ids, the
        documents' numbers of ids, and the sizes of each block's four planes
    length of the index (8 bytes), the mark "IDPLANE1"

All numbers are little-endian.  The files of one table come with a manifest, one
row per file: path, first doc_id, and numbers of documents and ids.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from marketlake.llm.bpe_automaton import byte_alphabet
from marketlake.llm.files import locate
from marketlake.llm.vocabulary import WORD_BPE, Memo, load, read_definition, special_pattern

BLOCK_IDS = 65_536
MARK = b"IDPLANE1"
_MANIFEST = "path string, first_id long, n_docs long, n_ids long"
_INDEX = pa.schema([(name, pa.int64()) for name in ("doc_id", "start", "n_tokens", "ids_crc32")])
_ROWS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.list_(pa.int32()))])


_NOT_LATIN = re.compile("[^\0-\u017F]")


def _latin_pattern(pattern: str) -> re.Pattern:
    """A split pattern for Latin texts, with their letters, numbers and spaces in place of Unicode classes."""
    for name, kinds in (("\\p{L}", "L"), ("\\p{N}", "N"), ("\\s", "Z")):
        held = [c for c in map(chr, range(0x180)) if unicodedata.category(c)[0] == kinds or kinds == "Z" and c in "\t\n\v\f\r\x85"]
        pattern = pattern.replace(name, "".join(held))
    return re.compile(pattern)


@functools.lru_cache(maxsize=2)
def _encoder(definition: str):
    """A function from pieces of text to their ids, as bytes, and a pattern of the special strings in UTF-8.

    Latin pieces are split here, with the tokenizer's own pattern, and each distinct
    word is merged once; new words go to the library many at a time.  Lower-casing is
    all that the tokenizer does to them before.  Other pieces go through the library whole.
    """
    d = json.loads(definition)
    split, byte_level = d["pre_tokenizer"]["pretokenizers"]
    if not d["model"]["end_of_word_suffix"] or split["behavior"] != "Removed" or byte_level["add_prefix_space"]:
        raise ValueError("not a tokenizer that drops white space")
    tokenizer, special = load(definition), special_pattern({t["content"]: t["id"] for t in d["added_tokens"]})
    library, merge = tokenizer.encode, tokenizer.model.tokenize
    parts = _latin_pattern(split["pattern"]["Regex"]).findall
    shown = {b: c for c, b in byte_alphabet().items()}
    shown_words = {b: c for b, c in shown.items() if b != 32}
    merger = Tokenizer(tokenizer.model)
    merger.pre_tokenizer = WhitespaceSplit()
    closing = np.zeros(max(d["model"]["vocab"].values()) + 1, bool)
    closing[[i for token, i in d["model"]["vocab"].items() if token.endswith(d["model"]["end_of_word_suffix"])]] = True

    def merged(word: str) -> bytes:
        return array("i", [t.id for t in merge(word.encode().decode("latin-1").translate(shown))]).tobytes()

    known = Memo(merged, 800_000)

    def learn(words: list[str]) -> None:
        text = " ".join(words).encode().decode("latin-1").translate(shown_words)
        ids = np.array(merger.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<i4")
        ends = (4 * np.flatnonzero(closing[ids]) + 4).tolist()
        if len(ends) == len(words):  # else the vocabulary lacks a letter, and words are merged one by one
            data = ids.tobytes()
            known.learn(words, [data[a:b] for a, b in zip([0, *ends], ends)])

    def other(text: str) -> bytes:
        if not _NOT_LATIN.search(text) and not special.search(text):
            return b"".join(map(known.__getitem__, parts(text.lower())))
        return array("i", library(text, add_special_tokens=False).ids).tobytes()

    def encode(pieces: list[str]) -> list[bytes]:
        words = [piece.strip(" \n").lower() for piece in pieces]
        new = known.missing({w for w in words if w.isalpha() and len(w) <= 64 and (w.isascii() or not _NOT_LATIN.search(w))})
        for start in range(0, len(new), 5000):
            learn(new[start:start + 5000])
        return [known[word] if word in known else other(piece) for word, piece in zip(words, pieces)]

    return encode, re.compile(special.pattern.encode())


def _kind(test) -> np.ndarray:
    return np.array([c < 128 and test(chr(c)) for c in range(256)])


_SPACE, _SIGN, _ALNUM = _kind(" \t\n\v\f\r".__contains__), _kind(lambda c: not c.isalpha()), _kind(str.isalnum)


def _pieces(text: np.ndarray, starts: np.ndarray, special: re.Pattern) -> np.ndarray:
    """Where the pieces of joined UTF-8 texts start, and the end of the last one.

    No token reaches across these places: the starts of texts, white space, and signs or digits
    after plain letters and digits.  Special strings stay whole.
    """
    cut = np.zeros(len(text) + 1, bool)
    cut[1:-1] = _SPACE[text[1:]] | _SIGN[text[1:]] & _ALNUM[text[:-1]]
    for found in special.finditer(text.tobytes()):
        cut[found.start() + 1:found.end()] = False
    cut[starts] = True
    return np.flatnonzero(cut)


def _portions(doc_ids: pa.Array, texts: pa.Array, size: int = 8_000_000) -> Iterator[tuple[pa.Array, pa.Array]]:
    """All rows in order, in portions of up to ``size`` bytes of text; a longer text joins or makes one."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), len(texts)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield doc_ids[start:end], texts[start:end]


def encode_texts(texts: pa.Array, definition: str) -> pa.Array:
    """The ids of each whole text, as bytes; null texts count as empty.

    Each distinct piece of the texts is encoded once, however often they repeat it.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    encode, special = _encoder(definition)
    starts = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    text = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[starts[0]:starts[-1]]
    starts = starts - starts[0]
    cuts = _pieces(text, starts, special)
    pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(text)).dictionary_encode()
    ids = pa.array(encode(pieces.dictionary.to_numpy(zero_copy_only=False)), pa.large_binary()).take(pieces.indices)
    return pc.binary_join(pa.LargeListArray.from_arrays(np.searchsorted(cuts, starts), ids), pa.scalar(b"", ids.type))


def encode_text(text: str | None, definition: str) -> bytes:
    """The ids of the whole text."""
    return encode_texts(pa.array([text], pa.string()), definition)[0].as_py()


class PlaneWriter:
    """Writes documents to an open file; at most one block of ids waits in memory
    besides the document at hand."""

    def __init__(self, out):
        self.out, self.waiting = out, bytearray()
        self.doc_ids: list[int] = []
        self.lengths: list[int] = []
        self.sizes: list[int] = []

    def add(self, doc_id: int, ids: bytes) -> None:
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids) // 4)
        self.waiting += ids
        step = 4 * BLOCK_IDS
        while len(self.waiting) >= step:
            self._block(self.waiting[:step])
            del self.waiting[:step]

    def _block(self, ids: bytearray) -> None:
        for plane in np.frombuffer(ids, np.uint8).reshape(-1, 4).T:
            packed = zstandard.compress(plane.tobytes(), 3)
            self.sizes.append(len(packed))
            self.out.write(packed)

    def close(self) -> None:
        if self.waiting:
            self._block(self.waiting)
        head = [len(self.doc_ids), len(self.sizes) // 4]
        index = zstandard.compress(np.array(head + self.doc_ids + self.lengths + self.sizes, "<i8").tobytes(), 3)
        self.out.write(index + len(index).to_bytes(8, "little") + MARK)


def read_planes(source) -> Iterator[tuple[int, int, bytes]]:
    """(doc_id, ids of the file before it, its ids) from an open file, block by block."""
    end = source.size()
    source.seek(end - 16)
    tail = source.read(16)
    if tail[8:] != MARK:
        raise ValueError("not a finished id-plane file")
    length = int.from_bytes(tail[:8], "little")
    source.seek(end - 16 - length)
    index = np.frombuffer(zstandard.decompress(source.read(length)), "<i8")
    docs, blocks = index[:2].tolist()
    doc_ids, lengths, sizes = np.split(index[2:], [docs, 2 * docs])
    source.seek(0)
    waiting, start, blocks = b"", 0, iter(sizes.reshape(blocks, 4).tolist())
    for doc_id, n in zip(doc_ids.tolist(), lengths.tolist()):
        parts = [waiting]
        have = len(waiting)
        while have < 4 * n:
            planes = [np.frombuffer(zstandard.decompress(source.read(size)), np.uint8) for size in next(blocks)]
            parts.append(np.stack(planes, 1).tobytes())
            have += len(parts[-1])
        waiting = b"".join(parts)
        yield doc_id, start, waiting[:4 * n]
        waiting, start = waiting[4 * n:], start + n


def write_ids(docs: DataFrame, folder: str, end_id: int, tokenizer: str | None = None) -> DataFrame:
    """Encodes ``text`` and writes the ids below ``folder`` in ascending order of doc_id.

    ``end_id`` closes each document.  Returns the manifest, also stored in
    ``folder``/manifest.  A task that is repeated writes a new file, and the
    manifest names one file per part only.  Null and empty texts have just
    ``end_id``; rows without a doc_id are left out.
    """
    definition, end = read_definition(tokenizer, WORD_BPE), np.array([end_id], "<i4").tobytes()
    spark = docs.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = locate(folder)
        path, writer = f"{base}/ids/{uuid.uuid4().hex}.idp", None
        for batch in batches:
            if writer is None and len(batch):
                system.create_dir(f"{base}/ids", recursive=True)
                writer = PlaneWriter(system.open_output_stream(path))
            for doc_ids, texts in _portions(*batch.columns):
                for doc_id, ids in zip(doc_ids.to_pylist(), encode_texts(texts, definition)):
                    writer.add(doc_id, ids.as_py() + end)
        if writer is not None:
            writer.close()
            writer.out.close()
            name = f"{folder}/ids/{path.rsplit('/', 1)[1]}"
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (
                name, writer.doc_ids[0], len(writer.doc_ids), sum(writer.lengths))], ["path", "first_id", "n_docs", "n_ids"])

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, _MANIFEST).write.parquet(f"{folder}/manifest"))
    return spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")


def _read(spark: SparkSession, folder: str, schema: pa.Schema, row, kind: str) -> DataFrame:
    """What ``row`` makes of (doc_id, ids before it, its ids as bytes), for all documents in ``folder``."""
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    files = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")
    files = files.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in batches:
            for path, base in zip(*(c.to_pylist() for c in found.columns)):
                system, place = locate(path)
                with system.open_input_file(place) as source:
                    rows, held = [], 0
                    for doc_id, start, ids in read_planes(source):
                        rows.append(row(doc_id, base + start, ids))
                        held += len(ids)
                        if held > 16_000_000:
                            yield batch(rows)
                            rows, held = [], 0
                    if rows:
                        yield batch(rows)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(parts, "path").mapInArrow(read, kind)


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, ids) of all documents in ``folder``; ``start`` counts the ids
    of all documents before."""
    return _read(spark, folder, _ROWS, lambda doc_id, start, ids: (doc_id, start, np.frombuffer(ids, "<i4")),
                 "doc_id long, start long, ids array<int>")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of all documents in ``folder``.

    The ids are read and summed where the files are opened; the checksum is the
    CRC-32 of the ids as little-endian 32-bit integers.
    """
    return _read(spark, folder, _INDEX, lambda doc_id, start, ids: (doc_id, start, len(ids) // 4, zlib.crc32(ids)),
                 "doc_id long, start long, n_tokens long, ids_crc32 long")
