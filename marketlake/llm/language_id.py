"""Language identification by compression.

Each language has a zstandard dictionary that is plain text of that language.
A text is encoded with every dictionary; the one that leaves the fewest bytes
names the language.  Texts are cut into blocks that are compressed on their
own, so that a long text depends on the dictionaries as much as a short one.
"""

from __future__ import annotations

import functools

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
BLOCK = 2048
LEVEL = 5
#: ASCII signs, digits and line ends count as spaces; only words tell languages apart.
_WORDS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
_SIGNS = r"[\x00-\x7f&&[^A-Za-z]]+"


def fit(docs: DataFrame, rows_per_language: int = 100, row_bytes: int = 8192,
        dictionary_bytes: int = 100_000) -> dict[str, bytes]:
    """A dictionary text for each value of ``lang``, learned from ``text``.

    Takes up to ``rows_per_language`` texts, chosen by a hash of the text, and up to
    ``dictionary_bytes`` of them.  Of a long text, the first ``row_bytes`` characters are
    learned, not counting signs and digits.  Rows with a null text or language are
    left out.  The languages come in order of their number of rows, largest first.
    """
    usable = docs.where(F.col("lang").isNotNull() & (F.length(F.trim("text")) > 0))
    first = Window.partitionBy("lang").orderBy(F.xxhash64("text"))
    sizes = sorted((-r["count"], r.lang) for r in usable.groupBy("lang").count().collect())
    rows = (usable.select("lang", "text").withColumn("_n", F.row_number().over(first))
            .where(F.col("_n") <= rows_per_language)
            .withColumn("text", F.substring(F.regexp_replace("text", _SIGNS, " "), 1, row_bytes)).collect())
    texts: dict[str, list[str]] = {lang: [] for _, lang in sizes}
    for r in sorted(rows, key=lambda r: (r.lang, r._n)):
        texts[r.lang].append(r.text)
    return {lang: _plain("\n".join(dict.fromkeys(t)))[:dictionary_bytes] for lang, t in texts.items()}


def _plain(text: str) -> bytes:
    return b" %s " % b" ".join(text.lower().encode("utf-8", "replace").translate(_WORDS_ONLY).split())


@functools.lru_cache(maxsize=2)
def _encoders(dictionaries: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    made = []
    for lang, content in dictionaries:
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=LEVEL)
        made.append((lang, zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False)))
    return made


def classify(text: str | None, dictionaries: tuple[tuple[str, bytes], ...]) -> tuple[str, float]:
    """The language and its lead: the share of bytes saved against the runner-up."""
    if not text or not dictionaries or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    data = _plain(text)
    blocks = [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]
    sizes = [(sum(len(c.compress(b)) for b in blocks), k) for k, (_, c) in enumerate(_encoders(dictionaries))]
    best, *rest = sorted(sizes)
    return dictionaries[best[1]][0], 1 - best[0] / rest[0][0] if rest else 1.0


def identify(text: Column, dictionaries: dict[str, bytes], min_lead: float = 0.005) -> Column:
    """A struct (lang, score, rejected) for each whole text.

    ``lang`` is the language whose dictionary encodes the text shortest (the first
    of ``dictionaries`` in a tie), or ``und`` for a null text and one without
    letters.  ``score`` (0 to 1) is its lead.  ``rejected`` marks ``und`` and leads
    below ``min_lead``.
    """
    known = tuple(dictionaries.items())

    @F.arrow_udf("struct<lang:string,score:double,rejected:boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [classify(t.as_py(), known) for t in texts]
        return pa.StructArray.from_arrays([
            pa.array([lang for lang, _ in found], pa.string()), pa.array([lead for _, lead in found], pa.float64()),
            pa.array([lang == UNKNOWN or lead < min_lead for lang, lead in found], pa.bool_())], ["lang", "score", "rejected"])

    return predict(text)
