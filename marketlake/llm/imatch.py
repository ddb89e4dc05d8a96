"""Document fingerprints by I-Match, with DataFrame functions only.

Terms that stand in a middling share of all documents tell documents apart and
survive small edits.  A fingerprint takes a document's distinct terms in that band,
sorted, and hashes those that fall into each of several randomised sub-lexicons.
Sub-lexicons of different density suit short and long documents; an edit changes
the hashes of those that hold an edited term and leaves the others.

The band bounds the lexicon: if a term must stand in a share s of all documents,
there are at most (terms per document) / s of them, however many documents there
are.  The lexicon is kept as a bitmap over hashed terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the lexicon, 512 KB in all.  A term outside the band passes for one in it if their
#: hashes share a slot: one in 250 does with 17,000 terms in the band.
SLOTS = 2**22
#: Numbers of sub-lexicons by k; one of density 2**-k holds the terms with k zero bits from some place on.
SUB_LEXICONS = {0: 1, 3: 8, 5: 16, 7: 16, 9: 12}


def _terms(text: Column) -> Column:
    """Hashes of the distinct terms: runs of letters and digits, in lower case."""
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), lambda v: use(v))[0]


def learn_lexicon(docs: DataFrame, text: str = "text", least: float = 0.002, most: float = 0.05) -> list[int]:
    """A bitmap of the terms in more than ``least`` and at most ``most`` of all documents.

    Every document counts; null texts count as empty ones.
    """
    total = docs.count()
    slot = F.col("term").bitwiseAND(SLOTS - 1)
    rows = (docs.select(F.explode(_terms(F.col(text))).alias("term")).groupBy("term").count()
            .where((F.col("count") > least * total) & (F.col("count") <= most * total))
            .select(F.shiftright(slot, 6).alias("at"), slot.bitwiseAND(63).cast("int").alias("bit"))
            .groupBy("at").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).collect())  # SLOTS / 64 rows at most
    bitmap = [0] * (SLOTS // 64)
    for r in rows:
        bitmap[r["at"]] = r.bits
    return bitmap


def fingerprint(text: Column, lexicon: list[int]) -> Column:
    """A string of one part per sub-lexicon; "-" where it holds no term of the text.

    Equal texts have equal fingerprints.  A text without any term of the lexicon
    gets the hash of the text itself.  Null gives the fingerprint of "".
    """
    text = F.coalesce(text, F.lit(""))
    bits = F.split(F.lit(",".join(map(str, lexicon))), ",").cast("array<long>")  # folded to a constant

    def known(term: Column) -> Column:
        slot = term.bitwiseAND(SLOTS - 1)
        return F.getbit(F.get(bits, F.shiftright(slot, 6).cast("int")), slot.bitwiseAND(63).cast("int")) == 1

    def held(terms: Column, mask: int) -> Column:
        return F.filter(terms, lambda t: t.bitwiseAND(mask) == 0) if mask else terms

    masks = [(2**k - 1) << (18 + 2 * r) for k, repeats in SUB_LEXICONS.items() for r in range(repeats)]
    parts = _let(F.sort_array(F.filter(_terms(text), known)), lambda terms: F.transform(
        F.array(*[held(terms, m) for m in masks]), lambda s: F.when(F.size(s) == 0, "-").otherwise(F.hex(F.xxhash64(s)))))
    return _let(parts, lambda p: F.when(p[0] == "-", F.hex(F.xxhash64(text))).otherwise(F.array_join(p, " ")))


def likeness(a: Column, b: Column) -> Column:
    """0 to 1: the share of equal parts among those that hold terms in either."""
    pairs = F.filter(F.arrays_zip(F.split(a, " ").alias("a"), F.split(b, " ").alias("b")),
                     lambda p: (p["a"] != "-") | (p["b"] != "-"))
    same = F.size(F.filter(pairs, lambda p: p["a"].eqNullSafe(p["b"])))
    return F.when(a == b, 1.0).otherwise(same / F.size(pairs))
