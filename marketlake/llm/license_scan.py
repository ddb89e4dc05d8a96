"""Finds licences and rights notices in texts by ordered signature rules.

Every name of a licence is looked for in several forms (an identifier line, a
grant, a bare name), besides words of licence texts; see ``license_rules``.  A rule
runs only on texts that hold all the words it needs.  Rules are ordered from sure to
weak, and a detection that lies within that of an earlier rule is dropped: "GNU
General Public License" inside "licensed under the GNU General Public License v3"
says nothing new.  Fixed phrases are kept in any case.
"""

from __future__ import annotations

import functools
import re
from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm import license_rules
from marketlake.llm.words import plain_words

#: How sure a detection of each kind of rule is.
CONFIDENCE = {"identifier": 1.0, "text": 0.95, "grant": 0.9, "phrase": 0.7, "name": 0.6}
FOUND = "struct<n_words:long,licenses:array<struct<label:string,rule:string,first_word:long,end_word:long,confidence:double>>>"
_FOUND = pa.struct([("n_words", pa.int64()), ("licenses", pa.list_(pa.struct([
    ("label", pa.string()), ("rule", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("confidence", pa.float64())])))])


class Rule(NamedTuple):
    label: str
    kind: str
    needs: frozenset[bytes]
    pattern: re.Pattern[bytes]


def _table(text: str) -> list[list[str]]:
    return [[cell.strip() for cell in line.split(" | ")] for line in text.strip().splitlines()]


def _rule(label: str, kind: str, needs: str, pattern: str) -> Rule:
    pattern = pattern.replace("#?", "#").replace("#", "(?:(?:version|v) ?)?")
    return Rule(label, kind, frozenset(needs.encode().split()), re.compile(rf"(?<![^ ])(?:{pattern})(?![^ ])".encode()))


@functools.lru_cache(maxsize=1)
def rules() -> list[Rule]:
    """All rules, surest first."""
    found = [_rule(label, "phrase", phrase, phrase) for label, phrase in _table(license_rules.PHRASES)]
    found += [_rule(label, "text", needs, words) for label, needs, words in _table(license_rules.TEXTS)]
    for kind, needs, form in _table(license_rules.FORMS):
        found += [_rule(label, kind, needs if "LABEL" in form else f"{needs} {own}",
                        form.replace("NAME", f"(?:{name})").replace("LABEL", re.sub("[-.]", " ", label)))
                  for label, own, name in _table(license_rules.NAMES)]
    return sorted(dict.fromkeys(found), key=lambda r: -CONFIDENCE[r.kind])


@functools.lru_cache(maxsize=1)
def _needed() -> frozenset[bytes]:
    return frozenset().union(*(r.needs for r in rules()))


def detect(text: bytes) -> tuple[int, list[tuple[str, str, int, int, float]]]:
    """Number of words, and (label, rule, first word, word after the last, confidence) of each detection."""
    words = plain_words(text)
    held, joined, out = _needed().intersection(words), b"", []
    spans, starts, reach = [], [], []  # of detections so far by start, and the furthest end up to each
    for rule in rules() if held else []:
        if not rule.needs <= held:
            continue
        joined = joined or b" ".join(words)
        word, counted, new = 0, 0, []
        for match in rule.pattern.finditer(joined):
            start, end = match.span()
            before = bisect_right(starts, start)
            if rule.kind == "phrase" or not before or reach[before - 1] < end:
                word, counted = word + joined.count(b" ", counted, start), start
                out.append((rule.label, rule.kind, word, word + 1 + match[0].count(b" "), CONFIDENCE[rule.kind]))
                new.append((start, end))
        if new:
            spans = sorted(spans + new)
            starts, reach = [a for a, _ in spans], list(accumulate((b for _, b in spans), max))
    return len(words), out


def licenses(text: Column) -> Column:
    """The words of a text, and the licences and notices found in it with their places.

    Words are counted from 0.  Null texts count as empty and hold none.
    """
    @F.arrow_udf(FOUND)
    def detections(texts: pa.Array) -> pa.Array:
        keys = ("label", "rule", "first_word", "end_word", "confidence")
        found = [detect((t.as_py() or "").encode()) for t in texts]
        return pa.array([{"n_words": n, "licenses": [dict(zip(keys, row)) for row in rows]} for n, rows in found], _FOUND)

    return detections(text)


def add_licenses(docs: DataFrame, name: str = "licenses") -> DataFrame:
    """Adds ``name``, the detections in ``text``; an existing column of that name is replaced."""
    return docs.select(*[c for c in docs.columns if c.lower() != name.lower()], licenses(F.col("text"))["licenses"].alias(name))
