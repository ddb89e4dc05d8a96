"""Parsing raw access-log lines into typed hits.

Two layouts are handled, both split on single spaces after a right trim:

* tracker lines, led by a visitor id:
  ``guid ip user - yyyy-MM-dd HH:mm:ss "METHOD url PROTO" status bytes "referrer" "agent"``
* edge (combined format) lines:
  ``ip user - [dd/MMM/yyyy:HH:mm:ss +0800] "METHOD url PROTO" status bytes "referrer" "agent"``

Both are pure Column expressions over ``split``; lines with too few tokens
give no row, and ``valid`` says whether the time parsed and the status is an
integer below 400.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.times import parse_local

TRACKER_MIN_TOKENS = 13
EDGE_MIN_TOKENS = 12


def _tokens(line: Column) -> Column:
    return F.split(F.regexp_replace(line, r"[ \t\r\n]+$", ""), " ")


def _unquote(c: Column) -> Column:
    return F.regexp_replace(c, r'^"|"$', "")


def _agent(tokens: Column, first: int) -> Column:
    # tokens from position `first` (0-based) to the end, joined by one space
    n = F.greatest(F.size(tokens) - first, F.lit(0))
    return _unquote(F.array_join(F.slice(tokens, first + 1, n), " "))


def _valid(ts: Column, status: Column) -> Column:
    return ts.isNotNull() & status.isNotNull() & (status < 400)


def _parsed(lines: DataFrame, line: str, fields) -> DataFrame:
    """Tokenize each line once and build the typed fields from the tokens.

    The fields come out of a one-element ``inline`` generator, so filters on
    them (token count, validity) stay above it and are not pushed down as
    repeated copies of the split and the time parse.
    """
    keep = [c for c in lines.columns if c != line]
    tok = lines.select(*keep, _tokens(F.col(line)).alias("_t"))
    t = F.col("_t")
    row = F.struct(F.size(t).alias("_n"), *[expr(t).alias(name) for name, expr in fields])
    return tok.select(*keep, F.inline(F.array(row)))


def _finish(parsed: DataFrame, min_tokens: int, keep_short: bool) -> DataFrame:
    enough = F.col("_n") >= min_tokens
    valid = _valid(F.col("ts"), F.col("status"))
    if keep_short:
        return parsed.withColumn("parsed", enough).withColumn("valid", enough & valid).drop("_n")
    return parsed.where(enough).drop("_n").withColumn("valid", valid)


def parse_tracker(lines: DataFrame, line: str = "line", keep_short: bool = False) -> DataFrame:
    """Tracker-format lines -> typed hits with a validity flag.

    Keeps every column of ``lines`` besides ``line`` (source_file, line_no).
    With ``keep_short`` lines with too few tokens are kept too, flagged by
    ``parsed`` = false.
    """
    fields = [
        ("guid", lambda t: F.get(t, 0)),
        ("ip", lambda t: F.get(t, 1)),
        ("remote_user", lambda t: F.get(t, 2)),
        ("ts", lambda t: parse_local(F.concat_ws(" ", F.get(t, 4), F.get(t, 5)))),
        ("method", lambda t: F.regexp_replace(F.get(t, 6), r'^"', "")),
        ("url", lambda t: F.get(t, 7)),
        ("status", lambda t: F.get(t, 9).try_cast("int")),
        ("bytes", lambda t: F.get(t, 10).try_cast("long")),
        ("referrer", lambda t: _unquote(F.get(t, 11))),
        ("agent", lambda t: _agent(t, 12)),
    ]
    return _finish(_parsed(lines, line, fields), TRACKER_MIN_TOKENS, keep_short)


def parse_edge(lines: DataFrame, line: str = "line", keep_short: bool = False) -> DataFrame:
    """Combined-format edge lines -> typed hits with a validity flag (see
    :func:`parse_tracker` for ``keep_short``)."""
    def ts(t):
        when_text = F.regexp_replace(F.get(t, 3), r"^\[", "")
        zone = F.regexp_replace(F.get(t, 4), r"\]$", "")
        return F.try_to_timestamp(F.concat_ws(" ", when_text, zone), F.lit("dd/MMM/yyyy:HH:mm:ss Z"))
    fields = [
        ("ip", lambda t: F.get(t, 0)),
        ("remote_user", lambda t: F.get(t, 1)),
        ("ts", ts),
        ("method", lambda t: F.regexp_replace(F.get(t, 5), r'^"', "")),
        ("url", lambda t: F.get(t, 6)),
        ("status", lambda t: F.get(t, 8).try_cast("int")),
        ("bytes", lambda t: F.get(t, 9).try_cast("long")),
        ("referrer", lambda t: _unquote(F.get(t, 10))),
        ("agent", lambda t: _agent(t, 11)),
    ]
    return _finish(_parsed(lines, line, fields), EDGE_MIN_TOKENS, keep_short)


def filter_pages(hits: DataFrame, pages, keep: bool = False, url: str = "url") -> DataFrame:
    """Keep (``keep=True``) or drop hits whose url equals a list entry exactly.

    The list is a parameter of bounded size, so it becomes an in-set predicate
    evaluated inside the scan stage; no join is needed.  A null url never
    matches, so it is dropped by keep=True and kept by keep=False.
    """
    hit = F.col(url).isin(list(pages))
    cond = F.coalesce(hit, F.lit(False))
    return hits.where(cond if keep else ~cond)
