"""Text helpers for member data: masking for display and identifier formats.

Lengths and positions count Unicode code points, as Spark strings do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mask_name(name: Column) -> Column:
    """First character followed by '**'; null or empty gives ''."""
    return F.when(name.isNull() | (F.length(name) == 0), F.lit("")) \
            .otherwise(F.concat(F.substring(name, 1, 1), F.lit("**")))


def mask_id(value: Column, keep: int = 3) -> Column:
    """Keep ``keep`` characters at each end and star the middle; values
    shorter than 2*keep are unchanged; null gives ''."""
    n = F.length(value)
    masked = F.concat(F.substring(value, 1, keep), F.repeat(F.lit("*"), n - 2 * keep),
                      F.substring(value, -keep, keep))
    return F.when(value.isNull(), F.lit("")).when(n < 2 * keep, value).otherwise(masked)


# Whole-value identifier formats (\z anchors the very end of the text).
IDENTIFIER_PATTERNS = {
    "mobile": r"^1[3-9][0-9]{9}\z",
    "email": r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}\z",
    "qq": r"^[1-9][0-9]{4,10}\z",
    "id_card": r"^[0-9]{17}[0-9Xx]\z",
    "username": r"^[A-Za-z][A-Za-z0-9_]{3,19}\z",
    "url": r"^https?://[^ /]+(/[^ ]*)?\z",
    "ip": r"^(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}\z",
}

# The kind of a value is the first of these formats that it matches.
KIND_ORDER = ["mobile", "email", "qq", "id_card"]


def identifier_flags(value: Column) -> dict[str, Column]:
    return {k: value.rlike(p) for k, p in IDENTIFIER_PATTERNS.items()}


def identifier_kind(value: Column) -> Column:
    flags = identifier_flags(value)
    out = F.lit(None).cast("string")
    for k in reversed(KIND_ORDER):
        out = F.when(flags[k], F.lit(k)).otherwise(out)
    return out
