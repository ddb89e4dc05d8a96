"""Time conversions that do not depend on the session time zone.

Local times in the data are at a fixed offset (+08:00 by default).  Local
dates and clock fields are derived from epoch seconds plus the offset, so the
result is the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET_HOURS = 8


def _offset_s(offset_hours: int) -> int:
    return int(offset_hours) * 3600


def parse_local(text: Column, fmt: str = "yyyy-MM-dd HH:mm:ss",
                offset: str = "+08:00") -> Column:
    """Local wall-clock text at a fixed offset -> instant; null when the text
    is not a real date-time (Feb 30, hour 25, 0000-00-00 ...)."""
    return F.try_to_timestamp(F.concat(text, F.lit(" " + offset)),
                              F.lit(fmt + " XXX"))


def epoch_s_to_ts(secs: Column) -> Column:
    return F.timestamp_seconds(secs)


def epoch_ms_to_ts(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def local_seconds(ts: Column, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Epoch seconds shifted to local wall-clock seconds."""
    return F.unix_seconds(ts) + _offset_s(offset_hours)


def local_date(ts: Column, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """The local calendar date of an instant."""
    return F.date_from_unix_date(
        F.floor(local_seconds(ts, offset_hours) / 86400).cast("int"))


def local_hour(ts: Column, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """The local hour of day 0-23 of an instant."""
    return F.pmod(F.floor(local_seconds(ts, offset_hours) / 3600), 24).cast("int")


def local_hour_start(ts: Column, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Start instant of the local clock hour holding ``ts``."""
    secs = F.floor(local_seconds(ts, offset_hours) / 3600) * 3600 - _offset_s(offset_hours)
    return F.timestamp_seconds(secs)


_FIELD = re.compile(r"yyyy|MM|dd|HH|mm|ss")


def local_text(ts: Column, fmt: str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Render the local wall clock of ``ts`` with a pattern of yyyy, MM, dd,
    HH, mm, ss and literal characters.

    The text is assembled from the local date's parts and the seconds of the
    day, so no session time zone (and no daylight-saving gap in it) can
    shift the result.
    """
    secs = local_seconds(ts, offset_hours)
    day = F.date_from_unix_date(F.floor(secs / 86400).cast("int"))

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    fields = {
        "yyyy": F.lpad(F.year(day).cast("string"), 4, "0"),
        "MM": two(F.month(day)),
        "dd": two(F.dayofmonth(day)),
        "HH": two(F.pmod(F.floor(secs / 3600), 24)),
        "mm": two(F.pmod(F.floor(secs / 60), 60)),
        "ss": two(F.pmod(secs, 60)),
    }
    pieces, pos = [], 0
    for m in _FIELD.finditer(fmt):
        if m.start() > pos:
            pieces.append(F.lit(fmt[pos:m.start()]))
        pieces.append(fields[m.group(0)])
        pos = m.end()
    if pos < len(fmt):
        pieces.append(F.lit(fmt[pos:]))
    return F.when(ts.isNotNull(), F.concat(*pieces))


def date_key(d: Column) -> Column:
    """A date as the number yyyyMMdd (no time zone involved)."""
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def local_date_to_start(d: Column, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Instant at which the local date ``d`` begins."""
    return F.timestamp_seconds(F.unix_date(d).cast("long") * 86400 - _offset_s(offset_hours))


def iso_weekday(d: Column) -> Column:
    """1 Monday ... 7 Sunday."""
    return (F.pmod(F.dayofweek(d) + 5, 7) + 1).cast("int")


def shift_local_months(ts: Column, months: int,
                       offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Move an instant by whole calendar months on the local calendar (the day
    is clamped to the target month's end), keeping the local clock time."""
    secs = local_seconds(ts, offset_hours)
    day = F.date_from_unix_date(F.floor(secs / 86400).cast("int"))
    sod = F.pmod(secs, 86400)
    moved = F.add_months(day, months)
    return F.timestamp_seconds(F.unix_date(moved).cast("long") * 86400 + sod - _offset_s(offset_hours))
