"""Timestamp parsing that never fails a job.

Raw extracts carry local wall-clock times as text. Only the exact form
``yyyy-MM-dd HH:mm:ss`` (with a space or ``T`` between date and time) is a
time; anything else - empty text, words, impossible dates such as February
30 - becomes NULL. The result is ``timestamp_ntz``, so no session time zone
ever shifts it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted layout: date, a space or 'T', time to the second.
LOCAL_DATETIME_PATTERN = r"\A\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"

ADMISSION_TIME_COLUMNS = ("admittime", "dischtime", "deathtime", "edregtime", "edouttime")


def parse_local_datetime(col: Column | str) -> Column:
    """Text to ``timestamp_ntz``; NULL for anything not a valid date-time."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(LOCAL_DATETIME_PATTERN), F.regexp_replace(c, "T", " ").try_cast("timestamp_ntz"))


def calendar_days(start: Column, end: Column) -> Column:
    """Date of ``end`` minus date of ``start``; times of day are ignored."""
    return F.datediff(end.cast("date"), start.cast("date"))


_MICROS_PER_DAY = 86_400_000_000


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole elapsed days from ``start`` to ``end``, rounded toward minus infinity."""
    diff = F.timestamp_diff("MICROSECOND", start, end)
    whole = (diff - F.pmod(diff, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return whole.cast("int")


def day_count(start: Column, end: Column, day_mode: str = "calendar") -> Column:
    """Day difference under ``day_mode``: 'calendar' (date difference) or 'elapsed'."""
    if day_mode == "calendar":
        return calendar_days(start, end)
    if day_mode == "elapsed":
        return elapsed_days(start, end)
    raise ValueError(f"day_mode must be 'calendar' or 'elapsed', not {day_mode!r}")
