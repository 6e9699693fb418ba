"""Time expressions: literal instants, scan times, operating windows, elapsed time.

All instants are ``timestamp_ntz`` (local wall clock, no zone).  Literals are
built from text so that neither the Python process nor the Spark session time
zone can shift them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from palletry.functions.codes import col_of

DEFAULT_AS_OF = dt.datetime(2026, 11, 30, 22, 0, 0)


def as_datetime(value: dt.datetime | dt.date | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def as_date(value: dt.datetime | dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def ts_lit(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal."""
    v = as_datetime(value)
    return F.lit(v.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_lit(value: dt.datetime | dt.date | str) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")


def on_days(c: str | Column, start: dt.date | str, end: dt.date | str | None = None) -> Column:
    """``c`` falls on a day from ``start`` to ``end`` (inclusive; one day when ``end`` is omitted).

    The same as ``cast(c as date) between start and end``, written as a
    half-open range on the column itself so that Parquet scans can skip row
    groups and files by their statistics.
    """
    first = as_datetime(as_date(start))
    after_last = as_datetime(as_date(end if end is not None else start)) + dt.timedelta(days=1)
    return (col_of(c) >= ts_lit(first)) & (col_of(c) < ts_lit(after_last))


def after_day(c: str | Column, day: dt.date | str) -> Column:
    """``c`` falls on a day strictly after ``day`` (``cast(c as date) > day``, pushable to the scan)."""
    return col_of(c) >= ts_lit(as_datetime(as_date(day)) + dt.timedelta(days=1))


def midnight(c: str | Column) -> Column:
    return col_of(c).cast("date").cast("timestamp_ntz")


def scan_time(date_col: str | Column = "end_tran_date", time_col: str | Column = "end_tran_time") -> Column:
    """One instant from the log's day column and its time-of-day column.

    The time column holds the clock time on 1900-01-01; its offset from its own
    midnight is added to the day.  When a handheld wrote the full timestamp into
    both columns, the offset of that timestamp from its own midnight added to its
    own day is the timestamp itself, so equal columns yield that value.
    """
    d, t = col_of(date_col), col_of(time_col)
    return midnight(d) + (t - midnight(t))


def clock_text(c: str | Column) -> Column:
    """Time of day as ``HH:mm:ss.SSS`` text."""
    return F.date_format(col_of(c), "HH:mm:ss.SSS")


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed minutes from ``start`` to ``end`` as a double (negative when end is earlier)."""
    micros = F.timestamp_diff("MICROSECOND", col_of(start), col_of(end))
    return micros.cast("double") / F.lit(60_000_000.0)


def hours_between(start: str | Column, end: str | Column) -> Column:
    micros = F.timestamp_diff("MICROSECOND", col_of(start), col_of(end))
    return micros.cast("double") / F.lit(3_600_000_000.0)


def minute_boundaries(start: str | Column, end: str | Column) -> Column:
    """Whole minute boundaries crossed from ``start`` to ``end``: both are truncated to the minute first."""
    return F.timestamp_diff(
        "MINUTE", F.date_trunc("minute", col_of(start)), F.date_trunc("minute", col_of(end))
    ).cast("bigint")


def day_boundaries(start: str | Column, end: str | Column) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``."""
    return F.datediff(col_of(end).cast("date"), col_of(start).cast("date"))


def hour_start(c: str | Column) -> Column:
    return F.date_trunc("hour", col_of(c)).cast("timestamp_ntz")


def cutoff_window(as_of: dt.datetime | str) -> tuple[dt.datetime, dt.datetime]:
    """The carrier cutoff: 13:00 on the day before ``as_of``'s date to 13:10 on that date, inclusive."""
    day = as_date(as_of)
    start = dt.datetime.combine(day - dt.timedelta(days=1), dt.time(13, 0))
    end = dt.datetime.combine(day, dt.time(13, 10))
    return start, end


def night_shift_window(as_of: dt.datetime | str, after_midnight: bool = False) -> tuple[dt.datetime, dt.datetime]:
    """17:00 on ``as_of``'s date (the day before if ``after_midnight``) to 04:00 the next day, inclusive."""
    day = as_date(as_of) - dt.timedelta(days=1 if after_midnight else 0)
    start = dt.datetime.combine(day, dt.time(17, 0))
    end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(4, 0))
    return start, end


def in_window(c: str | Column, window: tuple[dt.datetime, dt.datetime]) -> Column:
    return col_of(c).between(ts_lit(window[0]), ts_lit(window[1]))
