"""Date and time expressions: strict text parsing, ages and run-date labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text timestamps as the database prints them: seconds, optionally milliseconds.
DB_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{3})?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal (no time zone is involved)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def parse_db_timestamp(text: str | Column, strict: bool = False) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.SSS]`` text to ``timestamp_ntz``.

    Anything else (empty text, words, impossible dates such as Feb 30) gives
    null instead of failing the job.  The shape is checked first so the cast
    never accepts looser forms such as a bare date.

    With ``strict=True`` unusable text fails the job instead.
    """
    t = _col(text)
    if strict:
        return t.cast("timestamp_ntz")
    return F.when(t.rlike(DB_TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Exact seconds from ``start`` to ``end`` (``timestamp_ntz``), as a decimal.

    Subtracting two ``timestamp_ntz`` values gives a day-time interval with no
    time zone involved, so daylight-saving changes of the session time zone
    never shift the result.  Each side is referenced once, which keeps the
    expression small when Catalyst inlines it into filters.
    """
    return (_col(end) - _col(start)).cast("interval second").cast("decimal(18,6)")


def elapsed_days(start: str | Column, as_of: dt.datetime | Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``as_of``, rounded down.

    A start after ``as_of`` gives a negative number (one hour ahead gives -1).
    """
    end = ts_literal(as_of) if isinstance(as_of, dt.datetime) else as_of
    return F.floor(seconds_between(start, end) / F.lit(86400)).cast("int")


def fractional_days(start: str | Column, as_of: dt.datetime) -> Column:
    """Days from ``start`` to ``as_of`` as a double."""
    return seconds_between(start, ts_literal(as_of)).cast("double") / F.lit(86400.0)


def calendar_days(start: str | Column, as_of: dt.datetime | Column) -> Column:
    """Calendar days from the date of ``start`` to the date of ``as_of``."""
    end = F.lit(as_of.date()) if isinstance(as_of, dt.datetime) else F.to_date(as_of)
    return F.datediff(end, F.to_date(_col(start)))


def run_date_label(as_of: dt.datetime) -> str:
    """Delivery label such as ``8_Jan_2025`` (day without a leading zero)."""
    return f"{as_of.day}_{as_of.strftime('%b')}_{as_of.year}"


def weekly_run_times(first: dt.datetime, last: dt.datetime) -> list[dt.datetime]:
    """Every run time from ``first`` to ``last``, seven days apart."""
    out = []
    t = first
    while t <= last:
        out.append(t)
        t += dt.timedelta(days=7)
    return out


def day_offsets(run_times: list[dt.datetime]) -> list[int] | None:
    """Whole days from the first run time to each run time; None if any gap is not whole days."""
    first = run_times[0]
    offsets = []
    for t in run_times:
        gap = t - first
        if gap.seconds or gap.microseconds:
            return None
        offsets.append(gap.days)
    return offsets

