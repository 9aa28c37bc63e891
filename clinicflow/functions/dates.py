"""Date keys and upload date parsing."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted upload date layouts, tried in this order. Day comes before month in the
# day-first layouts. Each pattern is gated by a regular expression so that the year has
# exactly four digits and day and month one or two.
UPLOAD_DATE_FORMATS = [
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "d-M-yyyy"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy"),
    (r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$", "yyyy/M/d"),
]

# Layouts the report filters accept for their date bounds (Python strptime syntax).
FILTER_DATE_FORMATS = ["%Y-%m-%d", "%d-%m-%Y", "%d/%m/%Y"]


def parse_upload_date(col: Column, trim: bool = True) -> Column:
    """Parse trimmed upload text as a date by the first matching layout; null otherwise.

    Year 0000, time parts, two-digit years and eight digits without separators give null.
    """
    text = F.regexp_replace(col, r"(?U)^\s+|\s+\z", "") if trim else col
    parsed = F.coalesce(*[
        F.when(text.rlike(rx), F.try_to_date(text, fmt)) for rx, fmt in UPLOAD_DATE_FORMATS
    ])
    return F.when(F.year(parsed) > 0, parsed)


def date_from_key(key: Column) -> Column:
    """The date of a ``yyyyMMdd`` integer key, or null when it is not a real date."""
    return F.when(
        key.between(10000101, 99991231),
        F.try_to_date(key.cast("string"), "yyyyMMdd"),
    )


def key_from_date(date: Column) -> Column:
    """The ``yyyyMMdd`` integer key of a date."""
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("int")


def calendar_key_in_range(key: Column, start: str = "2020-01-01", end: str = "2024-12-31") -> Column:
    """True when a date key is a real date inside the calendar's span."""
    lo = int(start.replace("-", ""))
    hi = int(end.replace("-", ""))
    return key.between(lo, hi) & date_from_key(key).isNotNull()


def parse_filter_date(value: str | None) -> _dt.date | None:
    """Parse a report filter bound; an unparseable value is ignored (None)."""
    if value is None:
        return None
    text = str(value).strip()
    if not text:
        return None
    for fmt in FILTER_DATE_FORMATS:
        try:
            return _dt.datetime.strptime(text, fmt).date()
        except ValueError:
            continue
    return None


def to_key(day: _dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day
