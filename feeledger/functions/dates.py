"""Date parsing and calendar labels as Spark column expressions.

All of these stay inside the JVM (no Python per row) and are independent of
the session time zone where a UTC day is meant.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sheet dates: year.month.day with dots, four-digit year, one- or two-digit
# month and day, nothing else.
DOTTED_DATE_PATTERN = r"^[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}$"

# Workbook date cells (after trimming spaces).
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
US_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
SERIAL_DAY_PATTERN = r"^[0-9]+$"
# Excel serial day numbers count days after 1899-12-30; 2958465 is 9999-12-31.
EXCEL_EPOCH = "1899-12-30"
MAX_EXCEL_SERIAL = 2958465


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value) -> Column:
    """A literal date column from a ``datetime.date`` or ISO text."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def strict_dotted_date(text) -> Column:
    """Parse ``yyyy.M.d`` text strictly; anything else (or an impossible
    calendar day such as 2021.02.30) gives NULL."""
    t = _col(text)
    return F.when(t.rlike(DOTTED_DATE_PATTERN), F.try_to_date(t, "yyyy.M.d"))


def workbook_date(text) -> Column:
    """Parse a workbook date cell of mixed formats to a date, or NULL.

    Accepted after trimming spaces: ``yyyy-MM-dd`` with an optional
    `` HH:mm:ss`` time (dropped), ``yyyy.M.d``, ``MM/dd/yyyy`` and a whole
    Excel serial day number from 1 to 2958465.
    """
    t = F.trim(_col(text))
    serial = t.try_cast("bigint")
    return (
        F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(ISO_DATETIME_PATTERN),
              F.to_date(F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss"))))
        .when(t.rlike(DOTTED_DATE_PATTERN), F.try_to_date(t, "yyyy.M.d"))
        .when(t.rlike(US_DATE_PATTERN), F.try_to_date(t, "MM/dd/yyyy"))
        .when(t.rlike(SERIAL_DAY_PATTERN) & serial.between(1, MAX_EXCEL_SERIAL),
              F.date_add(F.lit(EXCEL_EPOCH).cast("date"), serial.cast("int")))
    )


def utc_date(ts) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def day_start_seconds(day) -> Column:
    """Epoch seconds of 00:00 UTC on ``day`` (a date column)."""
    return F.unix_date(_col(day)).cast("bigint") * F.lit(86400)


def fetched_before_end_of(ts, day) -> Column:
    """True when ``ts`` lies before ``day`` plus one day, UTC."""
    return F.unix_seconds(_col(ts)) < day_start_seconds(F.date_add(_col(day), 1))


def week_end(day) -> Column:
    """The Sunday closing the Monday-to-Sunday week of ``day``."""
    return F.next_day(F.date_sub(_col(day), 1), "Sun")


def month_end(day) -> Column:
    """The last day of the calendar month of ``day``."""
    return F.last_day(_col(day))
