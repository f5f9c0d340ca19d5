"""Parameters shared by the named jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.functions import dates


def last_load_date(lesson: DataFrame) -> dt.date:
    """UTC day of the newest stored lesson: the date the data stands at.

    A single-column global aggregate (partial per task), used to default
    ``as_of`` to the day of the latest load rather than the wall clock, so
    that a rerun over the same tables gives the same reports.
    """
    value = lesson.agg(F.max(dates.utc_date("loaded_at"))).first()[0]
    if value is None:
        raise ValueError("the lesson table is empty; pass as_of explicitly")
    return value


def to_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def resolve_as_of(as_of, lesson: DataFrame) -> dt.date:
    """``as_of`` as a date, defaulting to :func:`last_load_date`."""
    return last_load_date(lesson) if as_of is None else to_date(as_of)
