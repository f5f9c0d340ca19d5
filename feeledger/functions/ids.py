"""Student id text to integer, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sheet ids: an integer after trimming spaces.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Workbook ids: a whole number, where numeric cells come through as '1043.0'.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sheet_student_id(text) -> Column:
    """``bigint`` for integer text (surrounding spaces allowed), else NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def workbook_student_id(text) -> Column:
    """``bigint`` for whole-number text such as ``'1043'`` or ``'1043.0'``,
    else NULL."""
    t = F.trim(_col(text))
    integer_part = F.regexp_replace(t, r"\.0*$", "")
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), integer_part.try_cast("bigint"))


def is_blank(text) -> Column:
    """NULL or only spaces."""
    t = _col(text)
    return t.isNull() | (F.trim(t) == F.lit(""))
