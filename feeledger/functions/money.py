"""Money arithmetic.

Fees are summed as decimals (exact, independent of partitioning), converted
as doubles in a fixed order and rounded once per day to cents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Type of a per-day or per-group fee sum.
SUM_TYPE = "decimal(28,2)"
#: Type of a sum of per-day sums (weekly and monthly reports).
ROLLUP_TYPE = "decimal(38,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_cents(x) -> Column:
    """Round a double to cents, ties to even on the scaled value.

    This is ``rint(x * 100) / 100``: 0.125 gives 0.12 and 1.015 gives 1.01
    (1.015 * 100 is just below 101.5).  Spark's ``round`` and ``bround`` work
    on the decimal text of the double and differ on such values.
    """
    return F.rint(_col(x) * F.lit(100.0)) / F.lit(100.0)


def zero_if_null(x) -> Column:
    return F.coalesce(_col(x), F.lit(0))


def fee_or_zero(fee) -> Column:
    """A fee as a ``decimal(28,2)`` term, NULL counting as 0."""
    return F.coalesce(_col(fee), F.lit(0)).cast(SUM_TYPE)
