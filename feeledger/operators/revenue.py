"""Lessons priced by their student's fee, and the revenue reports built on them.

Join rules (all reports): lessons join students on equal ``student_id``
(inner, so a NULL id never matches and unmatched lessons drop); a student
listed k times prices each of its lessons k times; rows with a NULL
``lesson_date`` or ``currency`` drop; a NULL fee counts as 0.

The join is a plain equi-join: Spark broadcasts ``students`` when its
measured size is under the broadcast threshold and otherwise sort-merges,
with adaptive skew-join splitting of hot student ids (a group account can
hold a large share of all lessons).  Sums are decimal, so results do not
depend on partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeledger.functions import money

LESSON_COLUMNS = ["student_id", "lesson_date", "lesson_type", "student_name"]
#: Currencies that always get a report column and take part in the totals.
REPORT_CURRENCIES = ("EUR", "KRW", "RUB", "USD")


def lessons_with_fees(lesson: DataFrame, students: DataFrame,
                      lesson_columns=(*LESSON_COLUMNS, "arrival_order")) -> DataFrame:
    """Every lesson joined to its student's ``fee`` and ``currency``; the
    students' own copy of the name is dropped."""
    dim = students.select("student_id", "fee", "currency")
    return lesson.select(*lesson_columns).join(dim, "student_id", "inner").select(
        *lesson_columns, "fee", "currency")


def priced_lessons(lesson: DataFrame, students: DataFrame, extra_columns=()) -> DataFrame:
    """Joined lessons that count in revenue: ``student_id, lesson_date,
    currency, fee`` (NULL fee as 0) plus ``extra_columns`` from the lesson."""
    facts = lesson.select("student_id", "lesson_date", *extra_columns).where(
        F.col("lesson_date").isNotNull())
    dim = students.select("student_id", "fee", "currency").where(F.col("currency").isNotNull())
    joined = facts.join(dim, "student_id", "inner")
    return joined.select("student_id", "lesson_date", *extra_columns, "currency",
                         money.fee_or_zero("fee").alias("fee"))


def revenue_by(priced: DataFrame, keys: list) -> DataFrame:
    """Fee sum (``revenue``, decimal(28,2)) and joined-row count
    (``lessons``) per ``keys``; partial aggregation runs before the shuffle."""
    return priced.groupBy(*keys).agg(
        F.sum("fee").cast(money.SUM_TYPE).alias("revenue"),
        F.count(F.lit(1)).alias("lessons"),
    )


def revenue_by_student(lesson: DataFrame, students: DataFrame, keys: list) -> DataFrame:
    """``revenue`` and ``lessons`` per student, ``keys`` and currency.  Lessons
    are counted per student before the join, so a student who holds a large
    share of all lessons is a few rows by then."""
    counts = lesson.where(F.col("lesson_date").isNotNull() & F.col("student_id").isNotNull()).groupBy("student_id", *keys).agg(F.count(F.lit(1)).alias("_n"))
    dim = students.select("student_id", "fee", "currency").where(F.col("currency").isNotNull())
    joined = counts.join(dim, "student_id", "inner")
    return joined.groupBy("student_id", *keys, "currency").agg(
        F.sum(money.fee_or_zero("fee") * F.col("_n")).cast(money.SUM_TYPE).alias("revenue"), F.sum("_n").alias("lessons"))


def revenue_by_day_currency(lesson: DataFrame, students: DataFrame) -> DataFrame:
    """``lesson_date, currency, revenue, lessons``: the long form of the daily report."""
    return revenue_by(priced_lessons(lesson, students), ["lesson_date", "currency"])


def currency_column(code: str) -> str:
    return code.lower()


def report_currencies(found: list[str]) -> list[str]:
    """Codes that get a column: the four report currencies plus any found,
    sorted by column name."""
    codes = sorted(set(REPORT_CURRENCIES) | {c for c in found if c is not None},
                   key=lambda c: (currency_column(c), c))
    names = [currency_column(c) for c in codes]
    clash = {n for n in names if names.count(n) > 1}
    if clash:
        raise ValueError(f"currency codes differ only in case: {sorted(clash)}")
    return codes


def pivot_currencies(long: DataFrame, codes: list[str], key: str = "lesson_date",
                     value: str = "revenue") -> DataFrame:
    """One column per currency code (named by the lower-cased code) holding
    ``value``; NULL where a key has no row for that code."""
    cells = [F.sum(F.when(F.col("currency") == F.lit(c), F.col(value))).cast(money.SUM_TYPE)
             .alias(currency_column(c)) for c in codes]
    return long.groupBy(key).agg(*cells)


@dataclass(frozen=True)
class Totals:
    """How the two converted totals are formed.

    Each entry lists the currencies added, in order, to ``total_eur`` and
    ``total_krw``.  Currencies not listed enter neither total.
    """

    eur_terms: tuple
    krw_terms: tuple


#: Default totals: EUR total leaves KRW fees out; KRW total converts all four.
V2_TOTALS = Totals(eur_terms=("USD", "RUB", "EUR"), krw_terms=("KRW", "USD", "RUB", "EUR"))
#: First version's totals: EUR fees are left out of both totals.
V1_TOTALS = Totals(eur_terms=("USD", "RUB"), krw_terms=("KRW", "USD", "RUB"))
#: Both totals measure the same money: the EUR total also converts KRW.
FULL_TOTALS = Totals(eur_terms=("USD", "RUB", "EUR", "KRW"), krw_terms=("KRW", "USD", "RUB", "EUR"))


def _amount(code: str) -> Column:
    return F.coalesce(F.col(currency_column(code)).cast("double"), F.lit(0.0))


def to_eur(amount: Column, code: str, q: dict) -> Column:
    """``amount / q[code]``; EUR as is."""
    return amount if code == "EUR" else amount / q[code]


def to_krw(amount: Column, code: str, q: dict) -> Column:
    """``amount / q[code] * q[KRW]``; EUR as ``amount * q[KRW]``, KRW as is."""
    if code == "KRW":
        return amount
    if code == "EUR":
        return amount * q["KRW"]
    return amount / q[code] * q["KRW"]


def _sum_terms(terms: list) -> Column:
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def with_totals(report: DataFrame, q: dict, totals: Totals = V2_TOTALS) -> DataFrame:
    """Add ``total_eur`` and ``total_krw``, rounded to cents, from currency
    columns with NULL as 0.  ``q`` maps codes to units per 1 EUR; its values
    are plain numbers (literals) or columns (per-row rates)."""
    q = {k: (v if isinstance(v, Column) else F.lit(float(v))) for k, v in q.items()}
    eur = _sum_terms([to_eur(_amount(c), c, q) for c in totals.eur_terms])
    krw = _sum_terms([to_krw(_amount(c), c, q) for c in totals.krw_terms])
    return report.withColumns({
        "total_eur": money.round_cents(eur),
        "total_krw": money.round_cents(krw),
    })


def daily_report(by_day_currency: DataFrame, q: dict, totals: Totals = V2_TOTALS,
                 codes: list[str] | None = None) -> DataFrame:
    """The wide daily report: ``lesson_date``, one decimal column per currency
    (NULL when that currency had no lesson that day) and the two totals.

    ``codes`` lists the currency columns; when omitted they are discovered
    from ``by_day_currency`` (a handful of codes brought to the driver).
    """
    if codes is None:
        found = [r[0] for r in by_day_currency.select("currency").distinct().collect()]
        codes = report_currencies(found)
    wide = pivot_currencies(by_day_currency, codes)
    return with_totals(wide, q, totals).select(
        "lesson_date", *[currency_column(c) for c in codes], "total_eur", "total_krw")


def measure_columns(report: DataFrame) -> list[str]:
    """Currency and total columns of a wide report (all but ``lesson_date``)."""
    return [c for c in report.columns if c != "lesson_date"]
