"""Prices (fee and currency) as students had them over time.

A price log holds every save of a student's price.  Lessons are counted per student
and day before they meet prices, so a student who holds a large share of all lessons is
one row for each day by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feeledger.functions import dates, money


def price_periods(saves: DataFrame) -> DataFrame:
    """Periods of unchanged price: ``student_id, valid_from, valid_to, fee, currency``.
    The last save of a UTC day is that day's price; a period ends the day before the
    next begins, and the last has no end."""
    daily = saves.groupBy("student_id", dates.utc_date("saved_at").alias("valid_from")).agg(
        F.max_by(F.struct("fee", "currency"), F.struct("saved_at", "save_id")).alias("price"))
    order = Window.partitionBy("student_id").orderBy("valid_from")
    began = daily.withColumn("before", F.lag("price").over(order)).where(
        F.col("before").isNull() | ~F.col("before").eqNullSafe(F.col("price")))
    return began.select("student_id", "valid_from", F.date_sub(F.lead("valid_from").over(order), 1).alias("valid_to"), "price.fee", "price.currency")


def at_past_prices(counts: DataFrame, periods: DataFrame) -> DataFrame:
    """``counts`` (rows with ``student_id`` and ``lesson_date``) with ``past``, the price
    of the period that holds the day: a struct of fee and currency.  Days before the
    first period use the first; ``past`` is NULL for students without one.

    Days and periods are put in one order per student, so nothing is joined by range."""
    columns = counts.columns
    marks = periods.select("student_id", F.col("valid_from").alias("lesson_date"), F.struct("fee", "currency").alias("price"), F.lit(0).alias("kind"))
    days = counts.withColumn("kind", F.lit(1))
    order = Window.partitionBy("student_id").orderBy("lesson_date", "kind")
    before = F.last("price", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.first("price", ignorenulls=True).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return days.unionByName(marks, allowMissingColumns=True).select(*columns, "kind", F.coalesce(before, after).alias("past")).where("kind = 1").drop("kind")


def repricing_effect(lesson: DataFrame, students: DataFrame, saves: DataFrame) -> DataFrame:
    """Per month and currency, the fees of all lessons at the prices of their days and
    at the students' current prices, and the difference."""
    counts = lesson.where(F.col("lesson_date").isNotNull() & F.col("student_id").isNotNull()).groupBy("student_id", "lesson_date").agg(F.count(F.lit(1)).alias("lessons"))
    priced = at_past_prices(counts, price_periods(saves)).join(students.select("student_id", F.struct("fee", "currency").alias("current")), "student_id")
    side = lambda price, past: F.struct(F.col(f"{price}.currency").alias("currency"), (money.fee_or_zero(F.col(f"{price}.fee")) * F.col("lessons")).alias("fees"), F.lit(past).alias("past"))
    sides = priced.withColumn("past", F.coalesce("past", "current")).select(
        dates.month_end("lesson_date").alias("month"), F.inline(F.array(side("past", True), side("current", False)))).where("currency IS NOT NULL")
    total = lambda past: F.coalesce(F.sum(F.when(F.col("past") == past, F.col("fees"))), F.lit(0)).cast(money.SUM_TYPE)
    sums = sides.groupBy("month", "currency").agg(total(True).alias("at_past_fees"), total(False).alias("at_current_fees"))
    return sums.withColumn("change", (F.col("at_current_fees") - F.col("at_past_fees")).cast(money.SUM_TYPE))


def invoices(lesson: DataFrame, saves: DataFrame, as_of) -> DataFrame:
    """Monthly invoices per student and currency.  A lesson is billed once, at the price
    of its day, in the month that it was held or entered (UTC), whichever is later, once
    that month has ended by ``as_of``."""
    key = ["student_id", "lesson_date", "lesson_type"]
    once = lesson.where("lesson_date IS NOT NULL").groupBy(*key).agg(F.min_by(dates.utc_date("loaded_at"), "arrival_order").alias("loaded"))
    month = dates.month_end(F.greatest("lesson_date", "loaded"))
    due = once.withColumn("invoice_month", month).where(F.col("invoice_month") <= dates.as_date(as_of))
    counts = due.groupBy("student_id", "lesson_date", "invoice_month").agg(F.count(F.lit(1)).alias("n"))
    late = F.col("invoice_month") > dates.month_end("lesson_date")
    return at_past_prices(counts, price_periods(saves)).where("past.currency IS NOT NULL").groupBy(
        "student_id", "invoice_month", F.col("past.currency").alias("currency")).agg(
        F.sum("n").alias("lessons"), F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).alias("late_lessons"),
        F.sum(money.fee_or_zero(F.col("past.fee")) * F.col("n")).cast(money.SUM_TYPE).alias("amount"))
