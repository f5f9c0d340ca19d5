"""Named revenue jobs over the stored tables.

Every job takes ``(spark, tables_dir, ...)`` and returns a lazy DataFrame.
``as_of`` defaults to the UTC day of the newest stored lesson
(:func:`feeledger.plans.common.last_load_date`); rates come from the newest
usable snapshot fetched by the end of that day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feeledger.functions import dates, money
from feeledger.operators import periods, prices, rates as fx, revenue as rv
from feeledger.plans.common import resolve_as_of, to_date
from feeledger.session import stored as saved
from feeledger.sources import tables


def _inputs(spark: SparkSession, tables_dir: str):
    return tables.lesson(spark, tables_dir), tables.students(spark, tables_dir)


# --- detail ---------------------------------------------------------------

def lessons_with_fees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lesson joined to its student's fee and currency (inner join; a
    student listed k times gives k rows; unknown students vanish)."""
    lesson, students = _inputs(spark, tables_dir)
    return rv.lessons_with_fees(lesson, students)


def lessons_on_day(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """The joined, priced lessons of one day (default: the last load day).
    The day filter is pushed into the lesson scan."""
    lesson, students = _inputs(spark, tables_dir)
    day = resolve_as_of(day, lesson)
    todays = lesson.where(F.col("lesson_date") == dates.as_date(day))
    return rv.lessons_with_fees(todays, students, lesson_columns=rv.LESSON_COLUMNS)


def first_joined_lessons(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` joined lessons in arrival order; a lesson joining
    several student rows is ordered by fee, then currency (NULLs first).
    A top-n (per-partition top-n, then merge), not a full sort."""
    joined = lessons_with_fees(spark, tables_dir)
    order = [F.col("arrival_order").asc(), F.col("fee").asc_nulls_first(),
             F.col("currency").asc_nulls_first()]
    return joined.orderBy(*order).limit(n)


def revenue_by_day_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fee revenue and joined-lesson count per lesson day and currency code."""
    lesson, students = _inputs(spark, tables_dir)
    return rv.revenue_by_day_currency(lesson, students).select(
        "lesson_date", "currency", "revenue", "lessons")


def revenue_by_lesson_type_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lesson count and fee revenue per day, lesson type (exact text; NULL is
    its own group) and currency."""
    lesson, students = _inputs(spark, tables_dir)
    priced = rv.priced_lessons(lesson, students, extra_columns=["lesson_type"])
    return rv.revenue_by(priced, ["lesson_date", "lesson_type", "currency"]).select(
        "lesson_date", "lesson_type", "currency", "lessons", "revenue")


# --- daily, weekly and monthly reports -------------------------------------

def _daily(spark: SparkSession, tables_dir: str, as_of, totals: rv.Totals,
           lesson: DataFrame | None = None):
    stored, students = _inputs(spark, tables_dir)
    lesson = stored if lesson is None else lesson
    as_of = resolve_as_of(as_of, stored)
    q = fx.rates_as_of(tables.rate_snapshots(spark, tables_dir), as_of).q
    # The long aggregate is tiny (days x currencies).  It is written down so that
    # the currency discovery and the pivot share one pass over the lessons, and
    # not cached: Spark would reuse a cached plan after the table has changed.
    long = saved(rv.revenue_by_day_currency(lesson, students), "daily-sums")
    return rv.daily_report(long, q, totals), as_of


def daily_revenue(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Revenue per lesson day: one column per currency and the EUR and KRW
    totals at the snapshot rates in force on ``as_of``."""
    return _daily(spark, tables_dir, as_of, rv.V2_TOTALS)[0]


def daily_revenue_v1_totals(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Daily report with the first version's totals (EUR fees left out)."""
    return _daily(spark, tables_dir, as_of, rv.V1_TOTALS)[0]


def daily_revenue_full_totals(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Daily report whose EUR total also converts KRW fees."""
    return _daily(spark, tables_dir, as_of, rv.FULL_TOTALS)[0]


def daily_revenue_at_dated_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily report converted with the rates in force on each lesson day
    (days before the first usable snapshot use the earliest one)."""
    lesson, students = _inputs(spark, tables_dir)
    long = saved(rv.revenue_by_day_currency(lesson, students), "daily-sums")
    codes = rv.report_currencies([r[0] for r in long.select("currency").distinct().collect()])
    wide = rv.pivot_currencies(long, codes)
    in_force = fx.rates_in_force(tables.rate_snapshots(spark, tables_dir),
                                 wide.select("lesson_date"), "lesson_date", before_first="earliest")
    priced = wide.join(in_force, "lesson_date", "left")
    q = {"EUR": F.lit(1.0), "USD": F.col("q_usd"), "RUB": F.col("q_rub"), "KRW": F.col("q_krw")}
    return rv.with_totals(priced, q, rv.V2_TOTALS).select(
        "lesson_date", *[rv.currency_column(c) for c in codes], "total_eur", "total_krw",
        F.col("fetched_at").alias("rate_fetched_at"))


def weekly_revenue(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Monday-to-Sunday sums of the daily report labelled by the Sunday,
    including weeks after ``as_of``, with zero rows for empty weeks."""
    daily, _ = _daily(spark, tables_dir, as_of, rv.V2_TOTALS)
    return periods.rollup(daily, periods.WEEK)


def weekly_revenue_as_of(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Weekly report leaving out lessons dated after ``as_of``."""
    daily, as_of = _daily(spark, tables_dir, as_of, rv.V2_TOTALS)
    return periods.rollup(daily, periods.WEEK, as_of=as_of)


def monthly_revenue(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Calendar-month sums of the daily report up to ``as_of``, labelled by
    the month's last day, with zero rows for empty months."""
    daily, as_of = _daily(spark, tables_dir, as_of, rv.V2_TOTALS)
    return periods.rollup(daily, periods.MONTH, as_of=as_of)


REPORT_MEASURES = ["eur", "krw", "rub", "usd", "total_eur", "total_krw"]


def _column_sums(report: DataFrame, tag: str) -> DataFrame:
    """``(measure, tag, value)`` rows: each measure's sum, NULL as 0."""
    # Every measure is a whole number of cents, so the sums are exact decimals.
    pairs = ", ".join(f"'{m}', CAST(coalesce({m}, 0) AS {money.ROLLUP_TYPE})" for m in REPORT_MEASURES)
    return (report.select(F.expr(f"stack({len(REPORT_MEASURES)}, {pairs}) AS (measure, value)"))
            .groupBy("measure").agg(F.sum("value").cast("double").alias("value"))
            .withColumn("tag", F.lit(tag)))


def rollup_reconciliation(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Check that the weekly and monthly reports add up to the daily report:
    one row per measure with the four sums and two agreement flags."""
    daily, as_of = _daily(spark, tables_dir, as_of, rv.V2_TOTALS)
    weekly = periods.rollup(daily, periods.WEEK)
    monthly = periods.rollup(daily, periods.MONTH, as_of=as_of)
    to_as_of = daily.where(F.col("lesson_date") <= dates.as_date(as_of))
    parts = (_column_sums(daily, "daily_sum")
             .unionByName(_column_sums(weekly, "weekly_sum"))
             .unionByName(_column_sums(to_as_of, "daily_sum_to_as_of"))
             .unionByName(_column_sums(monthly, "monthly_sum")))
    tags = ["daily_sum", "weekly_sum", "daily_sum_to_as_of", "monthly_sum"]
    sums = parts.groupBy("measure").agg(
        *[F.coalesce(F.sum(F.when(F.col("tag") == t, F.col("value"))), F.lit(0.0)).alias(t) for t in tags])

    def agrees(a, b):
        a, b = F.col(a), F.col(b)
        return F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b))

    return sums.select("measure", *tags,
                       agrees("weekly_sum", "daily_sum").alias("weekly_ok"),
                       agrees("monthly_sum", "daily_sum_to_as_of").alias("monthly_ok"))


# --- per-student and per-currency views -------------------------------------

def _q_literals(spark, tables_dir, as_of) -> dict:
    return fx.rates_as_of(tables.rate_snapshots(spark, tables_dir), as_of).q


def _q_of(code_col, q: dict):
    """``q[code]`` for the four report currencies, NULL for any other code."""
    expr = F.when(code_col == F.lit("EUR"), F.lit(1.0))
    for code in ("USD", "RUB", "KRW"):
        expr = expr.when(code_col == F.lit(code), F.lit(float(q[code])))
    return expr


def _equivalents(q: dict) -> list:
    """``revenue`` in EUR and KRW, rounded once to cents."""
    amount = F.col("revenue").cast("double")
    qc = _q_of(F.col("currency"), q)
    amount_eur = F.when(F.col("currency") == "EUR", amount).otherwise(money.round_cents(amount / qc))
    amount_krw = F.when(F.col("currency") == "KRW", amount).otherwise(
        money.round_cents(amount / qc * F.lit(float(q["KRW"]))))
    return [amount_eur.alias("amount_eur"), amount_krw.alias("amount_krw")]


def revenue_by_student_month(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Revenue per student, calendar month and currency, with EUR and KRW
    equivalents (NULL for currencies outside the four report currencies)."""
    lesson, students = _inputs(spark, tables_dir)
    as_of = resolve_as_of(as_of, lesson)
    q = _q_literals(spark, tables_dir, as_of)
    sums = rv.revenue_by_student(lesson.withColumn("month", dates.month_end("lesson_date")), students, ["month"])
    return sums.select("student_id", "month", "currency", "lessons", "revenue", *_equivalents(q))


def _report_currency_sums(lesson, students, as_of, keys):
    known = lesson.where(F.col("lesson_date") <= dates.as_date(as_of)).withColumn("month", dates.month_end("lesson_date"))
    sums = rv.revenue_by_student(known, students.where(F.col("currency").isin(*rv.REPORT_CURRENCIES)), [k for k in keys if k != "student_id"])
    return sums.groupBy(*keys, "currency").agg(F.sum("revenue").cast(money.SUM_TYPE).alias("revenue"), F.sum("lessons").alias("lessons"))


def top_students_by_revenue(spark: SparkSession, tables_dir: str, as_of=None, k: int = 10) -> DataFrame:
    """The ``k`` students with the most revenue in EUR over lessons up to
    ``as_of``.  Per student the fee sums per currency are exact decimals,
    converted once and rounded to cents; ties go to the smaller id."""
    lesson, students = _inputs(spark, tables_dir)
    as_of = resolve_as_of(as_of, lesson)
    q = _q_literals(spark, tables_dir, as_of)
    sums = _report_currency_sums(lesson, students, as_of, ["student_id"])
    per_ccy = {c: F.sum(F.when(F.col("currency") == c, F.col("revenue").cast("double"))) for c in ("EUR", "KRW", "RUB", "USD")}
    per_student = sums.groupBy("student_id").agg(
        *[F.coalesce(v, F.lit(0.0)).alias(c) for c, v in per_ccy.items()],
        F.sum("lessons").alias("lessons"))
    value = (F.col("EUR") + F.col("KRW") / F.lit(float(q["KRW"])) + F.col("RUB") / F.lit(float(q["RUB"]))
             + F.col("USD") / F.lit(float(q["USD"])))
    ranked = (per_student.select("student_id", money.round_cents(value).alias("value_eur"), "lessons")
              .orderBy(F.col("value_eur").desc(), F.col("student_id").asc()).limit(k))
    # The window below runs over at most k rows.
    order = Window.orderBy(F.col("value_eur").desc(), F.col("student_id").asc())
    return ranked.select(F.row_number().over(order).alias("rank"), "student_id", "value_eur", "lessons")


def currency_share_monthly(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Each report currency's share of a month's revenue, in EUR at the
    snapshot rates, over lessons up to ``as_of``."""
    lesson, students = _inputs(spark, tables_dir)
    as_of = resolve_as_of(as_of, lesson)
    q = _q_literals(spark, tables_dir, as_of)
    sums = _report_currency_sums(lesson, students, as_of, ["month"])
    value = F.col("revenue").cast("double") / _q_of(F.col("currency"), q)
    valued = sums.select("month", "currency", value.alias("value_eur"))
    month_total = F.sum("value_eur").over(Window.partitionBy("month"))
    return valued.select("month", "currency", "value_eur",
                         F.when(month_total != 0, F.col("value_eur") / month_total).alias("share"))


# --- timing of lessons ------------------------------------------------------

def future_lessons(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Joined lessons dated after ``as_of`` per month and currency: they count
    in daily and weekly reports but not yet in monthly ones."""
    lesson, students = _inputs(spark, tables_dir)
    as_of = resolve_as_of(as_of, lesson)
    ahead = lesson.where(F.col("lesson_date") > dates.as_date(as_of))
    priced = rv.priced_lessons(ahead, students).withColumn("month", dates.month_end("lesson_date"))
    return rv.revenue_by(priced, ["month", "currency"]).select("month", "currency", "lessons", "revenue")


def _weekly_priced(spark, tables_dir):
    lesson, students = _inputs(spark, tables_dir)
    priced = rv.priced_lessons(lesson, students, extra_columns=["loaded_at"])
    return priced.select(dates.week_end("lesson_date").alias("week"), "currency", "fee",
                         dates.utc_date("loaded_at").alias("load_day"))


def late_lessons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week and currency, the joined lessons loaded (UTC day) only after
    their week's Sunday: count, fees and the longest delay in days."""
    late = _weekly_priced(spark, tables_dir).where(F.col("load_day") > F.col("week"))
    return late.groupBy("week", "currency").agg(
        F.count(F.lit(1)).alias("late_lessons"),
        F.sum("fee").cast(money.SUM_TYPE).alias("late_revenue"),
        F.max(F.datediff("load_day", "week")).cast("int").alias("max_delay_days"))


def weekly_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week and currency, fees known when the week closed (loaded by its
    Sunday, UTC) against fees known now."""
    priced = _weekly_priced(spark, tables_dir)
    closed = F.col("load_day") <= F.col("week")
    sums = priced.groupBy("week", "currency").agg(
        F.sum(F.when(closed, F.col("fee")).otherwise(F.lit(0).cast(money.SUM_TYPE))).cast(money.SUM_TYPE).alias("at_close"),
        F.sum("fee").cast(money.SUM_TYPE).alias("final"))
    return sums.select("week", "currency", "at_close", "final",
                       (F.col("final") - F.col("at_close")).cast(money.SUM_TYPE).alias("change"))


def monthly_report_history(spark: SparkSession, tables_dir: str, first_run=None, last_run=None) -> DataFrame:
    """Monthly totals as each nightly run from ``first_run`` to ``last_run``
    would have shown them (default: the seven days ending at the last load).

    Run ``d`` sees lessons loaded by the end of ``d`` (UTC) and dated on or
    before ``d``, converted at the rates in force on ``d``.  A lesson first
    counts in run ``greatest(load day, lesson day)``; day-level sums are
    fanned out to the runs that include them with a generator, so the work
    grows with days x runs, never lessons x runs.
    """
    lesson, students = _inputs(spark, tables_dir)
    last_run = resolve_as_of(last_run, lesson)
    first_run = last_run - dt.timedelta(days=6) if first_run is None else to_date(first_run)
    lo, hi = dates.as_date(first_run), dates.as_date(last_run)
    priced = rv.priced_lessons(lesson, students, extra_columns=["loaded_at"])
    first_seen = F.greatest(dates.utc_date("loaded_at"), F.col("lesson_date"))
    day_sums = (priced.withColumn("first_seen", first_seen).where(F.col("first_seen") <= hi)
                .groupBy("lesson_date", "currency", "first_seen")
                .agg(F.sum("fee").alias("fee")))
    per_run = (day_sums.withColumn("run_date", F.explode(F.sequence(F.greatest("first_seen", lo), hi)))
               .groupBy("run_date", "lesson_date")
               .agg(*[F.sum(F.when(F.col("currency") == c, F.col("fee"))).alias(rv.currency_column(c))
                      for c in rv.REPORT_CURRENCIES]))
    runs = spark.range(1).select(F.explode(F.sequence(lo, hi)).alias("run_date"))
    in_force = fx.rates_in_force(tables.rate_snapshots(spark, tables_dir), runs, "run_date",
                                 before_first="none")
    missing = F.raise_error(F.lit("no usable exchange-rate snapshot for a run date"))
    q = {"EUR": F.lit(1.0),
         "USD": F.coalesce(F.col("q_usd"), missing.cast("double")),
         "RUB": F.col("q_rub"), "KRW": F.col("q_krw")}
    daily = rv.with_totals(per_run.join(in_force, "run_date", "left"), q, rv.V2_TOTALS)
    monthly = (daily.withColumn("month", dates.month_end("lesson_date"))
               .groupBy("run_date", "month")
               .agg(F.sum(F.col("total_eur").cast(money.ROLLUP_TYPE)).cast("double").alias("total_eur"),
                    F.sum(F.col("total_krw").cast(money.ROLLUP_TYPE)).cast("double").alias("total_krw")))
    spans = monthly.groupBy("run_date").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    spine = (spans.select("run_date", F.explode(F.sequence(F.trunc("lo", "MM"), F.trunc("hi", "MM"),
                                                         F.expr("INTERVAL 1 MONTH"))).alias("_first"))
             .select("run_date", F.last_day("_first").alias("month")))
    return (spine.join(monthly, ["run_date", "month"], "left")
            .select("run_date", "month",
                    F.coalesce("total_eur", F.lit(0.0)).alias("total_eur"),
                    F.coalesce("total_krw", F.lit(0.0)).alias("total_krw")))


def revenue_by_branch_month(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Revenue per branch, month and currency over lessons up to ``as_of``.  A
    lesson's branch is the folder of the file that it was loaded from; lessons
    without one form a group of their own."""
    lesson, students = _inputs(spark, tables_dir)
    as_of = resolve_as_of(as_of, lesson)
    q = _q_literals(spark, tables_dir, as_of)
    origin = tables.read_table(spark, tables_dir, "lesson_source")
    folder = F.regexp_extract("source_file", r"(?s)([^/]*)/[^/]*$", 1)
    branch = F.when(F.col("source_file").rlike(r"(?s)/.*/"), folder)
    known = lesson.where(F.col("lesson_date") <= dates.as_date(as_of)).join(origin.select("arrival_order", branch.alias("branch")), "arrival_order", "left")
    sums = rv.revenue_by_student(known.withColumn("month", dates.month_end("lesson_date")), students, ["branch", "month"]).groupBy("branch", "month", "currency").agg(
        F.sum("lessons").alias("lessons"), F.sum("revenue").cast(money.SUM_TYPE).alias("revenue"))
    return sums.select("branch", "month", "currency", "lessons", "revenue", *_equivalents(q))


def student_fee_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of unchanged fee and currency per student."""
    return prices.price_periods(tables.student_fee_log(spark, tables_dir))


def fee_repricing_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and currency, revenue at the prices in force on each lesson day against
    today's prices: how far the other reports reprice history."""
    lesson, students = _inputs(spark, tables_dir)
    return prices.repricing_effect(lesson, students, tables.student_fee_log(spark, tables_dir))


def student_invoices(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Monthly invoices that bill every lesson once at the price of its day; lessons
    entered late go on the next invoice."""
    lesson = tables.lesson(spark, tables_dir)
    return prices.invoices(lesson, tables.student_fee_log(spark, tables_dir), resolve_as_of(as_of, lesson))


# --- changes between two runs -------------------------------------------------

def report_change_explained(spark: SparkSession, tables_dir: str, earlier=None, later=None) -> DataFrame:
    """Why monthly totals moved between the nightly runs ``earlier`` and ``later``
    (default: the last load day and the day before).

    The earlier run's lessons are converted at both runs' rates: that part of the change
    comes from rates, and the rest from lessons that only the later run counts."""
    lesson, students = _inputs(spark, tables_dir)
    later = resolve_as_of(later, lesson)
    earlier = later - dt.timedelta(days=1) if earlier is None else to_date(earlier)
    q = {"earlier": _q_literals(spark, tables_dir, earlier), "later": _q_literals(spark, tables_dir, later)}
    known = lambda day: dates.fetched_before_end_of("loaded_at", dates.as_date(day)) & (F.col("lesson_date") <= dates.as_date(day))
    priced = rv.priced_lessons(lesson, students, extra_columns=["loaded_at"]).where(known(earlier) | known(later))
    sums = saved(priced.groupBy("lesson_date", "currency").agg(
        *[F.sum(F.when(known(day), F.col("fee"))).alias(name) for name, day in (("earlier", earlier), ("later", later))]), "run-sums")

    def totals(lessons: str, rates: str, name: str) -> DataFrame:
        daily = rv.with_totals(rv.pivot_currencies(sums, rv.REPORT_CURRENCIES, value=lessons), q[rates])
        pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast(money.ROLLUP_TYPE).alias("value")) for m in ("total_eur", "total_krw")])
        return daily.select(dates.month_end("lesson_date").alias("month"), F.inline(pairs)).withColumn("part", F.lit(name))

    parts = totals("earlier", "earlier", "before").unionByName(totals("earlier", "later", "repriced")).unionByName(totals("later", "later", "after"))
    total = lambda name: F.sum(F.when(F.col("part") == name, F.col("value"))).cast(money.ROLLUP_TYPE).alias(name)
    monthly = parts.groupBy("measure", "month").agg(total("before"), total("repriced"), total("after"))
    return monthly.select("measure", "month", F.col("before").alias("total_before"), (F.col("repriced") - F.col("before")).cast(money.ROLLUP_TYPE).alias("from_rates"),
                          (F.col("after") - F.col("repriced")).cast(money.ROLLUP_TYPE).alias("from_lessons"), F.col("after").alias("total_after"))
