"""Daily fee sums that are kept up to date by differences.

A run adds lessons loaded since the last one, takes back those that a repair moved to
quarantine, and moves the lessons of students whose price changed from the old price to
the new one.  Everything else stays as it was counted.  A student's price is the last one
saved, and it applies to all their lessons.

The sums are a :class:`~feeledger.sinks.versions.VersionedTable`: a run that stops halfway
leaves the last sums, and what each run had seen is published together with its sums, so
a repeated run changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.functions import dates, money
from feeledger.plans.common import to_date
from feeledger.session import stored
from feeledger.sinks.lesson_table import QUARANTINE, TABLE_SCHEMA
from feeledger.sinks.versions import Version, VersionedTable

SUMS = "lesson_date date, currency string, revenue decimal(28,2), lessons bigint, changed_on date"
RUNS = "run_date date, lesson_version bigint"


def read_daily_sums(spark: SparkSession, sums_path: str) -> DataFrame:
    """Fee sum and number of lessons per day and currency, and the last run that changed
    them (none for what the first run found)."""
    return VersionedTable(spark, sums_path).read(SUMS)


def refresh_daily_sums(spark: SparkSession, lesson_path: str, sums_path: str, saves: DataFrame, run_date) -> DataFrame:
    """Bring the sums at ``sums_path`` up to the end of ``run_date`` (UTC) and return them.

    ``lesson_path`` is the lesson table and ``saves`` the log of saved prices.  The first
    run counts everything.  A run for a day before the last run changes nothing."""
    run_date = to_date(run_date)
    sums, lessons = VersionedTable(spark, sums_path), VersionedTable(spark, lesson_path)
    base, now = sums.current(), lessons.current()
    last = sums.read(RUNS, base, "runs").agg(F.max(F.struct("run_date", "lesson_version"))).first()[0]
    if last and (run_date < last.run_date or (run_date, now.number) == tuple(last)):
        return sums.read(SUMS, base)
    by = lambda time, day: dates.fetched_before_end_of(time, dates.as_date(day)) if day else F.lit(False)
    since = last.run_date if last else None

    # Lessons that counted at the last run (was) and that count now (is).
    known = lessons.read(TABLE_SCHEMA, now).where(by("loaded_at", run_date))
    new = known.where(~by("loaded_at", since)).select("student_id", "lesson_date", F.lit(0).alias("was"), F.lit(1).alias("is"))
    taken_out = _quarantined_since(lessons, last.lesson_version, now) if last else known.limit(0)
    removed = taken_out.where(by("loaded_at", since)).select("student_id", "lesson_date", F.lit(1).alias("was"), F.lit(0).alias("is"))
    moved = stored(_counts(new.unionByName(removed)), "changed-lessons")

    saves = saves.where(by("saved_at", run_date))
    if last:
        touched = moved.select("student_id").union(saves.where(~by("saved_at", since)).select("student_id")).distinct()
        saves = saves.join(stored(touched, "touched-students"), "student_id", "left_semi")
    order = F.struct("saved_at", "save_id")
    price = F.struct("fee", "currency")
    prices = stored(saves.groupBy("student_id").agg(F.max_by(price, order).alias("new_price"), F.max_by(price, F.when(by("saved_at", since), order)).alias("old_price")), "prices")
    if last:
        repriced = prices.where(~F.col("new_price").eqNullSafe(F.col("old_price"))).select("student_id")
        stay = known.where(by("loaded_at", since)).join(repriced, "student_id", "left_semi")
        moved = moved.unionByName(_counts(stay.select("student_id", "lesson_date", F.lit(1).alias("was"), F.lit(1).alias("is"))))

    side = lambda price, count, sign: F.struct(F.col(f"{price}.currency").alias("currency"), (money.fee_or_zero(F.col(f"{price}.fee")) * F.col(count) * sign).alias("revenue"),
                                               (F.col(count) * sign).alias("lessons"))
    changes = moved.join(prices, "student_id").select("lesson_date", F.inline(F.array(side("old_price", "was", -1), side("new_price", "is", 1)))).where("currency IS NOT NULL").groupBy(
        "lesson_date", "currency").agg(F.sum("revenue").alias("more"), F.sum("lessons").alias("more_lessons"))
    merged = sums.read(SUMS, base).join(changes, ["lesson_date", "currency"], "full_outer")
    total = lambda before, more: F.coalesce(before, F.lit(0)) + F.coalesce(more, F.lit(0))
    changed = (F.coalesce("more", F.lit(0)) != 0) | (F.coalesce("more_lessons", F.lit(0)) != 0)
    result = merged.select("lesson_date", "currency", total("revenue", "more").cast(money.SUM_TYPE).alias("revenue"), total("lessons", "more_lessons").alias("lessons"),
                           F.when(changed & F.lit(last is not None), dates.as_date(run_date)).otherwise(F.col("changed_on")).alias("changed_on")).where("lessons > 0")
    run = spark.createDataFrame([(run_date, now.number)], RUNS)
    return sums.read(SUMS, sums.replace(result, base, runs=run))


def _counts(lessons: DataFrame) -> DataFrame:
    """Lessons per student and day: few rows, whoever holds most of them."""
    return lessons.where("lesson_date IS NOT NULL").groupBy("student_id", "lesson_date").agg(F.sum("was").alias("was"), F.sum("is").alias("is"))


def _quarantined_since(lessons: VersionedTable, number: int, now: Version) -> DataFrame:
    seen = lessons.version(number).folders.get(QUARANTINE, ())
    new = [folder for folder in now.folders.get(QUARANTINE, ()) if folder not in seen]
    return lessons.read(TABLE_SCHEMA, Version(now.number, {QUARANTINE: tuple(new)}), QUARANTINE)
