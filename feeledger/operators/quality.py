"""Data-quality views over the stored lessons and students.

Each explains why revenue differs from a naive count: lessons of unknown
students, unpriced lessons, students listed twice, repeated lesson keys and
names that drifted from the registered one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feeledger.functions import dates
from feeledger.operators.revenue import REPORT_CURRENCIES

LESSON_KEY = ["student_id", "lesson_date", "lesson_type"]


def orphan_lessons(lesson: DataFrame, students: DataFrame) -> DataFrame:
    """Lesson rows whose student id is NULL or not registered (anti-join:
    a NULL id never matches, so it is kept)."""
    return lesson.select("student_id", "lesson_date", "lesson_type", "student_name", "arrival_order").join(
        students.select("student_id"), "student_id", "left_anti")


NULL_FEE = "null_fee"
NULL_CURRENCY = "null_currency"
OTHER_CURRENCY = "other_currency"


def unpriced_lessons(lesson: DataFrame, students: DataFrame) -> DataFrame:
    """Per student and problem, joined lessons that reports drop or price at
    zero: NULL fee, NULL currency, or a currency outside the four report
    currencies (first problem in that order wins)."""
    # Counted per student before the join, so no student is a hot key there.
    joined = lesson.groupBy("student_id").agg(F.count(F.lit(1)).alias("n")).join(
        students.select("student_id", "fee", "currency"), "student_id", "inner")
    problem = (F.when(F.col("fee").isNull(), F.lit(NULL_FEE))
               .when(F.col("currency").isNull(), F.lit(NULL_CURRENCY))
               .when(~F.col("currency").isin(*REPORT_CURRENCIES), F.lit(OTHER_CURRENCY)))
    return (joined.select("student_id", problem.alias("problem"), "n")
            .where(F.col("problem").isNotNull())
            .groupBy("student_id", "problem").agg(F.sum("n").alias("lessons")))


def duplicate_students(lesson: DataFrame, students: DataFrame) -> DataFrame:
    """Students listed more than once: listings, distinct non-NULL fees, their
    lesson rows and the extra joined rows the repetition creates."""
    listed = (students.groupBy("student_id")
              .agg(F.count(F.lit(1)).alias("listings"), F.count_distinct("fee").alias("distinct_fees"))
              .where(F.col("listings") > 1))
    # Count lessons per id first (partial aggregation absorbs hot ids), then
    # join the small per-id counts.
    per_id = lesson.groupBy("student_id").agg(F.count(F.lit(1)).alias("lessons"))
    joined = listed.join(per_id, "student_id", "left")
    lessons = F.coalesce(F.col("lessons"), F.lit(0)).cast("bigint")
    return joined.select("student_id", "listings", "distinct_fees", lessons.alias("lessons"),
                         (lessons * (F.col("listings") - 1)).alias("extra_rows"))


def duplicate_lesson_keys(lesson: DataFrame) -> DataFrame:
    """Lesson keys held by two or more rows (exact text, NULLs equal):
    copies, first and last arrival, distinct non-NULL names."""
    return (lesson.groupBy(*LESSON_KEY)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("arrival_order").alias("first_arrival"),
                 F.max("arrival_order").alias("last_arrival"),
                 F.count_distinct("student_name").alias("names"))
            .where(F.col("copies") >= 2))


def student_name_mismatch(lesson: DataFrame, students: DataFrame) -> DataFrame:
    """Joined pairs whose names differ after trimming spaces (case-sensitive;
    NULL against a name differs, NULL against NULL does not)."""
    joined = lesson.select("arrival_order", "student_id", F.col("student_name").alias("lesson_name")).join(
        students.select("student_id", "student_name"), "student_id", "inner")
    same = F.trim(F.col("lesson_name")).eqNullSafe(F.trim(F.col("student_name")))
    return joined.where(~same).select("arrival_order", "student_id", "lesson_name", "student_name")


def lessons_per_student_month(lesson: DataFrame, students: DataFrame) -> DataFrame:
    """Lesson rows and distinct lesson days per registered student and month
    (a semi-join, so a student listed twice is not counted twice)."""
    per_month = (lesson.select("student_id", "lesson_date").where(F.col("lesson_date").isNotNull())
                 .groupBy("student_id", dates.month_end("lesson_date").alias("month"))
                 .agg(F.count(F.lit(1)).alias("lessons"), F.count_distinct("lesson_date").alias("distinct_days")))
    return per_month.join(students.select("student_id"), "student_id", "left_semi")


def _active(lesson: DataFrame) -> DataFrame:
    return (lesson.select("student_id", "lesson_date")
            .where(F.col("student_id").isNotNull() & F.col("lesson_date").isNotNull())
            .select("student_id", dates.month_end("lesson_date").alias("month")))


def active_students_monthly(lesson: DataFrame) -> DataFrame:
    """Exact distinct students and lesson rows per month: per-(month, id)
    counts first, so each id is shuffled once per map task and month."""
    per_student = _active(lesson).groupBy("month", "student_id").agg(F.count(F.lit(1)).alias("n"))
    return per_student.groupBy("month").agg(F.count(F.lit(1)).alias("students"),
                                            F.sum("n").cast("bigint").alias("lessons"))


def active_students_monthly_approx(lesson: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct students per month (relative
    standard deviation ``rsd``) with exact lesson rows; one shuffle of small
    sketches whatever the volume."""
    return _active(lesson).groupBy("month").agg(
        F.approx_count_distinct("student_id", rsd).cast("bigint").alias("students_approx"),
        F.count(F.lit(1)).alias("lessons"))


def retention(lesson: DataFrame, as_of) -> DataFrame:
    """Per month in which students began and number of months later: the students who began
    then, and how many of them had a lesson.  Lessons after ``as_of`` do not count."""
    last = dates.as_date(as_of)
    months = lesson.where(F.col("lesson_date") <= last).select("student_id", dates.month_end("lesson_date").alias("month")).distinct()
    began = months.withColumn("began_in", F.min("month").over(Window.partitionBy("student_id")))
    later = lambda month, first: (12 * (F.year(month) - F.year(first)) + F.month(month) - F.month(first)).cast("int")
    active = began.groupBy("began_in", later(F.col("month"), F.col("began_in")).alias("months_later")).agg(F.count(F.lit(1)).alias("active"))
    students = began.where("month = began_in").groupBy("began_in").agg(F.count(F.lit(1)).alias("students"))
    every = students.select("began_in", "students", F.explode(F.sequence(F.lit(0), later(last, F.col("began_in")))).alias("months_later"))
    found = F.coalesce("active", F.lit(0))
    return every.join(active, ["began_in", "months_later"], "left").select("began_in", "months_later", "students", found.alias("active"), (found / F.col("students")).alias("share"))
