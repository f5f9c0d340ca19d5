"""Named data-quality and activity jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feeledger.operators import quality as qa
from feeledger.plans.common import resolve_as_of
from feeledger.sources import tables


def orphan_lessons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lessons that fall out of revenue because their student is not registered."""
    return qa.orphan_lessons(tables.lesson(spark, tables_dir), tables.students(spark, tables_dir))


def unpriced_lessons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student, lessons dropped or priced at zero for want of a fee or a
    known currency."""
    return qa.unpriced_lessons(tables.lesson(spark, tables_dir), tables.students(spark, tables_dir))


def duplicate_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students listed more than once, whose lessons count more than once."""
    return qa.duplicate_students(tables.lesson(spark, tables_dir), tables.students(spark, tables_dir))


def duplicate_lesson_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lesson keys stored more than once."""
    return qa.duplicate_lesson_keys(tables.lesson(spark, tables_dir))


def student_name_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lessons whose copied name differs from the registered one."""
    return qa.student_name_mismatch(tables.lesson(spark, tables_dir), tables.students(spark, tables_dir))


def lessons_per_student_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lesson count and distinct lesson days per registered student and month."""
    return qa.lessons_per_student_month(tables.lesson(spark, tables_dir), tables.students(spark, tables_dir))


def active_students_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct students with lessons, per month."""
    return qa.active_students_monthly(tables.lesson(spark, tables_dir))


def active_students_monthly_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct students with lessons, per month."""
    return qa.active_students_monthly_approx(tables.lesson(spark, tables_dir))


def student_retention(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Of the students who began in a month, how many had lessons in each later month up to
    that of ``as_of``."""
    lesson = tables.lesson(spark, tables_dir)
    return qa.retention(lesson, resolve_as_of(as_of, lesson))
