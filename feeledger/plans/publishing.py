"""Jobs that write: saved CSV reports, loads into the lesson table and the
nightly run (load, then report)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feeledger.functions import money
from feeledger.operators import loading as ld, periods, rates as fx, revenue as rv, validation as checks
from feeledger.plans import loading, reports
from feeledger.plans.common import resolve_as_of
from feeledger.session import new_work_dir, stored as saved
from feeledger.sinks import csv_reports, lesson_table
from feeledger.sinks.versions import VersionedTable
from feeledger.sources import tables, workbooks

SHEET_ORDER = ["phase", "batch_time", "source_file", "position"]


def export_report_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      as_of=None) -> DataFrame:
    """Save the daily report as a headed CSV folder (replacing any earlier
    one) and return it as read back with the report's types."""
    daily = reports.daily_revenue(spark, tables_dir, as_of=as_of)
    out_dir = out_dir or new_work_dir(spark, "daily-report")
    csv_reports.write_report_csv(daily, out_dir)
    return csv_reports.read_report_csv(spark, out_dir, csv_reports.report_schema(daily))


def weekly_revenue_from_saved_daily(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                    as_of=None) -> DataFrame:
    """Save the daily report as CSV, read it back with its declared schema
    and roll it up into the weekly report."""
    saved = export_report_csv(spark, tables_dir, out_dir=out_dir, as_of=as_of)
    return periods.rollup(saved, periods.WEEK)


def save_reports_in_date_order(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               as_of=None) -> DataFrame:
    """Save the daily, weekly and monthly reports as headed CSV folders under
    ``out_dir``, replacing earlier ones, and return their lines as they stand
    in the files: ``report, line, lesson_date, total_eur, total_krw``."""
    out_dir = (out_dir or new_work_dir(spark, "saved-reports")).rstrip("/")
    as_of = resolve_as_of(as_of, tables.lesson(spark, tables_dir))
    daily = saved(reports.daily_revenue(spark, tables_dir, as_of=as_of), "daily-report")
    grains = {"daily": daily, "weekly": periods.rollup(daily, periods.WEEK),
              "monthly": periods.rollup(daily, periods.MONTH, as_of=as_of)}
    lines = []
    for grain, report in grains.items():
        csv_reports.write_report_csv(report, f"{out_dir}/{grain}")
        lines.append(csv_reports.read_report_lines(spark, f"{out_dir}/{grain}", csv_reports.report_schema(report)).select(
            F.lit(grain).alias("report"), "line", "lesson_date", "total_eur", "total_krw"))
    return lines[0].unionByName(lines[1]).unionByName(lines[2])


def load_sheet_exports(spark: SparkSession, sheet_rows: DataFrame, table_path: str,
                       loaded_at: dt.datetime | None = None) -> DataFrame:
    """Load sheet exports into the lesson table at ``table_path``: exports
    with a bad row are rejected whole and only unseen keys are appended.
    Returns the added rows with ``source_file`` and ``row_number``."""
    stored, base = lesson_table.open_lessons(spark, table_path)
    added = saved(ld.new_lessons(ld.sheet_candidates(sheet_rows), stored), "added-lessons")
    lesson_table.append_lessons(spark, added, table_path, SHEET_ORDER, loaded_at, base)
    return added.select(*ld.LESSON_COLUMNS, "source_file", F.col("position").alias("row_number"))


def load_workbooks(spark: SparkSession, listing: DataFrame, rows: DataFrame, table_path: str,
                   newest_only: bool = True, check_ids: bool = True,
                   loaded_at: dt.datetime | None = None, commit_each_file: bool = False) -> DataFrame:
    """Load workbooks into the lesson table: by default each folder's newest
    workbook, checked for required columns, dates and ids; a failing
    workbook adds nothing.  Readers see all files of the load at once or, with
    ``commit_each_file``, one after another.  Returns the added rows with
    ``sheet_row``."""
    files = ld.newest_per_folder(listing) if newest_only else None
    candidates = ld.workbook_candidates(listing, rows, files=files, check_ids=check_ids)
    stored, base = lesson_table.open_lessons(spark, table_path)
    added = saved(ld.new_lessons(candidates, stored), "added-lessons")
    lesson_table.append_lessons(spark, added, table_path, SHEET_ORDER, loaded_at, base, "source_file" if commit_each_file else None)
    return added.select(*ld.LESSON_COLUMNS, "source_file", F.col("position").alias("sheet_row"))


def load_workbook_folder(spark: SparkSession, folder: str, table_path: str,
                         loaded_at: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Load every workbook file under ``folder``, oldest first, into the lesson
    table at ``table_path``.

    Returns the added rows, and the failed checks of the rejected files
    (``path, check, rows``; ``rows`` is NULL for a file that cannot be read).
    A rejected file does not stop the others; loading a folder again adds nothing.
    """
    readable, unreadable, rows = _decoded_folder(spark, folder)
    added = _load_converted(spark, readable, rows, table_path, loaded_at)
    added = added.select(*ld.LESSON_COLUMNS, "source_file", F.col("position").alias("sheet_row"))
    return added, checks.batch_violations(readable, rows, converted=True).unionByName(unreadable)


def _load_converted(spark: SparkSession, listing: DataFrame, rows: DataFrame, table_path: str, loaded_at: dt.datetime | None,
                    copies: str | None = None) -> DataFrame:
    """Add the unseen lessons of decoded files to the lesson table and return them."""
    stored, base = lesson_table.open_lessons(spark, table_path)
    added = saved(ld.new_lessons(ld.converted_candidates(listing, rows), stored, copies), "added-lessons")
    lesson_table.append_lessons(spark, added, table_path, SHEET_ORDER, loaded_at, base)
    return added


def _decoded_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The files that can be read, the failed checks of the others, and all data rows with
    converted ids and dates."""
    decoded = workbooks.decode_columns(spark, folder, list(checks.REQUIRED_COLUMNS))  # all that loads and checks use
    decoded = saved(checks.converted_rows(decoded), "decoded-workbooks")
    files = saved(decoded.where(F.col("sheet_row").isNull()).withColumnRenamed("source_file", "path"), "decoded-files")
    unreadable = files.where(F.col("decode_error").isNotNull()).select(
        "path", F.lit(checks.UNREADABLE).alias("check"), F.lit(None).cast("bigint").alias("rows"))
    listing = files.where(F.col("decode_error").isNull()).select("path", "modification_time", "header")
    return listing, unreadable, decoded.where(F.col("sheet_row").isNotNull()).select("source_file", "sheet_row", *checks.REQUIRED_COLUMNS)


def load_archives(spark: SparkSession, folder: str, table_path: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Load workbooks that hold a branch's lessons of a whole year into the lesson table
    and return the added lessons with ``copies``, the number of archived rows of each."""
    readable, _, rows = _decoded_folder(spark, folder)
    return _load_converted(spark, readable, rows, table_path, loaded_at, copies="copies").select(*ld.LESSON_COLUMNS, "copies")


def append_batch(spark: SparkSession, batch_rows: DataFrame, table_path: str,
                 loaded_at: dt.datetime | None = None) -> int:
    """Insert-if-absent of one sheet export: rows failing conversion are
    left out; a row is added unless its key is stored or came earlier in the
    batch.  Returns the number of rows appended."""
    stored, base = lesson_table.open_lessons(spark, table_path)
    added = ld.new_lessons(ld.sheet_candidates(batch_rows, whole_file=False), stored)
    return lesson_table.append_lessons(spark, added, table_path, SHEET_ORDER, loaded_at, base)


def nightly_run(spark: SparkSession, tables_dir: str, table_path: str, reports_dir: str,
                as_of=None) -> DataFrame:
    """The nightly run: load each folder's newest workbook into the lesson
    table at ``table_path``, then build the daily, weekly and monthly reports
    over it with one rate snapshot and save them under ``reports_dir``.

    The rate check runs first, so a missing snapshot fails the run before
    anything is loaded or written; a rejected workbook only adds nothing.
    Returns the three reports stacked, with a ``grain`` column.
    """
    as_of = resolve_as_of(as_of, tables.lesson(spark, tables_dir))
    rates = fx.rates_as_of(tables.rate_snapshots(spark, tables_dir), as_of)
    load_workbooks(spark, tables.drop_files(spark, tables_dir), tables.workbook_rows(spark, tables_dir),
                   table_path)
    lessons = lesson_table.read_lessons(spark, table_path)
    students = tables.students(spark, tables_dir)
    long = saved(rv.revenue_by_day_currency(lessons, students), "daily-sums")
    daily = saved(rv.daily_report(long, rates.q), "daily-report")
    grains = {
        "daily": daily,
        "weekly": periods.rollup(daily, periods.WEEK),
        "monthly": periods.rollup(daily, periods.MONTH, as_of=as_of),
    }
    for grain, report in grains.items():
        csv_reports.write_report_csv(report, f"{reports_dir.rstrip('/')}/{grain}_revenue")
    measures = rv.measure_columns(daily)
    stacked = None
    for grain, report in grains.items():
        part = report.select(F.lit(grain).alias("grain"), "lesson_date",
                             *[F.col(c).cast("decimal(38,2)").alias(c) if c not in ("total_eur", "total_krw")
                               else F.col(c) for c in measures])
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked


def undo_file_load(spark: SparkSession, tables_dir: str, undo: str | None = None, table_path: str | None = None) -> DataFrame:
    """Take back the load of a wrong file.

    The lesson table is first rebuilt from all files at ``table_path``.  Lessons that only
    ``undo`` brought are then removed; those that another accepted file holds too are
    ``kept``, as the first such row has them.  Readers see the table before or after.
    Returns one row for each lesson that the file had added.  ``undo`` defaults to the file
    with the most lessons that others hold too."""
    table = VersionedTable(spark, table_path or new_work_dir(spark, "lesson-table"))
    own = F.struct(*ld.ORDER, "student_name")
    # Every file's first row of a key, then the first two files of each key.
    holders = ld.first_per_key(loading.history_candidates(spark, tables_dir), within=["source_file"])
    place = F.row_number().over(Window.partitionBy(*ld.KEY).orderBy(*ld.ORDER))
    holders = holders.withColumn("place", place).where("place <= 2")
    nth = lambda n: F.max(F.when(F.col("place") == n, own))
    lessons = saved(holders.groupBy(*ld.KEY).agg(nth(1).alias("first"), nth(2).alias("next")), "traced-lessons")
    traced = lambda rows, source: rows.select(*ld.KEY, ld.key_hash(), f"{source}.student_name", f"{source}.source_file", f"{source}.position")
    base = table.append(traced(lessons, "first"))

    if undo is None:
        counts = lessons.groupBy("first.source_file").agg(F.count("next").alias("kept")).orderBy(F.desc("kept"), "source_file")
        row = counts.first()
        undo = row and row.source_file
    wrong = F.col("first.source_file") == F.lit(undo)
    table.replace(traced(lessons.where(~wrong), "first").unionByName(traced(lessons.where(wrong & F.col("next").isNotNull()), "next")), base)
    return lessons.where(wrong).select(*ld.KEY, F.col("first.student_name").alias("old_name"), F.col("next").isNotNull().alias("kept"),
                                       "next.student_name", "next.source_file", "next.position")


def currency_code_clashes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Currencies that the branch registers spell in several ways: the spelling that counts
    (upper case), and the entries, lessons and revenue under each spelling.

    The daily report over the registers, with one column per currency, is saved as CSV
    under ``out_dir``."""
    lesson = tables.lesson(spark, tables_dir)
    register = tables.read_table(spark, tables_dir, tables.BRANCH_REGISTERS).select("student_id", "fee", "currency")
    as_of = resolve_as_of(None, lesson)
    rates = fx.rates_as_of(tables.rate_snapshots(spark, tables_dir), as_of)
    sums = saved(rv.revenue_by_day_currency(lesson, register), "spelled-sums")
    one_code = sums.withColumn("currency", F.upper("currency"))
    csv_reports.write_report_csv(rv.daily_report(one_code, rates.q), out_dir or new_work_dir(spark, "register-report"))

    entries = register.where("currency IS NOT NULL").groupBy(F.col("currency").alias("spelling")).agg(F.count(F.lit(1)).alias("entries"))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("currency"))  # a few codes
    clashes = entries.withColumn("currency", F.upper("spelling")).withColumn("spellings", spellings).where("spellings > 1")
    totals = sums.groupBy(F.col("currency").alias("spelling")).agg(F.sum("lessons").alias("lessons"), F.sum("revenue").alias("revenue"))
    return clashes.join(totals, "spelling", "left").select(
        "currency", "spelling", "entries", F.coalesce("lessons", F.lit(0)).alias("lessons"), F.coalesce("revenue", F.lit(0)).cast(money.SUM_TYPE).alias("revenue"))
