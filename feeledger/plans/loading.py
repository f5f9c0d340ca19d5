"""Named loading jobs: parsing, checks and insert-if-absent over the incoming
sheet exports (``sheet_rows``) and workbooks (``drop_files`` listing plus
decoded ``workbook_rows``), against the stored ``lesson`` table.

These jobs compute what a load adds; :mod:`feeledger.sinks.lesson_table`
writes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.functions import dates, ids
from feeledger.operators import loading as ld, validation as checks
from feeledger.sources import tables



def _added_sheet_columns():
    return [*ld.LESSON_COLUMNS, "source_file", F.col("position").alias("row_number")]


def _added_workbook_columns():
    return [*ld.LESSON_COLUMNS, "source_file", F.col("position").alias("sheet_row")]


# --- sheet exports -----------------------------------------------------------

def parse_sheet_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sheet date text with its strict dotted parse and an ok flag."""
    return checks.parse_sheet_dates(tables.sheet_rows(spark, tables_dir))


def sheet_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheet rows whose id or date would make their export's load fail."""
    return checks.sheet_violations(tables.sheet_rows(spark, tables_dir))


def newest_export(rows: DataFrame) -> str:
    """The source file of the most recent export (one row to the driver)."""
    row = rows.agg(F.max_by("source_file", F.struct("exported_at", "source_file"))).first()
    if row is None or row[0] is None:
        raise ValueError("no sheet export found")
    return row[0]


def _sheet_batch(rows: DataFrame, source_file: str | None) -> DataFrame:
    source_file = newest_export(rows) if source_file is None else source_file
    return rows.where(F.col("source_file") == F.lit(source_file))


def unseen_lessons(spark: SparkSession, tables_dir: str, source_file: str | None = None) -> DataFrame:
    """Rows of one export (default: the newest) whose key is not stored;
    rows failing conversion are left out and repeats are kept."""
    batch = _sheet_batch(tables.sheet_rows(spark, tables_dir), source_file)
    candidates = ld.sheet_candidates(batch, whole_file=False)
    return ld.unseen_rows(candidates, tables.lesson(spark, tables_dir)).select(
        *ld.LESSON_COLUMNS, F.col("position").alias("row_number"))


def appended_lessons(spark: SparkSession, tables_dir: str, source_file: str | None = None) -> DataFrame:
    """Rows an insert-if-absent of one export (default: the newest) adds:
    bad rows left out, stored keys and keys earlier in the batch skipped."""
    batch = _sheet_batch(tables.sheet_rows(spark, tables_dir), source_file)
    candidates = ld.sheet_candidates(batch, whole_file=False)
    return ld.new_lessons(candidates, tables.lesson(spark, tables_dir))


def ingest_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lessons that loading every sheet export in order adds: exports with a
    bad id or date are rejected whole; only unseen keys are added, the
    first row of each winning."""
    candidates = ld.sheet_candidates(tables.sheet_rows(spark, tables_dir))
    return ld.new_lessons(candidates, tables.lesson(spark, tables_dir)).select(*_added_sheet_columns())


# --- workbooks ---------------------------------------------------------------

def list_workbook_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The drop folders' ``.xlsx`` files with folder, time, size and lock flag."""
    return checks.workbook_files(tables.drop_files(spark, tables_dir)).select(
        "path", "folder", "modification_time", "length", "lock")


def latest_workbook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop folder, the newest workbook to load."""
    return ld.newest_per_folder(tables.drop_files(spark, tables_dir))


def workbook_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per workbook, the required lesson columns its header lacks."""
    return checks.header_check(tables.drop_files(spark, tables_dir))


def batch_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per workbook, rows breaking each load check."""
    return checks.batch_violations(tables.drop_files(spark, tables_dir),
                                   tables.workbook_rows(spark, tables_dir))


def parse_workbook_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every workbook date cell parsed to a date (NULL when unreadable)."""
    parsed = dates.workbook_date("lesson_date")
    return tables.workbook_rows(spark, tables_dir).select(
        "source_file", "sheet_row", "lesson_date", parsed.alias("parsed"),
        F.date_format(parsed, "yyyy-MM-dd").alias("iso"))


def project_lesson_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbook rows as typed lesson rows (only rows with a whole-number id
    and a readable date)."""
    rows = tables.workbook_rows(spark, tables_dir)
    sid = ids.workbook_student_id("student_id")
    day = dates.workbook_date("lesson_date")
    return rows.select(sid.alias("student_id"), day.alias("lesson_date"), "lesson_type", "student_name").where(
        F.col("student_id").isNotNull() & F.col("lesson_date").isNotNull())


def dedup_batch_first_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per workbook and lesson key, the first converted row by sheet row."""
    rows = tables.workbook_rows(spark, tables_dir)
    converted = rows.select(
        "source_file",
        ids.workbook_student_id("student_id").alias("student_id"),
        dates.workbook_date("lesson_date").alias("lesson_date"),
        "lesson_type", "student_name", "sheet_row",
    ).where(F.col("student_id").isNotNull() & F.col("lesson_date").isNotNull())
    first = ld.first_per_key(converted, order=["sheet_row"], within=["source_file"])
    return first.select("source_file", *ld.KEY, "student_name", "sheet_row")


def _newest_workbook_candidates(spark, tables_dir, check_ids=True):
    listing = tables.drop_files(spark, tables_dir)
    return ld.workbook_candidates(listing, tables.workbook_rows(spark, tables_dir),
                                  files=ld.newest_per_folder(listing), check_ids=check_ids)


def ingest_workbook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lessons that loading each folder's newest workbook adds, after the
    column, date and id checks (a failing workbook adds nothing)."""
    candidates = _newest_workbook_candidates(spark, tables_dir)
    return ld.new_lessons(candidates, tables.lesson(spark, tables_dir)).select(*_added_workbook_columns())


def load_latest_workbook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plain loader: each folder's newest workbook without the id check
    (blank ids load as NULL); bad dates or missing columns still fail it."""
    candidates = _newest_workbook_candidates(spark, tables_dir, check_ids=False)
    return ld.new_lessons(candidates, tables.lesson(spark, tables_dir)).select(*_added_workbook_columns())


def all_workbook_lessons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lessons that loading every workbook (not only the newest) in
    modification-time order adds."""
    candidates = ld.workbook_candidates(tables.drop_files(spark, tables_dir),
                                        tables.workbook_rows(spark, tables_dir))
    return ld.new_lessons(candidates, tables.lesson(spark, tables_dir)).select(*_added_workbook_columns())


# --- whole history -------------------------------------------------------------

def history_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of all accepted sheet exports and workbooks."""
    sheets = ld.sheet_candidates(tables.sheet_rows(spark, tables_dir))
    books = ld.workbook_candidates(tables.drop_files(spark, tables_dir), tables.workbook_rows(spark, tables_dir))
    return sheets.unionByName(books)


def replay_load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lesson table rebuilt from nothing by replaying every sheet export,
    then every workbook, in arrival order: one row per key with the row that
    first added it."""
    added = ld.first_per_key(history_candidates(spark, tables_dir))
    return added.select(*ld.LESSON_COLUMNS, "source_file", "position")


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per incoming file (sheet exports, then workbooks), rows read,
    acceptance, rows added and rows already known, against the stored
    lessons."""
    sheets = tables.sheet_rows(spark, tables_dir)
    listing = tables.drop_files(spark, tables_dir)
    books = tables.workbook_rows(spark, tables_dir)
    files = ld.sheet_file_verdicts(sheets).unionByName(
        checks.file_verdicts(listing, books).select(F.col("path").alias("source_file"), "rows_read", "accepted"))
    return ld.file_audit(files, history_candidates(spark, tables_dir), tables.lesson(spark, tables_dir))


def rejected_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sheet export and workbook that a load rejects: one row per failed
    check with the rows that fail it, for the office to correct and resend."""
    sheets = tables.sheet_rows(spark, tables_dir).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(ids.sheet_student_id("student_id").isNull()).alias("bad_id"),
        F.count_if(dates.strict_dotted_date("lesson_date").isNull()).alias("bad_date"))
    check = lambda name: F.struct(F.lit(name).alias("check"), F.col(name).alias("failed"))
    none = F.lit(None).cast("array<string>")
    sheets = sheets.select("source_file", F.lit("sheet").alias("kind"), "rows_read", F.explode(F.array(check("bad_id"), check("bad_date"))).alias("c")).where(
        "c.failed > 0").select("source_file", "kind", "c.check", "c.failed", "rows_read", none.alias("missing"))
    listing, rows = tables.drop_files(spark, tables_dir), tables.workbook_rows(spark, tables_dir)
    sizes = rows.groupBy(F.col("source_file").alias("path")).agg(F.count(F.lit(1)).alias("rows_read"))
    books = checks.batch_violations(listing, rows).join(checks.header_check(listing), "path").join(sizes, "path", "left").select(
        F.col("path").alias("source_file"), F.lit("workbook").alias("kind"), "check", F.col("rows").alias("failed"),
        F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"), F.when(F.col("check") == checks.MISSING_COLUMNS, F.col("missing")).alias("missing"))
    return sheets.unionByName(books)
