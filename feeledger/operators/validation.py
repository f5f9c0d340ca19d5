"""Load checks for sheet exports and workbooks.

A batch (one export file or one workbook) is loaded whole or not at all: one
bad row rejects it.  The checks are column expressions evaluated in one pass;
per-file verdicts are small aggregates (one row per file).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeledger.functions import dates, ids

#: Columns a workbook header must name (exact text), in reporting order.
REQUIRED_COLUMNS = ("student_id", "lesson_date", "lesson_type", "student_name")

BAD_ID = "bad_id"
BAD_DATE = "bad_date"
MISSING_COLUMNS = "missing_columns"
NULL_STUDENT_ID = "null_student_id"
UNREADABLE = "unreadable"


# --- sheet exports ----------------------------------------------------------

def parse_sheet_dates(rows: DataFrame) -> DataFrame:
    """Each sheet row's date text with its strict ``yyyy.M.d`` parse."""
    parsed = dates.strict_dotted_date("lesson_date")
    return rows.select("source_file", "row_number", F.col("lesson_date").alias("lesson_date_text"),
                       parsed.alias("parsed"), F.coalesce(parsed.isNotNull(), F.lit(False)).alias("ok"))


def sheet_problem(id_text: str = "student_id", date_text: str = "lesson_date") -> Column:
    """``'bad_id'`` when the id is not an integer after trimming, else
    ``'bad_date'`` when the date fails the strict dotted rule, else NULL."""
    return (F.when(ids.sheet_student_id(id_text).isNull(), F.lit(BAD_ID))
            .when(dates.strict_dotted_date(date_text).isNull(), F.lit(BAD_DATE)))


def sheet_violations(rows: DataFrame) -> DataFrame:
    """Sheet rows that would make their export's load fail."""
    return (rows.select("source_file", "row_number", sheet_problem().alias("problem"),
                        "student_id", "lesson_date")
            .where(F.col("problem").isNotNull()))


# --- workbooks --------------------------------------------------------------

def file_name(path) -> Column:
    # Joins by path apply conditions on the name to every row: a pattern would cost much there.
    return F.substring_index(path if isinstance(path, Column) else F.col(path), "/", -1)


def folder_of(path) -> Column:
    """The path up to and including its last ``/``."""
    return F.regexp_extract(path if isinstance(path, Column) else F.col(path), r"^(.*/)", 1)


def workbook_files(listing: DataFrame) -> DataFrame:
    """Listing rows whose path ends in ``.xlsx`` (case-sensitive), with
    ``folder`` and ``lock`` (file name starting with ``~$``)."""
    return (listing.where(F.col("path").endswith(".xlsx"))
            .withColumn("folder", folder_of("path"))
            .withColumn("lock", file_name("path").startswith("~$")))


def loadable_workbooks(listing: DataFrame) -> DataFrame:
    """``.xlsx`` files that are not Office lock files."""
    return workbook_files(listing).where(~F.col("lock"))


def missing_columns(header: Column) -> Column:
    """Required names absent from ``header`` (exact match), in required
    order; a NULL header misses all of them."""
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    return F.filter(required, lambda c: ~F.coalesce(F.array_contains(header, c), F.lit(False)))


def header_check(listing: DataFrame) -> DataFrame:
    """``path, missing, ok`` for every loadable workbook."""
    missing = missing_columns(F.col("header"))
    return loadable_workbooks(listing).select("path", missing.alias("missing"),
                                              (F.size(missing) == 0).alias("ok"))


def bad_workbook_id(text) -> Column:
    """NULL, blank after trimming, or not a whole number."""
    return ids.workbook_student_id(text).isNull()


def bad_workbook_date(text) -> Column:
    return dates.workbook_date(text).isNull()


def converted_rows(rows: DataFrame) -> DataFrame:
    """Workbook rows with the id as a number and the date as a date, NULL where the text
    is not one.  Saved once, they are checked and loaded without parsing them again."""
    return rows.withColumns({"student_id": ids.workbook_student_id("student_id"), "lesson_date": dates.workbook_date("lesson_date")})


def batch_violations(listing: DataFrame, rows: DataFrame, converted: bool = False) -> DataFrame:
    """Per loadable workbook, the number of rows breaking each load check.
    ``converted`` rows are those of :func:`converted_rows`.

    ``missing_columns`` counts missing required names and, when present,
    hides the row checks.  Files passing every check give no rows.
    """
    files = header_check(listing)
    per_file = rows.groupBy("source_file").agg(
        F.count_if(F.col("lesson_date").isNull() if converted else bad_workbook_date("lesson_date")).alias(BAD_DATE),
        F.count_if(F.col("student_id").isNull() if converted else bad_workbook_id("student_id")).alias(NULL_STUDENT_ID))
    joined = files.join(per_file, files.path == per_file.source_file, "left")
    counts = F.array(
        F.struct(F.lit(MISSING_COLUMNS).alias("check"), F.size("missing").cast("bigint").alias("rows")),
        F.struct(F.lit(BAD_DATE).alias("check"),
                 F.when(F.col("ok"), F.coalesce(F.col(BAD_DATE), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("rows")),
        F.struct(F.lit(NULL_STUDENT_ID).alias("check"),
                 F.when(F.col("ok"), F.coalesce(F.col(NULL_STUDENT_ID), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("rows")),
    )
    return (joined.select("path", F.explode(counts).alias("v"))
            .select("path", "v.check", "v.rows")
            .where(F.col("rows") > 0))


def bad_workbook_row(check_ids: bool = True) -> Column:
    """A row that fails its workbook: an unreadable date, or an id that is
    not a whole number (with ``check_ids=False`` a NULL or blank id passes,
    as in the plain loader)."""
    bad_id = bad_workbook_id("student_id")
    if not check_ids:
        bad_id = ~ids.is_blank("student_id") & bad_id
    return bad_workbook_date("lesson_date") | bad_id


def file_verdicts(listing: DataFrame, rows: DataFrame, check_ids: bool = True, bad_row: Column | None = None) -> DataFrame:
    """``path, modification_time, accepted, rows_read`` for every loadable
    workbook: accepted when the header is complete and no row fails.  ``bad_row``
    tells failing rows (default: :func:`bad_workbook_row`)."""
    bad_row = bad_workbook_row(check_ids) if bad_row is None else bad_row
    files = header_check(listing).join(listing.select("path", "modification_time"), "path")
    per_file = rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(bad_row).alias("bad_rows"))
    joined = files.join(per_file, files.path == per_file.source_file, "left")
    return joined.select(
        "path", "modification_time",
        (F.col("ok") & (F.coalesce(F.col("bad_rows"), F.lit(0)) == 0)).alias("accepted"),
        F.coalesce(F.col("rows_read"), F.lit(0)).cast("bigint").alias("rows_read"))
