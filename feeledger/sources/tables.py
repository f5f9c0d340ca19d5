"""Reading the stored tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a tables
folder.  Columns are selected by the operators that use them, so Catalyst
prunes the scan to those columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LESSON = "lesson"
STUDENTS = "students"
SHEET_ROWS = "sheet_rows"
DROP_FILES = "drop_files"
WORKBOOK_ROWS = "workbook_rows"
RATE_SNAPSHOTS = "rate_snapshots"
STUDENT_FEE_LOG = "student_fee_log"
BRANCH_REGISTERS = "branch_registers"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def lesson(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LESSON)


def students(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STUDENTS)


def sheet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SHEET_ROWS)


def drop_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DROP_FILES)


def workbook_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, WORKBOOK_ROWS)


def rate_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RATE_SNAPSHOTS)


def student_fee_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STUDENT_FEE_LOG)
