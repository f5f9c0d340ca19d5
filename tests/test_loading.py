"""Insert-if-absent loading rules on rows built here (with odd rows)."""

import datetime as dt

from feeledger.operators import loading as ld, validation as checks

D = dt.date
T0 = dt.datetime(2024, 1, 1, 12, 0)
SHEET_DDL = ("source_file string, row_number int, student_id string, lesson_date string, lesson_type string, "
             "student_name string, memo string, exported_at timestamp")


def test_workbook_checks_reject_whole_files(spark):
    listing = spark.createDataFrame([
        ("d/a.xlsx", dt.datetime(2024, 1, 1), 10, ["student_id", "lesson_date", "lesson_type", "student_name"]),
        ("d/b.xlsx", dt.datetime(2024, 1, 2), 10, ["student_id", "lesson_date", "Lesson Type", "student_name"]),
        ("d/~$c.xlsx", dt.datetime(2024, 1, 3), 10, None),
        ("d/e.XLSX", dt.datetime(2024, 1, 4), 10, ["student_id", "lesson_date", "lesson_type", "student_name"]),
        ("d/f.xlsx", dt.datetime(2024, 1, 5), 10, ["lesson_date", "student_name", "student_id", "lesson_type", "note"]),
    ], "path string, modification_time timestamp, length bigint, header array<string>")
    rows = spark.createDataFrame([
        ("d/a.xlsx", 2, "1043.0", "2024-01-02 00:00:00", "regular", "Ana"),
        ("d/b.xlsx", 2, "7", "2024-01-02", None, "Ben"),
        ("d/f.xlsx", 2, "8", "45000", "regular", "Fay"),
        ("d/f.xlsx", 3, None, "2024.1.2", "regular", "no id"),
    ], "source_file string, sheet_row int, student_id string, lesson_date string, lesson_type string, student_name string")
    verdict = {r.path: (r.missing, r.ok) for r in checks.header_check(listing).collect()}
    assert verdict == {"d/a.xlsx": ([], True), "d/b.xlsx": (["lesson_type"], False), "d/f.xlsx": ([], True)}
    got = sorted((r.path, r.check, r.rows) for r in checks.batch_violations(listing, rows).collect())
    assert got == [("d/b.xlsx", "missing_columns", 1), ("d/f.xlsx", "null_student_id", 1)]
    added = ld.workbook_candidates(listing, rows).collect()
    assert [(r.student_id, r.lesson_date, r.source_file) for r in added] == [(1043, D(2024, 1, 2), "d/a.xlsx")]
    plain = sorted((r.student_id is None, r.source_file) for r in ld.workbook_candidates(listing, rows, check_ids=False).collect())
    assert plain == [(False, "d/a.xlsx"), (False, "d/f.xlsx"), (True, "d/f.xlsx")]
    newest = {r.folder: r.path for r in ld.newest_per_folder(listing).collect()}
    assert newest == {"d/": "d/f.xlsx"}
