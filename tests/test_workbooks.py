"""A folder of real workbook files, from the files to the lesson table."""

import datetime as dt
import io
import os
import tracemalloc
import zipfile
from xml.sax.saxutils import escape

import pyarrow as pa
import pytest

from feeledger.operators import loading, validation
from feeledger.plans import publishing
from feeledger.session import new_work_dir

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
HEADER = ["student_id", "lesson_date", "lesson_type", "student_name"]


def workbook(*lines):
    """A workbook without the optional cell and row references."""
    rows = "".join("<row>" + "".join(f'<c t="inlineStr"><is><t>{escape(v)}</t></is></c>' for v in line) + "</row>" for line in lines)
    with zipfile.ZipFile(package := io.BytesIO(), "w") as pkg:
        pkg.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{RELATIONS}"><sheets><sheet name="a" sheetId="1" r:id="r1"/></sheets></workbook>')
        pkg.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                                   '<Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>')
        pkg.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>')
    return package.getvalue()


def drop(folder, **files):
    for place, (name, content) in enumerate(files.items()):
        path = folder / name.replace("__", ".")
        path.write_bytes(content)
        os.utime(path, (1_700_000_000 + place,) * 2)


def test_archives_count_their_rows(spark, tmp_path):
    drop(tmp_path, a__xlsx=workbook(HEADER, ["7", "2024-01-02", "regular", "Ana"], ["7", "45293", "regular", "Ana again"]), b__xlsx=workbook(HEADER, ["7.0", "2024.1.2", "regular", "Ana too"]))
    table = new_work_dir(spark, "lesson-test")
    found = publishing.load_archives(spark, str(tmp_path), table)
    assert list(map(tuple, found.collect())) == [(7, dt.date(2024, 1, 2), "regular", "Ana", 3)]
    assert publishing.load_archives(spark, str(tmp_path), table).isEmpty()


def test_rows_of_a_large_workbook_stay_spread(spark, tmp_path):
    """Joining rows to their accepted file must not bring a file's rows to one task."""
    drop(tmp_path, a__xlsx=workbook(HEADER, ["7", "2024-01-02", "regular", "Ana"], ["8", "45293", "trial", "Ben"]), b__xlsx=workbook(HEADER, ["x", "2024-01-02", "regular", "Dae"]))
    listing, _, rows = publishing._decoded_folder(spark, str(tmp_path))
    candidates = loading.converted_candidates(listing, rows)
    plan = candidates._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert sorted(row.student_id for row in candidates.collect()) == [7, 8]
    assert [tuple(row) for row in validation.batch_violations(listing, rows, converted=True).collect()] == [("b.xlsx", "null_student_id", 1)]
