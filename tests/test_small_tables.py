"""Jobs over small tables written here, against rows worked out by hand."""

import datetime as dt
import json
import shutil
from decimal import Decimal

import pytest

from feeledger.operators import quality as qa
from feeledger.plans import  rates

D = dt.date


def at(day, hour=12):
    return dt.datetime(2024, *day, hour, tzinfo=dt.timezone.utc)


def payload(usd, rub, krw):
    return json.dumps({"success": True, "base": "EUR", "rates": {"EUR": 1, "USD": usd, "RUB": rub, "KRW": krw}})


HEADER = ["student_id", "lesson_date", "lesson_type", "student_name"]


def rows(df, *columns):
    return sorted(map(tuple, df.select(*(columns or df.columns)).collect()))


def test_retention_counts_students_by_their_first_month(spark):
    lessons = [(1, D(2024, 1, 5)), (1, D(2024, 1, 6)), (1, D(2024, 3, 1)), (2, D(2024, 1, 9)), (3, D(2024, 3, 2)), (3, D(2024, 5, 1)), (4, None)]
    found = qa.retention(spark.createDataFrame(lessons, "student_id long, lesson_date date"), "2024-03-31")
    assert rows(found, *found.columns) == [(D(2024, 1, 31), 0, 2, 2, 1.0), (D(2024, 1, 31), 1, 2, 0, 0.0), (D(2024, 1, 31), 2, 2, 1, 0.5), (D(2024, 3, 31), 0, 1, 1, 1.0)]
