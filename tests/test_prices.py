"""Past prices, invoices, explained changes and daily sums kept by differences, on rows
made for the test."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from feeledger.operators import prices

D = dt.date
SAVES = "save_id long, student_id long, saved_at timestamp, fee decimal(18,2), currency string"
STUDENTS = "student_id long, student_name string, fee decimal(18,2), currency string"


def at(month, day, hour=12):
    return dt.datetime(2024, month, day, hour, tzinfo=dt.timezone.utc)


def money(value):
    return None if value is None else Decimal(value)


def saves(spark, *rows):
    return spark.createDataFrame([(k, student, time, money(fee), currency) for k, (student, time, fee, currency) in enumerate(rows)], SAVES)


@pytest.fixture(scope="module")
def log(spark):
    return saves(spark, (1, at(2, 1), 10, "EUR"), (1, at(2, 1), 11, "EUR"), (1, at(2, 20), 11, "EUR"), (1, at(3, 5), None, "USD"), (1, at(3, 9), 20, "USD"), (2, at(2, 1), 5, None))


def test_periods_follow_the_last_save_of_a_day(log):
    found = sorted(tuple(row) for row in prices.price_periods(log).where("student_id = 1").collect())
    assert found == [(1, D(2024, 2, 1), D(2024, 3, 4), 11, "EUR"), (1, D(2024, 3, 5), D(2024, 3, 8), None, "USD"), (1, D(2024, 3, 9), None, 20, "USD")]
