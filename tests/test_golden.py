"""A small worked example covering the report rules, with rows built here.

Rates are EUR 1, USD 1.25, RUB 100 and KRW 1500; as_of is 2024-12-15.
"""

import datetime as dt
import json
from decimal import Decimal

import pytest

from feeledger.operators import rates as fx, revenue as rv

D = dt.date
Q = {"EUR": 1.0, "USD": 1.25, "RUB": 100.0, "KRW": 1500.0}
AS_OF = D(2024, 12, 15)

STUDENTS = [
    (1, "Ana", Decimal("20.00"), "EUR"),
    (2, "Ben", Decimal("25.00"), "USD"),
    (3, "Cleo", Decimal("2000.00"), "RUB"),
    (4, "Dae", Decimal("30000.00"), "KRW"),
    (5, "Eli", None, "USD"),          # null fee sums to 0
    (6, "Fay", Decimal("10.00"), None),  # null currency is dropped
    (7, "Gus", Decimal("15.00"), "GBP"),  # other currency: own column, no total
]
LESSONS = [
    (1, D(2024, 10, 2), "regular", "Ana"),
    (2, D(2024, 10, 2), "regular", "Ben"),
    (2, D(2024, 10, 2), "trial", "Ben"),
    (3, D(2024, 10, 6), "regular", "Cleo"),
    (4, D(2024, 10, 7), "regular", "Dae"),
    (5, D(2024, 10, 7), "regular", "Eli"),
    (6, D(2024, 10, 8), "regular", "Fay"),
    (99, D(2024, 10, 9), "regular", "Zed"),  # unknown student
    (1, None, "regular", "Ana"),            # null date
    (7, D(2024, 10, 21), "regular", "Gus"),
    (1, D(2024, 12, 2), "regular", "Ana"),
    (2, D(2024, 12, 20), "regular", "Ben"),  # after as_of
    (None, D(2024, 10, 2), "regular", "Nobody"),  # null id never matches
]


@pytest.fixture(scope="module")
def long(spark):
    students = spark.createDataFrame(STUDENTS, "student_id bigint, student_name string, fee decimal(18,2), currency string")
    lesson = spark.createDataFrame(LESSONS, "student_id bigint, lesson_date date, lesson_type string, student_name string")
    return rv.revenue_by_day_currency(lesson, students).cache()


def rows(df):
    return [tuple(r) for r in df.orderBy("lesson_date").collect()]


def n(x):
    return None if x is None else Decimal(x).quantize(Decimal("0.01"))


def test_daily_default_totals(long):
    daily = rv.daily_report(long, Q)
    assert daily.columns == ["lesson_date", "eur", "gbp", "krw", "rub", "usd", "total_eur", "total_krw"]
    expected = [
        (D(2024, 10, 2), n(20), None, None, None, n(50), 60.0, 90000.0),
        (D(2024, 10, 6), None, None, None, n(2000), None, 20.0, 30000.0),
        (D(2024, 10, 7), None, None, n(30000), None, n(0), 0.0, 30000.0),
        (D(2024, 10, 21), None, n(15), None, None, None, 0.0, 0.0),
        (D(2024, 12, 2), n(20), None, None, None, None, 20.0, 30000.0),
        (D(2024, 12, 20), None, None, None, None, n(25), 20.0, 30000.0),
    ]
    assert rows(daily) == expected


@pytest.mark.parametrize("totals,eur,krw", [
    (rv.V1_TOTALS, [40, 20, 0, 0, 0, 20], [60000, 30000, 30000, 0, 0, 30000]),
    (rv.FULL_TOTALS, [60, 20, 20, 0, 20, 20], [90000, 30000, 30000, 0, 30000, 30000]),
])
def test_daily_alternative_totals(long, totals, eur, krw):
    got = rows(rv.daily_report(long, Q, totals).select("lesson_date", "total_eur", "total_krw"))
    assert [r[1] for r in got] == eur
    assert [r[2] for r in got] == krw


def test_rates_from_a_snapshot_table(spark):
    good = {"success": True, "date": "2024-12-15", "rates": {"EUR": 1, "USD": 1.25, "RUB": 100, "KRW": 1500}}
    later_failure = {"success": False, "error": {"code": 101}}
    snaps = spark.createDataFrame([
        (dt.datetime(2024, 12, 15, 22, 0), json.dumps(good)),
        (dt.datetime(2024, 12, 15, 23, 0), json.dumps(later_failure)),
        (dt.datetime(2024, 12, 16, 1, 0), json.dumps({**good, "rates": {"USD": 9.0, "RUB": 9.0, "KRW": 9.0}})),
    ], "fetched_at timestamp, payload string")
    rates = fx.rates_as_of(snaps, AS_OF)
    assert rates.q == Q
    with pytest.raises(fx.NoUsableSnapshot):
        fx.rates_as_of(snaps, D(2024, 12, 14))


def test_rates_fall_back_past_many_failed_fetches(spark):
    # Made-up payloads: one usable snapshot followed by many failed fetches.
    good = {"success": True, "rates": {"USD": 1.25, "RUB": 100, "KRW": 1500}}
    rows = [(dt.datetime(2024, 12, 1, 22, 0), json.dumps(good))]
    rows += [(dt.datetime(2024, 12, 2 + i, 22, 0), json.dumps({"success": False})) for i in range(19)]
    snaps = spark.createDataFrame(rows, "fetched_at timestamp, payload string")
    rates = fx.rates_as_of(snaps, AS_OF + dt.timedelta(days=30))
    assert rates.q == Q and rates.fetched_at == dt.datetime(2024, 12, 1, 22, 0)


def test_rates_tie_goes_to_greater_payload(spark):
    a = json.dumps({"success": True, "rates": {"USD": 1.0, "RUB": 1.0, "KRW": 1.0}})
    b = json.dumps({"success": True, "rates": {"USD": 2.0, "RUB": 2.0, "KRW": 2.0}})
    at = dt.datetime(2024, 12, 15, 22, 0)
    snaps = spark.createDataFrame([(at, a), (at, b)], "fetched_at timestamp, payload string")
    assert fx.rates_as_of(snaps, AS_OF).q_usd == 2.0


def test_text_behind_a_payload_is_rejected(spark):
    # Made-up payloads: a good object followed by other text is not JSON.
    good = json.dumps({"success": True, "rates": {"USD": 1.0, "RUB": 1.0, "KRW": 1.0}})
    at = dt.datetime(2024, 12, 15, 22, 0)
    texts = [good, good + " x", good + "]", good + "," + good, good + "}"]
    checked = fx.check_snapshots(spark.createDataFrame([(at, t) for t in texts], "fetched_at timestamp, payload string"))
    assert {r.payload for r in checked.where("valid").collect()} == {good}
