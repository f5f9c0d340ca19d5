"""Column functions: date parsing, ids, rounding and payload checks."""

import datetime as dt

import pytest

from feeledger.functions import dates, ids, money, payloads
from feeledger.operators import rates as fx

D = dt.date


def one(spark, expr, value, ddl="s string"):
    return spark.createDataFrame([(value,)], ddl).select(expr).first()[0]


@pytest.mark.parametrize("text,expected", [
    ("2024.10.02", D(2024, 10, 2)), ("2024.1.2", D(2024, 1, 2)), ("2024.01.2", D(2024, 1, 2)),
    ("2021.02.30", None), ("2020-11-03", None), ("", None), (" 2024.1.2", None), ("2024.1.2 ", None),
    ("24.1.2", None), ("2024.001.2", None), ("next week", None), (None, None),
])
def test_strict_dotted_date(spark, text, expected):
    assert one(spark, dates.strict_dotted_date("s"), text) == expected


@pytest.mark.parametrize("text,expected", [
    ("2023-05-02 00:00:00", D(2023, 5, 2)), ("2023-05-02 13:45:10", D(2023, 5, 2)), ("2023-05-02", D(2023, 5, 2)),
    ("2023.05.02", D(2023, 5, 2)), ("2023.5.2", D(2023, 5, 2)), ("05/02/2023", D(2023, 5, 2)),
    ("45048", D(2023, 5, 2)), (" 45048 ", D(2023, 5, 2)), ("1", D(1899, 12, 31)), ("2958465", D(9999, 12, 31)),
    ("0", None), ("2958466", None), ("2023-02-29", None), ("next week", None), ("", None), (None, None),
    ("2023-05-02 25:00:00", None), ("5/2/2023", None), ("45048.5", None),
])
def test_workbook_date(spark, text, expected):
    assert one(spark, dates.workbook_date("s"), text) == expected


@pytest.mark.parametrize("text,sheet,book", [
    ("1043", 1043, 1043), (" 1043", 1043, 1043), ("1043.0", None, 1043), ("1043.5", None, None),
    ("", None, None), ("   ", None, None), ("abc", None, None), (None, None, None), ("007", 7, 7),
    ("99999999999999999999", None, None),
])
def test_student_ids(spark, text, sheet, book):
    assert one(spark, ids.sheet_student_id("s"), text) == sheet
    assert one(spark, ids.workbook_student_id("s"), text) == book


@pytest.mark.parametrize("x,expected", [(0.125, 0.12), (0.375, 0.38), (0.545, 0.55), (1.015, 1.01), (2.5, 2.5), (-0.125, -0.12)])
def test_round_cents_is_half_even_on_scaled_value(spark, x, expected):
    assert one(spark, money.round_cents("x"), x, "x double") == expected


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    assert one(spark, dates.utc_date("t"), ts, "t timestamp") == D(2024, 1, 1)


# Payloads below are made up for the test.
@pytest.mark.parametrize("payload,reason,error", [
    ('{"success":true,"rates":{"USD":1.1,"RUB":90,"KRW":1400}}', None, None),
    ('{"success":false,"error":{"code":101,"type":"x"}}', "failed", '{"code":101,"type":"x"}'),
    ('{"success":false}', "failed", "unknown"),
    ('{"rates":{"USD":1.1,"RUB":90,"KRW":1400}}', "failed", "unknown"),
    ('{"success":"true","rates":{"USD":1.1,"RUB":90,"KRW":1400}}', "failed", "unknown"),
    ("{}", "failed", "unknown"),
    ('{"success":true,"rates":{"USD":1.1,"RU', "not_json", None),
    ("[1, 2]", "not_json", None),
    ("", "not_json", None),
    ('{"success":true,"rates":{"USD":1.1,"RUB":90}}', "missing_currency", None),
    ('{"success":true,"rates":{"USD":"1.1","RUB":90,"KRW":1400}}', "missing_currency", None),
    ('{"success":true,"rates":{"USD":null,"RUB":90,"KRW":1400}}', "missing_currency", None),
    ('{"success":true,"rates":{"USD":0,"RUB":90,"KRW":1400}}', "bad_rate", None),
    ('{"success":true,"rates":{"USD":1.1,"RUB":-90,"KRW":1400}}', "bad_rate", None),
])
def test_snapshot_checks(spark, payload, reason, error):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1), payload)], "fetched_at timestamp, payload string")
    row = fx.check_snapshots(df).first()
    assert (row["reason"], row["error_text"], row["valid"]) == (reason, error, reason is None)


def test_decode_payloads_keeps_non_numeric_as_null(spark):
    df = spark.createDataFrame([
        (dt.datetime(2024, 1, 1), '{"date":"2024-01-01","rates":{"USD":1.5,"XXX":"n/a"}}'),
        (dt.datetime(2024, 1, 2), '{"success":true,"rates":[1]}'),
        (dt.datetime(2024, 1, 3), 'not json'),
    ], "fetched_at timestamp, payload string")
    got = sorted((r.currency, r.rate, r.success, r.rate_date) for r in fx.decode_payloads(df).collect())
    assert got == [("USD", 1.5, False, D(2024, 1, 1)), ("XXX", None, False, D(2024, 1, 1))]


def test_cross_rates_pairs(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1), '{"success":true,"rates":{"EUR":1,"USD":2.0,"KRW":1000,"BAD":0}}', 2.0, 1.0, 1000.0)],
                               "fetched_at timestamp, payload string, q_usd double, q_rub double, q_krw double")
    got = {(r.source, r.target): r.rate for r in fx.cross_rates(df).collect()}
    assert len(got) == 9
    assert got[("USD", "KRW")] == (1 / 2.0) * 1000
    assert got[("EUR", "EUR")] == 1.0 and got[("KRW", "USD")] == (1 / 1000) * 2.0


def test_each_payload_is_parsed_once(spark):
    """Choosing a snapshot reads the parsed payload many times but parses it no more often
    than the check of a payload does."""
    snapshots = spark.createDataFrame([(dt.datetime(2024, 1, 1), "{}")], "fetched_at timestamp, payload string")
    parses = lambda df: df._jdf.queryExecution().optimizedPlan().toString().lower().count("parsejson")
    assert 0 < parses(fx.snapshot_as_of(snapshots, "2024-01-02")) <= parses(fx.check_snapshots(snapshots)) <= 5
