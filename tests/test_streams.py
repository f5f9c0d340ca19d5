"""File streams: files are read however old they are, and a stream restarts
over what an interrupted run left behind."""

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F
from feeledger.streaming import revenue
from feeledger.streaming.paths import open_table_stream

SHEETS = ("source_file string, row_number int, student_id string, lesson_date string, lesson_type string, "
          "student_name string, memo string, exported_at timestamp")
PAYLOADS = "fetched_at timestamp, payload string"
NIGHT = dt.datetime(2024, 2, 1, 3, tzinfo=dt.timezone.utc)


def arrive(spark, inbox, name, rows, schema, days_old=0):
    """A file of ``rows`` lands in the inbox, last changed ``days_old`` days ago."""
    staged = inbox.parent / f"staged-{name}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(staged))
    target = inbox / f"{name}.parquet"
    next(staged.glob("*.parquet")).rename(target)
    changed = time.time() - days_old * 86400
    os.utime(target, (changed, changed))


def export(name, *students):
    return [(name, k + 1, student, "2024.2.1", "regular", "Ana", None, NIGHT) for k, student in enumerate(students)]


def payload(usd):
    return json.dumps({"success": True, "base": "EUR", "rates": {"EUR": 1, "USD": usd, "RUB": 100.0, "KRW": 1000.0}})


def test_rates_restart_over_a_state_that_was_cut_short(spark, tmp_path):
    inbox, state = tmp_path / "inbox", tmp_path / "state"
    inbox.mkdir()
    (state / "batch_id=0" / "_temporary").mkdir(parents=True)

    def follow():
        rows = open_table_stream(spark, str(inbox), spark.createDataFrame([], PAYLOADS).schema)
        revenue.latest_rates_stream(spark, rows, str(state), str(tmp_path / "rejected"), str(tmp_path / "checkpoint")).awaitTermination()
        return [r.q_usd for r in revenue.current_rates(spark, str(state)).collect()]

    arrive(spark, inbox, "first", [(NIGHT, payload(2.0)), (NIGHT + dt.timedelta(days=1), "{}")], PAYLOADS)
    assert follow() == [2.0]
    arrive(spark, inbox, "older", [(NIGHT - dt.timedelta(days=30), payload(3.0))], PAYLOADS, days_old=30)
    assert follow() == [2.0]  # an older snapshot never replaces a newer one


def test_lessons_of_one_account_are_not_sorted_for_their_prices(spark, tmp_path, capsys):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    day = dt.date(2024, 2, 1)
    arrive(spark, inbox, "lessons", [(7, day), (7, day), (8, day), (9, None), (None, day)], "student_id bigint, lesson_date date")
    students = spark.createDataFrame([(7, 1000, "KRW"), (7, 5, "EUR"), (8, None, "EUR")], "student_id bigint, fee int, currency string")
    students = students.withColumn("fee", F.col("fee").cast("decimal(12,2)"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with many students
    try:
        lessons = open_table_stream(spark, str(inbox), spark.createDataFrame([], "student_id bigint, lesson_date date").schema)
        query = revenue.daily_revenue_stream(spark, lessons, students, str(tmp_path / "sums"), str(tmp_path / "checkpoint"))
        query.awaitTermination()
        query.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert sorted(map(tuple, revenue.current_daily_revenue(spark, str(tmp_path / "sums")).collect())) == [(day, "EUR", 10, 3), (day, "KRW", 2000, 2)]
