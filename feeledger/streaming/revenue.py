"""Streaming revenue and rates.

``daily_revenue_stream`` keeps the per-day, per-currency fee sums current
while lessons stream in: a stream-static join to ``students`` feeds a
stateful aggregation whose state lives in the checkpoint, and every
micro-batch puts the groups it changed (update mode) into the saved sums.
No watermark: back-dated lessons still update their day; the state holds one
entry per (day, currency), bounded by the calendar.

``latest_rates_stream`` follows fetched rate payloads and keeps the newest
usable snapshot; unusable payloads are logged with their reason and never
replace a usable one.

Both keep what they know in a :class:`~feeledger.sinks.versions.VersionedTable` of
bounded size, so reading it costs the same after any number of micro-batches.  Putting
the same changes in twice gives the same table, so a replayed batch does no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feeledger.functions import money
from feeledger.operators import rates as fx, revenue as rv
from feeledger.session import stored
from feeledger.sinks.versions import VersionedTable

SUMS_SCHEMA = "lesson_date date, currency string, revenue decimal(28,2), lessons bigint"
RATES_SCHEMA = "fetched_at timestamp, payload string, q_usd double, q_rub double, q_krw double"


def daily_revenue_stream(spark: SparkSession, lessons: DataFrame, students: DataFrame, sums_path: str,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stateful per-day revenue stream over a stream of lesson rows; the
    sums are kept at ``sums_path``.

    A group account can hold a large share of all lessons, and streams do not split such
    joins.  So each task keeps its students in a hash table and lets the lessons pass,
    where a merge join would sort all lessons of the account in one task."""
    priced = rv.priced_lessons(lessons, students.hint("shuffle_hash"))
    sums = priced.groupBy("lesson_date", "currency").agg(
        F.sum("fee").cast(money.SUM_TYPE).alias("revenue"),
        F.count(F.lit(1)).alias("lessons"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        table = VersionedTable(spark, sums_path)
        base = table.current()
        changed = stored(batch, "changed-sums")
        table.replace(table.read(SUMS_SCHEMA, base).join(changed, ["lesson_date", "currency"], "left_anti").unionByName(changed), base)

    writer = (sums.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_daily_revenue(spark: SparkSession, sums_path: str) -> DataFrame:
    """The sums as they stand after the last micro-batch."""
    return VersionedTable(spark, sums_path).read(SUMS_SCHEMA)


def latest_rates_stream(spark: SparkSession, payloads: DataFrame, state_path: str, rejected_log: str,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Follow a stream of ``(fetched_at, payload)`` rows.

    Each micro-batch logs its unusable payloads, then merges its newest
    usable one with the stored newest (greatest ``fetched_at``, ties to the
    greater payload text).
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = fx.check_snapshots(batch).persist()
        (checked.where(~F.col("valid")).select("fetched_at", "payload", "reason", "error_text")
         .write.mode("overwrite").parquet(f"{rejected_log.rstrip('/')}/batch_id={batch_id}"))
        usable = fx.valid_snapshots(checked.where(F.col("valid")).select("fetched_at", "payload"))
        state = VersionedTable(spark, state_path)
        base = state.current()
        best = usable.unionByName(state.read(RATES_SCHEMA, base)).agg(
            F.max_by(F.struct("fetched_at", "payload", "q_usd", "q_rub", "q_krw"), F.struct("fetched_at", "payload")).alias("s")).select("s.*")
        state.replace(best.where(F.col("fetched_at").isNotNull()), base)
        checked.unpersist()

    writer = payloads.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_rates(spark: SparkSession, state_path: str) -> DataFrame:
    """The newest usable snapshot recorded by :func:`latest_rates_stream`."""
    return VersionedTable(spark, state_path).read(RATES_SCHEMA).drop("payload")
