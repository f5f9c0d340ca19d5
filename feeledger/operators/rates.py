"""Exchange-rate snapshots: checks, choice of the snapshot in force, and
derived conversion factors.

``rate_snapshots`` holds one saved response per nightly fetch.  Its size is
fixed by the calendar (one or two rows per night), not by the lesson volume,
so the per-day operators here work on a few thousand rows at any scale.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feeledger.functions import dates, payloads


def with_parsed(snapshots: DataFrame) -> DataFrame:
    """``fetched_at``, ``payload`` and the parsed payload ``_v``.  The generator keeps
    Spark from copying the parse into every expression that reads ``_v``."""
    return snapshots.select("fetched_at", "payload", F.explode(F.array(payloads.parsed("payload"))).alias("_v"))


def check_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per saved payload (repeats kept) with ``valid``, ``reason``
    and, for failed requests, ``error_text``."""
    checked = with_parsed(snapshots)
    reason = payloads.failure_reason(F.col("_v"))
    return checked.select(
        "fetched_at", "payload",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        F.when(reason == F.lit(payloads.FAILED), payloads.error_text(F.col("_v"))).alias("error_text"),
    )


def valid_snapshots(snapshots: DataFrame) -> DataFrame:
    """Usable payloads with their USD, RUB and KRW rates:
    ``fetched_at, payload, q_usd, q_rub, q_krw``."""
    v = F.col("_v")
    return (
        with_parsed(snapshots)
        .where(payloads.failure_reason(v).isNull())
        .select("fetched_at", "payload",
                payloads.rate(v, "USD").alias("q_usd"),
                payloads.rate(v, "RUB").alias("q_rub"),
                payloads.rate(v, "KRW").alias("q_krw"))
    )


def _newest(cols: list[str]) -> Column:
    """Aggregate picking the newest snapshot; ties go to the greater payload text."""
    return F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct("fetched_at", "payload"))


def snapshot_as_of(snapshots: DataFrame, as_of) -> DataFrame:
    """The newest usable snapshot fetched before ``as_of`` plus one day (UTC),
    or of all if ``as_of`` is None.

    Always exactly one row (a global aggregate); ``fetched_at`` is NULL when
    no snapshot qualifies.
    """
    cols = ["fetched_at", "payload", "q_usd", "q_rub", "q_krw"]
    fetched = F.col("fetched_at")
    in_time = fetched.isNotNull() if as_of is None else dates.fetched_before_end_of(fetched, dates.as_date(as_of))
    eligible = valid_snapshots(snapshots).where(in_time)
    return eligible.agg(_newest(cols).alias("s")).select("s.*")


@dataclass(frozen=True)
class Rates:
    """One snapshot's rates, in units per 1 EUR."""

    fetched_at: dt.datetime
    q_usd: float
    q_rub: float
    q_krw: float

    @property
    def q(self) -> dict:
        return {"EUR": 1.0, "USD": self.q_usd, "RUB": self.q_rub, "KRW": self.q_krw}


class NoUsableSnapshot(ValueError):
    """No saved payload passes the checks for the requested date."""


def rates_as_of(snapshots: DataFrame, as_of) -> Rates:
    """The snapshot in force on ``as_of``, brought to the driver.

    The result is a single row by construction, so the reports can use the
    rates as literals (constant-folded, no join).  Raises
    :class:`NoUsableSnapshot` when nothing qualifies, before any report runs.
    """
    row = snapshot_as_of(snapshots, as_of).first()
    if row is None or row["fetched_at"] is None:
        raise NoUsableSnapshot(f"no usable exchange-rate snapshot fetched by {as_of}")
    return Rates(row["fetched_at"], row["q_usd"], row["q_rub"], row["q_krw"])


def conversion_factors(snapshot: DataFrame) -> DataFrame:
    """Derived factors of a one-row snapshot: X to EUR is ``1/q[X]`` and X to
    KRW is ``(1/q[X]) * q[KRW]``.  Fails when the snapshot is empty."""
    fetched = F.col("fetched_at")
    checked = F.when(fetched.isNull(), F.raise_error(F.lit("no usable exchange-rate snapshot")))
    usd_to_eur = F.lit(1.0) / F.col("q_usd")
    rub_to_eur = F.lit(1.0) / F.col("q_rub")
    return snapshot.select(
        F.coalesce(checked.cast("timestamp"), fetched).alias("fetched_at"),
        "q_usd", "q_rub", "q_krw",
        usd_to_eur.alias("usd_to_eur"),
        rub_to_eur.alias("rub_to_eur"),
        (usd_to_eur * F.col("q_krw")).alias("usd_to_krw"),
        (rub_to_eur * F.col("q_krw")).alias("rub_to_krw"),
        F.col("q_krw").alias("eur_to_krw"),
    )


def decode_payloads(snapshots: DataFrame) -> DataFrame:
    """One row per saved payload and key under ``rates``:
    ``fetched_at, rate_date, success, currency, rate``.

    Payloads that are not JSON objects, or have no ``rates`` object, give no
    rows; a non-numeric rate gives NULL.
    """
    base = with_parsed(snapshots)
    date_text = F.try_variant_get(F.col("_v"), "$.date", "string")
    return (
        base.where(payloads.is_object(F.col("_v")))
        .select(
            "fetched_at",
            F.try_to_date(date_text, "yyyy-MM-dd").alias("rate_date"),
            F.coalesce(F.try_variant_get(F.col("_v"), "$.success", "boolean"), F.lit(False)).alias("success"),
            F.explode(payloads.rates_map(F.col("_v"))).alias("currency", "_r"),
        )
        .select("fetched_at", "rate_date", "success", "currency",
                F.when(payloads.is_number(F.col("_r")),
                       F.try_variant_get(F.col("_r"), "$", "double")).alias("rate"))
    )


def cross_rates(snapshot: DataFrame) -> DataFrame:
    """Factors between every ordered pair of the snapshot's currencies.

    ``snapshot`` is a one-row frame with a ``payload`` column (as from
    :func:`snapshot_as_of`).  Currencies are the keys with positive numeric
    rates, plus EUR at 1; ``rate = (1/q[source]) * q[target]``, exactly 1 on
    the diagonal.  The pair list is built from one payload's keys, so its
    size is bounded by the number of quoted currencies, never by data volume.
    """
    v = payloads.parsed("payload")
    quoted = (
        snapshot.where(F.col("fetched_at").isNotNull())
        .select(F.explode(payloads.rates_map(v)).alias("currency", "_r"))
        .select("currency", F.when(payloads.is_number(F.col("_r")),
                                   F.try_variant_get(F.col("_r"), "$", "double")).alias("q"))
        .where((F.col("q") > 0) & (F.col("currency") != F.lit(payloads.BASE_CURRENCY)))
    )
    base = snapshot.where(F.col("fetched_at").isNotNull()).select(
        F.lit(payloads.BASE_CURRENCY).alias("currency"), F.lit(1.0).alias("q"))
    # One array of (currency, q) per snapshot, paired inside the row: the
    # snapshot is a single row, so no join over data is involved.
    table = quoted.unionByName(base).agg(F.collect_list(F.struct("currency", "q")).alias("qs"))
    pairs = table.select(F.explode("qs").alias("src"), "qs").select("src", F.explode("qs").alias("dst"))
    return pairs.select(
        F.col("src.currency").alias("source"),
        F.col("dst.currency").alias("target"),
        F.when(F.col("src.currency") == F.col("dst.currency"), F.lit(1.0))
        .otherwise((F.lit(1.0) / F.col("src.q")) * F.col("dst.q")).alias("rate"),
    )


def newest_per_day(snapshots: DataFrame) -> DataFrame:
    """Per UTC fetch day, the newest usable snapshot of that day:
    ``day, fetched_at, payload, q_usd, q_rub, q_krw``."""
    cols = ["fetched_at", "payload", "q_usd", "q_rub", "q_krw"]
    return (
        valid_snapshots(snapshots)
        .withColumn("day", dates.utc_date("fetched_at"))
        .groupBy("day").agg(_newest(cols).alias("s"))
        .select("day", "s.*")
    )


def rates_in_force(snapshots: DataFrame, days: DataFrame, day_col: str = "day",
                   before_first: str = "earliest") -> DataFrame:
    """The snapshot in force on each day of ``days``: the newest usable one
    fetched before the end of that day.

    ``before_first='earliest'`` gives days before the first usable snapshot
    the earliest one; ``'none'`` leaves them without rates.  ``days`` is a
    set of calendar days (bounded by the calendar, a few thousand rows), so
    the as-of fill is a window over days rather than a join over data.
    Returns ``day_col, fetched_at, q_usd, q_rub, q_krw``.
    """
    per_day = newest_per_day(snapshots).withColumn("_snap", F.struct("fetched_at", "q_usd", "q_rub", "q_krw"))
    marks = days.select(F.col(day_col).alias("day")).distinct().withColumn("_is_wanted", F.lit(True))
    timeline = (
        per_day.select("day", "_snap")
        .join(marks, "day", "full_outer")
    )
    ordered = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = F.last("_snap", ignorenulls=True).over(ordered)
    if before_first == "earliest":
        later = Window.orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
        filled = F.coalesce(filled, F.first("_snap", ignorenulls=True).over(later))
    return (
        timeline.select("day", "_is_wanted", filled.alias("s"))
        .where(F.col("_is_wanted"))
        .select(F.col("day").alias(day_col), "s.fetched_at", "s.q_usd", "s.q_rub", "s.q_krw")
    )


def daily_rate_series(snapshots: DataFrame) -> DataFrame:
    """Rates in force on every calendar day from the first to the last usable
    snapshot's UTC fetch day: ``day, fetched_at, q_usd, q_rub, q_krw``."""
    per_day = newest_per_day(snapshots)
    span = per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return rates_in_force(snapshots, days, "day", before_first="none")
