"""Named exchange-rate jobs over the saved rate payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feeledger.operators import rates as fx
from feeledger.sources import tables


def rate_snapshot_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved payload with whether it is usable and why not."""
    return fx.check_snapshots(tables.rate_snapshots(spark, tables_dir))


def rates_from_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved payload decoded to one row per quoted currency."""
    return fx.decode_payloads(tables.rate_snapshots(spark, tables_dir))


def latest_rates(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The snapshot in force on ``as_of`` (the newest one by default) with its
    derived conversion factors; fails when no usable snapshot exists."""
    snapshot = fx.snapshot_as_of(tables.rate_snapshots(spark, tables_dir), as_of)
    return fx.conversion_factors(snapshot)


def cross_rates(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Conversion factors between every ordered pair of currencies of the
    snapshot in force on ``as_of`` (the newest one by default)."""
    return fx.cross_rates(fx.snapshot_as_of(tables.rate_snapshots(spark, tables_dir), as_of))


def daily_rate_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rates in force on every calendar day of the snapshot history."""
    return fx.daily_rate_series(tables.rate_snapshots(spark, tables_dir))
