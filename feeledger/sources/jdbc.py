"""Database tables over JDBC.

Reads split the table into parallel ranges of an integer column; writes for
all-or-nothing loads go to a staging table first and are published into the
target with one ``INSERT ... SELECT`` statement in one transaction, because
Spark commits JDBC writes per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_in_ranges(spark: SparkSession, url: str, table: str, column: str = "student_id",
                   partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of ``column``.

    The bounds come from one ``min``/``max`` query.  Spark's range predicates
    put values below the lower bound in the first range, values above the
    upper bound in the last one and NULLs in the first, so no row is lost or
    read twice at range edges.
    """
    props = dict(properties or {})
    bounds_sql = f"(SELECT min({column}) AS lo, max({column}) AS hi FROM {table}) bounds"
    lo, hi = spark.read.jdbc(url, bounds_sql, properties=props).first()
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=partitions, properties=props)


def publish_via_staging(spark: SparkSession, rows: DataFrame, url: str, target: str, staging: str,
                        properties: dict | None = None, batch_size: int = 10000) -> None:
    """Make ``rows`` visible in ``target`` all at once, or not at all.

    The rows are written to ``staging`` (replaced), then one statement copies
    them into ``target`` inside a transaction that is rolled back on error.
    """
    props = dict(properties or {})
    (rows.write.mode("overwrite").option("batchsize", batch_size).jdbc(url, staging, properties=props))
    columns = ", ".join(rows.columns)
    jvm = spark.sparkContext._jvm
    info = jvm.java.util.Properties()
    for key, value in props.items():
        info.setProperty(key, str(value))
    conn = jvm.java.sql.DriverManager.getConnection(url, info)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(f"INSERT INTO {target} ({columns}) SELECT {columns} FROM {staging}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
