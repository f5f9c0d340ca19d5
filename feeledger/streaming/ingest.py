"""Streaming loads: new sheet exports or workbook files as they land.

Each micro-batch is loaded with the batch insert-if-absent rules
(:mod:`feeledger.operators.loading`) against the lesson table as it stands,
so keys added by earlier micro-batches are already stored.  To survive a
crash between steps every micro-batch first records what it adds in an
added-rows log, in a folder named after the batch id, and only then appends
to the lesson table the logged rows whose key is still absent.  A replayed
batch finds its log and its rows already stored, and adds nothing.  The
checkpoint keeps the source offsets, so a restart resumes where it stopped.

No watermark is used: back-dated lessons are loaded however late they come.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feeledger.operators import loading as ld, validation as checks
from feeledger.session import stored as saved
from feeledger.sinks import lesson_table
from feeledger.streaming.paths import path_exists

ORDER = ["phase", "batch_time", "source_file", "position"]


def _load_batch(spark: SparkSession, candidates: DataFrame, batch_id: int, table_path: str,
                added_log: str) -> None:
    part = f"{added_log.rstrip('/')}/batch_id={batch_id}"
    checked = None
    if not path_exists(spark, f"{part}/_SUCCESS"):  # else the write was cut short
        stored, checked = lesson_table.open_lessons(spark, table_path)
        ld.new_lessons(candidates, stored).write.mode("overwrite").parquet(part)
    logged = spark.read.schema(candidates.select(*ld.CANDIDATE_COLUMNS).schema).parquet(part)
    stored, base = lesson_table.open_lessons(spark, table_path)
    if base != checked:  # a replayed batch, or another load came between
        logged = ld.not_stored(logged, stored)
    lesson_table.append_lessons(spark, logged, table_path, ORDER, base=base)


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def sheet_export_stream(spark: SparkSession, rows: DataFrame, table_path: str, added_log: str,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Load a stream of sheet-export rows (``sheet_rows`` columns; each file
    arrives whole within one micro-batch) into the lesson table.  Within a
    micro-batch exports apply in ``exported_at`` then ``source_file`` order;
    an export with a bad id or date is rejected whole."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _load_batch(spark, ld.sheet_candidates(batch), batch_id, table_path, added_log)

    return _start(rows, handle, checkpoint, available_now)


def workbook_stream(spark: SparkSession, listing: DataFrame, workbook_rows: DataFrame, table_path: str,
                    added_log: str, rejected_log: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Load every workbook named by a stream of drop-folder listing rows.

    ``workbook_rows`` are the decoded rows of those files.  Each workbook is
    checked (required columns, dates, ids) and rejected whole on any
    failure; rejected workbooks are logged with their failed checks.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = saved(batch, "listed-workbooks")
        rows = workbook_rows.join(batch.select(F.col("path").alias("source_file")), "source_file", "left_semi")
        rows = saved(rows.select("source_file", "sheet_row", *checks.REQUIRED_COLUMNS), "workbooks-of-batch")  # of all rows, read once
        rejected = checks.batch_violations(batch, rows).withColumn("batch_id", F.lit(batch_id))
        rejected.write.mode("overwrite").parquet(f"{rejected_log.rstrip('/')}/batch_id={batch_id}")
        candidates = ld.workbook_candidates(batch, rows)
        _load_batch(spark, candidates, batch_id, table_path, added_log)

    return _start(listing, handle, checkpoint, available_now)


def read_added(spark: SparkSession, added_log: str) -> DataFrame:
    """Every lesson the stream has added, with its source and position."""
    return spark.read.parquet(added_log).select(*ld.LESSON_COLUMNS, "source_file", "position")
