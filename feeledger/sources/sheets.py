"""Sheet exports: headed CSV files whose first four columns are, by
position, student_id, lesson_date, lesson_type and student_name.

The header line is skipped whatever it says, later columns are ignored and
every cell stays text (no trimming, no type guessing).  Each row keeps its
file (relative to the export folder) and its data-line position, numbered in
file order: rows are tagged with their file offset and read sequence as they
are scanned, before any shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feeledger.session import local_path

POSITIONAL_SCHEMA = T.StructType([
    T.StructField("student_id", T.StringType()),
    T.StructField("lesson_date", T.StringType()),
    T.StructField("lesson_type", T.StringType()),
    T.StructField("student_name", T.StringType()),
])


def read_sheet_exports(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """Every data line of every export under ``folder``:
    ``source_file, row_number, student_id, lesson_date, lesson_type, student_name``."""
    raw = (spark.read.schema(POSITIONAL_SCHEMA)
           .option("header", True).option("enforceSchema", True)
           .option("multiLine", True).option("escape", '"').option("mode", "PERMISSIVE")
           .option("recursiveFileLookup", True).option("pathGlobFilter", glob)
           .csv(folder)
           .select("*", F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_seq")))
    root = re.escape(local_path(folder).rstrip("/"))
    # Spark gives the path as a URL, in which a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_path"), F.lit("+"), F.lit("%2B")))
    source = F.regexp_extract(path, rf"{root}/(.*)$", 1)
    in_file = Window.partitionBy("_path").orderBy("_block", "_seq")
    return raw.select(source.alias("source_file"), F.row_number().over(in_file).cast("int").alias("row_number"),
                      "student_id", "lesson_date", "lesson_type", "student_name")
