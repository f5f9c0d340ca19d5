"""File-system checks through Spark's Hadoop configuration, so they work on
any storage the cluster reads (HDFS, object stores, local files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf).exists(hpath)


def open_table_stream(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 100) -> DataFrame:
    """Stream the Parquet files that arrive anywhere below ``folder``.

    Spark skips files a week older than the newest it has seen unless told
    otherwise; here each file is read once, however old its timestamp."""
    return (spark.readStream.schema(schema).option("maxFileAge", "36500d").option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", True).parquet(folder))
