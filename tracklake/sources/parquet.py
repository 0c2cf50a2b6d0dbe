"""Read and write Parquet datasets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracklake.filesystem import check_safe_to_overwrite

# By default, Spark ignores files more than a week older than the newest it has seen. Without
# recursive lookup, a subfolder named like a partition hides all other files, and a bracket in
# one file name causes the other files to be read twice.
FILE_STREAM_OPTIONS = {"maxFileAge": "36500d", "recursiveFileLookup": "true"}

# Process a backlog in batches to limit the work repeated after a failure.
PARQUET_FILES_PER_BATCH = 10_000


def replace_parquet(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite an entire dataset and return a DataFrame that reads it back."""
    check_safe_to_overwrite(rows.sparkSession, folder)
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(folder, mode="overwrite", partitionBy=list(partition_by) or None)
    quoted_columns = (f"`{name.replace('`', '``')}`" for name in rows.columns)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(folder)
        .select(*quoted_columns)
    )


def read_committed(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the rows that a streaming file sink has committed to ``folder``."""
    return spark.read.schema(schema).parquet(folder)


def read_all_files(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read all Parquet files directly in ``folder``, including uncommitted ones.

    Use this for streaming output that has been moved, since its commit log stores absolute paths.
    """
    return spark.read.schema(schema).parquet(f"{folder}/*.parquet")


def compare_with_commit_log(
    spark: SparkSession, folder: str, schema: StructType, key: str
) -> DataFrame:
    """Count ``committed_rows`` and ``file_rows`` per ``key``. They can differ after a crash."""
    committed = read_committed(spark, folder, schema).select(
        key, F.lit(True).alias("in_log")
    )
    on_disk = read_all_files(spark, folder, schema).select(
        key, F.lit(False).alias("in_log")
    )
    return (
        committed.unionByName(on_disk)
        .groupBy(key)
        .agg(
            F.count_if("in_log").alias("committed_rows"),
            F.count_if(~F.col("in_log")).alias("file_rows"),
        )
    )


def stream_parquet(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Stream Parquet files from ``folder`` recursively, starting with existing files."""
    reader = spark.readStream.schema(schema).options(**FILE_STREAM_OPTIONS)
    return reader.option("maxFilesPerTrigger", PARQUET_FILES_PER_BATCH).parquet(folder)


def row_key() -> Column:
    """Return a deterministic key that distinguishes duplicate rows in a Parquet scan."""
    return F.xxhash64("_metadata.file_path", "_metadata.row_index")
