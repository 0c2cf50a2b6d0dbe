"""Datasets stored as one subdirectory per batch, so that batch writes are idempotent."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tracklake import filesystem
from tracklake.sources.parquet import stream_parquet

Writer = Callable[[DataFrame, str], None]


def _write_parquet(rows: DataFrame, folder: str) -> None:
    rows.write.parquet(folder, mode="overwrite")


def format_batch_name(batch_id: int) -> str:
    """Return a zero-padded directory name that sorts in batch order."""
    return f"batch-{batch_id:012d}"


def publish_once(
    rows: DataFrame, folder: str, name: str, write: Writer = _write_parquet
) -> None:
    """Write ``rows`` to the subdirectory ``name`` unless it already exists.

    The data is staged in a hidden directory and renamed into place once complete.
    """
    spark = rows.sparkSession
    target_dir = f"{folder}/{name}"
    staging_dir = f"{folder}/_pending/{name}"
    if not filesystem.exists(spark, target_dir):
        write(rows, staging_dir)
        filesystem.rename(spark, staging_dir, target_dir)


def read_batches(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read all published Parquet batches."""
    return spark.read.schema(schema).parquet(folder, recursiveFileLookup=True)


def stream_batches(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Stream published Parquet batches. The stream can start before the first batch exists."""
    filesystem.make_folder(spark, folder)
    return stream_parquet(spark, folder, schema)
