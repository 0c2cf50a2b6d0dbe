"""Stream library files from a landing folder or an archive table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.plans.library_files import (
    ORIGIN_COLUMNS,
    archived_records,
    has_header,
    in_subfolder,
)
from tracklake.sources.archive import stream_as_archive
from tracklake.sources.tables import stream_table
from tracklake.streaming.runner import Reader, Running, for_each_batch

# Used when a file name has no listener id, as in a single-user lake.
DEFAULT_LISTENER_ID = 0
_LISTENER_ID_PATTERN = r"^saved_(-?\d+)_"


@dataclass(frozen=True)
class Arrivals:
    """A micro-batch of files. All three DataFrames include ``ORIGIN_COLUMNS``."""

    admitted: DataFrame
    """One row per file with a valid header."""
    refused: DataFrame
    """One row per file with an invalid header."""
    records: DataFrame
    """Each non-blank data ``line`` of the valid files, with parsed fields and a ``corrupt`` flag."""

    @classmethod
    def of(cls, files: DataFrame) -> "Arrivals":
        """Validate each file's header and parse the data lines of the valid files."""
        valid = files.filter(has_header())
        invalid = files.filter(~has_header())
        return cls(
            valid.select(ORIGIN_COLUMNS),
            invalid.select(ORIGIN_COLUMNS),
            archived_records(valid),
        )


def stream_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a folder's library files with the columns of the ``saved_files`` table.

    The listener id comes from the file name, ``saved_<listener>_...``, and the arrival time is the
    modification time. Spark skips hidden files and files still being copied (``._COPYING_``).
    """
    parsed_id = F.regexp_extract("path", _LISTENER_ID_PATTERN, 1).try_cast("bigint")
    listener_id = F.coalesce(parsed_id, F.lit(DEFAULT_LISTENER_ID))
    return stream_as_archive(spark, folder).withColumn("listener_id", listener_id)


def stream_library_files(
    spark: SparkSession, data_dir: str, folder: str | None
) -> DataFrame:
    """Stream library files from ``folder`` if given, otherwise from the ``saved_files`` table."""
    return (
        stream_landing_files(spark, folder)
        if folder
        else stream_table(spark, data_dir, "saved_files")
    )


def watch_files(
    files: DataFrame,
    suffix: str,
    handler: Callable[[Arrivals, int], None],
    read: Reader,
    out: str,
    interval: str | None,
) -> Running:
    """Pass files ending in ``suffix`` to ``handler`` in batches, starting with existing files.

    Subfolders and empty files are ignored.
    """

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        handler(Arrivals.of(batch), batch_id)

    file_filter = (
        F.col("path").endswith(suffix)
        & ~in_subfolder("path")
        & (F.col("content") != "")
    )
    return for_each_batch(files.filter(file_filter), handle_batch, read, out, interval)
