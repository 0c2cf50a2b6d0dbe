"""Validation and parsing of library files.

Each file is a row of ``path``, ``listener_id``, ``arrived_at`` and ``content``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.payloads import first_line, explode_data_lines, with_csv_fields
from tracklake.operators.joins import lookup
from tracklake.operators.ranking import first_per_group
from tracklake.schemas import LIBRARY_HEADER, SAVED_TRACK_SCHEMA
from tracklake.scratch import checkpoint

ORIGIN_COLUMNS = ["path", "listener_id", "arrived_at"]


def in_subfolder(path_column: str) -> Column:
    """Check whether a path, relative to the watched folder, is in a subfolder."""
    return F.col(path_column).contains("/")


def has_header() -> Column:
    """Check whether the first line of ``content`` exactly matches the library header."""
    return first_line("content") == LIBRARY_HEADER


def _admission_status() -> Column:
    has_invalid_suffix = ~in_subfolder("path") & ~F.col("path").endswith(".csv")
    return F.coalesce(
        F.when(has_invalid_suffix, "suffix"), rejection_reason(), F.lit("admitted")
    )


def is_admitted() -> Column:
    """Check whether a file is a ``.csv`` directly in the watched folder with a valid header."""
    return _admission_status() == "admitted"


def rejection_reason() -> Column:
    """Return the reason a file cannot be ingested, or null if it can. The suffix is not checked."""
    return (
        F.when(in_subfolder("path"), "subfolder")
        .when(F.col("content") == "", "empty")
        .when(~has_header(), "bad_header")
    )


def archived_records(archive: DataFrame) -> DataFrame:
    """Parse each file into CSV records, skipping the header and blank lines."""
    return with_csv_fields(
        explode_data_lines(archive, *ORIGIN_COLUMNS), SAVED_TRACK_SCHEMA
    )


def classify_files(archive: DataFrame) -> DataFrame:
    """Return each file's ``status`` and, if admitted, its record counts and any file it duplicates."""
    archive = archive.withColumn("status", _admission_status())
    admitted = F.col("status") == "admitted"
    counts = (
        archived_records(archive.filter(admitted))
        .groupBy("path")
        .agg(F.count("*").alias("n_records"), F.count_if("corrupt").alias("n_corrupt"))
    )
    digest = F.when(admitted, F.sha2("content", 256))
    files = checkpoint(archive.withColumn("digest", digest).drop("content"))
    dedup_key = ["listener_id", "digest"]
    originals = first_per_group(
        files.filter(admitted), dedup_key, ["arrived_at", "path"]
    )
    return (
        lookup(
            files,
            originals.selectExpr(*dedup_key, "path AS original"),
            dedup_key,
            "left",
        )
        .join(counts, "path", "left")
        .select(
            "path",
            "listener_id",
            "status",
            *(
                F.when(admitted, F.zeroifnull(name)).alias(name)
                for name in counts.columns[1:]
            ),
            F.nullif("original", "path").alias("copy_of"),
        )
    )


def with_recent_files(history: DataFrame, archive: DataFrame) -> DataFrame:
    """Union ingested rows with pending rows from archived files, tagging each with its ``origin``."""
    columns = ["listener_id", "arrived_at", *SAVED_TRACK_SCHEMA.names]
    recent = archived_records(archive.filter(~in_subfolder("path") & has_header()))
    return history.select(F.lit("history").alias("origin"), *columns).unionByName(
        recent.select(F.lit("recent").alias("origin"), *columns)
    )
