"""CSV exports with predictable file names for downstream consumers."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.times import format_file_timestamp, format_run_date
from tracklake.plans.pages import ITEM_ORDER
from tracklake.plans.taste import RECOMMENDATION_COLUMNS
from tracklake.schemas import LIBRARY_HEADER, SAVED_TRACK_SCHEMA
from tracklake.sources.named_files import write_csv_files


def _write_libraries(
    fetches: DataFrame, items: DataFrame, folder: str, file_name: Column, replace: bool
) -> int:
    files, records = (df.withColumn("file", file_name) for df in (fetches, items))
    return write_csv_files(
        files,
        records,
        folder,
        LIBRARY_HEADER,
        SAVED_TRACK_SCHEMA.names,
        ITEM_ORDER,
        replace,
    )


def publish_snapshots(fetches: DataFrame, items: DataFrame, folder: str) -> int:
    """Write one library file per fetch to ``folder`` and return the number of new files.

    A file stream never reprocesses a path, so each name includes the listener and exact fetch time.
    """
    file_name = F.format_string(
        "saved_%d_%s.csv", "listener_id", format_file_timestamp("fetched_at")
    )
    return _write_libraries(fetches, items, folder, file_name, replace=False)


def replace_daily_exports(fetches: DataFrame, items: DataFrame, folder: str) -> int:
    """Overwrite the library file for each fetch's listener and day, leaving other files unchanged."""
    path_template = "snapshot_day=%s/saved_%d_tracks.csv"
    file_name = F.format_string(
        path_template, F.col("snapshot_day").cast("string"), "listener_id"
    )
    return _write_libraries(fetches, items, folder, file_name, replace=True)


def export_recommendations(
    ranked: DataFrame, folder: str, run_date: date | None
) -> str:
    """Write ranked recommendations to the CSV file for the run date and return its path."""
    file_name = f"recommendations_{format_run_date(run_date)}.csv"
    files = ranked.sparkSession.range(1, numPartitions=1).withColumn(
        "file", F.lit(file_name)
    )
    records = ranked.withColumn("file", F.lit(file_name))
    write_csv_files(
        files,
        records,
        folder,
        ",".join(RECOMMENDATION_COLUMNS),
        RECOMMENDATION_COLUMNS,
        ["rank"],
    )
    return f"{folder}/{file_name}"
