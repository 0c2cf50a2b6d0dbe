"""Deduplicate the saved-track history and compact it into a few files per export day.

Each daily partition has a fingerprint: its delivered row count, the sum of its row hashes and its
earliest arrival time. Compacted rows are weighted by their delivery count, so compaction preserves
the fingerprint. Comparing fingerprints identifies the partitions to write without any state from
previous runs, and detects data loss during compaction.
"""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake import filesystem
from tracklake.functions.times import day_start, utc_day
from tracklake.schemas import BIGINT, SAVED_TRACK_SCHEMA
from tracklake.scratch import checkpoint, discard

LINE = ["listener_id", "exported_at", "line_no", *SAVED_TRACK_SCHEMA.names]
_COLUMNS = [*LINE, "arrived_at", "n_deliveries", "export_day"]


class RowsUnaccountedFor(RuntimeError):
    """Raised when the fingerprints of the compacted data do not match those of the input."""


def _ledger(rows: DataFrame) -> dict[date, list]:
    weighted_hash = F.hash(*LINE).cast("decimal(10, 0)") * F.col("n_deliveries")
    fingerprints = rows.groupBy("export_day").agg(
        F.sum("n_deliveries"), F.sum(weighted_hash), F.unix_micros(F.min("arrived_at"))
    )
    return {day: fingerprint for day, *fingerprint in fingerprints.collect()}


def merge_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate lines, keeping the earliest arrival time and total delivery count of each."""
    aggregates = F.min("arrived_at").alias("arrived_at"), F.sum("n_deliveries").alias(
        "n_deliveries"
    )
    return deliveries.groupBy(*LINE, "export_day").agg(*aggregates).select(_COLUMNS)


def _validate_staged_rows(
    staged: DataFrame, fingerprints: dict[date, list], folder: str
) -> None:
    if _ledger(staged) != fingerprints:
        raise RowsUnaccountedFor(
            f"compacting lost or altered rows, so {folder} stays as it was"
        )


def _repartition_and_sort(lines: DataFrame) -> DataFrame:
    rebalanced = lines.hint("rebalance", "export_day")
    return rebalanced.sortWithinPartitions(
        "export_day", "listener_id", "exported_at", "line_no"
    )


def _get_partition_names(fingerprints: dict[date, list]) -> set[str]:
    return {f"export_day={day}" for day in fingerprints}


def _write_new_partitions(
    deduplicated: DataFrame, fingerprints: dict[date, list], folder: str
) -> None:
    """Write new partitions once to a hidden staging directory, validate them and move them into place."""
    spark = deduplicated.sparkSession
    staging_dir = f"{folder}/_temporary-{uuid4().hex}"
    try:
        staged = checkpoint(
            _repartition_and_sort(deduplicated),
            inside=staging_dir,
            partition_by="export_day",
        )
        _validate_staged_rows(staged, fingerprints, folder)
        (checkpoint_name,) = filesystem.list_names(spark, staging_dir)
        for partition in sorted(_get_partition_names(fingerprints)):
            filesystem.rename(
                spark,
                f"{staging_dir}/{checkpoint_name}/{partition}",
                f"{folder}/{partition}",
            )
    finally:
        discard(spark, staging_dir)


def _overwrite_partitions(
    deliveries: DataFrame, fingerprints: dict[date, list], folder: str, whole: bool
) -> None:
    # Unlike the export_day filter, this timestamp predicate is pushed down to the scan.
    recent = deliveries.filter(
        F.col("exported_at") >= day_start(F.lit(min(fingerprints, default=None)))
    )
    deduplicated = merge_deliveries(
        recent.filter(F.col("export_day").isin(*fingerprints))
    )
    existing_names = filesystem.list_names(deliveries.sparkSession, folder)
    if not whole and _get_partition_names(fingerprints).isdisjoint(existing_names):
        _write_new_partitions(deduplicated, fingerprints, folder)
        return
    staged = checkpoint(deduplicated)
    _validate_staged_rows(staged, fingerprints, folder)
    (
        _repartition_and_sort(staged)
        .write.option("partitionOverwriteMode", "static" if whole else "dynamic")
        .parquet(folder, mode="overwrite", partitionBy="export_day")
    )


def compact(saved: DataFrame, folder: str) -> DataFrame:
    """Sync the compacted dataset in ``folder`` with ``saved`` and read it back.

    Only changed partitions are shuffled and overwritten, unless a stored day is missing from the
    input, which forces a full overwrite. A small partition becomes one file, and a large one is
    split at Spark's advisory partition size.
    """
    spark = saved.sparkSession
    filesystem.check_safe_to_overwrite(spark, folder)
    filesystem.make_folder(spark, folder)
    extra_columns = {
        "n_deliveries": F.lit(1).cast(BIGINT),
        "export_day": utc_day("exported_at"),
    }
    deliveries = saved.withColumns(extra_columns).select(_COLUMNS)
    reader = spark.read.schema(deliveries.schema)
    expected = _ledger(deliveries)
    stored = _ledger(reader.parquet(folder))
    if stored.keys() - expected.keys():
        _overwrite_partitions(deliveries, expected, folder, whole=True)
    elif changed := {
        day: fingerprint
        for day, fingerprint in expected.items()
        if stored.get(day) != fingerprint
    }:
        _overwrite_partitions(deliveries, changed, folder, whole=False)
    return reader.parquet(folder)
