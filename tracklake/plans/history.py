"""Unified library history from three origins: exported rows, file drops and fetched API pages.

All three are first normalized to ``SNAPSHOT_LINE_SCHEMA``. An origin may deliver a snapshot more
than once, in which case the highest ``delivery`` is authoritative. Files and fetches also have a
sentinel row (line 0) to preserve empty snapshots. A fetch that is not ``complete`` has only that
row, which acts as a tombstone for any data previously ingested from that fetch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.text import is_non_empty
from tracklake.functions.times import utc_day
from tracklake.operators.joins import lookup
from tracklake.operators.ranking import first_per_group
from tracklake.operators.snapshots import membership_changes, membership_periods
from tracklake.plans import pages
from tracklake.plans.libraries import SNAPSHOT_KEY
from tracklake.plans.library_files import ORIGIN_COLUMNS, archived_records
from tracklake.schemas import (
    LIBRARY_HISTORY_SCHEMA,
    SNAPSHOT_LINE_SCHEMA,
    SNAPSHOT_MEMBER_SCHEMA,
)
from tracklake.scratch import checkpoint

# When a listener has several snapshots with the same timestamp, the origin listed first wins.
ORIGIN_PRECEDENCE = ["fetch", "file", "history"]


def _with_sentinel_rows(lines: DataFrame, snapshots: DataFrame) -> DataFrame:
    return lines.unionByName(
        snapshots.withColumn("line_no", F.lit(0)), allowMissingColumns=True
    )


def exported_lines(saved: DataFrame) -> DataFrame:
    """Convert saved rows to snapshot lines, keeping all rows regardless of arrival time."""
    source_metadata = {
        "origin": F.lit("history"),
        "delivery": F.lit(""),
        "complete": F.lit(True),
    }
    return saved.withColumns(source_metadata).select(SNAPSHOT_LINE_SCHEMA.names)


def file_lines(files: DataFrame) -> DataFrame:
    """Convert library files to snapshot lines, using arrival time as the snapshot timestamp."""
    source_metadata = {
        "origin": F.lit("file"),
        "delivery": F.col("path"),
        "complete": F.lit(True),
    }
    return (
        _with_sentinel_rows(archived_records(files), files.select(ORIGIN_COLUMNS))
        .withColumns({**source_metadata, "exported_at": F.col("arrived_at")})
        .select(SNAPSHOT_LINE_SCHEMA.names)
    )


def fetch_lines(
    calls: DataFrame, audited_fetches: DataFrame, delivery: str
) -> DataFrame:
    """Convert the decoded calls of audited fetches to snapshot lines, timestamped at fetch start."""
    fetches = audited_fetches.select(*pages.FETCH_KEY, "complete")
    items = pages.with_line_numbers(
        pages.fetched_items(calls, fetches.filter("complete"))
    )
    timestamp_cols = dict.fromkeys(["exported_at", "arrived_at"], F.col("fetched_at"))
    return (
        _with_sentinel_rows(items, fetches)
        .withColumns(
            {"origin": F.lit("fetch"), "delivery": F.lit(delivery), **timestamp_cols}
        )
        .select(SNAPSHOT_LINE_SCHEMA.names)
    )


def members(lines: DataFrame) -> DataFrame:
    """Return the distinct track ids per delivered snapshot, replacing nulls with an empty string."""
    with_export_day = lines.fillna("", "spotify_id").withColumn(
        "export_day", utc_day("exported_at")
    )
    return with_export_day.select(SNAPSHOT_MEMBER_SCHEMA.names).distinct()


def _select_authoritative_deliveries(snapshot_members: DataFrame) -> DataFrame:
    """Select the authoritative origin and delivery for each listener and snapshot timestamp."""
    deliveries = snapshot_members.select(
        *SNAPSHOT_KEY, "origin", "delivery", "complete"
    ).distinct()
    latest_deliveries = first_per_group(
        deliveries, [*SNAPSHOT_KEY, "origin"], [F.desc("delivery")]
    )
    precedence = F.array_position(F.lit(ORIGIN_PRECEDENCE), F.col("origin"))
    return first_per_group(
        latest_deliveries.filter("complete").drop("complete"),
        SNAPSHOT_KEY,
        [precedence],
    )


def replay_snapshots(snapshot_members: DataFrame, open_periods: DataFrame) -> DataFrame:
    """Return the membership periods opened, continued or closed by replaying ``snapshot_members``.

    ``open_periods`` holds the periods that were open just before each listener's replay start,
    ``since``. They are added as a synthetic baseline snapshot, so no older data has to be read.
    """
    authoritative = checkpoint(_select_authoritative_deliveries(snapshot_members))
    baseline = open_periods.withColumn(
        "exported_at", F.expr("since - INTERVAL 1 MICROSECOND")
    )
    valid_members = lookup(
        snapshot_members.filter(is_non_empty("spotify_id")),
        authoritative,
        authoritative.columns,
        "left_semi",
    )
    series_args = (["listener_id"], "exported_at", "spotify_id")
    changes = membership_changes(
        authoritative.select(SNAPSHOT_KEY).union(
            baseline.select(SNAPSHOT_KEY).distinct()
        ),
        valid_members.select(*SNAPSHOT_KEY, "spotify_id").union(
            baseline.select(*SNAPSHOT_KEY, "spotify_id")
        ),
        *series_args,
    )
    periods = membership_periods(changes, *series_args)
    for time_col, origin_col in (
        ("valid_from", "added_by"),
        ("valid_to", "removed_by"),
    ):
        origins = authoritative.select(*SNAPSHOT_KEY, "origin").toDF(
            "listener_id", time_col, origin_col
        )
        periods = lookup(periods, origins, ["listener_id", time_col], "left")
    original_starts = baseline.selectExpr(
        "listener_id",
        "spotify_id",
        "exported_at AS valid_from",
        "struct(valid_from, added_by) AS opened",
    )
    restored_cols = {
        name: F.coalesce(f"opened.{name}", name) for name in ("valid_from", "added_by")
    }
    return (
        periods.join(
            original_starts, ["listener_id", "spotify_id", "valid_from"], "left"
        )
        .withColumns(restored_cols)
        .select(LIBRARY_HISTORY_SCHEMA.names)
    )
