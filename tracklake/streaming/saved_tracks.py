"""Streams over ingested saved tracks. Snapshots may be late, duplicated or split across batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.text import is_non_empty, match_key
from tracklake.functions.times import utc_day
from tracklake.operators.joins import lookup
from tracklake.operators.ranking import first_per_group
from tracklake.plans.songs import is_storable
from tracklake.publishing.song_table import SongInserter, SongTable
from tracklake.scratch import checkpoint
from tracklake.sources.batches import format_batch_name, publish_once
from tracklake.sources.keyed_table import DELETED_COLUMN, KeyedTable
from tracklake.streaming.repeats import deduplicate_stream
from tracklake.streaming.runner import (
    Running,
    append_parquet,
    for_each_batch,
    upsert_aggregate,
)

SAVE_KEY_COLUMNS = ["listener_id", "spotify_id"]


def write_silver(
    saved: DataFrame,
    out: str,
    drop_columns: Sequence[str] = ("album",),
    interval: str | None = None,
) -> Running:
    """Copy bronze rows to the silver layer, excluding ``drop_columns``."""
    return append_parquet(saved.drop(*drop_columns), out, interval)


def deduplicate_saves(saved: DataFrame, *extra_columns: str) -> DataFrame:
    """Keep the first row to arrive for each listener and track, with its ``extra_columns``."""
    return deduplicate_stream(
        saved.filter(is_non_empty("spotify_id")).select(
            *SAVE_KEY_COLUMNS, *extra_columns
        ),
        SAVE_KEY_COLUMNS,
    )


def publish_new_saves(
    saved: DataFrame, out: str, interval: str | None = None
) -> Running:
    """Append each distinct listener-track pair to a feed, exactly once."""
    feed = deduplicate_saves(saved, "exported_at").withColumnRenamed(
        "exported_at", "seen_at"
    )
    return append_parquet(feed, out, interval)


def count_artist_reach(
    saved: DataFrame, out: str, interval: str | None = None
) -> Running:
    """Maintain exact counts of distinct listeners and rows per export day and artist.

    Streaming does not support distinct counts, and a popular artist's listener set would be too big.
    Listeners are instead deduplicated before counting, which partitions state by all three columns.
    """
    key_columns = ["export_day", "artist_key"]
    rows = saved.select(utc_day("exported_at"), match_key("artist"), "listener_id")
    rows = rows.toDF(*key_columns, "listener_id").filter(is_non_empty("artist_key"))
    distinct_listeners = deduplicate_stream(rows, rows.columns).withColumn(
        "is_sighting", F.lit(True)
    )
    counts = (
        distinct_listeners.unionByName(rows.withColumn("is_sighting", F.lit(False)))
        .groupBy(*key_columns)
        .agg(
            F.count_if("is_sighting").alias("n_listeners"),
            F.count_if(~F.col("is_sighting")).alias("n_rows"),
        )
    )
    return upsert_aggregate(counts, key_columns, out, interval)


def _get_latest_lines(rows: DataFrame) -> DataFrame:
    """Return the first line for each listener and track from the latest snapshot containing it."""
    tiebreakers = [F.asc_nulls_last(name) for name in ("title", "artist")]
    return first_per_group(
        rows,
        SAVE_KEY_COLUMNS,
        [F.desc("exported_at"), "line_no", *tiebreakers, "is_new"],
    )


def _compute_library_changes(batch: DataFrame, table: KeyedTable) -> DataFrame:
    incoming = checkpoint(_get_latest_lines(batch.withColumn("is_new", F.lit(True))))
    stored = table.read(matching=incoming.select("listener_id").distinct())
    combined = incoming.unionByName(stored.withColumn("is_new", F.lit(False)))
    latest_exports = combined.groupBy("listener_id").agg(
        F.max("exported_at").alias("latest")
    )
    return (
        lookup(_get_latest_lines(combined), latest_exports, ["listener_id"])
        .withColumn(DELETED_COLUMN, F.col("exported_at") < F.col("latest"))
        .filter(F.col("is_new") | F.col(DELETED_COLUMN))
    )


def maintain_current_libraries(
    saved: DataFrame, out: str, interval: str | None = None
) -> Running:
    """Maintain a table of the tracks in each listener's latest snapshot, deleting removed tracks.

    Null track ids are stored as empty strings. This records snapshots that have no ids, so an
    older, late-arriving snapshot cannot repopulate the library.
    """
    columns = [*SAVE_KEY_COLUMNS, "exported_at", "title", "artist", "line_no"]
    lines = saved.select(columns).fillna("", "spotify_id")
    table = KeyedTable(
        saved.sparkSession, out, SAVE_KEY_COLUMNS, lines.schema, bucketed=True
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch_id, _compute_library_changes(batch, table))

    def read() -> DataFrame:
        return table.read().filter(is_non_empty("spotify_id")).drop("line_no")

    return for_each_batch(lines, merge_batch, read, out, interval)


def insert_songs(
    saved: DataFrame, table: SongTable, rejects: str, interval: str | None = None
) -> Running:
    """Insert new track ids into the song table, and quarantine rows that cannot be stored."""
    inserter = SongInserter(table)

    def insert_batch(batch: DataFrame, batch_id: int) -> None:
        publish_once(batch.filter(~is_storable()), rejects, format_batch_name(batch_id))
        inserter.insert_unseen(batch)

    return for_each_batch(saved, insert_batch, table.read, rejects, interval)
