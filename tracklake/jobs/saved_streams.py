"""Streaming jobs over the saved-track history. Each run processes new data since the last run.

With a trigger ``interval``, such as ``"30 seconds"``, a job keeps running until it is stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from tracklake.jobs.libraries import LATEST_ROWS_SQL
from tracklake.scratch import resolve_output_root
from tracklake.sources.tables import stream_table
from tracklake.streaming import saved_tracks


def refine_saved_tracks(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    drop: str = "album",
    interval: str | None = None,
) -> DataFrame:
    """Stream saved tracks from bronze to silver, dropping the column named by ``drop``."""
    saved_df = stream_table(spark, data_dir, "saved_tracks")
    output_dir = f"{resolve_output_root(spark, out)}/silver/saved_history"
    return saved_tracks.write_silver(saved_df, output_dir, [drop], interval).result()


REFINE_SAVED_TRACKS_SQL = "SELECT * EXCLUDE (album) FROM saved_tracks"


def stream_distinct_saves(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate repeated full snapshots into a stream with one row per listener and track."""
    saved_df = stream_table(spark, data_dir, "saved_tracks")
    output_dir = f"{resolve_output_root(spark, out)}/silver/saves"
    return saved_tracks.publish_new_saves(saved_df, output_dir, interval).result()


def stream_current_libraries(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table of each listener's current library, deleting tracks they have removed."""
    saved_df = stream_table(spark, data_dir, "saved_tracks")
    output_dir = f"{resolve_output_root(spark, out)}/silver/libraries"
    return saved_tracks.maintain_current_libraries(
        saved_df, output_dir, interval
    ).result()


STREAM_CURRENT_LIBRARIES_SQL = f"""
SELECT listener_id, spotify_id, exported_at, title, artist FROM ({LATEST_ROWS_SQL})
WHERE spotify_id <> ''
QUALIFY row_number() OVER (PARTITION BY listener_id, spotify_id ORDER BY line_no, title, artist) = 1
"""


def stream_artist_reach(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a daily count of distinct listeners whose exported libraries contain each artist."""
    saved_df = stream_table(spark, data_dir, "saved_tracks")
    output_dir = f"{resolve_output_root(spark, out)}/gold/artist_reach"
    return saved_tracks.count_artist_reach(saved_df, output_dir, interval).result()


STREAM_ARTIST_REACH_SQL = """
SELECT timezone('UTC', exported_at)::DATE AS export_day, lower(trim(artist, ' ')) AS artist_key,
    count(DISTINCT listener_id) AS n_listeners, count(*) AS n_rows
FROM saved_tracks WHERE artist_key <> '' GROUP BY ALL
"""
