"""Batch and streaming jobs that maintain the song table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.plans.songs import is_storable, max_surrogate_key
from tracklake.publishing.song_table import SongTable
from tracklake.scratch import resolve_output_root
from tracklake.sources.parquet import replace_parquet
from tracklake.sources.tables import read_table, stream_table
from tracklake.sources.warehouse import Warehouse
from tracklake.streaming.saved_tracks import insert_songs


def _load_song_table(
    existing_df: DataFrame, out: str, database: str | None
) -> SongTable:
    table = SongTable(Warehouse(existing_df.sparkSession, f"{out}/warehouse", database))
    table.load(existing_df)
    return table


def _with_is_new_flag(songs_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    return songs_df.withColumn("is_new", F.col("id") > max_surrogate_key(existing_df))


def insert_new_songs(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Insert saved tracks with new ids into the song table without updating existing rows."""
    out = resolve_output_root(spark, out)
    existing_df = read_table(spark, data_dir, "songs")
    table = _load_song_table(existing_df, out, database)
    saved_df = read_table(spark, data_dir, "saved_tracks")
    replace_parquet(saved_df.filter(~is_storable()), f"{out}/rejects/songs")
    table.insert_unseen(saved_df)
    return _with_is_new_flag(table.read(), existing_df)


_ARRIVAL_ORDER_SQL = (
    "arrived_at, listener_id, exported_at, line_no, spotify_id, title, artist, album"
)
INSERT_NEW_SONGS_SQL = f"""
WITH unseen AS (
    FROM saved_tracks ANTI JOIN songs USING (spotify_id)
    WHERE spotify_id <> '' AND title || artist || album IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY spotify_id ORDER BY {_ARRIVAL_ORDER_SQL}) = 1
)
SELECT id, title, artist, album, spotify_id, false AS is_new FROM songs
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM songs)
        + row_number() OVER (ORDER BY {_ARRIVAL_ORDER_SQL}),
    title, artist, album, spotify_id, true
FROM unseen
"""


def stream_song_table(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    database: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the song table from the saved-track stream, inserting each id once."""
    out = resolve_output_root(spark, out)
    existing_df = read_table(spark, data_dir, "songs")
    table = _load_song_table(existing_df, out, database)
    saved_df = stream_table(spark, data_dir, "saved_tracks")
    insert_stream = insert_songs(
        saved_df, table, f"{out}/rejects/song_stream", interval
    )
    return _with_is_new_flag(insert_stream.result(), existing_df)
