"""Jobs that match saved tracks to the catalog and enrich them with catalog columns."""

from pyspark.sql import DataFrame, SparkSession

from tracklake.jobs.artists import ARTIST_NAMES_SQL
from tracklake.jobs.catalog import (
    CANONICAL_TRACKS_SQL,
    CLEAN_CATALOG_SQL,
    DELIVERED_TRACKS_SQL,
    FEATURE_VECTOR_SQL,
    canonical_tracks,
)
from tracklake.jobs.landing import LIBRARY_RECORDS_SQL
from tracklake.plans import matching
from tracklake.plans.matching import LABEL_JOIN_KEY, SAVED_COLUMNS, ArtistKey
from tracklake.publishing.silver import load_clean_catalog
from tracklake.schemas import SAVED_TRACK_SCHEMA
from tracklake.scratch import resolve_output_root
from tracklake.sources.archive import stream_as_archive
from tracklake.sources.tables import read_table, stream_table
from tracklake.sources.text_formats import read_csv_export, write_csv
from tracklake.streaming import library_files
from tracklake.streaming.arrivals import stream_library_files
from tracklake.streaming.deliveries import match_saves_to_catalog

LABELLED_SAVES_SQL = """
SELECT *, lower(trim(title, ' ')) AS join_name, lower(trim(artist, ' ')) AS join_artist
FROM saved_tracks
"""
LITERAL_LABELS_SQL = f"""
SELECT *, lower(trim(name, ' ')) AS join_name, lower(trim(artists, ' ')) AS join_artist
FROM ({CLEAN_CATALOG_SQL})
"""
PRIMARY_LABELS_SQL = f"""
SELECT *, lower(trim(name, ' ')) AS join_name,
    lower(trim({ARTIST_NAMES_SQL}[1], ' ')) AS join_artist
FROM tracks
"""
LABELLED_TRACKS_SQL = f"WITH tracks AS ({CANONICAL_TRACKS_SQL}) {PRIMARY_LABELS_SQL}"
_MATCH_COLUMNS = [
    *LABEL_JOIN_KEY,
    "id",
    "name",
    "artists",
    "popularity",
    "release_year",
    *SAVED_COLUMNS,
]


def dedup_saved_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate saved tracks by normalized title and artist across all snapshots."""
    return matching.deduplicate_by_join_key(read_table(spark, data_dir, "saved_tracks"))


DEDUP_SAVED_TRACKS_SQL = f"""
SELECT join_name, join_artist, title, artist, spotify_id FROM ({LABELLED_SAVES_SQL})
QUALIFY 1 = row_number() OVER (
    PARTITION BY join_name, join_artist ORDER BY spotify_id, title, artist)
"""


def match_library(
    spark: SparkSession, data_dir: str, artist_key: ArtistKey = "literal"
) -> DataFrame:
    """Full outer join catalog and saved tracks on title and, by default, the raw artist string."""
    catalog_df = load_clean_catalog(spark, data_dir)
    saved_df = read_table(spark, data_dir, "saved_tracks")
    return matching.match_library(catalog_df, saved_df, artist_key).select(
        _MATCH_COLUMNS
    )


MATCH_LIBRARY_SQL = f"""
SELECT join_name, join_artist, id, name, artists, popularity, release_year,
    title, artist, spotify_id
FROM ({LITERAL_LABELS_SQL}) FULL JOIN ({DEDUP_SAVED_TRACKS_SQL}) USING (join_name, join_artist)
"""


def match_library_primary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join catalog and saved tracks on title and primary artist, so plain artist names match."""
    return match_library(spark, data_dir, "primary")


MATCH_LIBRARY_PRIMARY_SQL = f"""
WITH tracks AS ({CLEAN_CATALOG_SQL})
SELECT join_name, join_artist, id, name, artists, popularity, release_year,
    title, artist, spotify_id
FROM ({PRIMARY_LABELS_SQL}) FULL JOIN ({DEDUP_SAVED_TRACKS_SQL}) USING (join_name, join_artist)
"""


def resolve_saved_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each saved track to one catalog track by id, or else by title and primary artist."""
    saved_df = read_table(spark, data_dir, "saved_tracks")
    return matching.resolve(saved_df, canonical_tracks(spark, data_dir))


RESOLVE_SAVED_TRACKS_SQL = f"""
WITH labelled AS ({LABELLED_TRACKS_SQL}),
by_name AS (
    SELECT join_name, join_artist, first(id ORDER BY popularity DESC, id) AS same_label
    FROM labelled GROUP BY ALL
)
SELECT DISTINCT title, artist, spotify_id, coalesce(id, same_label) AS track_id,
    CASE WHEN id IS NOT NULL THEN 'id' WHEN same_label IS NULL THEN 'none' ELSE 'name' END AS method
FROM ({LABELLED_SAVES_SQL})
LEFT JOIN by_name USING (join_name, join_artist)
LEFT JOIN (SELECT id FROM labelled) ON id = spotify_id
"""


def fuzzy_match_titles(
    spark: SparkSession, data_dir: str, max_edits: int = matching.MAX_EDIT_DISTANCE
) -> DataFrame:
    """Fuzzy match misspelled saved titles to catalog tracks by the same artist."""
    saved_df = read_table(spark, data_dir, "saved_tracks")
    return matching.correct_titles(
        saved_df, canonical_tracks(spark, data_dir), max_edits
    )


def recording_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the track ids of the same recording across re-releases, relinks and title changes."""
    saved_df = read_table(spark, data_dir, "saved_tracks")
    return matching.recording_groups(saved_df, canonical_tracks(spark, data_dir))


ID_LABELS_SQL = f"""
SELECT id, join_name, join_artist FROM ({LABELLED_TRACKS_SQL})
UNION
SELECT spotify_id, join_name, join_artist FROM ({LABELLED_SAVES_SQL}) WHERE spotify_id <> ''
"""


def exclude_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog rows that no listener has ever saved."""
    catalog_df = read_table(spark, data_dir, "track_catalog").select(
        "id", "name", "artists", "popularity"
    )
    saved_ids_df = matching.saved_ids(read_table(spark, data_dir, "saved_tracks"))
    return matching.exclude_saved_tracks(catalog_df, saved_ids_df, has_copies=True)


EXCLUDE_SAVED_SQL = """
SELECT id, name, artists, popularity FROM track_catalog ANTI JOIN saved_tracks ON id = spotify_id
"""


def enrich_saved_stream(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    folder: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Enrich each incoming library file with catalog columns and write the result as CSV."""
    out = resolve_output_root(spark, out)
    return library_files.enrich(
        stream_library_files(spark, data_dir, folder),
        lambda: read_table(spark, data_dir, "track_catalog"),
        f"{out}/silver/enriched_saved_tracks",
        f"{out}/rejects/saved_lines",
        interval,
    ).result()


ENRICH_SAVED_STREAM_SQL = f"""
SELECT path, listener_id, title, artist, album, track_catalog.*
FROM ({LIBRARY_RECORDS_SQL}) JOIN track_catalog ON id = spotify_id
WHERE path LIKE '%.csv' AND NOT corrupt
"""


def reload_enriched_csv(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Enrich the full saved-track history, export it as quoted CSV and read it back."""
    saved_df = read_table(spark, data_dir, "saved_tracks").select(
        "listener_id", *SAVED_TRACK_SCHEMA.names
    )
    enriched_df = matching.enrich_saved_rows(
        saved_df, read_table(spark, data_dir, "track_catalog")
    )
    output_dir = f"{resolve_output_root(spark, out)}/exports/enriched_history"
    write_csv(enriched_df, output_dir)
    return read_csv_export(spark, output_dir, enriched_df.schema, keep_empty_text=False)


RELOAD_ENRICHED_CSV_SQL = """
SELECT listener_id, nullif(title, '') AS title, nullif(artist, '') AS artist,
    nullif(album, '') AS album,
    track_catalog.* REPLACE (
        nullif(id, '') AS id, nullif(artists, '') AS artists, nullif(name, '') AS name,
        nullif(release_date, '') AS release_date)
FROM saved_tracks JOIN track_catalog ON id = spotify_id
"""


def stream_match_deliveries(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    folder: str | None = None,
    catalog_folder: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Join each incoming save to its track as of the save time, or buffer it until the track arrives.

    If set, ``folder`` and ``catalog_folder`` are read instead of the library and catalog file tables.
    """
    if catalog_folder:
        catalog_files_df = stream_as_archive(spark, catalog_folder)
    else:
        catalog_files_df = stream_table(spark, data_dir, "catalog_files")
    library_files_df = stream_library_files(spark, data_dir, folder)
    tracks_df = canonical_tracks(spark, data_dir)
    output_dir = f"{resolve_output_root(spark, out)}/silver/matched_saves"
    return match_saves_to_catalog(
        library_files_df, catalog_files_df, tracks_df, output_dir, interval
    ).result()


STREAM_MATCH_DELIVERIES_SQL = f"""
WITH saves AS (
    SELECT DISTINCT path, spotify_id, listener_id, arrived_at AS saved_at
    FROM ({LIBRARY_RECORDS_SQL}) WHERE path LIKE '%.csv' AND NOT corrupt AND spotify_id <> ''
),
versions AS (
    SELECT id, path AS catalog_path, name, popularity, {FEATURE_VECTOR_SQL} AS features,
        coalesce(arrived_at, '-infinity') AS since,
        row_number() OVER (PARTITION BY id ORDER BY since, path) AS place
    FROM (FROM ({CANONICAL_TRACKS_SQL}) UNION ALL BY NAME FROM ({DELIVERED_TRACKS_SQL}))
)
SELECT path, spotify_id, listener_id,
    if(id IS NULL, 'waiting', if(since <= saved_at, 'known', 'late')) AS status,
    catalog_path, name, popularity, features
FROM saves LEFT JOIN versions ON id = spotify_id
QUALIFY 1 = row_number() OVER (
    PARTITION BY path, spotify_id ORDER BY if(since <= saved_at, -place, place))
"""
