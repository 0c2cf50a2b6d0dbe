"""Jobs that analyze artists and their collaborations."""

from pyspark.sql import DataFrame, SparkSession

from tracklake.jobs.catalog import (
    CANONICAL_TRACKS_SQL,
    CLEAN_CATALOG_SQL,
    canonical_tracks,
)
from tracklake.plans import artists
from tracklake.publishing.silver import load_clean_catalog
from tracklake.scratch import resolve_output_root
from tracklake.sources.text_formats import read_csv_export, write_csv

_QUOTED_NAME_PATTERN = r"""(?s:'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")"""
_QUOTED_NAMES_SQL = f"regexp_extract_all(artists, $${_QUOTED_NAME_PATTERN}$$)"
_IS_LIST_SQL = rf"""
regexp_full_match(artists, $$\s*\[\s*({_QUOTED_NAME_PATTERN}\s*(,\s*{_QUOTED_NAME_PATTERN}\s*)*)?\]\s*$$)
"""
SOUND_AVERAGES_SQL = """
avg(energy) AS avg_energy, avg(valence) AS avg_valence, avg(danceability) AS avg_danceability,
avg(tempo) AS avg_tempo, avg(acousticness) AS avg_acousticness, avg(speechiness) AS avg_speechiness
"""


def collaboration_table(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the clean catalog as CSV with each track's artist count and a featuring flag."""
    collaborations_df = artists.with_lineup_size(load_clean_catalog(spark, data_dir))
    output_path = f"{resolve_output_root(spark, out)}/exports/collaborations"
    write_csv(collaborations_df, output_path)
    return read_csv_export(spark, output_path, collaborations_df.schema)


COLLABORATION_TABLE_SQL = f"""
SELECT *, if({_IS_LIST_SQL}, len({_QUOTED_NAMES_SQL}), 1)::INT AS nb_artistes, nb_artistes > 1 AS featuring
FROM ({CLEAN_CATALOG_SQL})
"""


def track_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each track's artist list and explode it into one row per artist, with its position."""
    return artists.explode_artists(canonical_tracks(spark, data_dir))


_DECODED_NAME_SQL = r"""
coalesce(array_to_string([
    CASE
        WHEN piece[1] <> '\' THEN piece
        WHEN length(piece) > 2 THEN chr(('0x' || piece[3:])::INT)
        WHEN piece[2] IN ('\', '''', '"') THEN piece[2]
        ELSE coalesce(map {'n': chr(10), 'r': chr(13), 't': chr(9)}[piece[2]], piece)
    END
    FOR piece IN regexp_extract_all(
        quoted[2:-2], '(?s)\\(x[[:xdigit:]]{2}|u[[:xdigit:]]{4}|U[[:xdigit:]]{8}|.)|[^\\]+')
], ''), '')
"""
ARTIST_NAMES_SQL = f"if({_IS_LIST_SQL}, [{_DECODED_NAME_SQL} FOR quoted IN {_QUOTED_NAMES_SQL}], [artists])"
TRACK_ARTISTS_SQL = f"""
WITH lists AS (SELECT id, {ARTIST_NAMES_SQL} AS names FROM ({CANONICAL_TRACKS_SQL}))
SELECT id, place::INT AS artist_no, artist, lower(trim(artist, ' ')) AS artist_key
FROM (SELECT id, generate_subscripts(names, 1) AS place, unnest(names) AS artist FROM lists)
"""
_ARTIST_CREDITS_SQL = f"""
FROM (SELECT id, artist_key, min(artist_no) AS place FROM ({TRACK_ARTISTS_SQL}) GROUP BY ALL)
JOIN ({CANONICAL_TRACKS_SQL}) USING (id)
"""


def artist_audio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the audio features per artist, counting a collaboration for each credited artist."""
    return artists.audio_summary(canonical_tracks(spark, data_dir))


ARTIST_AUDIO_SUMMARY_SQL = f"""
SELECT artist_key, count(*) AS n_tracks, count(*) FILTER (place = 1) AS n_lead, {SOUND_AVERAGES_SQL}
FROM ({_ARTIST_CREDITS_SQL}) GROUP BY artist_key
"""


def artist_collaboration_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shared track count, average popularity and year range for each artist pair."""
    return artists.collaboration_pairs(canonical_tracks(spark, data_dir))


ARTIST_COLLABORATION_PAIRS_SQL = f"""
WITH members AS ({_ARTIST_CREDITS_SQL})
SELECT a.artist_key AS artist_a, b.artist_key AS artist_b, count(*) AS n_tracks,
    avg(a.popularity) AS avg_popularity, min(a.release_year) AS first_year,
    max(a.release_year) AS last_year
FROM members a JOIN members b ON a.id = b.id AND a.artist_key < b.artist_key
GROUP BY ALL
"""


def artist_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the artist collaboration graph."""
    return artists.collaboration_components(canonical_tracks(spark, data_dir))


def artist_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score artists by their centrality in the collaboration graph."""
    return artists.influence_scores(canonical_tracks(spark, data_dir))
