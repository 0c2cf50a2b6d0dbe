"""Jobs that analyze the contents, changes and overlap of listener libraries."""

from pyspark.sql import DataFrame, SparkSession

from tracklake.jobs.artists import SOUND_AVERAGES_SQL
from tracklake.jobs.catalog import CANONICAL_TRACKS_SQL, canonical_tracks
from tracklake.plans import libraries
from tracklake.sources.tables import read_table

LATEST_ROWS_SQL = """
FROM saved_tracks QUALIFY exported_at = max(exported_at) OVER (PARTITION BY listener_id)
"""
# Each snapshot's distinct track ids, per-listener sequence number and next snapshot timestamp.
_SNAPSHOT_TRACKS_SQL = """
SELECT DISTINCT listener_id, spotify_id, exported_at, place, next_at
FROM saved_tracks JOIN (
    SELECT *, row_number() OVER series AS place, lead(exported_at) OVER series AS next_at
    FROM (SELECT DISTINCT listener_id, exported_at FROM saved_tracks)
    WINDOW series AS (PARTITION BY listener_id ORDER BY exported_at)
) USING (listener_id, exported_at)
WHERE spotify_id <> ''
"""


def current_libraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct track ids in each listener's latest snapshot."""
    return libraries.current(
        read_table(spark, data_dir, "saved_tracks", missing_ok=True)
    )


CURRENT_LIBRARIES_SQL = f"""
SELECT DISTINCT listener_id, spotify_id FROM ({LATEST_ROWS_SQL}) WHERE spotify_id <> ''
"""


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tracks added and removed between each listener's consecutive snapshots."""
    return libraries.snapshot_diffs(read_table(spark, data_dir, "saved_tracks"))


SNAPSHOT_DIFF_SQL = f"""
WITH members AS ({_SNAPSHOT_TRACKS_SQL})
SELECT listener_id, exported_at, spotify_id, 'added' AS change
FROM members ANTI JOIN (SELECT listener_id, spotify_id, place + 1 AS place FROM members)
    USING (listener_id, spotify_id, place)
UNION ALL
SELECT listener_id, next_at, spotify_id, 'removed'
FROM members ANTI JOIN (SELECT listener_id, spotify_id, place - 1 AS place FROM members)
    USING (listener_id, spotify_id, place)
WHERE next_at IS NOT NULL
"""


def library_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive snapshots into validity intervals per listener and track."""
    return libraries.holding_periods(read_table(spark, data_dir, "saved_tracks"))


LIBRARY_HISTORY_SQL = f"""
SELECT listener_id, spotify_id, min(exported_at) AS valid_from,
    if(count(next_at) = count(*), max(next_at), NULL) AS valid_to, count(*) AS n_snapshots
FROM (
    SELECT *, place - row_number() OVER (PARTITION BY listener_id, spotify_id ORDER BY place) AS run
    FROM ({_SNAPSHOT_TRACKS_SQL})
)
GROUP BY listener_id, spotify_id, run
"""


def most_saved_tracks(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return the top ``n`` tracks by the number of listeners who currently have them saved."""
    saved_df = read_table(spark, data_dir, "saved_tracks")
    return libraries.most_saved(saved_df, canonical_tracks(spark, data_dir), n)


_LISTENER_COUNTS_SQL = f"""
SELECT spotify_id, count(*) AS n_listeners FROM ({CURRENT_LIBRARIES_SQL}) GROUP BY spotify_id
"""
MOST_SAVED_TRACKS_SQL = f"""
SELECT (row_number() OVER (ORDER BY n_listeners DESC, spotify_id))::INT AS rank,
    spotify_id, n_listeners, name, artists, popularity
FROM ({_LISTENER_COUNTS_SQL}) LEFT JOIN ({CANONICAL_TRACKS_SQL}) ON id = spotify_id
QUALIFY rank <= 100
"""


def listener_top_artists(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return each listener's top ``n`` artists by saved track count."""
    return libraries.top_artists(read_table(spark, data_dir, "saved_tracks"), n)


LISTENER_TOP_ARTISTS_SQL = f"""
SELECT listener_id,
    (row_number() OVER (PARTITION BY listener_id ORDER BY n_tracks DESC, artist_key))::INT AS rank,
    artist_key, n_tracks, n_tracks / sum(n_tracks) OVER (PARTITION BY listener_id) AS share
FROM (
    SELECT listener_id, lower(trim(artist, ' ')) AS artist_key,
        count(DISTINCT spotify_id) AS n_tracks
    FROM ({LATEST_ROWS_SQL}) WHERE spotify_id <> '' AND artist_key <> '' GROUP BY ALL
)
QUALIFY rank <= 5
"""


def listener_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each library's size, catalog coverage and average audio features."""
    saved_df = read_table(spark, data_dir, "saved_tracks")
    return libraries.build_listener_profiles(
        saved_df, canonical_tracks(spark, data_dir)
    )


LISTENER_PROFILES_SQL = f"""
SELECT listener_id, n_snapshots, count(spotify_id) AS n_saved, count(id) AS n_known,
    n_known / nullif(n_saved, 0) AS coverage, {SOUND_AVERAGES_SQL}
FROM (SELECT listener_id, count(DISTINCT exported_at) AS n_snapshots FROM saved_tracks GROUP BY ALL)
LEFT JOIN ({CURRENT_LIBRARIES_SQL}) USING (listener_id)
LEFT JOIN ({CANONICAL_TRACKS_SQL}) ON id = spotify_id
GROUP BY listener_id, n_snapshots
"""


def co_saved_tracks(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return each track's top ``n`` co-occurring tracks across current libraries."""
    return libraries.top_cooccurring_tracks(
        read_table(spark, data_dir, "saved_tracks"), n
    )


CO_SAVED_TRACKS_SQL = f"""
WITH held AS ({CURRENT_LIBRARIES_SQL}),
pairs AS (
    SELECT a.spotify_id, b.spotify_id AS other_id, count(*) AS n_both
    FROM held a JOIN held b ON a.listener_id = b.listener_id AND a.spotify_id <> b.spotify_id
    GROUP BY ALL HAVING n_both >= 2
)
SELECT spotify_id,
    (row_number() OVER (PARTITION BY spotify_id ORDER BY n_both DESC, other_id))::INT AS rank,
    other_id, n_both, n_both / n_listeners AS confidence
FROM pairs JOIN ({_LISTENER_COUNTS_SQL}) USING (spotify_id)
QUALIFY rank <= 10
"""


def similar_listeners(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Find all listener pairs whose libraries have Jaccard similarity of at least ``threshold``."""
    return libraries.find_similar_listeners(
        read_table(spark, data_dir, "saved_tracks"), threshold
    )


SIMILAR_LISTENERS_SQL = f"""
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY listener_id) AS size FROM ({CURRENT_LIBRARIES_SQL})
)
SELECT a.listener_id AS listener_a, b.listener_id AS listener_b, count(*) AS n_shared,
    n_shared / (a.size + b.size - n_shared) AS jaccard
FROM held a JOIN held b ON a.spotify_id = b.spotify_id AND a.listener_id < b.listener_id
GROUP BY listener_a, listener_b, a.size, b.size HAVING jaccard >= 0.5
"""


def approx_artist_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each artist's distinct listener and track counts across the full saved history."""
    return libraries.artist_audiences(read_table(spark, data_dir, "saved_tracks"))


EXACT_ARTIST_AUDIENCE_SQL = """
SELECT lower(trim(artist, ' ')) AS artist_key, count(*) AS n_rows,
    count(DISTINCT listener_id) AS n_listeners, count(DISTINCT nullif(spotify_id, '')) AS n_tracks
FROM saved_tracks WHERE artist_key <> '' GROUP BY ALL
"""
