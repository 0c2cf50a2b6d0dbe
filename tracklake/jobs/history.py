"""Jobs that persist library history in layers, each reading the previous layer's output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tracklake.jobs.landing import LANDED_FILES_SQL, LIBRARY_RECORDS_SQL
from tracklake.jobs.libraries import CURRENT_LIBRARIES_SQL, current_libraries
from tracklake.jobs.responses import CHOSEN_ITEMS_SQL, COMPLETE_FETCHES_SQL
from tracklake.plans.pages import parse_call_files
from tracklake.publishing.compaction import compact
from tracklake.scratch import resolve_output_root
from tracklake.sources.archive import stream_as_archive
from tracklake.sources.tables import table_exists, read_table, stream_table
from tracklake.streaming.arrivals import stream_library_files, stream_landing_files
from tracklake.streaming.history import sync_history
from tracklake.streaming.momentum import run_momentum_pipeline


def sync_libraries(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    folder: str | None = None,
    pages_folder: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Merge exports, landing files and API pages into a single library history (SCD Type 2).

    Each row is a validity interval for a track in a listener's library, with the sources of the
    snapshots that opened and closed it. ``folder`` and ``pages_folder`` override the
    ``saved_files`` and ``saved_pages`` tables. Sources with no table or folder are skipped.
    """

    def stream_if_exists(name: str) -> DataFrame | None:
        return (
            stream_table(spark, data_dir, name)
            if table_exists(spark, data_dir, name)
            else None
        )

    files_df = (
        stream_landing_files(spark, folder)
        if folder
        else stream_if_exists("saved_files")
    )
    if pages_folder:
        api_calls_df = parse_call_files(stream_as_archive(spark, pages_folder))
    else:
        api_calls_df = stream_if_exists("saved_pages")
    output_root = resolve_output_root(spark, out)
    return sync_history(
        spark,
        output_root,
        stream_if_exists("saved_tracks"),
        files_df,
        api_calls_df,
        interval,
    ).result()


SYNC_LIBRARIES_SQL = f"""
WITH lines AS (
    SELECT listener_id, fetched_at AS taken_at, 1 AS choice, 'fetch' AS origin, '' AS path,
        spotify_id
    FROM ({COMPLETE_FETCHES_SQL}) LEFT JOIN ({CHOSEN_ITEMS_SQL}) USING (listener_id, fetched_at)
    UNION ALL
    SELECT listener_id, arrived_at, 2, 'file', path, spotify_id
    FROM ({LANDED_FILES_SQL})
    LEFT JOIN ({LIBRARY_RECORDS_SQL}) USING (path, listener_id, arrived_at)
    UNION ALL
    SELECT listener_id, exported_at, 3, 'history', '', spotify_id FROM saved_tracks
),
believed AS (
    SELECT DISTINCT listener_id, taken_at, origin, spotify_id FROM lines
    QUALIFY rank() OVER (PARTITION BY listener_id, taken_at ORDER BY choice, path DESC) = 1
),
members AS (
    SELECT *, dense_rank() OVER (PARTITION BY listener_id ORDER BY taken_at) AS place FROM believed
),
snapshots AS (SELECT DISTINCT listener_id, place, taken_at, origin FROM members),
runs AS (
    SELECT listener_id, spotify_id, min(place) AS first_place, max(place) + 1 AS next_place
    FROM (
        SELECT *, place - rank() OVER (PARTITION BY listener_id, spotify_id ORDER BY place) AS run
        FROM members WHERE spotify_id <> ''
    )
    GROUP BY listener_id, spotify_id, run
)
SELECT runs.listener_id, spotify_id, opened.taken_at AS valid_from, opened.origin AS added_by,
    closed.taken_at AS valid_to, closed.origin AS removed_by
FROM runs
JOIN snapshots opened ON opened.listener_id = runs.listener_id AND opened.place = first_place
LEFT JOIN snapshots closed ON closed.listener_id = runs.listener_id AND closed.place = next_place
"""


def stream_track_momentum(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    folder: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each track's daily listener gains and losses as library files arrive.

    Libraries are initialized from the latest saved snapshots. A listener's last file of each day
    replaces their library.
    """
    files_df = stream_library_files(spark, data_dir, folder)
    load_initial_libraries = partial(current_libraries, spark, data_dir)
    return run_momentum_pipeline(
        files_df, load_initial_libraries, resolve_output_root(spark, out), interval
    ).result()


STREAM_TRACK_MOMENTUM_SQL = f"""
WITH opening AS ({CURRENT_LIBRARIES_SQL}),
last_files AS (
    SELECT path, listener_id, timezone('UTC', arrived_at)::DATE AS day FROM ({LANDED_FILES_SQL})
    QUALIFY rank() OVER (PARTITION BY listener_id, day ORDER BY arrived_at DESC, path DESC) = 1
),
libraries AS (
    SELECT listener_id, day,
        coalesce(list(DISTINCT spotify_id) FILTER (spotify_id <> ''), []) AS ids
    FROM last_files LEFT JOIN ({LIBRARY_RECORDS_SQL}) USING (path, listener_id) GROUP BY ALL
    UNION ALL
    SELECT listener_id, NULL, list(spotify_id) FROM opening GROUP BY listener_id
),
steps AS (
    SELECT day, ids, lag(ids, 1, []) OVER (PARTITION BY listener_id ORDER BY day NULLS FIRST) AS was
    FROM libraries QUALIFY day IS NOT NULL
),
moves AS (
    SELECT day, spotify_id, count(*) FILTER (NOT list_contains(was, spotify_id)) AS n_gained,
        count(*) FILTER (NOT list_contains(ids, spotify_id)) AS n_lost
    FROM (SELECT *, unnest(ids || was) AS spotify_id FROM steps)
    GROUP BY ALL HAVING n_gained + n_lost > 0
)
SELECT moves.*, coalesce(n_opening, 0)
    + (sum(n_gained - n_lost) OVER (PARTITION BY spotify_id ORDER BY day))::BIGINT AS n_listeners
FROM moves
LEFT JOIN (SELECT spotify_id, count(*) AS n_opening FROM opening GROUP BY ALL) USING (spotify_id)
"""


def compact_saved_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compact the saved tracks into a few files per export day, deduplicating redelivered rows."""
    output_path = f"{resolve_output_root(spark, out)}/bronze/saved_tracks_by_day"
    return compact(read_table(spark, data_dir, "saved_tracks"), output_path)


COMPACT_SAVED_HISTORY_SQL = """
SELECT listener_id, exported_at, line_no, title, artist, album, spotify_id,
    min(arrived_at) AS arrived_at, count(*) AS n_deliveries,
    timezone('UTC', exported_at)::DATE AS export_day
FROM saved_tracks GROUP BY ALL
"""
