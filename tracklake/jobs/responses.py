"""Jobs that process raw API responses: library pages and audio features.

Pages are read from their input table, or from a ``folder`` of JSON files. Days are independent,
so a daily run can be limited to the range from ``first_day`` to ``last_day``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tracklake.jobs.catalog import (
    CANONICAL_TRACKS_SQL,
    FEATURE_VECTOR_SQL,
    HAS_FEATURES_SQL,
    canonical_tracks,
)
from tracklake.jobs.libraries import LATEST_ROWS_SQL
from tracklake.operators.joins import lookup
from tracklake.plans import audio_features, pages
from tracklake.plans.pages import FETCH_KEY, LISTENER_DAY_KEY
from tracklake.publishing.exports import publish_snapshots, replace_daily_exports
from tracklake.schemas import (
    AUDIO_FEATURES_SCHEMA,
    DOUBLE,
    INT,
    SAVED_TRACK_SCHEMA,
    STRING,
)
from tracklake.scratch import checkpoint, resolve_output_root
from tracklake.sources.archive import read_as_archive
from tracklake.sources.tables import read_table
from tracklake.sources.text_formats import write_csv

# SQL templates, keyed by data type, that extract a field from the JSON column ``doc`` by path.
JSON_FIELD_SQL = {
    STRING: "json_extract_string(doc, '$.{0}')",
    INT: """try_cast(if(json_type(doc, '$.{0}') IN ('BIGINT', 'UBIGINT'),
        json_extract(doc, '$.{0}'), NULL) AS INT)""",
    DOUBLE: """if(json_type(doc, '$.{0}') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
        json_extract(doc, '$.{0}'), NULL)::DOUBLE""",
}
_DECODED_PAGES_SQL = """
SELECT * EXCLUDE (body, doc), coalesce(doc ->> 'next', '') = '' AS is_last,
    if(json_type(doc, '$.items') = 'ARRAY', json_extract(doc, '$.items[*]'), NULL) AS items
FROM (SELECT *, try_cast(body AS JSON) AS doc FROM saved_pages)
"""
_LATEST_VALID_PAGES_SQL = f"""
FROM ({_DECODED_PAGES_SQL}) WHERE items IS NOT NULL
QUALIFY call_id = max(call_id) OVER (PARTITION BY listener_id, fetched_at, page_no)
"""


def _read_decoded_pages(
    spark: SparkSession,
    data_dir: str,
    folder: str | None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    if folder:
        responses_df = pages.parse_call_files(read_as_archive(spark, folder))
    else:
        responses_df = read_table(spark, data_dir, "saved_pages")
    return pages.decode(pages.filter_by_date_range(responses_df, first_day, last_day))


def flatten_saved_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Flatten raw library pages into one row per saved item, with its first artist."""
    items_df = pages.items(_read_decoded_pages(spark, data_dir, folder))
    return items_df.select(
        "call_id", "item_no", *FETCH_KEY, "added_at", *SAVED_TRACK_SCHEMA.names
    )


FLATTEN_SAVED_PAGES_SQL = f"""
SELECT call_id, place::INT AS item_no, listener_id, fetched_at, item ->> '$.added_at' AS added_at,
    item ->> '$.track.name' AS title, item ->> '$.track.artists[0].name' AS artist,
    item ->> '$.track.album.name' AS album, item ->> '$.track.id' AS spotify_id
FROM (
    SELECT *, generate_subscripts(items, 1) AS place, unnest(items) AS item FROM ({_DECODED_PAGES_SQL})
)
"""


def audit_page_fetches(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Check paginated fetches for completeness, so missing pages are not read as removed tracks."""
    return pages.audit_fetches(_read_decoded_pages(spark, data_dir, folder))


AUDIT_PAGE_FETCHES_SQL = f"""
WITH calls AS (
    SELECT listener_id, fetched_at, count(*) AS n_calls, count(*) - count(items) AS n_failed
    FROM ({_DECODED_PAGES_SQL}) GROUP BY ALL
),
chosen AS (
    SELECT listener_id, fetched_at, count(*) AS n_pages, sum(len(items))::BIGINT AS n_items,
        list(page_no ORDER BY page_no) = range(count(*)) AND last(is_last ORDER BY page_no)
            AS complete
    FROM ({_LATEST_VALID_PAGES_SQL}) GROUP BY ALL
)
SELECT calls.*, coalesce(n_pages, 0) AS n_pages, coalesce(n_items, 0) AS n_items,
    coalesce(complete, false) AS complete
FROM calls LEFT JOIN chosen USING (listener_id, fetched_at)
"""
COMPLETE_FETCHES_SQL = f"""
SELECT listener_id, fetched_at, timezone('UTC', fetched_at)::DATE AS snapshot_day, n_items
FROM ({AUDIT_PAGE_FETCHES_SQL}) WHERE complete
"""
CHOSEN_ITEMS_SQL = f"""
FROM ({FLATTEN_SAVED_PAGES_SQL})
JOIN (SELECT call_id, page_no FROM ({_LATEST_VALID_PAGES_SQL})) USING (call_id)
"""


def refresh_snapshot(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    folder: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Publish a fetched library as a new snapshot file only if its track ids changed that day."""
    pages_df = checkpoint(
        _read_decoded_pages(spark, data_dir, folder, first_day, last_day)
    )
    fetches_df = checkpoint(pages.complete_fetches(pages_df))
    items_df = checkpoint(pages.fetched_items(pages_df, fetches_df))
    change_summary_df = checkpoint(pages.with_changes(fetches_df, items_df))
    changed_df = change_summary_df.filter("published")
    folder = f"{resolve_output_root(spark, out)}/exports/snapshots"
    publish_snapshots(
        changed_df, lookup(items_df, changed_df, FETCH_KEY, "left_semi"), folder
    )
    return change_summary_df


REFRESH_SNAPSHOT_SQL = f"""
WITH sets AS (
    SELECT listener_id, fetched_at, snapshot_day, n_items,
        coalesce(list(DISTINCT spotify_id) FILTER (spotify_id <> ''), []) AS ids
    FROM ({COMPLETE_FETCHES_SQL}) LEFT JOIN ({CHOSEN_ITEMS_SQL}) USING (listener_id, fetched_at)
    GROUP BY ALL
)
SELECT listener_id, fetched_at, snapshot_day, n_items AS n_songs,
    len(ids) - len(list_intersect(ids, earlier)) AS n_added,
    len(earlier) - len(list_intersect(ids, earlier)) AS n_removed,
    n_added + n_removed > 0 AS published
FROM (
    SELECT *, coalesce(lag(ids) OVER day, []) AS earlier FROM sets
    WINDOW day AS (PARTITION BY listener_id, snapshot_day ORDER BY fetched_at)
)
"""


def export_daily_snapshot(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    folder: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Export the latest complete fetch per listener and day, overwriting that day's file."""
    pages_df = checkpoint(
        _read_decoded_pages(spark, data_dir, folder, first_day, last_day)
    )
    fetches_df = checkpoint(
        pages.latest_fetch_per_day(pages.complete_fetches(pages_df))
    )
    lines_df = pages.with_line_numbers(pages.fetched_items(pages_df, fetches_df))
    replace_daily_exports(
        fetches_df, lines_df, f"{resolve_output_root(spark, out)}/exports/daily"
    )
    return lines_df.select(*LISTENER_DAY_KEY, "line_no", *SAVED_TRACK_SCHEMA.names)


EXPORT_DAILY_SNAPSHOT_SQL = f"""
WITH fetches AS (
    FROM ({COMPLETE_FETCHES_SQL})
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY listener_id, snapshot_day)
)
SELECT listener_id, snapshot_day, (row_number() OVER lines)::INT AS line_no,
    title, artist, album, spotify_id
FROM fetches JOIN ({CHOSEN_ITEMS_SQL}) USING (listener_id, fetched_at)
WINDOW lines AS (PARTITION BY listener_id, snapshot_day ORDER BY page_no, item_no)
"""


def flatten_audio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw audio-feature responses into one typed row per returned track."""
    responses_df = read_table(spark, data_dir, "feature_responses")
    return audio_features.flatten(responses_df).drop("fetched_at")


_FEATURE_FIELDS_SQL = ", ".join(
    f'{JSON_FIELD_SQL[field.dataType].format(field.name)} AS "{field.name}"'
    for field in AUDIO_FEATURES_SCHEMA
)
_FETCHED_FEATURES_SQL = f"""
WITH lists AS (
    SELECT *, json_extract(try_cast(body AS JSON), '$.audio_features[*]') AS docs
    FROM feature_responses
)
SELECT response_id, fetched_at, place::INT AS element_no, {_FEATURE_FIELDS_SQL}
FROM (SELECT *, generate_subscripts(docs, 1) AS place, unnest(docs) AS doc FROM lists)
WHERE json_type(doc) <> 'NULL'
"""
_IS_LATEST_SQL = """
1 = row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, element_no DESC)
"""
FLATTEN_AUDIO_FEATURES_SQL = (
    f"SELECT * EXCLUDE (fetched_at) FROM ({_FETCHED_FEATURES_SQL})"
)


def export_audio_features(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export fetched features for the tracks in the latest snapshots. Skip the write if empty."""
    saved_df = read_table(spark, data_dir, "saved_tracks", missing_ok=True)
    responses_df = read_table(spark, data_dir, "feature_responses")
    features_df = checkpoint(
        audio_features.latest_snapshot_features(saved_df, responses_df)
    )
    if not features_df.isEmpty():
        write_csv(
            features_df, f"{resolve_output_root(spark, out)}/exports/audio_features"
        )
    return features_df


EXPORT_AUDIO_FEATURES_SQL = f"""
SELECT listener_id, newest.* EXCLUDE (response_id, fetched_at, element_no)
FROM ({LATEST_ROWS_SQL})
JOIN (FROM ({_FETCHED_FEATURES_SQL}) QUALIFY {_IS_LATEST_SQL}) newest ON id = spotify_id AND id <> ''
"""


def backfill_track_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill saved-track features from the catalog or API responses, or mark them missing."""
    saved_df = read_table(spark, data_dir, "saved_tracks")
    responses_df = read_table(spark, data_dir, "feature_responses")
    return audio_features.backfill_features(
        saved_df, canonical_tracks(spark, data_dir), responses_df
    )


BACKFILL_TRACK_FEATURES_SQL = f"""
WITH offers AS (
    SELECT id, 'catalog' AS origin, {FEATURE_VECTOR_SQL} AS features FROM ({CANONICAL_TRACKS_SQL})
    UNION ALL
    SELECT id, 'response', {FEATURE_VECTOR_SQL} FROM ({_FETCHED_FEATURES_SQL})
    WHERE {HAS_FEATURES_SQL} QUALIFY {_IS_LATEST_SQL}
)
SELECT spotify_id, coalesce(origin, 'missing') AS origin, features
FROM (SELECT DISTINCT spotify_id FROM saved_tracks WHERE spotify_id <> '')
LEFT JOIN offers ON id = spotify_id
QUALIFY row_number() OVER (PARTITION BY spotify_id ORDER BY offers.origin) = 1
"""
