"""Jobs that ingest and validate incoming CSV files.

Files are parsed directly from their input table, or from ``folder`` if one is given.
"""

from pyspark.sql import DataFrame, SparkSession

from tracklake.functions.payloads import explode_data_lines
from tracklake.plans import catalog, library_files
from tracklake.schemas import (
    BRONZE_SAVED_TRACK_SCHEMA,
    CATALOG_SCHEMA,
    DOUBLE,
    INT,
    STRING,
)
from tracklake.scratch import resolve_output_root
from tracklake.sources.archive import read_as_archive
from tracklake.sources.parquet import replace_parquet
from tracklake.sources.tables import read_table, stream_table
from tracklake.sources.text_formats import read_csv, read_csv_lines
from tracklake.streaming.arrivals import stream_library_files
from tracklake.streaming.library_files import ingest

# Map the year column ``annee`` to its era label.
ERA_SQL = """CASE
    WHEN annee BETWEEN 1920 AND 1949 THEN '1920-1950'
    WHEN annee BETWEEN 1950 AND 1979 THEN '1950-1980'
    WHEN annee BETWEEN 1980 AND 2009 THEN '1980-2010'
    WHEN annee BETWEEN 2010 AND 2039 THEN '2010-2040'
    ELSE 'inconnue' END"""

# Parse each CSV record in the ``files`` table into a ``fields`` list.
CSV_RECORDS_SQL = r"""
SELECT * EXCLUDE (content, lines, line), [
    nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
    FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
] AS fields
FROM (
    SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM (SELECT *, regexp_split_to_array(content, '\r?\n')[2:] AS lines FROM files)
)
WHERE regexp_matches(line, '\S')
"""
_INTEGER_PATTERN = r"[+-]?\d+"
_DOUBLE_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN"
_CAST_TEMPLATES = {
    STRING: "{0}",
    INT: f"try_cast(if(regexp_full_match({{0}}, '{_INTEGER_PATTERN}'), {{0}}, NULL) AS INT)",
    DOUBLE: f"try_cast(if(regexp_full_match({{0}}, '{_DOUBLE_PATTERN}'), {{0}}, NULL) AS DOUBLE)",
}
_TYPED_FIELDS_SQL = ", ".join(
    f'{_CAST_TEMPLATES[field.dataType].format(f"fields[{position}]")} AS "{field.name}"'
    for position, field in enumerate(CATALOG_SCHEMA, 1)
)
CATALOG_RECORDS_SQL = f"""
WITH files AS (FROM catalog_files)
SELECT path, arrived_at, {_TYPED_FIELDS_SQL} FROM ({CSV_RECORDS_SQL})
"""
_HAS_HEADER_SQL = r"regexp_matches(content, '^Title,Artist,Album,Spotify ID(\r?\n|$)')"
LANDED_FILES_SQL = f"FROM saved_files WHERE path NOT LIKE '%/%' AND {_HAS_HEADER_SQL}"
LIBRARY_RECORDS_SQL = f"""
WITH files AS ({LANDED_FILES_SQL})
SELECT path, listener_id, arrived_at, fields[1] AS title, fields[2] AS artist, fields[3] AS album,
    fields[4] AS spotify_id, line_no, len(fields) <> 4 AS corrupt
FROM ({CSV_RECORDS_SQL})
"""


def _read_catalog_lines(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    if folder:
        return read_csv_lines(spark, folder)
    return explode_data_lines(read_table(spark, data_dir, "catalog_files"))


def land_catalog(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load the catalog CSV files into the bronze layer, applying only type casts."""
    raw_df = catalog.parse_records(_read_catalog_lines(spark, data_dir, folder))
    return replace_parquet(raw_df, f"{resolve_output_root(spark, out)}/bronze/catalog")


LAND_CATALOG_SQL = f"SELECT * EXCLUDE (path, arrived_at) FROM ({CATALOG_RECORDS_SQL})"


def land_catalog_inferred(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load the catalog files with schema inference to avoid losing values to a fixed schema.

    A single non-numeric value widens its column to string; use ``infer_catalog_types`` to find the
    file responsible. Files in ``folder`` may have arbitrary columns, named by their header.
    """
    if folder:
        raw_df = read_csv(spark, folder)
    else:
        lines_df = _read_catalog_lines(spark, data_dir)
        raw_df = catalog.parse_records(
            lines_df, types=catalog.infer_lossless_types(lines_df)
        )
    return replace_parquet(
        raw_df, f"{resolve_output_root(spark, out)}/bronze/catalog_inferred"
    )


def land_catalog_by_era(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Write the bronze catalog partitioned by 30-year era to enable partition pruning."""
    catalog_df = catalog.with_era(
        catalog.parse_records(_read_catalog_lines(spark, data_dir, folder))
    )
    output_path = f"{resolve_output_root(spark, out)}/bronze/catalog_by_era"
    return replace_parquet(catalog_df, output_path, ["periode_30_ans"])


RELEASE_DAY_SQL = r"""
if(regexp_full_match(release_date, '\d{4}(-\d\d){0,2}'),
    try_cast((release_date || '-01-01')[:10] AS DATE), NULL)
"""
LAND_CATALOG_BY_ERA_SQL = f"""
SELECT * EXCLUDE (day), timezone('UTC', day::TIMESTAMP) AS timestamp, year(day)::INT AS annee,
    {ERA_SQL} AS periode_30_ans
FROM (SELECT *, {RELEASE_DAY_SQL} AS day FROM ({LAND_CATALOG_SQL}))
"""


def infer_catalog_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each catalog file's column types to identify files that would widen the schema."""
    return catalog.infer_types_per_file(read_table(spark, data_dir, "catalog_files"))


INFER_CATALOG_TYPES_SQL = f"""
WITH files AS (FROM catalog_files),
cells AS (
    SELECT path, unnest({CATALOG_SCHEMA.names}) AS column_name, unnest(fields[:{len(CATALOG_SCHEMA)}]) AS cell
    FROM files LEFT JOIN ({CSV_RECORDS_SQL}) USING (path)
),
widest AS (
    SELECT path, column_name, count(cell) AS n_values, max(CASE
        WHEN NOT regexp_full_match(cell, '{_DOUBLE_PATTERN}') THEN 4
        WHEN NOT regexp_full_match(cell, '{_INTEGER_PATTERN}') THEN 3
        WHEN try_cast(cell AS INT) IS NOT NULL THEN 1
        WHEN try_cast(cell AS BIGINT) IS NOT NULL THEN 2
        WHEN cell IS NOT NULL THEN 3 END) AS width
    FROM cells GROUP BY ALL
)
SELECT path, column_name, n_values,
    ['int', 'bigint', 'double', 'string'][coalesce(width, 4)] AS file_type,
    ['int', 'bigint', 'double', 'string'][coalesce(overall, 4)] AS overall_type
FROM (SELECT *, max(width) OVER (PARTITION BY column_name) AS overall FROM widest)
"""


def cast_features(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Cast the audio features in catalog files to double and flag which records a model can use.

    Spaces are trimmed. A value that is neither a decimal number nor NaN becomes null without
    affecting the record's other fields.
    """
    files_df = (
        read_as_archive(spark, folder)
        if folder
        else read_table(spark, data_dir, "catalog_files")
    )
    return catalog.cast_features_to_double(files_df)


# 1-based position of each audio feature in a catalog record.
_FEATURE_POSITIONS = {
    "valence": 2,
    "acousticness": 4,
    "danceability": 6,
    "duration_ms": 7,
    "energy": 8,
    "instrumentalness": 10,
    "liveness": 12,
    "loudness": 13,
    "speechiness": 18,
    "tempo": 19,
}
_FEATURE_CASTS_SQL = ", ".join(
    f"""{_CAST_TEMPLATES[DOUBLE].format(f"trim(fields[{position}], ' ')")} AS {name}"""
    for name, position in _FEATURE_POSITIONS.items()
)
_ANY_NAN_SQL = " OR ".join(f"isnan({name})" for name in _FEATURE_POSITIONS)
CAST_FEATURES_SQL = f"""
WITH files AS (FROM catalog_files)
SELECT *, coalesce(NOT ({_ANY_NAN_SQL}), false) AS usable
FROM (
    SELECT path, (row_number() OVER (PARTITION BY path ORDER BY line_no))::INT AS record_no,
        fields[1] AS id, {_FEATURE_CASTS_SQL}
    FROM ({CSV_RECORDS_SQL})
)
"""


def ingest_saved_tracks(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    folder: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream incoming library files into bronze exactly once, reporting invalid headers."""
    out = resolve_output_root(spark, out)
    files_df = stream_library_files(spark, data_dir, folder)
    ingestion = ingest(
        files_df, f"{out}/bronze/saved_tracks", f"{out}/rejects/saved_files", interval
    )
    return ingestion.result().select(BRONZE_SAVED_TRACK_SCHEMA.names)


INGEST_SAVED_TRACKS_SQL = f"""
SELECT * EXCLUDE (arrived_at, line_no, corrupt) FROM ({LIBRARY_RECORDS_SQL})
"""


def ingest_saved_archive(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream archived library files into a snapshot history, with timestamps and line numbers."""
    out = resolve_output_root(spark, out)
    files_df = stream_table(spark, data_dir, "saved_files")
    history_path = f"{out}/bronze/saved_archive"
    rejects_path = f"{out}/rejects/saved_archive"
    return ingest(files_df, history_path, rejects_path, interval).result()


INGEST_SAVED_ARCHIVE_SQL = f"""
SELECT * EXCLUDE (arrived_at, line_no, corrupt), arrived_at AS exported_at, arrived_at, line_no
FROM ({LIBRARY_RECORDS_SQL})
"""


def triage_saved_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each library file's validation status and corrupt line count, and flag duplicates."""
    return library_files.classify_files(read_table(spark, data_dir, "saved_files"))


TRIAGE_SAVED_FILES_SQL = f"""
WITH judged AS (
    SELECT *, CASE
        WHEN path LIKE '%/%' THEN 'subfolder'
        WHEN path NOT LIKE '%.csv' THEN 'suffix'
        WHEN content = '' THEN 'empty'
        WHEN NOT {_HAS_HEADER_SQL} THEN 'bad_header'
        ELSE 'admitted' END AS status
    FROM saved_files
),
counts AS (
    SELECT path, count(*) AS n_records, count(*) FILTER (corrupt) AS n_corrupt
    FROM ({LIBRARY_RECORDS_SQL}) GROUP BY path
)
SELECT path, listener_id, status, coalesce(n_records, 0) AS n_records,
    coalesce(n_corrupt, 0) AS n_corrupt, nullif(first(path) OVER same_content, path) AS copy_of
FROM judged LEFT JOIN counts USING (path)
WHERE status = 'admitted'
WINDOW same_content AS (PARTITION BY listener_id, content ORDER BY arrived_at, path)
UNION ALL
SELECT path, listener_id, status, NULL, NULL, NULL FROM judged WHERE status <> 'admitted'
"""


def union_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the saved track history with the records from newly arrived files."""
    history_df = read_table(spark, data_dir, "saved_tracks")
    return library_files.with_recent_files(
        history_df, read_table(spark, data_dir, "saved_files")
    )


UNION_HISTORY_SQL = f"""
SELECT 'history' AS origin, listener_id, arrived_at, title, artist, album, spotify_id
FROM saved_tracks
UNION ALL
SELECT 'recent', listener_id, arrived_at, title, artist, album, spotify_id
FROM ({LIBRARY_RECORDS_SQL})
"""
