"""Jobs that clean, profile and update the track catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.jobs.landing import CATALOG_RECORDS_SQL, RELEASE_DAY_SQL
from tracklake.operators.profile import profile
from tracklake.operators.ranking import top_rows
from tracklake.plans import catalog
from tracklake.plans.catalog import CLEAN_COLUMNS
from tracklake.publishing.silver import load_canonical_catalog, load_clean_catalog
from tracklake.scratch import checkpoint, resolve_output_root
from tracklake.sources.archive import read_as_archive
from tracklake.sources.keyed_table import KeyedTable
from tracklake.sources.parquet import replace_parquet, row_key
from tracklake.sources.tables import read_table
from tracklake.sources.warehouse import Warehouse

FEATURE_LIST_SQL = """valence, acousticness, danceability, duration_ms, energy, instrumentalness,
    liveness, loudness, speechiness, tempo"""
_CLEAN_COLUMNS_SQL = """id, valence, acousticness, artists, danceability, duration_ms, energy,
    instrumentalness, key, liveness, loudness, name, popularity, speechiness, tempo, release_year"""
_BAD_COLUMN_CHECKS_SQL = ", ".join(
    f"if({name} IS NULL OR typeof({name}) = 'DOUBLE' AND {name}::TEXT LIKE '%nan', '{name}', NULL)"
    for name in sorted(map(str.strip, _CLEAN_COLUMNS_SQL.split(",")))
)
# Project ``raw`` to the clean schema and list each row's null or NaN columns.
RESHAPED_SQL = f"""
SELECT *, nullif(concat_ws(',', {_BAD_COLUMN_CHECKS_SQL}), '') AS bad_columns
FROM (
    SELECT * EXCLUDE (year, release_date, mode, explicit),
        if({RELEASE_DAY_SQL} IS NULL, NULL, release_date[:4]) AS release_year
    FROM raw
)
"""
CLEANED_SQL = f"""
SELECT DISTINCT * EXCLUDE (bad_columns) FROM ({RESHAPED_SQL}) WHERE bad_columns IS NULL
"""
FEATURE_VECTOR_SQL = f"[{FEATURE_LIST_SQL}]::DOUBLE[]"
HAS_FEATURES_SQL = f"NOT isnan({FEATURE_LIST_SQL.replace(',', ' +')})"
_TEXT_COLUMNS_SQL = "('id', 'artists', 'name', 'release_date', 'release_year')"

# One row of statistics per column of the table ``profiled``.
COLUMN_PROFILE_SQL = f"""
SELECT column_name, count(cell) AS n_values, avg(cell) AS mean,
    stddev_samp(if(isnan(cell), 0, cell)) + 0 * avg(cell) AS stddev,
    min(cell) AS min_number, max(cell) AS max_number, NULL AS min_text, NULL AS max_text
FROM (SELECT COLUMNS(lambda name: name NOT IN {_TEXT_COLUMNS_SQL})::DOUBLE FROM profiled)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT column_name, count(cell), NULL, NULL, NULL, NULL, min(cell), max(cell)
FROM (SELECT COLUMNS(lambda name: name IN {_TEXT_COLUMNS_SQL}) FROM profiled)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
"""


def clean_catalog(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Clean the bronze catalog and overwrite the silver catalog with the result.

    Cleaning derives the release year and drops unused columns, incomplete rows and duplicates.
    """
    clean_df = catalog.clean(read_table(spark, data_dir, "track_catalog"))
    return replace_parquet(
        clean_df, f"{resolve_output_root(spark, out)}/silver/catalog"
    )


CLEAN_CATALOG_SQL = f"WITH raw AS (FROM track_catalog) {CLEANED_SQL}"


def catalog_rejects(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Quarantine rejected catalog rows with all their columns and return the rejection reasons."""
    raw_df = read_table(spark, data_dir, "track_catalog").withColumn(
        "row_key", row_key()
    )
    rejects_df = replace_parquet(
        catalog.rejected_rows(raw_df),
        f"{resolve_output_root(spark, out)}/rejects/catalog",
    )
    return rejects_df.select("id", "name", "reason", "bad_columns")


CATALOG_REJECTS_SQL = f"""
WITH raw AS (FROM track_catalog)
SELECT id, name, if(bad_columns IS NULL, 'duplicate', 'incomplete') AS reason, bad_columns
FROM ({RESHAPED_SQL})
QUALIFY bad_columns IS NOT NULL OR row_number() OVER (PARTITION BY {_CLEAN_COLUMNS_SQL}) > 1
"""


def tracks_of_year(spark: SparkSession, data_dir: str, year: int = 1921) -> DataFrame:
    """Return the clean catalog for one year, filtering on the source ``year`` column."""
    return catalog.clean(
        read_table(spark, data_dir, "track_catalog").filter(F.col("year") == year)
    )


TRACKS_OF_YEAR_SQL = f"WITH raw AS (FROM track_catalog WHERE year = 1921) {CLEANED_SQL}"


def preview_catalog(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the first ``n`` rows of the clean catalog in a deterministic order."""
    clean_df = load_clean_catalog(spark, data_dir)
    return top_rows(clean_df, CLEAN_COLUMNS, n, rank="row_no")


PREVIEW_CATALOG_SQL = f"""
SELECT (row_number() OVER (ORDER BY {_CLEAN_COLUMNS_SQL}))::INT AS row_no, *
FROM ({CLEAN_CATALOG_SQL}) QUALIFY row_no <= 20
"""


def profile_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every catalog column before and after cleaning."""
    raw_df = read_table(spark, data_dir, "track_catalog")
    raw_profile_df = profile(raw_df).select(F.lit("raw").alias("stage"), "*")
    return raw_profile_df.union(
        profile(catalog.clean(raw_df)).select(F.lit("clean"), "*")
    ).drop("n_rows")


PUBLISH_CATALOG_TABLE_SQL = (
    f"WITH profiled AS ({CLEAN_CATALOG_SQL}) {COLUMN_PROFILE_SQL}"
)
PROFILE_CATALOG_SQL = f"""
SELECT 'raw' AS stage, * FROM (WITH profiled AS (FROM track_catalog) {COLUMN_PROFILE_SQL})
UNION ALL
SELECT 'clean', * FROM ({PUBLISH_CATALOG_TABLE_SQL})
"""


def publish_catalog_table(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the clean catalog as the warehouse table ``catalog``, then profile that table."""
    warehouse = Warehouse(
        spark, f"{resolve_output_root(spark, out)}/warehouse", database
    )
    warehouse.replace("catalog", load_clean_catalog(spark, data_dir))
    return profile(warehouse.read("catalog")).drop("n_rows")


def canonical_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the clean catalog by id for downstream track and listener jobs."""
    return load_canonical_catalog(spark, data_dir)


CANONICAL_TRACKS_SQL = f"""
FROM ({CLEAN_CATALOG_SQL})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY popularity DESC, {_CLEAN_COLUMNS_SQL}) = 1
"""


def merge_catalog_delivery(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Upsert incoming catalog files into the silver tracks table, keyed by track id.

    The ``change`` column compares each row with the initial catalog, before any upserts.
    """
    initial_df = checkpoint(load_canonical_catalog(spark, data_dir))
    table = KeyedTable(
        spark,
        f"{resolve_output_root(spark, out)}/silver/tracks",
        ["id"],
        initial_df.schema,
    )
    table.merge(0, initial_df)
    files_df = (
        read_as_archive(spark, folder)
        if folder
        else read_table(spark, data_dir, "catalog_files")
    )
    records_df = catalog.delivered_records(files_df)
    table.merge(
        table.next_batch_id(), catalog.delivery_changes(table.read(), records_df)
    )
    return catalog.with_change_type(table.read(), initial_df)


DELIVERED_TRACKS_SQL = f"""
WITH raw AS ({CATALOG_RECORDS_SQL})
FROM ({CLEANED_SQL})
QUALIFY row_number() OVER (PARTITION BY id, path ORDER BY popularity DESC, {_CLEAN_COLUMNS_SQL}) = 1
"""
MERGE_CATALOG_DELIVERY_SQL = f"""
WITH stored AS ({CANONICAL_TRACKS_SQL}),
incoming AS (
    WITH raw AS ({CATALOG_RECORDS_SQL})
    SELECT * EXCLUDE (path, arrived_at) FROM ({CLEANED_SQL})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id ORDER BY arrived_at DESC, path DESC, popularity DESC, {_CLEAN_COLUMNS_SQL})
),
changed AS (FROM incoming EXCEPT FROM stored)
SELECT *, if(id IN (SELECT id FROM stored), 'updated', 'inserted') AS change FROM changed
UNION ALL
SELECT *, 'unchanged' FROM stored ANTI JOIN changed USING (id)
"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the ten audio features into a vector, dropping rows with missing features."""
    return catalog.feature_rows(read_table(spark, data_dir, "track_catalog"))


ASSEMBLE_FEATURES_SQL = f"""
SELECT id, {FEATURE_VECTOR_SQL} AS features FROM track_catalog WHERE {HAS_FEATURES_SQL}
"""
