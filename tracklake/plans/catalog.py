"""Parsing, cleaning and deduplication of the raw track catalog."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.payloads import explode_data_lines, with_csv_fields
from tracklake.functions.text import row_hash
from tracklake.functions.times import (
    day_start,
    era_columns,
    parse_release_date,
    release_year,
)
from tracklake.functions.vectors import feature_vector
from tracklake.operators.joins import lookup
from tracklake.operators.profile import parsed, type_name, widest_types
from tracklake.operators.ranking import Order, first_per_group
from tracklake.schemas import (
    CATALOG_SCHEMA,
    DOUBLE,
    FEATURE_COLUMNS,
    STRING,
    build_schema,
)
from tracklake.scratch import checkpoint

# Raw columns that are not used downstream of the bronze layer.
UNUSED_COLUMNS = ("year", "release_date", "mode", "explicit")
CLEAN_COLUMNS = [
    *(name for name in CATALOG_SCHEMA.names if name not in UNUSED_COLUMNS),
    "release_year",
]

_STRING_SCHEMA = build_schema(**dict.fromkeys(CATALOG_SCHEMA.names, STRING))
_COLUMN_TYPES = {field.name: field.dataType.simpleString() for field in CATALOG_SCHEMA}


def parse_records(
    lines: DataFrame, *passthrough_cols: str, types: Mapping[str, str] = _COLUMN_TYPES
) -> DataFrame:
    """Parse each non-blank ``line`` into a raw catalog row. A failed cast nulls only that field."""
    typed_cols = (
        parsed(name, types[name]).alias(name) for name in CATALOG_SCHEMA.names
    )
    return with_csv_fields(lines, _STRING_SCHEMA).select(*passthrough_cols, *typed_cols)


def with_era(raw: DataFrame, date_column: str = "release_date") -> DataFrame:
    """Add the start of the release date as ``timestamp``, along with its year and era."""
    with_timestamp = raw.withColumn(
        "timestamp", day_start(parse_release_date(date_column))
    )
    return with_timestamp.withColumns(era_columns("timestamp"))


def _with_release_year(raw: DataFrame) -> DataFrame:
    return raw.withColumn("release_year", release_year("release_date"))


def complete_rows(raw: DataFrame) -> DataFrame:
    """Return the rows with no null or NaN in ``CLEAN_COLUMNS``, keeping duplicates."""
    return _with_release_year(raw).drop(*UNUSED_COLUMNS).dropna(subset=CLEAN_COLUMNS)


def clean(raw: DataFrame) -> DataFrame:
    """Build the silver catalog from distinct complete rows. An id may still have multiple rows."""
    return complete_rows(raw).select(CLEAN_COLUMNS).distinct()


def _deduplication_order() -> Order:
    return [
        F.desc("popularity"),
        *(name for name in CLEAN_COLUMNS[1:] if name != "popularity"),
    ]


def clean_and_deduplicate(raw: DataFrame) -> DataFrame:
    """Return the most popular clean row per id, breaking ties by the remaining columns."""
    return deduplicate_by_id(complete_rows(raw))


def deduplicate_by_id(clean_df: DataFrame) -> DataFrame:
    """Deduplicate already cleaned rows by id, with the same order as ``clean_and_deduplicate``."""
    return first_per_group(
        clean_df.select(CLEAN_COLUMNS), ["id"], _deduplication_order()
    )


def delivered_records(archive: DataFrame) -> DataFrame:
    """Parse archived files into raw records with the source file's ``path`` and ``arrived_at``."""
    return parse_records(
        explode_data_lines(archive, "path", "arrived_at"), "path", "arrived_at"
    )


def deduplicate_per_file(archive: DataFrame) -> DataFrame:
    """Apply the ``clean_and_deduplicate`` rules to each archived file separately."""
    return first_per_group(
        complete_rows(delivered_records(archive)),
        ["id", "path"],
        _deduplication_order(),
    )


def cast_features_to_double(archive: DataFrame) -> DataFrame:
    """Cast each archived record's features to double, marking it ``usable`` if none is null or NaN."""
    records = with_csv_fields(
        explode_data_lines(archive, "path", count_blank=False), _STRING_SCHEMA
    )
    double_cols = (parsed(name, "double").alias(name) for name in FEATURE_COLUMNS)
    validity_checks = (F.isnotnull(name) & ~F.isnan(name) for name in FEATURE_COLUMNS)
    return (
        records.withColumns({name: F.trim(name) for name in FEATURE_COLUMNS})
        .select("path", F.col("line_no").alias("record_no"), "id", *double_cols)
        .withColumn("usable", reduce(and_, validity_checks))
    )


def feature_rows(df: DataFrame, vector: Column | None = None) -> DataFrame:
    """Return ``id`` and ``features`` for rows with no missing features.

    Features are unscaled unless a custom ``vector`` expression is given. Non-numeric values, such
    as text in a string column, count as missing.
    """
    vector = feature_vector() if vector is None else vector
    numeric_df = df.withColumns(
        {name: F.col(name).try_cast(DOUBLE) for name in FEATURE_COLUMNS}
    )
    return numeric_df.dropna(subset=list(FEATURE_COLUMNS)).select("id", vector)


def _missing_columns() -> Column:
    """Return the comma-separated names of null or NaN clean columns, or null if there are none."""
    double_cols = {field.name for field in CATALOG_SCHEMA if field.dataType == DOUBLE}
    missing_names = [
        F.when(
            F.isnull(name) | F.isnan(name) if name in double_cols else F.isnull(name),
            name,
        )
        for name in sorted(CLEAN_COLUMNS)
    ]
    return F.nullif(F.concat_ws(",", *missing_names), F.lit(""))


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the rows rejected by cleaning, with their ``reason`` and any ``bad_columns``.

    ``raw`` must have a unique ``row_key``. Identifying the retained row by key lets its duplicates
    be filtered in place, however many there are.
    """
    validated = _with_release_year(raw).withColumn("bad_columns", _missing_columns())
    complete_df = validated.dropna(subset=CLEAN_COLUMNS).withColumn(
        "content", row_hash(*CLEAN_COLUMNS)
    )
    duplicate_groups = checkpoint(
        complete_df.groupBy("content")
        .agg(F.min("row_key").alias("survivor"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates = lookup(complete_df, duplicate_groups, ["content"]).filter(
        "row_key <> survivor"
    )
    rejected = validated.filter("bad_columns IS NOT NULL").union(
        duplicates.select(validated.columns)
    )
    reason = F.expr("if(bad_columns IS NULL, 'duplicate', 'incomplete') AS reason")
    return rejected.select(*CATALOG_SCHEMA.names, reason, "bad_columns")


def with_change_type(tracks: DataFrame, previous: DataFrame) -> DataFrame:
    """Label each track as inserted, updated or unchanged relative to ``previous``.

    Both inputs must have one row per id.
    """
    row_struct = F.struct(*CLEAN_COLUMNS)
    change_type = (
        F.when(F.col("earlier").isNull(), "inserted")
        .when(row_struct == F.col("earlier"), "unchanged")
        .otherwise("updated")
    )
    joined = tracks.join(
        previous.select("id", row_struct.alias("earlier")), "id", "left"
    )
    return joined.select(*CLEAN_COLUMNS, change_type.alias("change"))


def delivery_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the new and changed rows to upsert into a catalog with one row per id.

    ``incoming`` holds raw records with the source file's ``path`` and ``arrived_at``. For each id,
    the latest file with a complete record takes precedence.
    """
    newest_first = [F.desc("arrived_at"), F.desc("path"), *_deduplication_order()]
    latest_records = first_per_group(complete_rows(incoming), ["id"], newest_first)
    return (
        with_change_type(latest_records, existing)
        .filter("change <> 'unchanged'")
        .drop("change")
    )


def infer_lossless_types(lines: DataFrame) -> dict[str, str]:
    """Infer the narrowest type for each catalog column that fits its value in every ``line``."""
    records = with_csv_fields(lines, _STRING_SCHEMA).withColumn(
        "everywhere", F.lit(True)
    )
    inferred_types = widest_types(records, "everywhere", CATALOG_SCHEMA.names)
    return _COLUMN_TYPES | dict(
        inferred_types.select("column_name", type_name("rung")).collect()
    )


def infer_types_per_file(archive: DataFrame) -> DataFrame:
    """Infer the narrowest type for each catalog column, per archived file and across all files."""
    records = with_csv_fields(explode_data_lines(archive, "path"), _STRING_SCHEMA)
    padded_records = records.unionByName(
        archive.select("path"), allowMissingColumns=True
    )
    file_types = checkpoint(widest_types(padded_records, "path", CATALOG_SCHEMA.names))
    overall_types = file_types.groupBy("column_name").agg(
        F.max("rung").alias("overall_rung")
    )
    return lookup(file_types, overall_types, ["column_name"]).select(
        "path",
        "column_name",
        "n_values",
        type_name("rung").alias("file_type"),
        type_name("overall_rung").alias("overall_type"),
    )
