"""Transformations for audio feature API responses, each containing a list of tracks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.payloads import extract_json_fields, with_parsed_json
from tracklake.functions.text import is_non_empty
from tracklake.functions.vectors import feature_vector
from tracklake.operators.joins import find_hot_keys, lookup
from tracklake.operators.ranking import first_per_group
from tracklake.plans.libraries import latest_snapshot_rows
from tracklake.schemas import (
    AUDIO_FEATURES_SCHEMA,
    FEATURE_RESPONSE_SCHEMA,
    FEATURE_COLUMNS,
)
from tracklake.scratch import checkpoint


def flatten(responses: DataFrame) -> DataFrame:
    """Flatten each ``body`` into one typed row per non-null element, skipping failed responses."""
    passthrough_cols = responses.drop("body").columns
    elements = F.posexplode("response.audio_features").alias("place", "element")
    return (
        with_parsed_json(responses, "body", FEATURE_RESPONSE_SCHEMA, "response")
        .select(*passthrough_cols, elements)
        .filter("element IS NOT NULL")
        .withColumn("element_no", F.col("place") + 1)
        .select(
            *passthrough_cols,
            "element_no",
            extract_json_fields("element", AUDIO_FEATURES_SCHEMA)
        )
    )


def _latest_features(features: DataFrame) -> DataFrame:
    order_by = [F.desc(name) for name in ("fetched_at", "response_id", "element_no")]
    return first_per_group(features, ["id"], order_by)


def latest_snapshot_features(saved: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each listener's latest snapshot to the latest features, dropping unmatched rows."""
    saved_tracks = latest_snapshot_rows(saved).filter(is_non_empty("spotify_id"))
    saved_tracks = checkpoint(
        saved_tracks.selectExpr("listener_id", "spotify_id AS id")
    )
    hot_keys = find_hot_keys(saved_tracks, ["id"])
    matched = lookup(
        saved_tracks, _latest_features(flatten(responses)), ["id"], hot=hot_keys
    )
    return matched.select("listener_id", *AUDIO_FEATURES_SCHEMA.names)


def backfill_features(
    saved: DataFrame, tracks: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return each saved id's catalog features, falling back to its latest complete response."""

    def select_vectors(df: DataFrame, output_col: str) -> DataFrame:
        return df.select("id", feature_vector()).toDF("spotify_id", output_col)

    fetched_features = _latest_features(
        flatten(responses).dropna(subset=list(FEATURE_COLUMNS))
    )
    origin = (
        F.when(F.col("listed").isNotNull(), "catalog")
        .when(F.col("fetched").isNotNull(), "response")
        .otherwise("missing")
    )
    return (
        saved.filter(is_non_empty("spotify_id"))
        .select("spotify_id")
        .distinct()
        .join(select_vectors(tracks, "listed"), "spotify_id", "left")
        .join(select_vectors(fetched_features, "fetched"), "spotify_id", "left")
        .withColumns({"origin": origin, "features": F.coalesce("listed", "fetched")})
        .select("spotify_id", "origin", "features")
    )
