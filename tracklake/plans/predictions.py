"""Predictive models, each scored only on held-out data."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.artists import lead_artist
from tracklake.functions.text import match_key
from tracklake.operators.factors import recommend_items
from tracklake.operators.joins import lookup, tiled_join
from tracklake.operators.linear import cross_fitted_least_squares, standardized_vector
from tracklake.operators.logistic import cross_fitted_probability
from tracklake.schemas import FEATURE_COLUMNS
from tracklake.scratch import checkpoint

# Saves exported before this timestamp are model inputs; the rest are prediction targets.
DEFAULT_CUTOFF = datetime(2026, 1, 1, tzinfo=UTC)

MAX_POPULARITY = 100.0
POPULARITY_FOLDS = 5
LISTENER_FOLDS = 2

# Listener and track features for the save model, derived only from the catalog and pre-cutoff saves.
SAVE_FEATURES = (
    "popularity",
    "ln(1 + coalesce(track_holders, 0))",
    "ln(held_by_artist)",
    "ln(library_size)",
    "ln(artist_tracks)",
    "ln(artist_holders)",
)


def _assign_fold(key: str, n_folds: int) -> Column:
    """Assign a fold by hashing the key, so assignments stay stable as the data grows."""
    return F.pmod(F.xxhash64(key), n_folds).cast("int").alias("fold")


def popularity(tracks: DataFrame) -> DataFrame:
    """Compute each track's out-of-fold ``predicted`` popularity from its audio features and year."""
    input_columns = [*FEATURE_COLUMNS, "year"]
    tracks = tracks.withColumn("year", F.col("release_year").cast("int"))
    tracks = checkpoint(tracks.select("id", "popularity", *input_columns))
    examples = tracks.select(
        "id",
        "popularity",
        _assign_fold("id", POPULARITY_FOLDS),
        standardized_vector(tracks, input_columns),
    )
    predictions = cross_fitted_least_squares(
        examples,
        len(input_columns),
        "popularity",
        POPULARITY_FOLDS,
        prior=MAX_POPULARITY / 2,
    )
    clipped = F.least(F.greatest("predicted", F.lit(0.0)), F.lit(MAX_POPULARITY))
    return predictions.select("id", "popularity", "fold", clipped.alias("predicted"))


def saves(
    saved: DataFrame, tracks: DataFrame, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability that a listener saves a candidate track at or after ``cutoff``.

    Candidates are the not-yet-saved tracks by artists the listener saved before ``cutoff``.
    """
    artist = match_key(lead_artist("artists")).alias("artist")
    tracks = checkpoint(tracks.select("id", artist, "popularity")).dropna(
        subset="artist"
    )
    history = checkpoint(
        saved.groupBy("listener_id", F.col("spotify_id").alias("id")).agg(
            (F.min("exported_at") < cutoff).alias("saved_early"),
            (F.max("exported_at") >= cutoff).alias("saved_later"),
        )
    )
    early_saves = history.filter("saved_early")
    listener_artists = checkpoint(
        lookup(early_saves, tracks, ["id"])
        .groupBy("listener_id", "artist")
        .agg(F.count("*").alias("held_by_artist"))
    )

    def count_by_key(df: DataFrame, key: str, output_column: str) -> DataFrame:
        return df.groupBy(key).agg(F.count("*").alias(output_column))

    active_listeners = (
        listener_artists.groupBy("listener_id")
        .agg(F.sum("held_by_artist").alias("library_size"))
        .join(
            history.filter("saved_later").select("listener_id").distinct(),
            "listener_id",
        )
    )
    artist_stats = count_by_key(tracks, "artist", "artist_tracks").join(
        count_by_key(listener_artists, "artist", "artist_holders"), "artist"
    )
    candidates = tracks.join(
        count_by_key(early_saves, "id", "track_holders"), "id", "left"
    )
    pairs = tiled_join(
        checkpoint(lookup(listener_artists, active_listeners, ["listener_id"])),
        checkpoint(lookup(candidates, artist_stats, ["artist"])),
        ["artist"],
    )
    examples = checkpoint(
        pairs.join(history, ["listener_id", "id"], "left")
        .filter("saved_early IS NOT TRUE")
        .select(
            "listener_id",
            "id",
            F.expr("saved_later IS TRUE").alias("saved_later"),
            _assign_fold("listener_id", LISTENER_FOLDS),
            F.expr(f"array({', '.join(SAVE_FEATURES)})").alias("features"),
        )
    )
    scored = cross_fitted_probability(
        examples, len(SAVE_FEATURES), "saved_later", LISTENER_FOLDS
    )
    return scored.drop("fold", "features")


def collaborative(
    saved: DataFrame, tracks: DataFrame, n: int, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend ``n`` new tracks per listener by matrix factorisation of saves before ``cutoff``."""
    early_saves = (
        saved.filter(F.col("exported_at") < cutoff)
        .select("listener_id", "spotify_id")
        .distinct()
    )
    interactions = checkpoint(
        lookup(early_saves.toDF("owner", "id"), tracks.select("id"), ["id"])
    )
    return recommend_items(interactions, n).withColumnRenamed("owner", "listener_id")
