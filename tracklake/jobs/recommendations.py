"""Taste clustering and recommendation jobs, both global and per listener."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.times import format_run_date
from tracklake.jobs.catalog import (
    CLEAN_CATALOG_SQL,
    FEATURE_LIST_SQL,
    HAS_FEATURES_SQL,
    canonical_tracks,
)
from tracklake.jobs.landing import TRIAGE_SAVED_FILES_SQL
from tracklake.jobs.libraries import CURRENT_LIBRARIES_SQL
from tracklake.jobs.matching import LABELLED_TRACKS_SQL
from tracklake.jobs.trends import TRACK_ERAS_SQL
from tracklake.operators.linear import standardized_vector
from tracklake.plans import libraries, matching, personal, predictions, taste
from tracklake.plans.personal import Recommender
from tracklake.plans.predictions import DEFAULT_CUTOFF
from tracklake.plans.taste import N_RECOMMENDATIONS, N_TASTES
from tracklake.publishing.exports import export_recommendations
from tracklake.publishing.silver import load_clean_catalog
from tracklake.schemas import FEATURE_COLUMNS
from tracklake.scratch import checkpoint, resolve_output_root
from tracklake.sources.database import Database
from tracklake.sources.tables import read_table, stream_table
from tracklake.sources.warehouse import Warehouse
from tracklake.streaming import library_files
from tracklake.streaming.arrivals import stream_library_files
from tracklake.streaming.taste_drift import HALF_LIFE_DAYS, update_taste_model

SAVED_POINTS_SQL = f"""
SELECT {FEATURE_LIST_SQL}
FROM saved_tracks JOIN track_catalog ON id = spotify_id WHERE {HAS_FEATURES_SQL}
"""
UNSAVED_TRACKS_SQL = (
    f"FROM ({CLEAN_CATALOG_SQL}) ANTI JOIN saved_tracks ON id = spotify_id"
)


def _load_features_and_candidates(
    spark: SparkSession, data_dir: str, feature_vector: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    save_counts_df = taste.save_counts(read_table(spark, data_dir, "saved_tracks"))
    features_df = taste.saved_points(
        save_counts_df, read_table(spark, data_dir, "track_catalog"), feature_vector
    )
    return features_df, matching.exclude_saved_tracks(
        load_clean_catalog(spark, data_dir), save_counts_df.select("id")
    )


def _read_current_libraries(spark: SparkSession, data_dir: str) -> DataFrame:
    return libraries.current(read_table(spark, data_dir, "saved_tracks"))


def fit_taste(spark: SparkSession, data_dir: str, k: int = N_TASTES) -> DataFrame:
    """Fit taste centroids with k-means on the audio features of all saved tracks."""
    features_df, _ = _load_features_and_candidates(spark, data_dir)
    return taste.describe_clusters(features_df, taste.fit(features_df, k))


def score_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank unsaved tracks by distance to the centroids of the short and long saved tracks."""
    features_df, candidates_df = _load_features_and_candidates(spark, data_dir)
    return taste.rank_candidates(candidates_df, taste.split_by_duration(features_df))


_SQUARED_DISTANCE_TEMPLATE = " + ".join(
    f"pow(track.{name} - {{0}}.{name}, 2)"
    for name in map(str.strip, FEATURE_LIST_SQL.split(","))
)
SCORE_CANDIDATES_SQL = f"""
WITH points AS (
    SELECT *, duration_ms > avg(duration_ms) OVER () AS is_long FROM ({SAVED_POINTS_SQL})
),
short AS (SELECT avg(COLUMNS(* EXCLUDE is_long)) FROM points WHERE NOT is_long),
long AS (SELECT avg(COLUMNS(* EXCLUDE is_long)) FROM points WHERE is_long),
track AS ({UNSAVED_TRACKS_SQL})
SELECT *, row_number() OVER (ORDER BY min_dist, id, dist0, dist1) AS rank
FROM (
    SELECT id, (SELECT {_SQUARED_DISTANCE_TEMPLATE.format("short")} FROM short) AS dist0,
        (SELECT {_SQUARED_DISTANCE_TEMPLATE.format("long")} FROM long) AS dist1
    FROM track
), LATERAL (SELECT least(dist0, dist1) AS min_dist)
WHERE min_dist IS NOT NULL
"""


def recommend_tracks(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    run_date: date | None = None,
    k: int = N_TASTES,
    n: int = N_RECOMMENDATIONS,
    standardize: bool = False,
) -> DataFrame:
    """Cluster all saved tracks and export the unsaved tracks nearest to the centroids.

    With ``standardize``, features are first scaled by their standard deviation in the catalog.
    """
    feature_vector = None
    if standardize:
        feature_vector = standardized_vector(
            canonical_tracks(spark, data_dir), FEATURE_COLUMNS
        )
    features_df, candidates_df = _load_features_and_candidates(
        spark, data_dir, feature_vector
    )
    recommendations_df = checkpoint(
        taste.nearest(candidates_df, taste.fit(features_df, k), n, feature_vector)
    )
    export_recommendations(
        recommendations_df, f"{resolve_output_root(spark, out)}/exports", run_date
    )
    return recommendations_df


def fit_listener_tastes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit two taste centroids to each listener's library, independent of row order."""
    return personal.fit_taste_centroids(
        _read_current_libraries(spark, data_dir), canonical_tracks(spark, data_dir)
    )


def recommend_per_listener(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    run_date: date | None = None,
    n: int = N_RECOMMENDATIONS,
    database: str | None = None,
    url: str | None = None,
) -> DataFrame:
    """Write the unsaved tracks nearest to each listener's two taste centroids.

    Overwrites the ``recommendations`` table in the warehouse, or at the JDBC ``url``. Rows are
    sorted by listener so that lookups can skip data using Parquet statistics.
    """
    gold_dir = f"{resolve_output_root(spark, out)}/gold"
    store = Database.at(spark, url) if url else Warehouse(spark, gold_dir, database)
    recommendations_df = Recommender(canonical_tracks(spark, data_dir)).recommend(
        _read_current_libraries(spark, data_dir), n
    )
    output_df = checkpoint(recommendations_df).withColumn(
        "run_date", F.lit(format_run_date(run_date))
    )
    store.replace("recommendations", output_df.orderBy("listener_id", "rank"))
    return store.read("recommendations").drop("run_date")


def recommendation_coverage(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    refresh: bool = True,
    database: str | None = None,
    url: str | None = None,
) -> DataFrame:
    """Publish the catalog coverage and average popularity of the recommendations per era.

    With ``refresh``, recommendations are recomputed first. Otherwise the existing table is used.
    """
    out = resolve_output_root(spark, out)
    store = (
        Database.at(spark, url) if url else Warehouse(spark, f"{out}/gold", database)
    )
    if refresh:
        recommend_per_listener(spark, data_dir, out, database=database, url=url)
    libraries_df = _read_current_libraries(spark, data_dir)
    tracks_df = canonical_tracks(spark, data_dir)
    coverage_df = personal.coverage(
        store.read("recommendations"), libraries_df, tracks_df
    )
    store.replace("recommendation_coverage", coverage_df)
    return store.read("recommendation_coverage")


# Requires an existing ``recommendations`` table, which cannot be built in SQL.
COVERAGE_SQL = f"""
WITH tracks AS (
    SELECT id, popularity, unnest([era, 'all']) AS periode_30_ans FROM ({TRACK_ERAS_SQL})
),
held AS (
    SELECT periode_30_ans, count(*) AS n, avg(popularity) AS popularity
    FROM ({CURRENT_LIBRARIES_SQL}) JOIN tracks ON id = spotify_id GROUP BY ALL
),
offered AS (
    SELECT periode_30_ans, count(*) AS n, avg(popularity) AS popularity,
        count(DISTINCT listener_id) AS listeners, count(DISTINCT id) AS reached
    FROM recommendations JOIN tracks USING (id) GROUP BY ALL
)
SELECT periode_30_ans, n_tracks, coalesce(held.n, 0) AS n_holdings,
    coalesce(offered.n, 0) AS n_recommendations, coalesce(listeners, 0) AS n_listeners,
    coalesce(reached, 0) / n_tracks AS coverage, held.popularity AS avg_held_popularity,
    offered.popularity AS avg_recommended_popularity
FROM (SELECT periode_30_ans, count(*) AS n_tracks FROM tracks GROUP BY ALL)
LEFT JOIN held USING (periode_30_ans) LEFT JOIN offered USING (periode_30_ans)
"""


def recommend_standardized(
    spark: SparkSession, data_dir: str, n: int = N_RECOMMENDATIONS
) -> DataFrame:
    """Recommend per listener on standardized features, so duration does not dominate distances."""
    recommender = Recommender(canonical_tracks(spark, data_dir), standardize=True)
    return recommender.nearest(_read_current_libraries(spark, data_dir), n)


def backtest_recommendations(
    spark: SparkSession, data_dir: str, n: int = N_RECOMMENDATIONS
) -> DataFrame:
    """Evaluate recommendations from each listener's first snapshot against their later saves."""
    recommender = Recommender(canonical_tracks(spark, data_dir))
    return recommender.backtest(read_table(spark, data_dir, "saved_tracks"), n)


def recommend_collaborative(
    spark: SparkSession,
    data_dir: str,
    n: int = N_RECOMMENDATIONS,
    cut: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Recommend tracks by collaborative filtering on saves before the cutoff time ``cut``."""
    saved_df = read_table(spark, data_dir, "saved_tracks")
    return predictions.collaborative(
        saved_df, canonical_tracks(spark, data_dir), n, cut
    )


def predict_saves(
    spark: SparkSession, data_dir: str, cut: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict which other tracks by previously saved artists a listener saves after ``cut``."""
    saved_df = read_table(spark, data_dir, "saved_tracks")
    return predictions.saves(saved_df, canonical_tracks(spark, data_dir), cut)


KNOWN_SAVES_SQL = f"""
SELECT DISTINCT listener_id, id, join_artist, exported_at < '{DEFAULT_CUTOFF}' AS is_early
FROM saved_tracks JOIN ({LABELLED_TRACKS_SQL}) ON id = spotify_id
"""
SAVE_CANDIDATES_SQL = f"""
WITH saves AS ({KNOWN_SAVES_SQL}), early AS (FROM saves WHERE is_early)
SELECT listener_id, id,
    (listener_id, id) IN (SELECT (listener_id, id) FROM saves WHERE NOT is_early) AS saved_later
FROM (SELECT DISTINCT listener_id, join_artist FROM early)
JOIN ({LABELLED_TRACKS_SQL}) USING (join_artist) ANTI JOIN early USING (listener_id, id)
WHERE listener_id IN (SELECT listener_id FROM saved_tracks WHERE exported_at >= '{DEFAULT_CUTOFF}')
"""


def stream_recommendations(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    folder: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Refresh a listener's recommendations whenever a newer library file arrives for them."""
    out = resolve_output_root(spark, out)
    return library_files.recommend(
        stream_library_files(spark, data_dir, folder),
        Recommender(canonical_tracks(spark, data_dir)),
        f"{out}/gold/live_recommendations",
        interval,
    ).result()


NEWEST_ADMITTED_FILES_SQL = f"""
SELECT listener_id, last(path ORDER BY arrived_at, path) AS path
FROM saved_files JOIN ({TRIAGE_SAVED_FILES_SQL}) USING (path, listener_id)
WHERE status = 'admitted' GROUP BY listener_id
"""


def stream_taste_drift(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    k: int = N_TASTES,
    half_life_days: float = HALF_LIFE_DAYS,
    interval: str | None = None,
) -> DataFrame:
    """Update taste centroids from incoming saves with exponential decay and record them per day."""
    saved_df = stream_table(spark, data_dir, "saved_tracks")
    tracks_df = canonical_tracks(spark, data_dir)
    output_dir = f"{resolve_output_root(spark, out)}/gold/taste_drift"
    return update_taste_model(
        saved_df, tracks_df, output_dir, k, half_life_days, interval
    ).result()
