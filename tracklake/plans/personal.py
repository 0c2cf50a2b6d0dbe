"""Content-based recommendations from the audio features of each listener's library."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.times import era
from tracklake.functions.vectors import feature_vector, squared_distances
from tracklake.operators.joins import lookup
from tracklake.operators.linear import standardized_vector
from tracklake.operators.neighbours import NeighbourIndex
from tracklake.operators.two_means import two_means_per_owner
from tracklake.plans.taste import (
    N_RECOMMENDATIONS,
    RECOMMENDATION_COLUMNS,
    TRACK_DETAILS,
)
from tracklake.schemas import DURATION_INDEX, FEATURE_COLUMNS
from tracklake.scratch import checkpoint


def _join_library_features(libraries: DataFrame, points: DataFrame) -> DataFrame:
    """Inner join library rows to catalog features, returning ``owner``, ``id`` and ``features``."""
    library_tracks = libraries.withColumnsRenamed(
        {"listener_id": "owner", "spotify_id": "id"}
    )
    return checkpoint(lookup(library_tracks, points, ["id"]))


def _anchors(library_features: DataFrame) -> DataFrame:
    """Fit one or two centroids per listener and collect them into a single row."""
    return (
        two_means_per_owner(library_features, DURATION_INDEX)
        .groupBy("owner")
        .agg(
            F.collect_list("centroid").alias("anchors"),
            F.sum("n_points").alias("n_points"),
        )
    )


def fit_taste_centroids(libraries: DataFrame, tracks: DataFrame) -> DataFrame:
    """Fit each listener's centroids on unscaled features and count the tracks in each cluster."""
    library_features = _join_library_features(
        libraries, tracks.select("id", feature_vector())
    )
    centroids = two_means_per_owner(library_features, DURATION_INDEX)
    return centroids.toDF("listener_id", "cluster", "centroid", "n_tracks")


def coverage(
    recommendations: DataFrame, libraries: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Report recommendation coverage alongside library statistics, per era and overall (``all``).

    Both inputs are aggregated per track before joining the catalog, so popular tracks do not skew
    that join.
    """
    era_column = "periode_30_ans"
    tracks_with_era = checkpoint(
        tracks.select(
            "id", "popularity", era(F.col("release_year").cast("int")).alias(era_column)
        )
    )
    era_rollup = F.explode(F.array(era_column, F.lit("all")))
    library_counts = libraries.groupBy(F.col("spotify_id").alias("id")).agg(
        F.count("*").alias("held")
    )
    recommendation_counts = recommendations.groupBy("id").agg(
        F.count("*").alias("offered")
    )
    totals = (
        tracks_with_era.join(library_counts, "id", "left")
        .join(recommendation_counts, "id", "left")
        .withColumn(era_column, era_rollup)
        .groupBy(era_column)
        .agg(
            F.count("*").alias("n_tracks"),
            F.zeroifnull(F.sum("held")).alias("n_holdings"),
            F.zeroifnull(F.sum("offered")).alias("n_recommendations"),
            F.expr("count(offered) / count(*)").alias("coverage"),
            F.expr("sum(held * popularity) / sum(held)").alias("avg_held_popularity"),
            F.expr("sum(offered * popularity) / sum(offered)").alias(
                "avg_recommended_popularity"
            ),
        )
    )
    listener_counts = (
        lookup(recommendations.select("listener_id", "id"), tracks_with_era, ["id"])
        .withColumn(era_column, era_rollup)
        .groupBy(era_column)
        .agg(F.count_distinct("listener_id").alias("n_listeners"))
    )
    count_columns = totals.columns[:4]
    ratio_columns = totals.columns[4:]
    n_listeners = F.zeroifnull("n_listeners").alias("n_listeners")
    return totals.join(listener_counts, era_column, "left").select(
        *count_columns, n_listeners, *ratio_columns
    )


class Recommender:
    """Fits up to two centroids per listener and finds the nearest tracks outside their library.

    ``tracks`` must have one row per id. It is indexed once and reused for any number of libraries,
    which are tables of distinct ``listener_id`` and ``spotify_id``. With ``standardize``, all
    features are weighted equally; otherwise duration dominates the distance.
    """

    def __init__(self, tracks: DataFrame, standardize: bool = False):
        self._tracks = checkpoint(
            tracks.select("id", "name", "artists", *FEATURE_COLUMNS)
        )
        vector = (
            standardized_vector(self._tracks, FEATURE_COLUMNS)
            if standardize
            else feature_vector()
        )
        self._points = self._tracks.select("id", vector)
        self._index = NeighbourIndex(self._points)

    def nearest(self, libraries: DataFrame, n: int = N_RECOMMENDATIONS) -> DataFrame:
        """Return the ``rank``, ``id`` and ``min_dist`` of each listener's ``n`` recommendations."""
        library_features = _join_library_features(libraries, self._points)
        neighbours = self._index.search(_anchors(library_features), library_features, n)
        return neighbours.selectExpr(
            "owner AS listener_id", "rank", "id", "dist AS min_dist"
        )

    def recommend(self, libraries: DataFrame, n: int = N_RECOMMENDATIONS) -> DataFrame:
        """Return the results of ``nearest``, enriched with each track's catalog details."""
        enriched = lookup(
            self.nearest(libraries, n), self._tracks.select(TRACK_DETAILS), ["id"]
        )
        return enriched.select("listener_id", "rank", *RECOMMENDATION_COLUMNS)

    def backtest(self, saved: DataFrame, n: int = N_RECOMMENDATIONS) -> DataFrame:
        """Evaluate recommendations from each listener's first snapshot against their later saves."""
        first_exports = saved.groupBy("listener_id").agg(
            F.min("exported_at").alias("start")
        )
        first_seen = saved.groupBy("listener_id", "spotify_id").agg(
            F.min("exported_at").alias("seen")
        )
        history = lookup(first_seen, first_exports, ["listener_id"]).withColumn(
            "is_later", F.expr("seen > start")
        )
        history = _join_library_features(history.drop("seen", "start"), self._points)
        initial_tracks = history.filter("NOT is_later")
        centroids = checkpoint(_anchors(initial_tracks))
        recommendations = self._index.search(centroids, initial_tracks, n)
        return (
            lookup(history.filter("is_later"), centroids, ["owner"])
            .withColumn(
                "later_dist", F.array_min(squared_distances("features", "anchors"))
            )
            .join(recommendations, ["owner", "id"], "left")
            .groupBy(
                F.col("owner").alias("listener_id"), F.col("n_points").alias("n_first")
            )
            .agg(
                F.count("*").alias("n_later"),
                F.count("rank").alias("n_hits"),
                F.min("rank").alias("first_hit_rank"),
                F.avg("later_dist").alias("avg_later_dist"),
            )
        )
