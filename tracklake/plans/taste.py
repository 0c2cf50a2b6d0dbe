"""A global taste model fitted on all saved tracks, and recommendations based on it.

Features are unscaled unless a custom ``vector`` is supplied, so duration dominates the distance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.vectors import (
    VECTOR_ARRAY_TYPE,
    array_literal,
    feature_vector,
    mean_vector,
    squared_distance,
)
from tracklake.operators.joins import lookup
from tracklake.operators.kmeans import (
    SEED,
    Vectors,
    distinct_points,
    fit_clusters,
    summarise_clusters,
)
from tracklake.operators.ranking import number_rows, top_rows
from tracklake.plans.catalog import feature_rows
from tracklake.schemas import DURATION_INDEX
from tracklake.scratch import checkpoint

N_TASTES = 2
N_RECOMMENDATIONS = 10
# Recommendation columns, in export order.
TRACK_DETAILS = ["id", "name", "artists", "valence", "energy", "danceability", "tempo"]
RECOMMENDATION_COLUMNS = [*TRACK_DETAILS, "min_dist"]


def save_counts(saved: DataFrame) -> DataFrame:
    """Aggregate the history to ``n_saves`` per track ``id``, which is all the model needs from it."""
    counts = saved.groupBy(F.col("spotify_id").alias("id")).agg(
        F.count("*").alias("n_saves")
    )
    return checkpoint(counts)


def saved_points(
    saves: DataFrame, catalog: DataFrame, vector: Column | None = None
) -> DataFrame:
    """Return the feature vectors of the tracks from ``save_counts``, weighted by save count."""
    feature_counts = feature_rows(catalog, vector).groupBy("id", "features").count()
    joined = lookup(feature_counts, saves, ["id"])
    return checkpoint(distinct_points(joined, F.col("n_saves") * F.col("count")))


def enriched_points(enriched: DataFrame) -> DataFrame:
    """Return weighted vectors like ``saved_points``, for saved rows that already have features."""
    return checkpoint(distinct_points(feature_rows(enriched)))


def fit(points: DataFrame, k: int = N_TASTES, seed: int = SEED) -> Vectors:
    """Fit k-means and return the taste centroids in ascending order of duration."""
    return fit_clusters(points, k, seed, DURATION_INDEX).centroids


def describe_clusters(points: DataFrame, centroids: Vectors) -> DataFrame:
    """Return each centroid with the number of saves assigned to it and their total distance."""
    clusters = summarise_clusters(points, centroids)
    return clusters.selectExpr("cluster", "centroid", "weight AS n_points", "cost")


def split_by_duration(points: DataFrame) -> Vectors:
    """Compute centroids without fitting: the means of saves up to and above the mean duration."""
    overall_mean = points.agg(mean_vector("features", "weight")).first()[0]
    if overall_mean is None:
        return []
    is_long = F.col("features")[DURATION_INDEX] > overall_mean[DURATION_INDEX]
    group_means = (
        points.groupBy(is_long).agg(mean_vector("features", "weight")).collect()
    )
    return [centroid for _, centroid in sorted(group_means)]


def _with_centroid_distances(
    candidates: DataFrame, centroids: Vectors, vector: Column | None = None
) -> DataFrame:
    """Add ``dist0``, ``dist1``, etc. and ``min_dist``. Return no rows if ``centroids`` is empty."""
    vector = feature_vector() if vector is None else vector
    scored = candidates.filter(F.lit(bool(centroids))).select("*", vector)
    dist_columns = [
        f"dist{cluster}" for cluster in range(max(len(centroids), N_TASTES))
    ]
    centroid_array = array_literal(centroids, VECTOR_ARRAY_TYPE)
    scored = scored.withColumns(
        {name: F.get(centroid_array, index) for index, name in enumerate(dist_columns)}
    )
    scored = scored.withColumns(
        {name: squared_distance("features", name) for name in dist_columns}
    )
    return scored.withColumn("min_dist", F.least(*dist_columns))


def rank_candidates(candidates: DataFrame, centroids: Vectors) -> DataFrame:
    """Return each candidate's squared distances to two centroids and its overall ``rank``."""
    scored = _with_centroid_distances(candidates, centroids).select(
        "id", "dist0", "dist1", "min_dist"
    )
    return number_rows(scored, ["min_dist", "id", "dist0", "dist1"], "rank")


def nearest(
    candidates: DataFrame,
    centroids: Vectors,
    n: int = N_RECOMMENDATIONS,
    vector: Column | None = None,
) -> DataFrame:
    """Return the ``n`` candidates nearest to any centroid, with the centroids used to score them."""
    scored = _with_centroid_distances(candidates, centroids, vector).select(
        RECOMMENDATION_COLUMNS
    )
    top_candidates = top_rows(scored, ["min_dist", *TRACK_DETAILS], n)
    return top_candidates.withColumn(
        "centroids", array_literal(centroids, VECTOR_ARRAY_TYPE)
    )
