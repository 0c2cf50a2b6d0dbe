"""Catalog similarity search, clustering and PCA on standardized, equally weighted audio features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.concurrency import in_parallel
from tracklake.functions.vectors import (
    VECTOR_ARRAY_TYPE,
    array_literal,
    squared_distance,
    squared_distances,
)
from tracklake.operators.kmeans import assign_clusters, distinct_points, fit_clusters
from tracklake.operators.linear import standardized_vector, with_principal_components
from tracklake.operators.neighbours import NeighbourIndex
from tracklake.operators.ranking import top_rows
from tracklake.schemas import FEATURE_COLUMNS
from tracklake.scratch import checkpoint


def standardize_features(tracks: DataFrame) -> DataFrame:
    """Return the ``id`` and standardized ``features`` of each track."""
    tracks = checkpoint(tracks.select("id", *FEATURE_COLUMNS))
    return tracks.select("id", standardized_vector(tracks, FEATURE_COLUMNS))


def find_similar_tracks(points: DataFrame, n: int) -> DataFrame:
    """Find each track's ``n`` nearest neighbours, excluding the track itself."""
    queries = points.selectExpr("id AS owner", "array(features) AS anchors")
    neighbours = NeighbourIndex(points).search(
        queries, points.selectExpr("id AS owner", "id"), n
    )
    return neighbours.selectExpr("owner AS id", "rank", "id AS other_id", "dist")


def cluster_tracks(points: DataFrame, k: int) -> DataFrame:
    """Return each track's k-means ``cluster``, its size and the squared distance to its mean."""
    model = fit_clusters(checkpoint(distinct_points(points)), k)
    return (
        assign_clusters(points, model.centroids)
        .withColumn(
            "mean", F.get(array_literal(model.means, VECTOR_ARRAY_TYPE), "cluster")
        )
        .withColumn(
            "n_tracks", F.get(array_literal(model.weights, "array<bigint>"), "cluster")
        )
        .select(
            "id",
            "cluster",
            "n_tracks",
            squared_distance("features", "mean").alias("dist"),
        )
    )


def compare_cluster_counts(points: DataFrame, k_values: range) -> DataFrame:
    """Fit k-means for each k (at least 2) and flag the best-separated model as ``chosen``.

    A point's separation is a simplified silhouette score from 0 to 1, based on squared distances
    to its two nearest centroids. Models are fitted in parallel and evaluated in a single pass.
    """
    weighted_points = checkpoint(distinct_points(points))
    n_points = weighted_points.count()
    models = in_parallel(
        points.sparkSession,
        lambda k: fit_clusters(weighted_points, k).centroids,
        [k for k in k_values if k <= n_points],
    )
    models_array = array_literal(models, f"array<{VECTOR_ARRAY_TYPE}>")
    metrics = (
        weighted_points.select(
            "*", F.posexplode(models_array).alias("model", "centroids")
        )
        .withColumn("dists", F.sort_array(squared_distances("features", "centroids")))
        .groupBy("model")
        .agg(
            F.expr("sum(weight * dists[0]) AS cost"),
            F.expr(
                "sum(weight * (1 - dists[0] / dists[1])) / sum(weight) AS separation"
            ),
        )
        .withColumn("centroids", F.get(models_array, "model"))
    )
    return top_rows(metrics, [F.desc("separation"), "model"], len(k_values)).selectExpr(
        "size(centroids) AS k", "centroids", "cost", "separation", "rank = 1 AS chosen"
    )


def project_tracks_2d(points: DataFrame) -> DataFrame:
    """Project each track onto the first two principal components as ``x`` and ``y``."""
    return with_principal_components(points, len(FEATURE_COLUMNS), ["x", "y"]).drop(
        "features"
    )
