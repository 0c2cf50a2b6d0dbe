"""k-means over a full table of weighted points.

Points are deduplicated ``features`` vectors with a ``weight``, so even a very frequent value takes
only one row during fitting. The input is read repeatedly.
"""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.vectors import (
    VECTOR_ARRAY_TYPE,
    array_literal,
    mean_vector,
    squared_distance,
    squared_distances,
)

Vectors = list[list[float]]

SEED = 42
# A fit has converged once another iteration would reduce its cost by less than this fraction.
CONVERGENCE_TOLERANCE = 0.002
_MAX_EXTRA_ITERATIONS = 100


@dataclass(frozen=True)
class Clustering:
    """Fitted centroids, with the total weight and mean of the points assigned to each."""

    centroids: Vectors
    weights: list[int]
    means: Vectors


def distinct_points(points_df: DataFrame, weight: Column | None = None) -> DataFrame:
    """Deduplicate ``features``, weighting each by the sum of ``weight`` or by its row count."""
    total_weight = F.count("*") if weight is None else F.sum(weight)
    return points_df.groupBy("features").agg(total_weight.alias("weight"))


def assign_clusters(points_df: DataFrame, centroids: Vectors) -> DataFrame:
    """Add the nearest centroid's index as ``cluster`` and its squared distance as ``dist``.

    Ties are broken by the lowest index.
    """
    return (
        points_df.withColumn("_centroids", array_literal(centroids, VECTOR_ARRAY_TYPE))
        .withColumn("_dists", squared_distances("features", "_centroids"))
        .withColumn("dist", F.array_min("_dists"))
        .withColumn("cluster", F.expr("int(array_position(_dists, dist)) - 1"))
        .drop("_centroids", "_dists")
    )


def summarise_clusters(points_df: DataFrame, centroids: Vectors) -> DataFrame:
    """Return the ``centroid``, ``weight``, ``cost`` and ``mean`` of each non-empty ``cluster``."""
    return (
        assign_clusters(points_df, centroids)
        .groupBy("cluster")
        .agg(
            F.sum("weight").alias("weight"),
            F.sum(F.col("weight") * F.col("dist")).alias("cost"),
            mean_vector("features", "weight").alias("mean"),
        )
        .withColumn(
            "centroid", F.get(array_literal(centroids, VECTOR_ARRAY_TYPE), "cluster")
        )
    )


def iterate_to_convergence(
    points_df: DataFrame, centroids: Vectors, k: int, order_axis: int = 0
) -> Clustering:
    """Run Lloyd's algorithm until there are ``k`` non-empty clusters and the cost has converged.

    A missing or empty cluster is reseeded at the point farthest from its nearest centroid.
    """
    gain = (F.col("weight") * squared_distance("mean", "centroid")).alias("gain")
    for _ in range(_MAX_EXTRA_ITERATIONS):
        centroids = sorted(
            centroids, key=lambda centroid: (centroid[order_axis], centroid)
        )
        clusters = sorted(
            summarise_clusters(points_df, centroids).select("*", gain).collect()
        )
        means = [cluster.mean for cluster in clusters]
        if len(clusters) < k:
            farthest = (
                assign_clusters(points_df, centroids)
                .orderBy(F.desc("dist"), "features")
                .first()
            )
            centroids = [cluster.centroid for cluster in clusters] + [farthest.features]
        elif (
            sum(
                cluster.gain - CONVERGENCE_TOLERANCE * cluster.cost
                for cluster in clusters
            )
            > 0
        ):
            centroids = means
        else:
            return Clustering(
                centroids, [cluster.weight for cluster in clusters], means
            )
    raise ArithmeticError(f"k-means did not settle on {k} clusters")


def fit_clusters(
    points_df: DataFrame, k: int, seed: int = SEED, order_axis: int = 0
) -> Clustering:
    """Fit ``k`` clusters sorted by ``order_axis``, or one per point if there are fewer points."""
    head_rows = sorted(
        points_df.take(k + 1), key=lambda row: (row.features[order_axis], row.features)
    )
    if len(head_rows) <= k:
        centroids = [row.features for row in head_rows]
        return Clustering(centroids, [row.weight for row in head_rows], centroids)
    vectors_df = points_df.withColumn("features", array_to_vector(F.col("features")))
    model = KMeans(k=k, seed=seed, weightCol="weight").fit(vectors_df)
    return iterate_to_convergence(
        points_df, [centre.tolist() for centre in model.clusterCenters()], k, order_axis
    )
