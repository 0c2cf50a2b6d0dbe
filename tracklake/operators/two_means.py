"""Deterministic k-means with k=2, fitted independently for a large number of groups.

Centroid 0 is initialized to the point with the lowest value on one axis and centroid 1 to the
point farthest from it, with ties going to the lowest id. Each iteration assigns every point to
the nearest centroid (ties go to 0), drops empty clusters and updates each remaining centroid to
the mean of its points.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.vectors import mean_vector, squared_distance
from tracklake.operators.joins import lookup
from tracklake.operators.kernels import (
    register_pickle_by_value,
    squared_distances,
    to_groups,
    to_vectors,
)
from tracklake.operators.ranking import first_per_group
from tracklake.scratch import RollingCheckpoint, checkpoint

register_pickle_by_value(__name__)

MAX_ITERATIONS = 20
MAX_POINTS_IN_TASK = 20_000


def _fit_batches(
    start_axis: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fit all groups in a batch at once, storing centroid ``c`` of group ``g`` at index ``2g + c``."""
    for batch in batches:
        points, sizes = to_groups(batch["points"])
        group_ids, group_offsets = (
            np.repeat(np.arange(len(sizes)), sizes),
            sizes.cumsum() - sizes,
        )
        centroids = np.empty((2 * len(sizes), points.shape[1]))
        centroids[0::2] = points[
            np.lexsort((points[:, start_axis], group_ids))[group_offsets]
        ]
        seed_distances = squared_distances(points, centroids[2 * group_ids])
        centroids[1::2] = points[
            np.lexsort((-seed_distances, group_ids))[group_offsets]
        ]
        counts, labels = np.ones(len(centroids), dtype=np.int64), np.full(
            len(points), -1
        )
        for _ in range(MAX_ITERATIONS):
            distances_c0, distances_c1 = (
                np.where(
                    counts[indices] > 0,
                    squared_distances(points, centroids[indices]),
                    np.inf,
                )
                for indices in (2 * group_ids, 2 * group_ids + 1)
            )
            new_labels = 2 * group_ids + (distances_c1 < distances_c0)
            unconverged = np.bincount(group_ids, new_labels != labels, len(sizes)) > 0
            if not unconverged.any():
                break
            points, group_ids, labels = (
                values[unconverged[group_ids]]
                for values in (points, group_ids, new_labels)
            )
            update_mask = unconverged.repeat(2)
            sums = np.column_stack(
                [np.bincount(labels, coords, len(counts)) for coords in points.T]
            )
            counts[update_mask] = np.bincount(labels, minlength=len(counts))[
                update_mask
            ]
            centroids[update_mask] = (
                sums[update_mask] / np.maximum(counts[update_mask], 1)[:, None]
            )
        non_empty_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "owner": batch["owner"].take(non_empty_indices // 2),
                "cluster": (non_empty_indices % 2).astype(np.int32),
                "centroid": to_vectors(centroids[non_empty_indices]),
                "n_points": counts[non_empty_indices],
            }
        )


def _fit_local(points: DataFrame, start_axis: int) -> DataFrame:
    sorted_features = F.sort_array(F.collect_list(F.struct("id", "features")))[
        "features"
    ]
    owner_type = points.schema["owner"].dataType.simpleString()
    return (
        points.groupBy("owner")
        .agg(sorted_features.alias("points"))
        .mapInArrow(
            partial(_fit_batches, start_axis),
            f"owner {owner_type}, cluster int, centroid array<double>, n_points bigint",
        )
    )


def _fit_distributed(points: DataFrame, start_axis: int) -> DataFrame:
    seed_points = first_per_group(
        points, ["owner"], [F.col("features")[start_axis], "id"]
    )
    model = first_per_group(
        lookup(points, seed_points.selectExpr("owner", "features AS c0"), ["owner"]),
        ["owner"],
        [squared_distance("features", "c0").desc(), "id"],
    )
    rolling_checkpoint = RollingCheckpoint()
    model = rolling_checkpoint(
        model.selectExpr("owner", "c0", "features AS c1", "bigint(NULL) AS split")
    )
    is_closer_to_c1 = squared_distance("features", "c1") < squared_distance(
        "features", "c0"
    )
    cluster = F.coalesce(is_closer_to_c1, F.col("c0").isNull()).cast("int")
    for _ in range(MAX_ITERATIONS):
        model = rolling_checkpoint(
            lookup(points, model, ["owner"])
            .withColumn("cluster", cluster)
            .groupBy("owner", F.col("split").alias("previous_split"))
            .agg(
                mean_vector("features", "1 - cluster").alias("c0"),
                mean_vector("features", "cluster").alias("c1"),
                F.expr("sum(1 - cluster) AS n0"),
                F.expr("sum(cluster) AS n1"),
                F.bit_xor(F.xxhash64("id", "cluster")).alias("split"),
            )
        )
        if model.filter("split IS DISTINCT FROM previous_split").isEmpty():
            break
    clusters_sql = "stack(2, 0, c0, n0, 1, c1, n1) AS (cluster, centroid, n_points)"
    return model.selectExpr("owner", clusters_sql).filter("n_points > 0")


def two_means_per_owner(
    points: DataFrame, start_axis: int, max_points_in_task: int = MAX_POINTS_IN_TASK
) -> DataFrame:
    """Cluster each ``owner``'s points and return ``cluster``, ``centroid`` and ``n_points``.

    Small groups are fitted thousands at a time within tasks, after a single shuffle. Groups larger
    than ``max_points_in_task`` stay distributed: their iterations run as joins and aggregations.
    ``points`` has ``owner``, ``id`` and ``features`` columns and is read multiple times.
    """
    sizes = points.groupBy("owner").count()
    large_groups = sizes.filter(F.col("count") > max_points_in_task).select("owner")
    if large_groups.isEmpty():
        return _fit_local(points, start_axis)
    large_groups = checkpoint(large_groups)
    return _fit_local(
        lookup(points, large_groups, ["owner"], "left_anti"), start_axis
    ).unionByName(
        _fit_distributed(
            checkpoint(lookup(points, large_groups, ["owner"], "left_semi")), start_axis
        )
    )
