"""Taste centroids updated as saves arrive, using mini-batch k-means with exponential decay.

A save has weight 1 on its export date, and its weight halves every half-life. For each day, Spark
assigns new saves to the previous day's centroids and averages them per cluster. Only those means
are collected to the driver and merged into the model, so no day depends on a later one.
"""

import math
from collections.abc import Iterable, Iterator
from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.text import is_non_empty
from tracklake.functions.times import utc_day
from tracklake.functions.vectors import feature_vector, mean_vector
from tracklake.operators.joins import lookup
from tracklake.operators.kmeans import (
    Vectors,
    assign_clusters,
    distinct_points,
    iterate_to_convergence,
)
from tracklake.operators.ranking import first_per_group
from tracklake.plans import taste
from tracklake.schemas import DURATION_INDEX
from tracklake.scratch import cache_in_scope, checkpoint
from tracklake.sources.batches import format_batch_name, publish_once, read_batches
from tracklake.streaming.runner import Running, for_each_batch
from tracklake.streaming.saved_tracks import SAVE_KEY_COLUMNS

HALF_LIFE_DAYS = 14.0
# Keep the weights of very old saves above zero so the cluster's weighted mean stays defined.
_MIN_WEIGHT = 2.0**-500
_HISTORY_SCHEMA = (
    "batch_id bigint, cluster int, day date, centroid array<double>, weight double, "
    "n_saves bigint, shift double"
)


class Taste(NamedTuple):
    """A cluster's daily state: centroid, decayed ``weight``, new save count and centroid shift."""

    cluster: int
    day: date
    centroid: list[float]
    weight: float
    n_saves: int
    shift: float = 0.0

    def absorb(self, other: "Taste", half_life_days: float) -> "Taste":
        """Return this state merged with ``other``, decaying both weights to the later day."""
        day = max(self.day, other.day)
        old_weight, new_weight = (
            state.weight * 0.5 ** ((day - state.day).days / half_life_days)
            for state in (self, other)
        )
        learning_rate = new_weight / (old_weight + new_weight)
        centroid = [
            old + learning_rate * (new - old)
            for old, new in zip(self.centroid, other.centroid)
        ]
        shift = math.dist(centroid, self.centroid)
        return Taste(
            self.cluster, day, centroid, old_weight + new_weight, other.n_saves, shift
        )


def _compute_daily_means(points: DataFrame, centroids: Vectors) -> list[Taste]:
    means = (
        assign_clusters(points, centroids)
        .groupBy("cluster", "day")
        .agg(mean_vector("features", "weight"), F.sum("weight"), F.sum("n_saves"))
    )
    return sorted(Taste(*row) for row in means.collect())


def _init_centroids(points: DataFrame, k: int) -> Vectors:
    """Fit up to ``k`` centroids using an initialization that is independent of row order."""
    points = checkpoint(distinct_points(points, F.col("n_saves")))
    stddev = F.stddev_pop(F.col("features")[DURATION_INDEX])
    mean, stddev, n_points = points.agg(
        mean_vector("features"), stddev, F.count("*")
    ).first()
    initial_centroids = np.tile(mean, (min(k, n_points), 1))
    initial_centroids[:, DURATION_INDEX] += stddev * np.linspace(
        -0.5, 0.5, len(initial_centroids)
    )
    return iterate_to_convergence(
        points, initial_centroids.tolist(), len(initial_centroids), DURATION_INDEX
    ).centroids


def _centroids(model: dict[int, Taste], points: DataFrame, k: int) -> Vectors:
    """Return the model's centroids, fitting more from ``points`` if it has fewer than ``k``."""
    existing = [model[cluster].centroid for cluster in sorted(model)]
    if len(existing) >= k:
        return existing
    fitted = _init_centroids(points, k)
    fitted.sort(
        key=lambda new: -min((math.dist(new, old) for old in existing), default=0)
    )
    return (existing + fitted)[:k]


def _get_first_arrivals(saved_tracks: DataFrame) -> DataFrame:
    """Deduplicate saves by listener and track, emitting the earliest in the first batch seen.

    In a streaming query, ``current_timestamp()`` is fixed per micro-batch, so it identifies the batch.
    """
    return (
        saved_tracks.filter(is_non_empty("spotify_id"))
        .withColumn("batch", F.current_timestamp())
        .groupBy(SAVE_KEY_COLUMNS)
        .agg(
            F.min(F.struct("arrived_at", "exported_at")).alias("first"),
            (F.min("batch") == F.max("batch")).alias("is_new"),
        )
        .filter("is_new")
        .select("spotify_id", "first.*")
    )


def _update_clusters(
    model: dict[int, Taste], means: Iterable[Taste], half_life_days: float
) -> Iterator[Taste]:
    for mean in means:
        previous = model.get(mean.cluster)
        model[mean.cluster] = (
            previous.absorb(mean, half_life_days) if previous else mean
        )
        yield model[mean.cluster]


def update_taste_model(
    saved_tracks: DataFrame,
    tracks: DataFrame,
    output_path: str,
    k: int = taste.N_TASTES,
    half_life_days: float = HALF_LIFE_DAYS,
    interval: str | None = None,
) -> Running:
    """Write each cluster's state after every day of arrivals. The latest states form the model.

    Saves are deduplicated by listener and track, so repeated exports cannot bias the model.
    """
    spark = saved_tracks.sparkSession
    track_features = checkpoint(
        tracks.select(F.col("id").alias("spotify_id"), feature_vector())
    )

    def read_history() -> DataFrame:
        return read_batches(spark, output_path, _HISTORY_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous_states = read_history().filter(F.col("batch_id") < batch_id)
        latest_states = first_per_group(
            previous_states, ["cluster"], [F.desc("batch_id"), F.desc("day")]
        )
        model = {
            row.cluster: Taste(*row)
            for row in latest_states.select(*Taste._fields).collect()
        }
        # Keep model time monotonic: late-arriving files are assigned to the model's latest day.
        model_day = F.lit(
            max((state.day for state in model.values()), default=None)
        ).cast("date")
        age_days = F.greatest(F.date_diff("day", utc_day("exported_at")), F.lit(0))
        weight = F.greatest(0.5 ** (age_days / half_life_days), F.lit(_MIN_WEIGHT))
        daily_saves = checkpoint(
            batch.withColumn("day", F.greatest(utc_day("arrived_at"), model_day))
            .groupBy("spotify_id", "day")
            .agg(F.sum(weight).alias("weight"), F.count("*").alias("n_saves"))
        )
        points = cache_in_scope(
            lookup(daily_saves, track_features, ["spotify_id"]).sortWithinPartitions(
                "day"
            )
        )
        states = []
        for (day,) in sorted(points.select("day").distinct().collect()):
            daily_points = points.filter(F.col("day") == day)
            means = _compute_daily_means(
                daily_points, _centroids(model, daily_points, k)
            )
            states += [
                (batch_id, *state)
                for state in _update_clusters(model, means, half_life_days)
            ]
        publish_once(
            spark.createDataFrame(states, _HISTORY_SCHEMA),
            output_path,
            format_batch_name(batch_id),
        )

    return for_each_batch(
        _get_first_arrivals(saved_tracks),
        process_batch,
        read_history,
        output_path,
        interval,
        "update",
    )
