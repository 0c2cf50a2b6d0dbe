"""Modeling jobs on the catalog's standardized audio features."""

from pyspark.sql import DataFrame, SparkSession

from tracklake.jobs.catalog import canonical_tracks
from tracklake.plans import predictions, sound
from tracklake.plans.matching import saved_ids
from tracklake.sources.tables import read_table


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return sound.standardize_features(canonical_tracks(spark, data_dir))


def similar_tracks(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Find each track's ``n`` nearest neighbors by audio features."""
    return sound.find_similar_tracks(_points(spark, data_dir), n)


def cluster_catalog(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Cluster all catalog tracks by audio features."""
    return sound.cluster_tracks(_points(spark, data_dir), k)


def choose_cluster_count(
    spark: SparkSession, data_dir: str, max_k: int = 8
) -> DataFrame:
    """Compare cluster counts from 2 to ``max_k`` on saved tracks and select the best separated."""
    saved_ids_df = saved_ids(read_table(spark, data_dir, "saved_tracks"))
    saved_features_df = _points(spark, data_dir).join(saved_ids_df, "id", "left_semi")
    return sound.compare_cluster_counts(saved_features_df, range(2, max_k + 1))


def map_catalog_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the catalog's audio features onto two principal components for visualization."""
    return sound.project_tracks_2d(_points(spark, data_dir))


def predict_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each track's popularity out of sample from its audio features and release year."""
    return predictions.popularity(canonical_tracks(spark, data_dir))
