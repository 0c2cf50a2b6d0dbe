"""Point-in-time matching of saves to the catalog as of their arrival.

A *save* is a track id in a library file. A *version* of a track is either its row in the initial
catalog, with null ``path`` and ``arrived_at``, or a row delivered by a later catalog file.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.text import is_non_empty
from tracklake.functions.vectors import feature_vector
from tracklake.operators.as_of import as_of_join
from tracklake.operators.joins import lookup
from tracklake.operators.ranking import first_per_group
from tracklake.schemas import STRING, TIMESTAMP

SAVE_KEY = ["spotify_id", "path", "listener_id", "arrived_at"]


def distinct_saves(records: DataFrame) -> DataFrame:
    """Return the distinct saves from non-corrupt library file records."""
    return (
        records.filter(~F.col("corrupt") & is_non_empty("spotify_id"))
        .select(SAVE_KEY)
        .distinct()
    )


def delivered_versions(tracks: DataFrame) -> DataFrame:
    """Convert clean rows, one per id and file, to track versions."""
    version_cols = ["path", "arrived_at", "name", "popularity", feature_vector()]
    return tracks.select(F.col("id").alias("spotify_id"), *version_cols)


def initial_versions(tracks: DataFrame) -> DataFrame:
    """Convert clean rows, one per id, to the initial versions that precede all deliveries."""
    null_file_metadata = {
        "path": F.lit(None).cast(STRING),
        "arrived_at": F.lit(None).cast(TIMESTAMP),
    }
    return delivered_versions(tracks.withColumns(null_file_metadata))


def match(saves: DataFrame, versions: DataFrame) -> DataFrame:
    """Match each save to a track version with an as-of join and assign a ``status``.

    A ``known`` save uses the latest version available when it arrived. If there was none, it is
    ``late`` and uses the first version to arrive afterward, or ``waiting`` if no version exists.
    """
    known_versions = versions.withColumns(
        {"status": F.lit("known"), "catalog_path": F.col("path")}
    )
    backdated_versions = (
        first_per_group(known_versions, ["spotify_id"], ["arrived_at", "path"])
        .filter("arrived_at IS NOT NULL")
        .withColumns(
            {"status": F.lit("late"), "arrived_at": F.lit(None).cast(TIMESTAMP)}
        )
    )
    matched = as_of_join(
        saves,
        known_versions.unionByName(backdated_versions),
        "spotify_id",
        "arrived_at",
        "path",
    )
    return matched.fillna("waiting", "status")


def find_affected_saves(matches: DataFrame, new_versions: DataFrame) -> DataFrame:
    """Return the saves whose match may change because of ``new_versions``.

    Updating a popular track does not reprocess its earlier ``known`` saves.
    """
    first_arrivals = new_versions.groupBy("spotify_id").agg(
        F.min("arrived_at").alias("delivered_at")
    )
    is_affected = "status <> 'known' OR arrived_at >= delivered_at"
    return (
        lookup(matches, first_arrivals, ["spotify_id"])
        .filter(is_affected)
        .select(SAVE_KEY)
    )
