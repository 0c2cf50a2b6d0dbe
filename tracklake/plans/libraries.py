"""Listener library analytics built from a history of full snapshots.

A snapshot consists of the saved rows with the same listener and export time. A listener's library
is the set of track ids in their latest snapshot.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.text import is_non_empty, match_key
from tracklake.operators.joins import find_hot_keys, lookup
from tracklake.operators.overlap import top_overlapping_sets, find_similar_sets
from tracklake.operators.ranking import top_per_group, top_rows
from tracklake.operators.snapshots import membership_changes, membership_periods
from tracklake.plans.marts import SOUND_MEASURES, averages
from tracklake.scratch import checkpoint

SNAPSHOT_KEY = ["listener_id", "exported_at"]
# Sketches are exact up to 2**SKETCH_BITS distinct values, with about 1.1% error above that.
SKETCH_BITS = 13


def _latest_snapshots(saved: DataFrame) -> DataFrame:
    return saved.groupBy("listener_id").agg(F.max("exported_at").alias("exported_at"))


def latest_snapshot_rows(saved: DataFrame) -> DataFrame:
    """Return the rows of each listener's latest snapshot, including duplicates."""
    return lookup(saved, _latest_snapshots(saved), SNAPSHOT_KEY, "left_semi")


def current(saved: DataFrame, *extra_columns: str) -> DataFrame:
    """Return distinct ``listener_id``, ``spotify_id`` and ``extra_columns`` in current libraries.

    The history is first aggregated to each combination's latest export time to avoid shuffling
    duplicates.
    """
    columns = ["listener_id", "spotify_id", *extra_columns]
    last_seen = (
        saved.filter(is_non_empty("spotify_id"))
        .groupBy(*columns)
        .agg(F.max("exported_at").alias("exported_at"))
    )
    hot_keys = find_hot_keys(saved, SNAPSHOT_KEY)
    return lookup(
        last_seen, _latest_snapshots(saved), SNAPSHOT_KEY, hot=hot_keys
    ).select(columns)


def _library_membership_changes(saved: DataFrame) -> DataFrame:
    snapshots = saved.select(SNAPSHOT_KEY).distinct()
    members = saved.filter(is_non_empty("spotify_id"))
    return membership_changes(
        snapshots, members, ["listener_id"], "exported_at", "spotify_id"
    )


def snapshot_diffs(saved: DataFrame) -> DataFrame:
    """Return the track ids added or removed in each snapshot since the listener's previous one."""
    change = F.when(F.col("entered"), "added").otherwise("removed").alias("change")
    return (
        _library_membership_changes(saved)
        .filter("exported_at IS NOT NULL")
        .select(*SNAPSHOT_KEY, "spotify_id", change)
    )


def holding_periods(saved: DataFrame) -> DataFrame:
    """Return each period of consecutive snapshots in which a listener had a track saved."""
    return membership_periods(
        _library_membership_changes(saved), ["listener_id"], "exported_at", "spotify_id"
    )


def most_saved(saved: DataFrame, tracks: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` track ids by listener count, with catalog details where available."""
    listener_counts = (
        current(saved).groupBy("spotify_id").agg(F.count("*").alias("n_listeners"))
    )
    top_tracks = checkpoint(
        top_rows(listener_counts, [F.desc("n_listeners"), "spotify_id"], n)
    )
    matched_tracks = tracks.join(
        top_tracks, F.col("id") == F.col("spotify_id"), "left_semi"
    )
    details = matched_tracks.selectExpr(
        "id AS spotify_id", "name", "artists", "popularity"
    )
    return top_tracks.join(details, "spotify_id", "left").select(
        *top_tracks.columns, *details.columns[1:]
    )


def top_artists(saved: DataFrame, n: int) -> DataFrame:
    """Return each library's top ``n`` artists by track count, with their share of the library."""
    counts = checkpoint(
        current(saved.withColumn("artist_key", match_key("artist")), "artist_key")
        .filter(is_non_empty("artist_key"))
        .groupBy("listener_id", "artist_key")
        .agg(F.count("*").alias("n_tracks"))
    )
    totals = counts.groupBy("listener_id").agg(F.sum("n_tracks").alias("total"))
    return (
        top_per_group(counts, ["listener_id"], [F.desc("n_tracks"), "artist_key"], n)
        .join(totals, "listener_id")
        .selectExpr(
            "listener_id", "rank", "artist_key", "n_tracks", "n_tracks / total AS share"
        )
    )


def build_listener_profiles(saved: DataFrame, tracks: DataFrame) -> DataFrame:
    """Compute per-listener snapshot count, library size, catalog coverage and mean audio features."""
    audio_features = tracks.selectExpr("id AS spotify_id", "id", *SOUND_MEASURES)
    library_stats = (
        lookup(current(saved), audio_features, ["spotify_id"], "left")
        .groupBy("listener_id")
        .agg(
            F.count("*").alias("n_saved"),
            F.count("id").alias("n_known"),
            (F.count("id") / F.count("*")).alias("coverage"),
            *averages(SOUND_MEASURES),
        )
    )
    return (
        saved.groupBy("listener_id")
        .agg(F.count_distinct("exported_at").alias("n_snapshots"))
        .join(library_stats, "listener_id", "left")
        .fillna(0, ["n_saved", "n_known"])
    )


def listener_sets_by_track(libraries: DataFrame) -> DataFrame:
    """Represent each track as the set of listeners who have it in their library."""
    return libraries.selectExpr("spotify_id AS set_id", "listener_id AS element")


def top_cooccurring_tracks(saved: DataFrame, n: int) -> DataFrame:
    """Return each track's top ``n`` co-occurring tracks, requiring at least two shared listeners."""
    return top_overlapping_sets(
        checkpoint(listener_sets_by_track(current(saved))), n
    ).selectExpr(
        "set_id_a AS spotify_id",
        "rank",
        "set_id_b AS other_id",
        "n_shared AS n_both",
        "n_shared / size_a AS confidence",
    )


def find_similar_listeners(saved: DataFrame, threshold: float) -> DataFrame:
    """Find listener pairs whose libraries have a Jaccard similarity of at least ``threshold``."""
    libraries = checkpoint(current(saved).toDF("set_id", "element"))
    pairs = find_similar_sets(libraries, threshold)
    return pairs.toDF("listener_a", "listener_b", "n_shared", "jaccard")


def artist_audiences(saved: DataFrame) -> DataFrame:
    """Count rows and estimate distinct listeners and tracks per artist over the full history.

    A theta sketch retains the smallest hashes, so duplicates and row order do not affect it.
    """
    sketch_inputs = {
        "n_listeners": "listener_id",
        "n_tracks": F.nullif("spotify_id", F.lit("")),
    }
    estimates = [
        F.theta_sketch_estimate(F.theta_sketch_agg(column, SKETCH_BITS)).alias(name)
        for name, column in sketch_inputs.items()
    ]
    return (
        saved.withColumn("artist_key", match_key("artist"))
        .filter(is_non_empty("artist_key"))
        .groupBy("artist_key")
        .agg(F.count("*").alias("n_rows"), *estimates)
    )
