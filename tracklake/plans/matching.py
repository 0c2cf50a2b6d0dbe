"""Matching of saved tracks to catalog tracks by id, normalised name or fuzzy title match."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.artists import lead_artist
from tracklake.functions.text import is_non_empty, match_key
from tracklake.operators.edits import edit_distance_join
from tracklake.operators.graphs import connected_components, build_star_edges
from tracklake.operators.joins import find_hot_keys, lookup, anti_join_aggregated
from tracklake.operators.ranking import first_per_group
from tracklake.scratch import checkpoint

LABEL_JOIN_KEY = ["join_name", "join_artist"]
SAVED_COLUMNS = ["title", "artist", "spotify_id"]
MAX_EDIT_DISTANCE = 2

# "literal" compares a saved artist with the catalog's raw artist list string, including brackets.
# "primary" compares it with the first artist in that list.
ArtistKey = Literal["literal", "primary"]


def with_catalog_join_keys(catalog: DataFrame, artist_key: ArtistKey) -> DataFrame:
    """Add normalised title and artist join keys to catalog rows."""
    artist = {"literal": F.col, "primary": lead_artist}[artist_key]("artists")
    return catalog.withColumns(
        {"join_name": match_key("name"), "join_artist": match_key(artist)}
    )


def with_saved_join_keys(saved: DataFrame) -> DataFrame:
    """Add normalised title and artist join keys to saved rows."""
    return saved.withColumns(
        {"join_name": match_key("title"), "join_artist": match_key("artist")}
    )


def deduplicate_by_join_key(saved: DataFrame) -> DataFrame:
    """Deduplicate saved rows by join key, keeping the first ordered by id, title and artist."""
    distinct_saved = with_saved_join_keys(saved.select(SAVED_COLUMNS).distinct())
    order = [F.asc_nulls_last(name) for name in ("spotify_id", "title", "artist")]
    return first_per_group(distinct_saved, LABEL_JOIN_KEY, order).select(
        *LABEL_JOIN_KEY, *SAVED_COLUMNS
    )


def match_library(
    catalog: DataFrame, saved: DataFrame, artist_key: ArtistKey
) -> DataFrame:
    """Full outer join the catalog and deduplicated saved rows on normalised title and artist.

    Implemented as the union of a left join and an anti join, because Spark can neither broadcast
    a side of a full outer join nor split its skewed keys.
    """
    catalog = with_catalog_join_keys(catalog, artist_key)
    saved = checkpoint(deduplicate_by_join_key(saved))
    return lookup(catalog, saved, LABEL_JOIN_KEY, "left").unionByName(
        anti_join_aggregated(saved, catalog, LABEL_JOIN_KEY), allowMissingColumns=True
    )


def enrich_saved_rows(saved: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join each saved row to every catalog row with the same track id."""
    saved_columns = [name for name in saved.columns if name != "spotify_id"]
    saved = saved.withColumnRenamed("spotify_id", "id")
    joined = lookup(saved, catalog, ["id"], hot=find_hot_keys(saved, ["id"]))
    return joined.select(*saved_columns, *catalog.columns)


def saved_ids(saved: DataFrame, column: str = "spotify_id") -> DataFrame:
    """Return the distinct saved track ids as ``id``."""
    return saved.select(F.col(column).alias("id")).distinct()


def exclude_saved_tracks(
    catalog: DataFrame, ids: DataFrame, has_copies: bool = False
) -> DataFrame:
    """Return catalog rows whose id is not in the saved ``ids``. Rows with a null id are kept."""
    hot_keys = find_hot_keys(catalog, ["id"]) if has_copies else None
    return lookup(catalog, ids, ["id"], "left_anti", hot_keys)


def _most_popular_per_join_key(tracks: DataFrame) -> DataFrame:
    keyed_tracks = with_catalog_join_keys(tracks, "primary").select(
        *LABEL_JOIN_KEY, "id", "name", "popularity"
    )
    return first_per_group(keyed_tracks, LABEL_JOIN_KEY, [F.desc("popularity"), "id"])


def resolve(saved: DataFrame, tracks: DataFrame) -> DataFrame:
    """Resolve each distinct saved row to a catalog track.

    Match by id first, then fall back to the most popular track with the same normalised title
    and artist.
    """
    tracks = checkpoint(tracks.select("id", "name", "artists", "popularity"))
    by_id = tracks.selectExpr("id AS spotify_id", "id AS same_id")
    by_name = _most_popular_per_join_key(tracks).selectExpr(
        *LABEL_JOIN_KEY, "id AS same_label"
    )
    distinct_saved = with_saved_join_keys(saved.select(SAVED_COLUMNS).distinct())
    method = (
        F.when(F.col("same_id").isNotNull(), "id")
        .when(F.col("same_label").isNotNull(), "name")
        .otherwise("none")
    )
    return lookup(
        lookup(distinct_saved, by_id, ["spotify_id"], "left"),
        by_name,
        LABEL_JOIN_KEY,
        "left",
    ).select(
        *SAVED_COLUMNS,
        F.coalesce("same_id", "same_label").alias("track_id"),
        method.alias("method"),
    )


def correct_titles(
    saved: DataFrame, tracks: DataFrame, max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Fuzzy match each unmatched saved title to the same artist's closest title by edit distance."""
    candidates = checkpoint(_most_popular_per_join_key(tracks))
    keyed_saved = with_saved_join_keys(saved).filter(
        is_non_empty("join_name") & is_non_empty("join_artist")
    )
    unmatched = checkpoint(
        anti_join_aggregated(
            keyed_saved.select(LABEL_JOIN_KEY).distinct(), candidates, LABEL_JOIN_KEY
        )
    )
    candidates = candidates.withColumnRenamed("join_name", "target")
    fuzzy_matches = edit_distance_join(
        unmatched.withColumnRenamed("join_name", "probe"),
        candidates,
        ["join_artist"],
        max_edits,
    )
    best_matches = first_per_group(
        lookup(fuzzy_matches, candidates, ["join_artist", "target"]),
        ["join_artist", "probe"],
        ["edits", F.desc("popularity"), "id"],
    )
    return best_matches.selectExpr(
        "probe AS join_name", "join_artist", "id AS track_id", "name", "edits"
    )


def recording_groups(saved: DataFrame, tracks: DataFrame) -> DataFrame:
    """Group track ids into connected components.

    Two ids are linked if they share a normalised title and artist in the catalog or any library.
    """
    distinct_saved = (
        saved.filter(is_non_empty("spotify_id")).select(SAVED_COLUMNS).distinct()
    )
    track_keys = checkpoint(
        with_catalog_join_keys(tracks, "primary")
        .select("id", *LABEL_JOIN_KEY)
        .union(
            with_saved_join_keys(distinct_saved).select("spotify_id", *LABEL_JOIN_KEY)
        )
    )
    valid_keys = track_keys.filter(
        is_non_empty("join_name") & is_non_empty("join_artist")
    )
    edges = build_star_edges(valid_keys, LABEL_JOIN_KEY, "id")
    groups = connected_components(track_keys.selectExpr("id AS node"), edges)
    return groups.toDF("track_id", "group_id", "group_size")
