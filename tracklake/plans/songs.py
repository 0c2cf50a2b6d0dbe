"""Insert-only song table logic: store the first record of each track id with a surrogate key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.text import is_non_empty
from tracklake.operators.joins import anti_join_aggregated
from tracklake.operators.ranking import first_per_group, number_rows
from tracklake.schemas import SONG_SCHEMA

ARRIVAL_ORDER = (
    "arrived_at",
    "listener_id",
    "exported_at",
    "line_no",
    "spotify_id",
    "title",
    "artist",
    "album",
)


def is_storable() -> Column:
    """Check whether a saved row has all fields required by the song table."""
    has_metadata = F.expr(
        "title IS NOT NULL AND artist IS NOT NULL AND album IS NOT NULL"
    )
    return has_metadata & is_non_empty("spotify_id")


def max_surrogate_key(songs: DataFrame) -> int:
    """Return the maximum surrogate key, or 0 if the table is empty."""
    return songs.agg(F.zeroifnull(F.max("id"))).first()[0]


def build_new_songs(
    existing: DataFrame, incoming: DataFrame, max_key: int
) -> DataFrame:
    """Return the first valid incoming row for each track id not in ``existing``.

    Surrogate keys are assigned in arrival order, starting at ``max_key + 1``.
    """
    first_records = first_per_group(
        incoming.filter(is_storable()), ["spotify_id"], ARRIVAL_ORDER
    )
    new_songs = anti_join_aggregated(first_records, existing, ["spotify_id"])
    return number_rows(new_songs, ARRIVAL_ORDER, "id", start=max_key + 1).select(
        SONG_SCHEMA.names
    )
