"""As-of (point-in-time) join of events to the version of their key in effect at event time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.operators.joins import lookup
from tracklake.operators.ranking import running_count
from tracklake.scratch import checkpoint


def as_of_join(
    events: DataFrame, versions: DataFrame, key: str, time_col: str, tiebreaker: str
) -> DataFrame:
    """Left-join each event to the latest version of its key at or before the event time.

    Both DataFrames must have the columns ``key``, ``time_col`` and ``tiebreaker``. The remaining
    version columns are added, and are null if no version matches. Among versions with the same
    timestamp, the highest ``tiebreaker`` wins. A version with a null timestamp is effective from
    the start.

    Events and versions are sorted together, and the running count of versions identifies each
    event's version. A hot key therefore spans many tasks and never causes a many-to-many join.
    """
    value_cols = [
        name for name in versions.columns if name not in (key, time_col, tiebreaker)
    ]
    timeline = versions.withColumn("_is_event", F.lit(False)).unionByName(
        events.withColumn("_is_event", F.lit(True)), allowMissingColumns=True
    )
    order_by = [key, time_col, "_is_event", tiebreaker]
    is_version = ~F.col("_is_event")
    versioned = checkpoint(running_count(timeline, order_by, is_version, "_version"))
    return lookup(
        versioned.filter("_is_event").select(*events.columns, "_version"),
        versioned.filter(is_version).select(key, "_version", *value_cols),
        [key, "_version"],
        "left",
    ).select(*events.columns, *value_cols)
