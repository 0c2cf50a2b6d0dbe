"""Daily listener gains and losses per track.

A *daily library* contains the track ids in a listener's last file of a day, plus an empty id as a
sentinel that records the file even if it has no tracks. A *delta* adjusts a track's ``n_gained``
and ``n_lost`` for a day. Deltas may be negative, so a late-arriving file can retract counts that
were computed without it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.functions.text import is_non_empty
from tracklake.functions.times import utc_day
from tracklake.operators.joins import lookup
from tracklake.operators.ranking import first_per_group
from tracklake.operators.snapshots import membership_changes

LISTENER_DAY_KEY = ["listener_id", "day"]
TRACK_DAY_KEY = ["spotify_id", "day"]
# Baseline libraries predate all files and are recorded as gains on this sentinel date.
BASELINE_DAY = "DATE '0000-01-01'"

_FILE_KEY = [*LISTENER_DAY_KEY, "arrived_at", "delivery"]


def baseline_libraries(libraries: DataFrame) -> DataFrame:
    """Convert distinct listener-track pairs to baseline daily libraries that precede all files."""
    placeholder_columns = [
        f"{BASELINE_DAY} AS day",
        "timestamp(NULL) AS arrived_at",
        "'' AS delivery",
    ]
    return libraries.selectExpr("listener_id", *placeholder_columns, "spotify_id")


def baseline_deltas(baseline: DataFrame) -> DataFrame:
    """Return the deltas that initialise each track's listener count from the baseline libraries."""
    return _net_deltas(baseline.withColumns({"n_gained": F.lit(1), "n_lost": F.lit(0)}))


def to_daily_libraries(lines: DataFrame) -> DataFrame:
    """Convert snapshot file lines to the daily library schema."""
    dated = lines.fillna("", "spotify_id").withColumn("day", utc_day("arrived_at"))
    return dated.select(*_FILE_KEY, "spotify_id")


def daily_libraries(library_rows: DataFrame) -> DataFrame:
    """Keep baseline rows and the distinct rows of each listener's latest file per day."""
    files = library_rows.select(_FILE_KEY).filter("arrived_at IS NOT NULL")
    latest_files = first_per_group(
        files, LISTENER_DAY_KEY, [F.desc("arrived_at"), F.desc("delivery")]
    )
    latest_rows = lookup(library_rows, latest_files, _FILE_KEY, "left_semi").distinct()
    return library_rows.filter("arrived_at IS NULL").unionByName(latest_rows)


def libraries_from_prior_snapshot(
    libraries: DataFrame, first_days: DataFrame
) -> DataFrame:
    """Return each listener's daily libraries, starting at the last one before their ``first_day``."""
    days = lookup(
        libraries.select(LISTENER_DAY_KEY).distinct(), first_days, ["listener_id"]
    )
    prior_days = (
        days.filter("day < first_day")
        .groupBy("listener_id")
        .agg(F.max("day").alias("eve"))
    )
    with_prior_day = lookup(libraries, prior_days, ["listener_id"], "left")
    return with_prior_day.filter("eve IS NULL OR day >= eve").select(libraries.columns)


def _net_deltas(deltas: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n_gained", "n_lost"))
    return (
        deltas.groupBy(*TRACK_DAY_KEY).agg(*sums).filter("n_gained <> 0 OR n_lost <> 0")
    )


def compute_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute the gain and loss deltas between two versions of the daily libraries."""
    combined = before.withColumn("sign", F.lit(-1)).unionByName(
        after.withColumn("sign", F.lit(1))
    )
    series_key = ["listener_id", "sign"]
    days = combined.select(*series_key, "day").distinct()
    members = combined.filter(is_non_empty("spotify_id"))
    changes = membership_changes(days, members, series_key, "day", "spotify_id").filter(
        "day IS NOT NULL"
    )
    signed_counts = [
        "if(entered, sign, 0) AS n_gained",
        "if(entered, 0, sign) AS n_lost",
    ]
    return _net_deltas(changes.selectExpr(*TRACK_DAY_KEY, *signed_counts))


def daily_counts(deltas: DataFrame) -> DataFrame:
    """Sum deltas by track and day, and add the end-of-day running total as ``n_listeners``.

    ``deltas`` must contain the full history of each track it covers. Each window partition has
    one row per day, regardless of the track's listener count.
    """
    running_window = Window.partitionBy("spotify_id").orderBy("day")
    return _net_deltas(deltas).withColumn(
        "n_listeners", F.sum(F.expr("n_gained - n_lost")).over(running_window)
    )
