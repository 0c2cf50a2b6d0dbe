"""Change detection between consecutive full snapshots of a set.

A series is one owner's snapshots in time order. Windows are never partitioned by series alone,
because a single busy client can produce a large share of all snapshots and cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.operators.joins import lookup
from tracklake.operators.ranking import number_rows

# The number of rows a window keeps in memory before switching to a spillable buffer.
SNAPSHOTS_PER_BLOCK = 4096


def membership_changes(
    snapshots: DataFrame,
    members: DataFrame,
    series_keys: Sequence[str],
    time_col: str,
    member_col: str,
) -> DataFrame:
    """Return one row each time a member enters (``entered``) or exits its series.

    ``snapshots`` has one row per snapshot, including empty ones; ``members`` may have duplicates.
    Each change has the ``time_col`` and consecutive ``snapshot_no`` of the first snapshot that
    reflects it. Members of the last snapshot get a synthetic exit one snapshot later with a null
    timestamp, so entries and exits strictly alternate.
    """
    numbered = number_rows(
        snapshots.select(*series_keys, time_col),
        [*series_keys, time_col],
        "snapshot_no",
    )
    next_snapshots = numbered.selectExpr(
        *series_keys, "snapshot_no - 1 AS snapshot_no", f"{time_col} AS next_at"
    )
    intervals = numbered.join(next_snapshots, [*series_keys, "snapshot_no"], "left")
    # Each row emits an entry at its snapshot and an exit at the next. Opposite events cancel out.
    events_sql = f"""stack(2, snapshot_no, {time_col}, true, snapshot_no + 1, next_at, false)
        AS (snapshot_no, {time_col}, enters)"""
    return (
        lookup(members, intervals, [*series_keys, time_col])
        .selectExpr(*series_keys, member_col, events_sql)
        .groupBy(*series_keys, member_col, "snapshot_no", time_col)
        .agg(
            F.bool_and("enters").alias("entered"), F.bool_or("enters").alias("present")
        )
        .filter("entered = present")
        .drop("present")
    )


def _close_entries(
    changes: DataFrame, partition_by: Sequence[Column | str], time_col: str
) -> DataFrame:
    """Merge each exit into the preceding entry in its window partition, keeping any leading exit."""
    window = Window.partitionBy(*partition_by).orderBy("snapshot_no")
    window_cols = {
        "exit_no": F.coalesce("exit_no", F.lead("snapshot_no").over(window)),
        "valid_to": F.coalesce("valid_to", F.lead(time_col).over(window)),
        "comes_first": F.row_number().over(window) == 1,
    }
    return changes.withColumns(window_cols).filter("entered OR comes_first")


def membership_periods(
    changes: DataFrame, series_keys: Sequence[str], time_col: str, member_col: str
) -> DataFrame:
    """Pair each entry with its exit to produce ``valid_from``, ``valid_to`` and ``n_snapshots``.

    A member's changes are first paired within blocks of snapshots. This leaves at most two per
    block to pair across blocks, so window partitions stay small however often membership changes.
    """
    block_id = F.expr(f"snapshot_no DIV {SNAPSHOTS_PER_BLOCK}")
    unpaired = changes.withColumns(dict.fromkeys(["exit_no", "valid_to"], F.lit(None)))
    block_periods = _close_entries(
        unpaired, [*series_keys, member_col, block_id], time_col
    )
    is_paired = F.col("entered") & F.col("exit_no").isNotNull()
    return _close_entries(
        block_periods, [*series_keys, member_col, F.when(is_paired, block_id)], time_col
    ).selectExpr(
        *series_keys,
        member_col,
        f"{time_col} AS valid_from",
        "valid_to",
        "exit_no - snapshot_no AS n_snapshots",
    )
