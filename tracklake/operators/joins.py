"""Skew-aware equi-joins that distribute hot keys across tasks.

Spark decides whether to broadcast an input, and does so only if it finds the input to be small.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.scratch import checkpoint
from tracklake.session import get_shuffle_partitions

TILE_SIDE = 2048
TILE = ("_tile_row", "_tile_column")
ROWS_PER_SLICE = 100_000
_MAX_BROADCAST_KEYS = 10_000


def _materialize_keys(keys_df: DataFrame) -> DataFrame | None:
    """Broadcast a small key set or checkpoint a large one. Return None if it is empty."""
    collected = keys_df.limit(_MAX_BROADCAST_KEYS + 1).toArrow()
    if len(collected) > _MAX_BROADCAST_KEYS:
        return checkpoint(keys_df)
    return (
        F.broadcast(keys_df.sparkSession.createDataFrame(collected))
        if len(collected)
        else None
    )


def find_hot_keys(
    rows: DataFrame,
    on: Sequence[str],
    rows_per_slice: int | None = None,
    weight: str | None = None,
) -> DataFrame | None:
    """Return the key hashes to salt in ``lookup`` and their bucket counts, or None if none are hot.

    A key gets one salt bucket per ``rows_per_slice`` rows (default ``ROWS_PER_SLICE``). If ``rows``
    is pre-aggregated, ``weight`` names its count column.
    """
    required_salts = F.ceil(F.col("count") / (rows_per_slice or ROWS_PER_SLICE))
    n_salts = F.least(required_salts, F.lit(get_shuffle_partitions(rows.sparkSession)))
    return _materialize_keys(
        rows.groupBy(F.xxhash64(*on).alias("_key_hash"))
        .agg(F.sum(weight or F.lit(1)).alias("count"))
        .filter(n_salts > 1)
        .select("_key_hash", n_salts.alias("_slices"))
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. A table just grouped by the
    join key breaks the first condition, and a downstream aggregation breaks the second. Adding the
    key's hash to the join condition restores both without changing the result.

    Partition sizes are measured in compressed bytes, and duplicate rows compress to almost nothing.
    If ``rows`` may contain many duplicates, pass the result of ``find_hot_keys`` as ``hot`` to also
    salt those keys.
    """
    join_keys = [*on, "_key_hash"]
    rows, table = (df.withColumn("_key_hash", F.xxhash64(*on)) for df in (rows, table))
    if hot is not None:
        n_salts = F.coalesce("_slices", F.lit(1))
        # Unlike a random salt, the source partition ID is stable across task retries.
        row_salt = F.spark_partition_id() % n_salts
        all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
        rows, table = (
            df.join(hot, "_key_hash", "left").select(*df.columns, salt.alias("_salt"))
            for df, salt in ((rows, row_salt), (table, all_salts))
        )
        join_keys.append("_salt")
    return rows.join(table, join_keys, how).drop("_key_hash", "_salt")


def anti_join_aggregated(
    rows: DataFrame, other_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Anti join ``rows`` to ``other_df`` when ``rows`` has just been aggregated by the join key.

    The optimizer would push a native anti join below the aggregation and shuffle every row of a hot
    key. A left outer join with a null filter is not pushed down.
    """
    other_keys_df = other_df.select(*on).distinct().withColumn("_taken", F.lit(True))
    return (
        rows.join(other_keys_df, list(on), "left")
        .filter("_taken IS NULL")
        .select(rows.columns)
    )


def _find_skewed_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str], side: int, right_side: int
) -> DataFrame | None:
    """Return the keys that need multiple tiles, with the dimensions of each key's tile grid."""
    combined_df = left.select(*on, F.lit(True).alias("_left")).union(
        right.select(*on, F.lit(False))
    )
    return _materialize_keys(
        combined_df.groupBy(*on)
        .agg(
            F.ceil(F.count_if("_left") / side).alias("_tile_rows"),
            F.ceil(F.count_if(~F.col("_left")) / right_side).alias("_tile_columns"),
        )
        .filter("greatest(_tile_rows, _tile_columns) > 1")
    )


def tile(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_salt: Sequence[str],
    right_salt: Sequence[str],
    side: int = TILE_SIDE,
    right_side: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split each join key's left and right rows into tiles of about ``side`` by ``side`` rows.

    Both outputs include the ``TILE`` columns and are partitioned by key and tile. Each left-right
    pair with the same key shares exactly one tile, and rows with equal salt values are co-located.
    Only rows with skewed keys are replicated. Rows that also have values for the other side's salt
    columns are not replicated, and are co-located with the rows that share those values. Both
    inputs are read twice. ``right_side`` overrides the number of right rows per tile.
    """
    skewed_keys_df = _find_skewed_keys(left, right, on, side, right_side or side)

    def get_tile_indices(df: DataFrame, axis: str, salt_cols: Sequence[str]) -> Column:
        n_tiles = F.greatest(f"{axis}s", F.lit(1))
        all_tiles = F.sequence(F.lit(0), n_tiles - 1)
        if not set(salt_cols) <= set(df.columns):
            return all_tiles
        has_salt = reduce(or_, (F.col(name).isNotNull() for name in salt_cols))
        return F.when(
            has_salt, F.array(F.pmod(F.xxhash64(*salt_cols), n_tiles))
        ).otherwise(all_tiles)

    def partition_by_tile(df: DataFrame) -> DataFrame:
        # A literal zero would be constant-folded out of the join keys, causing a second shuffle.
        tiled_df = df.withColumns(dict.fromkeys(TILE, F.xxhash64(*on) % 1))
        if skewed_keys_df is not None:
            tiled_df = tiled_df.join(skewed_keys_df, list(on), "left")
            for axis, salt_cols in zip(TILE, (left_salt, right_salt)):
                tiled_df = tiled_df.withColumn(
                    axis, F.explode(get_tile_indices(df, axis, salt_cols))
                )
        n_partitions = get_shuffle_partitions(df.sparkSession)
        return tiled_df.select(*df.columns, *TILE).repartition(n_partitions, *on, *TILE)

    return partition_by_tile(left), partition_by_tile(right)


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], side: int = TILE_SIDE
) -> DataFrame:
    """Run a many-to-many inner join on deduplicated inputs, tiling skewed keys.

    Such a join can produce a very large output from a small input. AQE does not detect this skew
    because it considers only bytes read.
    """
    left, right = tile(left, right, on, left.columns, right.columns, side)
    return left.join(right, [*on, *TILE]).drop(*TILE)
