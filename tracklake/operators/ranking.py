"""Top-k selection and row numbering that never sort a whole table or group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.functions.vectors import array_literal
from tracklake.operators.joins import find_hot_keys, lookup
from tracklake.scratch import checkpoint

Order = Sequence[Column | str]

# Up to this rank Spark prunes each group inside the map tasks, before the shuffle.
MAX_PRUNED_RANK = 1000

# monotonically_increasing_id stores the row index within the partition in its low bits.
_ROW_INDEX_BITS = 33


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with a 1-based ``rank``.

    Each map task emits at most ``n`` rows per group, so a hot key does not skew the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row of each group with all of its columns."""
    return top_per_group(df, keys, order_by, 1).drop("rank")


def top_rows(df: DataFrame, order_by: Order, n: int, rank: str = "rank") -> DataFrame:
    """Return the first ``n`` rows overall, with a 1-based rank as the first column.

    Only those rows are moved to a single partition.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias(rank), "*")


def _range_partition(
    df: DataFrame, order_by: Order, condition: Column, id_col: str
) -> tuple[DataFrame, Column, Column]:
    """Return sorted rows with an ascending ``id_col``, plus partition index and offset expressions.

    The offset counts the rows matching ``condition`` in earlier partitions. Only per-partition
    counts are collected to the driver. The checkpoint fixes the range boundaries, which Spark
    would otherwise resample on every evaluation.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn(id_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(id_col, _ROW_INDEX_BITS).cast("int")
    partition_counts = dict(
        sorted_df.groupBy(partition_id).agg(F.count_if(condition)).collect()
    )
    preceding_counts = (
        partition_counts.get(index, 0)
        for index in range(max(partition_counts, default=0))
    )
    offsets = array_literal(
        list(accumulate(preceding_counts, initial=0)), "array<bigint>"
    )
    return sorted_df, partition_id, F.get(offsets, partition_id)


def number_rows(
    df: DataFrame, order_by: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers in ``order_by`` order using range partitioning."""
    sorted_df, _, offset = _range_partition(df, order_by, F.lit(True), output_col)
    return sorted_df.withColumn(
        output_col,
        start + offset + F.col(output_col).bitwiseAND((1 << _ROW_INDEX_BITS) - 1),
    )


def running_count(
    df: DataFrame, order_by: Order, condition: Column, output_col: str
) -> DataFrame:
    """Add an inclusive running count of the rows matching ``condition``, in ``order_by`` order."""
    sorted_df, partition_id, offset = _range_partition(
        df, order_by, condition, output_col
    )
    running_window = (
        Window.partitionBy(partition_id)
        .orderBy(output_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sorted_df.withColumn(
        output_col, offset + F.count_if(condition).over(running_window)
    )


def number_within(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Number each group's rows from 1. Unlike a window partition, a group may span many tasks."""
    numbered = number_rows(df, [*keys, *order_by], output_col)
    group_starts = numbered.groupBy(*keys).agg(F.min(output_col).alias("_first"))
    row_number = F.col(output_col) - F.col("_first") + 1
    joined = lookup(numbered, group_starts, keys, hot=find_hot_keys(numbered, keys))
    return joined.select(*df.columns, row_number.alias(output_col))
