"""Avoid name collisions between input columns and an operator's working columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stash_columns(df: DataFrame, **working_cols: Column | str) -> DataFrame:
    """Give the columns of ``df`` temporary names and append ``working_cols``."""
    stashed_names = (f"_carried_{i}" for i in range(len(df.columns)))
    return df.select("*", *working_cols.values()).toDF(*stashed_names, *working_cols)


def restore_columns(
    original_df: DataFrame, stashed_df: DataFrame, *result_cols: Column | str
) -> DataFrame:
    """Undo ``stash_columns`` and append ``result_cols``, dropping originals of the same name."""
    result_names = {name.lower() for name in stashed_df.select(*result_cols).columns}
    restored_cols = [
        F.col(f"_carried_{i}").alias(name)
        for i, name in enumerate(original_df.columns)
        if name.lower() not in result_names
    ]
    return stashed_df.select(*restored_cols, *result_cols)
