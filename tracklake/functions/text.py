"""Column expressions for join and deduplication keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_key(text: Column | str) -> Column:
    """Normalize text by lowercasing it and trimming spaces. Tabs and accents are preserved."""
    return F.lower(F.trim(text))


def is_non_empty(col_name: str) -> Column:
    """Check that a string column is neither null nor empty. The result is never null."""
    return F.col(col_name).isNotNull() & (F.col(col_name) != "")


def row_hash(*columns: str) -> Column:
    """Compute a 128-bit hash to use in place of a wide row in shuffles or streaming state.

    The columns must not contain nulls.
    """
    halves = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), *columns)), 16, "0") for seed in range(2)
    )
    return F.unhex(F.concat(*halves))
