"""Operations on feature vectors stored as arrays of doubles.

Sums are unrolled so that they remain eligible for whole-stage code generation.
"""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracklake.schemas import FEATURE_COLUMNS

FEATURE_INDICES = range(len(FEATURE_COLUMNS))
VECTOR_TYPE = "array<double>"
VECTOR_ARRAY_TYPE = "array<array<double>>"


def array_literal(values: list, data_type: str) -> Column:
    """Convert a possibly nested list to a single literal of SQL type ``data_type``."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def feature_vector() -> Column:
    """Assemble the unscaled audio features into a ``features`` array column."""
    return F.array(*FEATURE_COLUMNS).cast(VECTOR_TYPE).alias("features")


def _squared_distance_sql(left_col: str, right_col: str) -> str:
    return " + ".join(
        f"pow({left_col}[{i}] - {right_col}[{i}], 2)" for i in FEATURE_INDICES
    )


def squared_distance(left_col: str, right_col: str) -> Column:
    """Compute the squared Euclidean distance between two vector columns."""
    return F.expr(_squared_distance_sql(left_col, right_col))


def squared_distances(vector_col: str, candidates_col: str) -> Column:
    """Compute the squared distance from a vector to each vector in an array column."""
    return F.expr(
        f"transform({candidates_col}, other -> {_squared_distance_sql(vector_col, 'other')})"
    )


def dot_product(
    vector_col: str, weights_col: str, n_dims: int = len(FEATURE_INDICES)
) -> Column:
    """Compute the dot product of two vector columns."""
    return F.expr(
        " + ".join(f"{vector_col}[{i}] * {weights_col}[{i}]" for i in range(n_dims))
    )


def mean_vector(vector_col: str, weight: str = "1") -> Column:
    """Compute the mean vector, weighted by the SQL expression ``weight``.

    The result is null unless the total weight is positive.
    """
    means = ", ".join(
        f"sum({vector_col}[{i}] * ({weight})) / sum({weight})" for i in FEATURE_INDICES
    )
    return F.expr(f"CASE WHEN sum({weight}) > 0 THEN array({means}) END")
