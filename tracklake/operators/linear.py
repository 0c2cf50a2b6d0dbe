"""Scaling, correlation, principal components and least squares.

Spark aggregates the rows into sufficient statistics whose size depends only on the vector
dimension. Only these are collected to the driver, where NumPy solves the resulting systems.
"""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.vectors import (
    VECTOR_TYPE,
    VECTOR_ARRAY_TYPE,
    array_literal,
    dot_product,
)


def _stddev_sql(column: str) -> str:
    """Build SQL for the sample standard deviation.

    It evaluates to null for a constant column, where rounding error could give a nonzero result.
    """
    return f"CASE WHEN min({column}) < max({column}) THEN stddev_samp({column}) END"


def standardized_vector(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a ``features`` vector of ``columns`` scaled to zero mean and unit variance over ``df``.

    Constant columns become 0.
    """
    stats_df = df.selectExpr(
        *(f"struct(avg({name}), {_stddev_sql(name)})" for name in columns)
    )
    scaled_exprs = [
        (
            f"({name} - double('{mean!r}')) / double('{stddev!r}')"
            if stddev
            else "double(0)"
        )
        for name, (mean, stddev) in zip(columns, stats_df.first())
    ]
    return F.expr(f"array({', '.join(scaled_exprs)})").alias("features")


def correlation(left_col: str, right_col: str) -> Column:
    """Return a Pearson correlation aggregate, which is null if either column is constant."""
    stddev_product = f"({_stddev_sql(left_col)}) * ({_stddev_sql(right_col)})"
    return F.expr(f"try_divide(covar_samp({left_col}, {right_col}), {stddev_product})")


def slope(y_col: str, x_col: str) -> Column:
    """Return a least-squares slope aggregate, which is null if ``x_col`` is constant."""
    return F.expr(
        f"try_divide(covar_samp({x_col}, {y_col}), pow({_stddev_sql(x_col)}, 2))"
    )


def _outer_product_sums(vector_col: str, n_dims: int) -> Column:
    """Sum each vector's outer product with itself and return the flattened upper triangle."""
    sums = (
        f"sum({vector_col}[{i}] * {vector_col}[{j}])"
        for i, j in zip(*np.triu_indices(n_dims))
    )
    return F.expr(f"array({', '.join(sums)})")


def _to_symmetric_matrix(triangle: list[float | None], n_dims: int) -> np.ndarray:
    upper = np.zeros((n_dims, n_dims))
    upper[np.triu_indices(n_dims)] = [value or 0.0 for value in triangle]
    return upper + np.triu(upper, 1).T


def correlation_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``correlation`` and ``n_rows`` for each pair of columns ``a < b``.

    The correlation is null if either column is constant. ``df`` is read twice so that values can be
    standardized first. Plain sums of products are then numerically accurate and much cheaper than a
    running covariance for each pair.
    """
    names = sorted(columns)
    pair_index = {
        pair: i for i, pair in enumerate(combinations_with_replacement(names, 2))
    }
    pairs = [
        {
            "a": a,
            "b": b,
            "ab": pair_index[a, b],
            "aa": pair_index[a, a],
            "bb": pair_index[b, b],
        }
        for a, b in combinations(names, 2)
    ]
    pair_type = "array<struct<a: string, b: string, ab: int, aa: int, bb: int>>"
    correlation_sql = "try_divide(sums[ab], sqrt(sums[aa] * sums[bb])) AS correlation"
    return (
        df.select(standardized_vector(df, names))
        .agg(
            F.count("*").alias("n_rows"),
            _outer_product_sums("features", len(names)).alias("sums"),
        )
        .select("*", F.inline(array_literal(pairs, pair_type)))
        .selectExpr("a", "b", "n_rows", correlation_sql)
    )


def with_principal_components(
    df: DataFrame, n_dims: int, output_cols: Sequence[str]
) -> DataFrame:
    """Project already centred ``features`` onto the top principal components as ``output_cols``.

    Each component's sign is chosen so that its largest-magnitude entry is positive.
    """
    scatter = _to_symmetric_matrix(
        df.agg(_outer_product_sums("features", n_dims)).first()[0], n_dims
    )
    for name, eigenvector in zip(
        output_cols, np.linalg.eigh(scatter).eigenvectors.T[::-1]
    ):
        component = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
        df = df.withColumn(name, array_literal(component.tolist(), VECTOR_TYPE))
        df = df.withColumn(name, dot_product("features", name, n_dims))
    return df


def cross_fitted_least_squares(
    df: DataFrame,
    n_dims: int,
    label_col: str,
    n_folds: int,
    prior: float,
    reg_param: float = 1.0,
) -> DataFrame:
    """Add ``predicted``, the out-of-fold ridge regression prediction of ``label_col``.

    ``df`` must have standardized ``features`` and a zero-based ``fold``. A single pass computes
    every fold's normal equations, and each model sums those of the other folds. A model with no
    training rows predicts ``prior``.
    """
    terms = F.concat(F.array(F.lit(1.0)), "features", F.array(F.col(label_col) - prior))
    df = df.withColumn("_terms", terms)
    moments = np.zeros((n_folds, n_dims + 2, n_dims + 2))
    for fold, sums in (
        df.groupBy("fold").agg(_outer_product_sums("_terms", n_dims + 2)).collect()
    ):
        moments[fold] = _to_symmetric_matrix(sums, n_dims + 2)
    penalty = np.diag([0.0] + [reg_param] * n_dims)
    models = []
    for fold in range(n_folds):
        train_moments = np.delete(moments, fold, axis=0).sum(axis=0)
        models.append(
            np.linalg.lstsq(train_moments[:-1, :-1] + penalty, train_moments[:-1, -1])[
                0
            ].tolist()
        )
    return (
        df.withColumn("_model", F.get(array_literal(models, VECTOR_ARRAY_TYPE), "fold"))
        .withColumn("predicted", prior + dot_product("_terms", "_model", n_dims + 1))
        .drop("_terms", "_model")
    )
