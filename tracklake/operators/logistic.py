"""Out-of-fold probabilities using logistic regression."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.concurrency import in_parallel
from tracklake.functions.vectors import VECTOR_ARRAY_TYPE, array_literal, dot_product

_MODEL_PARAMS = {"regParam": 1e-4, "tol": 1e-5, "maxIter": 50}


def cross_fitted_probability(
    df: DataFrame, n_dims: int, label_col: str, n_folds: int
) -> DataFrame:
    """Add ``score``, the out-of-fold probability that the boolean ``label_col`` is true.

    ``df`` must have ``features`` and a zero-based ``fold``, and is read repeatedly. If the training
    folds do not contain both classes, the score is their smoothed positive rate.
    """
    counts = {
        (fold, label): n
        for fold, label, n in df.groupBy("fold", label_col).count().collect()
    }
    examples_df = df.select(
        "fold",
        array_to_vector(F.col("features")).alias("features"),
        F.col(label_col).cast("double").alias("label"),
    )

    def fit_fold(held_out: int) -> list[float]:
        """Fit on all folds except ``held_out`` and return the coefficients, then the intercept."""
        n_negative, n_positive = (
            sum(
                counts.get((fold, label), 0)
                for fold in range(n_folds)
                if fold != held_out
            )
            for label in (False, True)
        )
        if not (n_negative and n_positive):
            return [0.0] * n_dims + [math.log((n_positive + 1) / (n_negative + 1))]
        model = LogisticRegression(**_MODEL_PARAMS).fit(
            examples_df.filter(F.col("fold") != held_out)
        )
        return [*model.coefficients.toArray().tolist(), model.intercept]

    models = array_literal(
        in_parallel(df.sparkSession, fit_fold, range(n_folds)), VECTOR_ARRAY_TYPE
    )
    log_odds = dot_product("features", "_model", n_dims) + F.col("_model")[n_dims]
    return (
        df.withColumn("_model", F.get(models, "fold"))
        .withColumn("score", 1 / (1 + F.exp(-log_odds)))
        .drop("_model")
    )
