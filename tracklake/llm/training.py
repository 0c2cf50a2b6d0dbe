"""Shared classifier training utilities: bounded sampling of labelled texts and an optimiser."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.session import get_shuffle_partitions


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents as ``text``, ``label`` and a sampling hash ``draw``.

    ``labels`` has ``doc_id`` and ``label``; labels other than 0 and 1 are ignored. Rows are
    deduplicated by id, keeping the maximum label and the minimum text. The sample is taken from
    the labels and broadcast, so only the sampled texts are shuffled.
    """
    sampled_labels = (
        labels.select("doc_id", F.col("label").try_cast("int"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "label")
        .agg(F.min("text").alias("text"))
        .repartition(get_shuffle_partitions(docs.sparkSession), "draw")
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def prior_logit(labels: np.ndarray) -> float:
    """Return the smoothed log odds of label 1, or zero if there are no labels."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def descend(
    weights: Sequence[np.ndarray],
    compute_gradients: Callable[[], Sequence[np.ndarray]],
    n_steps: int,
    learning_rate: float,
    apply_constraints: Callable[[], object] = lambda: None,
) -> None:
    """Optimise ``weights`` in place with Adam, decaying the learning rate linearly to zero."""
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in weights]
    for step in range(1, n_steps + 1):
        step_size = (
            learning_rate
            * (1 - step / n_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, (mean, mean_sq) in zip(
            weights, compute_gradients(), moments, strict=True
        ):
            mean += 0.1 * (grad - mean)
            mean_sq += 0.01 * (grad * grad - mean_sq)
            param -= step_size * mean / (np.sqrt(mean_sq) + 1e-8)
        apply_constraints()
