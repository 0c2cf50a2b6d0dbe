"""Mix sources to target weights with word-level precision, without splitting documents.

Each source is repeated for as many full epochs as fit its target. To fill the remainder, documents
are counted by exact length, a bounded knapsack decides how many of each length get an extra repeat,
and seeded sampling selects them. The length histogram stays small even for a large source:
``n`` words can span at most ``sqrt(2 n)`` distinct document lengths.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.functions.vectors import array_literal
from tracklake.llm.columns import restore_columns, stash_columns
from tracklake.llm.texts import Words, make_text_udf
from tracklake.operators.joins import lookup
from tracklake.operators.ranking import number_rows
from tracklake.scratch import checkpoint
from tracklake.session import get_shuffle_partitions

# Approximate budget reserved for the knapsack. The rest is sampled proportionally across lengths.
_RESERVED_BUDGET = 1 << 16


def count_words(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning zero for null."""
    return make_text_udf(lambda texts: pa.array(Words.of(texts).counts), "bigint")(text)


def closest_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return per-length counts, bounded by ``counts``, whose total length is closest to ``budget``.

    Ties favour the smaller total. Counts are split into bundles of 1, 2, 4, etc., tried in random
    order. The DP table records the bundle that first reached each sum, for backtracking.
    """
    bundles = [
        (length_idx, min(1 << bit, count - (1 << bit) + 1))
        for length_idx, count in enumerate(counts.tolist())
        for bit in range(count.bit_length())
    ]
    reachable = np.zeros(2 * budget + 1, bool)
    backpointers = np.zeros(2 * budget + 1, np.int32)
    reachable[0] = True
    for bundle_idx in rng.permutation(len(bundles)):
        length_idx, count = bundles[bundle_idx]
        if reachable[budget]:
            break
        if 0 < (step := lengths[length_idx] * count) < len(reachable):
            new_sums = np.flatnonzero(reachable[:-step] & ~reachable[step:]) + step
            reachable[new_sums], backpointers[new_sums] = True, bundle_idx
    sums = np.flatnonzero(reachable)
    selected_counts = np.zeros_like(counts)
    remaining = sums[np.abs(sums - budget).argmin()]
    while remaining:
        length_idx, count = bundles[backpointers[remaining]]
        selected_counts[length_idx] += count
        remaining -= lengths[length_idx] * count
    return selected_counts


def sample_to_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return per-length sample counts that meet ``budget``. ``lengths`` must be ascending.

    Systematic sampling first takes the same fraction of each length, preserving the source's length
    distribution. Its error is below the maximum length, and the knapsack fills the remainder.
    """
    fraction = max(budget - _RESERVED_BUDGET - 2 * lengths[-1], 0) / max(
        lengths @ counts, 1
    )
    base_counts = np.diff(
        np.floor(fraction * counts.cumsum() + rng.random()).astype(np.int64), prepend=0
    )
    return base_counts + closest_subset_sum(
        lengths, counts - base_counts, budget - lengths @ base_counts, rng
    )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``weights``, round-robin by name with nulls last."""
    sources = checkpoint(docs.select("source").distinct())
    ranked = number_rows(sources, [F.asc_nulls_last("source")], "place", start=0)
    weight_idx = (F.col("place") % len(weights)).cast("int")
    weight = F.get(array_literal(list(weights), "array<double>"), weight_idx)
    return ranked.select("source", weight.alias("weight"))


def _with_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Allocate the budget by weight, iteratively redistributing any excess from capped sources."""
    weight = F.col("weight")
    capacity = max_repeats * F.col("source_size")
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * size_per_weight > capacity
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * share
            - F.sum(F.when(is_capped, capacity).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(weight * size_per_weight, capacity)
            )
        size_per_weight = remaining_budget / uncapped_weight
        prev_n_capped = n_capped


def _compute_quotas(histogram: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Compute the full ``epochs`` and the ``quota`` of extra documents per source and length."""

    def plan_source(bins: pa.Table) -> pa.Table:
        bins = bins.sort_by("size")
        budget = math.floor(bins["target"][0].as_py() + 0.5)
        epochs, remainder = divmod(budget, max(bins["source_size"][0].as_py(), 1))
        sizes = bins["size"].to_numpy()
        counts = bins["count"].to_numpy()
        quota = sample_to_budget(
            sizes, counts, remainder, np.random.default_rng([seed, budget])
        )
        bins = bins.append_column("epochs", pa.repeat(epochs, len(bins)))
        return bins.append_column("quota", pa.array(quota))

    joined = lookup(histogram, sources, ["source"])
    schema = joined.selectExpr("*", "count AS epochs", "count AS quota").schema
    return (
        joined.groupBy("source")
        .applyInArrow(plan_source, schema)
        .drop("count", "weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each document (``doc_id``, ``source``, ``text``) appears in a mix.

    The budget, ``share`` times the corpus size, is split by ``weights`` (``source``, ``weight``).
    No document appears more than ``max_repeats`` times. ``size`` defaults to the word count, but
    can be a column such as a token count. Adds ``size``, ``source_size``, the source's ``target``,
    ``taken`` and ``repeats``. The result is deterministic for the same rows and ``seed``.

    Null is a valid source, sources without a weight get no budget, and null or negative sizes count
    as zero. Duplicate rows are treated as separate documents and may get different repeat counts.
    """
    # Each lane is a range bucket of the sampling hash, spreading a (source, size) group over tasks.
    group_cols = ["source", "size"]
    n_buckets = get_shuffle_partitions(docs.sparkSession)
    sized_docs = stash_columns(
        docs,
        source=F.struct("source"),
        size=(
            count_words("text")
            if size is None
            else F.greatest(size.cast("bigint"), F.lit(0))
        ),
        draw=F.xxhash64(F.lit(seed), "doc_id", "text"),
    ).withColumn("lane", F.shiftright(F.shiftright("draw", 32) * n_buckets, 32))
    counts = checkpoint(sized_docs.groupBy(*group_cols, "lane").count())

    source_weights = weights.groupBy(F.struct("source").alias("source")).max("weight")
    sources = checkpoint(
        counts.groupBy("source")
        .agg(F.sum(F.col("size") * F.col("count")).alias("source_size"))
        .join(source_weights.toDF("source", "weight"), "source", "left")
        .withColumn("weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0)))
    )
    histogram = counts.groupBy(*group_cols).agg(F.sum("count").alias("count"))
    quotas = _compute_quotas(
        histogram, _with_targets(sources, share, max_repeats), seed
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("lane")
    ) - F.col("count")
    quotas = counts.join(quotas, group_cols).withColumn(
        "quota", F.col("quota") - bucket_offset
    )

    rank = F.row_number().over(Window.partitionBy(*group_cols, "lane").orderBy("draw"))
    repeats = F.col("epochs") + (rank <= F.col("quota")).cast("int")
    mix_plan = sized_docs.join(checkpoint(quotas), [*group_cols, "lane"]).withColumn(
        "repeats", repeats
    )
    sampled_size = (F.col("size") * F.col("repeats")).alias("taken")
    return restore_columns(
        docs, mix_plan, "size", "source_size", "target", sampled_size, "repeats"
    )


def materialize_mix(mix_plan: DataFrame) -> DataFrame:
    """Explode each ``plan_mix`` row into ``repeats`` rows, numbered by a 1-based ``epoch``."""
    rows = stash_columns(mix_plan, repeats="repeats").filter("repeats > 0")
    rows = rows.withColumn("epoch", F.explode(F.sequence(F.lit(1), "repeats")))
    return restore_columns(mix_plan, rows, "epoch")
