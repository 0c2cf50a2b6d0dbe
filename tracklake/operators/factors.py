"""Top-n recommendations from implicit feedback using matrix factorisation."""

from collections.abc import Iterator
from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.operators.joins import find_hot_keys, lookup
from tracklake.operators.neighbours import NeighbourIndex
from tracklake.operators.ranking import number_rows, top_per_group
from tracklake.scratch import checkpoint
from tracklake.session import get_shuffle_partitions

RANK = 8
CONFIDENCE = 5.0
PENALTY = 0.1
ITERATIONS = 8
SEED = 42
# Search the top LONGEST vectors by norm first, then multiply that count by WIDENING each round.
LONGEST, WIDENING = 4096, 32
_ROUNDING_MARGIN = 1e-9


def factorise(held: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and return the owner and item factors, each with ``features`` and ``norm``."""
    code_dfs, encoded_df = {}, held
    for key_col in ("owner", "id"):
        code_dfs[key_col] = number_rows(
            held.select(key_col).distinct(), [key_col], f"{key_col}_code"
        )
        encoded_df = lookup(
            encoded_df, code_dfs[key_col], [key_col], hot=find_hot_keys(held, [key_col])
        )
    n_blocks = get_shuffle_partitions(held.sparkSession)
    model = ALS(
        userCol="owner_code",
        itemCol="id_code",
        implicitPrefs=True,
        rank=RANK,
        alpha=CONFIDENCE,
        regParam=PENALTY,
        maxIter=ITERATIONS,
        numUserBlocks=n_blocks,
        numItemBlocks=n_blocks,
        seed=SEED,
    ).fit(checkpoint(encoded_df.selectExpr("owner_code", "id_code", "1F AS rating")))

    def decode_factors(factors_df: DataFrame, key_col: str) -> DataFrame:
        factors_df = factors_df.selectExpr(
            f"id AS {key_col}_code", "CAST(features AS array<double>)"
        )
        norm_sql = (
            "sqrt(aggregate(features, 1e-300, (total, x) -> total + x * x)) AS norm"
        )
        joined_df = factors_df.join(code_dfs[key_col], f"{key_col}_code")
        return checkpoint(joined_df.selectExpr(key_col, "features", norm_sql))

    return decode_factors(model.userFactors, "owner"), decode_factors(
        model.itemFactors, "id"
    )


def _search_by_descending_norm(
    queries_df: DataFrame, points_df: DataFrame, held: DataFrame, n: int
) -> Iterator[DataFrame]:
    """Yield each owner's ``n`` nearest points on the sphere, in batches with disjoint owners.

    ``length`` is a point's norm excluding the last coordinate, which is zero for all anchors. Most
    points have a small length and are too far from every anchor to be pruned by cell boundaries.
    They are pruned by length instead: an owner is searched again with more candidates only if a
    point with a smaller length could enter its top ``n``.
    """
    lengths_df = number_rows(points_df.select("length"), [F.desc("length")], "place")
    query_norm = F.expr("sqrt(aggregate(anchors[0], 0D, (total, x) -> total + x * x))")
    n_candidates, excluded_df = LONGEST, held
    while cutoff := lengths_df.filter(F.col("place") == n_candidates).first():
        index = NeighbourIndex(points_df.filter(F.col("length") >= cutoff.length))
        neighbours_df = checkpoint(index.search(queries_df, excluded_df, n))
        nth_dist_df = neighbours_df.filter(F.col("rank") == n).select("owner", "dist")
        min_remaining_dist = (
            1 + query_norm * (query_norm - 2 * cutoff.length) - _ROUNDING_MARGIN
        )
        is_pending = F.col("dist").isNull() | (F.col("dist") >= min_remaining_dist)
        queries_df = checkpoint(
            queries_df.join(nth_dist_df, "owner", "left")
            .filter(is_pending)
            .drop("dist")
        )
        if queries_df.isEmpty():
            yield neighbours_df
            return
        yield neighbours_df.join(queries_df, "owner", "anti")
        n_candidates = n_candidates * WIDENING
        excluded_df = lookup(held, queries_df, ["owner"], "semi")
    yield NeighbourIndex(points_df).search(queries_df, excluded_df, n)


def top_inner_products(
    owners_df: DataFrame, items: DataFrame, held: DataFrame, n: int
) -> DataFrame:
    """Return the top ``n`` items by ``score`` for each ``owner``, excluding pairs in ``held``.

    The score is the inner product of the owner and item vectors. An extra coordinate maps all items
    onto a sphere, where maximising the inner product is equivalent to minimising distance (Bachrach
    et al., "Speeding Up the Xbox Recommender System"). A nearest-neighbour search then finds the
    exact top ``n`` without scoring every pair.
    """
    radius = F.lit(items.agg(F.max("norm")).first()[0])

    def project_to_sphere(scale: Column) -> Column:
        extra_coordinate = F.sqrt(1 - (F.col("norm") / scale) ** 2)
        return F.array_append(
            F.transform("features", lambda x: x / scale), extra_coordinate
        )

    scaled_norm = (F.col("norm") / radius).alias("length")
    points_df = items.select(
        "id", project_to_sphere(radius).alias("features"), scaled_norm
    )
    queries_df = owners_df.select(
        "owner", F.array(project_to_sphere(F.col("norm"))).alias("anchors")
    )
    neighbours_df = reduce(
        DataFrame.unionByName,
        _search_by_descending_norm(queries_df, points_df, held, n),
    )
    joined_df = neighbours_df.join(owners_df.select("owner", "norm"), "owner")
    scored_df = joined_df.withColumn(
        "score", (1 - F.col("dist") / 2) * F.col("norm") * radius
    )
    top_df = top_per_group(scored_df, ["owner"], [F.desc("score"), "id"], n)
    return top_df.select("owner", "rank", "id", "score")


def recommend_items(held: DataFrame, n: int) -> DataFrame:
    """Fit a model on the interactions in ``held`` and return its ``top_inner_products``.

    ``held`` must contain distinct (``owner``, ``id``) rows and is read repeatedly. Training uses
    every row and does not generate item pairs per owner.
    """
    if held.isEmpty():
        return held.selectExpr("owner", "1 AS rank", "id", "0D AS score")
    return top_inner_products(*factorise(held), held, n)
