"""Exact set-similarity self-joins using prefix filtering.

Given a global element order, two sets that share ``t`` elements still share at least one after
each drops its last ``t - 1`` (Chaudhuri et al., "A Primitive Operator for Similarity Joins in
Data Cleaning"). Sorting the most frequent elements last keeps them out of candidate generation;
they are only checked for candidate pairs generated from rarer elements.

The input is always a DataFrame of distinct ``set_id`` and ``element`` rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.operators.joins import find_hot_keys, lookup, tiled_join
from tracklake.operators.ranking import number_rows, number_within, top_per_group
from tracklake.scratch import checkpoint

HUB_FREQUENCY = 2000
_SET_COLUMNS = ["code", "size", "hubs"]
_SHARED_HUBS_SQL = "aggregate(zip_with(hubs_a, hubs_b, (a, b) -> bit_count(a & b)), 0, (n, m) -> n + m)"

# Prevents floating-point error from pushing a product such as 0.1 * 30 up to the next integer.
_TOLERANCE = 1e-9


def _suffix_columns(
    df: DataFrame, suffix: str, join_key: str | None = None
) -> DataFrame:
    """Suffix every column except ``join_key`` to prepare one side of a self-join."""
    return df.toDF(
        *(name if name == join_key else f"{name}_{suffix}" for name in df.columns)
    )


def _with_frequency(members: DataFrame) -> DataFrame:
    frequencies = members.groupBy("element").agg(F.count("*").alias("frequency"))
    return lookup(members, frequencies, ["element"])


def _fingerprints(
    members: DataFrame, key_col: str = "set_id", value_col: str = "element"
) -> DataFrame:
    """Return each key's ``size`` and an order-independent 128-bit ``content`` hash of its values."""
    hash_halves = [F.bit_xor(F.xxhash64(F.lit(seed), value_col)) for seed in range(2)]
    return members.groupBy(key_col).agg(
        F.count("*").alias("size"), F.array(F.count("*"), *hash_halves).alias("content")
    )


def _compress_elements(members: DataFrame, hub_frequency: int) -> DataFrame:
    """Return each representative ``element`` with its ``frequency`` and ``weight``.

    Elements that occur in exactly the same sets are collapsed into two representatives, weighted
    by how many elements they represent. With only one, sets that share nothing else would not be
    paired. Hubs cost just one bit each, so they are not collapsed.
    """
    hub_element = F.when(F.col("size") > hub_frequency, F.col("element"))
    representatives_sql = (
        "stack(2, least, 1L, greatest, copies - 1) AS (element, weight)"
    )
    return (
        _fingerprints(members.filter("element IS NOT NULL"), "element", "set_id")
        .groupBy("content", "size", hub_element)
        .agg(
            F.min("element").alias("least"),
            F.max("element").alias("greatest"),
            F.count("*").alias("copies"),
        )
        .selectExpr("size AS frequency", representatives_sql)
        .filter("weight > 0")
    )


def _sets_with_hubs(members: DataFrame, n_hubs: int) -> DataFrame:
    """Return each set's ``size``, ``last`` element, ``n_hubs`` and ``hubs`` bitmask (64-bit words)."""
    mask_words = members.groupBy(
        "set_id", F.expr("int(coalesce(hub DIV 64, -1)) AS word")
    ).agg(
        F.sum("weight").alias("size"),
        F.count("hub").alias("n_hubs"),
        F.expr("bit_or(shiftleft(1L, int(hub % 64))) AS bits"),
        F.max(F.struct("frequency", "element")).alias("last"),
    )
    sets = mask_words.groupBy("set_id").agg(
        F.sum("size").alias("size"),
        F.sum("n_hubs").alias("n_hubs"),
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("hubs"),
        F.max("last").alias("last"),
    )
    dense_mask_sql = (
        f"transform(sequence(0, {n_hubs // 64}), word -> coalesce(hubs[word], 0L))"
    )
    return sets.withColumn("hubs", F.expr(dense_mask_sql))


def _find_non_hub_pairs(members: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    """Find pairs, in both directions, that share at least two elements, including a non-hub.

    Each set's prefix excludes its hubs and its last element. Shared hubs are counted from the
    bitmasks before the shuffle, so a pair only carries the ``passthrough_cols`` of its sets. Of
    the two last elements, only the earlier one (that of ``a``) can be in both sets, so a single
    lookup completes the count.
    """
    non_hub_members = members.filter("hub IS NULL")
    prefixes = non_hub_members.filter("element <> last.element").select(
        "element", *passthrough_cols, "n_hubs", "hubs", "last", "weight"
    )
    cols_a, cols_b = ([f"{name}_{side}" for name in passthrough_cols] for side in "ab")
    candidates = (
        tiled_join(
            _suffix_columns(prefixes, "a", "element"),
            _suffix_columns(prefixes, "b", "element"),
            ["element"],
        )
        .filter("last_a < last_b OR last_a = last_b AND code_a < code_b")
        .withColumn("shared_hubs", F.expr(f"if(n_hubs_a = 0, 0, {_SHARED_HUBS_SQL})"))
        .groupBy(F.col("last_a.element").alias("element"), *cols_a, *cols_b)
        .agg((F.sum("weight_a") + F.max("shared_hubs")).alias("count"))
    )
    weights_b = non_hub_members.selectExpr(
        "code AS code_b", "element", "weight AS held"
    )
    both_directions = F.stack(F.lit(2), *cols_a, *cols_b, *cols_b, *cols_a).alias(
        *cols_a, *cols_b
    )
    return (
        lookup(candidates, weights_b, ["code_b", "element"], "left")
        .withColumn("n_shared", F.expr("count + coalesce(held, 0)"))
        .filter("n_shared >= 2")
        .select(both_directions, "n_shared")
    )


def _top_partners_by_hubs(
    members: DataFrame, sets: DataFrame, n: int, tiebreakers: list[str]
) -> DataFrame:
    """Return each set's top partners for every shared-hub count of two or more.

    Sets with the same hub bitmask are interchangeable here, so each bitmask is matched once and
    only its top-ranked sets are candidates. ``n + 1`` are kept because a set may match itself.
    """
    top_sets = top_per_group(
        _suffix_columns(sets, "b"), ["hubs_b"], tiebreakers, n + 1
    ).drop("rank")
    hub_members = members.filter("hub IS NOT NULL").selectExpr("code AS code_b", "hub")
    candidates = checkpoint(top_sets.join(hub_members, "code_b"))
    overlap_counts = (
        tiled_join(
            candidates.selectExpr("hubs_b AS hubs_a", "hub").distinct(),
            candidates,
            ["hub"],
        )
        .groupBy("hubs_a", "code_b", "size_b")
        .agg(F.count("*").alias("n_shared"))
        .filter("n_shared >= 2")
    )
    top_partners = top_per_group(
        overlap_counts, ["hubs_a", "n_shared"], tiebreakers, n + 1
    ).drop("rank")
    return (
        lookup(_suffix_columns(sets, "a"), top_partners, ["hubs_a"])
        .filter("code_a <> code_b")
        .drop("hubs_a")
    )


def top_overlapping_sets(
    members: DataFrame,
    n: int,
    score: Column | None = None,
    hub_frequency: int = HUB_FREQUENCY,
) -> DataFrame:
    """For each ``set_id_a``, return the top ``n`` sets ``set_id_b`` sharing at least two elements.

    ``rank`` is based on ``n_shared``, or on a custom ``score`` that must increase with
    ``n_shared``, decrease with ``size_b`` and may use ``size_a``. Ties go to the lowest id. Hubs
    (elements in more than ``hub_frequency`` sets) do not generate pairs directly, and any number
    of elements that occur in the same sets generate each pair at most twice. ``members`` is read
    multiple times.
    """
    members = checkpoint(
        lookup(members, _compress_elements(members, hub_frequency), ["element"])
    )
    frequent_elements = (
        members.filter(F.col("frequency") > hub_frequency).select("element").distinct()
    )
    hubs = number_rows(frequent_elements, ["element"], "hub", start=0)
    members = lookup(members, hubs, ["element"], "left")
    sets = _sets_with_hubs(members, hubs.count())
    # Pairs far outnumber sets, so shuffle them with integer surrogate keys that preserve id order.
    sets = number_rows(sets.filter("size > 1"), ["set_id"], "code")
    members = checkpoint(
        lookup(members.filter("frequency > 1"), sets, ["set_id"]).drop("set_id")
    )

    # Shuffle sizes only if a score may need them. They are rejoined to the top pairs with the ids.
    passthrough_cols = ["code"] if score is None else ["size", "code"]
    pairs = _find_non_hub_pairs(members, passthrough_cols)
    multi_hub_sets = sets.filter("n_hubs > 1").select(_SET_COLUMNS)
    if not multi_hub_sets.isEmpty():
        tiebreakers = ["code_b"] if score is None else ["size_b", "code_b"]
        pairs = (
            pairs.unionByName(
                _top_partners_by_hubs(members, multi_hub_sets, n, tiebreakers).select(
                    pairs.columns
                )
            )
            .groupBy(pairs.drop("n_shared").columns)
            .agg(F.max("n_shared").alias("n_shared"))
        )

    score_expr = F.col("n_shared") if score is None else score
    top_pairs = top_per_group(pairs, ["code_a"], [score_expr.desc(), "code_b"], n).drop(
        "size_a", "size_b"
    )
    id_mapping = sets.select("code", "set_id", "size")
    pairs_with_ids = lookup(
        top_pairs.join(_suffix_columns(id_mapping, "a"), "code_a"),
        _suffix_columns(id_mapping, "b"),
        ["code_b"],
    )
    return pairs_with_ids.select(
        "set_id_a", "rank", "set_id_b", "size_a", "n_shared", score_expr.alias("score")
    )


def _generate_candidate_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Return pairs that pass the prefix, length and positional filters, the smaller set as ``a``.

    The filters are from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection".
    """
    shared_members = _with_frequency(members).filter("frequency > 1")
    prefixes = checkpoint(
        number_within(
            shared_members, ["set_id"], [F.desc("frequency"), "element"], "remaining"
        )
        .filter(F.col("remaining") >= threshold * F.col("size") - _TOLERANCE)
        .drop("frequency")
    )
    overlap_ratio = threshold / (1 + threshold)
    min_overlap = overlap_ratio * (F.col("size_a") + F.col("size_b")) - _TOLERANCE
    index_prefixes = prefixes.filter(
        F.col("remaining") >= 2 * overlap_ratio * F.col("size") - _TOLERANCE
    )
    max_overlap = F.count("*") - 1 + F.min(F.least("remaining_a", "remaining_b"))
    return (
        tiled_join(
            _suffix_columns(index_prefixes, "a", "element"),
            _suffix_columns(prefixes, "b", "element"),
            ["element"],
        )
        .filter("size_a < size_b OR size_a = size_b AND set_id_a < set_id_b")
        .filter(F.col("size_a") >= min_overlap)
        .groupBy("set_id_a", "set_id_b", "size_a", "size_b")
        .agg(max_overlap.alias("attainable"))
        .filter(F.col("attainable") >= min_overlap)
        .drop("attainable")
    )


def _verify_candidate_pairs(
    candidates: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    members = members.select("set_id", "element")
    hot_keys = find_hot_keys(members, ["set_id"])
    candidate_elements = lookup(
        _suffix_columns(members, "a", "element"), candidates, ["set_id_a"], hot=hot_keys
    )
    return (
        candidate_elements.join(
            _suffix_columns(members, "b", "element"), ["set_id_b", "element"]
        )
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("n_shared"))
        .withColumn("jaccard", F.expr("n_shared / (size_a + size_b - n_shared)"))
        .filter(F.col("jaccard") >= threshold)
    )


def find_similar_sets(members: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs ``set_id_a < set_id_b`` with ``jaccard`` similarity of at least ``threshold``.

    Identical sets are deduplicated before the search and expanded again at the end. No set is
    collected into a single row. ``members`` is read multiple times.
    """
    sets = _fingerprints(members)
    representatives = sets.groupBy("content").agg(F.min("set_id").alias("original"))
    sets = checkpoint(lookup(sets, representatives, ["content"]).drop("content"))
    distinct_sets = sets.filter("set_id = original").select("set_id", "size")
    hot_keys = find_hot_keys(sets, ["set_id"], weight="size")
    members = checkpoint(lookup(members, distinct_sets, ["set_id"], hot=hot_keys))
    matches = (
        _verify_candidate_pairs(
            _generate_candidate_pairs(members, threshold), members, threshold
        )
        .selectExpr(
            "set_id_a AS original_a", "set_id_b AS original_b", "n_shared", "jaccard"
        )
        .union(distinct_sets.select("set_id", "set_id", "size", F.lit(1.0)))
    )
    id_mapping = sets.select("original", "set_id")
    expanded_a = checkpoint(
        lookup(_suffix_columns(id_mapping, "a"), matches, ["original_a"])
    )
    return (
        tiled_join(expanded_a, _suffix_columns(id_mapping, "b"), ["original_b"])
        .filter("original_a <> original_b OR set_id_a < set_id_b")
        .select(
            F.least("set_id_a", "set_id_b").alias("set_id_a"),
            F.greatest("set_id_a", "set_id_b").alias("set_id_b"),
            "n_shared",
            "jaccard",
        )
    )
