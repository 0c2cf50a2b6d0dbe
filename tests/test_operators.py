"""Test the operators against brute-force results on skewed, multi-partition data."""

import random
from itertools import combinations, groupby, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparison import assert_same_rows
from tracklake.operators import (
    boxes,
    cells,
    factors,
    graphs,
    joins,
    kmeans,
    neighbours,
    overlap,
    ranking,
    snapshots,
)
from tracklake.operators.edits import edit_distance_join
from tracklake.operators.neighbours import NeighbourIndex
from tracklake.operators.two_means import two_means_per_owner
from tracklake.plans import libraries
from tracklake.schemas import DURATION_INDEX

pytestmark = pytest.mark.usefixtures("scattered")


def table(spark, rows, column_names: str):
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), column_names.split())
    )


def final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_row_numbering_spans_partitions(spark):
    df = spark.range(3000, numPartitions=5).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 50) AS grp"
    )
    global_df = ranking.number_rows(df, [F.desc("id")], "place", start=7)
    assert sorted(global_df["id", "place"].collect()) == [
        (n, 3006 - n) for n in range(3000)
    ]
    per_group_df = ranking.number_within(df, ["grp"], [F.desc("id")], "place")
    expected_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY grp ORDER BY id DESC)"
    )
    assert_same_rows(per_group_df.collect(), expected_df.collect())


def test_top_per_group_prunes_before_the_shuffle(spark):
    df = spark.range(3000, numPartitions=5).selectExpr("id", "id % 2 AS grp")
    top_df = ranking.top_per_group(df, ["grp"], [F.desc("id")], 2)
    assert "Partial" in final_plan(top_df).partition("Exchange")[2]
    assert sorted(top_df.collect()) == [
        (2996, 0, 2),
        (2997, 1, 2),
        (2998, 0, 1),
        (2999, 1, 1),
    ]


def test_lookup_triggers_aqe_skew_join_where_plain_join_does_not(spark, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    range_df = spark.range(30_000, numPartitions=8)
    df = range_df.selectExpr("if(id % 3 = 0, 0, id) AS k", "md5(hex(id)) AS v")
    counts_df = df.groupBy("k").count()
    plain_join_df = df.join(counts_df, "k")
    skew_join_df = joins.lookup(df, counts_df, ["k"])
    assert "skew=true" not in final_plan(plain_join_df)
    assert "skew=true" in final_plan(skew_join_df)
    assert sorted(skew_join_df.collect()) == sorted(plain_join_df.collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_distributes_duplicate_rows_and_preserves_join_result(spark, how):
    key_expr = "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS k"
    df = spark.range(8000, numPartitions=8).selectExpr(key_expr)
    lookup_df = spark.range(0, 8000, 3).selectExpr("id AS k", "id AS v")
    salted_df = joins.lookup(
        df, lookup_df, ["k"], how, joins.find_hot_keys(df, ["k"], rows_per_slice=100)
    )
    assert_same_rows(salted_df.collect(), df.join(lookup_df, "k", how).collect())
    partition_counts_df = salted_df.groupBy("k", F.spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] <= 1000


def test_tiled_join_distributes_key_skewed_on_both_sides(spark):
    left, right = (
        spark.range(600).selectExpr("if(id % 3 = 0, 0, id) k", f"id {n}") for n in "ab"
    )
    tiled_df = joins.tiled_join(left, right, ["k"], side=20)
    assert sorted(tiled_df.collect()) == sorted(left.join(right, "k").collect())
    partition_sizes = [
        size for _, size in tiled_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize("side", [20, 1000])
def test_tiled_join_shuffles_each_side_once(spark, side):
    left, right = (
        spark.range(600).selectExpr("id % 9 AS k", f"id AS {name}") for name in "ab"
    )
    plan = final_plan(joins.tiled_join(left, right.filter("b > 5"), ["k"], side))
    assert plan.count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize("block", [1, 5, 1000])
def test_membership_periods_are_not_split_at_block_boundaries(
    spark, monkeypatch, block
):
    """Member 0 is present in alternate snapshots, and member 5 is present in all of them."""
    monkeypatch.setattr(snapshots, "SNAPSHOTS_PER_BLOCK", block)
    rng = random.Random(5)
    times = range(41)
    rows = []
    expected = []
    for owner, member in product(range(3), range(6)):
        present_at = {
            at for at in times if (rng.random() < member / 5 if member else at % 2)
        }
        rows += [(owner, at, member) for at in present_at] * 2
        for run in (
            list(run)
            for present, run in groupby(times, present_at.__contains__)
            if present
        ):
            end = run[-1] + 1 if run[-1] + 1 in times else None
            expected.append((owner, member, run[0], end, len(run)))
    column_args = ["owner"], "at", "member"
    snapshots_df = table(spark, product(range(3), times), "owner at")
    changes_df = snapshots.membership_changes(
        snapshots_df, table(spark, rows, "owner at member"), *column_args
    )
    assert_same_rows(
        snapshots.membership_periods(changes_df, *column_args).collect(), expected
    )


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    nodes = list(range(3000))
    random.Random(1).shuffle(nodes)
    edges = [
        *pairwise(nodes[:1500]),
        *((nodes[1500], leaf) for leaf in nodes[1500:2500]),
    ]
    graph = table(spark, zip(nodes), "node"), table(spark, edges, "a b")
    expected = brute_force.connected_components(nodes, [nodes[:1500], nodes[1500:2500]])
    assert_same_rows(graphs.connected_components(*graph).collect(), expected)


def test_page_rank_with_salted_hub_node(spark):
    edges = [(0, leaf, leaf % 3 + 1) for leaf in range(1, 60)] + [
        (1, 2, 5),
        (70, 71, 1),
    ]
    ranks_df = graphs.page_rank(table(spark, edges, "a b weight"), 6, 0.85, hub_slice=7)
    assert_same_rows(ranks_df.collect(), brute_force.page_rank(edges, 6))


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_edit_distance_join_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)

    def make_random_word() -> str:
        return "".join(rng.choices("abé🎵", k=rng.randrange(9)))

    probes, targets = (
        {(rng.choice("xy"), make_random_word()) for _ in range(250)} for _ in range(2)
    )
    expected = [
        (scope, probe, target, edits)
        for (scope, probe), (other_scope, target) in product(probes, targets)
        if scope == other_scope
        and (edits := brute_force.edit_distance(probe, target)) <= max_edits
    ]
    input_dfs = table(spark, probes, "scope probe"), table(
        spark, targets, "scope target"
    )
    assert_same_rows(
        edit_distance_join(*input_dfs, ["scope"], max_edits).collect(), expected
    )


@pytest.fixture(scope="module")
def sets() -> list[set[int]]:
    """Return random sets of skewed elements, near and exact duplicates, and two very large sets."""
    rng = random.Random(3)

    def make_random_set() -> set[int]:
        return {int(300 * rng.random() ** 3) for _ in range(rng.randrange(1, 30))}

    base_sets = [make_random_set() for _ in range(90)]
    near_duplicates = [
        {e for e in base if rng.random() < 0.8} | {rng.randrange(300)}
        for base in base_sets
    ]
    return [
        *base_sets,
        *near_duplicates,
        *[base_sets[0]] * 40,
        set(range(300)),
        set(range(100, 320)),
    ]


def make_membership_df(spark, sets):
    rows = [
        (set_id, element)
        for set_id, elements in enumerate(sets)
        for element in elements
    ]
    return table(spark, rows, "set_id element")


@pytest.mark.parametrize(
    "hub_frequency, by_share", [(1000, False), (60, True), (0, False)]
)
def test_top_overlapping_sets_are_exact_with_and_without_hubs(
    spark, sets, hub_frequency, by_share
):
    expected = []
    for a, set_a in enumerate(sets):
        n_shared = {b: len(set_a & set_b) for b, set_b in enumerate(sets) if b != a}
        scores = {
            b: n / len(sets[b]) if by_share else n
            for b, n in n_shared.items()
            if n >= 2
        }
        top_ids = sorted(scores, key=lambda b: -scores[b])[:3]
        expected += [
            (a, rank, b, len(set_a), n_shared[b], scores[b])
            for rank, b in enumerate(top_ids, 1)
        ]
    score = F.expr("n_shared / size_b") if by_share else None
    actual_df = overlap.top_overlapping_sets(
        make_membership_df(spark, sets), 3, score, hub_frequency
    )
    assert_same_rows(actual_df.collect(), expected)


@pytest.mark.parametrize("by_jaccard", [False, True])
def test_overlap_score_accounts_for_shared_hubs_and_both_set_sizes(
    spark, sets, by_jaccard
):
    expected = []
    for a, set_a in enumerate(sets):
        n_shared = {
            b: n
            for b, set_b in enumerate(sets)
            if b != a and (n := len(set_a & set_b)) >= 2
        }
        scores = {
            b: n / len(set_a | sets[b]) if by_jaccard else n
            for b, n in n_shared.items()
        }
        top_ids = sorted(scores, key=lambda b: -scores[b])[:3]
        expected += [
            (a, rank, b, len(set_a), n_shared[b], scores[b])
            for rank, b in enumerate(top_ids, 1)
        ]
    score = F.expr("n_shared / (size_a + size_b - n_shared)") if by_jaccard else None
    assert_same_rows(
        overlap.top_overlapping_sets(
            make_membership_df(spark, sets), 3, score, 60
        ).collect(),
        expected,
    )


def test_pairs_are_shuffled_without_sizes_or_hub_masks(spark, sets):
    plan = final_plan(overlap.top_overlapping_sets(make_membership_df(spark, sets), 3))
    shuffles = [
        line for line in plan.splitlines() if "Exchange hashpartitioning" in line
    ]
    (pair_shuffle,) = (
        line for line in shuffles if "code_a" in line and "code_b" in line
    )
    assert "size_" not in pair_shuffle and "hubs_" not in pair_shuffle


def test_top_cooccurring_tracks_ignores_duplicates_and_missing_keys(spark):
    # Synthetic data: duplicate rows, and rows missing a listener ID, export timestamp or track ID.
    tracks_by_snapshot = {
        (1, 1): ["a", "a", "b", "c", "", None],
        (2, 1): ["a", "b", "", None],
        (3, 1): ["a"],
    }
    tracks_by_snapshot |= {
        key: ["a", "b", "c"] for key in [(None, 1), (4, None), (3, 0)]
    }
    rows = [
        (*key, track) for key, tracks in tracks_by_snapshot.items() for track in tracks
    ]
    actual_df = libraries.top_cooccurring_tracks(
        table(spark, rows * 2, "listener_id exported_at spotify_id"), 10
    )
    assert_same_rows(
        actual_df.collect(), [("a", 1, "b", 2, 2 / 3), ("b", 1, "a", 2, 1.0)]
    )


@pytest.mark.parametrize("hubs, counts", [("-1", [2]), ("-1, -2, -3", [4, 3, 3])])
def test_elements_in_every_set_are_not_expanded_into_pairs(spark, hubs, counts):
    elements_expr = f"explode(array({hubs}, id DIV 2)) AS element"
    actual_df = overlap.top_overlapping_sets(
        spark.range(100_000).selectExpr("id AS set_id", elements_expr), 3
    )
    rank_counts = actual_df.groupBy("rank", "n_shared").count().collect()
    assert sorted(rank_counts) == [
        (rank, count, 100_000) for rank, count in enumerate(counts, 1)
    ]


def test_many_hubs_are_counted_without_pair_expansion(spark):
    elements_expr = "explode(array_append(sequence(-70L, -1L), id DIV 2)) AS element"
    actual_df = overlap.top_overlapping_sets(
        spark.range(10_000).selectExpr("id AS set_id", elements_expr), 2
    )
    rank_counts = actual_df.groupBy("rank", "n_shared").count().collect()
    assert sorted(rank_counts) == [(1, 71, 10_000), (2, 70, 10_000)]


def test_identical_libraries_are_compressed_without_changing_overlap_counts(spark):
    """Listeners 0 to 2999 save tracks 0 to 2, two more save tracks 1 to 3, and one saves all four."""
    tracks_expr = "sequence(if(id IN (3000, 3001), 1L, 0L), if(id < 3000, 2L, 3L))"
    membership_df = spark.range(3003).selectExpr(
        f"explode({tracks_expr}) AS set_id", "id AS element"
    )
    assert overlap._compress_elements(membership_df, overlap.HUB_FREQUENCY).count() == 5
    actual_df = overlap.top_overlapping_sets(membership_df, 1).select(
        "set_id_a", "set_id_b", "size_a", "n_shared"
    )
    expected = [
        (0, 1, 3001, 3001),
        (1, 2, 3003, 3003),
        (2, 1, 3003, 3003),
        (3, 1, 3, 3),
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_large_library_is_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 100)
    saved_df = spark.range(9000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS listener_id",
        "id % 3 AS exported_at",
        "hex(id) AS spotify_id",
    )
    partition_counts_df = (
        libraries.current(saved_df)
        .groupBy("listener_id", F.spark_partition_id())
        .count()
    )
    assert partition_counts_df.agg(F.sum("count"), F.max("count") < 2000).first() == (
        9000,
        True,
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_find_similar_sets_matches_brute_force(spark, sets, threshold):
    pairs = combinations(enumerate(sets), 2)
    scored_pairs = [
        (a, b, len(x & y), len(x & y) / len(x | y)) for (a, x), (b, y) in pairs
    ]
    actual_df = overlap.find_similar_sets(make_membership_df(spark, sets), threshold)
    assert_same_rows(
        actual_df.collect(), [pair for pair in scored_pairs if pair[3] >= threshold]
    )


@pytest.mark.parametrize("stretch", [1, 100_000])
def test_neighbour_search_is_exact(spark, monkeypatch, stretch):
    """A third of the points are identical, and two owners exclude nearly every point."""
    monkeypatch.setattr(cells, "LEVELS_PER_PASS", 3)
    monkeypatch.setattr(neighbours, "MAX_PRUNED_RANK", 100)
    rng = np.random.default_rng(4)
    points = rng.normal(size=(1500, 10)).round(1) * [stretch, *[1] * 9]
    points[::3] = points[0]
    anchors = [
        points[rng.integers(1500, size=1 + owner % 2)] + owner % 3
        for owner in range(700)
    ]
    excluded = [
        rng.choice(1500, 1495 if owner < 2 else 20, replace=False)
        for owner in range(700)
    ]
    expected = []
    for owner in range(700):
        distances = (
            np.square(points[:, None] - anchors[owner])
            .cumsum(axis=2)[..., -1]
            .min(axis=1)
        )
        order = distances.argsort(kind="stable")
        nearest_ids = order[~np.isin(order, excluded[owner])][:7]
        expected += [
            (owner, int(p), distances[p], rank) for rank, p in enumerate(nearest_ids, 1)
        ]

    index = NeighbourIndex(
        table(spark, enumerate(points.tolist()), "id features"), cell_size=32
    )
    queries_df = table(
        spark, enumerate(vectors.tolist() for vectors in anchors), "owner anchors"
    )
    excluded_pairs = [
        (owner, point) for owner, ids in enumerate(excluded) for point in ids.tolist()
    ]
    assert_same_rows(
        index.search(queries_df, table(spark, excluded_pairs, "owner id"), 7).collect(),
        expected,
    )


def test_neighbour_search_shuffle_scales_at_most_linearly(spark, rows_searched):
    rows_per_point = []
    for size in (32_000, 96_000):
        features = F.array(*(F.randn(100 * axis) for axis in range(10))).alias(
            "features"
        )
        points_df = spark.range(size, numPartitions=8).select("id", features)
        queries_df = points_df.selectExpr("id AS owner", "array(features) AS anchors")
        rows_searched.clear()
        NeighbourIndex(points_df).search(
            queries_df, points_df.selectExpr("id AS owner", "id"), 5
        )
        rows_per_point.append(sum(rows_searched) / size)
    assert rows_per_point[1] <= rows_per_point[0]


@pytest.mark.parametrize("k", [1, 5, 40])
def test_bounding_box_pruning_preserves_neighbours_and_ties(monkeypatch, k):
    monkeypatch.setattr(boxes, "BOX_SIZE", 32)
    rng = np.random.default_rng(6)
    points, anchors = (
        rng.integers(8, size=shape) / 10 for shape in ((2000, 4), (2, 300, 4))
    )
    distances = (
        np.square(anchors[:, :, None] - points).cumsum(axis=-1)[..., -1].min(axis=0)
    )
    bounds = np.where(np.arange(300) % 2, np.inf, np.sort(distances)[:, 8])
    is_excluded = rng.random(distances.shape) < np.linspace(0, 1, 300)[:, None]
    expected = []
    for query, order in enumerate(distances.argsort(kind="stable")):
        candidates = order[
            ~is_excluded[query, order] & (distances[query, order] <= bounds[query])
        ]
        expected += [
            (query, point, distances[query, point]) for point in candidates[:k]
        ]
    actual = boxes.nearest(points, anchors, bounds, np.argwhere(is_excluded).T, k)
    assert list(zip(*actual)) == expected


def assert_top_products_correct(
    spark, owner_factors, item_factors, excluded_pairs
) -> None:
    def make_factors_df(vectors, key: str):
        norms = np.sqrt(np.square(vectors).sum(axis=1))
        return table(
            spark,
            zip(range(len(norms)), vectors.tolist(), norms),
            f"{key} features norm",
        )

    scores = owner_factors @ item_factors.T
    scores[tuple(zip(*excluded_pairs))] = -np.inf
    expected = [
        (owner, rank, int(item), pytest.approx(scores[owner, item], abs=1e-9))
        for owner, top_ids in enumerate(np.argsort(-scores)[:, :10])
        for rank, item in enumerate(top_ids[np.isfinite(scores[owner, top_ids])], 1)
    ]
    input_dfs = (
        make_factors_df(owner_factors, "owner"),
        make_factors_df(item_factors, "id"),
        table(spark, excluded_pairs, "owner id"),
    )
    assert (
        sorted(map(tuple, factors.top_inner_products(*input_dfs, 10).collect()))
        == expected
    )


def test_top_inner_products_prunes_low_norm_vectors_before_the_shuffle(
    spark, rows_searched
):
    rng = np.random.default_rng(7)
    item_factors = rng.normal(size=(40_000, 8)) / np.sqrt(np.arange(1, 40_001))[:, None]
    excluded_pairs = [(owner, owner % 50) for owner in range(300)]
    assert_top_products_correct(
        spark, rng.normal(size=(300, 8)), item_factors, excluded_pairs
    )
    assert sum(rows_searched) < len(item_factors) / 2


def test_top_inner_products_returns_low_norm_vectors_when_they_score_highest(
    spark, monkeypatch
):
    """One owner has only negative scores; two exclude the top 30 and top 997 items by norm."""
    monkeypatch.setattr(factors, "LONGEST", 25)
    rng = np.random.default_rng(8)
    item_factors = rng.uniform(1, 2, size=(1000, 8)) / np.arange(1, 1001)[:, None]
    owner_factors = np.vstack([-np.ones(8), rng.uniform(1, 2, size=(9, 8))])
    excluded_pairs = [*product([1], range(30)), *product([2], range(997))]
    assert_top_products_correct(spark, owner_factors, item_factors, excluded_pairs)


def test_cell_sizes_are_balanced(spark):
    points_df = spark.range(40_000).select(
        F.array(*map(F.randn, range(10))).alias("features")
    )
    tree = cells.build_cell_tree(points_df, cell_size=700)
    sizes = [
        size
        for _, size in points_df.groupBy(tree.cell_of("features")).count().collect()
    ]
    assert len(sizes) == 64 and 300 < min(sizes) and max(sizes) < 1000


@pytest.mark.parametrize("max_points_in_task", [1000, 10, 0])
def test_single_task_and_distributed_two_means_match_brute_force(
    spark, max_points_in_task
):
    rng = np.random.default_rng(5)
    groups = [rng.normal(size=(size, 10)) for size in (1, 2, 3, 9, 40)] + [
        np.ones((12, 10))
    ]
    rows = [
        (owner, point_id, point)
        for owner, group in enumerate(groups)
        for point_id, point in enumerate(group.tolist())
    ]
    random.Random(5).shuffle(rows)
    points_df = table(spark, rows, "owner id features")
    expected = [
        (o, *fit)
        for o, group in enumerate(groups)
        for fit in brute_force.two_means(group)
    ]
    actual_df = two_means_per_owner(points_df, DURATION_INDEX, max_points_in_task)
    assert_same_rows(actual_df.collect(), expected)


def test_kmeans_reseeds_empty_and_missing_clusters(spark):
    rows = [([100.0 * (n % 3) + n % 2] * 10, 1 + n % 2) for n in range(6)]
    model = kmeans.iterate_to_convergence(
        table(spark, rows, "features weight"), [[0.0] * 10, [9e9] * 10], k=3
    )
    assert model.weights == [3, 3, 3]
    assert np.allclose(
        [mean[0] for mean in model.means], np.array([0, 100, 200]) + 2 / 3
    )
