import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows, records
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    component_ids,
    table,
    collect_and_check_passthrough,
    with_conflicting_columns,
)
from tracklake.llm.multi_index import MultiIndex
from tracklake.llm.vector_duplicates import find_vector_duplicates

EXTRA_COLUMNS = [name for name in CONFLICTING_COLUMNS if name != "label"]


def embeddings(spark, rows):
    return table(
        spark,
        rows,
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float64()),
        label=pa.int32(),
    )


def around(centroid, stddev, count, rng):
    noise = rng.normal(0, stddev, (count, len(centroid)))
    return (centroid / np.linalg.norm(centroid) + noise).tolist()


def brute_force_vector_duplicates(rows):
    def normalize(vector):
        is_valid = (
            vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        )
        return np.array(vector) / math.hypot(*vector) if is_valid else np.zeros(0)

    normalized = [normalize(vector) for _, vector, _ in rows]

    def is_duplicate_pair(a, b):
        is_candidate = rows[a][2] is not None and rows[a][2] == rows[b][2] and a != b
        return (
            is_candidate
            and len(normalized[a]) == len(normalized[b])
            and normalized[a] @ normalized[b] >= 0.93
        )

    ids = [vec_id for vec_id, *_ in rows]
    return [
        (
            vec_id,
            sum(is_duplicate_pair(a, b) for b in range(len(rows))),
            component_id,
            vec_id is not None and vec_id == component_id,
        )
        for a, (vec_id, component_id) in enumerate(
            zip(ids, component_ids(ids, is_duplicate_pair))
        )
    ]


def extract_dedup_results(rows):
    return [
        (row["vec_id"], row["n_links"], row["component_id"], row["kept"])
        for row in rows
    ]


def test_traversal_lists_all_cells_from_nearest_to_farthest():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 7))
    index = MultiIndex.fit(points, 5, rng)
    centroids = np.array([[*left, *right] for left, right in product(*index.codebooks)])
    expected = np.square(points[:, None] - centroids).sum(axis=2).argsort(axis=1)
    assert np.array_equal(index.nearest_cells(points, 99), expected)


def test_edge_case_rows_match_brute_force(spark):
    vectors = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1]] * 2
    vectors += [
        [1, 0],
        [1, 0],
        [1e300, 1e299],
        [1e-320, 0],
        [1, 0, 0],
        [2],
        [3],
        [-1, 0],
    ]
    vectors += [[0.9301, math.sqrt(1 - 0.9301**2)], [0.9299, -math.sqrt(1 - 0.9299**2)]]
    rows = [(n, vector, 1) for n, vector in enumerate(vectors)]
    rows += [rows[12], (12, [0, 1], 1), (None, [0, 2], 1), (50, [1, 0], 2)]
    rows += [(51, [1, 0], None)] * 2
    result_df = find_vector_duplicates(
        with_conflicting_columns(embeddings(spark, rows), EXTRA_COLUMNS)
    )
    assert_same_rows(
        extract_dedup_results(collect_and_check_passthrough(result_df, EXTRA_COLUMNS)),
        brute_force_vector_duplicates(rows),
    )


def test_link_counts_are_exact_in_dense_cells(spark, scattered):
    rng = np.random.default_rng(1)
    centroid = rng.normal(size=12)
    vectors = [
        vector
        for stddev in (0.005, 0.05, 0.12)
        for vector in around(centroid, stddev, 70, rng)
    ]
    vectors += vectors[:3] * 10 + rng.normal(size=(100, 12)).tolist()
    rows = [(n, vector, 1) for n, vector in enumerate(vectors)]
    result_df = find_vector_duplicates(
        embeddings(spark, rows), recall=1, cell_rows=40, tile_side=32
    )
    assert_same_rows(
        extract_dedup_results(records(result_df)), brute_force_vector_duplicates(rows)
    )


def test_recall_of_near_threshold_pairs_with_small_cells(spark):
    rng = np.random.default_rng(2)
    points = np.concatenate(
        [around(rng.normal(size=64), 0.03, 2, rng) for _ in range(1500)]
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    expected = (points @ points.T >= 0.93).sum(axis=1) - 1
    rows = [(n, vector, 0) for n, vector in enumerate(points.tolist())]
    result_df = find_vector_duplicates(embeddings(spark, rows), cell_rows=8).orderBy(
        "vec_id"
    )
    actual = result_df.toArrow()["n_links"].to_numpy()
    assert (
        expected.sum() > 2000
        and np.all(actual <= expected)
        and actual.sum() >= 0.93 * expected.sum()
    )


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, [2.0], 1)]])
def test_empty_and_single_row_tables(spark, rows):
    result_df = find_vector_duplicates(embeddings(spark, rows))
    assert extract_dedup_results(records(result_df)) == brute_force_vector_duplicates(
        rows
    )
