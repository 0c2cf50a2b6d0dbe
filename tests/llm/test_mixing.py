import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, records
from tests.llm.corpus import (
    table,
    collect_and_check_passthrough,
    with_conflicting_columns,
)
from tracklake.llm.mixing import (
    closest_subset_sum,
    assign_cyclic_weights,
    sample_to_budget,
    plan_mix,
    materialize_mix,
)


def make_source_docs(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), source=pa.string(), text=pa.string())


@given(
    st.dictionaries(st.integers(0, 40), st.integers(0, 6), max_size=4),
    st.integers(0, 300),
)
@settings(deadline=None)
def test_closest_subset_sum_is_optimal(histogram, budget):
    lengths = np.array(list(histogram), int)
    counts = np.array(list(histogram.values()), int)
    selected = closest_subset_sum(lengths, counts, budget, np.random.default_rng(0))
    subsets = product(*(range(count + 1) for count in counts))
    assert np.all((0 <= selected) & (selected <= counts))
    assert abs(lengths @ selected - budget) == min(
        abs(lengths @ subset - budget) for subset in subsets
    )


def test_sampling_meets_large_budget_exactly_and_preserves_length_distribution():
    lengths = np.arange(1, 20_000, 7)
    counts = 10**11 // lengths**2 + 1
    budget = lengths @ counts // 3
    selected = sample_to_budget(lengths, counts, budget, np.random.default_rng(0))
    assert lengths @ selected == budget and np.all(selected <= counts)
    assert np.allclose(selected / counts, 1 / 3, atol=0.05)


def test_sources_reach_capped_targets_regardless_of_partitioning(spark, settings):
    rng = random.Random(0)
    rows = [(n, "big", "w " * rng.randint(1, 60)) for n in range(300)]
    rows += [(n, None, "w\n" * rng.randint(1, 60)) for n in range(300, 400)]
    rows += [(None, "Zed", "one two")] * 900 + [
        (7, "small", "w " * 50),
        (8, "small", None),
    ]
    rows += [(9, "void", ""), (9, "void", " ")]
    docs = make_source_docs(spark, rows)
    weights = assign_cyclic_weights(docs, (1, 2, 3))
    assert dict(weights.collect()) == {
        "Zed": 1,
        "big": 2,
        "small": 3,
        "void": 1,
        None: 2,
    }
    plan_df = plan_mix(with_conflicting_columns(docs), weights)
    plan_rows = collect_and_check_passthrough(plan_df)

    words_per_weight = (sum(len((text or "").split()) for *_, text in rows) - 150) / 5
    targets = {
        "Zed": words_per_weight,
        "big": 2 * words_per_weight,
        "small": 150,
        "void": 0,
        None: 2 * words_per_weight,
    }
    for source, target in targets.items():
        source_rows = [row for row in plan_rows if row["source"] == source]
        assert all(row["target"] == pytest.approx(target) for row in source_rows)
        assert {row["source_size"] for row in source_rows} == {
            sum(row["size"] for row in source_rows)
        }
        assert abs(sum(row["taken"] for row in source_rows) - target) <= (
            1.5 if source == "Zed" else 0.5
        )
        assert np.ptp([row["repeats"] for row in source_rows]) <= 1
    assert all(
        row["taken"] == row["repeats"] * row["size"] <= 3 * row["size"]
        for row in plan_rows
    )
    assert len(plan_rows) == len(rows)

    epoch_counts = Counter(
        row["epoch"] for row in collect_and_check_passthrough(materialize_mix(plan_df))
    )
    assert epoch_counts == {
        n: sum(row["repeats"] >= n for row in plan_rows) for n in (1, 2, 3)
    }
    settings({"spark.sql.shuffle.partitions": "3"})
    assert_same_rows(
        records(plan_mix(make_source_docs(spark, rows[::-1]), weights)), plan_rows
    )


def test_custom_size_column_and_missing_source_weight(spark):
    docs = make_source_docs(
        spark, [(3, "a", ""), (5, "a", ""), (9, "a", ""), (None, "a", ""), (7, "b", "")]
    )
    weights = table(
        spark, [("a", 0.1), ("absent", 5.0)], source=pa.string(), weight=pa.float64()
    )
    plan_df = plan_mix(docs, weights, share=0.5, size=F.col("doc_id"))
    assert dict(plan_df.select("doc_id", "taken").collect()) == {
        3: 3,
        5: 0,
        9: 9,
        None: 0,
        7: 0,
    }


def test_empty_table(spark):
    docs = make_source_docs(spark, [])
    assert plan_mix(docs, assign_cyclic_weights(docs, (1, 2))).count() == 0
