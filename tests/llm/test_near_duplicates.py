import random

import numpy as np
import pytest

from tests.comparison import assert_same_rows, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    component_ids,
    documents,
    collect_and_check_passthrough,
    with_conflicting_columns,
    words,
)
from tracklake.llm import hyperminhash
from tracklake.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tracklake.operators import joins


def shingles(text, size):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def brute_force_near_duplicates(rows, shingle_size, threshold_pct):
    sets = [shingles(text, shingle_size) for _, text in rows]

    def is_similar(a, b):
        return sets[a] and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(
            sets[a] | sets[b]
        )

    group_ids = component_ids([doc_id for doc_id, _ in rows], is_similar)
    return [
        (
            doc_id,
            text,
            len(shingle_set),
            group_id,
            doc_id is not None and doc_id == group_id,
        )
        for (doc_id, text), shingle_set, group_id in zip(rows, sets, group_ids)
    ]


def apply_random_edits(base_words, n_edits, seed):
    edited = list(base_words)
    for i, word in zip(
        random.Random(seed).sample(range(len(edited)), n_edits), words(99, seed)
    ):
        edited[i] = word
    return " ".join(edited)


def sketch_sets(*sets):
    return hyperminhash.sketch(np.concatenate(sets), np.array(list(map(len, sets))))


@pytest.mark.parametrize("size", [30, 3000, 100_000])
def test_jaccard_estimate_is_unbiased(size):
    rng, estimates = np.random.default_rng(size), []
    for _ in range(20):
        hashes = rng.integers(2**64, size=size * 11 // 10, dtype=np.uint64)
        sketches = sketch_sets(hashes[:size], hashes[-size:])
        estimates += [
            hyperminhash.estimate_jaccard(
                sketches[0], size, sketches[1:], np.array([size])
            )[0]
        ]
    assert np.mean(estimates) == pytest.approx(9 / 11, abs=0.02)


def test_jaccard_estimate_corrects_for_random_collisions():
    hashes = np.random.default_rng(0).integers(2**64, size=(400, 3000), dtype=np.uint64)
    registers = sketch_sets(*hashes)
    sizes = np.full(300, 3000)
    collision_rate = np.mean([sketch == registers[100:] for sketch in registers[:100]])
    results = [
        hyperminhash.estimate_jaccard(sketch, 3000, registers[100:], sizes)
        for sketch in registers
    ]
    assert (
        collision_rate > 1e-4
        and abs(np.mean([estimate for estimate, _ in results[:100]]))
        < collision_rate / 8
    )


def test_empty_buckets_do_not_cause_band_collisions_for_short_texts():
    hashes = np.random.default_rng(0).integers(2**64, size=(50, 2), dtype=np.uint64)
    keys = hyperminhash.band_keys(sketch_sets(*hashes), 8)
    assert len(np.unique(keys)) == keys.size


def test_edge_cases_and_threshold_boundary(spark):
    tokens = words(22, "run")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One Two",
        "one\ttwo ",
        "two one",
        "É",
        "é",
    ]
    texts += [
        "ha " * 99,
        "ha " * 3,
        " ".join(tokens),
        " ".join(tokens[:19]),
        " ".join(tokens[4:]),
    ]
    texts += [
        apply_random_edits(words(20_000, "long"), n_edits, n_edits)
        for n_edits in (0, 50)
    ]
    rows = [*enumerate(texts), (3, "x"), (3, "other"), (None, "x"), (None, "alone")]
    result_df = find_near_duplicates(
        with_conflicting_columns(documents(spark, rows)), 3, 0.85
    )
    assert_same_rows(
        [list(row.values()) for row in collect_and_check_passthrough(result_df)],
        brute_force_near_duplicates(rows, 3, 85),
    )


def test_finds_all_near_duplicates_in_skewed_buckets(spark, scattered, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 10)
    base_words = words(150, "base")
    shared_prefix = words(80, "passage")
    chain_words = words(500, "road")
    texts = [apply_random_edits(base_words, 1 + n % 5, n) for n in range(120)] + [
        " ".join(base_words)
    ] * 60
    texts += [
        " ".join(shared_prefix + words(16, n // 2) + words(1, -n)) for n in range(100)
    ]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 400, 8)]
    rows = list(enumerate(random.Random(0).sample(texts, len(texts))))
    result_df = find_near_duplicates(documents(spark, rows), slice_texts=12)
    assert_same_rows(
        [list(row.values()) for row in records(result_df)],
        brute_force_near_duplicates(rows, 5, 80),
    )


def test_deduplication_keeps_one_row_per_group(spark):
    a, b, c = (words(200, seed) for seed in "abc")
    expected = [
        (1, apply_random_edits(a, 1, 1)),
        (None, apply_random_edits(b, 0, 0)),
        (7, apply_random_edits(c, 0, 0)),
        (8, ""),
        (9, None),
    ]
    duplicates = [
        *expected[:2],
        (2, apply_random_edits(a, 1, 2)),
        (None, apply_random_edits(a, 0, 0)),
        (7, expected[2][1] + " "),
    ]
    actual = collect_and_check_passthrough(
        drop_near_duplicates(
            with_conflicting_columns(documents(spark, duplicates + expected))
        )
    )
    assert_same_rows(
        [(row["doc_id"], row["text"] and row["text"].strip()) for row in actual],
        expected,
    )


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
