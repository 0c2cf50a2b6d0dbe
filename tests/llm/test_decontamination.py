import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    collect_and_check_passthrough,
    with_conflicting_columns,
    words,
)
from tracklake.llm.decontamination import remove_spans, find_contamination
from tracklake.llm.fm_index import FMIndex, build_suffix_array

SYMBOLS = st.lists(st.integers(1, 3), min_size=1, max_size=150)


def benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def split(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(doc_id, text, items):
    tokens = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split(item)
        n = min(len(item), 13)
        ngrams = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} - {()}
        for i in range(len(tokens) - n + 1):
            if tuple(tokens[i : i + n]) in ngrams:
                hit_positions.update(range(i, i + n))
                matched_ids.add(item_id)
    item_ids = sorted(map(str, matched_ids - {None}))
    return (
        doc_id,
        len(tokens),
        len(hit_positions),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(tokens),
    )


@given(SYMBOLS)
@settings(deadline=None)
def test_suffix_array_sorts_suffixes(symbols):
    terminated = [*symbols, 0]
    expected = sorted(range(len(terminated)), key=lambda i: terminated[i:])
    assert build_suffix_array(np.array(terminated)).tolist() == expected


@given(SYMBOLS, st.lists(st.integers(1, 3), min_size=1, max_size=5), st.integers(1, 9))
@settings(deadline=None)
def test_index_locates_every_occurrence(symbols, pattern, sample_rate):
    symbols = [*symbols, 3]
    index = FMIndex(np.array(symbols), sample_rate)
    (row,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(row, row + count))) == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 400}])
def test_contamination_matches_brute_force(spark, sizes):
    long_words = words(30, "long")
    other_words = words(20, "other")
    items = [
        (10, " ".join(long_words)),
        (10, " ".join(long_words)),
        (9, " ".join(long_words[15:] + other_words)),
        (3, "Two, WORDS"),
        (4, "la " * 14),
        (None, "nameless item"),
        (5, None),
        (6, "?!"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(long_words[:12]),
        " ".join(long_words[12:24]),
        ", ".join(long_words[3:16]) + " " + generate_text(247, 1),
        ", ".join(long_words[3:16]) + " " + generate_text(248, 1),
        generate_text(20_000, 2) + " " + "\n".join(long_words + other_words),
        "two words; TWO_words twowords two",
        "words and a nameless item",
        "la " * 500,
    ]
    rows = [*enumerate(texts), (8, texts[8]), (None, "two words")]
    docs = with_conflicting_columns(documents(spark, rows))
    result_df = find_contamination(docs, benchmark(spark, items), **sizes)
    columns = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    actual = [
        [row[name] for name in columns]
        for row in collect_and_check_passthrough(result_df)
    ]
    assert_same_rows(actual, [brute_force_contamination(*row, items) for row in rows])


def test_merges_overlapping_and_adjacent_hits_into_one_span(spark):
    docs = documents(spark, [(1, "É: a b c, d e. Keep; b C!"), (2, None)])
    items = benchmark(spark, [(1, "a b"), (2, "b c"), (3, "d e")])
    result_df = find_contamination(docs, items).withColumn(
        "rest", remove_spans("text", "spans")
    )
    first, second = records(result_df.orderBy("doc_id"))
    assert first["spans"] == [{"start": 4, "end": 14}, {"start": 22, "end": 25}]
    assert (first["rest"], second["rest"]) == ("É: . Keep; !", "")


def test_empty_tables(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).count()
        == 0
    )
    (row,) = records(
        find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    )
    assert (row["n_words"], row["n_hit"], row["item_ids"], row["contaminated"]) == (
        2,
        0,
        [],
        False,
    )
