import math
import random
import re
from itertools import pairwise

import pytest

from tests.comparison import assert_same_rows, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_and_check_passthrough,
    with_conflicting_columns,
    words,
)
from tracklake.llm.repeated_spans import remove_repeated_spans
from tracklake.operators import joins

SENTENCE_PATTERN = re.compile(
    r"""\S.*?(?:(?<=[.!?])["')\]]?(?=\s)|(?=\n)|\Z)\s*""", re.ASCII | re.DOTALL
)
WORD_PATTERN = re.compile(r"\S+\s*", re.ASCII)


def chunk_sentence(sentence):
    tokens, boundaries = WORD_PATTERN.findall(sentence), set()
    lengths = [len(token.encode().strip()) for token in tokens]
    if len(tokens) > 40:
        boundaries = {
            max(range(i, i + 10), key=lengths.__getitem__)
            for i in range(len(tokens) - 9)
        }
    return [
        "".join(tokens[a:b]) for a, b in pairwise(sorted({0, len(tokens), *boundaries}))
    ]


def split_sentences(text):
    return [
        chunk
        for sentence in SENTENCE_PATTERN.findall(text or "")
        for chunk in chunk_sentence(sentence)
    ]


def spans(text):
    sentences = [tuple(sentence.encode().split()) for sentence in split_sentences(text)]

    def filter_windows(candidates, min_words):
        in_bounds = ((a, b) for a, b in candidates if 0 <= a and b <= len(sentences))
        return [
            (a, b) for a, b in in_bounds if sum(map(len, sentences[a:b])) >= min_words
        ]

    windows = set()
    for i in range(len(sentences)):
        windows.update(
            filter_windows([(i, i + 1), (i, i + 2)], 30),
            filter_windows([(i, i + 3)], 15),
        )
        if (i, i + 3) not in windows:
            windows.update(
                filter_windows([(i, i + 3 + extra) for extra in range(30)], 30)[:1]
            )
            windows.update(
                filter_windows([(i - extra, i + 3) for extra in range(30)], 30)[:1]
            )
    return [(tuple(sentences[a:b]), range(a, b)) for a, b in sorted(windows)]


def brute_force_repeated_spans(rows):
    min_doc_ids = {}
    for doc_id, text in rows:
        for span, _ in spans(text):
            min_doc_ids[span] = min(
                min_doc_ids.get(span, math.inf), math.inf if doc_id is None else doc_id
            )
    for doc_id, text in rows:
        seen, removed = set(), set()
        for span, positions in spans(text):
            repeated_in_doc = span in seen and len(span) <= 3
            if repeated_in_doc or min_doc_ids[span] < (
                math.inf if doc_id is None else doc_id
            ):
                removed.update(positions)
            seen.add(span)
        sentences = split_sentences(text)
        retained = (
            sentence for i, sentence in enumerate(sentences) if i not in removed
        )
        cleaned_text = text and SENTENCE_PATTERN.sub("", text) + "".join(retained)
        n_removed_words = sum(len(sentences[i].encode().split()) for i in removed)
        yield doc_id, cleaned_text, len(sentences), len(removed), n_removed_words


def test_keeps_only_first_occurrence_of_shared_passage(spark):
    passage = generate_text(56, "shared")
    rows = [
        (2, f"Before.\n{passage} After it."),
        (1, f"{passage} Other."),
        (3, "Yes. No. " * 9),
    ]
    cleaned = records(remove_repeated_spans(documents(spark, rows)).orderBy("doc_id"))
    assert [row["text"] for row in cleaned] == [
        rows[1][1],
        "Before.\nAfter it.",
        rows[2][1],
    ]
    assert [row["n_removed_words"] for row in cleaned] == [0, 56, 0]


@pytest.mark.parametrize("sentence_words", [1, 2, 4])
def test_removes_entire_repeated_passage_of_short_sentences(spark, sentence_words):
    lines = (
        " ".join(words(sentence_words, seed)) + "\n"
        for seed in range(52 // sentence_words)
    )
    passage = "".join(lines)
    rows = [
        (doc_id, f"{generate_text(16, doc_id)} {passage}{generate_text(16, -doc_id)}")
        for doc_id in (1, 2)
    ]
    cleaned = records(remove_repeated_spans(documents(spark, rows)).orderBy("doc_id"))
    assert [row["text"] for row in cleaned] == [
        rows[0][1],
        f"{generate_text(16, 2)} {generate_text(16, -2)}",
    ]


def test_detects_unpunctuated_passage_at_any_offset(spark):
    contexts = [
        (words(doc_id % 17, -doc_id), words(doc_id % 13, 0.5 + doc_id))
        for doc_id in range(200)
    ]
    rows = [
        (doc_id, " ".join([*prefix, *words(51, f"shared {doc_id // 2}"), *suffix]))
        for doc_id, (prefix, suffix) in enumerate(contexts)
    ]
    cleaned = records(remove_repeated_spans(documents(spark, rows)).orderBy("doc_id"))
    assert [row["text"] for row in cleaned[::2]] == [text for _, text in rows[::2]]
    for row, (prefix, suffix) in zip(cleaned[1::2], contexts[1::2]):
        remaining = row["text"].split()
        assert 30 <= row["n_removed_words"] <= 51
        assert (
            remaining[: len(prefix)] == prefix
            and remaining[len(remaining) - len(suffix) :] == suffix
        )


def test_deduplicates_short_lines_across_but_not_within_documents(spark):
    rows = [(1, "no " * 90), (2, "no " * 60), (3, "0 1\n" * 50), (4, "0 1\n" * 30)]
    cleaned = records(remove_repeated_spans(documents(spark, rows)).orderBy("doc_id"))
    assert [row["text"] for row in cleaned] == [rows[0][1], "", rows[2][1], ""]


def test_removal_matches_brute_force(spark, scattered, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 10)
    rng = random.Random(0)
    sentences = [
        " ".join(words(length, length)) + ending
        for length, ending in zip((1, 4, 6, 9, 17, 31), (".", "!", '?"', "", ".", ".)"))
    ]
    short_sentence_texts = [
        " ".join(rng.choices(sentences[:2], k=40)) for _ in range(20)
    ]
    unpunctuated_texts = [
        " ".join(words(n, n) + words(40 + n, "run-on") + ["on"] * 3 * n)
        for n in range(20)
    ]
    texts = [
        "".join(
            rng.choice(sentences) + rng.choice([" ", "  ", "\n", " \r\n"])
            for _ in range(n % 14)
        )
        for n in range(90)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        " " + generate_text(8000, 1) + "\n" + generate_text(8000, 1),
        *[generate_text(40, "hot")] * 40,
    ]
    rows = [
        *enumerate(texts + short_sentence_texts + unpunctuated_texts),
        (5, texts[5]),
        (5, texts[13]),
    ]
    rows += [(None, texts[12]), (None, generate_text(40, 2))]
    cleaned = collect_and_check_passthrough(
        remove_repeated_spans(with_conflicting_columns(documents(spark, rows)))
    )
    assert_same_rows(
        [list(row.values()) for row in cleaned], brute_force_repeated_spans(rows)
    )


def test_empty_table(spark):
    assert remove_repeated_spans(documents(spark, [])).count() == 0
