import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tracklake.llm.texts import Words, chunks, without_spans

TEXTS = st.lists(st.text("ab \n\t\x00é\u00a0", max_size=40), min_size=1, max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_words_are_split_on_whitespace_and_hashed_by_content(texts):
    expected = [re.findall(rb"[^ \t-\r]+", text.encode()) for text in texts]
    words = Words.of(pa.array(["skipped", *texts])[1:])
    tokens = words.spellings().to_pylist()
    assert tokens == sum(expected, []) and words.counts.tolist() == list(
        map(len, expected)
    )
    hashes = words.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_chunks_include_each_text_once_without_splitting():
    texts = pa.array(["aaaa", "b" * 50, "", "cc", "dddddd", "e"])
    batches = [texts[rows].to_pylist() for rows in chunks(texts, 10)]
    assert sum(batches, []) == texts.to_pylist() and len(batches) > 2


def test_spans_are_removed_by_byte_offset():
    spans = pa.array([[{"start": 0, "end": 2}, {"start": 4, "end": 5}], None, [], []])
    remaining = without_spans(pa.array(["é abc", "x", "", "y"]), spans)
    assert remaining.to_pylist() == [" ac", "x", "", "y"]
