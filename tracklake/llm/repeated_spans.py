"""Deduplicate sentence spans across a corpus, keeping the first occurrence of each.

Duplicate detection shuffles only a 128-bit hash of each distinct span in a text. The texts
themselves are shuffled once, to be rewritten.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.arrays import (
    to_list_array,
    to_struct_array,
    change_mask,
    coverage_mask,
    segment_ids,
    concat_ranges,
    rolling_hashes,
    segment_hashes,
    segment_sums,
)
from tracklake.llm.columns import restore_columns, stash_columns
from tracklake.llm.texts import (
    Words,
    build_byte_class_table,
    make_text_udf,
    translate,
    without_spans,
)
from tracklake.operators.joins import find_hot_keys, lookup
from tracklake.scratch import checkpoint

_SENTENCE_END_CLASSES = build_byte_class_table(b".!?", b"\"')]")
_STOP, _CLOSER = 0, 1
_RUN_ON_WORDS, _PIECE_WORDS = 40, 10
_MAX_ID = 2**63 - 1
_HASH_COLUMNS = ["high", "low"]
_SPANS_SCHEMA = (
    "array<struct<high: bigint, low: bigint, length: int, places: array<int>>>"
)
_CLEANED_SCHEMA = "struct<text: string, n_sentences: bigint, n_removed: bigint, n_removed_words: bigint>"


def _find_run_on_splits(words: Words, bounds: np.ndarray) -> np.ndarray:
    """Return the word indices at which to split run-on sentences.

    Each sliding window of ``_PIECE_WORDS`` words splits before its longest word (the first on
    ties). Splits depend only on nearby words, so all copies of a passage are split identically
    except at the edges.
    """
    sentence_lengths = np.diff(bounds)
    word_lengths = words.ends - words.starts
    is_run_on = sentence_lengths > _RUN_ON_WORDS
    splits = starts = concat_ranges(
        bounds[:-1][is_run_on], sentence_lengths[is_run_on] - _PIECE_WORDS + 1
    )
    for step in range(1, _PIECE_WORDS):
        splits = np.where(
            word_lengths[starts + step] > word_lengths[splits], starts + step, splits
        )
    return splits


@dataclass(frozen=True)
class _Sentences:
    """Sentence boundaries for a batch of texts.

    ``bounds`` holds the index of each sentence's first word, and ``firsts`` holds the index of
    each text's first sentence.
    """

    words: Words
    bounds: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Sentences":
        words = Words.of(texts)
        last, second_last = (
            translate(words.data[words.ends - i], _SENTENCE_END_CLASSES) for i in (1, 2)
        )
        is_start = np.append(
            True, (last == _STOP) | (last == _CLOSER) & (second_last == _STOP)
        )
        is_start[
            np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
        ] = True
        is_start[_find_run_on_splits(words, np.flatnonzero(is_start))] = True
        bounds = np.flatnonzero(is_start)
        return cls(words, bounds, np.searchsorted(bounds, words.firsts))

    @property
    def text(self) -> np.ndarray:
        return segment_ids(np.diff(self.firsts))

    def runs(
        self, span_sentences: int, min_words: int, long_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first sentence index and sentence count of every span, in sorted order."""
        bounds, text_idx = self.bounds, self.text
        start, n_extra = np.divmod(
            np.arange(len(text_idx) * span_sentences), span_sentences
        )
        end = start + n_extra + 1
        is_full = n_extra + 1 == span_sentences
        start_word = bounds[start]
        end_word = bounds.take(end, mode="clip")
        long_enough = end_word - start_word >= np.where(is_full, min_words, long_words)
        too_short = is_full & ~long_enough
        extended_end = bounds.searchsorted(start_word[too_short] + long_words)
        extended_start = (
            bounds.searchsorted(end_word[too_short] - long_words, "right") - 1
        )
        start = np.concatenate([start[long_enough], start[too_short], extended_start])
        end = np.concatenate([end[long_enough], extended_end, end[too_short]])
        within_text = (start >= 0) & (end <= self.firsts[text_idx[start] + 1])
        return np.divmod(np.unique((start << 32 | end - start)[within_text]), 1 << 32)


def _extract_spans(
    texts: pa.Array, span_sentences: int, min_words: int, long_words: int
) -> pa.ListArray:
    """Return each text's distinct spans, with their ascending start positions in ``places``."""
    sentences = _Sentences.of(texts)
    start, length = sentences.runs(span_sentences, min_words, long_words)
    bounds = sentences.bounds
    text_idx = sentences.text[start]

    word_hashes = sentences.words.hashes()
    end = start + length
    high, low = (
        rolling_hashes(
            segment_hashes(word_hashes, bounds, seed), start, end, seed
        ).view(np.int64)
        for seed in (1, 2)
    )
    order = np.lexsort((low, text_idx))
    group_starts = np.flatnonzero(
        change_mask(high[order])
        | change_mask(low[order])
        | change_mask(text_idx[order])
    )
    positions = (start - sentences.firsts[text_idx]).astype(np.int32)
    distinct = order[group_starts]
    span_positions = to_list_array(
        positions[order], np.append(group_starts, len(order))
    )
    spans = to_struct_array(
        high=high[distinct],
        low=low[distinct],
        length=np.int32(length[distinct]),
        places=span_positions,
    )
    return to_list_array(
        spans, text_idx[distinct].searchsorted(np.arange(len(texts) + 1))
    )


def _remove_repeated_sentences(
    texts: pa.Array, repeats: pa.ListArray
) -> pa.StructArray:
    """Remove the sentences covered by ``repeats``, including their trailing whitespace."""
    sentences = _Sentences.of(texts)
    words = sentences.words
    bounds = sentences.bounds
    text_idx = sentences.text
    length, positions = repeats.flatten().flatten()
    span_idx = segment_ids(positions.value_lengths())
    span_to_text = segment_ids(repeats.value_lengths().fill_null(0))
    start = np.asarray(positions.flatten()) + sentences.firsts[span_to_text[span_idx]]
    is_removed = coverage_mask(
        start, start + np.asarray(length)[span_idx], len(text_idx)
    )
    removed = np.flatnonzero(is_removed)
    text_start = words.offsets[text_idx[removed]]
    text_end = words.offsets[text_idx[removed] + 1] - 1
    offsets = np.append(words.starts, len(words.data))[bounds]
    byte_spans = to_struct_array(
        start=offsets[removed] - text_start,
        end=np.minimum(offsets[removed + 1], text_end) - text_start,
    )
    return to_struct_array(
        text=without_spans(
            texts, to_list_array(byte_spans, np.searchsorted(removed, sentences.firsts))
        ),
        n_sentences=np.diff(sentences.firsts),
        n_removed=segment_sums(is_removed, sentences.firsts),
        n_removed_words=segment_sums(is_removed * np.diff(bounds), sentences.firsts),
    )


def remove_repeated_spans(
    docs: DataFrame, span_sentences: int = 3, min_words: int = 15, long_words: int = 30
) -> DataFrame:
    """Remove duplicate sentence spans from ``text``, keeping the first occurrence of each.

    A sentence ends at a line feed, or at a word ending in ``.``, ``!`` or ``?`` with an optional
    closing quote or bracket. Sentences over 40 words are split into chunks of at most ten, so text
    without punctuation is deduplicated too.

    A span is ``span_sentences`` consecutive sentences with at least ``min_words`` words; the
    minimum keeps common phrases from counting as duplicates. Fewer sentences also form a span if
    they have at least ``long_words`` words. A run with too few words is extended to ``long_words``,
    once forwards and once backwards. Extended spans are only compared across documents, because
    lists and tables repeat their own short lines. Spans match if their sentences have the same
    words. The first occurrence is determined by lowest ``doc_id``, then earliest position.

    Replaces ``text`` and adds ``n_sentences``, ``n_removed`` and ``n_removed_words``. Texts without
    duplicates stay byte-identical, and null texts stay null. Rows that share an id are treated as
    versions of one document and are not deduplicated against each other. Rows with a null id are
    treated as one document that sorts last.
    """
    row_key = ["id", "version"]
    keyed_df = stash_columns(
        docs,
        id=F.coalesce("doc_id", F.lit(_MAX_ID)),
        version=F.xxhash64("text"),
        text="text",
    )
    extract_udf = make_text_udf(
        lambda texts: _extract_spans(texts, span_sentences, min_words, long_words),
        _SPANS_SCHEMA,
    )
    doc_spans_df = keyed_df.select(*row_key, extract_udf("text").alias("spans"))
    spans_df = checkpoint(doc_spans_df.select(*row_key, F.inline("spans")))
    dup_hashes_df = checkpoint(
        spans_df.groupBy(*_HASH_COLUMNS)
        .agg(F.min("id").alias("first_id"), F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    intra_doc_df = spans_df.filter(
        (F.size("places") > 1) & (F.col("length") <= span_sentences)
    )
    repeats_df = checkpoint(
        lookup(
            spans_df,
            dup_hashes_df,
            _HASH_COLUMNS,
            hot=find_hot_keys(dup_hashes_df, _HASH_COLUMNS, weight="occurrences"),
        )
        .filter("id > first_id")
        .select(*row_key, "length", "places")
        .union(
            intra_doc_df.select(
                *row_key, "length", F.slice("places", 2, F.size("places"))
            )
        )
        .groupBy(*row_key)
        .agg(F.collect_set(F.struct("length", "places")).alias("repeats"))
    )
    clean_udf = make_text_udf(_remove_repeated_sentences, _CLEANED_SCHEMA)
    cleaned_df = lookup(keyed_df, repeats_df, row_key, "left").withColumn(
        "cleaned", clean_udf("text", "repeats")
    )
    text_col = F.when(F.col("text").isNotNull(), F.col("cleaned.text")).alias("text")
    count_cols = (
        f"cleaned.{name}" for name in ("n_sentences", "n_removed", "n_removed_words")
    )
    return restore_columns(docs, cleaned_df, text_col, *count_cols)
