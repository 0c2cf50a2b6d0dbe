"""Find and remove benchmark passages in training documents.

Each task splits its documents into shards, builds a word-level FM-index per shard and searches it
for every benchmark window. Documents are never shuffled, and words are compared as strings, so the
result is exact.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm.arrays import (
    to_list_array,
    to_struct_array,
    coverage_mask,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from tracklake.llm.columns import restore_columns, stash_columns
from tracklake.llm.fm_index import FMIndex
from tracklake.llm.texts import Words, span_bounds, make_text_udf, without_spans
from tracklake.scratch import checkpoint

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_END_OF_DOCUMENT, _FIRST_WORD = 1, 2
_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
_RESULT_SCHEMA = f"struct<n_words: bigint, n_hit: bigint, spans: {_SPANS_SCHEMA}, item_ids: array<string>>"


def _words(texts: pa.Array) -> tuple[Words, pa.DictionaryArray]:
    words = Words.of(pc.ascii_lower(texts), _SEPARATORS)
    return words, words.spellings().dictionary_encode()


class _BenchmarkWindows:
    """Sliding windows over benchmark items, stored as ranges of word indices."""

    def __init__(self, items: pa.Table, window: int):
        words, self.words = _words(items["text"].combine_chunks())
        lengths = np.minimum(words.counts, window)
        window_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        self.item_ids = items["item_id"].combine_chunks()
        self.item = segment_ids(window_counts).astype(np.int32)
        self.starts = concat_ranges(words.firsts[:-1], window_counts).astype(np.int32)
        self.lengths = lengths[self.item].astype(np.int32)

    def find(self, index: FMIndex, vocabulary: pa.Array) -> pa.Table:
        """Return ``row``, ``count``, ``length`` and ``items`` for each distinct matched phrase."""
        vocab_ids = np.asarray(
            pc.index_in(self.words.dictionary, vocabulary).fill_null(-1)
        )
        word_ids = vocab_ids[self.words.indices]
        oov_prefix_sums = lengths_to_offsets(word_ids < 0)
        ends = self.starts + self.lengths
        in_vocab = np.flatnonzero(oov_prefix_sums[self.starts] == oov_prefix_sums[ends])
        row, count = index.search(
            word_ids + _FIRST_WORD, self.starts[in_vocab], ends[in_vocab]
        )
        keys = {"row": row, "count": count, "length": self.lengths[in_vocab]}
        matches = pa.table({**keys, "item": self.item[in_vocab]}).filter(count > 0)
        grouped = matches.group_by(list(keys), use_threads=False).aggregate(
            [("item", "distinct")]
        )
        return grouped.rename_columns({"item_distinct": "items"})


def _merge_spans(words: Words, doc_ids: np.ndarray, hit: np.ndarray) -> pa.ListArray:
    continues = np.zeros(len(words) + 1, bool)
    continues[1:-1] = hit[1:] & hit[:-1] & (doc_ids[1:] == doc_ids[:-1])
    first = np.flatnonzero(hit & ~continues[:-1])
    last = np.flatnonzero(hit & ~continues[1:])
    doc_start = words.offsets[doc_ids[first]]
    spans = to_struct_array(
        start=words.starts[first] - doc_start, end=words.ends[last] - doc_start
    )
    return to_list_array(spans, np.searchsorted(first, words.firsts))


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 1 << 32)


def _search_shard(
    windows: _BenchmarkWindows, texts: pa.Array, earlier: pa.ListArray
) -> pa.StructArray:
    """Search one shard and merge the matches with each document's ``earlier`` spans."""
    words, encoded = _words(texts)
    doc_ids = segment_ids(words.counts)
    positions = np.arange(len(words)) + doc_ids
    symbols = np.full(len(words) + len(texts), _END_OF_DOCUMENT, np.int32)
    symbols[positions] = np.asarray(encoded.indices) + _FIRST_WORD
    index = FMIndex(symbols)

    phrases = windows.find(index, encoded.dictionary)
    row, count, length = (
        phrases[name].to_numpy() for name in ("row", "count", "length")
    )
    phrase_ids = segment_ids(count)
    starts = np.searchsorted(positions, index.locate(concat_ranges(row, count)))
    hit = coverage_mask(starts, starts + length[phrase_ids], len(words))
    hit |= coverage_mask(
        *np.searchsorted(words.starts, span_bounds(earlier, words.offsets)), len(words)
    )

    hit_docs, phrase_ids = _distinct_pairs(doc_ids[starts], phrase_ids)
    items = phrases["items"].combine_chunks().take(phrase_ids)
    hit_docs, hit_items = _distinct_pairs(
        hit_docs.repeat(items.value_lengths()), items.flatten().to_numpy()
    )
    return to_struct_array(
        n_words=words.counts,
        n_hit=segment_sums(hit, words.firsts),
        spans=_merge_spans(words, doc_ids, hit),
        item_ids=to_list_array(
            windows.item_ids.take(hit_items),
            hit_docs.searchsorted(range(len(texts) + 1)),
        ),
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield distinct items in blocks of up to ``block_bytes``. A single item may exceed that."""
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .filter("text <> ''")
        .distinct()
    )
    item_hash = F.xxhash64("item_id", "text")
    total_bytes = F.sum(F.octet_length("text"))
    pending = [(1, 0)]
    while pending:
        modulus, remainder = pending.pop()
        block = items.filter(F.pmod(item_hash, modulus) == remainder)
        n_items, n_bytes = block.agg(F.count("*"), total_bytes).first()
        if n_items > 1 and n_bytes > block_bytes:
            pending += [(2 * modulus, remainder), (2 * modulus, remainder + modulus)]
        elif n_items or modulus == 1:
            yield block.toArrow()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    shard_bytes: int = 4 << 20,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Find spans in each document's ``text`` that match ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lower-cased.
    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. A
    document's word is a hit if it falls within a match of any window. Adds these columns:

    - ``n_words`` and ``n_hit``;
    - ``spans``, the merged runs of matched words as UTF-8 offsets ``start`` and ``end``;
    - ``item_ids``, the distinct ids of the matched items, as sorted strings;
    - ``contaminated``, true if there are hits and they make up at least ``min_percent`` of words.

    Null or empty text has no words in either input. Items with a null id still match but are not
    listed. Rows are evaluated independently, so duplicate rows get the same results. A document is
    never split across shards. A benchmark larger than ``block_bytes`` is broadcast and searched
    one block at a time, with one pass over the documents per block.
    """
    empty_results = {
        "spans": F.array().cast(_SPANS_SCHEMA),
        "item_ids": F.array().cast("array<string>"),
    }
    annotated = stash_columns(docs, text="text", **empty_results)
    for block_index, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        kernel = partial(_search_shard, _BenchmarkWindows(items, window))
        search_udf = make_text_udf(kernel, _RESULT_SCHEMA, shard_bytes)
        annotated = (
            (checkpoint(annotated) if block_index else annotated)
            .withColumn("found", search_udf("text", "spans"))
            .withColumns(
                {name: F.col("found")[name] for name in ("n_words", "n_hit", "spans")}
            )
            .withColumn("item_ids", F.array_union("item_ids", "found.item_ids"))
            .drop("found")
        )
    contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_percent * F.col("n_words")
    )
    item_ids = F.sort_array(F.array_compact("item_ids")).alias("item_ids")
    result_cols = (
        "n_words",
        "n_hit",
        "spans",
        item_ids,
        contaminated.alias("contaminated"),
    )
    return restore_columns(docs, annotated, *result_cols)


def remove_spans(text: Column | str, spans: Column | str) -> Column:
    """Remove the ``spans`` found by ``find_contamination``. Null text becomes an empty string."""
    return make_text_udf(without_spans, "string")(text, spans)
