"""Byte and word array representations of texts, for vectorized processing in Spark tasks."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tracklake.llm.arrays import (
    lengths_to_offsets,
    batch_slices,
    concat_ranges,
    segment_hashes,
    mix64,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
CHUNK_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return row slices of about ``chunk_bytes`` each, without splitting any text."""
    return batch_slices(
        np.asarray(pc.binary_length(texts).fill_null(0)) + 1, chunk_bytes
    )


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Wrap ``kernel`` in an Arrow UDF that takes a text column and any additional columns.

    The kernel receives Arrow arrays one chunk at a time, so its memory usage does not depend on
    Spark's batch size. Null texts are passed as empty strings.
    """

    @F.arrow_udf(return_type)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in chunks(batch.field(0), chunk_bytes):
                yield kernel(*batch[rows].flatten())

    # Stop the optimizer from copying the UDF into filters on its result, which would run it twice.
    udf = apply_in_chunks.asNondeterministic()
    return lambda text, *extra_cols: udf(
        F.struct(F.coalesce(text, F.lit("")), *extra_cols)
    )


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array by splitting ``data`` at ``offsets``, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def build_byte_class_table(*classes: bytes) -> bytes:
    """Build a ``translate`` table that maps each byte to the index of its first matching class.

    Unmatched bytes map to ``len(classes)``.
    """
    numbered = list(enumerate([*classes, range(256)]))
    return bytes(
        next(n for n, members in numbered if byte in members) for byte in range(256)
    )


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def sliding_byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Return the ``width`` bytes starting at each position as an unsigned integer."""
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    return np.ndarray(len(data), f"<u{width}", padded, strides=(1,))


def span_bounds(spans: pa.ListArray, offsets: np.ndarray) -> list[np.ndarray]:
    """Convert each span's ``start`` and ``end`` to buffer positions using the text ``offsets``."""
    shift = np.repeat(offsets[:-1], spans.value_lengths().fill_null(0))
    return [spans.flatten().field(name).to_numpy() + shift for name in ("start", "end")]


def without_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    """Remove byte spans from each text. The spans must be sorted and non-overlapping."""
    data, offsets = to_bytes(texts)
    starts, ends = span_bounds(spans, offsets)
    lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    removed = lengths_to_offsets(ends - starts)[
        lengths_to_offsets(spans.value_lengths().fill_null(0))
    ]
    return from_bytes(data[keep_mask], offsets - removed).cast(pa.string())


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte ranges in a shared buffer.

    ``data`` holds every text followed by a line feed. ``offsets`` holds each text's start in
    ``data``, and ``firsts`` the index of each text's first word. Both end with the total count.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        """Split texts on runs of ``separators``, which must include the line feed."""
        data, offsets = to_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        )
        is_word_byte = np.ones(256, bool)
        is_word_byte[list(separators)] = False
        word_mask = translate(data, is_word_byte.tobytes()).view(bool)
        bounds = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = bounds[::2].copy()
        ends = bounds[1::2].copy()
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    def spellings(self) -> pa.BinaryArray:
        """Return the bytes of each word as a binary array."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return from_bytes(self.data, bounds).take(np.arange(0, 2 * len(self), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        windows = sliding_byte_windows(self.data, 8)
        lengths = self.ends - self.starts
        hashes = mix64(windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_idx = np.flatnonzero(lengths > 8)
        n_chunks = (lengths[long_idx] - 1) // 8
        positions = np.repeat(self.starts[long_idx], n_chunks) + 8 * concat_ranges(
            1, n_chunks
        )
        n_bytes = np.minimum(np.repeat(self.ends[long_idx], n_chunks) - positions, 8)
        hashes[long_idx] += segment_hashes(
            windows[positions] & _LOW_BYTE_MASKS[n_bytes], lengths_to_offsets(n_chunks)
        )
        return mix64(hashes + lengths.view(np.uint64))
