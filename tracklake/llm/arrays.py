"""NumPy helpers for ragged arrays, stored as flat values split into segments by offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for all segments."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of integers or booleans. Empty segments sum to zero."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[offsets])


def segment_hashes(
    values: np.ndarray, offsets: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute an order-sensitive 64-bit hash of each segment of unsigned values."""
    positions = concat_ranges(1 + (seed << 32), np.diff(offsets)).view(np.uint64)
    return segment_sums(mix64(values + positions * GOLDEN_GAMMA), offsets)


def rolling_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Compute a polynomial hash of each short range of hashes. Overlap adds no extra cost."""
    base = int(GOLDEN_GAMMA) * seed % 2**64 | 1
    powers, inverses = (
        np.full(len(values), pow(base, sign, 2**64), np.uint64).cumprod()
        for sign in (1, -1)
    )
    prefix_sums = np.cumulative_sum(values * powers, include_initial=True)
    return (prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from their predecessor. The first is always true."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Mark which of ``size`` positions are covered by the half-open ranges, which may overlap."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices, each smaller than ``limit`` excluding its last item."""
    starts = np.flatnonzero(
        change_mask(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(sizes)]))


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array from equal-length arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
