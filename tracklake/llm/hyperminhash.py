"""HyperMinHash sketches of sets of word shingles.

See Yu and Weber, "HyperMinHash: MinHash in LogLog Space". A set is hashed into buckets, and each
bucket's minimum is stored as a small floating-point number: its leading-zero count and the
mantissa bits that follow. A zero register marks an empty bucket.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tracklake.llm.arrays import (
    GOLDEN_GAMMA,
    change_mask,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
    mix64,
)
from tracklake.llm.texts import Words

BUCKET_BITS, MANTISSA_BITS = 8, 10
NUM_BUCKETS = 1 << BUCKET_BITS

_FRACTION_BITS = 53
# Fixed pseudo-random order in which each empty bucket probes the others for a register to copy.
_DENSIFICATION_ORDER = (
    mix64(np.arange(NUM_BUCKETS**2, dtype=np.uint64))
    .reshape(NUM_BUCKETS, -1)
    .argsort(axis=0)
)

# Mean width of the quantization interval containing a bucket's minimum, by bucket load.
_LOADS = np.geomspace(2.0**-8, 2.0**32, 1024)
_OCTAVES = 2.0 ** -np.arange(1, _FRACTION_BITS)
_SURVIVAL = np.exp(-np.outer(_LOADS, _OCTAVES))
_MEAN_WIDTHS = (_SURVIVAL - _SURVIVAL**2) @ _OCTAVES / (1 << MANTISSA_BITS)


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit hashes of each text's distinct shingles, and the set sizes.

    A text with fewer than ``shingle_words`` words produces a single shingle of all its words.
    """
    words = Words.of(pc.ascii_lower(texts))
    padded_offsets = words.firsts + shingle_words * np.arange(len(texts) + 1)
    padded_hashes = np.zeros(padded_offsets[-1] + shingle_words, np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for i in range(shingle_words):
        hashes = hashes * GOLDEN_GAMMA + padded_hashes[i : i + len(hashes)]
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    hashes = mix64(hashes[concat_ranges(padded_offsets[:-1], counts)])
    offsets = lengths_to_offsets(counts)
    for shingles in np.split(hashes, offsets[1:-1]):
        shingles.sort()
    distinct = change_mask(hashes)
    distinct[offsets[:-1][counts > 0]] = True
    return hashes[distinct], segment_sums(distinct, offsets)


def sketch(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build a sketch of each set as a row of 16-bit registers."""
    buckets = segment_ids(sizes) * NUM_BUCKETS + (hashes >> 64 - BUCKET_BITS).view(
        np.int64
    )
    fractions = (hashes & (1 << _FRACTION_BITS) - 1 | 1).view(np.int64) / (
        1 << _FRACTION_BITS
    )
    minima = np.ones(len(sizes) * NUM_BUCKETS)
    np.minimum.at(minima, buckets, fractions)
    significand, exponent = np.frexp(minima)
    mantissa = ((2 * significand - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = ((1 - exponent) << MANTISSA_BITS | mantissa) * (minima < 1)
    return registers.astype("<u2").reshape(-1, NUM_BUCKETS)


def band_width(threshold: float, miss_rate: float) -> int:
    """Return the largest LSH band width that meets ``miss_rate`` for pairs at ``threshold``."""
    widths = range(1, NUM_BUCKETS + 1)
    valid_widths = (
        w for w in widths if (1 - threshold**w) ** (NUM_BUCKETS // w) <= miss_rate
    )
    return max(valid_widths, default=1)


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit key for each LSH band of ``width`` registers.

    Empty buckets are first filled from non-empty ones, as in Shrivastava, "Optimal
    Densification". Otherwise short texts would collide on bands that are empty in both.
    """
    values = np.arange(NUM_BUCKETS, dtype=np.uint64) << 16 | registers
    row, bucket = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for probe_batch in np.split(_DENSIFICATION_ORDER, 1 << np.arange(BUCKET_BITS)):
        if not row.size:
            break
        probes = probe_batch[:, bucket]
        occupied = registers[row, probes] != 0
        values[row, bucket] = values[
            row, probes[occupied.argmax(axis=0), np.arange(len(row))]
        ]
        still_empty = ~occupied.any(axis=0)
        row = row[still_empty]
        bucket = bucket[still_empty]
    hashes = mix64(values + np.arange(NUM_BUCKETS, dtype=np.uint64) * GOLDEN_GAMMA)
    bands = hashes[:, : NUM_BUCKETS - NUM_BUCKETS % width].reshape(
        len(registers), NUM_BUCKETS // width, width
    )
    return bands.sum(axis=2).view(np.int64)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return one set's estimated Jaccard similarity to each other set, and the bucket counts used.

    Different minima can round to the same register, so the expected number of chance collisions
    for sets of these sizes is subtracted from the matches.
    """
    n_occupied = np.count_nonzero(other_registers | registers, axis=1)
    matches = n_occupied - np.count_nonzero(other_registers != registers, axis=1)
    total_sizes = size + other_sizes
    collisions = (
        size
        * other_sizes
        / total_sizes
        * np.interp(total_sizes / NUM_BUCKETS, _LOADS, _MEAN_WIDTHS)
    )
    return (matches - collisions) / (n_occupied - collisions), n_occupied
