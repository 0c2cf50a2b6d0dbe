"""An FM-index over a sequence of word ids, with batched phrase search.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications". The wavelet tree uses
the level-wise layout of Claude and Navarro, "The Wavelet Matrix".
"""

import numpy as np

from tracklake.llm.arrays import change_mask, lengths_to_offsets

_BIT_MASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)
_LOWER_BIT_MASKS = _BIT_MASKS - np.uint64(1)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence terminated by a unique zero sentinel.

    Uses prefix doubling, sorting only the suffixes that are still tied on each pass.
    """
    rank = symbols.astype(np.int64)
    order = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    base = max(len(symbols), int(symbols.max()) + 1)
    prefix_length = 1
    while tied.size:
        suffixes = order[tied]
        keys = rank[suffixes] * base + rank.take(suffixes + prefix_length, mode="clip")
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        is_group_start = change_mask(keys[key_order])
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied.compress(~(is_group_start & np.roll(is_group_start, -1)))
        prefix_length *= 2
    return order


class RankBitVector:
    """Packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return self._words[places >> 6] & _BIT_MASKS[places & 63] != 0

    def rank(self, places: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word = places >> 6
        return self._before[word] + np.bitwise_count(
            self._words[word] & _LOWER_BIT_MASKS[places & 63]
        )


class WaveletTree:
    """A sequence stored as one bit vector per symbol bit, least significant bit first.

    Descending the levels performs a radix sort, mapping each position to the number of smaller
    symbols in the sequence plus the rank of its own symbol.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            ones = symbols & (1 << bit) != 0
            self._levels.append(RankBitVector(ones))
            symbols = np.concatenate([symbols.compress(~ones), symbols.compress(ones)])

    def sorted_rank(
        self, places: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position.

        If ``symbols`` is omitted, use the symbol stored at each position.
        """
        for bit, level in enumerate(self._levels):
            is_one = level[places] if symbols is None else symbols & (1 << bit) != 0
            ones = level.rank(places)
            places = np.where(is_one, level.zeros + ones, places - ones)
        return places


class FMIndex:
    """Burrows-Wheeler index of positive symbols that samples every ``sampling``-th position."""

    def __init__(self, symbols: np.ndarray, sampling: int = 8):
        terminated = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(terminated)
        is_sampled = suffix_array % sampling == 0
        self._size = len(terminated)
        self._transform = WaveletTree(terminated[suffix_array - 1])
        self._sampled = RankBitVector(is_sampled)
        self._positions = suffix_array.compress(is_sampled)

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and the occurrence count of each phrase ``symbols[start:end]``.

        Uses backward search, dropping a phrase as soon as no suffix matches. Phrases must be
        non-empty and must not contain a symbol greater than the largest indexed symbol.
        """
        rows = np.array([[0], [self._size]]).repeat(len(starts), axis=1)
        pending, pos = np.arange(len(starts)), ends - 1
        while pending.size:
            bounds = self._transform.sorted_rank(rows[:, pending], symbols[pos])
            rows[:, pending] = bounds
            active = (bounds[0] < bounds[1]) & (pos > starts[pending])
            pending, pos = pending[active], pos[active] - 1
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's suffix position by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while pending.size:
            is_sampled = self._sampled[rows]
            positions[pending[is_sampled]] = (
                self._positions[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
            steps += 1
        return positions
