"""An adaptive context-mixing range coder for blocks of token ids.

Four predictions are mixed for every id: the most recent successor of the previous two ids
(order 2), the most recent successor of the previous id (order 1), the observed frequencies
(order 0), and a uniform distribution for unseen ids. The weights are learned within each block by
online expectation-maximization (EM).

Each block starts with a fresh model, so it can be decoded independently. This also allows
vectorization across blocks, one *lane* each, so a coding step takes a few NumPy calls for all of
them. Only integers and correctly rounded operations are used, so the output is byte-identical
across platforms.

A block is a header (format, vocabulary size, number of ids, CRC-32 of the ids as little-endian
32-bit integers) followed by the encoded payload in big-endian 32-bit words.
"""

import struct
import zlib
from collections.abc import Iterator, Sequence

import numpy as np

from tracklake.llm.arrays import lengths_to_offsets

BLOCK_IDS = 4096
MAX_VOCABULARY = 1 << 20

_FORMAT = b"CMR1"
_HEADER = "<4sIII"
_HEADER_BYTES = 16
_GROUP_LANES = 32
_SCALE_BITS = 25
_SCALE = 1 << _SCALE_BITS
_LEAST_RANGE, _FIRST_RANGE = 1 << 30, 1 << 32
# The weights are updated at every step during warm-up, then periodically.
_LEARNING_RATE = np.float32(1 / 24)
_EAGER_STEPS = 128
_LEARNING_PERIOD = 7
# Two ranks form a unique context key: the low bits are its slot and the high bits its tag.
_CONTEXT_FACTOR, _SLOT_BITS = 4729, 10
_SLOTS = 1 << _SLOT_BITS
# Initial weights for order 2, order 1, order 0 and an unseen id. Each row is learned separately:
# no context is known, only order 1 is known, both are known, and both agree.
_INITIAL_WEIGHTS = np.array(
    [
        [0, 0, 0.2, 0.8],
        [0, 0.1, 0.3, 0.6],
        [0.2, 0.1, 0.3, 0.4],
        [0.15, 0.15, 0.3, 0.4],
    ],
    np.float32,
)


class CorruptBlockError(ValueError):
    """Raised when a block has an invalid header or a checksum mismatch."""


def checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of ``ids`` as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def _lane_groups(n_lanes: int) -> list[slice]:
    """Split lanes into groups small enough to transpose their blocks within the CPU cache."""
    return [
        slice(start, start + _GROUP_LANES) for start in range(0, n_lanes, _GROUP_LANES)
    ]


def _iter_lanes(table: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each lane's column of ``table``, truncated to its entry in ``lengths``."""
    for group in _lane_groups(len(lengths)):
        rows = table[: lengths[group].max(), group].copy().T.copy()
        yield from (row[:length] for row, length in zip(rows, lengths[group]))


def _flags_to_int(flags: np.ndarray) -> np.ndarray:
    return flags.astype(np.int32)


class _AdaptiveModel:
    """Adaptive model state for all lanes, updated identically by the encoder and decoder.

    Each lane represents an id by its 1-based *rank* of first appearance; rank 0 means no
    prediction. The probability interval covers the known ranks in order, then the whole
    vocabulary. Most arrays are 32-bit, since NumPy takes a slow path for mixed dtypes.
    """

    def __init__(self, vocab_sizes: np.ndarray, history: np.ndarray):
        """``history`` has one row of ranks per step, which must be filled before it is observed."""
        n_steps, n_lanes = history.shape
        self._history, self._lanes = history, n_lanes
        self._lane = np.arange(n_lanes, dtype=np.int32)
        self._step = 0
        self._refresh_at = 16
        self.known, self._total, self._last, self._before_last = np.zeros(
            (4, n_lanes), np.int32
        )
        # A rank's counts and its successor are read one step apart, so they share a cache line.
        self._pairs, self._lane_pair = (
            np.zeros((n_steps + 1, n_lanes, 2), np.int32),
            2 * self._lane,
        )
        self._below_and_count, self._after_one = (
            self._pairs.ravel(),
            self._pairs.ravel()[1:],
        )
        self._last_pair = self._pair(self._last)
        self._after_two = np.zeros(_SLOTS * n_lanes, np.int32)
        self._weights = np.repeat(_INITIAL_WEIGHTS, n_lanes, axis=0)
        # Reserve one extra unit per id, plus headroom for rounding errors.
        self._budgets = np.tile(
            (_SCALE - 2 * BLOCK_IDS - vocab_sizes).astype(np.float32), (4, 1)
        )
        self._budgets[3] /= vocab_sizes.astype(np.float32)

    def cell(self, ranks: np.ndarray) -> np.ndarray:
        """Return the flat index of each lane's rank in a (rank, lane) table."""
        return (ranks * self._lanes + self._lane).astype(np.intp)

    def _pair(self, ranks: np.ndarray) -> np.ndarray:
        return (ranks * (2 * self._lanes) + self._lane_pair).astype(np.intp)

    def _recount(self, lanes: slice, history: np.ndarray) -> None:
        width = history.shape[1]
        indices = history.astype(np.intp)
        indices *= width
        indices += np.arange(width)
        counts = np.bincount(
            indices.ravel(), minlength=(self.known[lanes].max() + 1) * width
        )
        counts = counts.astype(np.int32).reshape(-1, width)
        cum_counts = (counts.cumsum(axis=0, dtype=np.int32) - counts) * np.sign(counts)
        self._pairs[: len(counts), lanes, 0] = cum_counts << 16 | counts

    def _refresh_counts(self) -> None:
        """Rebuild order-0 counts when the history doubles, avoiding per-id cumulative updates."""
        for lanes in _lane_groups(self._lanes):
            self._recount(lanes, self._history[: self._step, lanes].copy())
        self._total[:] = self._step
        self._refresh_at *= 2

    def predict(self) -> None:
        """Mix the predictions for the next id of every lane."""
        if self._step == self._refresh_at:
            self._refresh_counts()
        context = self._before_last * _CONTEXT_FACTOR + self._last
        self._slot, self._tag = (
            self.cell(context & _SLOTS - 1),
            context >> _SLOT_BITS << 16,
        )
        untagged = self._after_two.take(self._slot) ^ self._tag
        self._second = untagged * _flags_to_int(untagged < 1 << 16)
        self._first = self._after_one.take(self._last_pair)
        agree = _flags_to_int(self._first == self._second)
        self._situation = self.cell(
            np.sign(self._first) + (np.sign(self._second) << agree)
        )
        self._mix = self._weights.take(self._situation, axis=0).T.copy()
        scaled_weights = self._mix * self._budgets
        scaled_weights[2] /= (self._total + 1).astype(np.float32)
        self._units = scaled_weights.astype(np.int32)
        self._units[2:] += 1

    def _learn_weights(self, masses: np.ndarray, sizes: np.ndarray) -> None:
        """Move each weight towards its predictor's share of the observed id's probability."""
        self._mix *= 1 - _LEARNING_RATE
        self._mix += masses * (_LEARNING_RATE / sizes.astype(np.float32))
        # Clamp to a minimum so that a weight can recover after a long run of misses.
        self._weights[self._situation] = np.maximum(self._mix, 2**-20).T

    def observe(
        self, ranks: np.ndarray, new_lanes: np.ndarray, new_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with each lane's observed id and return its interval start and size."""
        order2_size, order1_size, per_count, per_id = self._units
        pair_idx = self._pair(ranks)
        total = self._total[new_lanes]
        per_new_id = per_id[new_lanes]
        self._below_and_count[pair_idx[new_lanes]] = total << 16 | 1
        packed = self._below_and_count.take(pair_idx)
        starts = per_count * (packed >> 16)
        starts += order2_size * _flags_to_int(self._second < ranks)
        starts += order1_size * _flags_to_int(self._first < ranks)
        starts[new_lanes] += per_new_id * new_ids
        order2_mass = order2_size * _flags_to_int(self._second == ranks)
        order1_mass = order1_size * _flags_to_int(self._first == ranks)
        order0_mass = per_count * (packed & 0xFFFF)
        new_mass = np.zeros(self._lanes, np.int32)
        order0_mass[new_lanes], new_mass[new_lanes] = 0, per_new_id
        sizes = order2_mass + order1_mass + order0_mass + new_mass

        if self._step < _EAGER_STEPS or self._step % _LEARNING_PERIOD == 0:
            masses = np.array(
                [order2_mass, order1_mass, order0_mass, new_mass], np.float32
            )
            self._learn_weights(masses, sizes)
        self._after_one[self._last_pair] = ranks
        self._after_two[self._slot] = self._tag | ranks
        self.known, self._total[new_lanes] = np.maximum(self.known, ranks), total + 1
        self._before_last, self._last, self._last_pair = self._last, ranks, pair_idx
        self._step += 1
        return starts, sizes


class _DecodingModel(_AdaptiveModel):
    """Adaptive model with the inverse CDF lookup that only the decoder needs."""

    def __init__(self, vocab_sizes: np.ndarray, history: np.ndarray):
        super().__init__(vocab_sizes, history)
        self._rank_at = np.zeros(history.size + self._lanes, np.int16)

    def _recount(self, lanes: slice, history: np.ndarray) -> None:
        super()._recount(lanes, history)
        sorted_ranks = np.sort(np.ascontiguousarray(history.T, np.int32)).astype(
            np.int16
        )
        self._rank_at.reshape(-1, self._lanes)[: len(history), lanes] = sorted_ranks.T

    def locate(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rank covering each target, the lanes with an unseen id, and those ids."""
        order2_size, order1_size, per_count, per_id = self._units
        order1_offset, order2_offset = (
            targets - per_count * (self._below_and_count.take(self._pair(ranks)) >> 16)
            for ranks in (self._first, self._second)
        )
        order1_offset -= order2_size * _flags_to_int(self._second < self._first)
        order2_offset -= order1_size * _flags_to_int(self._first <= self._second)
        for offset, size in (
            (order1_offset, order1_size),
            (order2_offset, order2_size),
        ):
            targets = targets - np.minimum(offset * _flags_to_int(offset > 0), size)
        position = np.minimum(
            (targets.astype(float) / per_count).astype(np.int32), self._total
        )
        indices, (new_lanes,) = self.cell(position), (position == self._total).nonzero()
        ranks = self._rank_at.take(indices).astype(np.int32)
        ranks[new_lanes] = self._rank_at[indices[new_lanes]] = self.known[new_lanes] + 1
        return (
            ranks,
            new_lanes,
            (targets - per_count * self._total)[new_lanes] // per_id[new_lanes],
        )


def _rank_encode_blocks(
    blocks: Sequence[np.ndarray], n_steps: int, vocabulary: int
) -> tuple[np.ndarray, list]:
    """Return one row of ranks per block, padded with rank 1, and each block's ids in rank order."""
    ranks = np.ones((len(blocks), n_steps), np.int16)
    first_pos = np.zeros(vocabulary, np.int64)
    id_to_rank = np.zeros(vocabulary, np.int16)
    ids_by_rank = []
    for row, block in zip(ranks, blocks):
        ids = np.asarray(block, np.int64)
        positions = np.arange(len(block))
        if not 0 <= ids.min(initial=0) <= ids.max(initial=0) < vocabulary:
            raise ValueError(f"an id lies outside the vocabulary of {vocabulary}")
        first_pos[ids] = len(ids)
        np.minimum.at(first_pos, ids, positions)
        distinct = ids.compress(first_pos.take(ids) == positions)
        id_to_rank[distinct] = np.arange(1, len(distinct) + 1, dtype=np.int16)
        row[: len(ids)] = id_to_rank.take(ids)
        ids_by_rank.append(
            distinct.astype(np.int32) if len(distinct) else np.zeros(1, np.int32)
        )
    return ranks, ids_by_rank


def _propagate_carries(sums: np.ndarray) -> bytes:
    """Propagate carries between the per-word sums of interval starts and return the bytes."""
    low, high = (
        int.from_bytes(half.astype(">u4").tobytes()) for half in (sums, sums >> 32)
    )
    return (low + (high << 32)).to_bytes(4 * len(sums))


def encode_blocks(blocks: Sequence[np.ndarray], vocabulary: int) -> list[bytes]:
    """Independently encode each block of at most ``BLOCK_IDS`` ids below ``vocabulary``."""
    n_lanes = len(blocks)
    lengths = np.array([len(block) for block in blocks], np.int64)
    n_steps = int(lengths.max(initial=0))
    if n_steps > BLOCK_IDS or not 0 < vocabulary <= MAX_VOCABULARY:
        raise ValueError(
            f"a block holds {BLOCK_IDS} ids below {MAX_VOCABULARY} at most"
        )
    history, ids_by_rank = np.empty((n_steps, n_lanes), np.int16), []
    for group in _lane_groups(n_lanes):
        history.T[group], distinct = _rank_encode_blocks(
            blocks[group], n_steps, vocabulary
        )
        ids_by_rank += distinct
    offsets = lengths_to_offsets([len(ids) for ids in ids_by_rank]) - 1
    ids_by_rank = np.concatenate([*ids_by_rank, np.zeros(0, np.int32)])

    model = _AdaptiveModel(np.full(n_lanes, vocabulary), history)
    sums = np.zeros((n_steps + 1) * n_lanes, np.int64)
    write_pos = np.arange(n_lanes)
    low = np.zeros(n_lanes, np.int64)
    range_size = np.full(n_lanes, _FIRST_RANGE)
    for step, row in enumerate(history):
        model.predict()
        ranks = row.astype(np.int32)
        (new_lanes,), (finished,) = (ranks > model.known).nonzero(), (
            lengths <= step
        ).nonzero()
        starts, sizes = model.observe(
            ranks, new_lanes, ids_by_rank[offsets[new_lanes] + ranks[new_lanes]]
        )
        starts[finished], sizes[finished] = 0, _SCALE
        range_size >>= _SCALE_BITS
        low += range_size * starts
        range_size *= sizes
        (renorm_lanes,) = (range_size < _LEAST_RANGE).nonzero()
        flush_pos = write_pos[renorm_lanes]
        sums[flush_pos], low[renorm_lanes], write_pos[renorm_lanes] = (
            low[renorm_lanes],
            0,
            flush_pos + n_lanes,
        )
        range_size[renorm_lanes] <<= 32
    sums[write_pos] = low
    del model, history
    n_words = write_pos // max(n_lanes, 1) + 1
    rows = _iter_lanes(sums.reshape(n_steps + 1, n_lanes), n_words)
    return [
        struct.pack(_HEADER, _FORMAT, vocabulary, len(block), checksum(block))
        + _propagate_carries(row)
        for block, row in zip(blocks, rows)
    ]


def _parse_header(block: bytes) -> list[int]:
    if len(block) > _HEADER_BYTES and len(block) % 4 == 0:
        magic, vocabulary, length, crc = struct.unpack_from(_HEADER, block)
        if (
            magic == _FORMAT
            and 0 < vocabulary <= MAX_VOCABULARY
            and length <= BLOCK_IDS
        ):
            return [vocabulary, length, crc]
    raise CorruptBlockError("not a block of range-coded ids")


def decode_blocks(blocks: Sequence[bytes]) -> list[np.ndarray]:
    """Decode blocks, in any order, into ids. Raise ``CorruptBlockError`` if one is corrupt."""
    headers = np.array([_parse_header(block) for block in blocks], np.int64).reshape(
        -1, 3
    )
    vocab_sizes, lengths, checksums = headers.T
    n_lanes = len(blocks)
    n_steps = int(lengths.max(initial=0))
    words = np.frombuffer(b"".join(blocks), ">u4").astype(np.uint32)
    read_pos = (
        lengths_to_offsets([len(block) // 4 for block in blocks])[:-1]
        + _HEADER_BYTES // 4
    )

    history = np.zeros((n_steps, n_lanes), np.int16)
    rank_to_id = np.zeros((n_steps + 1) * n_lanes, np.int32)
    model = _DecodingModel(vocab_sizes, history)
    code = words[read_pos].astype(np.int64)
    range_size = np.full(n_lanes, _FIRST_RANGE)
    for step, row in enumerate(history):
        model.predict()
        range_size >>= _SCALE_BITS
        # Pin finished lanes to their first rank so that they access no further table entries.
        code[lengths == step] = 0
        ranks, new_lanes, new_ids = model.locate(
            (code // range_size).astype(np.int32) & _SCALE - 1
        )
        row[:], rank_to_id[ranks[new_lanes] * n_lanes + new_lanes] = ranks, new_ids
        starts, sizes = model.observe(ranks, new_lanes, new_ids)
        code -= range_size * starts
        range_size *= sizes
        (renorm_lanes,) = (range_size < _LEAST_RANGE).nonzero()
        read_pos[renorm_lanes] = next_pos = read_pos[renorm_lanes] + 1
        code[renorm_lanes] = code[renorm_lanes] << 32 | words.take(
            next_pos, mode="clip"
        )
        range_size[renorm_lanes] <<= 32
    ids_by_rank = _iter_lanes(rank_to_id.reshape(n_steps + 1, n_lanes), model.known + 1)
    del model, words
    decoded = [
        ids.take(ranks)
        for ids, ranks in zip(ids_by_rank, _iter_lanes(history, lengths))
    ]
    if [checksum(block) for block in decoded] != checksums.tolist():
        raise CorruptBlockError("a block's ids do not match its checksum")
    return decoded
