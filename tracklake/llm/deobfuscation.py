"""Restore words obfuscated by leetspeak, spacing or repetition using a noisy channel model.

Each input character has a few weighted candidate decodings, so a word forms a lattice. Viterbi
decoding finds the path that minimizes the channel cost plus the character language model cost.
Costs are negative log probabilities in hundredths of a nat.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm.arrays import (
    change_mask,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from tracklake.llm.texts import (
    WHITE_SPACE,
    Words,
    build_byte_class_table,
    chunks,
    from_bytes,
    make_text_udf,
    to_bytes,
    translate,
)

# Common leetspeak characters and the letters they can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
}
SPACERS = " .-_*~/"
RESTORE_CHUNK_BYTES = 2 << 20

_LOOKALIKE_COST = 200
_MASKED_VOWEL_COST = 300
_SPACER_COST = 150
_DOUBLED_COST, _STRETCHED_COST = 800, 50
_DROPPED = 256
_MAX_UNIT_LENGTH = 64

# The model's 32 symbols: a word boundary, the letters, and one each for digits, punctuation,
# UTF-8 lead bytes, UTF-8 continuation bytes, and all other characters.
_SYMBOLS = build_byte_class_table(
    WHITE_SPACE,
    *(letter.encode() for letter in ascii_lowercase),
    digits.encode(),
    b".,;:!?",
    bytes(range(0xC0, 0x100)),
    bytes(range(0x80, 0xC0)),
)
_BOUNDARY = 0
_DIGIT = 27
_STOP = 28
_FIRST_BYTE = 29
_FURTHER_BYTE = 30
_BITS, _ORDER = 5, 4
_N_SYMBOLS = 1 << _BITS
_N_CONTEXTS = 1 << _BITS * (_ORDER - 1)


def _candidate_decodings(
    repeat: int, is_inner: bool, byte: int
) -> list[tuple[int, int]]:
    """Return a byte's (decoding, cost) candidates. ``repeat`` is 1 in a pair, 2 in a longer run."""
    char, candidates = chr(byte), [(byte, 0)]
    candidates += [
        (ord(letter), _LOOKALIKE_COST) for letter in LOOKALIKES.get(char, "")
    ]
    if is_inner and char == "*":
        candidates += [(vowel, _MASKED_VOWEL_COST) for vowel in b"aeiou"]
    if is_inner and char in SPACERS:
        candidates.append((_DROPPED, _SPACER_COST))
    if repeat and (
        char in ascii_lowercase or char in LOOKALIKES and (is_inner or char in digits)
    ):
        candidates.append((_DROPPED, _DOUBLED_COST if repeat == 1 else _STRETCHED_COST))
    return candidates


_CHANNEL = [
    _candidate_decodings(*args) for args in product(range(3), (False, True), range(256))
]
_N_ARCS = np.array([len(candidates) for candidates in _CHANNEL])
_FIRST_ARC = lengths_to_offsets(_N_ARCS)
_ARC_BYTE, _ARC_COST = np.concatenate(_CHANNEL).T.copy()
_ARC_SYMBOL = np.array([*_SYMBOLS, _BOUNDARY])[_ARC_BYTE]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count symbol 4-grams, truncating the context at word boundaries."""
    counts = np.zeros(_N_CONTEXTS * _N_SYMBOLS, np.int64)
    for batch in batches:
        for rows in chunks(batch["text"]):
            symbols = translate(
                to_bytes(pc.ascii_lower(batch["text"][rows]))[0], _SYMBOLS
            )
            ngrams, in_word = symbols.astype(np.int32), True
            for lag in range(1, _ORDER):
                lagged = np.roll(symbols, lag) * in_word
                ngrams |= lagged.astype(np.int32) << _BITS * lag
                in_word = lagged != _BOUNDARY
            np.add.at(counts, ngrams, 1)
    observed = np.flatnonzero(counts)
    yield pa.record_batch({"gram": observed, "count": counts[observed]})


def _unit_starts(words: Words) -> np.ndarray:
    """Return the start offset of each decoding unit: a word or a run of spaced-out letters."""
    lengths = words.ends - words.starts
    second = translate(words.data[words.starts + 1], _SYMBOLS)
    is_single = (lengths == 1) | (lengths == 2) & (
        (second == _STOP) | (second == _FURTHER_BYTE)
    )
    follows_single = (
        is_single & np.roll(is_single, 1) & (words.starts == np.roll(words.ends, 1) + 1)
    )
    is_spaced = follows_single & (
        np.roll(follows_single, 1) | np.roll(follows_single, -1)
    )
    is_start = np.zeros(len(words.data) + 1, bool)
    is_start[words.starts[~is_spaced]] = is_start[words.offsets] = True
    starts = np.flatnonzero(is_start)
    long_units = np.flatnonzero(np.diff(starts) > _MAX_UNIT_LENGTH)
    n_splits = (starts[long_units + 1] - starts[long_units] - 1) // _MAX_UNIT_LENGTH
    long_units = long_units.repeat(n_splits)
    return np.insert(
        starts,
        long_units + 1,
        starts[long_units] + _MAX_UNIT_LENGTH * concat_ranges(1, n_splits),
    )


def _build_lattice(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's channel index and the indices of ambiguous units containing a letter."""
    symbols = translate(data, _SYMBOLS)
    is_start = np.zeros(len(data), bool)
    is_start[offsets[:-1]] = True
    is_repeat = ~change_mask(data) & ~is_start
    repeat = is_repeat.astype(np.int16) + (
        is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
    )
    is_letter = (symbols > _BOUNDARY) & (symbols < _DIGIT) | (symbols == _FIRST_BYTE)
    may_be_letter = is_letter | np.isin(data, list(map(ord, LOOKALIKES)), kind="table")
    is_inner = np.roll(may_be_letter & ~is_start, -1)
    channel_ids = (2 * repeat + is_inner) * 256 + data
    ambiguous = np.logical_or.reduceat((_N_ARCS > 1)[channel_ids], offsets[:-1])
    return channel_ids, np.flatnonzero(
        ambiguous & np.logical_or.reduceat(is_letter, offsets[:-1])
    )


@dataclass(frozen=True)
class CharacterModel:
    """Within-word character 4-gram model, stored as a fixed 4 MB cost table."""

    costs: np.ndarray

    def _decode(self, units: pa.Array) -> pa.Array:
        """Viterbi-decode all units in lockstep, one byte per step."""
        data, offsets = to_bytes(units)
        channel_ids, unit = _build_lattice(data, offsets)
        context, cost, parent = np.zeros((3, len(unit)), np.int64)
        backpointers = []
        while unit.size:
            entries = channel_ids[offsets[unit] + len(backpointers)]
            path = segment_ids(_N_ARCS[entries])
            arc = concat_ranges(_FIRST_ARC[entries], _N_ARCS[entries])
            unit, context, symbol = unit[path], context[path], _ARC_SYMBOL[arc]
            ngram = context << _BITS | symbol
            emits = _ARC_BYTE[arc] != _DROPPED
            cost = cost[path] + _ARC_COST[arc] + emits * self.costs[ngram]
            pos = offsets[unit] + len(backpointers)
            active = pos + 1 < offsets[unit + 1]
            context = (
                np.where(emits, ngram % _N_CONTEXTS * (symbol != _BOUNDARY), context)
                * active
            )
            state = unit * _N_CONTEXTS + context
            sort_order = np.argsort(state << 20 | cost, kind="stable")
            best = sort_order[change_mask(state[sort_order])]
            backpointers.append(
                (pos[best], _ARC_BYTE[arc[best]], parent[path[best]], ~active[best])
            )
            parent = np.flatnonzero(active[best])
            unit, context, cost = (
                values[best[parent]] for values in (unit, context, cost)
            )
        decoded = data.astype(np.int16)
        selected = np.zeros(0, np.int64)
        for pos, byte, parent, is_final in reversed(backpointers):
            selected = np.append(selected, np.flatnonzero(is_final))
            decoded[pos[selected]] = byte[selected]
            selected = parent[selected]
        keep_mask = decoded != _DROPPED
        return from_bytes(
            decoded[keep_mask].astype(np.uint8),
            lengths_to_offsets(segment_sums(keep_mask, offsets)),
        )

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely decoding, lower-cased. Distinct words are decoded once."""
        words = Words.of(pc.utf8_lower(texts))
        starts = _unit_starts(words)
        units = from_bytes(words.data, starts).dictionary_encode()
        data, offsets = to_bytes(self._decode(units.dictionary).take(units.indices))
        lines = from_bytes(data, offsets[np.searchsorted(starts, words.offsets)])
        return pc.binary_slice(lines, 0, -1).cast(pa.string())

    def restored(self, text: Column | str) -> Column:
        """Deobfuscate and lower-case a text column. Null text becomes an empty string.

        Numbers and other words without letters are left unchanged. An unbroken run of more than 64
        bytes is decoded in 64-byte chunks.
        """
        return make_text_udf(self.restore, "string", RESTORE_CHUNK_BYTES)(text)


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit an n-gram model on the full ``text`` of all documents, with Witten-Bell interpolation."""
    ngram_counts = (
        docs.select(F.concat_ws("", "text", F.lit(" ")).alias("text"))
        .mapInArrow(_count_ngrams, "gram bigint, count bigint")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros(_N_CONTEXTS * _N_SYMBOLS)
    counts[ngram_counts["gram"].to_numpy()] = ngram_counts["count"].to_numpy()
    probs = np.full(_N_SYMBOLS, 1 / _N_SYMBOLS)
    for order in range(1, _ORDER + 1):
        order_counts = counts.reshape(-1, *[_N_SYMBOLS] * order).sum(axis=0)
        n_types = np.maximum(np.count_nonzero(order_counts, axis=-1, keepdims=True), 1)
        probs = (order_counts + n_types * probs) / (
            order_counts.sum(axis=-1, keepdims=True) + n_types
        )
    return CharacterModel(np.rint(-100 * np.log(probs.ravel())).astype(np.int32))
