"""Tokenize text with the ``tokenizers`` library, caching the token ids of each distinct word."""

import json
import re
from collections.abc import Callable
from functools import partial
from itertools import chain
from operator import attrgetter
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tracklake.llm.arrays import to_list_array, lengths_to_offsets
from tracklake.llm.texts import (
    WHITE_SPACE,
    build_byte_class_table,
    chunks,
    from_bytes,
    to_bytes,
    translate,
)

# Normalizer and pre-tokenizer for lowercase BPE vocabularies with end-of-word markers. They drop
# whitespace and never let a token span a letter-to-punctuation boundary, so both are safe splits.
WORD_FRONT_END = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

_BYTE_CLASSES = build_byte_class_table(
    WHITE_SPACE, ascii_letters.encode(), punctuation.encode()
)
_SPACE, _LETTER, _PUNCTUATION = range(3)
_PLAIN_WORD_PATTERN = r"^[a-z\xDF-\xF6\xF8-\xFF]+$"
# Code points that byte-level vocabularies use for non-ASCII bytes that are unprintable in Latin-1.
_UNPRINTABLE_CODE_POINTS = {
    byte: 0x122 + i for i, byte in enumerate([*range(0x80, 0xA1), 0xAD])
}
_BYTE_TO_CODE_POINT = np.array(
    [_UNPRINTABLE_CODE_POINTS.get(byte, byte) for byte in range(256)], "<u2"
)
_WORD_BATCH_BYTES = 1 << 14


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts after whitespace and at letter-to-punctuation boundaries.

    Returns the pieces and the index of each text's first piece. A-Z is lowercased only when
    followed by ASCII, since no combining mark can then attach to the letter.
    """
    data, offsets = to_bytes(texts)
    classes = translate(data, _BYTE_CLASSES)
    is_start = np.zeros(len(data) + 1, bool)
    prev_class, next_class = classes[:-1], classes[1:]
    is_start[1:-1] = (prev_class == _SPACE) | (prev_class == _LETTER) & (
        next_class == _PUNCTUATION
    )
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    lowercased = data | ((classes == _LETTER) & (np.roll(data, -1) < 0x80)) * np.uint8(
        0x20
    )
    pieces = from_bytes(lowercased, starts).view(pa.string())
    return pc.ascii_rtrim_whitespace(pieces), np.searchsorted(starts, offsets)


class TextEncoder:
    """Encodes texts like ``Tokenizer.encode`` without special tokens, padding or truncation.

    If the tokenizer matches ``WORD_FRONT_END``, the ids of about ``cache_size`` words are cached.
    Other tokenizers, and texts that contain an added token, fall back to uncached encoding.
    """

    def __init__(self, tokenizer_json: str, cache_size: int = 1_000_000):
        config = json.loads(tokenizer_json)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = config["added_tokens"]
        self._added = "|".join(re.escape(token["content"]) for token in added_tokens)
        self._by_words = all(
            config[key] == expected for key, expected in WORD_FRONT_END.items()
        )
        self._by_words &= not any(token["normalized"] for token in added_tokens)
        self._cache_size = cache_size
        self._words, self._ids = pa.array([], pa.string()), self._encode_each(
            pa.array([])
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        return pa.array(
            (encode(text).ids for text in texts.to_pylist()), pa.list_(pa.int32())
        )

    def _encode_plain_words(self, words: pa.Array) -> pa.ListArray:
        """Encode lowercase Latin words, which need no preprocessing beyond byte-level mapping."""
        data, _ = to_bytes(pc.binary_join_element_wise(words, "", " "))
        byte_level_text = _BYTE_TO_CODE_POINT.take(data).tobytes().decode("utf-16-le")
        tokens = list(map(self._tokenizer.model.tokenize, byte_level_text.split()))
        ids = np.fromiter(map(attrgetter("id"), chain.from_iterable(tokens)), np.int32)
        return to_list_array(
            ids, lengths_to_offsets(np.fromiter(map(len, tokens), np.int64))
        )

    def _remember(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
    ) -> np.ndarray:
        batches = (encode(words[rows]) for rows in chunks(words, _WORD_BATCH_BYTES))
        self._ids = pa.concat_arrays([self._ids, *batches])
        self._words = pa.concat_arrays([self._words, words])
        return np.arange(len(self._words) - len(words), len(self._words))

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct ``words``, encoding and storing any cache misses."""
        positions = pc.index_in(self._words, words)
        cache_idx = np.full(len(words), -1)
        cache_idx[positions.drop_null().to_numpy()] = np.flatnonzero(
            positions.is_valid()
        )
        misses = np.flatnonzero(cache_idx < 0)
        plain_misses = misses[
            np.asarray(
                pc.match_substring_regex(words.take(misses), _PLAIN_WORD_PATTERN)
            )
        ]
        cache_idx[plain_misses] = self._remember(
            words.take(plain_misses), self._encode_plain_words
        )
        cache_idx[cache_idx < 0] = self._remember(
            words.filter(cache_idx < 0), self._encode_each
        )
        ids = self._ids.take(cache_idx)
        if len(self._words) > self._cache_size:
            self._words, self._ids = words, ids
        return ids

    def _encode_by_words(self, texts: pa.Array) -> pa.ListArray:
        pieces, text_offsets = _pre_tokenize(texts)
        pieces = pieces.dictionary_encode()
        ids = self._recall(pieces.dictionary).take(pieces.indices)
        return to_list_array(ids.values, ids.offsets.to_numpy()[text_offsets])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        if not self._by_words:
            return self._encode_each(texts)
        ids = self._encode_by_words(texts)
        has_added_token = pc.match_substring_regex(texts, self._added)
        if self._added and has_added_token.true_count:
            return pc.if_else(
                has_added_token,
                self._encode_each(pc.if_else(has_added_token, texts, "")),
                ids,
            )
        return ids
