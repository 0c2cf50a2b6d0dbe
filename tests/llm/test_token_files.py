import os
import struct
import zlib
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tracklake.llm.range_coder import (
    BLOCK_IDS,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from tracklake.llm.token_files import read_token_files, write_token_files
from tracklake.llm.tokenizing import TextEncoder

TEXT_FRAGMENTS = [*"aJsTéÉßíİΣ'.,<=1 \n\t\x1c\x85\u00a0\u030c\u0338𝒳", "'re"]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text("utf-8")
    return TextEncoder(tokenizer_json, cache_size=50), Tokenizer.from_str(
        tokenizer_json
    )


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
@settings(deadline=None, max_examples=300)
def test_cached_encoder_matches_reference_tokenizer(encoders, texts):
    cached_encoder, tokenizer = encoders
    texts = [
        *texts,
        " ".join(f"a{chr(code)}b {chr(code)}" for code in range(0xA0, 0x100)),
    ]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert cached_encoder.encode(pa.array(texts)).to_pylist() == expected


@given(
    st.lists(
        st.lists(st.integers(0, 4) | st.integers(0, 2**20 - 1), max_size=150),
        max_size=5,
    )
)
@settings(deadline=None, max_examples=60)
def test_blocks_round_trip(blocks):
    assert [
        ids.tolist() for ids in decode_blocks(encode_blocks(blocks, 2**20))
    ] == blocks


def test_each_context_order_improves_compression_and_blocks_are_independent():
    rng = np.random.default_rng(0)
    pairs = [
        id_ for a in range(8) for b in range(a, 8) for id_ in ([a, b] if a < b else [a])
    ]
    blocks = [
        rng.permutation(50_000)[:BLOCK_IDS],
        rng.integers(16, size=BLOCK_IDS),
        np.column_stack(
            [ids := rng.integers(16, size=BLOCK_IDS // 2), ids + 16]
        ).ravel(),
        np.resize(pairs, BLOCK_IDS),
        np.zeros(70, int),
    ]
    encoded = encode_blocks(blocks, 50_000)
    bit_rates = [8 * len(block) / BLOCK_IDS for block in encoded]
    assert (
        bit_rates[0] < 15.8
        and bit_rates[1] < 4.3
        and bit_rates[2] < 3.9
        and bit_rates[3] < 0.3
    )
    assert all(map(np.array_equal, decode_blocks(encoded[::-1]), blocks[::-1]))
    assert encode_blocks(blocks[-1:], 50_000) == encoded[-1:]


def test_binary_format_is_backward_compatible():
    blocks = [np.arange(i * 59) ** 2 % (i * 37 + 1) for i in range(70)]
    encoded = encode_blocks(blocks, 5000)
    assert zlib.crc32(b"".join(encoded)) == 3204611937
    assert all(map(np.array_equal, decode_blocks(encoded), blocks))


def test_corrupt_blocks_are_detected():
    (block,) = encode_blocks([np.random.default_rng(0).integers(300, size=60)], 300)
    # Simulate bit flips and truncation. Don't flip the last word, which has unused bits.
    offsets = range(len(block) - 8)
    flipped = [block[:i] + bytes([block[i] ^ 16]) + block[i + 1 :] for i in offsets]
    for corrupt_block in [*flipped, b"", block[:-3], block[:24]]:
        with pytest.raises(CorruptBlockError):
            decode_blocks([block, corrupt_block])


@pytest.mark.parametrize("block", [[-1], [10], [0] * (BLOCK_IDS + 1)])
def test_rejects_out_of_range_ids_and_oversized_blocks(block):
    with pytest.raises(ValueError):
        encode_blocks([block], 10)


def test_token_files_round_trip_in_doc_id_order(spark, out, tokenizer_file):
    texts = [*EDGE_CASE_TEXTS, generate_text(60_000, "long"), "a <|endoftext|> b"]
    texts += [generate_text(n, n) for n in range(40)]
    rows = [(50 - 3 * n, text) for n, text in enumerate(texts)]
    rows += [(None, "no id"), *[(2, "again")] * 2]
    write_token_files(
        with_conflicting_columns(documents(spark, rows)),
        out,
        tokenizer_file,
        1,
        shards=4,
    )
    stored = sorted(records(read_token_files(spark, out)), key=lambda row: row["start"])

    encode = partial(
        Tokenizer.from_file(tokenizer_file).encode, add_special_tokens=False
    )
    expected = [(n, [*encode(text or "").ids, 1]) for n, text in rows]
    assert_same_rows([(row["doc_id"], row["ids"]) for row in stored], expected)
    assert [row["doc_id"] for row in stored] == [
        None,
        *sorted(n for n, _ in rows if n is not None),
    ]
    offset = 0
    for row in stored:
        packed = struct.pack(f"<{len(row['ids'])}I", *row["ids"])
        assert (row["start"], row["ids_crc32"]) == (offset, zlib.crc32(packed))
        offset += row["n_tokens"]
    assert offset == sum(len(ids) for _, ids in expected)

    write_token_files(documents(spark, []), out, tokenizer_file, 1)
    assert read_token_files(spark, out).count() == 0
