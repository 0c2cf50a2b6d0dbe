"""Read and write range-coded, checksummed token ids in document order.

A folder holds one Parquet file per *shard*, a range of document ids. Each row is a *frame*: the
ids and lengths of consecutive documents, plus their concatenated token ids encoded as
``range_coder`` blocks. Parquet is only the container: it provides Spark's commit protocol and
lets a reader start at any frame.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import accumulate, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from tracklake import filesystem
from tracklake.functions.vectors import array_literal
from tracklake.llm.arrays import to_list_array, lengths_to_offsets, batch_slices
from tracklake.llm.range_coder import BLOCK_IDS, checksum, decode_blocks, encode_blocks
from tracklake.llm.texts import chunks
from tracklake.llm.tokenizing import TextEncoder
from tracklake.session import get_shuffle_partitions

FRAME_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "blocks": pa.list_(pa.binary()),
    }
)
_FRAME_IDS = 32 * BLOCK_IDS
_LANES = 4096
_CHUNK_BYTES = 4 << 20
# A shard spans this many shuffle partitions, since larger tasks get a better word cache hit rate.
_PARTITIONS_PER_SHARD = 4
_PARQUET_OPTIONS = {
    "compression": "uncompressed",
    "parquet.block.size": str(16 << 20),
    "parquet.enable.dictionary": "false",
}


def _batch_frames[Frame](
    frames: Iterable[Frame], count_blocks: Callable[[Frame], int]
) -> Iterator[list]:
    """Group consecutive frames into batches with enough blocks to fill the coder's lanes."""
    frame_batch, n_blocks = [], 0
    for frame in frames:
        frame_batch.append(frame)
        n_blocks += count_blocks(frame)
        if n_blocks >= _LANES:
            yield frame_batch
            frame_batch, n_blocks = [], 0
    if frame_batch:
        yield frame_batch


def _build_raw_frames(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int
) -> Iterator[dict]:
    """Tokenize one shard and yield its frames with uncompressed blocks."""
    encoder, offset = None, 0
    for batch in batches:
        encoder = encoder or TextEncoder(tokenizer_json)
        for docs in (batch[rows] for rows in chunks(batch["text"], _CHUNK_BYTES)):
            encoded = encoder.encode(docs["text"])
            lengths = encoded.value_lengths().to_numpy() + np.int64(1)
            ids = np.insert(
                encoded.flatten().to_numpy(), np.cumsum(lengths - 1), end_id
            )
            ids = ids.astype(np.min_scalar_type(ids.max()))
            doc_offsets = lengths_to_offsets(lengths)
            for rows in batch_slices(lengths, _FRAME_IDS):
                frame_tokens = ids[doc_offsets[rows.start] : doc_offsets[rows.stop]]
                yield {
                    "shard": docs["shard"][0].as_py(),
                    "offset": offset,
                    "n_tokens": len(frame_tokens),
                    "doc_ids": docs["doc_id"][rows].to_pylist(),
                    "lengths": lengths[rows],
                    "blocks": np.split(
                        frame_tokens, range(BLOCK_IDS, len(frame_tokens), BLOCK_IDS)
                    ),
                }
                offset += len(frame_tokens)


def _transcode_frames(
    frames: Iterable[dict], transcode: Callable[[list], list]
) -> Iterator[list[dict]]:
    """Yield batches of frames, applying ``transcode`` to all blocks of a batch in one call."""
    for frame_batch in _batch_frames(frames, lambda frame: len(frame["blocks"])):
        # Arrow's allocator would otherwise retain freed buffers while the coder needs the memory.
        pa.default_memory_pool().release_unused()
        transcoded = iter(
            transcode([block for frame in frame_batch for block in frame["blocks"]])
        )
        for frame in frame_batch:
            frame["blocks"] = list(islice(transcoded, len(frame["blocks"])))
        yield frame_batch
        del transcoded, frame_batch[:]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shards: int | None = None,
) -> None:
    """Overwrite ``folder`` with the token ids of ``docs`` (``doc_id``, ``text``), in id order.

    ``tokenizer_file`` is a ``tokenizers`` JSON file, needed only on the driver. ``end_id`` is
    appended to every document, so a null or empty text produces just that token. Rows with a
    duplicate ``doc_id`` are all written, ordered by a hash of their text, and null ids sort first.
    Other columns are ignored. The texts are shuffled once.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    vocab_size = (
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    shards = shards or -(-get_shuffle_partitions(spark) // _PARTITIONS_PER_SHARD)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = _build_raw_frames(batches, tokenizer_json, end_id)
        for frame_batch in _transcode_frames(
            frames, partial(encode_blocks, vocabulary=vocab_size)
        ):
            yield pa.RecordBatch.from_pylist(frame_batch, FRAME_SCHEMA)

    # Break ties by source partition so that even identical rows can be spread across shards.
    sort_cols = ["doc_id", "digest", "origin"]
    filesystem.check_safe_to_overwrite(spark, folder)
    (
        docs.select(
            F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
        )
        .withColumns({"digest": F.xxhash64("text"), "origin": F.spark_partition_id()})
        .repartitionByRange(shards, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(F.spark_partition_id().alias("shard"), "doc_id", "text")
        .mapInArrow(encode_shard, from_arrow_schema(FRAME_SCHEMA))
        .write.options(**_PARQUET_OPTIONS)
        .parquet(folder, mode="overwrite")
    )


def _decode_documents(
    with_ids: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    frames = (frame for batch in batches for frame in batch.to_pylist())
    for frame_batch in _transcode_frames(frames, decode_blocks):
        for frame in frame_batch:
            ids, doc_offsets = np.concatenate(frame["blocks"]), lengths_to_offsets(
                frame["lengths"]
            )
            columns = {
                "doc_id": pa.array(frame["doc_ids"], pa.int64()),
                "start": frame["offset"] + doc_offsets[:-1],
                "n_tokens": frame["lengths"],
                "ids_crc32": [
                    checksum(tokens) for tokens in np.split(ids, doc_offsets[1:-1])
                ],
            }
            yield pa.record_batch(
                columns | ({"ids": to_list_array(ids, doc_offsets)} if with_ids else {})
            )


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Decode a folder into ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and optional ``ids``.

    ``start`` is the document's global token offset. Every block is decoded and its checksum
    verified regardless of ``with_ids``, and a corrupt block fails the read.
    """
    frames_df = spark.read.schema(from_arrow_schema(FRAME_SCHEMA)).parquet(folder)
    shard_sizes = dict(frames_df.groupBy("shard").sum("n_tokens").collect())
    preceding_sizes = (
        shard_sizes.get(shard, 0) for shard in range(max(shard_sizes, default=0))
    )
    shard_offsets = array_literal(
        list(accumulate(preceding_sizes, initial=0)), "array<bigint>"
    )
    frames_df = frames_df.withColumn(
        "offset", F.get(shard_offsets, "shard") + F.col("offset")
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    if with_ids:
        schema += ", ids array<int>"
    return frames_df.mapInArrow(partial(_decode_documents, with_ids), schema)
