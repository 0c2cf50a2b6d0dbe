"""Write files with explicit names, such as a listener's dated snapshot.

Spark's writers generate their own file names and commit one folder at a time. Here each task
writes to hidden temporary files and then renames them, so readers never see partial files
and task retries are idempotent.
"""

from collections.abc import Iterator, Sequence
from functools import cache, partial
from itertools import groupby
from operator import itemgetter
from posixpath import dirname
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake import filesystem
from tracklake.functions.payloads import to_csv_line
from tracklake.operators.kernels import register_pickle_by_value

register_pickle_by_value(__name__)


def _concat_text_by_file(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Buffer]]:
    """Concatenate the text of consecutive rows for the same file into one buffer."""
    runs = pc.run_end_encode(batch["file"])
    offsets = pa.concat_arrays([pa.array([0], pa.int32()), runs.run_ends])
    texts = pc.binary_join(pa.ListArray.from_arrays(offsets, batch["text"]), b"")
    return zip(runs.values.to_pylist(), (text.as_buffer() for text in texts))


def _write_partition(
    uri: str, replace: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    arrow_fs, root = fs.FileSystem.from_uri(uri)
    chunks = (chunk for batch in batches for chunk in _concat_text_by_file(batch))
    files_written = 0
    ensure_dir = cache(arrow_fs.create_dir)
    for name, file_chunks in groupby(chunks, itemgetter(0)):
        if ".." in name.split("/"):
            raise ValueError(f"{name} lies outside the target folder")
        target_path = f"{root}/{name}"
        if not replace and arrow_fs.get_file_info(target_path).is_file:
            continue
        ensure_dir(dirname(target_path))
        temp_path = f"{dirname(target_path)}/.{uuid4().hex}.pending"
        with arrow_fs.open_output_stream(temp_path) as stream:
            for _, text in file_chunks:
                stream.write(text)
        arrow_fs.move(temp_path, target_path)
        files_written += 1
    yield pa.record_batch({"written": [files_written]})


def write_files(chunks: DataFrame, folder: str, replace: bool = True) -> int:
    """Write each ``file`` from the ``text`` of its consecutive rows and return the number written.

    Existing files are skipped if ``replace`` is false.
    """
    spark = chunks.sparkSession
    filesystem.make_folder(spark, folder)
    uri = quote(
        filesystem.qualify_path(spark, folder).replace("s3a://", "s3://", 1), safe=":/@"
    )
    counts = chunks.select("file", F.col("text").cast("binary")).mapInArrow(
        partial(_write_partition, uri, replace), "written bigint"
    )
    return counts.agg(F.sum("written")).first()[0] or 0


def write_csv_files(
    files: DataFrame,
    records: DataFrame,
    folder: str,
    header: str,
    columns: Sequence[str],
    order_by: Sequence[str],
    replace: bool = True,
) -> int:
    """Write one CSV per ``file`` in ``files``: a header, then its ``records`` sorted by ``order_by``."""
    headers = files.select("file", F.lit(header).alias("line"))
    lines = records.select("file", *order_by, to_csv_line(*columns).alias("line"))
    chunks = (
        headers.unionByName(lines, allowMissingColumns=True)
        .repartition("file")
        .sortWithinPartitions("file", *map(F.asc_nulls_first, order_by))
        .withColumn("text", F.concat("line", F.lit("\n")))
    )
    return write_files(chunks, folder, replace)
