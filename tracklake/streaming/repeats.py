"""Streaming deduplication without a watermark, so duplicates may arrive arbitrarily late."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.operators.kernels import register_pickle_by_value

register_pickle_by_value(__name__)


def _deduplicate_arrow_batches(
    keys: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed_keys = pa.table(batch.select(keys)).append_column(
            "place", [np.arange(len(batch))]
        )
        first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("place", "min")]
        )
        yield batch.take(first_indices["place_min"].to_numpy())


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, from the batch in which the key first appears.

    Streaming deduplication has no map-side step, so all duplicates of a hot key would be shuffled
    to the task that holds its state. Each Arrow batch is deduplicated first to reduce this skew.
    """
    # The state store compares keys bytewise, so add zero to normalize -0.0 to 0.0.
    double_keys = [
        name for name, dtype in stream.dtypes if name in keys and dtype == "double"
    ]
    return (
        stream.withColumns({name: F.col(name) + 0.0 for name in double_keys})
        .mapInArrow(partial(_deduplicate_arrow_batches, list(keys)), stream.schema)
        .dropDuplicates(list(keys))
    )
