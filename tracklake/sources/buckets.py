"""Parquet datasets hash-partitioned by key, so that lookups scan only the relevant buckets."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracklake import filesystem
from tracklake.scratch import discard, make_scratch_path
from tracklake.session import get_shuffle_partitions
from tracklake.sources.tables import create_empty_df

_BUCKET_COLUMN = "key_bucket"


@dataclass(frozen=True)
class HashBuckets:
    """Partitions rows into ``count`` bucket directories by the hash of ``column``."""

    column: str
    count: int

    def _number(self) -> Column:
        return F.pmod(F.xxhash64(self.column), F.lit(self.count))

    def write(self, df: DataFrame, folder: str) -> None:
        """Write ``df`` by bucket. Rebalancing gives each small bucket one file and splits skewed ones."""
        bucketed = df.withColumn(_BUCKET_COLUMN, self._number()).hint(
            "rebalance", _BUCKET_COLUMN
        )
        bucketed.write.parquet(folder, mode="overwrite", partitionBy=_BUCKET_COLUMN)

    def holding(self, keys: DataFrame, folders: Sequence[str]) -> list[list[str]]:
        """Return the bucket paths that may contain ``keys``, as one list per entry in ``folders``."""
        bucket_names = {
            f"{_BUCKET_COLUMN}={n}"
            for (n,) in keys.select(self._number()).distinct().collect()
        }
        listings = (
            filesystem.list_names(keys.sparkSession, folder) for folder in folders
        )
        return [
            [f"{folder}/{name}" for name in listing if name in bucket_names]
            for folder, listing in zip(folders, listings)
        ]


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Recursively read Parquet directories, returning an empty DataFrame if none are given."""
    if not folders:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(*folders, recursiveFileLookup=True)


class BucketedCopy:
    """A bucketed scratch copy of a table for repeated small lookups, rebuilt when its source files change."""

    def __init__(self, load: Callable[[], DataFrame], column: str):
        self._load, self._column = load, column
        self._files = self._own_folder = self._buckets = None

    def around(self, keys: DataFrame) -> DataFrame:
        """Return a superset of the rows matching ``keys``, pruning buckets where possible."""
        table = self._load()
        spark = table.sparkSession
        input_files = set(table.inputFiles())
        if not input_files:
            return table
        if input_files != self._files:
            if self._own_folder:
                discard(spark, self._own_folder)
            self._files, self._own_folder = input_files, make_scratch_path(
                spark, "buckets"
            )
            self._buckets = HashBuckets(self._column, get_shuffle_partitions(spark))
            self._buckets.write(table, self._own_folder)
        return read_folders(
            spark, *self._buckets.holding(keys, [self._own_folder]), table.schema
        )
