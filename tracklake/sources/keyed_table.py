"""Upserts and deletes on plain Parquet."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracklake import filesystem
from tracklake.operators.joins import lookup
from tracklake.operators.ranking import first_per_group
from tracklake.schemas import BIGINT, BOOLEAN, build_schema
from tracklake.scratch import discard
from tracklake.session import get_shuffle_partitions
from tracklake.sources.batches import format_batch_name, publish_once
from tracklake.sources.buckets import HashBuckets, read_folders
from tracklake.sources.tables import create_empty_df

DELETED_COLUMN = "_deleted"
_FULL_COPY_SUFFIX = "-full"
_BUCKET_COUNT_PREFIX = "_buckets-"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as a full snapshot plus delta batches.

    A merge writes only changed rows, so its cost does not grow with the table. After
    ``max_batches`` merges, the deltas are compacted into a new snapshot to keep reads fast. Nothing
    is rewritten in place. Batches written by this run are deleted once two newer snapshots exist,
    which gives in-flight readers time to finish.

    A ``bucketed`` table is hash-partitioned by its first key column, so key lookups scan only the
    relevant buckets. The bucket count is the session's shuffle partition count at table creation.
    """

    spark: SparkSession
    folder: str
    key: Sequence[str]
    schema: StructType
    max_batches: int = 32
    bucketed: bool = False
    _own_batches: list[str] = field(default_factory=list, init=False, repr=False)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has already been merged."""
        return any(
            name.startswith(format_batch_name(batch_id)) for name in self._batches()
        )

    def merge(self, batch_id: int, changes: DataFrame) -> None:
        """Upsert rows by key, and delete those whose ``DELETED_COLUMN`` is true.

        Batch ids must be increasing. Merging the same batch again is a no-op.
        """
        if self.has(batch_id):
            return
        batch_name = format_batch_name(batch_id)
        previous_batches = self._current_batches()
        is_deleted = (
            F.col(DELETED_COLUMN) if DELETED_COLUMN in changes.columns else F.lit(False)
        )
        if not previous_batches:
            snapshot = changes.filter(~is_deleted).select(self.schema.names)
            self._publish(snapshot, batch_name + _FULL_COPY_SUFFIX)
            return
        metadata_columns = [
            F.lit(batch_id).cast(BIGINT).alias("_batch"),
            is_deleted.alias(DELETED_COLUMN),
        ]
        self._publish(changes.select(*self.schema.names, *metadata_columns), batch_name)
        if len(previous_batches) >= self.max_batches:
            self._publish(self.read(), batch_name + _FULL_COPY_SUFFIX)
            while self._own_batches[0] < previous_batches[0]:
                discard(self.spark, f"{self.folder}/{self._own_batches.pop(0)}")

    def revise(self, batch_id: int, old: DataFrame, new: DataFrame) -> None:
        """Replace the stored rows ``old`` with ``new``, writing only the diff. Keys must be non-null."""
        values = F.struct(*(name for name in self.schema.names if name not in self.key))
        changes = (
            old.select(*self.key, values.alias("_old"))
            .join(new.select(*self.key, values.alias("_new")), list(self.key), "full")
            .filter("NOT _old <=> _new")
        )
        self.merge(
            batch_id,
            changes.select(*self.key, "_new.*", F.isnull("_new").alias(DELETED_COLUMN)),
        )

    def _publish(self, df: DataFrame, batch_name: str) -> None:
        if self.bucketed and not self._batches() and not self._buckets():
            n_buckets = get_shuffle_partitions(self.spark)
            filesystem.make_folder(
                self.spark, f"{self.folder}/{_BUCKET_COUNT_PREFIX}{n_buckets}"
            )
        if buckets := self._buckets():
            publish_once(df, self.folder, batch_name, buckets.write)
        else:
            publish_once(df, self.folder, batch_name)
        self._own_batches.append(batch_name)

    def _buckets(self) -> HashBuckets | None:
        for name in filesystem.list_names(self.spark, self.folder):
            if name.startswith(_BUCKET_COUNT_PREFIX):
                return HashBuckets(
                    self.key[0], int(name.removeprefix(_BUCKET_COUNT_PREFIX))
                )
        return None

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``matching``, a DataFrame of key columns."""
        folders = [f"{self.folder}/{name}" for name in self._current_batches()]
        if not folders:
            return create_empty_df(self.spark, self.schema)
        buckets = (
            matching is not None and self.key[0] in matching.columns and self._buckets()
        )
        paths_by_batch = (
            buckets.holding(matching, folders)
            if buckets
            else [[path] for path in folders]
        )

        def scan(schema: StructType, paths: list[str]) -> DataFrame:
            df = read_folders(self.spark, paths, schema)
            if matching is None:
                return df
            return lookup(df, matching, matching.columns, "left_semi").select(
                schema.names
            )

        snapshot = scan(self.schema, paths_by_batch[0])
        delta_paths = list(chain(*paths_by_batch[1:]))
        if not delta_paths:
            return snapshot
        delta_schema = StructType(
            [*self.schema, *build_schema(_batch=BIGINT, _deleted=BOOLEAN)]
        )
        latest_changes = first_per_group(
            scan(delta_schema, delta_paths), self.key, [F.desc("_batch")]
        )
        join_conditions = [
            snapshot[name].eqNullSafe(latest_changes[name]) for name in self.key
        ]
        upserts = latest_changes.filter(~F.col(DELETED_COLUMN)).select(
            self.schema.names
        )
        return snapshot.join(latest_changes, join_conditions, "left_anti").unionByName(
            upserts
        )

    def next_batch_id(self) -> int:
        """Return the next batch id, for merges that are not assigned one by a streaming query."""
        batches = self._batches()
        return int(batches[-1].split("-")[1]) + 1 if batches else 0

    def _batches(self) -> list[str]:
        names = filesystem.list_names(self.spark, self.folder)
        return [name for name in names if name.startswith("batch-")]

    def _current_batches(self) -> list[str]:
        """List the latest full snapshot and the delta batches after it."""
        batches = self._batches()
        latest_snapshot = max(
            (name for name in batches if name.endswith(_FULL_COPY_SUFFIX)), default=""
        )
        return [name for name in batches if name >= latest_snapshot]
