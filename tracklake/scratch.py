"""Scratch storage in the shared directory configured by ``spark.checkpoint.dir``.

Each application creates its own subdirectory, which is deleted on exit. Checkpoints are never
stored on an executor's local disk, so they survive executor loss.
"""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tracklake import filesystem
from tracklake.session import default_settings, is_local_mode

_scope: ContextVar[ExitStack] = ContextVar("working_scope")
_application_folders: dict[str, str] = {}
# Shuffle files are not read again once a checkpoint is written, so clean up without waiting for GC.
_FREE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not is_local_mode(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tracklake-"))
    return context.getCheckpointDir()


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is cleaned up when the application exits."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        folder = f"{get_checkpoint_dir(spark).rstrip('/')}/tracklake-{uuid4().hex}"
        fs, hadoop_path = filesystem.resolve_path(spark, folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _application_folders[app_id] = folder
    return f"{_application_folders[app_id]}/{label}-{uuid4().hex[:12]}"


def resolve_output_root(spark: SparkSession, out: str | None) -> str:
    """Return ``out`` if given, otherwise a scratch path for a trial run."""
    return out or make_scratch_path(spark, "out")


def discard(spark: SparkSession, own_path: str) -> None:
    """Recursively delete a directory that the caller created during this run."""
    fs, hadoop_path = filesystem.resolve_path(spark, own_path)
    fs.delete(hadoop_path, True)


def _store(
    rows: DataFrame, own_path: str, partition_by: str | None = None
) -> DataFrame:
    spark = rows.sparkSession
    if scope := _scope.get(None):
        scope.callback(discard, spark, own_path)
    with default_settings(spark, _FREE_SHUFFLE_FILES):
        rows.write.parquet(own_path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(own_path)


def checkpoint(
    rows: DataFrame, *, inside: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Materialize ``rows`` and return a DataFrame with truncated lineage.

    The data is written as Parquet, so downstream steps can prune columns and the planner can choose
    between a broadcast and a shuffle join from its actual size. To stage data for a target dataset,
    set ``partition_by`` to its partition column and ``inside`` to a parent directory on the same
    file system.
    """
    if inside:
        return _store(rows, f"{inside}/checkpoint-{uuid4().hex}", partition_by)
    return _store(
        rows, make_scratch_path(rows.sparkSession, "checkpoint"), partition_by
    )


class RollingCheckpoint:
    """Checkpoints the state of an iterative job, deleting the previous checkpoint on each call."""

    def __init__(self) -> None:
        self._own_path = None

    def __call__(self, rows: DataFrame) -> DataFrame:
        previous_path, self._own_path = self._own_path, make_scratch_path(
            rows.sparkSession, "checkpoint"
        )
        checkpointed = _store(rows, self._own_path)
        if previous_path:
            discard(rows.sparkSession, previous_path)
        return checkpointed


def cache_in_scope(rows: DataFrame) -> DataFrame:
    """Cache ``rows`` until the enclosing ``working_scope`` exits.

    Lineage is preserved, so partitions cached on a lost executor are recomputed.
    """
    _scope.get().callback(rows.unpersist)
    return rows.persist()


@contextmanager
def working_scope() -> Iterator[None]:
    """Clean up the block's checkpoints and caches on exit, so long-running streams don't leak them."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield
