"""Bronze, silver and gold streams that compute daily listeners per track from library files."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.plans import momentum
from tracklake.plans.momentum import LISTENER_DAY_KEY, BASELINE_DAY, TRACK_DAY_KEY
from tracklake.schemas import (
    BIGINT,
    DATE,
    SNAPSHOT_LINE_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from tracklake.scratch import checkpoint
from tracklake.sources.batches import format_batch_name, publish_once, stream_batches
from tracklake.sources.keyed_table import KeyedTable
from tracklake.streaming.history import land_files
from tracklake.streaming.runner import Running, for_each_batch, start_layers

_DAILY_LIBRARY_SCHEMA = build_schema(
    listener_id=BIGINT,
    day=DATE,
    arrived_at=TIMESTAMP,
    delivery=STRING,
    spotify_id=STRING,
)
_COUNTS_SCHEMA = build_schema(
    day=DATE, spotify_id=STRING, n_gained=BIGINT, n_lost=BIGINT, n_listeners=BIGINT
)
_COUNT_DELTA_SCHEMA = _COUNTS_SCHEMA[:-1]


def log_moves(
    spark: SparkSession,
    load_libraries: Callable[[], DataFrame],
    bronze: str,
    out: str,
    interval: str | None = None,
) -> Running:
    """Maintain daily libraries in ``out/libraries`` and append their deltas to ``out/moves``.

    Deltas are written first, so a retried batch never finds the libraries already updated
    but the deltas missing.
    """
    key_columns = [*LISTENER_DAY_KEY, "spotify_id"]
    log = f"{out}/moves"
    table = KeyedTable(
        spark, f"{out}/libraries", key_columns, _DAILY_LIBRARY_SCHEMA, bucketed=True
    )
    if not table.next_batch_id():
        baseline = checkpoint(momentum.baseline_libraries(load_libraries()))
        publish_once(momentum.baseline_deltas(baseline), log, format_batch_name(0))
        table.merge(0, baseline)

    def update_libraries(batch: DataFrame, batch_id: int) -> None:
        if table.has(table_batch_id := batch_id + 1):
            return
        first_days = checkpoint(
            batch.groupBy("listener_id").agg(F.min("day").alias("first_day"))
        )
        stored = table.read(matching=first_days.select("listener_id"))
        before = checkpoint(momentum.libraries_from_prior_snapshot(stored, first_days))
        after = checkpoint(momentum.daily_libraries(before.unionByName(batch)))
        publish_once(
            momentum.compute_deltas(before, after),
            log,
            format_batch_name(table_batch_id),
        )
        table.revise(table_batch_id, before, after)

    library_stream = momentum.to_daily_libraries(
        stream_batches(spark, bronze, SNAPSHOT_LINE_SCHEMA)
    )
    return for_each_batch(library_stream, update_libraries, table.read, out, interval)


def keep_counts(
    spark: SparkSession, log: str, out: str, interval: str | None = None
) -> Running:
    """Apply the deltas in ``log`` to the daily counts of the affected tracks."""
    table = KeyedTable(spark, out, TRACK_DAY_KEY, _COUNTS_SCHEMA, bucketed=True)

    def update_counts(deltas: DataFrame, batch_id: int) -> None:
        before = checkpoint(table.read(matching=deltas.select("spotify_id").distinct()))
        after = momentum.daily_counts(
            before.select(_COUNT_DELTA_SCHEMA.names).unionByName(deltas)
        )
        table.revise(batch_id, before, after)

    def read() -> DataFrame:
        return table.read().filter(f"day > {BASELINE_DAY}")

    return for_each_batch(
        stream_batches(spark, log, _COUNT_DELTA_SCHEMA),
        update_counts,
        read,
        out,
        interval,
    )


def run_momentum_pipeline(
    files: DataFrame,
    load_libraries: Callable[[], DataFrame],
    lake: str,
    interval: str | None = None,
) -> Running:
    """Run all three layers over a stream of library files.

    ``load_libraries`` returns the baseline listener and track ids. Only the first run calls it.
    """
    spark = files.sparkSession
    bronze = f"{lake}/bronze/library_files"
    silver = f"{lake}/silver/daily_libraries"
    bronze_job = partial(land_files, files, bronze, f"{lake}/rejects/library_files")
    silver_job = partial(log_moves, spark, load_libraries, bronze, silver)
    gold_job = partial(
        keep_counts, spark, f"{silver}/moves", f"{lake}/gold/track_momentum"
    )
    return start_layers([[bronze_job], [silver_job], [gold_job]], interval)
