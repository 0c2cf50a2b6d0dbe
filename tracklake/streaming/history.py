"""Bronze, silver and gold streams that merge library snapshots from all sources into one history.

Each layer streams from the previous layer's output folder and has its own checkpoint.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators.joins import lookup
from tracklake.plans import history, pages
from tracklake.plans.library_files import ORIGIN_COLUMNS, rejection_reason
from tracklake.plans.pages import FETCH_KEY
from tracklake.schemas import (
    LIBRARY_HISTORY_SCHEMA,
    SNAPSHOT_LINE_SCHEMA,
    SNAPSHOT_MEMBER_SCHEMA,
)
from tracklake.scratch import checkpoint
from tracklake.sources.batches import (
    format_batch_name,
    publish_once,
    read_batches,
    stream_batches,
)
from tracklake.sources.keyed_table import DELETED_COLUMN, KeyedTable
from tracklake.streaming.runner import (
    Running,
    append_batches,
    for_each_batch,
    start_layers,
)


def land_exports(saved: DataFrame, out: str, interval: str | None = None) -> Running:
    """Ingest a stream of saved tracks as snapshot lines."""
    return append_batches(
        saved, history.exported_lines, SNAPSHOT_LINE_SCHEMA, out, interval
    )


def land_files(
    files: DataFrame, out: str, rejects: str, interval: str | None = None
) -> Running:
    """Ingest a stream of library files as snapshot lines, recording the reason for each rejection."""

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        validated = batch.withColumn("reason", rejection_reason())
        batch_name = format_batch_name(batch_id)
        publish_once(
            validated.filter("reason IS NOT NULL").select(*ORIGIN_COLUMNS, "reason"),
            rejects,
            batch_name,
        )
        publish_once(
            history.file_lines(validated.filter("reason IS NULL")), out, batch_name
        )

    read = partial(read_batches, files.sparkSession, out, SNAPSHOT_LINE_SCHEMA)
    return for_each_batch(files, ingest_batch, read, out, interval)


def land_fetches(
    calls: DataFrame, out: str, rejects: str, interval: str | None = None
) -> Running:
    """Ingest paginated API calls as snapshot lines, and maintain a table of incomplete fetches.

    A fetch's pages may span several batches, so the best call for each page is stored. The fetch
    is revalidated and ingested again whenever another of its calls arrives.
    """
    spark = calls.sparkSession
    decoded = pages.decode(calls)
    page_table = KeyedTable(
        spark, f"{out}/_pages", [*FETCH_KEY, "page_no"], decoded.schema, bucketed=True
    )
    audit_schema = (
        pages.audit_fetches(decoded).select(*FETCH_KEY, "n_pages", "n_items").schema
    )
    incomplete_fetches = KeyedTable(spark, rejects, FETCH_KEY, audit_schema)

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        stored_calls = page_table.read(matching=batch.select(FETCH_KEY).distinct())
        best_calls = checkpoint(
            pages.deduplicate_calls(pages.decode(batch).unionByName(stored_calls))
        )
        audited = checkpoint(pages.audit_fetches(best_calls))
        batch_name = format_batch_name(batch_id)
        publish_once(
            history.fetch_lines(best_calls, audited, batch_name), out, batch_name
        )
        incomplete_fetches.merge(
            batch_id, audited.withColumn(DELETED_COLUMN, F.col("complete"))
        )
        page_table.merge(batch_id, best_calls)

    read = partial(read_batches, spark, out, SNAPSHOT_LINE_SCHEMA)
    return for_each_batch(calls, ingest_batch, read, out, interval)


def list_members(
    spark: SparkSession, bronze: str, out: str, interval: str | None = None
) -> Running:
    """Extract each snapshot's distinct track ids from the snapshot lines in ``bronze``."""
    lines = stream_batches(spark, bronze, SNAPSHOT_LINE_SCHEMA)
    return append_batches(lines, history.members, SNAPSHOT_MEMBER_SCHEMA, out, interval)


def keep_periods(
    spark: SparkSession, silver: str, out: str, interval: str | None = None
) -> Running:
    """Maintain SCD Type 2 validity periods as snapshot members are written to ``silver``.

    Each batch replays its listeners from their earliest new snapshot, so a late snapshot only
    rewrites subsequent history. Parquet statistics on ``export_day`` prune older members. The first
    batch has no history to preserve, so it replays the stored members directly from ``silver``.
    """
    key_columns = ["listener_id", "spotify_id", "valid_from"]
    table = KeyedTable(spark, out, key_columns, LIBRARY_HISTORY_SCHEMA, bucketed=True)

    def get_affected_rows(
        batch: DataFrame, members: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        start_aggs = F.min("exported_at").alias("since"), F.min("export_day").alias(
            "first_day"
        )
        replay_starts = checkpoint(batch.groupBy("listener_id").agg(*start_aggs))
        (first_day,) = replay_starts.agg(F.min("first_day")).first()
        members = members.filter(F.col("export_day") >= first_day)
        replay_members = checkpoint(
            lookup(members, replay_starts, ["listener_id"]).filter(
                "exported_at >= since"
            )
        )
        periods = lookup(
            table.read(matching=replay_starts.select("listener_id")),
            replay_starts,
            ["listener_id"],
        )
        return replay_members, checkpoint(
            periods.filter("valid_to IS NULL OR valid_to >= since")
        )

    def update_periods(batch: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            return
        members = read_batches(spark, silver, SNAPSHOT_MEMBER_SCHEMA)
        if table.next_batch_id() == 0:
            replay_members = members.filter(
                "listener_id IS NOT NULL AND exported_at IS NOT NULL"
            )
            affected_periods = table.read().withColumn(
                "since", F.lit(None).cast("timestamp")
            )
        else:
            replay_members, affected_periods = get_affected_rows(batch, members)
        table.revise(
            batch_id,
            affected_periods,
            history.replay_snapshots(
                replay_members, affected_periods.filter("valid_from < since")
            ),
        )

    member_stream = stream_batches(spark, silver, SNAPSHOT_MEMBER_SCHEMA)
    snapshot_times = member_stream.select("listener_id", "exported_at", "export_day")
    return for_each_batch(snapshot_times, update_periods, table.read, out, interval)


def sync_history(
    spark: SparkSession,
    lake: str,
    saved: DataFrame | None = None,
    files: DataFrame | None = None,
    calls: DataFrame | None = None,
    interval: str | None = None,
) -> Running:
    """Update the history from any combination of saved track, library file and API call streams."""
    bronze = f"{lake}/bronze/snapshot_lines"
    silver = f"{lake}/silver/snapshot_members"
    sources = [
        (land_exports, saved, f"{bronze}/history"),
        (land_files, files, f"{bronze}/file", f"{lake}/rejects/snapshot_files"),
        (land_fetches, calls, f"{bronze}/fetch", f"{lake}/rejects/snapshot_fetches"),
    ]
    bronze_jobs = [
        partial(ingest, df, *paths) for ingest, df, *paths in sources if df is not None
    ]
    if not bronze_jobs:
        raise ValueError("there are no saved tracks, library files or pages to sync")
    silver_job = partial(list_members, spark, bronze, silver)
    gold_job = partial(keep_periods, spark, silver, f"{lake}/gold/library_history")
    return start_layers([bronze_jobs, [silver_job], [gold_job]], interval)
