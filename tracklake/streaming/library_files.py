"""Streaming jobs for incoming library files. Each ``source`` has the ``saved_files`` columns."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tracklake.operators.joins import lookup
from tracklake.operators.ranking import first_per_group
from tracklake.plans import matching
from tracklake.plans.personal import Recommender
from tracklake.schemas import (
    BIGINT,
    BRONZE_SAVED_TRACK_SCHEMA,
    DOUBLE,
    ENRICHED_SAVED_TRACK_SCHEMA,
    INT,
    STORED_SAVED_TRACK_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from tracklake.scratch import cache_in_scope, checkpoint
from tracklake.sources.batches import format_batch_name, publish_once, read_batches
from tracklake.sources.buckets import BucketedCopy
from tracklake.sources.keyed_table import KeyedTable
from tracklake.sources.text_formats import read_csv_export, write_csv
from tracklake.streaming.arrivals import Arrivals, watch_files
from tracklake.streaming.runner import Running

REJECTED_LINE_SCHEMA = build_schema(
    path=STRING, listener_id=BIGINT, reason=STRING, line=STRING
)

_RECOMMENDATION_SCHEMA = build_schema(
    rank=INT, id=STRING, name=STRING, artists=STRING, min_dist=DOUBLE
)
_LISTENER_RECOMMENDATIONS_SCHEMA = build_schema(
    listener_id=BIGINT,
    path=STRING,
    arrived_at=TIMESTAMP,
    picks=ArrayType(_RECOMMENDATION_SCHEMA),
)


def _get_invalid_headers(arrivals: Arrivals) -> DataFrame:
    reject_columns = {"reason": F.lit("bad_header"), "line": F.lit(None).cast(STRING)}
    return arrivals.refused.withColumns(reject_columns).select(
        REJECTED_LINE_SCHEMA.names
    )


def _get_corrupt_lines(arrivals: Arrivals) -> DataFrame:
    corrupt = arrivals.records.filter("corrupt").withColumn("reason", F.lit("corrupt"))
    return corrupt.select(REJECTED_LINE_SCHEMA.names)


def ingest(
    source: DataFrame, out: str, rejects: str, interval: str | None = None
) -> Running:
    """Ingest all records from files with a valid header, and record other files in ``rejects``.

    Each file is one snapshot. Files have no export timestamp, so the arrival time is used instead.
    """

    def ingest_batch(arrivals: Arrivals, batch_id: int) -> None:
        if not arrivals.refused.isEmpty():
            publish_once(
                _get_invalid_headers(arrivals), rejects, format_batch_name(batch_id)
            )
        records = arrivals.records.withColumn("exported_at", F.col("arrived_at"))
        publish_once(
            records.select(STORED_SAVED_TRACK_SCHEMA.names),
            out,
            format_batch_name(batch_id),
        )

    read = partial(read_batches, source.sparkSession, out, STORED_SAVED_TRACK_SCHEMA)
    return watch_files(source, "", ingest_batch, read, out, interval)


def enrich(
    source: DataFrame,
    load_catalog: Callable[[], DataFrame],
    out: str,
    rejects: str,
    interval: str | None = None,
) -> Running:
    """Enrich valid records with catalog columns and write them as CSV. Quarantine the rest.

    The catalog is reloaded for every batch, so it can be replaced while the stream runs. With an
    ``interval``, batches are small, so only the matching catalog buckets are read.
    """
    bucketed_catalog = BucketedCopy(load_catalog, "id")

    def export_batch(arrivals: Arrivals, batch_id: int) -> None:
        rejected = _get_invalid_headers(arrivals).union(_get_corrupt_lines(arrivals))
        publish_once(rejected, rejects, format_batch_name(batch_id))
        saved = cache_in_scope(
            arrivals.records.filter("NOT corrupt").select(
                BRONZE_SAVED_TRACK_SCHEMA.names
            )
        )
        catalog = (
            bucketed_catalog.around(saved.selectExpr("spotify_id AS id"))
            if interval
            else load_catalog()
        )
        publish_once(
            matching.enrich_saved_rows(saved, catalog),
            out,
            format_batch_name(batch_id),
            write_csv,
        )

    read = partial(
        read_csv_export, source.sparkSession, out, ENRICHED_SAVED_TRACK_SCHEMA
    )
    return watch_files(source, ".csv", export_batch, read, out, interval)


def _get_superseding_files(files: DataFrame, table: KeyedTable) -> DataFrame:
    """Return each listener's latest file, unless their stored recommendations use a newer one."""
    stored = table.read(matching=files.select("listener_id").distinct()).select(
        files.columns
    )
    candidates = files.withColumn("is_new", F.lit(True)).unionByName(
        stored, allowMissingColumns=True
    )
    latest_files = first_per_group(
        candidates, ["listener_id"], [F.desc("arrived_at"), F.desc("path")]
    )
    return latest_files.filter("is_new").drop("is_new")


def recommend(
    source: DataFrame, recommender: Recommender, out: str, interval: str | None = None
) -> Running:
    """Update each listener's recommendations from their latest library file.

    The table has one row per listener, so a batch only upserts the listeners it contains. A file
    with no known tracks gets a row without recommendations, so an older file cannot override it.
    """
    table = KeyedTable(
        source.sparkSession,
        out,
        ["listener_id"],
        _LISTENER_RECOMMENDATIONS_SCHEMA,
        bucketed=True,
    )

    def upsert_recommendations(arrivals: Arrivals, batch_id: int) -> None:
        files = checkpoint(_get_superseding_files(arrivals.admitted, table))
        lines = lookup(
            arrivals.records.filter("NOT corrupt"), files, ["path"], "left_semi"
        )
        recommendations = (
            recommender.recommend(lines.select("listener_id", "spotify_id").distinct())
            .groupBy("listener_id")
            .agg(F.collect_list(F.struct(*_RECOMMENDATION_SCHEMA.names)).alias("picks"))
        )
        table.merge(batch_id, files.join(recommendations, "listener_id", "left"))

    def read() -> DataFrame:
        recommendations = table.read().select("listener_id", "path", F.inline("picks"))
        return recommendations.select(
            "listener_id", "rank", "path", "id", "name", "artists", "min_dist"
        )

    return watch_files(source, ".csv", upsert_recommendations, read, out, interval)
