"""Join the stream of saved tracks to the stream of catalog deliveries.

A save may remain unmatched indefinitely, and a late delivery may update an existing match. Spark's
stream-stream join supports neither, so both sides are stored in tables bucketed by track.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tracklake.plans import catalog, deliveries
from tracklake.plans.library_files import archived_records, is_admitted
from tracklake.schemas import BIGINT, DOUBLE, INT, STRING, TIMESTAMP, build_schema
from tracklake.scratch import checkpoint
from tracklake.sources.keyed_table import KeyedTable
from tracklake.streaming.runner import Running, for_each_batch

_MATCH_SCHEMA = build_schema(
    path=STRING,
    spotify_id=STRING,
    listener_id=BIGINT,
    arrived_at=TIMESTAMP,
    status=STRING,
    catalog_path=STRING,
    name=STRING,
    popularity=INT,
    features=ArrayType(DOUBLE),
)


def match_saves_to_catalog(
    saved_files: DataFrame,
    catalog_files: DataFrame,
    tracks: DataFrame,
    out: str,
    interval: str | None = None,
) -> Running:
    """Maintain a table that matches each save to its track version, from two file streams.

    ``tracks`` is the initial catalog, with one row per id. It is only read on the first run.
    """
    spark = saved_files.sparkSession
    key_columns = ["spotify_id", "path"]
    initial_versions = deliveries.initial_versions(tracks)
    versions = KeyedTable(
        spark, f"{out}/versions", key_columns, initial_versions.schema, bucketed=True
    )
    matches = KeyedTable(
        spark, f"{out}/matches", key_columns, _MATCH_SCHEMA, bucketed=True
    )
    versions.merge(0, initial_versions)

    def read_matching_tracks(table: KeyedTable, df: DataFrame) -> DataFrame:
        return table.read(matching=df.select("spotify_id").distinct())

    def upsert_matches(files: DataFrame, batch_id: int) -> None:
        if matches.has(batch_id):
            return
        catalog_rows = catalog.deduplicate_per_file(files.filter("is_delivery"))
        new_versions = checkpoint(deliveries.delivered_versions(catalog_rows))
        versions.merge(batch_id + 1, new_versions)
        new_saves = deliveries.distinct_saves(
            archived_records(files.filter("NOT is_delivery"))
        )
        affected_saves = deliveries.find_affected_saves(
            read_matching_tracks(matches, new_versions), new_versions
        )
        saves = checkpoint(new_saves.unionByName(affected_saves))
        candidates = checkpoint(read_matching_tracks(versions, saves))
        matches.merge(batch_id, deliveries.match(saves, candidates))

    all_files = (
        saved_files.filter(is_admitted())
        .withColumn("is_delivery", F.lit(False))
        .unionByName(
            catalog_files.withColumn("is_delivery", F.lit(True)),
            allowMissingColumns=True,
        )
    )
    return for_each_batch(
        all_files,
        upsert_matches,
        lambda: matches.read().drop("arrived_at"),
        out,
        interval,
    )
