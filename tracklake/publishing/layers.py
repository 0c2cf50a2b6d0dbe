"""The end-to-end lake pipeline, from raw files to marts and recommendations."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.plans import catalog, matching, taste
from tracklake.publishing.exports import export_recommendations
from tracklake.publishing.marts import publish_all
from tracklake.schemas import STORED_SAVED_TRACK_SCHEMA
from tracklake.sources.database import Database
from tracklake.sources.parquet import replace_parquet, stream_parquet
from tracklake.sources.text_formats import read_csv_export
from tracklake.sources.warehouse import Warehouse
from tracklake.streaming.library_files import enrich, ingest
from tracklake.streaming.saved_tracks import write_silver


def run_layers(
    catalog_lines: DataFrame,
    library_stream: DataFrame,
    out: str,
    run_date: date | None = None,
    database: Database | None = None,
) -> dict[str, DataFrame]:
    """Build every layer in order under ``out`` and return the datasets read back from storage.

    ``catalog_lines`` holds the catalog file records, and ``library_stream`` streams library files.
    Each layer reads only upstream outputs, and any failure aborts the run. Streams resume from
    their checkpoints and batch outputs are fully overwritten, so rerun to recover. Marts are
    written to ``database`` if given, otherwise to warehouse tables.
    """
    spark = library_stream.sparkSession
    bronze_dir = f"{out}/bronze"
    silver_dir = f"{out}/silver"
    rejects_dir = f"{out}/rejects"

    with ingest(
        library_stream, f"{bronze_dir}/saved_tracks", f"{rejects_dir}/saved_files"
    ) as bronze_job:
        raw_catalog = replace_parquet(
            catalog.parse_records(catalog_lines), f"{bronze_dir}/catalog"
        )
        bronze_tracks = bronze_job.result()

    bronze_stream = stream_parquet(
        spark, f"{bronze_dir}/saved_tracks", STORED_SAVED_TRACK_SCHEMA
    )
    enriched_dir = f"{silver_dir}/enriched_saved_tracks"
    with (
        enrich(
            library_stream,
            lambda: raw_catalog,
            enriched_dir,
            f"{rejects_dir}/saved_lines",
        ) as enrichment_job,
        write_silver(bronze_stream, f"{silver_dir}/saved_tracks") as silver_job,
    ):
        clean_catalog = replace_parquet(
            catalog.clean(raw_catalog), f"{silver_dir}/catalog"
        )
        silver_tracks = silver_job.result()
        enriched = enrichment_job.result()

    marts = publish_all(
        clean_catalog, silver_tracks, database or Warehouse(spark, f"{out}/gold")
    )

    centroids = taste.fit(taste.enriched_points(enriched))
    ranked = taste.nearest(
        matching.exclude_saved_tracks(
            clean_catalog, matching.saved_ids(enriched, "id")
        ),
        centroids,
    )
    export_path = export_recommendations(ranked, f"{out}/exports", run_date)

    return {
        "bronze_catalog": raw_catalog,
        "bronze_saved_tracks": bronze_tracks,
        "silver_catalog": clean_catalog,
        "silver_saved_tracks": silver_tracks,
        "enriched_saved_tracks": enriched,
        **marts,
        "recommendations": read_csv_export(
            spark, export_path, ranked[taste.RECOMMENDATION_COLUMNS].schema
        ),
    }


def count_rows_by_dataset(datasets: dict[str, DataFrame]) -> DataFrame:
    """Return the row count of each dataset, in columns ``dataset`` and ``n_rows``."""
    counts = [
        df.agg(F.lit(name).alias("dataset"), F.count("*").alias("n_rows"))
        for name, df in datasets.items()
    ]
    return reduce(DataFrame.union, counts)
