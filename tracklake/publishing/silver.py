"""Load the silver catalog for downstream jobs, falling back to cleaning the raw catalog."""

from pyspark.sql import DataFrame, SparkSession

from tracklake import filesystem
from tracklake.plans import catalog
from tracklake.sources.tables import read_table


def _read_if_exists(spark: SparkSession, data_dir: str) -> DataFrame | None:
    folder = f"{data_dir}/silver/catalog"
    return spark.read.parquet(folder) if filesystem.exists(spark, folder) else None


def load_clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog without duplicate or incomplete rows."""
    if (silver_catalog := _read_if_exists(spark, data_dir)) is not None:
        return silver_catalog
    return catalog.clean(read_table(spark, data_dir, "track_catalog"))


def load_canonical_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean catalog, deduplicated by id."""
    if (silver_catalog := _read_if_exists(spark, data_dir)) is not None:
        return catalog.deduplicate_by_id(silver_catalog)
    return catalog.clean_and_deduplicate(read_table(spark, data_dir, "track_catalog"))
