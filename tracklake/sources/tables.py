"""Read input tables, each stored as a Parquet file or folder named ``<table>.parquet``.

The data directory may also be a lake written by upstream jobs. The raw catalog and saved tracks
then fall back to its bronze layer, so each layer builds on the previous one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tracklake import filesystem
from tracklake.schemas import TABLE_SCHEMAS
from tracklake.sources.parquet import stream_parquet

_BRONZE_PATHS = {
    "track_catalog": "bronze/catalog",
    "saved_tracks": "bronze/saved_tracks",
}


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def _find_table_path(spark: SparkSession, data_dir: str, name: str) -> str | None:
    candidates = [f"{name}.parquet", _BRONZE_PATHS.get(name)]
    return next(
        (p for p in candidates if p and filesystem.exists(spark, f"{data_dir}/{p}")),
        None,
    )


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether an input table exists."""
    return _find_table_path(spark, data_dir, name) is not None


def read_table(
    spark: SparkSession, data_dir: str, name: str, missing_ok: bool = False
) -> DataFrame:
    """Read an input table. With ``missing_ok``, return an empty DataFrame if it does not exist."""
    if path := _find_table_path(spark, data_dir, name):
        reader = spark.read.schema(TABLE_SCHEMAS[name])
        return reader.parquet(
            f"{data_dir}/{path}", recursiveFileLookup=path == _BRONZE_PATHS.get(name)
        )
    if missing_ok:
        return create_empty_df(spark, TABLE_SCHEMAS[name])
    raise FileNotFoundError(f"{data_dir} has no table {name}")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table's existing and new files."""
    if not (path := _find_table_path(spark, data_dir, name)):
        raise FileNotFoundError(f"{data_dir} has no table {name}")
    # A file stream only accepts a single file through a glob pattern, so wrap the name in braces.
    parent, _, basename = f"{data_dir}/{path}".rpartition("/")
    return stream_parquet(spark, f"{parent}/{{{basename}}}", TABLE_SCHEMAS[name])
