"""Read many small files as an archive: one table of ``path``, ``arrived_at`` and ``content``.

Files are read as raw bytes, so a compression codec is never inferred from the file extension.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake import filesystem
from tracklake.sources.text_formats import STREAM_OPTIONS

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _as_archive(files: DataFrame, folder: str) -> DataFrame:
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    prefix = filesystem.qualify_path(files.sparkSession, folder)
    return files.select(
        F.substr(path, F.lit(len(prefix) + 2)).alias("path"),
        F.col("modificationTime").alias("arrived_at"),
        F.col("content").cast("string"),
    )


def read_as_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the non-empty files in ``folder`` as an archive."""
    return _as_archive(
        spark.read.load(folder, "binaryFile", recursiveFileLookup=True), folder
    )


def stream_as_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Stream existing and new files in ``folder``, in the same format as ``read_as_archive``."""
    return _as_archive(
        spark.readStream.load(
            folder, "binaryFile", _BINARY_FILE_SCHEMA, **STREAM_OPTIONS
        ),
        folder,
    )
