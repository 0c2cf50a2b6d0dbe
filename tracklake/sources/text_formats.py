"""Read and write CSV files with headers, and read JSON Lines files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tracklake.filesystem import check_safe_to_overwrite
from tracklake.functions.payloads import CSV_DIALECT, strip_carriage_return
from tracklake.sources.parquet import FILE_STREAM_OPTIONS

_READ_OPTIONS = {**CSV_DIALECT, "header": "true", "recursiveFileLookup": "true"}

TEXT_FILES_PER_BATCH = 100_000
STREAM_OPTIONS = {
    **FILE_STREAM_OPTIONS,
    "maxFilesPerTrigger": str(TEXT_FILES_PER_BATCH),
}

# Multiline CSV files cannot be split across tasks, so limit the size of each exported file.
_RECORDS_PER_FILE = 1_000_000

# Spark replaces unquoted empty fields with nullValue, then parses that value as null. With the
# default (an empty string), quoted empty fields would also become null.
_NULL_SENTINEL = "\0null\0"

# With quoting disabled and an unused delimiter, the CSV reader only splits lines and skips headers.
_LINE_READ_OPTIONS = {
    **_READ_OPTIONS,
    "sep": "\x1f\x1e",
    "quote": "",
    "escape": "",
    "lineSep": "\n",
}


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read splittable CSV files with a header and one record per line.

    Fields map to ``schema`` by position, and a type mismatch nulls only the affected field.
    Without a schema, column names come from the header and types are inferred in an extra pass.
    """
    return spark.read.options(**_READ_OPTIONS).csv(
        path, schema, inferSchema=schema is None
    )


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read CSV files into a raw ``line`` column, skipping headers. Files remain splittable.

    Only LF and CRLF terminate a line. A standalone CR is preserved in its field.
    """
    lines = spark.read.options(**_LINE_READ_OPTIONS).csv(folder, "line string")
    return lines.withColumn("line", strip_carriage_return("line"))


def stream_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a folder's existing and new files in the same format as ``read_csv_lines``."""
    lines = spark.readStream.options(**_LINE_READ_OPTIONS | STREAM_OPTIONS).csv(
        folder, "line string"
    )
    return lines.withColumn("line", strip_carriage_return("line"))


def write_csv(rows: DataFrame, folder: str) -> None:
    """Overwrite a CSV dataset, with headers. Nulls are empty fields and empty strings are ``""``."""
    check_safe_to_overwrite(rows.sparkSession, folder)
    writer = rows.write.options(**CSV_DIALECT, maxRecordsPerFile=_RECORDS_PER_FILE)
    writer.csv(folder, mode="overwrite", header=True, lineSep="\n")


def read_csv_export(
    spark: SparkSession, folder: str, schema: StructType, keep_empty_text: bool = True
) -> DataFrame:
    """Read the output of ``write_csv``, including multiline fields.

    A header that does not match ``schema`` raises an error to prevent misaligned columns.
    """
    return spark.read.options(**_READ_OPTIONS, lineSep="\n").csv(
        folder,
        schema,
        multiLine=True,
        enforceSchema=False,
        nullValue=_NULL_SENTINEL if keep_empty_text else "",
    )


def read_json_records(
    spark: SparkSession, path: str, schema: StructType, json_keys: Mapping[str, str]
) -> DataFrame:
    """Read flat JSON Lines into ``schema``, using ``json_keys`` to map column names to JSON keys.

    Key order does not matter, and missing keys are read as null.
    """
    json_schema = StructType(
        [StructField(json_keys[field.name], field.dataType) for field in schema]
    )
    return spark.read.json(path, json_schema).toDF(*schema.names)
