"""Parse JSON documents and CSV lines stored in a column.

Each parser applies ``inline`` to a one-element array. The optimizer cannot copy a generator into
downstream filters and projections, so a payload is parsed once however many fields are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracklake.schemas import BIGINT, STRING, build_schema

# Quotes are escaped by doubling; backslashes and leading or trailing whitespace are preserved.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PERMISSIVE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_fault"}
_NON_BLANK_PATTERN = r"\S"


def with_parsed_json(
    df: DataFrame, payload: str, schema: StructType, output_col: str
) -> DataFrame:
    """Parse a string or binary column into the struct ``output_col``; null if not a JSON object.

    A type mismatch nulls only the affected field, but any syntax error nulls the whole struct.
    Spark's parser would keep the fields before such an error and ignore trailing text, so the
    payload is parsed inside an envelope. A valid envelope has exactly two keys and ends with the
    payload's hash, which a payload cannot spoof because it cannot contain its own hash.
    """
    text = F.col(payload).cast("string")
    checksum = F.xxhash64(text)
    wrapped = F.concat(
        F.lit('{"_body":'),
        text,
        F.lit(',"_seal":'),
        checksum.cast("string"),
        F.lit("}"),
    )
    envelope = F.from_json(
        wrapped, build_schema(_body=schema, _seal=BIGINT), _STRICT_JSON_OPTIONS
    )
    is_well_formed = (F.col("_seal") == checksum) & (
        F.array_size(F.json_object_keys(wrapped)) == 2
    )
    return (
        df.select("*", F.inline(F.array(envelope)))
        .withColumn(
            output_col, F.when(is_well_formed & F.is_valid_utf8(text), F.col("_body"))
        )
        .drop("_body", "_seal")
    )


def extract_json_fields(json_col: str, schema: StructType) -> Column:
    """Expand well-formed JSON into the columns of ``schema``; all null if it is not an object."""
    return F.inline(F.array(F.from_json(json_col, schema, _STRICT_JSON_OPTIONS)))


def with_csv_fields(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the ``line`` column into the fields of ``schema`` by position, skipping blank lines.

    Empty and missing fields are null and extra fields are ignored. ``corrupt`` flags lines
    that do not match the schema exactly.
    """
    schema_string = StructType([*schema, *build_schema(_fault=STRING)]).simpleString()
    parsed = F.from_csv("line", schema_string, {**CSV_DIALECT, **_PERMISSIVE_OPTIONS})
    return (
        lines_df.filter(F.col("line").rlike(_NON_BLANK_PATTERN))
        .select("*", F.inline(F.array(parsed)))
        .withColumn("corrupt", F.col("_fault").isNotNull())
        .drop("_fault")
    )


def to_csv_line(*columns: str) -> Column:
    """Serialize the columns as a single CSV record."""
    return F.to_csv(F.struct(*columns), CSV_DIALECT)


def strip_carriage_return(line: Column | str) -> Column:
    """Remove the trailing carriage return left after splitting CRLF text on line feeds."""
    return F.regexp_replace(line, r"\r\z", "")


def first_line(content_col: str) -> Column:
    """Return the first line of a file's content."""
    return strip_carriage_return(F.substring_index(content_col, "\n", 1))


def explode_data_lines(
    files_df: DataFrame, *keep_cols: str, count_blank: bool = True
) -> DataFrame:
    """Explode ``content`` into one row per ``line`` after the header, with a 1-based ``line_no``."""
    lines = F.split(F.get(F.split("content", "\n", 2), 1), r"\r?\n")
    if not count_blank:
        lines = F.filter(lines, lambda line: line.rlike(_NON_BLANK_PATTERN))
    numbered_df = files_df.select(
        *keep_cols, F.posexplode(lines).alias("line_no", "line")
    )
    return numbered_df.withColumn("line_no", F.col("line_no") + 1)
