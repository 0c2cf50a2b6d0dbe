"""Date, timestamp and era helpers. All use UTC, regardless of the session time zone."""

from datetime import UTC, date, datetime
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

# Boundary years of the 30-year eras, and the label for out-of-range years.
ERA_BOUNDS = (1920, 1950, 1980, 2010, 2040)
UNKNOWN_ERA = "inconnue"

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

_PARTIAL_DATE_PATTERN = r"^\d{4}(-\d\d){0,2}\z"
_LOCAL_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def parse_release_date(col_name: str) -> Column:
    """Parse ``yyyy``, ``yyyy-MM`` or ``yyyy-MM-dd`` as the period's first day; null if invalid."""
    text = F.col(col_name)
    return F.when(text.rlike(_PARTIAL_DATE_PATTERN), text.try_cast("date"))


def release_year(col_name: str) -> Column:
    """Extract the four-digit year as a string, or null if the release date is invalid."""
    return F.when(parse_release_date(col_name).isNotNull(), F.substring(col_name, 1, 4))


def parse_timestamp(col_name: str) -> Column:
    """Parse an ISO timestamp, assuming UTC if it has no offset. Invalid values become null."""
    text = F.col(col_name)
    with_offset = F.when(
        text.rlike(rf"{_LOCAL_TIMESTAMP_PATTERN}{_UTC_OFFSET_PATTERN}\z"), text
    ).when(text.rlike(rf"{_LOCAL_TIMESTAMP_PATTERN}\z"), F.concat(text, F.lit("Z")))
    return with_offset.try_cast("timestamp")


def era(year: Column) -> Column:
    """Map a year to its era label, such as ``1950-1980`` (start inclusive, end exclusive)."""
    labels = [
        F.when(year.between(start, end - 1), f"{start}-{end}")
        for start, end in pairwise(ERA_BOUNDS)
    ]
    return F.coalesce(*labels, F.lit(UNKNOWN_ERA))


def era_columns(timestamp: str) -> dict[str, Column]:
    """Derive the year and era columns used to partition bronze datasets."""
    year = F.year(utc_day(timestamp))
    return {"annee": year, "periode_30_ans": era(year)}


def day_start(day: Column) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * DAY_SECONDS)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY_SECONDS).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / HOUR_SECONDS) * HOUR_SECONDS
    )


def format_file_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd_HH-mm-ss_SSSSSS`` (unique, sortable and filename-safe)."""
    second_of_day = F.pmod(F.unix_seconds(timestamp), DAY_SECONDS)
    return F.format_string(
        "%s_%02d-%02d-%02d_%06d",
        utc_day(timestamp).cast("string"),
        F.floor(second_of_day / HOUR_SECONDS),
        F.floor(second_of_day / 60) % 60,
        second_of_day % 60,
        F.pmod(F.unix_micros(timestamp), 1_000_000),
    )


def format_run_date(run_date: date | None) -> str:
    """Format a run date as ``yyyy-MM-dd``, defaulting to the current UTC date."""
    return f"{run_date or datetime.now(UTC):%Y-%m-%d}"
