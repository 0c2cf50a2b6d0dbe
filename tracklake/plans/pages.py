"""Library snapshots built from paginated API responses.

A fetch consists of all calls with the same listener and start time. Calls can fail and be retried,
so each page comes from its latest successful call, and only fetches with no missing pages are used.
"""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.payloads import extract_json_fields, with_parsed_json
from tracklake.functions.text import is_non_empty
from tracklake.functions.times import utc_day
from tracklake.operators.joins import lookup
from tracklake.operators.ranking import first_per_group, number_within
from tracklake.operators.snapshots import membership_changes
from tracklake.schemas import LIBRARY_PAGE_SCHEMA, PAGE_ITEM_SCHEMA

FETCH_KEY = ["listener_id", "fetched_at"]
LISTENER_DAY_KEY = ["listener_id", "snapshot_day"]
ITEM_ORDER = ["page_no", "item_no"]

_PAGE_FILENAME_PATTERN = r"(?:^|/)page_(-?\d+)_(\d+)_(\d+)[^/]*\.json$"


def parse_call_files(archive: DataFrame) -> DataFrame:
    """Parse responses from files named ``page_<listener>_<start in epoch seconds>_<page>*.json``.

    Multiple attempts at the same page are ordered by file arrival time.
    """
    listener_id, start_seconds, page_no = (
        F.regexp_extract("path", _PAGE_FILENAME_PATTERN, group).try_cast("bigint")
        for group in (1, 2, 3)
    )
    return archive.filter(F.col("path").rlike(_PAGE_FILENAME_PATTERN)).select(
        F.unix_micros("arrived_at").alias("call_id"),
        listener_id.alias("listener_id"),
        F.timestamp_seconds(start_seconds).alias("fetched_at"),
        page_no.cast("int").alias("page_no"),
        F.col("content").alias("body"),
    )


def filter_by_date_range(
    calls: DataFrame, first_day: date | None, last_day: date | None
) -> DataFrame:
    """Filter calls to an inclusive range of fetch start dates, allowing predicate pushdown."""
    if first_day:
        calls = calls.filter(
            F.col("fetched_at") >= datetime.combine(first_day, time.min, UTC)
        )
    if last_day:
        calls = calls.filter(
            F.col("fetched_at") <= datetime.combine(last_day, time.max, UTC)
        )
    return calls


def decode(calls: DataFrame) -> DataFrame:
    """Replace each call's JSON ``body`` with ``items`` (null for failed calls) and ``is_last``."""
    return with_parsed_json(calls, "body", LIBRARY_PAGE_SCHEMA, "page").select(
        *calls.drop("body").columns,
        "page.items",
        (~is_non_empty("page.next")).alias("is_last"),
    )


def items(pages: DataFrame) -> DataFrame:
    """Explode decoded pages to one row per item with its first artist. Missing fields are null."""
    passthrough_columns = [
        name for name in pages.columns if name not in ("items", "is_last")
    ]
    return (
        pages.select(*passthrough_columns, F.posexplode("items").alias("place", "item"))
        .select("*", extract_json_fields("item", PAGE_ITEM_SCHEMA))
        .selectExpr(
            *passthrough_columns,
            "place + 1 AS item_no",
            "added_at",
            "track.name AS title",
            "get(track.artists, 0).name AS artist",
            "track.album.name AS album",
            "track.id AS spotify_id",
        )
    )


def audit_fetches(pages: DataFrame) -> DataFrame:
    """Count each fetch's calls, failures, pages and items, and flag whether it is ``complete``."""
    successful_call_id = F.when(F.col("items").isNotNull(), F.col("call_id"))
    per_page = pages.groupBy(*FETCH_KEY, "page_no").agg(
        F.count("*").alias("n_calls"),
        F.count(successful_call_id).alias("n_good"),
        F.max_by(F.array_size("items"), successful_call_id).alias("n_items"),
        F.max_by("is_last", successful_call_id).alias("is_last"),
    )
    valid_page_no = F.when(F.col("n_good") > 0, F.col("page_no"))
    is_contiguous = (F.min(valid_page_no) == 0) & (
        F.max(valid_page_no) == F.count(valid_page_no) - 1
    )
    return per_page.groupBy(*FETCH_KEY).agg(
        F.sum("n_calls").alias("n_calls"),
        F.sum(F.col("n_calls") - F.col("n_good")).alias("n_failed"),
        F.count(valid_page_no).alias("n_pages"),
        F.zeroifnull(F.sum("n_items")).alias("n_items"),
        F.coalesce(
            is_contiguous & F.max_by("is_last", valid_page_no), F.lit(False)
        ).alias("complete"),
    )


def complete_fetches(pages: DataFrame) -> DataFrame:
    """Return the complete fetches with their ``snapshot_day`` and ``n_songs``."""
    return (
        audit_fetches(pages)
        .filter("complete")
        .withColumn("snapshot_day", utc_day("fetched_at"))
        .selectExpr(*FETCH_KEY, "snapshot_day", "n_items AS n_songs")
    )


def deduplicate_calls(pages: DataFrame) -> DataFrame:
    """Keep the latest successful call per fetch and page, or the latest call if all failed."""
    return first_per_group(
        pages, [*FETCH_KEY, "page_no"], [F.isnull("items"), F.desc("call_id")]
    )


def fetched_items(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the items of the given fetches, joined with the fetch columns."""
    return items(
        lookup(deduplicate_calls(pages.filter("items IS NOT NULL")), fetches, FETCH_KEY)
    )


def with_line_numbers(item_rows: DataFrame) -> DataFrame:
    """Add ``line_no``, numbering each fetch's items consecutively across its pages."""
    numbered = number_within(item_rows, FETCH_KEY, ITEM_ORDER, "line_no")
    return numbered.withColumn("line_no", F.col("line_no").cast("int"))


def latest_fetch_per_day(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch per listener and day."""
    return first_per_group(fetches, LISTENER_DAY_KEY, [F.desc("fetched_at")])


def with_changes(fetches: DataFrame, item_rows: DataFrame) -> DataFrame:
    """Add counts of track ids added and removed since the listener's previous fetch that day.

    ``published`` flags fetches with at least one change. The first fetch of each day is compared
    with an empty library.
    """
    items_with_id = item_rows.filter(is_non_empty("spotify_id"))
    counts = (
        membership_changes(
            fetches, items_with_id, LISTENER_DAY_KEY, "fetched_at", "spotify_id"
        )
        .groupBy(*FETCH_KEY)
        .agg(
            F.count_if("entered").alias("n_added"),
            F.count_if(~F.col("entered")).alias("n_removed"),
        )
    )
    return (
        fetches.join(counts, FETCH_KEY, "left")
        .fillna(0, ["n_added", "n_removed"])
        .withColumn("published", F.expr("n_added + n_removed > 0"))
    )
