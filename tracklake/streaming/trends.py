"""The yearly trends mart, updated incrementally as catalog files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.text import row_hash
from tracklake.plans.catalog import CLEAN_COLUMNS, complete_rows
from tracklake.plans.marts import TREND_MEASURES, averages
from tracklake.streaming.repeats import deduplicate_stream
from tracklake.streaming.runner import Running, upsert_aggregate


def maintain_yearly_trends(
    raw_tracks: DataFrame, output_path: str, interval: str | None = None
) -> Running:
    """Upsert track counts and averages per release year, deduplicating redelivered rows."""
    key_columns = ["release_year"]
    content_hash = row_hash(*CLEAN_COLUMNS).alias("content")
    clean_tracks = deduplicate_stream(
        complete_rows(raw_tracks).select(content_hash, *key_columns, *TREND_MEASURES),
        ["content"],
    )
    aggregations = [F.count("*").alias("n_tracks"), *averages(TREND_MEASURES)]
    return upsert_aggregate(
        clean_tracks.groupBy(key_columns).agg(*aggregations),
        key_columns,
        output_path,
        interval,
    )
