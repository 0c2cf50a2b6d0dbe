"""Catalog statistics for dashboards."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from tracklake.functions.payloads import explode_data_lines
from tracklake.jobs.artists import COLLABORATION_TABLE_SQL
from tracklake.jobs.catalog import (
    CANONICAL_TRACKS_SQL,
    CLEAN_CATALOG_SQL,
    CLEANED_SQL,
    canonical_tracks,
)
from tracklake.jobs.landing import ERA_SQL, LAND_CATALOG_SQL
from tracklake.jobs.marts import TREND_AVERAGES_SQL
from tracklake.operators.linear import correlation_pairs
from tracklake.plans import catalog, trends
from tracklake.publishing.silver import load_clean_catalog
from tracklake.schemas import FEATURE_COLUMNS
from tracklake.scratch import checkpoint, resolve_output_root
from tracklake.sources.tables import stream_table
from tracklake.sources.text_formats import stream_csv_lines
from tracklake.streaming.trends import maintain_yearly_trends

_CORRELATION_COLUMNS = sorted([*FEATURE_COLUMNS, "popularity"])
_CORRELATION_TEMPLATE = (
    "if(min({0}) < max({0}) AND min({1}) < max({1}), corr({0}, {1}), NULL)"
)


def era_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare solo tracks and collaborations across the 30-year eras, with subtotals."""
    return trends.summarize_by_era_and_lineup(load_clean_catalog(spark, data_dir))


ERA_TRENDS_SQL = f"""
SELECT coalesce(era, 'all') AS periode_30_ans, coalesce(kind, 'all') AS lineup,
    count(*) AS n_tracks, {TREND_AVERAGES_SQL}
FROM (
    SELECT *, release_year::INT AS annee, {ERA_SQL} AS era,
        if(featuring, 'featuring', 'solo') AS kind
    FROM ({COLLABORATION_TABLE_SQL})
)
GROUP BY CUBE (era, kind) HAVING n_tracks > 0
"""


def duration_popularity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate track duration with popularity, per release year and overall."""
    return trends.analyze_popularity_by_duration(load_clean_catalog(spark, data_dir))


DURATION_POPULARITY_CORRELATION_SQL = f"""
SELECT coalesce(release_year, 'all') AS release_year, count(*) AS n_tracks,
    {_CORRELATION_TEMPLATE.format("duration_ms", "popularity")} AS correlation,
    if(min(duration_ms) < max(duration_ms), regr_slope(popularity, duration_ms / 6e4), NULL)
        AS slope
FROM ({CLEAN_CATALOG_SQL}) clean GROUP BY ROLLUP (clean.release_year)
"""


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the audio features with each other and with popularity."""
    tracks_df = checkpoint(
        canonical_tracks(spark, data_dir).select(_CORRELATION_COLUMNS)
    )
    correlations_df = correlation_pairs(tracks_df, _CORRELATION_COLUMNS)
    return correlations_df.selectExpr(
        "a AS feature_a", "b AS feature_b", "n_rows AS n_tracks", "correlation"
    )


FEATURE_CORRELATIONS_SQL = f"WITH tracks AS ({CANONICAL_TRACKS_SQL})" + " UNION ALL ".join(
    f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS n_tracks,
    {_CORRELATION_TEMPLATE.format(a, b)} AS correlation FROM tracks"""
    for a, b in combinations(_CORRELATION_COLUMNS, 2)
)


def top_tracks_per_year(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the ``n`` most popular tracks for each release year."""
    return trends.get_top_tracks_by_year(canonical_tracks(spark, data_dir), n)


TOP_TRACKS_PER_YEAR_SQL = f"""
SELECT release_year,
    (row_number() OVER (PARTITION BY release_year ORDER BY popularity DESC, id))::INT AS rank,
    id, name, artists, popularity, energy
FROM ({CANONICAL_TRACKS_SQL}) QUALIFY rank <= 10
"""


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each audio feature per era."""
    return trends.estimate_feature_quantiles(canonical_tracks(spark, data_dir))


TRACK_ERAS_SQL = f"""
SELECT *, release_year::INT AS annee, {ERA_SQL} AS era FROM ({CANONICAL_TRACKS_SQL})
"""


def stream_trends_mart(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    folder: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the yearly trends mart as catalog files arrive, ignoring redelivered rows."""
    if folder:
        lines_df = stream_csv_lines(spark, folder)
    else:
        lines_df = explode_data_lines(stream_table(spark, data_dir, "catalog_files"))
    output_dir = f"{resolve_output_root(spark, out)}/gold/live_trends"
    return maintain_yearly_trends(
        catalog.parse_records(lines_df), output_dir, interval
    ).result()


STREAM_TRENDS_MART_SQL = f"""
WITH raw AS ({LAND_CATALOG_SQL})
SELECT release_year, count(*) AS n_tracks, {TREND_AVERAGES_SQL}
FROM ({CLEANED_SQL}) GROUP BY release_year
"""
