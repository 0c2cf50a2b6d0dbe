"""Dashboard metrics for catalog trends over time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.artists import artist_count
from tracklake.functions.times import era
from tracklake.operators.linear import correlation, slope
from tracklake.operators.ranking import top_per_group
from tracklake.plans.marts import TREND_MEASURES, averages
from tracklake.schemas import FEATURE_COLUMNS

MINUTE_MS = 60_000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def _release_era() -> Column:
    return era(F.col("release_year").cast("int"))


def _label_subtotals(column_name: str) -> Column:
    """Replace nulls in a grouping column with ``all`` to label subtotal rows."""
    return F.coalesce(column_name, F.lit("all"))


def summarize_by_era_and_lineup(catalog: DataFrame) -> DataFrame:
    """Average track metrics by era and lineup (solo or featuring), with subtotals and a grand total."""
    lineup = F.when(artist_count("artists") > 1, "featuring").otherwise("solo")
    dimensions = {"periode_30_ans": _release_era(), "lineup": lineup}
    return (
        catalog.withColumns(dimensions)
        .cube(*dimensions)
        .agg(F.count("*").alias("n_tracks"), *averages(TREND_MEASURES))
        .withColumns({name: _label_subtotals(name) for name in dimensions})
    )


def analyze_popularity_by_duration(catalog: DataFrame) -> DataFrame:
    """Compute the correlation and slope of popularity against duration, per release year and overall.

    The slope is in popularity points per minute.
    """
    return (
        catalog.rollup("release_year")
        .agg(
            F.count("*").alias("n_tracks"),
            correlation("duration_ms", "popularity").alias("correlation"),
            (slope("popularity", "duration_ms") * MINUTE_MS).alias("slope"),
        )
        .withColumn("release_year", _label_subtotals("release_year"))
    )


def get_top_tracks_by_year(tracks: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most popular tracks of each release year."""
    ranked = top_per_group(tracks, ["release_year"], [F.desc("popularity"), "id"], n)
    return ranked.select(
        "release_year", "rank", "id", "name", "artists", "popularity", "energy"
    )


def estimate_feature_quantiles(tracks: DataFrame) -> DataFrame:
    """Compute approximate quantiles of each feature per era, using sketches that merge across tasks."""
    probabilities_sql = ", ".join(map(str, QUANTILES.values()))
    map_entries_sql = ", ".join(
        f"'{name}', percentile_approx(double({name}), array({probabilities_sql}), {QUANTILE_ACCURACY})"
        for name in FEATURE_COLUMNS
    )
    quantile_columns = [
        F.col("estimates")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        tracks.groupBy(_release_era().alias("periode_30_ans"))
        .agg(
            F.count("*").alias("n_tracks"),
            F.expr(f"map({map_entries_sql})").alias("features"),
        )
        .select("*", F.explode("features").alias("feature", "estimates"))
        .select("periode_30_ans", "feature", "n_tracks", *quantile_columns)
    )
