"""Artist credits per track and the artist collaboration graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.artists import artist_count, parse_artist_names
from tracklake.functions.text import match_key
from tracklake.operators.graphs import connected_components, page_rank
from tracklake.plans.marts import SOUND_MEASURES, averages
from tracklake.scratch import checkpoint

INFLUENCE_ITERATIONS = 20
INFLUENCE_DAMPING = 0.85


def with_lineup_size(catalog: DataFrame) -> DataFrame:
    """Add the number of credited artists and a flag for tracks with more than one."""
    with_count = catalog.withColumn("nb_artistes", artist_count("artists"))
    return with_count.withColumn("featuring", F.col("nb_artistes") > 1)


def explode_artists(tracks: DataFrame) -> DataFrame:
    """Explode each track's artist list into one row per name."""
    exploded = tracks.select(
        "id", F.posexplode(parse_artist_names("artists")).alias("place", "artist")
    )
    return exploded.select(
        "id",
        (F.col("place") + 1).alias("artist_no"),
        "artist",
        match_key("artist").alias("artist_key"),
    )


def _lineup_members(tracks: DataFrame) -> DataFrame:
    """Return one row per track and distinct ``artist_key``, with its ``lineup`` index as ``place``."""
    lineup = F.array_distinct(F.transform(parse_artist_names("artists"), match_key))
    with_lineup = tracks.withColumn("lineup", F.explode(F.array(lineup)))
    return with_lineup.select("*", F.posexplode("lineup").alias("place", "artist_key"))


def audio_summary(tracks: DataFrame) -> DataFrame:
    """Aggregate track counts and average audio features per artist.

    A collaboration counts toward every credited artist.
    """
    return (
        _lineup_members(tracks)
        .groupBy("artist_key")
        .agg(
            F.count("*").alias("n_tracks"),
            F.count_if(F.col("place") == 0).alias("n_lead"),
            *averages(SOUND_MEASURES),
        )
    )


def collaboration_pairs(tracks: DataFrame) -> DataFrame:
    """Return the shared track count, average popularity and year range for each artist pair.

    Pairs are generated from each row's artist array, which avoids a self-join and keeps the
    fan-out independent of how many tracks an artist has.
    """
    subsequent_artists = F.slice("lineup", F.col("place") + 2, F.array_size("lineup"))
    return (
        _lineup_members(tracks)
        .withColumn("partner", F.explode(subsequent_artists))
        .groupBy(
            F.least("artist_key", "partner").alias("artist_a"),
            F.greatest("artist_key", "partner").alias("artist_b"),
        )
        .agg(
            F.count("*").alias("n_tracks"),
            F.avg("popularity").alias("avg_popularity"),
            F.min("release_year").alias("first_year"),
            F.max("release_year").alias("last_year"),
        )
    )


def collaboration_components(tracks: DataFrame) -> DataFrame:
    """Group artists into connected components of the collaboration graph.

    Linking each artist to the track's lead artist gives the same components as linking all pairs.
    """
    edges = checkpoint(
        _lineup_members(tracks)
        .selectExpr("artist_key AS a", "lineup[0] AS b")
        .distinct()
    )
    components = connected_components(edges.selectExpr("a AS node"), edges)
    return components.toDF("artist_key", "circle", "circle_size")


def influence_scores(tracks: DataFrame) -> DataFrame:
    """Compute each collaborating artist's PageRank, using shared track counts as edge weights."""
    pairs = collaboration_pairs(tracks)
    edges = pairs.selectExpr("artist_a AS a", "artist_b AS b", "n_tracks AS weight")
    scores = page_rank(edges, INFLUENCE_ITERATIONS, INFLUENCE_DAMPING)
    return scores.selectExpr("node AS artist_key", "degree AS n_partners", "score")
