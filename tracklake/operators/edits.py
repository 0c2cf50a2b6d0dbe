"""An exact edit distance join that avoids comparing all pairs of strings.

If a string is split into ``k + 1`` segments, at least one is unchanged after ``k`` edits and stays
near its original position (Li et al., "Pass-Join"). Only strings that share such a segment are
compared.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.vectors import array_literal
from tracklake.operators.joins import tiled_join


def _segment_key(
    join_keys: Sequence[str],
    text_col: str,
    length: Column,
    shift: Column,
    max_edits: int,
) -> Column:
    """Build a blocking key by hashing the join keys, length, segment index and segment content.

    Segment boundaries are computed for a string of ``length`` and offset by ``shift``.
    """
    segment = F.col("segment")
    start, end = (
        F.floor(length * index / (max_edits + 1)) for index in (segment, segment + 1)
    )
    content = F.substr(
        text_col, (start + shift + 1).cast("int"), (end - start).cast("int")
    )
    return F.xxhash64(*join_keys, length, segment, content).alias("segment_key")


def _segment_placements(max_edits: int) -> Column:
    """Return the candidate shifts of each segment in a probe ``growth`` longer than the target.

    At least one segment ``i`` is unchanged, with at most ``i`` edits before it and
    ``max_edits - i`` after it.
    """
    placements = [
        {"segment": segment, "growth": length_diff, "shift": shift}
        for segment in range(max_edits + 1)
        for length_diff in range(-max_edits, max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    return array_literal(
        placements, "array<struct<segment: int, growth: int, shift: int>>"
    )


def edit_distance_join(
    probes_df: DataFrame,
    targets_df: DataFrame,
    join_keys: Sequence[str],
    max_edits: int,
) -> DataFrame:
    """Join ``probe`` and ``target`` strings with equal ``join_keys`` within ``max_edits`` edits.

    Both inputs must be deduplicated and are read twice. The result adds ``edits``, the Levenshtein
    distance in code points.
    """
    segments = F.explode(F.sequence(F.lit(0), F.lit(max_edits)))
    target_segments_df = targets_df.withColumn("segment", segments).select(
        *join_keys,
        "target",
        _segment_key(join_keys, "target", F.length("target"), F.lit(0), max_edits)
    )
    target_length = F.length("probe") - F.col("growth")
    probe_segments_df = probes_df.select(
        "*", F.inline(_segment_placements(max_edits))
    ).select(
        *join_keys,
        "probe",
        _segment_key(join_keys, "probe", target_length, F.col("shift"), max_edits)
    )
    return (
        tiled_join(probe_segments_df, target_segments_df, ["segment_key", *join_keys])
        .select(*join_keys, "probe", "target")
        .withColumn("edits", F.levenshtein("probe", "target", max_edits))
        .filter("edits >= 0")
        .distinct()
    )
