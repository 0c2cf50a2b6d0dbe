"""Near-duplicate detection for embeddings using an inverted multi-index.

Each distinct vector is indexed in its nearest cell (its home cell) and probes the next nearest
cells, where it is compared exactly with the vectors indexed there. It skips cells numbered below
its home cell, so each pair is compared in at most one cell and counted once. Tasks return a
neighbour count and one edge per vector instead of every pair.
"""

import logging
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.arrays import to_list_array, lengths_to_offsets
from tracklake.llm.columns import restore_columns, stash_columns
from tracklake.llm.groups import is_component_representative, with_component_ids
from tracklake.llm.multi_index import MultiIndex, to_unit_vectors
from tracklake.operators.graphs import find_min_roots
from tracklake.operators.joins import TILE, find_hot_keys, lookup, tile
from tracklake.scratch import checkpoint

_log = logging.getLogger(__name__)

_POINT_COLUMNS = ["node", "copies", "vector"]
_CELL_KEY = ["label", "width", "cell"]
_AUDIT_QUERIES, _CALIBRATION_POINTS = 256, 2000
_POINTS_PER_CODEWORD = 8
# Angles within this many radians of a bound are verified rather than inferred.
_MARGIN = 1e-6


def _count_true_neighbours(
    queries: pa.Table,
    index: MultiIndex,
    depth: int,
    threshold: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each query's true neighbours per batch by brute force, and how many the index finds."""
    query_vectors = to_unit_vectors(queries["vector"].combine_chunks(), index.width)
    query_cells = index.nearest_cells(query_vectors, depth)
    for batch in batches:
        points = to_unit_vectors(batch["vector"], index.width)
        is_match = query_vectors @ points.T >= threshold
        is_match &= np.equal.outer(
            queries["space"].to_numpy(), batch["space"].to_numpy()
        )
        is_match &= np.not_equal.outer(
            queries["node"].to_numpy(), batch["node"].to_numpy()
        )
        has_match = is_match.any(axis=0)
        match_cells = index.nearest_cells(points[has_match], depth)
        found_counts = []
        for cells, neighbour_mask in zip(query_cells, is_match[:, has_match]):
            neighbour_cells = match_cells[neighbour_mask]
            forward_hit = np.isin(neighbour_cells[:, 0], cells)
            reverse_hit = (neighbour_cells == cells[0]).any(axis=1)
            found_counts.append(
                np.where(
                    neighbour_cells[:, 0] > cells[0], forward_hit, reverse_hit
                ).sum()
            )
        counts = {
            "query": np.arange(len(query_cells)),
            "linked": is_match.sum(axis=1),
            "met": found_counts,
        }
        yield pa.record_batch(counts).filter(is_match.any(axis=1))


def _measure_recall(
    points: DataFrame,
    queries: pa.Table,
    index: MultiIndex,
    depth: int,
    threshold: float,
) -> float:
    """Return the mean recall of queries with neighbours in ``points``, or 1 if there are none."""
    count_neighbours = partial(_count_true_neighbours, queries, index, depth, threshold)
    return (
        points.mapInArrow(count_neighbours, "query long, linked long, met long")
        .groupBy("query")
        .agg((F.sum("met") / F.sum("linked")).alias("recall"))
        .agg(F.coalesce(F.avg("recall"), F.lit(1.0)))
        .first()[0]
    )


def _fit_index(
    points: DataFrame,
    threshold: float,
    recall: float,
    cell_rows: int,
    sample_size: int,
    seed: int,
) -> tuple[MultiIndex, int]:
    """Fit an index and return it with the number of cells to probe to reach ``recall``."""
    rng = np.random.default_rng(seed)
    points = points.select(
        "node", "vector", F.xxhash64("label", "width").alias("space")
    )
    sample = (
        points.orderBy(F.xxhash64("space", "vector", F.lit(seed)))
        .limit(sample_size)
        .toArrow()
    )
    vectors = sample["vector"].combine_chunks()
    unit_vectors = to_unit_vectors(
        vectors, pc.mode(vectors.value_lengths())[0]["mode"].as_py()
    )
    codebook_size = math.ceil(
        min(
            (points.count() / cell_rows) ** 0.5,
            len(unit_vectors) / _POINTS_PER_CODEWORD,
        )
    )
    index = MultiIndex.fit(unit_vectors, codebook_size, rng)
    depth = index.depth_for(
        rng.choice(unit_vectors, _CALIBRATION_POINTS), threshold, recall, rng
    )
    queries = sample.take(np.arange(min(len(sample), _AUDIT_QUERIES)))
    while (
        measured_recall := _measure_recall(points, queries, index, depth, threshold)
    ) < recall:
        depth *= 2
    _log.info(
        "visiting %d of %d cells; measured recall %.3f",
        depth,
        index.n_cells,
        measured_recall,
    )
    return index, depth


def _assign_probe_cells(points: DataFrame, index: MultiIndex, depth: int) -> DataFrame:
    """Assign each point to its ``home`` cell and any higher-numbered cells among its nearest."""

    @F.arrow_udf("array<bigint>")
    def find_probe_cells(vectors: pa.Array) -> pa.Array:
        cells = index.nearest_cells(to_unit_vectors(vectors, index.width), depth)
        is_probed = cells >= cells[:, :1]
        return to_list_array(
            cells[is_probed], lengths_to_offsets(is_probed.sum(axis=1))
        )

    columns = [*_POINT_COLUMNS, "label", "width"]
    return (
        checkpoint(points.select(*columns, find_probe_cells("vector").alias("route")))
        .withColumn("cell", F.explode("route"))
        .selectExpr(*columns, "cell", "cell = route[0] AS home")
    )


def _with_pivots(probes: DataFrame, hot_cell_threshold: int) -> DataFrame:
    """Add a random indexed vector as the ``pivot`` of each hot cell, and the ``angle`` to it."""

    @F.arrow_udf("double")
    def compute_angles(vectors: pa.Array, pivots: pa.Array) -> pa.Array:
        angles = np.zeros(len(vectors))
        widths = pivots.value_lengths().fill_null(0).to_numpy()
        for width in np.unique(widths[widths > 0]):
            mask = widths == width
            unit_vectors, unit_pivots = (
                to_unit_vectors(side.filter(mask), width) for side in (vectors, pivots)
            )
            angles[mask] = np.arccos(
                (unit_vectors * unit_pivots).sum(axis=1).clip(-1, 1)
            )
        return pa.array(angles, mask=widths == 0)

    indexed = probes.filter("home")
    hot_cells = (
        indexed.groupBy(*_CELL_KEY)
        .agg(
            F.count("*").alias("size"),
            F.min_by("node", F.xxhash64("vector")).alias("node"),
        )
        .filter(F.col("size") > hot_cell_threshold)
    )
    pivots = indexed.join(checkpoint(hot_cells.select("node")), "node")
    pivots = checkpoint(
        pivots.selectExpr(*_CELL_KEY, "node AS pivot", "vector AS centre")
    )
    joined = lookup(probes, pivots, _CELL_KEY, "left")
    vector_if_hot = F.when(F.col("pivot").isNotNull(), F.col("vector"))
    return joined.withColumn("angle", compute_angles(vector_if_hot, "centre")).drop(
        "centre"
    )


def _build_core_edges(core: DataFrame) -> DataFrame:
    """Build edges for vectors so close to their cell's pivot that they must match each other."""
    totals = core.groupBy("pivot").agg(
        F.sum("copies").alias("present"),
        F.sum(F.col("copies") * F.col("home").cast("int")).alias("resident"),
    )
    n_links = F.when(F.col("home"), F.col("present") - F.col("copies")).otherwise(
        F.col("resident")
    )
    return lookup(core, totals, ["pivot"]).select(
        "node", n_links.alias("links"), "pivot"
    )


def _compare(threshold: float, probes: pa.Table, indexed: pa.Table) -> pa.Table:
    """Return the neighbour count and local component root of each vector with a match in a tile."""
    combined = pa.concat_tables(
        side.select(_POINT_COLUMNS) for side in (probes, indexed)
    )
    nodes = combined["node"].to_numpy()
    copies = combined["copies"].to_numpy()
    n = len(probes)
    is_match = np.zeros((n, len(indexed)), bool)
    if is_match.size:
        unit_vectors = to_unit_vectors(
            combined["vector"].combine_chunks(), probes["width"][0].as_py()
        )
        is_unique_pair = ~probes["home"].to_numpy()[:, None] | np.less.outer(
            nodes[:n], nodes[n:]
        )
        is_match = (unit_vectors[:n] @ unit_vectors[n:].T >= threshold) & is_unique_pair
    edges = np.array(np.nonzero(is_match)) + [[0], [n]]
    n_links = np.zeros(len(combined), np.int64)
    np.add.at(n_links, edges.ravel(), copies[edges[::-1].ravel()])
    result = {
        "node": nodes,
        "links": n_links,
        "root": nodes[find_min_roots(edges, len(combined))],
    }
    return pa.table(result).filter(n_links > 0)


def _build_similarity_edges(
    probes: DataFrame, threshold: float, tile_side: int
) -> DataFrame:
    """Return rows of ``node``, a partial neighbour count ``links`` and a connected ``root``.

    A hot cell's core is the set of vectors within half the threshold angle of its pivot. By the
    triangle inequality, they all match each other, and none matches a vector more than 1.5 times
    that angle from the pivot. A large cluster of near-duplicates can therefore be counted without
    pairwise comparisons. The remaining vectors are compared in tiles.
    """
    max_angle = math.acos(threshold)
    in_core = F.coalesce(F.col("angle") < max_angle / 2 - _MARGIN, F.lit(False))
    may_match_core = ~in_core & (F.col("angle") < 1.5 * max_angle + _MARGIN)
    core_flags = F.when(may_match_core, F.lit([False, True])).otherwise(F.lit([False]))
    probes = _with_pivots(probes, tile_side // 4)
    probe_side = probes.select(
        *_CELL_KEY, *_POINT_COLUMNS, "home", F.explode(core_flags).alias("core")
    )
    index_side = probes.filter("home").select(
        *_CELL_KEY, *_POINT_COLUMNS, in_core.alias("core")
    )
    keys, node = [*_CELL_KEY, "core"], F.col("node")
    sides = probe_side.withColumn("visitor", node), index_side.withColumn(
        "resident", node
    )
    # Re-alias the columns so each side has distinct attributes, which a self-cogroup requires.
    probe_side, index_side = (
        side.toDF(*side.columns).groupBy(*keys, *TILE)
        for side in tile(*sides, keys, ["visitor"], ["resident"], tile_side)
    )
    tile_edges = probe_side.cogroup(index_side).applyInArrow(
        lambda left, right: _compare(threshold, left, right),
        "node long, links long, root long",
    )
    return checkpoint(tile_edges.union(_build_core_edges(probes.filter(in_core))))


def find_vector_duplicates(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.95,
    cell_rows: int = 1024,
    sample_size: int = 20_000,
    tile_side: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Group rows (``vec_id``, ``embedding``, ``label``) into connected components by similarity.

    Two rows are linked if their labels are equal and their cosine similarity, in double precision,
    is at least ``threshold``. Adds ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the component's minimum id) and ``kept`` (whether that is the row's own id).

    The codebooks are fitted on a seeded sample of at most ``sample_size`` vectors, targeting about
    ``cell_rows`` vectors per cell; every row is indexed. Enough cells are probed to reach
    ``recall`` for pairs exactly at the threshold, which are the hardest to find. Recall is then
    measured for some sampled rows by brute force against all rows, and the probe depth is increased
    if it falls short. Pairs below the threshold are never linked. Cells are large by default, since
    a probe costs as much as thousands of comparisons and a finer grid needs more probes.

    A row has no links if its label or vector is null, or if the vector is empty, all zeros or
    contains a null or non-finite value. Vectors of different dimensions are never linked. Duplicate
    rows are linked to each other, and a row with a null id is never marked ``kept``.
    """
    if not (0 < threshold < 1 and 0 < recall <= 1):
        raise ValueError(
            "threshold must lie between 0 and 1, and recall above 0 and at most at 1"
        )
    is_valid = F.expr(
        "label IS NOT NULL AND exists(embedding, x -> x <> 0) "
        "AND forall(embedding, x -> abs(x) < double('infinity'))"
    )
    digest = F.struct(
        F.xxhash64("label", "embedding"), F.xxhash64("embedding", "label")
    )
    keyed = stash_columns(
        vectors,
        id="vec_id",
        label="label",
        vector="embedding",
        key=F.when(is_valid, digest),
    )
    points = checkpoint(
        keyed.filter("key IS NOT NULL")
        .groupBy("key", "label", "vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumns(
            {"width": F.size("vector"), "node": F.monotonically_increasing_id()}
        )
    )
    if points.isEmpty():
        edges = points.selectExpr("node", "copies AS links", "node AS root")
    else:
        index, depth = _fit_index(
            points, threshold, recall, cell_rows, sample_size, seed
        )
        edges = _build_similarity_edges(
            _assign_probe_cells(points, index, depth), threshold, tile_side
        )
    components = (
        with_component_ids(points, edges.selectExpr("node AS a", "root AS b"))
        .join(edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .selectExpr("key", "copies - 1 + coalesce(links, 0) AS n_links", "component_id")
    )
    with_components = (
        lookup(keyed, components, ["key"], "left", find_hot_keys(keyed, ["key"]))
        .withColumn("n_links", F.zeroifnull("n_links"))
        .withColumn("component_id", F.coalesce("component_id", "id"))
    )
    return restore_columns(
        vectors,
        with_components,
        "n_links",
        "component_id",
        is_component_representative(),
    )
