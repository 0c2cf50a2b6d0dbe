"""Connected components and PageRank over edge tables."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.operators.joins import lookup
from tracklake.operators.kernels import register_pickle_by_value
from tracklake.scratch import RollingCheckpoint, checkpoint

register_pickle_by_value(__name__)

_BATCHES_PER_MERGE = 100
_ITERATIONS_PER_CHECKPOINT = 5
_HUB_SLICE_SIZE = 100_000


def find_min_roots(endpoints: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the minimum node in each node's component, given a two-row array of edge endpoints."""
    root = np.arange(n_nodes)
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return root


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node to the minimum node of its component within each bounded chunk of edges."""
    for chunk in batched(batches, _BATCHES_PER_MERGE):
        edges = pa.Table.from_batches(chunk)
        nodes = pc.unique(
            pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
        ).sort()
        endpoints = np.array(
            [pc.index_in(edges[name], nodes).to_numpy() for name in ("node", "parent")]
        )
        root = find_min_roots(endpoints, len(nodes))
        non_roots = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes.take(non_roots), "parent": nodes.take(root[non_roots])}
        )


def _min_parents(parents_df: DataFrame) -> DataFrame:
    return parents_df.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(parents_df: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    grandparents_df = _min_parents(parents_df).withColumnRenamed("node", "parent")
    joined_df = lookup(parents_df, grandparents_df, ["parent"], "left")
    return joined_df.select(
        "node", F.coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(parents_df: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent and attach its other parents to that minimum."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined_df = lookup(parents_df, _min_parents(parents_df), ["node"])
    return joined_df.select(child.alias("node"), F.col("least").alias("parent"))


def _has_converged(parents_df: DataFrame) -> bool:
    """Return whether every child node has exactly one parent and is not itself a parent."""
    assignments_df = parents_df.union(parents_df.select("parent", "parent"))
    conflicts_df = assignments_df.groupBy("node").agg(
        (F.min("parent") != F.max("parent")).alias("torn")
    )
    return conflicts_df.filter("torn").isEmpty()


def components_from_edges(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (``a``, ``b``) with the minimum node of its ``component``.

    Self-loops are ignored. The large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond") shorten even long chains geometrically and never increase
    the edge count. Merging locally within each task first eliminates most iterations.
    """
    parents_df = edges_df.filter("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
    )
    rolling_checkpoint = RollingCheckpoint()
    while True:
        parents_df = rolling_checkpoint(
            parents_df.distinct().mapInArrow(_merge_locally, parents_df.schema)
        )
        if _has_converged(parents_df):
            roots_df = parents_df.select("parent", "parent").distinct()
            return parents_df.distinct().union(roots_df).toDF("node", "component")
        parents_df = _small_star(_large_star(parents_df))


def connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return each distinct ``node`` with its ``component`` (minimum node) and component ``size``."""
    members_df = (
        components_from_edges(edges_df)
        .union(nodes_df.select("node", "node"))
        .groupBy("node")
        .agg(F.min("component").alias("component"))
    )
    sizes_df = members_df.groupBy("component").agg(F.count("*").alias("size"))
    return lookup(members_df, sizes_df, ["component"]).select(
        "node", "component", "size"
    )


def build_star_edges(
    members_df: DataFrame, group_cols: list[str], member_col: str
) -> DataFrame:
    """Connect each member to its group's minimum, using one edge per member instead of per pair."""
    min_members_df = members_df.groupBy(*group_cols).agg(F.min(member_col).alias("b"))
    return lookup(members_df, min_members_df, group_cols).select(
        F.col(member_col).alias("a"), "b"
    )


def page_rank(
    edges_df: DataFrame,
    iterations: int,
    damping: float,
    hub_slice: int = _HUB_SLICE_SIZE,
) -> DataFrame:
    """Compute weighted PageRank, returning ``node``, ``degree`` and a ``score`` with mean 1.

    ``edges_df`` contains each undirected edge once, as ``a``, ``b`` and ``weight``. Edges are
    partitioned once, with high-degree nodes salted into buckets of about ``hub_slice`` edges.
    After that, only scores are shuffled.
    """
    bidirectional_sql = (
        "inline(array(struct(a AS node, b AS target), struct(b AS node, a AS target)))"
    )
    directed_df = checkpoint(edges_df.selectExpr(bidirectional_sql, "weight"))
    nodes_df = checkpoint(
        directed_df.groupBy("node").agg(
            F.count("*").alias("degree"), F.sum("weight").alias("total")
        )
    )
    n_salts = F.ceil(F.col("degree") / hub_slice)
    transitions_df = lookup(directed_df, nodes_df, ["node"]).select(
        "node",
        F.pmod(F.xxhash64("target"), n_salts).alias("slice"),
        "target",
        (F.col("weight") / F.col("total")).alias("share"),
    )
    targets_df = nodes_df.select(F.col("node").alias("target"), "degree")
    transitions_df = (
        lookup(transitions_df, targets_df, ["target"])
        .repartition("node", "slice")
        .persist()
    )
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("slice")
    next_score = (1 - damping + damping * F.sum(F.col("score") * F.col("share"))).alias(
        "score"
    )
    scores_df = nodes_df.select("node", "degree", F.lit(1.0).alias("score"))
    rolling_checkpoint = RollingCheckpoint()
    try:
        for iteration in range(1, iterations + 1):
            scores_df = (
                transitions_df.join(
                    scores_df.select("node", "score", all_salts), ["node", "slice"]
                )
                .groupBy(F.col("target").alias("node"), "degree")
                .agg(next_score)
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores_df = rolling_checkpoint(scores_df)
    finally:
        transitions_df.unpersist()
    return scores_df
