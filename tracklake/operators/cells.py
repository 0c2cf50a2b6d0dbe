"""A k-d tree partitioner that splits feature space into cells with similar point counts.

This is the vector equivalent of Spark's range partitioner: split thresholds are computed from a
sample and affect only partition assignment, never query results.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tracklake.operators.kernels import register_pickle_by_value, to_matrix

register_pickle_by_value(__name__)

# Caps the broadcast tree at 38 MB. Once this depth is reached, cells get larger instead.
MAX_DEPTH = 22
LEVELS_PER_PASS = 10
_SAMPLE_PER_CELL = 64
_LEAST_SAMPLE_PER_CELL = 16
_SAMPLE_BUCKETS = 1 << 40
_CUTS = pa.schema({"node": pa.int64(), "axis": pa.int8(), "cut": pa.float64()})


@dataclass(frozen=True)
class CellTree:
    """A complete binary tree of splits. Node ``n`` has children ``2n`` and ``2n + 1``.

    Points above a node's threshold (``cut``) go to the right child. An infinite threshold leaves
    that child unused.
    """

    axis: np.ndarray
    cut: np.ndarray

    @property
    def depth(self) -> int:
        return len(self.cut).bit_length() - 1

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the cell ID of each point."""
        row_indices = np.arange(len(points))
        node = np.ones(len(points), dtype=np.int64)
        for _ in range(self.depth):
            node = 2 * node + (points[row_indices, self.axis[node]] > self.cut[node])
        return node

    def within(
        self, points: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return point indices paired with the cells within each point's squared distance bound."""
        row = np.arange(len(points))
        node = np.ones(len(points), dtype=np.int64)
        axis_dists = np.zeros(points.shape)
        for _ in range(self.depth):
            axis = self.axis[node]
            offset = points[row, axis] - self.cut[node]
            near_child = 2 * node + (offset > 0)
            far_dists = axis_dists.copy()
            far_dists[np.arange(len(row)), axis] = np.square(offset)
            visit_far = np.isfinite(offset) & (
                far_dists.sum(axis=1) <= bounds[row] * (1 + 1e-9)
            )
            row = np.concatenate([row, row[visit_far]])
            node = np.concatenate([near_child, near_child[visit_far] ^ 1])
            axis_dists = np.concatenate([axis_dists, far_dists[visit_far]])
        return row, node

    def deepened(self, levels: int, splits: pa.Table) -> "CellTree":
        """Return a copy of this tree extended by ``levels`` levels using ``splits``."""
        padding = (0, (len(self.cut) << levels) - len(self.cut))
        axis = np.pad(self.axis, padding)
        cut = np.pad(self.cut, padding, constant_values=np.inf)
        nodes = splits["node"].to_numpy()
        axis[nodes], cut[nodes] = splits["axis"].to_numpy(), splits["cut"].to_numpy()
        return CellTree(axis, cut)


def _find_median_split(sample: np.ndarray) -> tuple[int, float] | None:
    """Return the widest splittable axis and the threshold closest to its median.

    Returns None if no split leaves the minimum sample size on both sides.
    """
    ordered = np.sort(sample, axis=0)
    size = len(sample)
    widths = ordered[-1 - size // 10] - ordered[size // 10]
    for axis in np.argsort(-widths, kind="stable"):
        candidates = np.flatnonzero(ordered[1:, axis] > ordered[:-1, axis]) + 1
        candidates = candidates[
            np.minimum(candidates, size - candidates) >= _LEAST_SAMPLE_PER_CELL
        ]
        if len(candidates):
            return (
                axis,
                ordered[candidates[np.abs(candidates - size / 2).argmin()] - 1, axis],
            )
    return None


def _compute_splits(sample_df: DataFrame, levels: int) -> pa.Table:
    """Compute up to ``levels`` levels of splits for each ``cell`` from its sampled ``features``."""

    def split_cell(sample: pa.Table) -> pa.Table:
        cells = {sample["cell"][0].as_py(): to_matrix(sample["features"])}
        splits = []
        for _ in range(levels):
            parents, cells = cells, {}
            for node, points in parents.items():
                if split := _find_median_split(points):
                    axis, threshold = split
                    is_above = points[:, axis] > threshold
                    cells[2 * node], cells[2 * node + 1] = (
                        points[~is_above],
                        points[is_above],
                    )
                    splits.append({"node": node, "axis": axis, "cut": threshold})
        return pa.Table.from_pylist(splits, _CUTS)

    return (
        sample_df.groupBy("cell")
        .applyInArrow(split_cell, from_arrow_schema(_CUTS))
        .toArrow()
    )


class BroadcastTree:
    """A ``CellTree`` broadcast as plain arrays, which executors can load without this package."""

    def __init__(self, spark: SparkSession, tree: CellTree):
        self._arrays = spark.sparkContext.broadcast((tree.axis, tree.cut))

    @property
    def value(self) -> CellTree:
        return CellTree(*self._arrays.value)

    def cell_of(self, vector: str) -> Column:
        """Return an expression that maps the ``vector`` column to its cell ID."""

        def locate(vectors: pa.Array) -> pa.Array:
            return pa.array(self.value.locate(to_matrix(vectors)))

        if not self.value.depth:
            return F.lit(1).cast("bigint")
        return F.arrow_udf(locate, "bigint")(vector)


def build_cell_tree(points_df: DataFrame, cell_size: int) -> BroadcastTree:
    """Build and broadcast a tree over ``features`` with up to about ``cell_size`` points per cell.

    Each pass uses a bounded sample to split every existing cell into up to 1,024 cells in parallel.
    """
    spark = points_df.sparkSession
    n_points = points_df.count()
    depth = min(math.ceil(math.log2(max(n_points / cell_size, 1))), MAX_DEPTH)
    tree = BroadcastTree(
        spark, CellTree(np.zeros(1, dtype=np.int8), np.full(1, np.inf))
    )
    for current_depth in range(0, depth, LEVELS_PER_PASS):
        levels = min(LEVELS_PER_PASS, depth - current_depth)
        sample_rate = (_SAMPLE_PER_CELL << (current_depth + levels)) / n_points
        sample_df = (
            points_df.select("features")
            .where(
                F.pmod(F.xxhash64("features"), _SAMPLE_BUCKETS)
                < sample_rate * _SAMPLE_BUCKETS
            )
            .distinct()
            .withColumn("cell", tree.cell_of("features"))
        )
        tree = BroadcastTree(
            spark, tree.value.deepened(levels, _compute_splits(sample_df, levels))
        )
    return tree
