"""An exact k-nearest-neighbour join between two large tables.

Points are partitioned into cells. A query first visits its own cell, which bounds the distance
of its k-th neighbour, and then every other cell within that bound. Both visits are equi-joins on
the cell, tiled where a cell is crowded, so neither table is broadcast or scanned per query.

Every visit shuffles a copy of the query, and in many dimensions a bound reaches into a great many
small cells. So cells are few and as large as a task can hold, and the finer pruning happens there.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tracklake.operators.boxes import nearest
from tracklake.operators.cells import BroadcastTree, build_cell_tree
from tracklake.operators.joins import TILE, lookup, tile
from tracklake.operators.kernels import register_pickle_by_value, to_groups, to_matrix
from tracklake.operators.ranking import MAX_PRUNED_RANK, top_per_group
from tracklake.schemas import BIGINT, DOUBLE, build_schema
from tracklake.scratch import checkpoint

register_pickle_by_value(__name__)

# The points are dealt into CELLS cells, unless that would take a cell's size out of this range.
CELLS = 32
MIN_CELL_SIZE = 1 << 10
MAX_CELL_SIZE = 1 << 18
_HITS_PER_TILE = 1 << 21
_QUERIES_PER_STEP = 256


def _route_queries(
    tree: BroadcastTree, at_home: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add ``cells``: those of a query's anchors, or else all others within its bound."""
    cells = tree.value
    span = 2 << cells.depth
    for batch in batches:
        for first in range(0, len(batch), _QUERIES_PER_STEP):
            queries = batch.slice(first, _QUERIES_PER_STEP)
            anchors, counts = to_groups(queries["anchors"])
            query = np.repeat(np.arange(len(queries)), counts)
            visits = np.unique(query * span + cells.locate(anchors))
            if not at_home:
                anchor, cell = cells.within(
                    anchors, np.asarray(queries["bound"])[query]
                )
                visits = np.setdiff1d(query[anchor] * span + cell, visits)
            offsets = np.searchsorted(
                visits, np.arange(len(queries) + 1) * span
            ).astype(np.int32)
            yield queries.append_column(
                "cells", pa.ListArray.from_arrays(offsets, visits % span)
            )


def _search_tile(k: int, requests: pa.Table, points: pa.Table) -> pa.Table:
    """Answer the queries of one tile. A request with an ``id`` bars that point for its owner."""
    queries = requests.filter(pc.is_null(requests["id"]))
    points = points.sort_by("id")
    ids = points["id"]
    nothing = pa.table(
        {"owner": queries["owner"][:0], "id": ids[:0], "dist": np.empty(0)}
    )
    if not (len(queries) and len(points)):
        return nothing

    vectors, (anchors, counts) = to_matrix(points["features"]), to_groups(
        queries["anchors"]
    )
    # One layer per anchor; a query with fewer anchors repeats its last.
    layers = np.minimum(np.arange(counts.max())[:, None], counts - 1)
    anchors = anchors[counts.cumsum() - counts + layers]
    owners = queries["owner"]
    bars = requests.select(["owner", "id"]).filter(pc.is_valid(requests["id"]))
    places = {
        "query": pc.index_in(bars["owner"], owners),
        "point": pc.index_in(bars["id"], ids),
    }
    barred = np.vstack(
        [column.to_numpy() for column in pa.table(places).drop_null().columns]
    )

    query, point, dist = nearest(
        vectors, anchors, queries["bound"].to_numpy(), barred, k
    )
    return pa.table({"owner": owners.take(query), "id": ids.take(point), "dist": dist})


class NeighbourIndex:
    """Points, given as a unique ``id`` and ``features``, laid out for any number of searches.

    The points are read several times while the index is built. ``cell_size`` follows from their
    number unless it is given, and has no effect on what a search returns.
    """

    def __init__(self, points: DataFrame, cell_size: int | None = None):
        if cell_size is None:
            cell_size = min(
                max(math.ceil(points.count() / CELLS), MIN_CELL_SIZE), MAX_CELL_SIZE
            )
        self._tile_side = min(4 * cell_size, 2 * MAX_CELL_SIZE)
        self._tree = build_cell_tree(points, cell_size)
        self._points = checkpoint(
            points.select(
                "id", "features", self._tree.cell_of("features").alias("cell")
            )
        )
        twins = self._points.groupBy(F.xxhash64("features")).count()
        crowds = twins.filter(F.col("count") > min(cell_size, MIN_CELL_SIZE))
        self._has_many_twins = not crowds.isEmpty()

    def search(self, queries: DataFrame, excluded: DataFrame, k: int) -> DataFrame:
        """The ``k`` nearest points of each query, as ``owner``, ``id``, ``dist`` and ``rank``.

        ``queries`` has a unique ``owner`` and its ``anchors``, one or more vectors. ``dist`` is the
        squared distance to the nearest of them, and ties go to the least id. ``excluded`` lists
        the ``owner`` and ``id`` pairs that must not be returned.
        """
        places = self._points.select(
            "id", "cell", F.xxhash64("features").alias("twins")
        )
        barred = checkpoint(lookup(excluded.select("owner", "id"), places, ["id"]))
        if not self._has_many_twins:
            return self._search(queries, barred, self._points, k)

        # No cut separates equal points, so a large group of them would be compared with every
        # query. Only its least ids can win: k of them, and one more for each that an owner bars.
        # The few owners who bar too many for that are searched against all points.
        queries = checkpoint(queries)
        needs = checkpoint(
            barred.groupBy("owner", "twins")
            .agg((k + F.count("*")).alias("need"))
            .groupBy("owner")
            .agg(F.max("need").alias("need"))
        )
        modest = F.col("need") <= MAX_PRUNED_RANK
        kept = needs.filter(modest).agg(F.max("need")).first()[0] or k
        thinned = checkpoint(
            top_per_group(self._points, ["features"], ["id"], kept).drop("rank")
        )
        hoarders = needs.filter(~modest)
        found = self._search(
            queries.join(hoarders, "owner", "anti"), barred, thinned, k
        )
        if hoarders.isEmpty():
            return found
        queries, barred = (
            lookup(rows, hoarders, ["owner"], "semi") for rows in (queries, barred)
        )
        return found.union(self._search(queries, barred, self._points, k))

    def _search(
        self, queries: DataFrame, barred: DataFrame, points: DataFrame, k: int
    ) -> DataFrame:
        def best(hits: DataFrame) -> DataFrame:
            return top_per_group(hits, ["owner"], ["dist", "id"], k)

        unbounded = queries.select("owner", "anchors", F.lit(np.inf).alias("bound"))
        at_home = self._with_cells(unbounded, at_home=True)
        first = checkpoint(best(self._visit(at_home, barred, points, k)))
        bounded = at_home.join(
            first.filter(F.col("rank") == k), "owner", "left"
        ).select("owner", "anchors", F.coalesce("dist", "bound").alias("bound"))
        further = self._visit(
            self._with_cells(bounded, at_home=False), barred, points, k
        )
        return best(first.drop("rank").unionByName(further))

    def _with_cells(self, queries: DataFrame, at_home: bool) -> DataFrame:
        schema = StructType([*queries.schema, *build_schema(cells=ArrayType(BIGINT))])
        return checkpoint(
            queries.mapInArrow(partial(_route_queries, self._tree, at_home), schema)
        )

    def _visit(
        self, queries: DataFrame, barred: DataFrame, points: DataFrame, k: int
    ) -> DataFrame:
        visits = queries.select(
            "owner", "anchors", "bound", F.explode("cells").alias("cell")
        )
        requests = visits.unionByName(barred.drop("twins"), allowMissingColumns=True)
        sides = (
            min(self._tile_side, math.ceil(_HITS_PER_TILE / max(k, 1))),
            self._tile_side,
        )
        requests, points = tile(requests, points, ["cell"], ["owner"], ["id"], *sides)
        schema = StructType(
            [visits.schema["owner"], points.schema["id"], *build_schema(dist=DOUBLE)]
        )
        return (
            requests.groupBy("cell", *TILE)
            .cogroup(points.groupBy("cell", *TILE))
            .applyInArrow(partial(_search_tile, k), schema)
        )
