"""Task-local k-nearest-neighbour search over the queries and points of one neighbour-join tile.

The points are recursively split into a k-d tree of bounding boxes, and each query prunes every box
that is farther away than its current k-th nearest point.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np

from tracklake.operators.kernels import register_pickle_by_value, squared_distances

register_pickle_by_value(__name__)

BOX_SIZE = 512
_QUERIES_PER_STEP = 4096
_DISTANCES_PER_STEP = 1 << 16
_PRODUCT_ERROR = 1e-13


def _iter_candidate_indices(
    points: np.ndarray,
    anchors: np.ndarray,
    bounds: np.ndarray,
    excluded: np.ndarray,
    k: int,
) -> Iterator[np.ndarray]:
    """Yield flat indices into the query-by-point matrix covering each query's ``k`` nearest points.

    Points beyond the query's bound and the indices in ``excluded``, which must be sorted, are
    skipped. Appending the squared norms to the vectors lets one matrix product compute all
    distances. This is less precise than subtracting, hence the error margins.
    """
    centre = points.mean(axis=0)
    points = points - centre
    anchors = anchors - centre
    point_norms = np.square(points).sum(axis=-1)
    anchor_norms = np.square(anchors).sum(axis=-1)
    right = np.vstack([-2 * points.T, point_norms, np.ones_like(point_norms)])
    left = np.dstack([anchors, np.ones_like(anchor_norms), anchor_norms])
    margins = _PRODUCT_ERROR * (anchor_norms.max(axis=0) + point_norms.max())
    batch_size = max(_DISTANCES_PER_STEP // len(points), 1)
    for batch_start in range(0, len(bounds), batch_size):
        batch, offset = slice(batch_start, batch_start + batch_size), batch_start * len(
            points
        )
        approx_dists = reduce(np.minimum, (anchor[batch] @ right for anchor in left))
        start, end = np.searchsorted(excluded, [offset, offset + approx_dists.size])
        approx_dists.flat[excluded[start:end] - offset] = np.nan
        candidates = np.flatnonzero(
            approx_dists <= (bounds[batch] + margins[batch])[:, None]
        )
        if len(candidates) > 4 * k * len(approx_dists):
            # A row's k-th smallest block minimum is a cheap upper bound on its k-th smallest value.
            block_starts = np.arange(0, len(points), max(len(points) // (8 * k), 1))
            kth_bound = (
                np.sort(np.fmin.reduceat(approx_dists, block_starts, axis=1))[:, k - 1]
                + margins[batch]
            )
            candidates = np.flatnonzero(
                approx_dists
                <= (np.fmin(kth_bound, bounds[batch]) + margins[batch])[:, None]
            )
        yield candidates + offset


class _BoundingBox:
    """A k-d tree node over ``order[start:end]``, which it partitions in place into two halves."""

    def __init__(self, points: np.ndarray, order: np.ndarray, start: int, end: int):
        box_points = points[order[start:end]]
        self.start, self.end, self.halves = start, end, ()
        self._low = box_points.min(axis=0)
        self._high = box_points.max(axis=0)
        if len(box_points) > BOX_SIZE:
            middle = (start + end) // 2
            split_coords = box_points[:, box_points.var(axis=0).argmax()]
            order[start:end] = order[
                start + np.argpartition(split_coords, middle - start)
            ]
            self.halves = _BoundingBox(points, order, start, middle), _BoundingBox(
                points, order, middle, end
            )

    def gaps(self, anchors: np.ndarray) -> np.ndarray:
        """Return each query's squared distance to the box, less a margin for rounding error."""
        deltas = anchors - np.minimum(np.maximum(anchors, self._low), self._high)
        return np.einsum("aqx,aqx->aq", deltas, deltas).min(axis=0) * (
            1 - _PRODUCT_ERROR
        )


class _KnnSearch:
    """The current top-k points per query. Empty slots start at the query's bound and lose ties."""

    def __init__(
        self,
        points: np.ndarray,
        anchors: np.ndarray,
        bounds: np.ndarray,
        excluded: np.ndarray,
        k: int,
    ):
        self._points = points
        self._anchors = anchors
        self._k = k
        self._order = np.arange(len(points))
        self.root = _BoundingBox(points, self._order, 0, len(points))
        positions = np.argsort(self._order)[excluded[1]]
        by_position = np.argsort(positions)
        self._barring = excluded[0, by_position]
        self._barred_places = positions[by_position]
        self.best = np.full((len(bounds), k), len(points))
        self.dists = np.repeat(bounds[:, None], k, axis=1)

    def descend(self, box: _BoundingBox, queries: np.ndarray) -> None:
        """Search each query's nearer subtree first, so most of the farther one can be pruned."""
        if not (box.halves and len(queries)):
            self._sweep(box, queries)
            return
        anchors, (lower, upper) = self._anchors.take(queries, axis=1), box.halves
        is_lower_nearer = lower.gaps(anchors) <= upper.gaps(anchors)
        for near, far, mask in (
            (lower, upper, is_lower_nearer),
            (upper, lower, ~is_lower_nearer),
        ):
            self.descend(near, queries[mask])
            self._sweep(far, queries[mask])

    def _sweep(self, box: _BoundingBox, queries: np.ndarray) -> None:
        queries = queries[
            box.gaps(self._anchors.take(queries, axis=1)) <= self.dists[queries, -1]
        ]
        if not box.halves:
            for batch_start in range(0, len(queries), _QUERIES_PER_STEP):
                self._compare(
                    box, queries[batch_start : batch_start + _QUERIES_PER_STEP]
                )
        elif len(queries):
            for child in box.halves:
                self._sweep(child, queries)

    def _compare(self, box: _BoundingBox, queries: np.ndarray) -> None:
        point_indices = self._order[box.start : box.end]
        points = self._points[point_indices]
        anchors = self._anchors.take(queries, axis=1)
        box_slice = slice(*np.searchsorted(self._barred_places, [box.start, box.end]))
        excluded_rows = np.searchsorted(queries, self._barring[box_slice])
        excluded = (
            excluded_rows * len(point_indices)
            + self._barred_places[box_slice]
            - box.start
        )
        excluded = np.sort(
            excluded[
                queries.take(excluded_rows, mode="clip") == self._barring[box_slice]
            ]
        )
        candidates = _iter_candidate_indices(
            points, anchors, self.dists[queries, -1], excluded, self._k
        )
        row, column = np.divmod(np.concatenate(list(candidates)), len(point_indices))
        dist = squared_distances(points[column], anchors[:, row]).min(axis=0)
        self._admit(queries[row], point_indices[column], dist)

    def _admit(self, query: np.ndarray, point: np.ndarray, dist: np.ndarray) -> None:
        updated_queries = np.unique(query)
        query = np.append(np.repeat(updated_queries, self._k), query)
        point = np.append(self.best[updated_queries], point)
        dist = np.append(self.dists[updated_queries], dist)
        order = np.lexsort((point, dist, query))
        top_k = order[
            np.searchsorted(query[order], updated_queries)[:, None] + np.arange(self._k)
        ]
        self.best[updated_queries], self.dists[updated_queries] = (
            point[top_k],
            dist[top_k],
        )


def nearest(
    points: np.ndarray,
    anchors: np.ndarray,
    bounds: np.ndarray,
    excluded: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each query's ``k`` nearest points within its distance bound.

    Returns query indices, point indices and squared distances. ``anchors`` has shape
    ``(n_anchors, n_queries, n_dims)``. ``excluded`` lists the pairs to skip, with query indices in
    row 0 and point indices in row 1. Ties are broken by the lowest point index.
    """
    search = _KnnSearch(points, anchors, bounds, excluded, k)
    search.descend(search.root, np.arange(len(bounds)))
    is_filled = search.best < len(points)
    return np.nonzero(is_filled)[0], search.best[is_filled], search.dists[is_filled]
