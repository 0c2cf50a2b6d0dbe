"""Brute-force reference implementations of the distributed operators."""

from collections import defaultdict
from collections.abc import Iterable

import numpy as np

from tests.comparison import query
from tracklake.jobs.catalog import CANONICAL_TRACKS_SQL

FEATURES = (
    """valence acousticness danceability duration_ms energy instrumentalness liveness
    loudness speechiness tempo""".split()
)
DURATION_AXIS = 3


def group_by_key(
    rows: Iterable[dict], key_col: str, value_col: str | None = None
) -> dict:
    """Map each key to its rows, or to its distinct ``value_col`` values if that is given."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[key_col]].append(row)
    if value_col is None:
        return dict(groups)
    return {key: {row[value_col] for row in group} for key, group in groups.items()}


def feature_matrix(rows: Iterable[dict]) -> np.ndarray:
    return np.array([[row[name] for name in FEATURES] for row in rows], dtype=float)


def squared_distances(points: np.ndarray, centroids) -> np.ndarray:
    """Return the squared distance from each point (row) to each centroid (column)."""
    return np.stack(
        [np.square(points - centroid).sum(axis=1) for centroid in centroids], axis=1
    )


def connected_components(nodes: Iterable, groups: Iterable[Iterable]) -> list[tuple]:
    """Return (node, minimum node in its component, component size) for each node."""
    components = {node: {node} for node in nodes}
    for group in groups:
        merged = set().union(*(components[node] for node in group))
        components.update(dict.fromkeys(merged, merged))
    return [(node, min(members), len(members)) for node, members in components.items()]


def page_rank(edges: Iterable[tuple], iterations: int) -> list[tuple]:
    adjacency = defaultdict(dict)
    for a, b, weight in edges:
        adjacency[a][b] = adjacency[b][a] = weight
    weight_sums = {node: sum(weights.values()) for node, weights in adjacency.items()}
    scores = dict.fromkeys(adjacency, 1.0)
    for _ in range(iterations):
        scores = {
            node: 0.15
            + 0.85
            * sum(scores[src] * w / weight_sums[src] for src, w in weights.items())
            for node, weights in adjacency.items()
        }
    return [(node, len(adjacency[node]), score) for node, score in scores.items()]


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        row = [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
        prev_row = row
    return prev_row[-1]


def two_means(points: np.ndarray) -> list[tuple[int, list[float], int]]:
    """Run k-means (k=2) on points sorted by id and return (label, centroid, size) per cluster."""
    first = points[points[:, DURATION_AXIS].argmin()]
    centroids = {0: first, 1: points[squared_distances(points, [first]).argmax()]}
    for _ in range(20):
        labels = np.array(list(centroids))[
            squared_distances(points, centroids.values()).argmin(axis=1)
        ]
        centroids = {
            label: points[labels == label].mean(axis=0) for label in sorted(set(labels))
        }
    return [
        (int(c), mean.tolist(), int((labels == c).sum()))
        for c, mean in centroids.items()
    ]


def centroid_update_gain(points: np.ndarray, centroids) -> float:
    """Return the relative cost reduction from moving each centroid to its cluster mean."""
    distances = squared_distances(points, centroids)
    clusters = [
        points[distances.argmin(axis=1) == label] for label in range(len(centroids))
    ]
    assert all(len(cluster) for cluster in clusters)
    updated_cost = sum(
        np.square(cluster - cluster.mean(axis=0)).sum() for cluster in clusters
    )
    return 1 - updated_cost / distances.min(axis=1).sum()


def area_under_curve(scores, labels) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


class TrackCatalog:
    """In-memory track catalog, deduplicated and sorted by id."""

    def __init__(self, data_dir: str, standardize: bool = False):
        self.rows = query(data_dir, f"FROM ({CANONICAL_TRACKS_SQL}) ORDER BY id")
        self.place = {row["id"]: index for index, row in enumerate(self.rows)}
        self.points = feature_matrix(self.rows)
        if standardize:
            self.points = (self.points - self.points.mean(0)) / self.points.std(
                0, ddof=1
            )

    def points_of(self, ids: Iterable[str]) -> np.ndarray:
        return self.points[
            sorted(self.place[track_id] for track_id in set(ids) & self.place.keys())
        ]

    def distances_for(self, library: set[str]) -> np.ndarray:
        centroids = [centroid for _, centroid, _ in two_means(self.points_of(library))]
        return squared_distances(self.points, centroids).min(axis=1)

    def recommend(self, library: set[str], n: int = 10) -> list[dict]:
        """Return the top ``n`` recommended catalog rows with their ``rank`` and ``min_dist``."""
        if not library & self.place.keys():
            return []
        distances = self.distances_for(library)
        candidates = [
            i
            for i in distances.argsort(kind="stable")
            if self.rows[i]["id"] not in library
        ]
        return [
            {**self.rows[index], "rank": rank, "min_dist": float(distances[index])}
            for rank, index in enumerate(candidates[:n], 1)
        ]
