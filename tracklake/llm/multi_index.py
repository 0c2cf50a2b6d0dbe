"""Inverted multi-index whose cells are the Cartesian product of two half-vector codebooks.

See Babenko and Lempitsky, "The Inverted Multi-Index".
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa

from tracklake.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges

_KMEANS_ITERATIONS = 10
_BLOCK_ROWS = 4096


def to_unit_vectors(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Convert finite, non-zero vectors to a float64 matrix of L2-normalised rows.

    Shorter vectors are zero-padded to ``dim``; longer ones are summed by index modulo ``dim``.
    """
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    _, exponents = np.frexp(
        np.maximum.reduceat(np.abs(values), lengths_to_offsets(lengths)[:-1])
    )
    values = np.ldexp(values, -exponents.repeat(lengths))
    if np.any(lengths != dim):
        flat_idx = segment_ids(lengths) * dim + concat_ranges(0, lengths) % dim
        values = np.bincount(flat_idx, values, len(lengths) * dim)
    return _l2_normalise(values.reshape(-1, dim))


def _l2_normalise(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(
        np.linalg.norm(rows, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _codeword_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to the codewords, omitting each point's constant norm term."""
    return np.square(codebook).sum(axis=1) - 2 * points @ codebook.T


def _fit_codebook(
    points: np.ndarray, n_codewords: int, rng: np.random.Generator
) -> np.ndarray:
    """Run k-means, initialised with k-means++ so a near-duplicate cluster gets only one codeword."""
    codebook, sq_dists = np.empty((n_codewords, points.shape[1])), np.full(
        len(points), 4.0
    )
    for codeword in codebook:
        codeword[:] = points[
            sq_dists.cumsum().searchsorted(rng.uniform(0, sq_dists.sum())) % len(points)
        ]
        sq_dists = np.minimum(sq_dists, np.square(points - codeword).sum(axis=1))
    blocks = np.split(points, range(_BLOCK_ROWS, len(points), _BLOCK_ROWS))
    for _ in range(_KMEANS_ITERATIONS):
        nearest = np.concatenate(
            [_codeword_distances(block, codebook).argmin(axis=1) for block in blocks]
        )
        sums = np.zeros_like(codebook)
        counts = np.bincount(nearest, minlength=n_codewords)[:, None]
        np.add.at(sums, nearest, points)
        codebook = np.where(counts > 0, sums / np.maximum(counts, 1), codebook)
    return codebook


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks of equal size ``k``. Cell ``i * k + j`` pairs codewords ``i`` and ``j``."""

    codebooks: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(
        cls, points: np.ndarray, n_codewords: int, rng: np.random.Generator
    ) -> "MultiIndex":
        """Fit an independent codebook to each half of the dimensions."""
        halves = np.array_split(points, 2, axis=1)
        return cls(tuple(_fit_codebook(half, n_codewords, rng) for half in halves))

    @property
    def width(self) -> int:
        """The dimensionality of the indexed vectors."""
        return sum(codebook.shape[1] for codebook in self.codebooks)

    @property
    def n_cells(self) -> int:
        """The number of cells in the grid."""
        return len(self.codebooks[0]) ** 2

    def traverse(self, points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield arrays of one cell id per point, in order of increasing distance.

        Uses the multi-sequence algorithm: with both codebooks sorted by distance, the frontier
        holds the first unvisited cell of each grid row, and each step visits the closest of these.
        """
        distances = list(
            map(_codeword_distances, np.array_split(points, 2, axis=1), self.codebooks)
        )
        row_codes, col_codes = (
            dists.argsort(axis=1, kind="stable") for dists in distances
        )
        row_dists, col_dists = (np.sort(dists, axis=1) for dists in distances)
        col_dists = np.pad(col_dists, [(0, 0), (0, 1)], constant_values=np.inf)
        frontier = row_dists + col_dists[:, :1]
        next_col = np.zeros_like(row_codes)
        point_idx = np.arange(len(points))
        n_codewords = row_codes.shape[1]
        for step in range(self.n_cells):
            row = frontier[:, : step + 1].argmin(axis=1)
            col = next_col[point_idx, row]
            yield row_codes[point_idx, row] * n_codewords + col_codes[point_idx, col]
            next_col[point_idx, row] += 1
            frontier[point_idx, row] = (
                row_dists[point_idx, row] + col_dists[point_idx, col + 1]
            )

    def nearest_cells(self, points: np.ndarray, depth: int) -> np.ndarray:
        """Return each point's ``depth`` nearest cells, starting with its assigned cell."""
        return np.column_stack(list(islice(self.traverse(points), depth)))

    def depth_for(
        self, points: np.ndarray, cosine: float, recall: float, rng: np.random.Generator
    ) -> int:
        """Estimate the probe depth that achieves ``recall`` for neighbours at the given ``cosine``."""
        orthogonal = rng.normal(size=points.shape)
        orthogonal = _l2_normalise(
            orthogonal - (orthogonal * points).sum(axis=1, keepdims=True) * points
        )
        target_cells = next(
            self.traverse(cosine * points + np.sqrt(1 - cosine**2) * orthogonal)
        )
        n_hits = 0
        for depth, cells in enumerate(self.traverse(points), start=1):
            n_hits += np.count_nonzero(cells == target_cells)
            if n_hits >= recall * len(points):
                break
        return depth
