"""Helpers for NumPy kernels that process Arrow batches on executors."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_pickle_by_value(__name__)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a matrix with one row per vector."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def to_groups(groups: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a column of vector lists into a matrix and return it with each list's length."""
    return to_matrix(pc.list_flatten(groups)), np.asarray(pc.list_value_length(groups))


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to an Arrow column of vectors."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute squared distances along the last axis, summing in the same order as the SQL version."""
    squares = np.square(left - right)
    return sum(squares[..., axis] for axis in range(squares.shape[-1]))
