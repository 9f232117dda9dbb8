"""Conversions between Arrow list columns and NumPy arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors, stored as lists or serialized by `as_bytes`, to the rows of a matrix."""
    if vectors.type not in (pa.binary(), pa.large_binary()):
        return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    ).cast(pa.large_binary())
    _, offsets, data = combined.buffers()
    start, stop = np.frombuffer(offsets, np.int64)[
        [combined.offset, combined.offset + len(combined)]
    ]
    return np.frombuffer(data[start:stop], np.float64).reshape(len(combined), -1)


def as_bytes(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize matrix rows to binary. Spark copies binary values in bulk but converts lists element by element."""
    data = pa.py_buffer(np.ascontiguousarray(matrix, np.float64))
    return pa.Array.from_buffers(
        pa.binary(8 * matrix.shape[1]), len(matrix), [None, data]
    ).cast(pa.binary())


def from_bytes(vectors: pa.Array) -> pa.Array:
    """Deserialize the output of `as_bytes` to a list array."""
    return as_vectors(as_matrix(vectors))


def as_lists(values: np.ndarray | pa.Array, lengths: ArrayLike) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def as_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one vector per row."""
    return as_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def normalised(vectors: pa.Array) -> pa.Array:
    """Scale vectors to unit L2 norm. The input must not contain zero vectors."""
    matrix = as_matrix(vectors)
    # Divide by the largest absolute value first, so that squaring doesn't overflow or underflow.
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return as_vectors(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
