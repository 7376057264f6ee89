"""Arrow/NumPy conversions and the distance functions shared by all kernels."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Relaxes triangle inequality bounds, which floating-point distances satisfy only approximately.
ROUNDING_SAFETY_FACTOR = 1 + 1e-9
# Squaring overflows above this value, so larger distances evaluate to infinity.
MAX_DISTANCE = math.sqrt(sys.float_info.max)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    values = pc.list_flatten(column).to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def with_columns(table: pa.Table, **columns: np.ndarray | pa.Array) -> pa.Table:
    """Return ``table`` with the given columns replaced or appended, preserving column order."""
    return pa.table({**dict(zip(table.column_names, table.columns)), **columns})


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    """Rechunk a partition's batches into tables of ``chunk_size`` rows; the last may be smaller."""
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while buffer.num_rows >= chunk_size:
            yield buffer.slice(0, chunk_size)
            buffer = buffer.slice(chunk_size)
    if buffer is not None and buffer.num_rows:
        yield buffer


def euclidean_norm(differences: Iterable[np.ndarray]) -> np.ndarray:
    """Compute Euclidean norms from one array of differences per axis, overwriting the input arrays.

    Sums axis by axis to match the SQL expressions. ``np.sum`` uses a different summation order and
    would differ from them in the last bit.
    """
    total = None
    with np.errstate(over="ignore"):
        for difference in differences:
            difference *= difference
            total = (
                difference if total is None else np.add(total, difference, out=total)
            )
    return np.sqrt(total, out=total)


def distances_from(coords: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Return the distance from each row of ``coords`` to ``point``."""
    return euclidean_norm(values - value for values, value in zip(coords.T, point))


def distance_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise distances between the rows of two small matrices."""
    return euclidean_norm(np.subtract.outer(a, b) for a, b in zip(left.T, right.T))


def group_values_by_row(
    batches: Iterable[tuple[np.ndarray, np.ndarray]], n_rows: int
) -> pa.ListArray:
    """Group batches of (row indices, values) into one list of values for each of ``n_rows`` rows."""
    empty = np.zeros(0, dtype=np.int64)
    row_indices, values = map(np.concatenate, zip((empty, empty), *batches))
    offsets = np.concatenate([[0], np.bincount(row_indices, minlength=n_rows).cumsum()])
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), values[row_indices.argsort()]
    )
