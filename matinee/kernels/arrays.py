"""Arrow-to-NumPy conversion and array indexing helpers."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of score matrix cells computed per block; small enough to fit in the CPU cache.
BLOCK_CELLS = 2**20


def flatten_lists(lists: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into parallel arrays of row indices and values."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), pc.list_flatten(lists).to_numpy()


def to_matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a float64 matrix with one vector per row."""
    return (
        pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1).astype(np.float64)
    )


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of range ids and the indices those ranges cover."""
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - np.cumsum(sizes) + sizes)[range_ids],
    )


def find_row_slice(sorted_rows: np.ndarray, start_row: int, n_rows: int) -> slice:
    """Return the slice of the ascending `sorted_rows` with values in `[start_row, start_row + n_rows)`."""
    return slice(*np.searchsorted(sorted_rows, [start_row, start_row + n_rows]))


def rows_per_block(n_columns: int) -> int:
    """Return how many rows of width `n_columns` fit in a block, with a minimum of 1."""
    return max(1, BLOCK_CELLS // max(1, n_columns))
