"""Conversions between Arrow list columns and NumPy matrices."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]
Rows = pa.Table | pa.RecordBatch


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one array per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, np.ravel(matrix))


def build_return_matrix(
    series: Rows, axis: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Pivot `days` and `returns` into a series-by-day matrix and a mask of observed values.

    Missing values are filled with 0. Columns follow the sorted days in `axis`, which defaults to
    the distinct days in the input.
    """
    days = pc.list_flatten(series["days"]).to_numpy()
    axis = np.unique(days) if axis is None else axis
    row_indices = np.repeat(
        np.arange(len(series)), pc.list_value_length(series["days"]).to_numpy()
    )
    indices = row_indices, np.searchsorted(axis, days)
    returns = np.zeros((len(series), len(axis)))
    observed = np.zeros(returns.shape, dtype=bool)
    returns[indices], observed[indices] = (
        pc.list_flatten(series["returns"]).to_numpy(),
        True,
    )
    return returns, observed


def center_returns(returns: np.ndarray, observed: np.ndarray) -> np.ndarray:
    """Subtract each series' mean, leaving missing values at 0."""
    means = returns.sum(axis=1, keepdims=True) / observed.sum(axis=1, keepdims=True)
    return np.where(observed, returns - means, 0.0)


def normalize_returns(
    returns: np.ndarray, observed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each non-constant series centered and scaled to unit norm, and its sample stddev."""
    centered = center_returns(returns, observed)
    # Rescale first so that squaring an extreme return cannot overflow.
    max_abs = np.abs(centered).max(axis=1)
    norms = max_abs * np.linalg.norm(centered / max_abs[:, None], axis=1)
    return centered / norms[:, None], norms / np.sqrt(observed.sum(axis=1) - 1)
