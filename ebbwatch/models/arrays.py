"""Helpers for passing Arrow batches between Spark and NumPy."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def model_udf(
    return_type: str,
) -> Callable[[Callable[..., pa.Array]], Callable[..., Column]]:
    """Return a decorator for an Arrow UDF that the optimizer will not duplicate or move within the query plan.

    Models are deterministic, but the UDF is marked nondeterministic. Otherwise a filter on its output would be
    pushed down with its own copy of the model, and analysing its dozens of derived inputs overwhelms the optimizer.
    """
    return lambda func: F.arrow_udf(func, return_type).asNondeterministic()


def as_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list array with ``width`` doubles per row to a NumPy matrix, with NaN for nulls."""
    return (
        pc.list_flatten(list_array)
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), width)
    )


def as_feature_major_matrix(
    list_array: pa.Array | pa.ChunkedArray, width: int
) -> np.ndarray:
    """Return the transpose of :func:`as_matrix`, with each feature's values contiguous in memory."""
    return np.ascontiguousarray(as_matrix(list_array, width).T)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a NumPy matrix to an Arrow list array. This is the inverse of :func:`as_matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
