"""Process fixed-length array columns as matrices in Arrow batches and as vectors in aggregates."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from shelfcast.functions.values import ColumnOrName, as_column


def to_matrix(arrays: pa.Array) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list and NaN for nulls."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def sum_by_consecutive_keys(
    batch: pa.RecordBatch, keys: Sequence[str], **values: np.ndarray
) -> pa.RecordBatch:
    """Sum the rows of the given vectors or matrices over each run of equal keys in a batch."""
    codes = np.array([batch[name].dictionary_encode().indices for name in keys])
    starts = np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0))
    runs = batch.select(keys).take(starts)
    for name, value in values.items():
        sums = np.add.reduceat(value, starts)
        runs = runs.append_column(
            name, from_matrix(sums) if sums.ndim > 1 else pa.array(sums)
        )
    return runs


def sum_arrays(values: ColumnOrName) -> Column:
    """Sum a group's arrays element-wise, with partial aggregation before the shuffle."""
    # Imported here because Python workers load this module, and Spark ML is slow to import.
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    return vector_to_array(Summarizer.sum(array_to_vector(as_column(values))))
