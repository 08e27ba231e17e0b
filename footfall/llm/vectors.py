"""Helpers for validating array columns and converting them to matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and all its elements are finite. Never returns null."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), F.lit(False)
    )


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Return a matrix with one row per vector, right-padding shorter vectors with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
