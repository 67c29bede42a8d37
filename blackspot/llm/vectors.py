"""Embedding validation, conversion and normalization helpers for the vector operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-null, non-zero and contains only finite numbers."""
    all_finite = forall(
        vector, lambda component: coalesce(F.abs(component) < float("inf"), lit(False))
    )
    return coalesce(
        all_finite & exists(vector, lambda component: component != 0), lit(False)
    )


def as_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padding or truncating each to ``dimension``."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimension]


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Normalize rows to unit length, first dividing each by its largest absolute value so squaring can't overflow."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.sqrt((scaled * scaled).sum(axis=1, keepdims=True)), 1)
