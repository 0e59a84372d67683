"""Columns of vectors as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(column: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    each = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(column).isNotNull() & each


def width_of(vectors: DataFrame, column: str) -> int:
    """Components of the longest vector; 1 if there is none."""
    return max(1, vectors.agg(F.max(F.size(column))).first()[0] or 1)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    sizes = column.value_lengths().to_numpy()
    values = column.flatten().to_numpy()
    out = np.zeros((len(column), width), values.dtype)
    out[np.arange(width) < sizes[:, None]] = values
    return out
