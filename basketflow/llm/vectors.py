"""Embedding vectors as exact integers: scaled and rounded down, then handled as 64-bit arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 256
# Sums over products of two such components, up to 256 of them, fit in 64 bits.
LARGEST = 1 << 27


def is_finite(vector: Column) -> Column:
    """True for a vector without null, NaN or infinite components; false for a null vector."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd, F.lit(False))


def to_integers(vector: Column, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of each component."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def matrix(vectors: pa.Array) -> np.ndarray:
    """One row for each vector, shorter ones filled with zeros."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    if len(values) and max(-int(values.min()), int(values.max())) > LARGEST:
        raise ValueError(f"vector component beyond {LARGEST} after scaling: sums would not fit in 64 bits")
    width = int(lengths.max()) if len(lengths) else 0
    if len(values) == width * len(lengths):
        return values.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def lists(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as an Arrow list column."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel()))
