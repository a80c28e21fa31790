"""Columns of embeddings as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lengths(column: pa.Array) -> np.ndarray:
    """Components of each vector, 0 for a null one."""
    return pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def of_length(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold ``size`` finite components, and those in double precision."""
    at = np.flatnonzero(lengths(column) == size)
    flat = column.take(pa.array(at)).flatten().cast(pa.float64())
    values = flat.to_numpy(zero_copy_only=False).reshape(len(at), size)
    fine = np.isfinite(values).all(axis=1)
    return at[fine], values[fine]


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """A column whose rows all have ``size`` components and no nulls."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)


def sample(rows: DataFrame, key: str, count: int, most: int) -> DataFrame:
    """About ``most`` of ``count`` rows, chosen evenly by a hash of their key."""
    return rows.where(F.pmod(F.xxhash64(key), F.lit(-(-count // most) or 1)) == 0)
