"""Float vectors as integers, and Arrow columns of them as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_vectors(vectors: DataFrame, vector_col: str = "embedding", id_col: str = "vec_id") -> DataFrame:
    """Rows whose vector is not null and has finite components only, and whose id is not null."""
    bad = F.exists(F.col(f"`{vector_col}`"), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col(f"`{id_col}`").isNotNull() & F.coalesce(~bad, F.lit(False)))


def scaled(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of every component, computed in doubles."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def n_components(vectors: DataFrame, column: str) -> int:
    """Length of the longest vector, 1 at least."""
    return max(1, vectors.agg(F.max(F.size(f"`{column}`"))).first()[0] or 1)


def matrix(column: pa.ListArray, width: int, dtype: type = np.int64) -> np.ndarray:
    """A row for each list of the column, with zeros behind shorter lists."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False)
    if (lengths == width).all():
        return values.reshape(len(column), width)
    out = np.zeros((len(column), width), dtype)
    out[np.arange(width) < lengths[:, None]] = values
    return out
