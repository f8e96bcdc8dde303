"""Embedding vectors as whole numbers, so that distances and products are exact in any order of summing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Scaled components up to this size keep squares and products of whole vectors within 64 bits.
LARGEST = 1 << 27


def whole_numbers(vectors: DataFrame, columns: list[str | Column], scale: int, dimensions: int | None = None, vector: str = "embedding") -> DataFrame:
    """The columns and ``point``: each component x of the vector as floor(scale * x).

    Left out are rows whose vector is null, has a null, NaN or infinite component, one beyond
    LARGEST after scaling, or another number of dimensions than the one asked for.
    """
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) <= LARGEST, F.lit(False)))
    whole = vectors.where(fits & (F.size(vector) == dimensions) if dimensions is not None else fits)
    return whole.select(*columns, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("point"))


def matrix(points: pa.Array, dimensions: int) -> np.ndarray:
    """A column of points as rows of a matrix; missing dimensions are zero."""
    lengths = points.value_lengths().to_numpy(zero_copy_only=False)
    values = points.flatten().to_numpy(zero_copy_only=False)
    if (lengths == dimensions).all():
        return values.reshape(-1, dimensions)
    out = np.zeros((len(points), dimensions), np.int64)
    out[np.arange(dimensions) < lengths[:, None]] = values
    return out
