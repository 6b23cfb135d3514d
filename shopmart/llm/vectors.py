"""Embedding columns: which vectors can be compared, and their numbers as NumPy rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """(vec_id, embedding) of vectors with ``dimensions`` components, all of them finite numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where((F.size("embedding") == dimensions) & finite).select("vec_id", "embedding")


def matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """One row of doubles per vector of ``column``, which holds whole vectors only."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)
