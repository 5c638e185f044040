"""Vectors of whole numbers and their exact inner products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(vectors: DataFrame, scale: int, *keep: str) -> DataFrame:
    """Usable vectors as ``floor(scale * x)``, with their length, a number for each row, and the columns ``keep``.

    Rows with a null id, or a null or empty vector, or null or non-finite
    components are left out.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return (vectors.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable)
            .select(F.col("vec_id").cast("long"), *keep, whole.alias("vector"), F.size("embedding").alias("dims"))
            .withColumn("row", F.monotonically_increasing_id()))


def matrix(column: pa.ChunkedArray, dims: int) -> np.ndarray:
    """A column of equally long vectors as rows of whole numbers."""
    return column.combine_chunks().flatten().to_numpy().reshape(-1, dims)


def largest_norm(rows: np.ndarray) -> float:
    return float(np.sqrt(np.square(rows.astype(np.float64)).sum(1)).max()) if len(rows) else 0.0


def products(a: np.ndarray, b: np.ndarray, bound: float) -> np.ndarray:
    """Inner products of all rows of ``a`` with all of ``b``, exact as long as they fit 64 bits.

    ``bound`` is the product of the largest norms of ``a`` and ``b``, which no sum of products exceeds.
    """
    if bound < 2**52:  # every sum is a whole number that a double holds exactly, in whatever order it is taken
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)
