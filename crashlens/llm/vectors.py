"""Vector columns: rows that can take part in a search, and their values as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector is neither null nor empty and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & F.coalesce(finite, F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The rows of a list column without nulls; all must have the same length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(1, len(column)))


def list_column(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel()))


def best_ranked(found: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` different candidates of each query, ranked from 1."""
    ranks = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return found.dropDuplicates(["query_id", "id"]).withColumn("rank", ranks).filter(F.col("rank") <= k)
