"""Shared preparation of embedding tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str, *keep: str) -> DataFrame:
    """Rows (id, vector, keep...) whose vector is finite in every component, has any, and is not zero."""
    vector = F.col(vector_col).cast("array<double>")
    # A null component makes the sum null; NaN and infinity fail the comparison.
    squares = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.where(F.col(id_col).isNotNull() & F.coalesce(finite, F.lit(False)) & F.coalesce(squares > 0, F.lit(False)))
            .select(F.col(id_col).cast("bigint").alias("id"), vector.alias("vector"), *keep))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else np.empty((0, 0))
