"""Reading vectors for comparison: which ones can be compared, and as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def smaller(x: Column, limit: float = float("inf")) -> Column:
    """Whether a component is a number of a size below ``limit``."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit)


def comparable(vector: str) -> Column:
    """False for vectors that are null, empty, all zero or hold a null or non-finite component."""
    return F.coalesce(F.forall(vector, lambda x: smaller(x)) & F.exists(vector, lambda x: x != 0), F.lit(False))


def comparable_rows(df: DataFrame, row_id: str, vector: str) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that can be compared; of several lengths the most frequent one holds."""
    rows = df.select(F.col(row_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector")).filter(comparable("vector"))
    length = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    return rows.filter(F.size("vector") == F.lit(length or 0))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def rows_of(values: np.ndarray) -> pa.Array:
    """A matrix as a column of arrays."""
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())
