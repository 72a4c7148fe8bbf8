"""Columns of vectors: which rows have one that can be used, and vectors as a matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_below(vector: Column, limit: float) -> Column:
    """Whether a vector has entries and all are known, finite and smaller than ``limit``."""
    fits = F.forall(vector, lambda c: F.coalesce(F.abs(c) < limit, F.lit(False)))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & fits, F.lit(False))


def of_usual_length(df: DataFrame, vector_col: str) -> DataFrame:
    """The rows whose vector is as long as most are; the shorter length on a tie."""
    length = F.size(vector_col)
    usual = df.groupBy(length.alias("length")).count().orderBy(F.desc("count"), "length").first()
    return df.where(length == usual.length) if usual else df


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A row for each vector of an array column; all must have one length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 1))
