"""Helpers that prepare vector columns for blockwise comparison."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.llm.arrays import flatten_lists


def is_finite(vector: Column | str) -> Column:
    """Return whether all vector components are finite, or null if the vector is null."""
    return F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )


def deduplicate_vectors_by_id(
    df: DataFrame, id_column: str, vector: Column
) -> DataFrame:
    """Return one row per non-null `id`, keeping its minimum non-null `vector`."""
    return (
        df.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"))
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def as_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to `dim` columns."""
    values, offsets = flatten_lists(vectors.combine_chunks())
    values = values.to_numpy()
    matrix = np.zeros((len(vectors), dim), values.dtype)
    matrix[np.arange(dim) < np.diff(offsets)[:, None]] = values
    return matrix
