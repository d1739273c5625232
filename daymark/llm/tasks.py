"""Helpers for running NumPy code on a text column in size-limited Arrow batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daymark.session import ship_library

SLICE_BYTES = 4 << 20


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with the replacement character."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def column_type(df: DataFrame, name: str) -> str:
    return df.schema[name].dataType.simpleString()


def _slice_by_bytes(values: pa.Array, slice_bytes: int) -> list[slice]:
    """Split rows into contiguous slices of at most `slice_bytes`, not counting each one's last row."""
    lengths = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // slice_bytes, prepend=-1)
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(values)])
    ]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply vectorized `func` as a scalar Arrow UDF. It never receives nulls or invalid UTF-8."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[row_slice])
                for row_slice in _slice_by_bytes(texts, SLICE_BYTES)
            ]
        )

    ship_library(SparkSession.active())
    return F.arrow_udf(apply, return_type)(sanitize_text(text))


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], list],
    schema: str,
    size_column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each slice of rows to zero or more output rows. `func` returns columns in schema order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _slice_by_bytes(batch[size_column], slice_bytes):
                yield pa.record_batch(func(batch[row_slice]), schema=arrow_schema)

    ship_library(df.sparkSession)
    return df.mapInArrow(apply, schema)
