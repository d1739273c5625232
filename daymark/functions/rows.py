"""Row-level expressions over multiple columns."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this is optimizer-friendly."""
    return reduce(and_, (F.col(column).isNotNull() for column in columns))


def row_hash(*columns: str) -> Column:
    """Compute a 64-bit row hash. Spark's hash skips nulls, so null flags are hashed as well."""
    return F.xxhash64(*columns, *(F.col(column).isNull() for column in columns))
