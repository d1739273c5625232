"""Helpers for joining, combining and creating DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daymark.sources.storage import materialize

_NUM_SALTS = 32
# At this row count, a narrow lookup table uses a few tens of MB of memory.
_MAX_BROADCAST_ROWS = 500_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join like `left.join(right, keys, how)`, but with null-safe equality on the join keys."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_keys.items()
    ]
    joined_df = left.join(right.withColumnsRenamed(right_keys), join_conditions, how)
    if how in ("full", "right"):
        joined_df = joined_df.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_keys.items()}
        )
    return joined_df.drop(*right_keys.values())


def prepare_salted_lookup(
    df: DataFrame, max_broadcast_rows: int = _MAX_BROADCAST_ROWS
) -> DataFrame:
    """Prepare a narrow lookup table for `join_salted`.

    Tables of up to `max_broadcast_rows` rows are broadcast. Larger ones are replicated per salt.
    """
    df = materialize(df)
    if df.count() <= max_broadcast_rows:
        return F.broadcast(df)
    return materialize(
        df.withColumn("_salt", F.explode(F.sequence(F.lit(1), F.lit(_NUM_SALTS))))
    )


def join_salted(
    df: DataFrame, lookup_df: DataFrame, join_key: str, over: str
) -> DataFrame:
    """Left join a `prepare_salted_lookup` result, salting by the hash of `over` to reduce skew."""
    if "_salt" not in lookup_df.columns:
        return df.join(lookup_df, join_key, "left")
    salted_df = df.withColumn("_salt", F.pmod(F.hash(over), F.lit(_NUM_SALTS)) + 1)
    return salted_df.join(lookup_df, [join_key, "_salt"], "left").drop("_salt")


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows of `updates_df` plus the rows of `target_df` with no matching key."""
    return join_null_safe(
        target_df, updates_df.select(*keys), keys, "anti"
    ).unionByName(updates_df)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
