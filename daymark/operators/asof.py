"""As-of join on dates: match each row to the latest history record on or before its date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_lookup(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    date_col: str,
    valid_from_col: str,
) -> DataFrame:
    """Return the effective history record, if any, for each distinct key and date in `df`.

    `history` must have one row per key and `valid_from_col` date. The result contains `keys`,
    `date_col` and the non-key columns of `history`.

    The match depends only on key and date, so only distinct pairs are sorted. Even with a hot key
    or no join keys, each window partition gets just one lookup row per day.
    """
    record = F.struct(*(column for column in history.columns if column not in keys))
    lookup_keys = df.select(*keys, F.col(date_col).alias("_date")).dropna().distinct()
    records = history.select(
        *keys, F.col(valid_from_col).alias("_date"), record.alias("_entry")
    ).dropna()
    is_lookup_row = F.col("_entry").isNull()
    asof_window = (
        Window.partitionBy(*keys)
        .orderBy("_date", is_lookup_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        records.unionByName(lookup_keys, allowMissingColumns=True)
        .withColumn("_in_force", F.last("_entry", ignorenulls=True).over(asof_window))
        .where(is_lookup_row & F.col("_in_force").isNotNull())
        .select(*keys, F.col("_date").alias(date_col), "_in_force.*")
    )


def asof_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    date_col: str,
    valid_from_col: str,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Left-join each row of `df` to its effective history record, with nulls where none matches.

    This scans `df` twice, unless `key_source` provides a cheaper table with all its keys and dates.
    """
    lookup = asof_lookup(
        df if key_source is None else key_source,
        history,
        keys,
        date_col,
        valid_from_col,
    )
    return df.join(lookup, [*keys, date_col], "left")
