"""Operators on tables with one row per day.

The size of a daily table is bounded by the calendar, not by data volume: a century is 36,525 rows
regardless of the number of trades or tickers. It is safe to sort in a single task and to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of consecutive days of a time series packed into one row for a shuffle.
_BLOCK_DAYS = 32


def broadcast_daily(daily_df: DataFrame) -> DataFrame:
    """Broadcast a table with one row per day, or per day and report currency."""
    return F.broadcast(daily_df)


def with_day_index(daily_df: DataFrame) -> DataFrame:
    """Deduplicate rows and index them in date order. The first column must be the date.

    Adds `day_number` (zero-based), `day_count` and `previous` (the preceding row as a struct).
    """
    sorted_df = daily_df.agg(
        F.sort_array(F.collect_set(F.struct(*daily_df.columns))).alias("rows")
    )
    return sorted_df.select(
        "rows", F.posexplode("rows").alias("day_number", "row")
    ).select(
        "row.*",
        "day_number",
        F.size("rows").alias("day_count"),
        F.get("rows", F.col("day_number") - 1).alias("previous"),
    )


def daily_group_sizes(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Return the row `count` of each (key, date) group, including null keys and dates.

    Counts are packed into one row per block of days. When a key's dates are stored together, this
    greatly reduces the number of rows held in memory and shuffled.
    """
    epoch_day = F.unix_date(date_col)
    block_offset = F.coalesce(F.pmod(epoch_day, F.lit(_BLOCK_DAYS)), F.lit(0))
    count_exprs = [
        F.count_if(F.col("_place") == offset) for offset in range(_BLOCK_DAYS)
    ]
    return (
        df.select(
            *keys, _block_of(epoch_day).alias("_block"), block_offset.alias("_place")
        )
        .groupBy(*keys, "_block")
        .agg(F.array(*count_exprs).alias("_counts"))
        .select(F.explode("_counts").alias("count"))
        .where(F.col("count") > 0)
    )


@dataclass(frozen=True)
class Days:
    """A calendar of dates, such as all trading days or the last trading day of each month.

    Attributes:
        dates: A single non-null `day` column. Duplicates are ignored.
        start: An inclusive lower bound on the dates.
    """

    dates: DataFrame
    start: date

    @classmethod
    def of(cls, df: DataFrame, date_col: str, start: date) -> Days:
        """Build a calendar from the dates in `date_col` that are on or after `start`."""
        return cls(
            df.select(F.col(date_col).alias("day")).where(F.col("day") >= start), start
        )

    @cached_property
    def numbered(self) -> DataFrame:
        """One row per day, with the columns added by `with_day_index`."""
        return with_day_index(self.dates)

    @property
    def last_day(self) -> Column:
        """The latest day as a scalar subquery; null if the calendar is empty."""
        return self.dates.agg(F.max("day")).scalar()

    def where(self, condition: Column) -> Days:
        """Filter the calendar by a condition on the columns of `numbered`."""
        return Days(self.numbered.where(condition).select("day"), self.start)

    def shared_with(self, other: Days) -> Days:
        return Days(
            self.dates.join(broadcast_daily(other.numbered), "day", "semi"), self.start
        )

    def only_last(self) -> Days:
        return self.where(F.col("day_number") == F.col("day_count") - 1)

    def month_ends(self) -> Days:
        by_month = self.numbered.groupBy(F.trunc("day", "month"))
        return Days(by_month.agg(F.max("day").alias("day")).select("day"), self.start)

    def flag(self, df: DataFrame, date_col: str, output_col: str) -> DataFrame:
        """Add a boolean `output_col` indicating whether `date_col` is in this calendar."""
        days_df = self.numbered.select(F.col("day").alias("_day"))
        joined_df = df.join(
            broadcast_daily(days_df), F.col(date_col) == F.col("_day"), "left"
        )
        return joined_df.withColumn(output_col, F.col("_day").isNotNull()).drop("_day")

    def carry(
        self, df: DataFrame, keys: Sequence[str], date_col: str, day_col: str
    ) -> DataFrame:
        """Forward-fill each row over this calendar, from its date until the key's next row.

        `df` must have at most one row per key and date, so the calendar bounds each key's window.
        Only these sparse rows are shuffled. Each is then exploded over its range of day numbers
        within its partition, and the resulting date is added as `day_col`.
        """
        return self.unfold(self.spans(df, keys, date_col), day_col)

    def spans(self, df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
        """Add each row's effective day range and drop empty ranges (the first step of `carry`)."""
        day_after_previous = F.coalesce(
            F.date_add("previous.day", 1), F.lit(self.start)
        )
        next_day_lookup_df = self.numbered.select(
            F.explode(F.sequence(day_after_previous, "day")).alias("_date"),
            F.col("day_number").alias("_from"),
            F.col("day_count").alias("_end"),
        )
        date_window = Window.partitionBy(*keys).orderBy(date_col)
        return (
            df.where(F.col(date_col).isNotNull())
            .join(
                broadcast_daily(next_day_lookup_df),
                F.greatest(date_col, F.lit(self.start)) == F.col("_date"),
            )
            .withColumn("_until", F.coalesce(F.lead("_from").over(date_window), "_end"))
            .where(F.col("_until") > F.col("_from"))
            .select(*df.columns, "_from", "_until")
        )

    def unfold(self, spans_df: DataFrame, day_col: str) -> DataFrame:
        """Explode this calendar's `spans` into one row per day, adding the date as `day_col`."""
        return (
            spans_df.withColumn(
                "_number", F.explode(F.sequence("_from", F.col("_until") - 1))
            )
            .join(self._day_of_number(day_col), "_number")
            .drop("_number", "_from", "_until")
        )

    def unfold_with(
        self, spans_df: DataFrame, day_col: str, series_df: DataFrame, key: str
    ) -> DataFrame:
        """Explode the spans as in `unfold` and left join `series_df` on `key` and `day_col`.

        `series_df` must be unique on those columns. Spans are joined to blocks of days before they
        are exploded, which avoids shuffling the daily rows.
        """
        value_cols = series_df.drop(key, day_col).columns
        day_index = F.col("_number")
        block_start = F.col("_block") * _BLOCK_DAYS
        value_map = F.map_from_entries(
            F.collect_list(F.struct(day_index, F.struct(*value_cols)))
        )
        indices = F.sequence(block_start, block_start + _BLOCK_DAYS - 1)
        blocks_df = (
            series_df.join(self._day_of_number(day_col), day_col)
            .groupBy(key, _block_of(day_index).alias("_block"))
            .agg(value_map.alias("_known"))
            .select(
                key,
                "_block",
                F.transform(indices, lambda i: F.col("_known")[i]).alias("_all"),
            )
        )
        block_ids = F.sequence(
            _block_of(F.col("_from")), _block_of(F.col("_until") - 1)
        )
        start = F.greatest("_from", block_start)
        length = F.least("_until", block_start + _BLOCK_DAYS) - start
        entries = F.coalesce(
            F.slice("_all", start - block_start + 1, length),
            F.array_repeat(F.lit(None), length),
        )
        span_cols = spans_df.drop("_from", "_until").columns
        return (
            spans_df.withColumn("_block", F.explode(block_ids))
            .join(blocks_df, [key, "_block"], "left")
            .select(
                *span_cols,
                start.alias("_first"),
                F.posexplode(entries).alias("_step", "_entry"),
            )
            .withColumn("_number", F.col("_first") + F.col("_step"))
            .join(self._day_of_number(day_col), "_number")
            .select(*span_cols, day_col, "_entry.*")
        )

    def _day_of_number(self, day_col: str) -> DataFrame:
        return broadcast_daily(
            self.numbered.select(
                F.col("day_number").alias("_number"), F.col("day").alias(day_col)
            )
        )


def _block_of(day_number: Column) -> Column:
    return F.floor(day_number / _BLOCK_DAYS).cast("int")
