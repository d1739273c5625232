"""Root cause analysis for failed checks on the daily positions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daymark.models.positions import POSITION_KEY
from daymark.operators.days import Days


def short_position_spells(positions: DataFrame, trading_days: Days) -> DataFrame:
    """Find the periods of consecutive trading days on which a position is short.

    The `no_short` rule counts each day as a failure, though a whole period is usually caused by one
    mistyped sale or missing purchase. To find the cause, inspect the trades on `first_day`.
    """
    shares_held = F.col("shares_held")
    day = F.col("position_date")
    short_start_date = F.when(shares_held - F.col("traded_quantity") >= 0, day)
    running_window = Window.partitionBy(*POSITION_KEY).orderBy(day)
    return (
        positions.where(shares_held < 0)
        .withColumn("first_day", F.max(short_start_date).over(running_window))
        .groupBy(*POSITION_KEY, "first_day")
        .agg(
            F.max(day).alias("last_day"),
            F.count("*").alias("trading_days"),
            F.min(shares_held).alias("lowest_holding"),
        )
        .withColumn("is_open", F.col("last_day") == trading_days.last_day)
    )
