"""Calendar, security and book dimensions for joining to fact tables and reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.operators.days import with_day_index

_SATURDAY = 5


def trading_calendar(daily_closes: DataFrame, start_date: date) -> DataFrame:
    """Build a daily calendar from `start_date` to the latest close. Dates with a close are trading days."""
    trading_days = with_day_index(daily_closes.groupBy("trade_date").count())
    day_after_previous = F.coalesce(
        F.date_add("previous.trade_date", 1), F.lit(start_date)
    )
    is_trading_day = F.col("date_day") == F.col("trade_date")
    return trading_days.withColumn(
        "date_day", F.explode(F.sequence(day_after_previous, "trade_date"))
    ).select(
        "date_day",
        F.year("date_day").alias("calendar_year"),
        F.trunc("date_day", "month").alias("calendar_month"),
        F.dayname("date_day").alias("day_name"),
        (F.weekday("date_day") >= _SATURDAY).alias("is_weekend"),
        is_trading_day.alias("is_trading_day"),
        F.when(is_trading_day, F.col("count")).otherwise(0).alias("tickers_priced"),
    )


def security_dimension(daily_prices: DataFrame) -> DataFrame:
    """Return one row per ticker with its latest attributes and its first and last price dates."""
    return daily_prices.groupBy("ticker").agg(
        F.max_by("asset_class", "trade_date").alias("asset_class"),
        F.max_by("primary_exchange_name", "trade_date").alias("primary_exchange_name"),
        F.min("trade_date").alias("first_price_date"),
        F.max("trade_date").alias("last_price_date"),
    )


def book_dimension(books: DataFrame) -> DataFrame:
    """Return all approved trading books, including those with no trades."""
    return books.select("book", "desk_name", "base_currency")
