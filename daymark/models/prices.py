"""Pivot the long-format price feed to daily prices and forward-fill closes over trading days."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.functions.decimals import (
    AMOUNT,
    SHARES,
    double_to_decimal,
    null_if_unrepresentable,
)
from daymark.operators.days import Days

PRICE_KEY = ("ticker", "trade_date")

# The provider's names for the daily measures. Each price also has an ADJUSTED_SUFFIX variant.
PRICE_VARIABLES = {
    "open_price": "pre-market_open",
    "high_price": "all-day_high",
    "low_price": "all-day_low",
    "close_price": "post-market_close",
}
VOLUME_VARIABLE = "nasdaq_volume"
ADJUSTED_SUFFIX = "_adjusted"

CLOSE_VARIABLE = PRICE_VARIABLES["close_price"]
MEASURES = (*PRICE_VARIABLES, "volume")

_MEASURE_VARIABLES = {**PRICE_VARIABLES, "volume": VOLUME_VARIABLE}
_DESCRIPTIVE_COLUMNS = ("asset_class", "primary_exchange_name")


def filter_feed_since(price_feed: DataFrame, start: date) -> DataFrame:
    return price_feed.where(F.col("date") >= start).withColumnRenamed(
        "date", "trade_date"
    )


def pivot_max_values(feed: DataFrame, **variables: str) -> DataFrame:
    """Pivot variables to columns, taking the maximum valid value per ticker and day.

    Rounding is monotonic, so values are compared as doubles and only the maximum is cast to decimal.
    """
    return _cast_to_amounts(
        feed.groupBy(*PRICE_KEY).agg(*_max_value_aggregates(variables)), variables
    )


def _max_value_aggregates(variables: dict[str, str]) -> list[Column]:
    valid_value = null_if_unrepresentable(F.col("value"), AMOUNT)
    return [
        F.max(F.when(F.col("variable") == variable, valid_value)).alias(name)
        for name, variable in variables.items()
    ]


def _cast_to_amounts(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    amounts = {name: double_to_decimal(name, AMOUNT) for name in columns}
    if "volume" in amounts:
        amounts["volume"] = amounts["volume"].cast(SHARES)
    return df.withColumns(amounts)


def staged_prices(price_feed: DataFrame, start: date) -> DataFrame:
    """Return the feed from the start date onward, with values cast to decimal."""
    return filter_feed_since(price_feed, start).withColumn(
        "value", double_to_decimal("value", AMOUNT)
    )


def prices_daily(price_feed: DataFrame, start: date) -> DataFrame:
    """Return one row per ticker and day with open, high, low, close and volume.

    Rows without a close are kept so the monitor can count them. Adjusted prices are excluded:
    a stock split restates their entire history, which no lookback window can cover.

    Spark uses a sort aggregate for the maximum of a string, so rows with the same descriptive
    columns (normally all rows for a ticker and day) are hash-aggregated first. A stream allows only
    one aggregation, so it sorts each micro-batch.
    """
    feed = filter_feed_since(price_feed, start)
    descriptive_aggs = [F.max(name).alias(name) for name in _DESCRIPTIVE_COLUMNS]
    measure_aggs = _max_value_aggregates(_MEASURE_VARIABLES)
    if not feed.isStreaming:
        feed = feed.groupBy(*PRICE_KEY, *_DESCRIPTIVE_COLUMNS).agg(*measure_aggs)
        measure_aggs = [F.max(name).alias(name) for name in MEASURES]
    return _cast_to_amounts(
        feed.groupBy(*PRICE_KEY).agg(*descriptive_aggs, *measure_aggs), MEASURES
    )


def daily_measures(price_feed: DataFrame, start: date) -> DataFrame:
    """Return `prices_daily` without the descriptive columns, avoiding a second aggregation."""
    return pivot_max_values(filter_feed_since(price_feed, start), **_MEASURE_VARIABLES)


def closes(daily_prices: DataFrame) -> DataFrame:
    """Return the non-null closing prices by ticker and day."""
    return daily_prices.where(F.col("close_price").isNotNull()).select(
        *PRICE_KEY, "close_price"
    )


def closes_from_feed(price_feed: DataFrame, start: date) -> DataFrame:
    """Return the same rows as `closes`, pushing the variable filter down to the feed scan."""
    is_close = F.col("variable") == CLOSE_VARIABLE
    valid_closes = price_feed.where(
        is_close & null_if_unrepresentable(F.col("value"), AMOUNT).isNotNull()
    )
    return pivot_max_values(
        filter_feed_since(valid_closes, start), close_price=CLOSE_VARIABLE
    )


def forward_fill_closes(daily_closes: DataFrame, days: Days) -> DataFrame:
    """Forward-fill each ticker's close over `days` from its first row, and add the price age."""
    price_date = F.when(F.col("close_price").isNotNull(), F.col("trade_date"))
    return days.carry(daily_closes, ["ticker"], "trade_date", "calendar_date").select(
        F.col("ticker").alias("instrument"),
        "calendar_date",
        price_date.eqNullSafe(F.col("calendar_date")).alias("has_own_price"),
        F.col("close_price").alias("close_price_usd"),
        price_date.alias("last_price_date"),
        F.datediff("calendar_date", price_date).alias("price_age_days"),
    )


def prices_filled(
    trades: DataFrame, daily_closes: DataFrame, trading_days: Days
) -> DataFrame:
    """Return one row per traded instrument and trading day, with the last known close."""
    traded_tickers = (
        trades.select(F.col("instrument").alias("ticker")).dropna().distinct()
    )
    # Seed a null price before the calendar starts, so days before the first close also get rows.
    seed_rows = traded_tickers.withColumn(
        "trade_date", F.date_sub(F.lit(trading_days.start), 1)
    )
    history = daily_closes.join(traded_tickers, "ticker", "semi").unionByName(
        seed_rows, allowMissingColumns=True
    )
    return forward_fill_closes(history, trading_days)
