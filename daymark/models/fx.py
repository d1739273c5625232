"""USD exchange rates and price conversion to the report currencies."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daymark.functions.decimals import RATE, convert_amount, double_to_decimal
from daymark.functions.parsing import parse_json_members
from daymark.operators.asof import asof_lookup
from daymark.operators.days import Days, broadcast_daily

PRICE_CURRENCY = "USD"

# FX and market holidays differ, so the first trading day may need a rate from before the start date.
_RATE_LOOKBACK = timedelta(days=10)
_CONVERTED_CLOSE_PLACES = 4


def staged_fx_rates(
    fx_feed: DataFrame, start: date, currencies: Sequence[str]
) -> DataFrame:
    """Return the feed's USD rates for the report currencies, with their source and rate type."""
    provenance = parse_json_members(F.col("provenance"), "source", "rate_type")
    return fx_feed.where(
        (F.col("base_currency_id") == PRICE_CURRENCY)
        & F.col("quote_currency_id").isin(*currencies)
        & (F.col("date") >= start - _RATE_LOOKBACK)
    ).select(
        F.col("base_currency_id").alias("base_currency"),
        F.col("quote_currency_id").alias("quote_currency"),
        "quote_currency_name",
        F.col("date").alias("rate_date"),
        double_to_decimal("value", RATE).alias("fx_rate"),
        provenance["source"].alias("rate_source"),
        provenance["rate_type"].alias("rate_type"),
    )


def rate_history(staged_rates: DataFrame) -> DataFrame:
    """Deduplicate rates by currency and publication date, keeping the maximum non-null rate."""
    return (
        staged_rates.where(F.col("fx_rate").isNotNull())
        .groupBy(F.col("quote_currency").alias("currency"), "rate_date")
        .agg(F.max("fx_rate").alias("fx_rate"))
    )


def fx_rate_by_day(
    staged_rates: DataFrame, days: Days, currencies: Sequence[str]
) -> DataFrame:
    """Return the effective rate per report currency and day, or null before its first rate."""
    currency_days = days.numbered.select(
        F.explode(F.lit(list(currencies))).alias("currency"),
        F.col("day").alias("trade_date"),
    )
    rates = asof_lookup(
        currency_days,
        rate_history(staged_rates),
        ["currency"],
        "trade_date",
        "rate_date",
    )
    return currency_days.join(
        broadcast_daily(rates), ["currency", "trade_date"], "left"
    )


def with_effective_rate(df: DataFrame, staged_rates: DataFrame) -> DataFrame:
    """Add the effective `rate_date` and `fx_rate` for each row's `currency` and `trade_date`.

    Rates are forward-filled over the feed's date range, and later trade dates are clamped to its
    last day. This scans `df` once without shuffling it, even if it contains outlier dates.
    """
    history = rate_history(staged_rates)
    max_rate_date = history.agg(F.max("rate_date")).scalar()
    next_rate_date = F.lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    daily_rates = (
        history.withColumn(
            "_until", F.coalesce(F.date_sub(next_rate_date, 1), max_rate_date)
        )
        .withColumn("_day", F.explode(F.sequence("rate_date", "_until")))
        .drop("_until")
    )
    lookup_date = F.when(
        F.col("trade_date").isNotNull(), F.least("trade_date", max_rate_date)
    )
    keyed_df = df.withColumn("_day", lookup_date)
    return keyed_df.join(
        broadcast_daily(daily_rates), ["currency", "_day"], "left"
    ).drop("_day")


def usd_rate(rate_col: str = "fx_rate") -> Column:
    """Return the USD rate for a row's `currency`: 1 for USD, otherwise `rate_col`."""
    is_usd = F.col("currency") == PRICE_CURRENCY
    return F.when(is_usd, F.lit(1).cast(RATE)).otherwise(F.col(rate_col))


def stock_history(
    daily_prices: DataFrame, daily_rates: DataFrame, currencies: Sequence[str]
) -> DataFrame:
    """Return daily prices that have a close, with a rate and converted close per report currency.

    Rates are pivoted to one row per day and broadcast to avoid shuffling the prices.
    """
    rate_aggs, currency_columns = [], []
    for currency in currencies:
        rate_col = f"usd_{currency.lower()}_rate"
        rate_aggs.append(
            F.max(F.when(F.col("currency") == currency, F.col("fx_rate"))).alias(
                rate_col
            )
        )
        close = convert_amount(
            F.col("close_price"), F.col(rate_col), _CONVERTED_CLOSE_PLACES
        )
        currency_columns += [rate_col, close.alias(f"close_price_{currency.lower()}")]
    return (
        daily_prices.where(F.col("close_price").isNotNull())
        .join(
            broadcast_daily(daily_rates.groupBy("trade_date").agg(*rate_aggs)),
            "trade_date",
            "left",
        )
        .select(
            "ticker",
            "trade_date",
            "asset_class",
            "primary_exchange_name",
            "open_price",
            "high_price",
            "low_price",
            F.col("close_price").alias("close_price_usd"),
            *currency_columns,
            "volume",
        )
    )
