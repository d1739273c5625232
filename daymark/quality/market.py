"""Market data checks for duplicates, gaps, price jumps and splits.

The windows run over one row per ticker and day, so partition size is bounded by the calendar.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daymark.functions.decimals import safe_ratio
from daymark.models.prices import (
    ADJUSTED_SUFFIX,
    CLOSE_VARIABLE,
    PRICE_KEY,
    filter_feed_since,
    pivot_max_values,
)
from daymark.operators.days import Days, broadcast_daily

# A larger overnight move is more likely a split than a real change in value.
MAX_PLAUSIBLE_MOVE = Decimal("0.4")


def _exceeds_move_limit(value: Column, previous: Column) -> Column:
    """Check whether abs(value / previous - 1) exceeds the limit, avoiding division to stay exact."""
    numerator, denominator = MAX_PLAUSIBLE_MOVE.as_integer_ratio()
    return F.abs(value - previous) * denominator > F.abs(previous) * numerator


def duplicate_price_keys(staged_prices: DataFrame) -> DataFrame:
    """Find duplicate feed keys, which the daily prices mask by taking the maximum value."""
    return (
        staged_prices.groupBy(*PRICE_KEY, "variable")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("value").alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .where(F.col("row_count") > 1)
    )


def price_jumps(filled_prices: DataFrame) -> DataFrame:
    """Find implausible overnight moves in traded instruments. A move from zero is reported as -1."""
    instrument_window = Window.partitionBy("instrument").orderBy("calendar_date")
    close = F.col("close_price_usd")
    previous = F.col("previous_close")
    return (
        filled_prices.select("instrument", "calendar_date", close)
        .withColumn("previous_close", F.lag(close).over(instrument_window))
        .where(
            _exceeds_move_limit(close, previous) | (close.isNotNull() & (previous == 0))
        )
        .withColumn(
            "relative_move", F.coalesce(safe_ratio(close, previous), F.lit(0.0)) - 1
        )
    )


def adjustment_events(price_feed: DataFrame, start: date) -> DataFrame:
    """Find jumps in the provider's adjustment factor, which distinguish a split from a crash."""
    ticker_window = Window.partitionBy("ticker").orderBy("trade_date")
    variables = {
        "close_price": CLOSE_VARIABLE,
        "adjusted": CLOSE_VARIABLE + ADJUSTED_SUFFIX,
    }
    feed = filter_feed_since(price_feed, start).where(
        F.col("variable").isin(*variables.values())
    )
    lagged_prices = (
        pivot_max_values(feed, **variables)
        .where(
            F.col("ticker").isNotNull()
            & (F.col("close_price") > 0)
            & (F.col("adjusted") > 0)
        )
        .withColumns(
            {
                "previous_date": F.lag("trade_date").over(ticker_window),
                "previous_close": F.lag("close_price").over(ticker_window),
                "previous_adjusted": F.lag("adjusted").over(ticker_window),
            }
        )
    )
    # Cross-multiply the two days' adjustment factors (adjusted / close) to avoid division.
    factors = ("adjusted", "previous_close"), ("previous_adjusted", "close_price")
    approx_products = [
        F.col(a).cast("double") * F.col(b).cast("double") for a, b in factors
    ]
    return lagged_prices.where(
        _exceeds_move_limit(*_scaled_integer_products(*factors))
    ).select(
        *PRICE_KEY,
        "previous_date",
        "close_price",
        "previous_close",
        safe_ratio(*approx_products).alias("split_ratio"),
    )


def _scaled_integer_products(*pairs: tuple[str, str]) -> list[Column]:
    """Scale two products of positive prices to integers, preserving their ratio if within 10x.

    Prices originate as doubles, so they have at most 17 significant digits at any magnitude. The
    significands are multiplied, and the exponents are handled separately.
    """
    products, lengths = [], []
    for pair in pairs:
        digits = [
            F.regexp_replace(F.col(name).cast("string"), r"^[0.]+|\.", "")
            for name in pair
        ]
        left, right = (
            F.rpad(significand, 17, "0").cast("decimal(17,0)") for significand in digits
        )
        products.append(left * right)
        lengths.append(F.length(digits[0]) + F.length(digits[1]))
    exponents = [F.least(length - F.least(*lengths), F.lit(3)) for length in lengths]
    return [
        product * F.pow(10, exponent).cast("int")
        for product, exponent in zip(products, exponents)
    ]


def price_gaps(closes: DataFrame, trading_days: Days) -> DataFrame:
    """Find consecutive trading days without a close per ticker: halts, delistings and feed gaps.

    Gaps are detected from jumps in the day numbers of consecutive closes, so no rows need to be
    generated for the missing days.
    """

    def calendar_lookup(
        day_alias: str, number_alias: str, *extra_columns: str
    ) -> DataFrame:
        renamed = (
            F.col("day").alias(day_alias),
            F.col("day_number").alias(number_alias),
        )
        return broadcast_daily(trading_days.numbered.select(*renamed, *extra_columns))

    next_priced_day = F.lead("priced").over(
        Window.partitionBy("ticker").orderBy("trade_date")
    )
    first_missing = F.col("first_missing")
    last_missing = F.col("last_missing")
    return (
        closes.where(F.col("ticker").isNotNull())
        .join(calendar_lookup("trade_date", "priced", "day_count"), "trade_date")
        .withColumn("first_missing", F.col("priced") + 1)
        .withColumn("last_missing", F.coalesce(next_priced_day, "day_count") - 1)
        .where(first_missing <= last_missing)
        .join(calendar_lookup("gap_start", "first_missing"), "first_missing")
        .join(calendar_lookup("gap_end", "last_missing"), "last_missing")
        .select(
            "ticker",
            "gap_start",
            "gap_end",
            (last_missing - first_missing + 1).alias("missing_days"),
            F.col("trade_date").alias("last_price_date"),
            (last_missing == F.col("day_count") - 1).alias("is_open"),
        )
    )
