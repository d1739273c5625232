"""Finance, risk, treasury and data quality reports. Amounts are summed before rounding."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daymark.functions.decimals import CENTS, divide
from daymark.operators.days import with_day_index
from daymark.operators.frames import join_salted, prepare_salted_lookup

_BOOK_DAY_KEY = ["book", "position_date"]
_SHARE_PLACES = 4


def finance_book_pnl(pnl: DataFrame, books: DataFrame) -> DataFrame:
    """Aggregate daily market value, cash and PnL per book, never summing across currencies."""
    amounts = ("market_value", "cumulative_cash", "pnl")
    book_window = Window.partitionBy("book", "currency").orderBy("position_date")
    return (
        pnl.groupBy("book", "currency", "position_date")
        .agg(*(F.sum(amount).alias(amount) for amount in amounts))
        .withColumn("daily_pnl", F.col("pnl") - F.lag("pnl").over(book_window))
        .join(books, "book", "left")
        .select(
            "book",
            "desk_name",
            "currency",
            "position_date",
            *(F.col(amount).cast(CENTS) for amount in (*amounts, "daily_pnl")),
        )
    )


def book_values(open_positions: DataFrame) -> DataFrame:
    """Sum the market value of open positions per book and day."""
    return open_positions.groupBy(_BOOK_DAY_KEY).agg(
        F.sum("market_value").alias("book_value")
    )


def with_share_of_book(pnl: DataFrame, book_totals: DataFrame) -> DataFrame:
    """Add each PnL row's share of its book total from `book_values`.

    A window would sort all positions of the largest book in one task. With a join, Spark can
    broadcast the totals or split skewed partitions.
    """
    value = F.col("market_value")
    book_value = F.col("book_value")
    share = F.when(value.isNotNull() & (book_value == 0), 0).otherwise(
        divide(value, book_value, _SHARE_PLACES)
    )
    return pnl.join(book_totals, _BOOK_DAY_KEY, "left").withColumn(
        "share_of_book", share
    )


def asset_classes(securities: DataFrame) -> DataFrame:
    """Prepare the asset class lookup for the salted join in `risk_exposure`, to avoid hot keys."""
    return prepare_salted_lookup(
        securities.select(F.col("ticker").alias("instrument"), "asset_class")
    )


def risk_exposure(
    open_positions: DataFrame, book_totals: DataFrame, asset_class_lookup: DataFrame
) -> DataFrame:
    """Return each open position's market value, share of its book and price age."""
    exposures = with_share_of_book(open_positions, book_totals)
    return join_salted(
        exposures, asset_class_lookup, "instrument", over="position_date"
    ).select(
        "book",
        "trader",
        "instrument",
        "asset_class",
        "currency",
        "position_date",
        "shares_held",
        F.col("market_value").cast(CENTS),
        "share_of_book",
        "price_age_days",
    )


def treasury_cash(positions: DataFrame) -> DataFrame:
    """Return the daily cash flow and running balance per currency."""
    cumulative_window = (
        Window.partitionBy("currency")
        .orderBy("position_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        positions.groupBy("currency", "position_date")
        .agg(F.sum("cash_flow").alias("exact_flow"))
        .select(
            "currency",
            "position_date",
            F.col("exact_flow").cast(CENTS).alias("cash_flow"),
            F.sum("exact_flow")
            .over(cumulative_window)
            .cast(CENTS)
            .alias("cash_balance"),
        )
    )


def market_data_monitor(daily_prices: DataFrame) -> DataFrame:
    """Return daily completeness metrics for the market data, including days with no closes."""
    is_missing_close = F.col("close_price").isNull()
    counts = daily_prices.groupBy("trade_date").agg(
        F.count("*").alias("tickers_received"),
        F.count_if(is_missing_close).alias("tickers_missing_close"),
        F.count_if(is_missing_close & F.col("volume").isNotNull()).alias(
            "tickers_volume_only"
        ),
    )
    received = F.col("tickers_received")
    return with_day_index(counts).select(
        *counts.columns,
        (F.col("tickers_missing_close") / received).alias("share_missing_close"),
        (received - F.col("previous.tickers_received")).alias(
            "tickers_received_change"
        ),
        (F.col("day_number") == F.col("day_count") - 1).alias("is_latest_day"),
    )
