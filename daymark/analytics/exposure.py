"""Concentration, liquidity, staleness and value at risk of the open positions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daymark.functions.decimals import AMOUNT, CENTS, safe_ratio
from daymark.models.positions import open_positions
from daymark.models.reports import with_share_of_book
from daymark.operators.days import Days

_CONFIDENCE_PERCENT = 95


def top_exposures(
    open_values: DataFrame, book_values: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top open positions per book and day, by absolute value in the risk report.

    Spark applies the rank limit within each task before the shuffle, so large books stay cheap.
    `share_of_book` is computed only for the top rows.
    """
    book_day_key = ("book", "currency", "position_date")
    reported_value = F.col("market_value").cast(CENTS)
    rank_window = Window.partitionBy(*book_day_key).orderBy(
        F.abs(reported_value).desc(), "trader", "instrument"
    )
    top_positions = (
        open_values.dropna(subset="market_value")
        .withColumn("exposure_rank", F.row_number().over(rank_window))
        .where(F.col("exposure_rank") <= top_n)
    )
    return with_share_of_book(top_positions, book_values).select(
        *book_day_key,
        "exposure_rank",
        "trader",
        "instrument",
        "shares_held",
        reported_value,
        "share_of_book",
    )


def instrument_exposure(
    positions: DataFrame, marks: DataFrame, daily_measures: DataFrame
) -> DataFrame:
    """Aggregate instrument holdings across books, in USD and as a multiple of daily volume."""
    key = ["instrument", "position_date"]
    closes = marks.select("instrument", "calendar_date", "close_price_usd").toDF(
        *key, "close"
    )
    volumes = daily_measures.select("ticker", "trade_date", "volume").toDF(
        *key, "volume"
    )
    return (
        open_positions(positions)
        .groupBy(*key)
        .agg(
            F.count_distinct("book").alias("book_count"),
            F.sum("shares_held").alias("net_shares"),
            F.sum(F.abs("shares_held")).alias("gross_shares"),
        )
        .join(closes, key, "left")
        .join(volumes.where(F.col("volume") > 0), key, "left")
        .withColumn(
            "net_value_usd", (F.col("net_shares") * F.col("close")).cast(AMOUNT)
        )
        .withColumn(
            "volume_multiple", safe_ratio(F.col("gross_shares"), F.col("volume"))
        )
        .drop("close", "volume")
    )


def stale_valuations(pnl: DataFrame, max_age_days: int = 5) -> DataFrame:
    """The open exposure that is valued on old prices, per instrument, currency and day."""
    return (
        open_positions(pnl)
        .where(F.col("price_age_days") > max_age_days)
        .groupBy(
            "instrument",
            "currency",
            "position_date",
            "last_price_date",
            "price_age_days",
        )
        .agg(
            F.count("*").alias("open_positions"),
            F.count_distinct("book").alias("book_count"),
            F.sum("market_value").cast(CENTS).alias("market_value"),
        )
    )


def historical_var(
    latest_pnl: DataFrame, marks: DataFrame, trading_days: Days
) -> DataFrame:
    """Compute each book's one-day value at risk and expected shortfall by historical simulation.

    `latest_pnl` is the PnL fact on the last trading day. The returns of every trading day except
    the first are applied to those holdings. Holdings are netted per book and instrument before the
    join with returns, and each book has at most one loss per day to rank.
    """
    book_key = ["book", "currency"]
    holdings = (
        open_positions(latest_pnl)
        .dropna(subset="market_value")
        .groupBy(*book_key, "instrument")
        .agg(F.sum("market_value").cast("double").alias("value"))
    )
    close = F.col("close_price_usd")
    prev_close = F.lag(close).over(
        Window.partitionBy("instrument").orderBy("calendar_date")
    )
    returns = marks.select(
        "instrument",
        F.col("calendar_date").alias("day"),
        F.when((close > 0) & (prev_close > 0), safe_ratio(close, prev_close) - 1).alias(
            "price_return"
        ),
    )
    losses = (
        holdings.join(returns, "instrument", "left")
        .groupBy(*book_key, "day")
        .agg(F.sum(-F.col("value") * F.col("price_return")).alias("loss"))
        .groupBy(*book_key)
        .agg(F.collect_list("loss").alias("losses"))
    )
    scenario_count = F.col("scenarios")
    tail = F.col("tail")
    # Days with no return for any of a book's instruments still count as zero-loss scenarios.
    zero_losses = F.array_repeat(
        F.lit(0.0), (scenario_count - F.size("losses")).cast("int")
    )
    tail_start = F.ceil(scenario_count * _CONFIDENCE_PERCENT / 100).cast("int")
    ranked = F.sort_array(F.concat("losses", zero_losses))
    tail_total = F.aggregate(tail, F.lit(0.0), lambda acc, loss: acc + loss)
    return (
        losses.withColumn(
            "scenarios", trading_days.numbered.agg(F.count("*") - 1).scalar()
        )
        .withColumn(
            "tail",
            F.when(scenario_count > 0, F.slice(ranked, tail_start, F.size(ranked))),
        )
        .select(
            *book_key,
            scenario_count,
            F.array_min(tail).alias("var_95"),
            (tail_total / F.array_size(tail)).alias("shortfall_95"),
        )
    )
