"""Daily positions and their mark-to-market profit and loss.

The position-by-day table is the largest in the build, so it is produced without shuffling it:
running totals are computed on trade dates, joined to prices, and only then forward-filled over the
calendar.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daymark.functions.decimals import (
    AMOUNT,
    SHARES,
    round_to_amount,
    multiply_by_rate,
    zero_if_null,
    multiply_by_shares,
)
from daymark.functions.rows import all_not_null
from daymark.models.fx import usd_rate
from daymark.operators.days import Days, broadcast_daily
from daymark.operators.ordered import find_hot_keys

POSITION_KEY = ("book", "trader", "instrument", "currency")

_DAILY_POSITION_COLUMNS = (
    *POSITION_KEY,
    "position_date",
    "action",
    "traded_quantity",
    "cash_flow",
    "shares_held",
)
_LOCAL_PRICE_PLACES = 12


def net_trades_daily(trades: DataFrame, by: Sequence[str] = POSITION_KEY) -> DataFrame:
    """Aggregate live trades to net quantity and cash flow per position and date.

    Pass fewer columns in `by` to net positions at a coarser grain.
    """
    return (
        trades.where(all_not_null(*POSITION_KEY, "trade_date"))
        .groupBy(*by, "trade_date")
        .agg(
            F.sum("signed_quantity").cast(SHARES).alias("traded_quantity"),
            F.sum("cash_flow").alias("cash_flow"),
        )
    )


def repartition_by_position(trades: DataFrame, key_source: DataFrame) -> DataFrame:
    """Repartition trades by position key, so netting and running totals share one shuffle.

    Hot keys are detected in `key_source` and pre-aggregated by day, as they would overload a task.
    """
    valid_df = trades.where(all_not_null(*POSITION_KEY, "trade_date")).select(
        *POSITION_KEY, "trade_date", "signed_quantity", "cash_flow"
    )
    hot_keys = find_hot_keys(key_source, POSITION_KEY)
    if hot_keys is not None:
        hot_df, remaining_df = (
            valid_df.join(F.broadcast(hot_keys), list(POSITION_KEY), how)
            for how in ("semi", "anti")
        )
        netted_df = net_trades_daily(hot_df).withColumnRenamed(
            "traded_quantity", "signed_quantity"
        )
        valid_df = remaining_df.unionByName(netted_df)
    return valid_df.repartition(*POSITION_KEY)


def with_running_totals(
    net_trades: DataFrame, trading_days: Days, suffix: str = ""
) -> DataFrame:
    """Add `shares_held` and `cumulative_cash`, named with `suffix`, and the `opened_on` date.

    A trade on a non-trading day opens the position but does not affect shares or cash.
    """
    cumulative_window = (
        Window.partitionBy(*_get_position_keys(net_trades))
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def running_sum(column: str) -> Column:
        return zero_if_null(
            F.sum(F.when(F.col("on_calendar"), F.col(column))).over(cumulative_window)
        )

    totals = {
        f"shares_held{suffix}": running_sum("traded_quantity").cast(SHARES),
        f"cumulative_cash{suffix}": running_sum("cash_flow").cast(AMOUNT),
        "opened_on": F.min("trade_date").over(cumulative_window),
    }
    flagged = trading_days.flag(net_trades, "trade_date", "on_calendar")
    return flagged.withColumns(totals).drop("on_calendar")


def _get_position_keys(net_trades: DataFrame) -> list[str]:
    return [column for column in POSITION_KEY if column in net_trades.columns]


def position_spans(
    net_trades: DataFrame, trading_days: Days, report_days: Days
) -> DataFrame:
    """Return running totals, each with the range of `report_days` for which it is valid."""
    running_totals = with_running_totals(net_trades, trading_days)
    return report_days.spans(
        running_totals, _get_position_keys(net_trades), "trade_date"
    )


def position_balances(
    net_trades: DataFrame, trading_days: Days, report_days: Days | None = None
) -> DataFrame:
    """Return the `daily_positions` columns plus `cumulative_cash` and `opened_on`.

    Each position has one row per trading day from its first trade onward, limited to
    `report_days` if provided.
    """
    days = report_days or trading_days
    spans = position_spans(net_trades, trading_days, days)
    return to_daily_balances(days.unfold(spans, "position_date"))


def to_daily_balances(exploded_spans: DataFrame) -> DataFrame:
    """Add `action` to exploded spans, and zero the quantity and cash flow on days without trades."""
    is_trade_date = F.col("trade_date") == F.col("position_date")
    quantity = F.when(is_trade_date, F.col("traded_quantity"))
    action = (
        F.when(quantity.isNull(), "HOLD")
        .when(quantity > 0, "BUY")
        .when(quantity < 0, "SELL")
        .otherwise("MIXED")
    )
    activity_columns = {
        "action": action,
        "traded_quantity": zero_if_null(quantity).cast(SHARES),
        "cash_flow": zero_if_null(F.when(is_trade_date, F.col("cash_flow"))).cast(
            AMOUNT
        ),
    }
    return exploded_spans.withColumns(activity_columns).drop("trade_date")


def daily_positions(balances: DataFrame) -> DataFrame:
    """Return one row per position and trading day, with the day's action and shares held."""
    return balances.select(*_DAILY_POSITION_COLUMNS)


def with_marks(
    spans: DataFrame, days: Days, marks: DataFrame, daily_rates: DataFrame
) -> DataFrame:
    """Explode position spans to daily rows and join each instrument's mark and `usd_fx_rate`.

    `marks` has one row per `instrument` and `calendar_date`. It grows with the ticker count, so
    Spark decides by size whether to broadcast it. Rows without a matching mark or rate are kept.
    """
    rates = daily_rates.drop("rate_date").withColumnRenamed(
        "trade_date", "position_date"
    )
    marks = marks.withColumnRenamed("calendar_date", "position_date")
    return (
        days.unfold_with(spans, "position_date", marks, "instrument")
        .join(broadcast_daily(rates), ["currency", "position_date"], "left")
        .withColumn("usd_fx_rate", usd_rate())
    )


def mark_to_market(
    df: DataFrame,
    shares_col: str = "shares_held",
    cash_col: str = "cumulative_cash",
    close_col: str = "close_price_usd",
    rate_col: str = "usd_fx_rate",
    suffix: str = "",
) -> DataFrame:
    """Add local-currency `close_price`, `market_value` and `pnl` columns, named with `suffix`.

    The local price keeps twelve decimal places. PnL is market value plus cash. All three outputs
    are rounded last, null if the close or rate is missing, and exact over the full AMOUNT range.
    """
    price = F.col("_local_price")
    value = F.col("_exact_value")
    valuation_columns = {
        f"close_price{suffix}": round_to_amount(price),
        f"market_value{suffix}": round_to_amount(value),
        f"pnl{suffix}": round_to_amount(value, plus=F.col(cash_col)),
    }
    return (
        df.withColumn(
            "_local_price",
            multiply_by_rate(F.col(close_col), F.col(rate_col), _LOCAL_PRICE_PLACES),
        )
        .withColumn("_exact_value", multiply_by_shares(F.col(shares_col), price))
        .withColumns(valuation_columns)
        .drop("_local_price", "_exact_value")
    )


def position_pnl(
    spans: DataFrame, days: Days, marks: DataFrame, daily_rates: DataFrame
) -> DataFrame:
    """Mark daily positions to market in local currency. `marks` has the `prices_filled` schema."""
    return mark_to_market(
        to_daily_balances(with_marks(spans, days, marks, daily_rates))
    ).select(
        *_DAILY_POSITION_COLUMNS,
        "close_price_usd",
        "usd_fx_rate",
        "close_price",
        "last_price_date",
        "price_age_days",
        "market_value",
        "cumulative_cash",
        "pnl",
    )


def open_positions(positions: DataFrame) -> DataFrame:
    """Filter to positions with nonzero shares, long or short."""
    return positions.where(F.col("shares_held") != 0)
