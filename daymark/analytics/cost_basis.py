"""Position cost basis using the FIFO and moving average methods.

If the live trades aren't materialized, pass the typed rows as `drawn_from` to avoid recomputation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from daymark.functions.decimals import AMOUNT, SHARES, double_to_decimal, safe_ratio
from daymark.models.positions import POSITION_KEY
from daymark.operators.days import Days
from daymark.operators.ordered import OrderedWindow


def _ordered_position_trades(
    trades: DataFrame, drawn_from: DataFrame | None
) -> OrderedWindow:
    """Build an ordered window per position over the trades that are valid for costing."""
    valid_trades = trades.dropna(
        subset=["trade_id", *POSITION_KEY, "trade_date"]
    ).where((F.col("quantity") > 0) & (F.col("price") > 0))
    order = ["trade_date", F.asc_nulls_last("booked_at_utc"), "trade_id"]
    return OrderedWindow.of(
        valid_trades.drop("current_version", "side"), POSITION_KEY, order, drawn_from
    )


def fifo_lot_matches(
    trades: DataFrame, drawn_from: DataFrame | None = None
) -> DataFrame:
    """Compute realized PnL by matching each position's k-th share bought to its k-th share sold.

    Cumulative quantities assign each buy and sell a range of share numbers. With trades sorted by
    range start, each trade begins one match between the buy and sell lots open at that point.
    This avoids both a join between buys and sells and a lot queue.
    """
    quantity = F.col("quantity")
    is_purchase = F.col("signed_quantity") > 0
    last_share = F.when(is_purchase, F.col("bought")).otherwise(F.col("sold"))
    lot = F.struct("trade_id", "price", "trade_date", last_share.alias("last_share"))
    open_lots = (
        _ordered_position_trades(trades, drawn_from)
        .running_sums(
            bought=F.when(is_purchase, quantity).otherwise(0),
            sold=F.when(is_purchase, 0).otherwise(quantity),
        )
        .with_columns(shares_before=last_share - quantity)
        .reordered(["shares_before", "signed_quantity"])
        .last_known(buy=F.when(is_purchase, lot), sell=F.when(~is_purchase, lot))
    )
    buy, sell = F.col("buy"), F.col("sell")
    overlap = F.least(buy.last_share, sell.last_share) - F.col("shares_before")
    matched_quantity = overlap.cast(DecimalType(18, 0))
    return open_lots.rows.where(
        buy.isNotNull() & sell.isNotNull() & (overlap > 0)
    ).select(
        *POSITION_KEY,
        buy.trade_id.alias("buy_trade_id"),
        sell.trade_id.alias("sell_trade_id"),
        matched_quantity.alias("matched_quantity"),
        (matched_quantity * (sell.price - buy.price))
        .cast(AMOUNT)
        .alias("realized_pnl"),
        F.datediff(sell.trade_date, buy.trade_date).alias("holding_days"),
    )


def _with_average_cost(trades: DataFrame, drawn_from: DataFrame | None) -> DataFrame:
    """Add the position's `shares_held`, `cumulative_cash` and `average_cost` after each trade.

    Opening or reversing a position resets the average cost to the trade price. Reducing it leaves
    the cost unchanged. Increasing it weights the trade price by its fraction of the new holding.
    """
    shares_held = F.col("shares_held")
    signed_quantity = F.col("signed_quantity")
    shares_before = shares_held - signed_quantity
    weight = (
        F.when(F.signum(shares_before) != F.signum(shares_held), 1.0)
        .when(F.abs(shares_held) < F.abs(shares_before), 0.0)
        .otherwise(safe_ratio(signed_quantity, shares_held))
    )
    return (
        _ordered_position_trades(trades, drawn_from)
        .running_sums(shares_held=signed_quantity, cumulative_cash=F.col("cash_flow"))
        .moving_average("average_cost", F.col("price"), weight)
        .rows
    )


def average_cost_basis(
    trades: DataFrame, drawn_from: DataFrame | None = None
) -> DataFrame:
    """Return each position's shares held, cash and moving average cost after every trade."""
    return _with_average_cost(trades, drawn_from).select(
        "trade_id",
        *POSITION_KEY,
        "trade_date",
        F.col("shares_held").cast(SHARES),
        F.col("cumulative_cash").cast(AMOUNT),
        F.when(F.col("shares_held") != 0, F.col("average_cost")).alias("average_cost"),
    )


def realized_pnl_split(
    latest_pnl: DataFrame,
    trades: DataFrame,
    trading_days: Days,
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Split each position's latest PnL into realized and unrealized PnL.

    Unrealized PnL is market value minus the average cost of the shares held. Realized PnL is the
    remainder, so the two sum to the published PnL. Both are null if trades that cannot be costed,
    such as those without a price, have changed the holding.
    """
    calendar_trades = trading_days.flag(trades, "trade_date", "on_calendar").where(
        "on_calendar"
    )
    booked_at = F.col("booked_at_utc")
    order = F.struct("trade_date", booked_at.isNull(), booked_at, "trade_id")
    latest_costs = (
        _with_average_cost(calendar_trades, drawn_from)
        .groupBy(*POSITION_KEY)
        .agg(F.max_by(F.struct("shares_held", "average_cost"), order).alias("last"))
        .select(*POSITION_KEY, "last.*")
        .withColumn("cost", F.col("shares_held") * F.col("average_cost"))
        .withColumn("cost", double_to_decimal("cost", AMOUNT))
    )
    unrealized = F.col("market_value") - F.col("cost")
    return latest_pnl.join(latest_costs, [*POSITION_KEY, "shares_held"], "left").select(
        *POSITION_KEY,
        "position_date",
        "shares_held",
        "cost",
        "market_value",
        (F.col("pnl") - unrealized).alias("realized_pnl"),
        unrealized.alias("unrealized_pnl"),
    )
