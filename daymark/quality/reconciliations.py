"""Reconciliations of independently computed totals. Mismatches are flagged with `is_break`."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.functions.decimals import zero_if_null
from daymark.operators.days import Days
from daymark.operators.frames import join_null_safe


def _exceeds_tolerance(left: str, right: str, tolerance: Decimal) -> Column:
    return F.abs(zero_if_null(left) - zero_if_null(right)) > tolerance


def treasury_reconciliation(
    trades: DataFrame,
    treasury: DataFrame,
    trading_days: Days,
    tolerance: Decimal = Decimal("0.01"),
) -> DataFrame:
    """Reconcile the final treasury balance with total trade cash flows, per currency.

    Trades are summed directly to detect any cash that the positions dropped or double-counted.
    """
    trade_totals = (
        trades.where(F.col("trade_date") <= trading_days.last_day)
        .groupBy("currency")
        .agg(F.sum("cash_flow").alias("cash_from_trades"))
    )
    final_balances = treasury.where(F.col("position_date") == trading_days.last_day)
    return join_null_safe(
        trade_totals,
        final_balances.select("currency", "cash_balance"),
        ["currency"],
        "full",
    ).withColumn(
        "is_break", _exceeds_tolerance("cash_from_trades", "cash_balance", tolerance)
    )


def finance_reconciliation(
    finance: DataFrame, treasury: DataFrame, tolerance: Decimal = Decimal("0.02")
) -> DataFrame:
    """Reconcile the finance report's total cash with the treasury balance, per currency and day."""
    join_keys = ["currency", "position_date"]
    return (
        finance.groupBy(join_keys)
        .agg(F.sum("cumulative_cash").alias("cumulative_cash"))
        .join(treasury.select(*join_keys, "cash_balance"), join_keys, "full")
        .withColumn(
            "is_break", _exceeds_tolerance("cumulative_cash", "cash_balance", tolerance)
        )
    )


def risk_share_totals(
    risk: DataFrame, tolerance: Decimal = Decimal("0.001")
) -> DataFrame:
    """Check that the published shares of each book's open positions sum to one."""
    is_break = F.coalesce(F.abs(F.col("total_share") - 1) > tolerance, F.lit(False))
    totals = risk.groupBy("book", "position_date").agg(
        F.sum("share_of_book").alias("total_share")
    )
    return totals.withColumn("is_break", is_break)
