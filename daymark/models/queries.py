"""Entry points that compute each model independently from a directory of input tables.

The fact tables and the book dimension are published to `target`, or to a temporary location by
default, and then read back.
"""

from pyspark.sql import DataFrame, SparkSession

from daymark.models.graph import Inputs, Models
from daymark.sources.warehouse import Warehouse


def _publish_and_read(
    spark: SparkSession, inputs: Inputs, name: str, target: str | None
) -> DataFrame:
    table = Warehouse(spark, target).table(name)
    table.replace(Models.of(spark, inputs)[name])
    return table.read()


def typed_trades(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Parse the raw trades into typed columns; malformed values become null."""
    return Models.of(spark, inputs).typed_trades


def trade_versions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return one row per trade version, keeping the first to arrive."""
    return Models.of(spark, inputs).trade_versions


def trades_current(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the live trades, with signed quantity and cash flow."""
    return Models.of(spark, inputs).trades_current


def net_trades_daily(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return live trades netted per position and day."""
    return Models.of(spark, inputs).net_trades_daily


def staged_prices(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the price feed from the start date onward, with values cast to decimal."""
    return Models.of(spark, inputs).staged_prices


def staged_fx_rates(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the USD rates for the report currencies, with their source."""
    return Models.of(spark, inputs).staged_fx_rates


def prices_daily(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return open, high, low, close and volume per ticker and day."""
    return Models.of(spark, inputs).prices_daily


def prices_filled(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the last known close per traded instrument and trading day."""
    return Models.of(spark, inputs).prices_filled


def fx_rate_by_day(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the effective rate per report currency and trading day."""
    return Models.of(spark, inputs).fx_rate_by_day


def trading_calendar(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the calendar shared by all models, with trading days derived from the closes."""
    return Models.of(spark, inputs).trading_calendar


def security_dimension(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each security's latest attributes and the date range of its market data."""
    return Models.of(spark, inputs).security_dimension


def book_dimension(
    spark: SparkSession, inputs: Inputs, target: str | None = None
) -> DataFrame:
    """Publish the trading book dimension."""
    return _publish_and_read(spark, inputs, "book_dimension", target)


def stock_history(
    spark: SparkSession, inputs: Inputs, target: str | None = None
) -> DataFrame:
    """Publish every security's daily history, with its close in each report currency."""
    return _publish_and_read(spark, inputs, "stock_history", target)


def daily_positions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return one row per position and trading day, from its first trade onward."""
    return Models.of(spark, inputs).daily_positions


def position_pnl(
    spark: SparkSession, inputs: Inputs, target: str | None = None
) -> DataFrame:
    """Publish the PnL fact table: every daily position marked to market in its local currency."""
    return _publish_and_read(spark, inputs, "position_pnl", target)


def finance_book_pnl(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build the finance report: daily market value, cash and PnL per book and currency."""
    return Models.of(spark, inputs).finance_book_pnl


def risk_exposure(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build the risk report: each open position's value, share of its book and price age."""
    return Models.of(spark, inputs).risk_exposure


def treasury_cash(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build the treasury report: daily cash flow and running balance per currency."""
    return Models.of(spark, inputs).treasury_cash


def market_data_monitor(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return daily completeness metrics for the market data."""
    return Models.of(spark, inputs).market_data_monitor
