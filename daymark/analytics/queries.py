"""Standalone queries that run each analysis from a folder of input tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.analytics import (
    correction_risk,
    cost_basis,
    cross_rates,
    exposure,
    pnl_explain,
    returns,
    trade_history,
    trade_values,
)
from daymark.models.graph import Inputs, Models
from daymark.models.trades import select_winning_versions, first_arrivals

# The first run after the end of the first quarter.
DEFAULT_CUTOFF = datetime(2025, 4, 1, 7, tzinfo=UTC)
DEFAULT_TRAINING_END = datetime(2025, 5, 1, tzinfo=UTC)


def trade_version_history(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the validity interval and changed fields of each trade version."""
    unique, repeated = Models.of(spark, inputs).typed_by_repeats("trade_id")
    return trade_history.trade_version_history(
        first_arrivals(repeated), repeated, unique
    )


def trades_as_known(
    spark: SparkSession, inputs: Inputs, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the live trades as of the cutoff, labelled with any subsequent change."""
    models = Models.of(spark, inputs)
    return trade_history.trades_as_known(
        models.as_loaded_by(cutoff).trades_current, models.trades_current
    )


def booking_quality(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count backdated, amended and cancelled trades per book and month."""
    return trade_history.booking_quality(Models.of(spark, inputs).first_arrivals)


def correction_risk_model(
    spark: SparkSession, inputs: Inputs, training_end: datetime = DEFAULT_TRAINING_END
) -> DataFrame:
    """Predict the correction probability of each trade first booked at or after `training_end`."""
    return correction_risk.score_bookings(
        Models.of(spark, inputs).first_arrivals, training_end
    )


def trade_cash_in_usd(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Convert each live trade's cash flow to USD at the rate as of its trade date."""
    models = Models.of(spark, inputs)
    return trade_values.trade_cash_in_usd(models.trades_current, models.staged_fx_rates)


def trade_price_vs_close(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare each live trade's price with the latest close to detect mistyped prices."""
    models = Models.of(spark, inputs)
    return trade_values.trade_price_vs_close(
        models.trades_current,
        models.closes,
        models.staged_fx_rates,
        drawn_from=models.typed_trades,
    )


def approx_trade_size_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate trade size quantiles per instrument and currency, for setting limits."""
    return trade_values.approx_trade_size_quantiles(
        Models.of(spark, inputs).trades_current
    )


def approx_distinct_activity(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate distinct trade and instrument counts per book, by month and overall."""
    return trade_values.approx_distinct_activity(Models.of(spark, inputs).typed_trades)


def fifo_lot_matches(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute realized PnL by matching buy and sell lots in FIFO order."""
    models = Models.of(spark, inputs)
    return cost_basis.fifo_lot_matches(models.trades_current, models.typed_trades)


def average_cost_basis(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each position's moving average cost after every trade."""
    models = Models.of(spark, inputs)
    return cost_basis.average_cost_basis(models.trades_current, models.typed_trades)


def realized_pnl_split(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Split each position's latest PnL into realized and unrealized PnL at average cost."""
    models = Models.of(spark, inputs).materialized("trades_current")
    latest_models = models.using(report_days=models.trading_days.only_last())
    return cost_basis.realized_pnl_split(
        latest_models.position_pnl, models.trades_current, models.trading_days
    )


def pnl_attribution(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Attribute each book's daily PnL change to price, FX and trading effects."""
    models = Models.of(spark, inputs)
    daily = models.netted_by_position().using(report_days=models.trading_days)
    return pnl_explain.pnl_attribution(
        daily.position_spans, daily.marks, daily.fx_rate_by_day, daily.trading_days
    )


def trade_pnl_trace(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Break down the latest PnL by trade, with each trade's source file, row and load run."""
    models = Models.of(spark, inputs)
    winning_versions = select_winning_versions(models.typed_trades)
    return pnl_explain.trade_pnl_trace(
        winning_versions, models.closes, models.fx_rate_by_day, models.trading_days
    )


def monthly_pnl_rollup(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Roll up month-end PnL with subtotals by trader, book, desk and currency."""
    models = Models.of(spark, inputs)
    month_end_models = models.using(report_days=models.trading_days.month_ends())
    return pnl_explain.monthly_pnl_rollup(month_end_models.position_pnl, models.books)


def pnl_revisions(
    spark: SparkSession, inputs: Inputs, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return revisions to pre-cutoff book PnL caused by trades loaded after the cutoff."""
    models = Models.of(spark, inputs)
    cutoff_date = cutoff.astimezone(UTC).date()
    previous = models.as_loaded_by(cutoff).valued_before(cutoff_date)
    current = models.valued_before(cutoff_date)
    return pnl_explain.pnl_revisions(
        previous.finance_book_pnl, current.finance_book_pnl, models.books
    )


def restatement_pnl_impact(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the PnL impact of the provider's price restatements on each affected position."""
    models = Models.of(spark, inputs)
    return pnl_explain.restatement_pnl_impact(
        models.netted_by_position().net_trades_daily,
        models.on_prior_feed().closes,
        models.closes,
        models.fx_rate_by_day,
        models.settings.start_date,
    )


def top_exposures(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the five largest open positions per book and day."""
    models = Models.of(spark, inputs)
    return exposure.top_exposures(models.open_values, models.book_values)


def instrument_exposure(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Aggregate holdings per instrument, in USD and as a multiple of daily market volume."""
    models = Models.of(spark, inputs)
    return exposure.instrument_exposure(
        models.daily_positions, models.marks, models.daily_measures
    )


def stale_valuations(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Aggregate open exposure valued at prices more than five days old."""
    return exposure.stale_valuations(Models.of(spark, inputs).position_pnl)


def historical_var(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each book's one-day value at risk by historical simulation on its latest holdings."""
    models = Models.of(spark, inputs)
    days = models.trading_days
    latest_models = models.using(report_days=days.only_last())
    return exposure.historical_var(latest_models.position_pnl, models.marks, days)


def fx_cross_rates(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute a daily USD rate for every currency reachable from USD in any number of hops."""
    return cross_rates.fx_cross_rates(Models.of(spark, inputs).fx_feed)


def rolling_volatility(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute daily returns and 20-day rolling volatility for every security."""
    return returns.rolling_volatility(Models.of(spark, inputs).closes)


def return_factors(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Extract the top three PCA factors of daily returns."""
    return returns.return_factors(Models.of(spark, inputs).closes)


def security_clusters(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Group securities into eight clusters by return similarity."""
    return returns.security_clusters(Models.of(spark, inputs).closes)
