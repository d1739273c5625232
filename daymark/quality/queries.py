"""Standalone entry points that run each check or audit against a directory of input tables."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from daymark.models.graph import Inputs, Models
from daymark.models.reports import with_share_of_book
from daymark.plans.build import build, publish_check_results
from daymark.plans.queries import prices_incremental_merge
from daymark.quality import (
    declared,
    freshness,
    loads,
    market,
    positions,
    reconciliations,
    restatements,
    summary,
    trades,
)
from daymark.session import JobPool
from daymark.sources.warehouse import Warehouse

DEFAULT_CHECK_TIMES = (
    datetime(2025, 7, 9, 7, tzinfo=UTC),
    datetime(2025, 7, 11, 7, tzinfo=UTC),
    datetime(2025, 11, 1, 7, tzinfo=UTC),
)


def source_freshness(
    spark: SparkSession,
    inputs: Inputs,
    check_times: Sequence[datetime] = DEFAULT_CHECK_TIMES,
) -> DataFrame:
    """Check the freshness of the market feeds and the loader at each check time."""
    models = Models.of(spark, inputs)
    return freshness.source_freshness(
        models.price_feed, models.fx_feed, models.load_runs, check_times
    )


def recent_load_runs(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarize the ten most recent load runs."""
    return loads.recent_load_runs(Models.of(spark, inputs).load_runs)


def load_file_results(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the result for each file in each load run."""
    return loads.load_file_results(Models.of(spark, inputs).load_runs)


def load_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Reconcile raw table row counts with the run log, per run and file."""
    models = Models.of(spark, inputs)
    return loads.load_audit(models.raw_trades, models.load_runs)


def resent_files(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return files that were reloaded under a new name."""
    return loads.resent_files(Models.of(spark, inputs).raw_trades)


def replay_conflicts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return trade versions with conflicting duplicates."""
    return trades.replay_conflicts(Models.of(spark, inputs).raw_trades)


def version_sequence_breaks(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return trade versions whose status is invalid at that point in the trade lifecycle."""
    models = Models.of(spark, inputs)
    return trades.version_sequence_breaks(
        models.first_arrivals, drawn_from=models.typed_trades
    )


def invalid_trade_values(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return missing, malformed and out-of-range trade values with their file, row and raw text."""
    return trades.invalid_trade_values(Models.of(spark, inputs).raw_trades)


def orphan_trades(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return live trades that reference an unknown book or instrument."""
    models = Models.of(spark, inputs)
    return trades.orphan_trades(
        models.trades_current, models.books, models.daily_measures
    )


def currency_mismatches(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return live trades whose currency differs from their book's base currency."""
    models = Models.of(spark, inputs)
    return trades.currency_mismatches(models.trades_current, models.books)


def trades_off_calendar(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return live trades dated on a non-trading day."""
    models = Models.of(spark, inputs)
    return trades.trades_off_calendar(models.trades_current, models.trading_days)


def trades_beyond_market(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return live trades dated after the latest market data."""
    models = Models.of(spark, inputs)
    return trades.trades_beyond_market(models.trades_current, models.trading_days)


def treasury_reconciliation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Reconcile the final treasury balance with total trade cash flows."""
    models = Models.of(spark, inputs)
    return reconciliations.treasury_reconciliation(
        models.trades_current, models.treasury_cash, models.trading_days
    )


def finance_reconciliation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Reconcile the finance report's cash with the treasury balance for each day."""
    models = Models.of(spark, inputs)
    return reconciliations.finance_reconciliation(
        models.finance_book_pnl, models.treasury_cash
    )


def risk_share_totals(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Check that the shares of each book's open positions sum to one."""
    models = Models.of(spark, inputs)
    shares = with_share_of_book(models.open_values, models.book_values)
    return reconciliations.risk_share_totals(shares)


def short_position_spells(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the periods of consecutive trading days on which a position was net short."""
    models = Models.of(spark, inputs)
    return positions.short_position_spells(models.daily_positions, models.trading_days)


def duplicate_price_keys(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return duplicate (ticker, date, variable) keys in the price feed."""
    return market.duplicate_price_keys(Models.of(spark, inputs).staged_prices)


def price_jumps(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return overnight moves above 40% in traded instruments, which may be unadjusted splits."""
    return market.price_jumps(Models.of(spark, inputs).prices_filled)


def price_gaps(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the periods of consecutive trading days on which a ticker has no closing price."""
    models = Models.of(spark, inputs)
    return market.price_gaps(models.closes, models.trading_days)


def adjustment_events(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the days on which the provider's adjustment factor indicates a stock split."""
    models = Models.of(spark, inputs)
    return market.adjustment_events(models.price_feed, models.settings.start_date)


def price_restatements(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the ticker-days that the provider has restated since the previous build."""
    models = Models.of(spark, inputs)
    return restatements.price_restatements(
        models.on_prior_feed().feed_measures,
        models.feed_measures,
        models.settings.restatement_check_days,
    )


def restatement_depth(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarize the age of the prices restated since the previous build."""
    return restatements.restatement_depth(price_restatements(spark, inputs))


def lookback_coverage(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the share of restatements that each lookback window length would cover."""
    return restatements.lookback_coverage(price_restatements(spark, inputs))


def restatements_outside_lookback(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the restatements missed by merging the current feed into the previous build."""
    models = Models.of(spark, inputs)
    return restatements.restatements_outside_lookback(
        prices_incremental_merge(spark, inputs), models.feed_measures, models.settings
    )


def _materialize_shared_models(spark: SparkSession, inputs: Inputs) -> Models:
    return Models.of(spark, inputs).materialized("position_pnl", "prices_daily")


def null_checks(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count nulls in every required column of every model."""
    return declared.run_check_on_models(
        declared.null_checks, _materialize_shared_models(spark, inputs)
    )


def unique_key_checks(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count duplicate keys in every model."""
    models = _materialize_shared_models(spark, inputs)
    return declared.run_check_on_models(declared.unique_key_checks, models)


def accepted_value_checks(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report values outside the accepted lists, such as a new price variable or unknown status."""
    return declared.run_check_on_models(
        declared.accepted_value_checks, Models.of(spark, inputs)
    )


def rule_checks(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count violations of each row-level rule, such as short positions or stale prices."""
    return declared.run_check_on_models(
        declared.rule_checks, _materialize_shared_models(spark, inputs)
    )


def quality_summary(
    spark: SparkSession, inputs: Inputs, target: str | None = None
) -> DataFrame:
    """Run all checks and write a summary of their pass, warn or error statuses."""
    warehouse = Warehouse(spark, target)
    with JobPool(spark) as pool:
        merge_future = pool.submit(prices_incremental_merge, spark, inputs)
        models = build(Models.of(spark, inputs), Warehouse(spark)).models
    results = summary.run_checks(models.using(maintained_prices=merge_future.result()))
    publish_check_results(warehouse, results)
    return warehouse.read("check_summary")
