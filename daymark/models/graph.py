"""The dependency graph of inputs and models."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import date, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.models import dimensions, fx, positions, prices, reports, trades
from daymark.operators.days import Days
from daymark.operators.repeats import split_by_key_uniqueness
from daymark.session import JobPool
from daymark.settings import Settings
from daymark.sources.inputs import read_books, read_input
from daymark.sources.storage import COMPACT_WRITE_OPTIONS, materialize

# Published models and their direct dependencies, in topological order.
UPSTREAM: dict[str, tuple[str, ...]] = {
    "book_dimension": (),
    "staged_prices": (),
    "staged_fx_rates": (),
    "trade_versions": (),
    "prices_daily": ("staged_prices",),
    "trading_calendar": ("prices_daily",),
    "security_dimension": ("prices_daily",),
    "market_data_monitor": ("prices_daily",),
    "stock_history": ("prices_daily", "staged_fx_rates"),
    "trades_current": ("trade_versions",),
    "prices_filled": ("trades_current", "prices_daily", "trading_calendar"),
    "daily_positions": ("trades_current", "trading_calendar"),
    "position_pnl": ("daily_positions", "prices_filled", "staged_fx_rates"),
    "treasury_cash": ("position_pnl",),
    "finance_book_pnl": ("position_pnl", "book_dimension"),
    "risk_exposure": ("position_pnl", "security_dimension"),
}
MODEL_NAMES = tuple(UPSTREAM)


def ancestors(model: str) -> set[str]:
    """Return all direct and transitive dependencies of `model`."""
    return {name for parent in UPSTREAM[model] for name in (parent, *ancestors(parent))}


def with_dependents(model: str) -> tuple[str, ...]:
    """Return `model` and all its downstream models, in build order."""
    if model not in UPSTREAM:
        raise ValueError(f"unknown model {model!r}")
    return tuple(
        name for name in MODEL_NAMES if name == model or model in ancestors(name)
    )


class Models:
    """The inputs in `data_dir` and every model derived from them, as DataFrames.

    Any input or model can be overridden by name, e.g. with a stored table or another day's feed.
    Downstream models are then derived from the override. Overrides are fixed: they are not
    recomputed if one of their upstream dependencies is overridden later.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings | None = None,
        **overrides: DataFrame | Days,
    ):
        valid_names = {
            name
            for name, value in vars(Models).items()
            if isinstance(value, cached_property)
        }
        if unknown := sorted(overrides.keys() - valid_names):
            raise ValueError(f"unknown inputs or models: {unknown}")
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings or Settings()
        self._given = overrides
        vars(self).update(overrides)

    @classmethod
    def of(cls, spark: SparkSession, inputs: Inputs) -> Models:
        """Create models from a data directory with default settings, or return existing ones as is."""
        return inputs if isinstance(inputs, Models) else cls(spark, inputs)

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def for_columns(self, name: str, columns: Collection[str]) -> DataFrame:
        """Return all rows of a model with at least `columns`; other columns may be pruned.

        Spark prunes the other models itself, but not the struct that `trade_versions` aggregates.
        """
        if name != "trade_versions" or name in self._given:
            return self[name]
        unused_columns = set(self.typed_trades.columns).difference(
            columns, trades.VERSION_KEY, trades.ARRIVAL_ORDER
        )
        splits = self.typed_by_repeats(*trades.VERSION_KEY)
        return trades.trade_versions_from_split(
            *(df.drop(*unused_columns) for df in splits)
        )

    def typed_by_repeats(self, *keys: str) -> tuple[DataFrame, DataFrame]:
        """Split the typed trades by key uniqueness. Splitting first avoids parsing rows twice."""
        if "typed_trades" in self._given:
            return split_by_key_uniqueness(self.typed_trades, *keys)
        exprs = trades.typed_values()
        unique_df, remaining_df = split_by_key_uniqueness(
            self.raw_trades, *(exprs[key] for key in keys)
        )
        return trades.typed_trades(unique_df), trades.typed_trades(remaining_df)

    def using(self, **overrides: DataFrame | Days) -> Models:
        """Return a copy with the named inputs or models overridden."""
        return Models(
            self.spark, self.data_dir, self.settings, **{**self._given, **overrides}
        )

    def with_settings(self, **changes) -> Models:
        return Models(
            self.spark, self.data_dir, replace(self.settings, **changes), **self._given
        )

    def materialized(self, *names: str) -> Models:
        """Return a copy with the named models materialized, so repeated reads don't recompute them."""
        with JobPool(self.spark) as pool:
            tables = pool.map(
                partial(materialize, **COMPACT_WRITE_OPTIONS),
                [self[name] for name in names],
            )
            return self.using(**dict(zip(names, tables, strict=True)))

    def on_prior_feed(self) -> Models:
        """Return a copy that uses the previous build's snapshot of the price feed."""
        return self.using(price_feed=self.price_feed_prior)

    def as_loaded_by(self, cutoff: datetime) -> Models:
        """Return a copy that uses only the trade rows loaded at or before `cutoff`."""
        return self.using(
            raw_trades=self.raw_trades.where(F.col("_loaded_at") <= cutoff)
        )

    def netted_by_position(self) -> Models:
        """Return equivalent models that save one shuffle at the cost of a scan for hot position keys."""
        if "net_trades_daily" in self._given:
            return self
        overridden = [
            name for name in ("trades_current", "trade_versions") if name in self._given
        ]
        key_source = self[overridden[0]] if overridden else self.typed_trades
        repartitioned = positions.repartition_by_position(
            self.trades_current, key_source
        )
        return self.using(net_trades_daily=positions.net_trades_daily(repartitioned))

    def valued_before(self, day: date) -> Models:
        """Return a copy limited to positions before `day`, which later trades cannot affect.

        Trades are filtered after version resolution, since an amendment may change the trade date.
        """
        return self.using(
            report_days=self.trading_days.where(F.col("day") < day),
            net_trades_daily=self.net_trades_daily.where(F.col("trade_date") < day),
        )

    @cached_property
    def raw_trades(self) -> DataFrame:
        return read_input(self.spark, self.data_dir, "raw_trades")

    @cached_property
    def load_runs(self) -> DataFrame:
        return read_input(self.spark, self.data_dir, "load_runs")

    @cached_property
    def price_feed(self) -> DataFrame:
        return read_input(self.spark, self.data_dir, "price_feed")

    @cached_property
    def price_feed_prior(self) -> DataFrame:
        return read_input(self.spark, self.data_dir, "price_feed_prior")

    @cached_property
    def fx_feed(self) -> DataFrame:
        return read_input(self.spark, self.data_dir, "fx_feed")

    @cached_property
    def books(self) -> DataFrame:
        return read_books(self.spark, self.data_dir)

    @cached_property
    def book_dimension(self) -> DataFrame:
        return dimensions.book_dimension(self.books)

    @cached_property
    def typed_trades(self) -> DataFrame:
        return trades.typed_trades(self.raw_trades)

    @cached_property
    def first_arrivals(self) -> DataFrame:
        return trades.first_arrivals(self.typed_trades)

    @cached_property
    def trade_versions(self) -> DataFrame:
        if self.typed_trades.isStreaming:
            return trades.trade_versions(self.typed_trades)
        return trades.trade_versions_from_split(
            *self.typed_by_repeats(*trades.VERSION_KEY)
        )

    @cached_property
    def trades_current(self) -> DataFrame:
        if "trade_versions" in self._given:
            return trades.current_trades_from_split(
                *split_by_key_uniqueness(self.trade_versions, "trade_id")
            )
        return trades.trades_current(self.typed_trades)

    @cached_property
    def staged_prices(self) -> DataFrame:
        return prices.staged_prices(self.price_feed, self.settings.start_date)

    @cached_property
    def prices_daily(self) -> DataFrame:
        return prices.prices_daily(self.price_feed, self.settings.start_date)

    @cached_property
    def feed_measures(self) -> DataFrame:
        """Daily measures from the current price feed, ignoring any stored prices."""
        return prices.daily_measures(self.price_feed, self.settings.start_date)

    @cached_property
    def daily_measures(self) -> DataFrame:
        return (
            self.prices_daily if "prices_daily" in self._given else self.feed_measures
        )

    @cached_property
    def maintained_prices(self) -> DataFrame:
        """The daily prices to check for restatements that the merges missed."""
        return self.daily_measures

    @cached_property
    def closes(self) -> DataFrame:
        if "prices_daily" in self._given:
            return prices.closes(self.prices_daily)
        return prices.closes_from_feed(self.price_feed, self.settings.start_date)

    @cached_property
    def trading_calendar(self) -> DataFrame:
        return dimensions.trading_calendar(self.closes, self.settings.start_date)

    @cached_property
    def trading_days(self) -> Days:
        start = self.settings.start_date
        if "trading_calendar" in self._given:
            return Days.of(
                self.trading_calendar.where("is_trading_day"), "date_day", start
            )
        return Days.of(self.closes, "trade_date", start)

    @cached_property
    def report_days(self) -> Days:
        """The trading days on which positions are valued. Override to compute only a subset."""
        return self.trading_days

    @cached_property
    def security_dimension(self) -> DataFrame:
        return dimensions.security_dimension(self.prices_daily)

    @cached_property
    def market_data_monitor(self) -> DataFrame:
        return reports.market_data_monitor(self.daily_measures)

    @cached_property
    def staged_fx_rates(self) -> DataFrame:
        settings = self.settings
        return fx.staged_fx_rates(
            self.fx_feed, settings.start_date, settings.report_currencies
        )

    @cached_property
    def fx_rate_by_day(self) -> DataFrame:
        currencies = self.settings.report_currencies
        return fx.fx_rate_by_day(self.staged_fx_rates, self.trading_days, currencies)

    @cached_property
    def stock_history(self) -> DataFrame:
        currencies = self.settings.report_currencies
        return fx.stock_history(self.prices_daily, self.fx_rate_by_day, currencies)

    @cached_property
    def prices_filled(self) -> DataFrame:
        return prices.prices_filled(self.trades_current, self.closes, self.trading_days)

    @cached_property
    def marks(self) -> DataFrame:
        """Closing prices for valuation. Forward-filling all tickers avoids a scan of the trades."""
        if "prices_filled" in self._given:
            return self.prices_filled
        return prices.forward_fill_closes(self.closes, self.report_days)

    @cached_property
    def net_trades_daily(self) -> DataFrame:
        return positions.net_trades_daily(self.trades_current)

    @cached_property
    def position_spans(self) -> DataFrame:
        """Spans indexed into `report_days`. If the spans are overridden, those days must not change."""
        return positions.position_spans(
            self.net_trades_daily, self.trading_days, self.report_days
        )

    @cached_property
    def position_balances(self) -> DataFrame:
        return positions.to_daily_balances(
            self.report_days.unfold(self.position_spans, "position_date")
        )

    @cached_property
    def daily_positions(self) -> DataFrame:
        has_stored_pnl = "position_pnl" in self._given
        return positions.daily_positions(
            self.position_pnl if has_stored_pnl else self.position_balances
        )

    @cached_property
    def position_pnl(self) -> DataFrame:
        return positions.position_pnl(
            self.position_spans, self.report_days, self.marks, self.fx_rate_by_day
        )

    @cached_property
    def finance_book_pnl(self) -> DataFrame:
        return reports.finance_book_pnl(self.position_pnl, self.book_dimension)

    @cached_property
    def open_values(self) -> DataFrame:
        """Open positions with market values, materialized once for both detail rows and totals."""
        df = positions.open_positions(self.position_pnl).select(
            *positions.POSITION_KEY,
            "position_date",
            "shares_held",
            "market_value",
            "price_age_days",
        )
        return (
            df
            if "position_pnl" in self._given
            else materialize(df, **COMPACT_WRITE_OPTIONS)
        )

    @cached_property
    def book_values(self) -> DataFrame:
        """Book totals, materialized so Spark knows their size and can choose a broadcast join."""
        return materialize(reports.book_values(self.open_values))

    @cached_property
    def risk_exposure(self) -> DataFrame:
        with JobPool(self.spark) as pool:
            lookup_future = pool.submit(reports.asset_classes, self.security_dimension)
            return reports.risk_exposure(
                self.open_values, self.book_values, lookup_future.result()
            )

    @cached_property
    def treasury_cash(self) -> DataFrame:
        """Daily cash. It needs no prices, so without a stored PnL fact, trades are netted by currency."""
        if "position_pnl" in self._given:
            return reports.treasury_cash(self.position_pnl)
        by_currency = positions.net_trades_daily(self.trades_current, by=["currency"])
        return reports.treasury_cash(
            positions.position_balances(by_currency, self.trading_days)
        )


# Query input: a directory of input tables, or a `Models` instance with its own settings and inputs.
Inputs = str | Models
