"""Data quality expectations for each model: keys, required columns, accepted values and rules.

A violation with severity ERROR means that the output would be incorrect, and blocks a gated build.
WARN is for issues that need review but don't justify blocking every report.
"""

from typing import NamedTuple

from daymark.models.prices import ADJUSTED_SUFFIX, PRICE_VARIABLES, VOLUME_VARIABLE
from daymark.quality.trades import SIDES, STATUSES
from daymark.settings import Settings

ERROR, WARN = "error", "warn"


class AcceptedValues(NamedTuple):
    """The allowed values for a column. Nulls pass."""

    column: str
    values: tuple[str, ...]
    severity: str = ERROR


class Rule(NamedTuple):
    """A SQL condition that must not be false for any row. A null result passes."""

    name: str
    condition: str
    severity: str = ERROR


class Expectations(NamedTuple):
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    accepted: tuple[AcceptedValues, ...] = ()
    rules: tuple[Rule, ...] = ()


FEED_VARIABLES = (
    *PRICE_VARIABLES.values(),
    *(variable + ADJUSTED_SUFFIX for variable in PRICE_VARIABLES.values()),
    VOLUME_VARIABLE,
)


def get_expectations(settings: Settings) -> dict[str, Expectations]:
    """Return the expectations, keyed by model name.

    Each book trades in one currency, so the keys of the PnL fact table and the reports omit it.
    """
    converted_close_columns = [
        f"close_price_{code.lower()}" for code in settings.report_currencies
    ]
    position_day_key = ("book", "trader", "instrument", "position_date")
    return {
        "staged_prices": Expectations(
            key=("ticker", "trade_date", "variable"),
            required=("ticker", "variable", "trade_date"),
            accepted=(AcceptedValues("variable", FEED_VARIABLES, WARN),),
        ),
        "staged_fx_rates": Expectations(
            key=("quote_currency", "rate_date"), required=("fx_rate",)
        ),
        "trade_versions": Expectations(
            key=("trade_id", "version"),
            required=(
                "trade_id",
                "version",
                "status",
                "book",
                "trader",
                "instrument",
                "quantity",
                "price",
                "currency",
                "trade_date",
                "booked_at_utc",
            ),
            accepted=(
                AcceptedValues("status", STATUSES),
                AcceptedValues("side", SIDES),
            ),
            rules=(
                Rule("version_positive", "version >= 1"),
                Rule("quantity_positive", "quantity > 0"),
                Rule("price_positive", "price > 0"),
            ),
        ),
        "prices_daily": Expectations(key=("ticker", "trade_date")),
        "trades_current": Expectations(
            key=("trade_id",), required=("trade_id", "book", "trader", "instrument")
        ),
        "prices_filled": Expectations(key=("instrument", "calendar_date")),
        "daily_positions": Expectations(
            key=("book", "trader", "instrument", "currency", "position_date"),
            required=("shares_held",),
            accepted=(AcceptedValues("action", ("BUY", "SELL", "HOLD", "MIXED")),),
            rules=(Rule("no_short", "shares_held >= 0"),),
        ),
        "position_pnl": Expectations(
            key=position_day_key,
            required=(*position_day_key, "close_price_usd", "usd_fx_rate"),
            rules=(Rule("price_fresh", "price_age_days <= 5", WARN),),
        ),
        "trading_calendar": Expectations(
            key=("date_day",),
            required=("date_day",),
            rules=(
                Rule("no_weekend_trading", "NOT (is_trading_day AND is_weekend)"),
                Rule(
                    "enough_tickers",
                    "tickers_priced = 0 OR tickers_priced >= 1000",
                    WARN,
                ),
            ),
        ),
        "security_dimension": Expectations(key=("ticker",), required=("ticker",)),
        "book_dimension": Expectations(
            key=("book",),
            required=("book", "base_currency"),
            accepted=(
                AcceptedValues("base_currency", ("USD", *settings.report_currencies)),
            ),
        ),
        "stock_history": Expectations(
            key=("ticker", "trade_date"),
            required=("ticker", "trade_date", *converted_close_columns),
        ),
        "finance_book_pnl": Expectations(
            key=("book", "position_date"), required=("market_value", "pnl")
        ),
        "risk_exposure": Expectations(
            key=position_day_key,
            required=("share_of_book",),
            rules=(Rule("share_in_range", "share_of_book BETWEEN 0 AND 1"),),
        ),
        "treasury_cash": Expectations(
            key=("currency", "position_date"), required=("cash_balance",)
        ),
        "market_data_monitor": Expectations(
            key=("trade_date",),
            required=("trade_date",),
            rules=(
                Rule(
                    "closes_complete",
                    "NOT is_latest_day OR share_missing_close <= 0.01",
                    WARN,
                ),
                Rule("feed_working", "NOT is_latest_day OR share_missing_close <= 0.2"),
            ),
        ),
    }
