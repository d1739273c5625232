"""Data quality checks on trades. Each returns the failing rows, so an empty result is a pass."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.models.trades import (
    ARRIVAL_ORDER,
    VERSION_KEY,
    first_arrivals,
    typed_trades,
    typed_values,
)
from daymark.operators.days import Days
from daymark.operators.frames import join_null_safe
from daymark.operators.ordered import OrderedWindow
from daymark.operators.repeats import split_by_key_uniqueness
from daymark.sources.inputs import TRADE_COLUMNS
from daymark.sources.storage import materialize

STATUSES = ("NEW", "AMEND", "CANCEL")
SIDES = ("BUY", "SELL")


def replay_conflicts(raw_trades: DataFrame) -> DataFrame:
    """Return trade versions that arrived more than once with conflicting content.

    Compares the raw strings, since casting could hide a difference. Most versions have no
    duplicates and are filtered out during the scan, before any text is shuffled.
    """
    content = F.struct(
        *(column for column in TRADE_COLUMNS if column not in VERSION_KEY)
    )
    _, duplicate_candidates = split_by_key_uniqueness(raw_trades, *VERSION_KEY)
    return (
        duplicate_candidates.groupBy(*VERSION_KEY)
        .agg(
            F.count_distinct(content).alias("distinct_contents"),
            F.sort_array(F.collect_set("_source_file")).alias("files"),
        )
        .where(F.col("distinct_contents") > 1)
    )


def version_sequence_breaks(
    versions: DataFrame, drawn_from: DataFrame | None = None
) -> DataFrame:
    """Return versions that violate the lifecycle: NEW, then AMEND or CANCEL (which is terminal)."""
    version_window = OrderedWindow.of(
        versions.select(*VERSION_KEY, "status"),
        ["trade_id"],
        [F.asc_nulls_last("version")],
        drawn_from,
    )
    version = F.col("version")
    status = F.col("status")
    return (
        version_window.previous_row("previous", "status")
        .rows.select(
            *VERSION_KEY, "status", F.col("previous.status").alias("previous_status")
        )
        .where(
            ((version == 1) & (status != "NEW"))
            | ((version > 1) & ~status.isin("AMEND", "CANCEL"))
            | (F.col("previous_status") == "CANCEL")
        )
    )


def invalid_trade_values(raw_trades: DataFrame) -> DataFrame:
    """Return each invalid value in a trade version with its source file, row and raw text.

    Replays are deduplicated only after the scan has found the few invalid rows.
    """
    typed_columns = typed_values()
    stack_args = []
    for column in typed_columns:
        finding = F.struct(
            F.col(column).alias("raw_value"),
            _first_validation_error(column).alias("problem"),
        )
        stack_args += [F.lit(column), finding]
    invalid_values = materialize(
        raw_trades.withColumns(
            {f"typed_{column}": value for column, value in typed_columns.items()}
        )
        .select(
            *(F.col(f"typed_{column}").alias(column) for column in VERSION_KEY),
            *ARRIVAL_ORDER,
            F.stack(F.lit(len(typed_columns)), *stack_args).alias(
                "column_name", "finding"
            ),
        )
        .where(F.col("finding.problem").isNotNull())
    )
    affected_versions = join_null_safe(
        typed_trades(raw_trades),
        invalid_values.select(*VERSION_KEY).distinct(),
        VERSION_KEY,
        "semi",
    )
    source_row_key = ["_source_file", "_source_row_number"]
    deduplicated = invalid_values.join(
        first_arrivals(affected_versions), source_row_key, "semi"
    )
    return deduplicated.select(*source_row_key, "column_name", "trade_id", "finding.*")


def _first_validation_error(column: str) -> Column:
    """Return a raw column's first validation error. Expects the cast value in `typed_<column>`."""
    raw = F.col(column)
    typed = F.col(f"typed_{column}")
    error = F.when(raw.isNull(), None if column == "side" else "missing")
    error = error.when(typed.isNull(), "malformed")
    if column in ("version", "quantity", "price"):
        error = error.when(typed <= 0, "out_of_range")
    if accepted_values := {"status": STATUSES, "side": SIDES}.get(column):
        error = error.when(~typed.isin(*accepted_values), "not_accepted")
    return error


def is_malformed() -> Column:
    """Return whether a raw row has a non-null value that casts to null."""
    typed_columns = typed_values()
    cast_failures = [
        F.col(column).isNotNull() & typed_columns[column].isNull()
        for column in ("version", "quantity", "price", "trade_date", "booked_at")
    ]
    return F.greatest(*cast_failures)


def with_book_flags(trades: DataFrame, books: DataFrame) -> DataFrame:
    """Add the book's `base_currency` and the `unknown_book` and `wrong_currency` flags."""
    book_lookup = books.select("book", "base_currency", F.lit(True).alias("_known"))
    return (
        trades.join(book_lookup, "book", "left")
        .withColumn(
            "unknown_book", F.col("book").isNotNull() & F.col("_known").isNull()
        )
        .withColumn("wrong_currency", F.col("currency") != F.col("base_currency"))
        .drop("_known")
    )


def with_instrument_flag(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the `unknown_instrument` flag for instruments with no matching ticker in `prices`."""
    tickers = prices.select("ticker").distinct()
    is_unknown = F.col("instrument").isNotNull() & F.col("ticker").isNull()
    joined = trades.join(tickers, F.col("instrument") == F.col("ticker"), "left")
    return joined.withColumn("unknown_instrument", is_unknown).drop("ticker")


def with_calendar_flag(trades: DataFrame, trading_days: Days) -> DataFrame:
    """Add the `off_calendar` flag for trades on non-trading days up to the last market day."""
    is_covered = F.col("trade_date") <= trading_days.last_day
    flagged = trading_days.flag(trades, "trade_date", "_is_open")
    return flagged.withColumn("off_calendar", is_covered & ~F.col("_is_open")).drop(
        "_is_open"
    )


def orphan_trades(trades: DataFrame, books: DataFrame, prices: DataFrame) -> DataFrame:
    """Return one row per live trade and unknown book or instrument that it references."""
    flagged = with_instrument_flag(with_book_flags(trades, books), prices)
    foreign_keys = ("book", "instrument")
    missing = [
        F.when(F.col(f"unknown_{name}"), F.col(name)).alias(name)
        for name in foreign_keys
    ]
    return (
        flagged.select("trade_id", *missing)
        .unpivot("trade_id", list(foreign_keys), "column_name", "missing_value")
        .dropna(subset="missing_value")
    )


def currency_mismatches(trades: DataFrame, books: DataFrame) -> DataFrame:
    """Return live trades whose currency differs from their book's base currency."""
    mismatched = with_book_flags(trades, books).where("wrong_currency")
    return mismatched.select("trade_id", "book", "currency", "base_currency")


def trades_off_calendar(trades: DataFrame, trading_days: Days) -> DataFrame:
    """Return live trades dated on a non-trading day, which positions would silently exclude."""
    trade_date = F.col("trade_date")
    day_name = F.when(trade_date >= trading_days.start, F.dayname(trade_date))
    off_calendar = with_calendar_flag(trades, trading_days).where("off_calendar")
    return off_calendar.select("trade_id", "trade_date", day_name.alias("day_name"))


def trades_beyond_market(trades: DataFrame, trading_days: Days) -> DataFrame:
    """Return live trades that have no PnL yet because they postdate the latest market data."""
    dated = trades.select(
        "trade_id", "trade_date", trading_days.last_day.alias("last_market_day")
    )
    return dated.where(F.col("trade_date") > F.col("last_market_day"))
