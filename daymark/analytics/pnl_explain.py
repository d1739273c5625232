"""PnL attribution, rollups, revisions, restatement impact and trade-level lineage."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daymark.functions.decimals import (
    CENTS,
    SHARES,
    multiply_by_rate,
    zero_if_null,
    sum_in_cents,
    multiply_by_shares,
)
from daymark.functions.rows import all_not_null
from daymark.models.fx import usd_rate
from daymark.models.positions import (
    POSITION_KEY,
    to_daily_balances,
    with_running_totals,
    mark_to_market,
    with_marks,
)
from daymark.models.trades import is_live, live_trade_columns
from daymark.operators.days import Days, broadcast_daily
from daymark.operators.frames import join_salted, prepare_salted_lookup
from daymark.sources.storage import COMPACT_WRITE_OPTIONS, materialize

_LINEAGE_COLUMNS = ("_source_file", "_source_row_number", "_load_run_id")

# Rollup levels from coarsest to finest, mapped to the grouping column that each adds.
_ROLLUP_LEVELS = {
    "currency": "currency",
    "desk": "desk_name",
    "book": "book",
    "trader": "trader",
}


def pnl_attribution(
    spans: DataFrame, marks: DataFrame, daily_rates: DataFrame, trading_days: Days
) -> DataFrame:
    """Attribute each book's daily PnL change to price, FX and trading effects.

    Price and FX effects apply to the previous day's holding; trading is the residual. Positions
    with no valuation on the current or previous day are counted but not attributed.

    The inputs must cover all trading days. No window over positions is needed: the previous day's
    shares and cash are derived from the current row, and closes and rates are lagged before joining.
    """

    def lag_one_day(column: str, partition_key: str, date_column: str) -> Column:
        return F.lag(column).over(
            Window.partitionBy(partition_key).orderBy(date_column)
        )

    close_before = lag_one_day("close_price_usd", "instrument", "calendar_date")
    closes = marks.withColumn("close_before", close_before)
    rates = daily_rates.withColumn(
        "rate_before", lag_one_day("fx_rate", "currency", "trade_date")
    )
    days = trading_days.numbered.selectExpr(
        "day AS position_date", "previous.day AS yesterday"
    )
    prev_day_columns = {
        "was_open": F.coalesce(F.col("opened_on") <= F.col("yesterday"), F.lit(False)),
        "shares_before": F.col("shares_held") - F.col("traded_quantity"),
        "cash_before": F.col("cumulative_cash") - F.col("cash_flow"),
        "rate_before": usd_rate("rate_before"),
    }
    df = to_daily_balances(with_marks(spans, trading_days, closes, rates))
    df = mark_to_market(
        df.join(broadcast_daily(days), "position_date").withColumns(prev_day_columns)
    )
    df = mark_to_market(
        df, "shares_before", "cash_before", "close_before", "rate_before", "_before"
    )

    close = F.col("close_price_usd")
    rate_before = F.col("rate_before")
    # Subtracting at precision 38 would lose the tenth decimal place.
    rate_change = F.col("usd_fx_rate").cast("decimal(37,10)") - rate_before.cast(
        "decimal(37,10)"
    )
    per_share = {
        "price_effect": multiply_by_rate(close - F.col("close_before"), rate_before),
        "fx_effect": multiply_by_rate(close, rate_change),
    }
    pnl_change = F.col("pnl") - F.when(
        F.col("was_open"), F.col("pnl_before")
    ).otherwise(0)
    exposed_shares = F.when(
        F.col("was_open") & F.col("change").isNotNull(), F.col("shares_before")
    )
    trading_effect = F.col("pnl_change") - F.col("price_effect") - F.col("fx_effect")
    return (
        df.withColumns({**per_share, "change": pnl_change})
        .withColumn("exposed", exposed_shares)
        .withColumns(
            {
                name: multiply_by_shares(F.col("exposed"), F.col(name))
                for name in per_share
            }
        )
        .groupBy("book", "currency", "position_date")
        .agg(
            zero_if_null(F.sum("change")).cast(CENTS).alias("pnl_change"),
            *(
                zero_if_null(sum_in_cents(F.col(name))).alias(name)
                for name in per_share
            ),
            F.count_if(F.isnull("change")).alias("unvalued_positions"),
        )
        .select(
            "book",
            "currency",
            "position_date",
            "pnl_change",
            "price_effect",
            "fx_effect",
            trading_effect.cast(CENTS).alias("trading_effect"),
            "unvalued_positions",
        )
    )


def monthly_pnl_rollup(month_end_pnl: DataFrame, books: DataFrame) -> DataFrame:
    """Roll up cumulative and monthly PnL by trader, book, desk and currency.

    `month_end_pnl` is the PnL fact on each month's last trading day.
    """
    columns = list(_ROLLUP_LEVELS.values())
    trader_pnl = (
        month_end_pnl.groupBy(
            F.trunc("position_date", "month").alias("month"),
            "currency",
            "book",
            "trader",
        )
        .agg(F.sum(zero_if_null("pnl")).alias("pnl"))
        .join(books, "book", "left")
    )
    grouping_sets = [["month", *columns[: depth + 1]] for depth in range(len(columns))]
    level = F.lit(list(reversed(_ROLLUP_LEVELS)))[F.bit_count(F.grouping_id())]
    monthly_window = Window.partitionBy("level", *columns).orderBy("month")
    month_pnl = F.col("pnl_to_date") - zero_if_null(
        F.lag("pnl_to_date").over(monthly_window)
    )
    return (
        trader_pnl.groupingSets(grouping_sets, "month", *columns)
        .agg(level.alias("level"), F.sum("pnl").alias("pnl_to_date"))
        .select("level", "month", *columns, "pnl_to_date", month_pnl.alias("month_pnl"))
    )


def pnl_revisions(
    previous_report: DataFrame, current_report: DataFrame, books: DataFrame
) -> DataFrame:
    """Return the book-days whose PnL differs between two snapshots of the finance report."""
    join_key = ["book", "currency", "position_date"]
    previous_pnl = previous_report.select(*join_key, F.col("pnl").alias("pnl_then"))
    current_pnl = current_report.select(*join_key, F.col("pnl").alias("pnl_now"))
    revision = (zero_if_null("pnl_now") - zero_if_null("pnl_then")).cast(CENTS)
    return (
        previous_pnl.join(current_pnl, join_key, "full")
        .where(~F.col("pnl_then").eqNullSafe(F.col("pnl_now")))
        .join(books, "book", "left")
        .select(
            "book",
            "desk_name",
            "currency",
            "position_date",
            "pnl_then",
            "pnl_now",
            revision.alias("revision"),
        )
    )


def restatement_pnl_impact(
    net_trades: DataFrame,
    closes_before: DataFrame,
    closes_after: DataFrame,
    daily_rates: DataFrame,
    start: date,
) -> DataFrame:
    """Return the position-days whose PnL differs between two price snapshots, with both closes.

    Each snapshot has its own calendar, which determines the trades included in its running totals.
    Positions are then expanded to daily rows once, over the dates common to both calendars. Spans
    with identical totals that fall outside the restated period are pruned before the expansion.
    """
    days_before = Days.of(closes_before, "trade_date", start)
    days_after = Days.of(closes_after, "trade_date", start)
    days = days_before.shared_with(days_after)
    totals = with_running_totals(net_trades, days_before, "_before")
    totals = with_running_totals(totals, days_after, "_after")

    fill_window = Window.partitionBy("instrument").orderBy("trade_date")
    close_columns = ("close_before", "close_after")
    before, after = (
        closes.toDF("instrument", "trade_date", name)
        for closes, name in zip((closes_before, closes_after), close_columns)
    )
    filled_closes = before.join(
        after, ["instrument", "trade_date"], "full"
    ).withColumns(
        {
            name: F.last(name, ignorenulls=True).over(fill_window)
            for name in close_columns
        }
    )
    close_spans = materialize(
        days.spans(filled_closes, ["instrument"], "trade_date"), **COMPACT_WRITE_OPTIONS
    )
    marks = days.unfold(close_spans, "calendar_date").drop("trade_date")

    inputs_before, inputs_after = (
        [name + suffix for name in ("shares_held", "cumulative_cash", "close")]
        for suffix in ("_before", "_after")
    )
    spans = _filter_restatement_candidates(
        days.spans(totals, POSITION_KEY, "trade_date"), close_spans
    )
    df = with_marks(spans, days, marks, daily_rates)
    df = df.where(F.struct(*inputs_before) != F.struct(*inputs_after))
    df = mark_to_market(
        mark_to_market(df, *inputs_before, suffix="_before"),
        *inputs_after,
        suffix="_after",
    )
    pnl_before = F.col("pnl_before")
    pnl_after = F.col("pnl_after")
    pnl_change = (pnl_after - pnl_before).alias("pnl_change")
    return df.where(~pnl_before.eqNullSafe(pnl_after)).select(
        *POSITION_KEY,
        "position_date",
        *close_columns,
        pnl_before,
        pnl_after,
        pnl_change,
    )


def _filter_restatement_candidates(
    spans: DataFrame, close_spans: DataFrame
) -> DataFrame:
    """Keep spans whose totals differ or that overlap their instrument's restated period."""

    def differs(name: str) -> Column:
        return ~F.col(f"{name}_before").eqNullSafe(F.col(f"{name}_after"))

    restated_periods = (
        close_spans.where(differs("close"))
        .groupBy("instrument")
        .agg(F.min("_from").alias("_begins"), F.max("_until").alias("_ends"))
    )
    overlaps = (F.col("_from") < F.col("_ends")) & (F.col("_until") > F.col("_begins"))
    return (
        join_salted(
            spans,
            prepare_salted_lookup(restated_periods),
            "instrument",
            over="trade_date",
        )
        .where(overlaps | differs("shares_held") | differs("cumulative_cash"))
        .drop("_begins", "_ends")
    )


def trade_pnl_trace(
    winning_versions: DataFrame,
    closes: DataFrame,
    daily_rates: DataFrame,
    trading_days: Days,
) -> DataFrame:
    """Return each live trade's contribution to its position's latest PnL, with source lineage.

    `winning_versions` has the authoritative row for each trade. The contribution is the trade's
    shares at the last trading day's local price plus its cash flow, or null if that price is missing.
    """
    live = winning_versions.where(is_live()).select(
        *_LINEAGE_COLUMNS, *live_trade_columns()
    )
    flagged = trading_days.flag(
        live.where(all_not_null(*POSITION_KEY)), "trade_date", "counts"
    )
    last_closes = closes.groupBy(F.col("ticker").alias("instrument")).agg(
        F.max_by("close_price", "trade_date").alias("close_price_usd")
    )
    last_rates = daily_rates.where(F.col("trade_date") == trading_days.last_day)
    inputs = {
        "shares": zero_if_null("signed_quantity").cast(SHARES),
        "cash": zero_if_null("cash_flow"),
    }
    priced_trades = (
        join_salted(
            flagged.where("counts"),
            prepare_salted_lookup(last_closes),
            "instrument",
            "trade_id",
        )
        .join(
            broadcast_daily(last_rates.select("currency", "fx_rate")),
            "currency",
            "left",
        )
        .withColumns({**inputs, "usd_fx_rate": usd_rate()})
    )
    return mark_to_market(priced_trades, "shares", "cash").select(
        *_LINEAGE_COLUMNS,
        "trade_id",
        "current_version",
        *POSITION_KEY,
        "trade_date",
        "signed_quantity",
        "cash_flow",
        F.col("pnl").alias("pnl_contribution"),
    )
