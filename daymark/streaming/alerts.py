"""Run data quality checks on incoming trades to catch issues before they block the daily build."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daymark.models.graph import Models
from daymark.models.trades import typed_trades
from daymark.operators.days import Days
from daymark.quality.trades import (
    with_book_flags,
    with_calendar_flag,
    with_instrument_flag,
)
from daymark.sources.storage import materialize
from daymark.streaming.runtime import Sink, append_once

ALERTS = ("unknown_book", "wrong_currency", "unknown_instrument", "off_calendar")


def trade_alerts(
    trades: DataFrame, books: DataFrame, tickers: DataFrame, trading_days: Days
) -> DataFrame:
    """Return one row for each alert triggered by each NEW or AMEND trade record."""
    new_or_amended = trades.where(F.col("status").isin("NEW", "AMEND"))
    flagged = with_calendar_flag(
        with_instrument_flag(with_book_flags(new_or_amended, books), tickers),
        trading_days,
    )
    triggered_alerts = F.array(*(F.when(F.col(alert), alert) for alert in ALERTS))
    alerts = flagged.withColumn("alert", F.explode(triggered_alerts)).dropna(
        subset="alert"
    )
    return alerts.select(
        "_source_file", "_source_row_number", "alert", "trade_id", "version"
    )


def stream_trade_alerts(
    raw_trades: DataFrame, sink: Sink, models: Models
) -> StreamingQuery:
    """Append to `trade_alerts`, using a snapshot of the books and market data taken at startup."""
    books = materialize(models.books)
    tickers = materialize(models.daily_measures.select("ticker").distinct())
    trading_days = models.materialized("trading_calendar").trading_days
    table = sink.warehouse.table("trade_alerts")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_once(
            table, trade_alerts(batch_df, books, tickers, trading_days), batch_id
        )

    return sink.start("trade_alerts", typed_trades(raw_trades), write_batch)
