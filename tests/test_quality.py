"""Edge cases for the data quality checks. Full-table results are compared with SQL elsewhere."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from daymark.analytics.cross_rates import fx_cross_rates
from daymark.analytics.trade_history import trade_version_history
from daymark.models.graph import Models
from daymark.operators.frames import create_small_dataframe
from daymark.quality import loads, market, reconciliations, restatements, trades
from daymark.quality.freshness import source_freshness
from daymark.quality.summary import CheckResult, blocks
from daymark.sql_definitions import sql_definition
from tests.comparison import assert_same_rows, run_duckdb_sql
from tests.datasets import (
    evening_timestamp,
    make_input_df,
    jan,
    make_models,
    price,
    rate,
    trade,
    values,
)


def test_replays_conflict_when_only_null_position_differs(spark):
    raw_trades = [
        *(trade("same", _source_file=name) for name in "ab"),
        trade("moved", book=None, trader="X", _source_file="b"),
        trade("moved", book="X", trader=None, _source_file="a"),
        trade("other text", "1", quantity=1),
        trade("other text", "01", quantity=2),
    ]
    conflicts_df = trades.replay_conflicts(
        make_input_df(spark, "raw_trades", raw_trades)
    )
    assert values(conflicts_df) == [("moved", "1", 2, ["a", "b"])]


def test_duplicate_files_require_same_rows_in_same_order(spark):
    files = {"b": "xy", "a": "xy", "late": "xy", "swapped": "yx", "longer": "xyz"}
    raw_trades = [
        trade(
            trade_id,
            _source_file=name,
            _source_row_number=row_number,
            _loaded_at=evening_timestamp(len(name)),
        )
        for name, ids in files.items()
        for row_number, trade_id in enumerate(ids, start=1)
    ]
    duplicates_df = loads.resent_files(make_input_df(spark, "raw_trades", raw_trades))
    assert values(duplicates_df) == [("b", "a", 2), ("late", "a", 2)]


def test_duplicate_files_are_detected_despite_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(loads, "row_hash", lambda *columns: F.lit(0))
    files = {"a": "x", "b": "y", "c": "y", "d": "x", "e": "z"}
    raw_trades = [
        trade(trade_id, _source_file=name, _source_row_number=1)
        for name, trade_id in files.items()
    ]
    duplicates_df = loads.resent_files(make_input_df(spark, "raw_trades", raw_trades))
    assert values(duplicates_df) == [("c", "b", 1), ("d", "a", 1)]


def test_version_order_is_preserved_across_blocks_of_skewed_key(
    spark, awkward_dir, any_grouping
):
    versions_df = Models(spark, awkward_dir).trade_versions
    for check in (trades.version_sequence_breaks, trade_version_history):
        assert_same_rows(
            check(versions_df),
            run_duckdb_sql(sql_definition(check.__name__), awkward_dir),
        )


def test_price_change_of_exactly_forty_percent_is_not_flagged(spark):
    closes = [0.15, 0.21, 0.126, 0.176401, 0, 0]
    feed = [price(day, close) for day, close in enumerate(closes, start=1)]
    models = make_models(spark, raw_trades=[trade("T1")], price_feed=feed)
    jumps_df = market.price_jumps(models.prices_filled)
    assert values(jumps_df, "calendar_date") == [(jan(4),), (jan(5),), (jan(6),)]


def test_adjustment_events_include_stock_splits_but_not_price_crashes(spark):
    closes = [(400, 100), (100, 100), (20, 20), (0.15, 0.21)]
    feed = [
        row
        for day, (close, adjusted) in enumerate(closes, start=1)
        for row in (
            price(day, close),
            price(day, adjusted, variable="post-market_close_adjusted"),
        )
    ]
    events_df = market.adjustment_events(
        make_input_df(spark, "price_feed", feed), jan(1)
    )
    assert values(events_df) == [("ACME", jan(2), jan(1), 100, 400, 4)]


def test_restatements_are_checked_only_within_stored_date_range(spark):
    stored = [price(1, 1), price(2, 2), price(3, 3), price(7, 7)]
    source = [
        price(1, 9),
        price(2, 9),
        price(4, 4),
        price(5, None),
        price(7, 7),
        price(8, 8),
    ]
    price_dfs = [
        make_models(spark, price_feed=feed).prices_daily for feed in (stored, source)
    ]
    restatements_df = restatements.price_restatements(*price_dfs, check_days=5)
    assert values(restatements_df, "age_days", "difference") == [
        (3, "missing_in_table"),
        (4, "missing_in_source"),
        (5, "value_changed"),
    ]


def test_treasury_reconciliation_flags_missing_weekend_cash(spark):
    raw_trades = [
        trade("T1"),
        trade("T2", day=4),
        trade("T3", currency="GBP"),
        trade("T4", day=9),
    ]
    models = make_models(
        spark, raw_trades=raw_trades, price_feed=[price(2, 1), price(6, 1)]
    )
    reconciled_df = reconciliations.treasury_reconciliation(
        models.trades_current, models.treasury_cash, models.trading_days
    )
    assert values(reconciled_df) == [
        ("EUR", -2000, -1000, True),
        ("GBP", -1000, -1000, False),
    ]


def test_finance_reconciliation_has_two_cent_tolerance(spark):
    def make_report_df(column: str, *amounts: str):
        rows = [
            ("EUR", jan(day), Decimal(amount))
            for day, amount in enumerate(amounts, start=1)
        ]
        return create_small_dataframe(
            spark, rows, f"currency string, position_date date, {column} dec(38,2)"
        )

    reconciled_df = reconciliations.finance_reconciliation(
        make_report_df("cumulative_cash", "5.02", "5.03", "1"),
        make_report_df("cash_balance", "5", "5"),
    )
    assert values(reconciled_df.where("is_break"), "position_date") == [
        (jan(2),),
        (jan(3),),
    ]


def test_freshness_thresholds_must_be_exceeded_and_failed_loads_are_ignored(spark):
    runs = [
        {"status": "SUCCEEDED", "finished_at": evening_timestamp(1)},
        {"status": "FAILED", "finished_at": evening_timestamp(3)},
    ]
    inputs = make_models(spark, price_feed=[price(1, 1)], fx_feed=[], load_runs=runs)
    check_times = [
        evening_timestamp(1) + timedelta(hours=hours) for hours in (26, 26.5, 74, 74.5)
    ]
    freshness_df = source_freshness(
        inputs.price_feed, inputs.fx_feed, inputs.load_runs, check_times
    )
    assert values(
        freshness_df.where("source = 'load_runs'"), "age_hours", "status"
    ) == [
        (26, "pass"),
        (26.5, "warn"),
        (74, "warn"),
        (74.5, "error"),
    ]
    never_loaded_df = freshness_df.where("source = 'fx_feed'")
    assert set(values(never_loaded_df, "age_hours", "status")) == {(None, "error")}


def test_cross_rates_use_shortest_route_and_break_ties_alphabetically(spark):
    quotes = [
        ("USD", "GBP", 2),
        ("USD", "EUR", 4),
        ("EUR", "USD", 9),
        ("GBP", "SEK", 3),
    ]
    quotes += [("SEK", "EUR", 0.5), ("SEK", "ISK", 10), ("XAU", "XAG", 80)]
    feed = [rate(2, value, quote, base) for base, quote, value in quotes]
    feed.append(rate(3, 1, "ISK", "SEK"))
    assert values(
        fx_cross_rates(make_input_df(spark, "fx_feed", feed)), "route", "usd_rate"
    ) == [
        (["USD", "EUR"], 4),
        (["USD", "EUR", "SEK"], 8),
        (["USD", "EUR", "SEK", "ISK"], 80),
        (["USD", "GBP"], 2),
    ]


def test_warnings_never_block():
    assert not blocks(
        [CheckResult("a", "m", "warn", 9), CheckResult("b", "m", "error", 0)]
    )
    assert blocks([CheckResult("b", "m", "error", 1)])
