"""Test analysis queries and checks on small synthetic datasets against hand-calculated results.

2, 3, 6, 7, 8 and 9 January 2025 are weekdays, and day 34 is 3 February.
"""

import math
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from daymark.cli import QUERIES
from daymark.models.graph import Models
from tests.datasets import (
    book,
    evening_timestamp,
    make_input_df,
    jan,
    make_models,
    price,
    rate,
    trade,
    values,
)

PARITY_RATES = [rate(1, 1.0)]
MAX_SHARES = 999_999_999_999_999_999


@pytest.fixture
def rows_of(spark):
    """Run a query on the given tables, defaulting to one book and a EUR/USD rate of 1."""

    def run_query(
        query_name: str, columns: str = "", **tables: list[dict]
    ) -> list[tuple]:
        models = make_models(
            spark, **{"fx_feed": PARITY_RATES, "books": [book()], **tables}
        )
        return values(QUERIES[query_name](spark, models), *columns.split())

    return run_query


def test_max_position_is_valued_and_attributed_without_overflow(rows_of):
    tables = {
        "raw_trades": [
            trade("T1", quantity=MAX_SHARES, price=1),
            trade("T2", trader="Bo", quantity=1, price=1),
        ],
        "price_feed": [price(2, 1e9), price(3, 1e9 + 2000)],
    }
    assert rows_of("finance_book_pnl", "market_value pnl", **tables) == [
        (10**27, 10**27 - 10**18),
        (10**27 + 2 * 10**21, 10**27 + 2 * 10**21 - 10**18),
    ]
    assert rows_of("pnl_attribution", **tables)[1][3:] == (
        2 * 10**21,
        2 * 10**21,
        0,
        0,
        0,
    )


def test_large_prices_use_shortest_decimal_representation(rows_of):
    feed = [price(2, 2e23), price(3, 2.82879384806159e17)]
    expected = [(282_879_384_806_159_000,), (2 * 10**23,)]
    assert rows_of("staged_prices", "value", price_feed=feed) == expected
    assert rows_of("prices_daily", "close_price", price_feed=feed) == expected


def test_preserves_security_attributes_inserted_after_query_planning(spark, tmp_path):
    initial_rows = [
        price(2, 1),
        price(2, 2, asset_class="Bonds", primary_exchange_name="Zed Board"),
    ]
    make_input_df(spark, "price_feed", initial_rows).write.saveAsTable(
        "feed", path=str(tmp_path / "feed")
    )
    daily_df = Models(spark, "unused", price_feed=spark.table("feed")).prices_daily
    make_input_df(
        spark, "price_feed", [price(2, 3, "NEW", asset_class="Units")]
    ).write.insertInto("feed")
    assert values(
        daily_df, "ticker", "asset_class", "primary_exchange_name", "close_price"
    ) == [
        ("ACME", "Shares", "Zed Board", 2),
        ("NEW", "Units", "Main Board", 3),
    ]


def test_preserves_security_attributes_with_invalid_utf8(spark):
    invalid_utf8 = F.unhex(F.lit("FF")).cast("string")
    feed_df = make_input_df(spark, "price_feed", [price(2, 1)]).withColumn(
        "asset_class", invalid_utf8
    )
    daily_df = Models(spark, "unused", price_feed=feed_df).prices_daily
    assert values(daily_df.select(F.hex("asset_class"))) == [("FF",)]


@pytest.mark.parametrize("close", [10.0, 3e14, 7e25])
def test_adjustment_at_threshold_is_not_flagged_at_any_price(rows_of, close):
    factors = {2: "0.5", 3: "0.7", 6: "0.42", 7: "0.588001", 8: "0.001"}
    feed = [price(day, close) for day in factors]
    for day, factor in factors.items():
        adjusted_close = float(Decimal(repr(close)) * Decimal(factor))
        feed.append(price(day, adjusted_close, variable="post-market_close_adjusted"))
    assert rows_of("adjustment_events", "trade_date", price_feed=feed) == [
        (jan(7),),
        (jan(8),),
    ]


def test_pnl_attribution(rows_of):
    rows = rows_of(
        "pnl_attribution",
        raw_trades=[
            trade("T1", quantity=10, price=85),
            trade("T2", day=6, side="SELL", quantity=4, price=90),
            trade("T3", day=3, instrument="LATE"),
        ],
        price_feed=[price(2, 100), price(3, 110), price(6, 110), price(6, 50, "LATE")],
        fx_feed=[rate(2, 0.9), rate(3, 0.8)],
    )
    # 3 January: price effect = 10 shares * $10 * 0.9; FX effect = 10 shares * $110 * -0.1.
    # LATE has no price on its first day, so neither that day nor the next can be attributed.
    assert [row[2:] for row in rows] == [
        (jan(2), 50, 0, 0, 50, 0),
        (jan(3), -20, 90, -110, 0, 1),
        (jan(6), 8, 0, 0, 8, 1),
    ]


def test_trade_pnl_trace(rows_of):
    rows = rows_of(
        "trade_pnl_trace",
        "trade_id _source_file pnl_contribution",
        raw_trades=[
            trade("T1", quantity=99),
            trade(
                "T1",
                2,
                "AMEND",
                price=85,
                _source_file="fix.csv",
                _loaded_at=evening_timestamp(3),
            ),
            trade(
                "T1",
                2,
                "AMEND",
                price=1,
                _source_file="replay.csv",
                _loaded_at=evening_timestamp(4),
            ),
            trade("T2", day=3, side="SELL", price=90, _source_file="sold_out.csv"),
            trade("T3", instrument="NONE", _source_file="unpriced.csv"),
            trade("T4", quantity="lots", _source_file="malformed.csv"),
            trade("T5", day=4),
        ],
        price_feed=[price(2, 100), price(3, 110), price(6, 1, "BOLT")],
        fx_feed=[rate(2, 0.9), rate(6, 0.8)],
    )
    assert rows == [
        ("T1", "fix.csv", 30),
        ("T2", "sold_out.csv", 20),
        ("T3", "unpriced.csv", None),
        ("T4", "malformed.csv", 0),
    ]


def test_historical_var(rows_of):
    # Twenty returns: -20%, -10%, one gain and 17 flat days, on a position worth 1,000.
    feed = [
        price(day, close)
        for day, close in enumerate([100, 80, 72] + [100] * 18, start=2)
    ]
    (row,) = rows_of("historical_var", raw_trades=[trade("T1")], price_feed=feed)
    assert row == ("Alpha", "EUR", 20, pytest.approx(100), pytest.approx(150))
    assert rows_of("historical_var", raw_trades=[trade("T1")], price_feed=feed[:1]) == [
        ("Alpha", "EUR", 0, None, None)
    ]


def test_monthly_pnl_rollup(rows_of):
    rows = rows_of(
        "monthly_pnl_rollup",
        "month level desk_name book trader pnl_to_date month_pnl",
        raw_trades=[
            trade("T1"),
            trade("T2", trader="Bo", instrument="NONE"),
            trade("T3", day=34, book="Unknown", quantity=1),
        ],
        price_feed=[price(2, 999), price(31, 102), price(34, 107)],
    )
    assert [row[1:] for row in rows if row[0] == jan(32)] == [
        ("book", None, "Unknown", None, 7, 7),
        ("book", "North desk", "Alpha", None, 70, 50),
        ("currency", None, None, None, 77, 57),
        ("desk", None, None, None, 7, 7),
        ("desk", "North desk", None, None, 70, 50),
        ("trader", None, "Unknown", "Ada", 7, 7),
        ("trader", "North desk", "Alpha", "Ada", 70, 50),
        ("trader", "North desk", "Alpha", "Bo", 0, 0),
    ]
    assert (jan(1), "currency", None, None, None, 20, 20) in rows and len(rows) == 13


def test_pnl_revisions(rows_of):
    late_arrival = {"_loaded_at": evening_timestamp(100)}
    rows = rows_of(
        "pnl_revisions",
        "book desk_name position_date pnl_then pnl_now revision",
        raw_trades=[
            trade("T1"),
            trade("T1", 2, "AMEND", quantity=30, **late_arrival),
            trade("T2", day=3, book="Unknown", quantity=1, **late_arrival),
        ],
        price_feed=[price(2, 100), price(3, 105), price(91, 120)],
    )
    assert rows == [
        ("Alpha", "North desk", jan(3), 50, 150, 100),
        ("Unknown", None, jan(3), None, 5, 5),
    ]


def test_restatement_pnl_impact(rows_of):
    rows = rows_of(
        "restatement_pnl_impact",
        "instrument position_date close_before close_after pnl_before pnl_after pnl_change",
        raw_trades=[
            trade("T1"),
            trade("T2", day=6, quantity=5),
            trade("T3", instrument="BOLT"),
        ],
        price_feed_prior=[price(2, 100), price(3, 101), price(7, 110)],
        price_feed=[
            price(2, 100),
            price(3, 103),
            price(6, 1),
            price(7, 110),
            price(7, 99, "BOLT"),
        ],
    )
    # Only the current feed covers 6 January, so that day's trade is excluded from the prior P&L.
    assert rows == [
        ("ACME", jan(3), 101, 103, 10, 30, 20),
        ("ACME", jan(7), 110, 110, 100, 150, 50),
        ("BOLT", jan(7), None, 99, None, -10, None),
    ]


def test_top_exposures(rows_of):
    holdings = {"Gus": 1, "Flo": 2, "Ed": 3, "Di": 3, "Cy": 5, "Bo": 15}
    trades = [
        trade(trader, trader=trader, quantity=qty) for trader, qty in holdings.items()
    ]
    trades += [
        trade("short", side="SELL", quantity=9),
        trade("unpriced", instrument="NONE"),
    ]
    columns = "exposure_rank trader market_value share_of_book"
    assert rows_of(
        "top_exposures", columns, raw_trades=trades, price_feed=[price(2, 10)]
    ) == [
        (1, "Bo", 150, Decimal("0.75")),
        (2, "Ada", -90, Decimal("-0.45")),
        (3, "Cy", 50, Decimal("0.25")),
        (4, "Di", 30, Decimal("0.15")),
        (5, "Ed", 30, Decimal("0.15")),
    ]


def test_instrument_exposure(rows_of):
    trades = [
        trade("T1"),
        trade("T2", book="Beta", side="SELL", quantity=4),
        trade("T3", day=3, book="Beta", quantity=4),
    ]
    volumes = [
        price(2, 56, variable="nasdaq_volume"),
        price(3, 0, variable="nasdaq_volume"),
    ]
    feed = [price(2, 5), price(3, 1, "BOLT"), *volumes]
    assert rows_of("instrument_exposure", raw_trades=trades, price_feed=feed) == [
        ("ACME", jan(2), 2, 6, 14, 30, 0.25),
        ("ACME", jan(3), 1, 10, 10, 50, None),
    ]


def test_stale_valuations(rows_of):
    trades = [trade("T1", quantity=1), trade("T2", quantity=1, trader="Bo")]
    trades += [trade("T3", currency="JPY"), trade("T4", instrument="NONE")]
    feed = [price(2, 1.004), price(7, 1, "BOLT"), price(8, 1, "BOLT")]
    assert rows_of("stale_valuations", raw_trades=trades, price_feed=feed) == [
        ("ACME", "EUR", jan(8), jan(2), 6, 2, 1, Decimal("2.01")),
        ("ACME", "JPY", jan(8), jan(2), 6, 1, 1, None),
    ]


def test_rolling_volatility(rows_of):
    # Returns alternate between +100% and -50%, each deviating from the mean by 0.75.
    feed = [price(2 * n + 2, (50, 100)[n % 2]) for n in range(21)] + [
        price(3, 0),
        price(5, -1),
    ]
    rows = rows_of(
        "rolling_volatility", "trade_date daily_return volatility_20", price_feed=feed
    )
    assert rows[:3] == [(jan(2), None, None), (jan(4), 1.0, None), (jan(6), -0.5, None)]
    assert [row[2] for row in rows[19:]] == [
        None,
        pytest.approx(0.75 * math.sqrt(20 / 19)),
    ]


def test_trade_cash_in_usd(rows_of):
    trades = [
        trade("before any rate", day=1),
        trade("dollars", currency="USD"),
        trade("no date", trade_date=None),
        trade("weekend", day=4),
        trade("year 9999", trade_date="9999-12-31"),
        trade("zero rate", currency="GBP", day=30),
    ]
    rates = [rate(2, 0.2), rate(2, 0.3), rate(6, 0.8), rate(2, 0.0, "GBP")]
    columns = "trade_id rate_date usd_fx_rate cash_flow_usd"
    assert rows_of("trade_cash_in_usd", columns, raw_trades=trades, fx_feed=rates) == [
        ("before any rate", None, None, None),
        ("dollars", None, 1, -1000),
        ("no date", None, None, None),
        ("weekend", jan(2), Decimal("0.3"), Decimal("-3333.33")),
        ("year 9999", jan(6), Decimal("0.8"), -1250),
        ("zero rate", jan(2), 0, None),
    ]


def test_trade_price_vs_close(rows_of):
    rows = rows_of(
        "trade_price_vs_close",
        "trade_id price_date close_price_usd price_ratio",
        raw_trades=[trade("T1"), trade("T2", day=5), trade("T3", day=60)],
        price_feed=[price(3, 20), price(4, None), price(6, 0)],
        fx_feed=[rate(1, 0.5)],
    )
    assert rows == [
        ("T1", None, None, None),
        ("T2", jan(3), 20, 10.0),
        ("T3", jan(6), 0, None),
    ]


def test_trades_as_known(rows_of):
    cutoff_ts = evening_timestamp(91).replace(hour=7)
    late_arrival = {"_loaded_at": evening_timestamp(91)}
    trades = [
        *(
            trade(trade_id, _loaded_at=cutoff_ts)
            for trade_id in ("amended", "cancelled", None)
        ),
        trade("amended", 2, "AMEND", quantity=99, **late_arrival),
        trade("cancelled", 2, "CANCEL", **late_arrival),
        trade("back-dated", **late_arrival),
    ]
    assert rows_of(
        "trades_as_known", "trade_id quantity later_change", raw_trades=trades
    ) == [
        (None, 10, "unchanged"),
        ("amended", 10, "amended"),
        ("cancelled", 10, "removed"),
    ]


def test_booking_quality(rows_of):
    trades = [
        trade("T1", booked_at="2025-01-02T23:30:00-01:00"),
        *(trade("T1", version, "AMEND", book="Beta") for version in (2, 3)),
        trade("T1", 4, "CANCEL"),
        trade("T2"),
        trade("T3", day=34, book=None, booked_at=None),
        trade("no first version", 2, "AMEND"),
    ]
    assert rows_of("booking_quality", raw_trades=trades) == [
        (None, jan(32), 1, 0, None, 0, 0),
        ("Alpha", jan(1), 2, 1, 1, 1, 1),
    ]


def test_trade_version_history(rows_of):
    trades = [
        trade("T1", 5, "CANCEL", day=3, price=None, booked_at=None),
        trade("T1", 3, "AMEND", day=3, price=None, side=" buy "),
        trade("T1"),
        trade("T1", None),
    ]
    booked_at = datetime(2025, 1, 2, 15)
    amended_at = datetime(2025, 1, 3, 15)
    assert rows_of("trade_version_history", raw_trades=trades) == [
        ("T1", 1, "NEW", booked_at, amended_at, False, []),
        ("T1", 3, "AMEND", amended_at, None, False, ["price", "trade_date"]),
        ("T1", 5, "CANCEL", None, None, True, []),
    ]


def test_version_sequence_breaks(rows_of):
    trades = [
        *(trade("gap", *event) for event in [(1, "NEW"), (4, None), (7, "AMEND")]),
        *(trade("revived", *event) for event in [(None, "AMEND"), (2, "CANCEL")]),
        *(trade("swapped", *event) for event in [(1, "CANCEL"), (2, "NEW")]),
    ]
    assert rows_of("version_sequence_breaks", raw_trades=trades) == [
        ("revived", None, "AMEND", "CANCEL"),
        ("swapped", 1, "CANCEL", None),
        ("swapped", 2, "NEW", "CANCEL"),
    ]


def test_price_gaps(rows_of):
    feed = [price(day, 1, "BOLT") for day in (3, 6, 7, 8)]
    feed += [price(2, 1), price(6, None), price(7, 1), price(3, None, "NEVER")]
    assert rows_of("price_gaps", price_feed=feed) == [
        ("ACME", jan(3), jan(6), 2, jan(2), False),
        ("ACME", jan(8), jan(8), 1, jan(7), True),
    ]


def test_market_data_monitor(rows_of):
    feed = [price(2, 1), price(2, 1, None), price(2, None, "BOLT")]
    feed += [price(day, 5, "CORE", "nasdaq_volume") for day in (2, 6)]
    assert rows_of("market_data_monitor", price_feed=feed) == [
        (jan(2), 4, 2, 1, 0.5, None, False),
        (jan(6), 1, 1, 1, 1.0, -3, True),
    ]


def test_security_dimension(rows_of):
    updated_attrs = {"asset_class": None, "primary_exchange_name": "Annex"}
    feed = [
        price(-5, 1),
        price(2, 1),
        price(6, None, **updated_attrs),
        price(3, 1, None),
    ]
    assert rows_of("security_dimension", price_feed=feed) == [
        (None, "Shares", "Main Board", jan(3), jan(3)),
        ("ACME", None, "Annex", jan(2), jan(6)),
    ]


def test_short_position_spells(rows_of):
    position_deltas = {2: -5, 3: -3, 7: 8, 8: -1}
    trades = [
        trade(
            f"T{day}", day=day, side="BUY" if delta > 0 else "SELL", quantity=abs(delta)
        )
        for day, delta in position_deltas.items()
    ]
    feed = [price(day, 1) for day in (2, 3, 6, 7, 8, 9)]
    rows = rows_of("short_position_spells", raw_trades=trades, price_feed=feed)
    assert [row[4:] for row in rows] == [
        (jan(2), jan(6), 3, -8, False),
        (jan(8), jan(9), 2, -1, True),
    ]


def test_lookback_coverage(rows_of):
    restated_keys = [
        (9, "ACME"),
        (10, "ACME"),
        (98, "ACME"),
        (98, "BOLT"),
        (100, "ACME"),
    ]
    rows = rows_of(
        "lookback_coverage",
        price_feed_prior=[price(day, 1, ticker) for day, ticker in restated_keys],
        price_feed=[price(day, 2, ticker) for day, ticker in restated_keys],
    )
    assert rows == [
        ("value_changed", 0, 1, 0.25),
        ("value_changed", 2, 3, 0.75),
        ("value_changed", 90, 4, 1.0),
    ]
