"""Test the models on small inputs with hand-calculated expected results."""

from decimal import Decimal

import pytest

from daymark.models.graph import MODEL_NAMES, UPSTREAM, Models, with_dependents
from daymark.settings import Settings
from tests.comparison import assert_same_rows
from tests.datasets import (
    book,
    evening_timestamp,
    jan,
    make_models,
    price,
    rate,
    trade,
    values,
)

THREE_DAY_PRICES = [price(2, 100), price(3, 101), price(6, 103)]


def test_replayed_version_is_deduplicated_keeping_first_loaded(spark):
    original = trade(
        "T1", "1", "new", instrument=" acme", side="buy", price="100.5", currency="gbp"
    )
    resent = trade(
        "T1",
        "01",
        quantity=99,
        _source_file="a_resend.csv",
        _loaded_at=evening_timestamp(3),
    )
    versions_df = make_models(spark, raw_trades=[resent, original]).trade_versions
    columns = (
        "status",
        "instrument",
        "side",
        "quantity",
        "price",
        "currency",
        "times_loaded",
    )
    assert values(versions_df, *columns) == [
        ("NEW", "ACME", "BUY", 10, Decimal("100.5"), "GBP", 2)
    ]


def test_current_trades_use_highest_version(spark):
    raw_trades = [
        trade("amended", 2, "AMEND", quantity=200, price=10),
        trade("amended", 1, quantity=2000, price=10, _loaded_at=evening_timestamp(9)),
        trade("amended", None, "CANCEL"),
        trade("cancelled", quantity=25, price=50),
        trade("cancelled", 2, "CANCEL"),
        trade("sold", side="SELL", quantity=5, price=20),
        trade("revived", 2, "CANCEL"),
        trade("revived", 10, "AMEND", price=None),
        trade("no status", 1, None),
    ]
    trades_df = make_models(spark, raw_trades=raw_trades).trades_current
    assert values(
        trades_df, "trade_id", "current_version", "signed_quantity", "cash_flow"
    ) == [
        ("amended", 2, 200, -2000),
        ("revived", 10, 10, None),
        ("sold", 1, -5, 100),
    ]


def test_pivot_ignores_adjusted_prices_and_keeps_days_without_close(spark):
    feed = [
        price(2, 100),
        price(2, 99.5),
        price(2, float("nan")),
        price(2, 5000, variable="nasdaq_volume"),
        price(2, 400, variable="post-market_close_adjusted"),
        price(6, 9.5, "THIN", "nasdaq_volume"),
        price(0, 98),
    ]
    prices_df = make_models(spark, price_feed=feed).prices_daily
    assert values(prices_df, "ticker", "close_price", "volume") == [
        ("ACME", 100, 5000),
        ("THIN", None, 10),
    ]


def test_calendar_ends_on_latest_close_date(spark):
    feed = [
        price(2, 1),
        price(2, 1, "BOLT"),
        price(4, 1),
        price(6, 1, variable="nasdaq_volume"),
    ]
    calendar_df = make_models(spark, price_feed=feed).trading_calendar
    assert values(calendar_df.drop("calendar_year", "calendar_month")) == [
        (jan(1), "Wed", False, False, 0),
        (jan(2), "Thu", False, True, 2),
        (jan(3), "Fri", False, False, 0),
        (jan(4), "Sat", True, True, 1),
    ]


def test_closes_are_forward_filled_for_traded_instruments_only(spark):
    feed = [price(1, 7, "BOLT"), price(2, 100), price(3, 400, "BOLT"), price(6, 103)]
    filled_df = make_models(
        spark, raw_trades=[trade("T1")], price_feed=feed
    ).prices_filled
    assert values(filled_df) == [
        ("ACME", jan(1), False, None, None, None),
        ("ACME", jan(2), True, 100, jan(2), 0),
        ("ACME", jan(3), False, 100, jan(2), 1),
        ("ACME", jan(6), True, 103, jan(6), 0),
    ]


def collect_positions(spark, *raw_trades: dict) -> list[tuple]:
    positions_df = make_models(
        spark, raw_trades=raw_trades, price_feed=THREE_DAY_PRICES
    ).daily_positions
    return values(positions_df.drop("book", "trader", "instrument", "currency"))


def test_position_is_held_on_trading_days_without_trades(spark):
    sell_trade = trade("T2", day=6, side="SELL", quantity=40, price=110)
    assert collect_positions(spark, trade("T1", quantity=100), sell_trade) == [
        (jan(2), "BUY", 100, -10000, 100),
        (jan(3), "HOLD", 0, 0, 100),
        (jan(6), "SELL", -40, 4400, 60),
    ]


def test_offsetting_trades_produce_mixed_day_with_net_cash_flow(spark):
    buy_trade = trade("T2", day=3, quantity=50, price=102)
    sell_trade = trade("T3", day=3, side="SELL", quantity=50, price=104)
    positions = collect_positions(
        spark, trade("T1", quantity=100), buy_trade, sell_trade
    )
    assert positions[1] == (jan(3), "MIXED", 0, 100, 100)


def test_off_calendar_trade_opens_position_with_zero_shares_and_cash(spark):
    positions = collect_positions(
        spark, trade("weekend", day=4), trade("too new", day=7)
    )
    assert positions == [(jan(6), "HOLD", 0, 0, 0)]


def test_positions_are_marked_at_asof_fx_rate(spark):
    pnl_df = make_models(
        spark,
        raw_trades=[
            trade("T1", price=90),
            trade("T2", day=3, book="Delta", currency="USD", quantity=1),
            trade("T3", day=3, book="Gamma", currency="JPY", quantity=1),
        ],
        price_feed=[price(2, 100), price(3, 110.01)],
        fx_feed=[rate(2, 0.9), rate(6, 0.95), rate(3, 0.8, "GBP"), rate(3, 150, "JPY")],
    ).position_pnl
    columns = ("usd_fx_rate", "close_price", "market_value", "cumulative_cash", "pnl")
    assert values(pnl_df, "book", *columns) == [
        ("Alpha", Decimal("0.9"), 90, 900, -900, 0),
        (
            "Alpha",
            Decimal("0.9"),
            Decimal("99.009"),
            Decimal("990.09"),
            -900,
            Decimal("90.09"),
        ),
        ("Delta", 1, Decimal("110.01"), Decimal("110.01"), -100, Decimal("10.01")),
        ("Gamma", None, None, None, -100, None),
    ]


def test_pnl_is_rounded_after_cash_is_added(spark):
    pnl_df = make_models(
        spark,
        raw_trades=[trade("T1", quantity=1, price=2)],
        price_feed=[price(2, 1)],
        fx_feed=[rate(2, 1.0000005)],
    ).position_pnl
    assert values(pnl_df, "market_value", "pnl") == [
        (Decimal("1.000001"), Decimal("-1.000000"))
    ]


def test_largest_possible_trade_is_valued_exactly(spark):
    quantity = 10**18 - 1
    pnl_df = make_models(
        spark,
        raw_trades=[trade("T1", quantity=quantity, price=10**12 - 1)],
        price_feed=[price(2, 2000)],
        fx_feed=[rate(2, 0.5)],
    ).position_pnl
    assert values(pnl_df, "pnl") == [(quantity * (1000 - (10**12 - 1)),)]


def test_reports_round_after_aggregation(spark):
    models = make_models(
        spark,
        raw_trades=[
            trade("T1", quantity=1, price="0.004", currency="USD"),
            trade("T2", quantity=1, price="0.004", currency="USD", trader="Bo", day=3),
        ],
        price_feed=[price(2, 0.008), price(3, 0.008)],
        fx_feed=[],
        books=[book()],
    )
    cent = Decimal("0.01")
    assert values(models.treasury_cash) == [
        ("USD", jan(2), 0, 0),
        ("USD", jan(3), 0, -cent),
    ]
    assert values(
        models.finance_book_pnl, "position_date", "desk_name", "pnl", "daily_pnl"
    ) == [
        (jan(2), "North desk", 0, None),
        (jan(3), "North desk", cent, 0),
    ]


def test_risk_shares_cover_open_positions_and_handle_zero_net_exposure(spark):
    usd_fields = {"currency": "USD", "day": 6}
    raw_trades = [
        trade("T1", quantity=1, **usd_fields),
        trade("T2", quantity=2, trader="Bo", **usd_fields),
        trade("T3", quantity=0, trader="Cy", **usd_fields),
        trade("T4", book="Flat", **usd_fields),
        trade("T5", book="Flat", trader="Bo", side="SELL", **usd_fields),
    ]
    risk_df = make_models(
        spark, raw_trades=raw_trades, price_feed=THREE_DAY_PRICES, fx_feed=[]
    ).risk_exposure
    assert values(risk_df, "book", "trader", "share_of_book") == [
        ("Alpha", "Ada", Decimal("0.3333")),
        ("Alpha", "Bo", Decimal("0.6667")),
        ("Flat", "Ada", 0),
        ("Flat", "Bo", 0),
    ]


def test_each_report_currency_adds_rate_and_price_columns(spark):
    history_df = make_models(
        spark,
        Settings(start_date=jan(3), report_currencies=("JPY",)),
        price_feed=THREE_DAY_PRICES,
        fx_feed=[rate(-8, 140, "JPY"), rate(5, 150, "JPY"), rate(5, 149, "JPY")],
    ).stock_history
    assert history_df.columns[-4:] == [
        "close_price_usd",
        "usd_jpy_rate",
        "close_price_jpy",
        "volume",
    ]
    assert values(history_df, "trade_date", "close_price_jpy") == [
        (jan(3), None),
        (jan(6), 15450),
    ]


def test_materializing_upstream_models_does_not_change_results(spark, awkward_dir):
    models = Models(spark, awkward_dir)
    materialized_models = models.materialized(
        "trade_versions", "prices_daily", "trading_calendar", "prices_filled"
    )
    assert_same_rows(materialized_models.position_pnl, models.position_pnl)


def test_books_can_be_read_from_csv(spark, tmp_path):
    lines = [
        "book,desk_name,base_currency",
        'Alpha,"Blocks, ""specials""",EUR',
        "Beta,,GBP",
    ]
    (tmp_path / "books.csv").write_text("\n".join(lines))
    assert values(Models(spark, str(tmp_path)).book_dimension) == [
        ("Alpha", 'Blocks, "specials"', "EUR"),
        ("Beta", None, "GBP"),
    ]


def test_models_are_listed_in_topological_order():
    for index, name in enumerate(MODEL_NAMES):
        assert set(UPSTREAM[name]) <= set(MODEL_NAMES[:index])
    assert with_dependents("book_dimension") == ("book_dimension", "finance_book_pnl")


def test_unknown_names_and_invalid_settings_are_rejected(spark):
    with pytest.raises(ValueError, match="price_fed"):
        Models(spark, "unused", price_fed=spark.range(1))
    with pytest.raises(ValueError, match="report_currencies"):
        Settings(report_currencies=("EUR", "EUR"))
