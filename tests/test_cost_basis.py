"""Test FIFO lot matching and average cost against plain Python reference implementations."""

from collections import defaultdict, deque
from datetime import datetime
from fractions import Fraction

import pytest

from daymark.analytics.cost_basis import (
    average_cost_basis,
    fifo_lot_matches,
    realized_pnl_split,
)
from daymark.models.graph import Models
from daymark.models.positions import POSITION_KEY
from tests.datasets import make_models, price, trade, values


@pytest.fixture(scope="module")
def trades(spark, awkward_dir):
    return Models(spark, awkward_dir).materialized("trades_current").trades_current


@pytest.fixture(scope="module")
def positions(trades) -> list[list]:
    """Return valid trades grouped by position, in chronological order."""
    non_null_df = trades.dropna(subset=["trade_id", *POSITION_KEY, "trade_date"])
    rows = non_null_df.where("quantity > 0 AND price > 0").collect()
    rows.sort(
        key=lambda row: (
            row.trade_date,
            row.booked_at_utc or datetime.max,
            row.trade_id,
        )
    )
    trades_by_position = defaultdict(list)
    for row in rows:
        trades_by_position[tuple(row[column] for column in POSITION_KEY)].append(row)
    return list(trades_by_position.values())


def test_fifo_lots_match_reference(trades, positions, any_grouping):
    expected = []
    for position in positions:
        buys = deque([row, row.quantity] for row in position if row.signed_quantity > 0)
        sells = deque(
            [row, row.quantity] for row in position if row.signed_quantity < 0
        )
        while buys and sells:
            buy = buys[0][0]
            sell = sells[0][0]
            shares = min(buys[0][1], sells[0][1])
            gain = shares * (sell.price - buy.price)
            holding_period = sell.trade_date - buy.trade_date
            expected.append(
                (buy.trade_id, sell.trade_id, shares, gain, holding_period.days)
            )
            for lots in (buys, sells):
                lots[0][1] -= shares
                if not lots[0][1]:
                    lots.popleft()
    assert len(expected) > 100
    assert values(fifo_lot_matches(trades).drop(*POSITION_KEY)) == sorted(expected)


def test_average_cost_matches_reference(trades, positions, any_grouping):
    actual_by_trade_id = {
        row.trade_id: row for row in average_cost_basis(trades).collect()
    }
    assert len(actual_by_trade_id) == sum(map(len, positions))
    for position in positions:
        shares, cash, cost, prices = 0, 0, None, []
        for row in position:
            prev_shares = shares
            trade_price = Fraction(row.price)
            shares = shares + int(row.signed_quantity)
            cash = cash + row.cash_flow
            prices.append(float(trade_price))
            if prev_shares * shares <= 0:
                cost = trade_price
            elif abs(shares) > abs(prev_shares):
                cost = (
                    cost * abs(prev_shares) + trade_price * int(row.quantity)
                ) / abs(shares)
            actual = actual_by_trade_id[row.trade_id]
            assert (actual.shares_held, actual.cumulative_cash) == (shares, cash)
            assert actual.average_cost == (
                pytest.approx(float(cost), rel=1e-12) if shares else None
            )
            assert not shares or min(prices) <= actual.average_cost <= max(prices)


def test_position_reversal_resets_average_cost(spark):
    steps = [
        ("BUY", 10, 10),
        ("BUY", 30, 20),
        ("SELL", 20, 99),
        ("SELL", 50, 30),
        ("BUY", 30, 1),
    ]
    raw_trades = [
        trade(f"T{i}", side=side, quantity=quantity, price=trade_price)
        for i, (side, quantity, trade_price) in enumerate(steps)
    ]
    costs_df = average_cost_basis(
        make_models(spark, raw_trades=raw_trades).trades_current
    )
    assert [
        row[1:] for row in values(costs_df, "trade_id", "shares_held", "average_cost")
    ] == [
        (10, 10),
        (40, 17.5),
        (20, 17.5),
        (-30, 30),
        (0, None),
    ]


def test_realized_and_unrealized_sum_to_published_pnl(spark):
    raw_trades = [
        trade("T1", quantity=10, price=10),
        trade("T2", quantity=30, price=20),
        trade("T3", day=3, side="SELL", quantity=20, price=25),
        trade("on a weekend", day=4, price=1),
        trade("T4", trader="Closed", price=10),
        trade("T5", trader="Closed", price=12, side="SELL"),
        trade("T6", trader="Short", price=40, side="SELL"),
        trade("T7", trader="Unpriced"),
        trade("T8", trader="Unpriced", price=None),
    ]
    usd_trades = [row | {"currency": "USD"} for row in raw_trades]
    feed = [price(2, 1), price(3, 1), price(6, 30)]
    models = make_models(spark, raw_trades=usd_trades, price_feed=feed, fx_feed=[])
    latest_pnl_df = models.using(
        report_days=models.trading_days.only_last()
    ).position_pnl
    pnl_split_df = realized_pnl_split(
        latest_pnl_df, models.trades_current, models.trading_days
    )
    assert values(pnl_split_df, "trader", "cost", "realized_pnl", "unrealized_pnl") == [
        ("Ada", 350, 150, 250),
        ("Closed", 0, 20, 0),
        ("Short", -400, 0, 100),
        ("Unpriced", None, None, None),
    ]
