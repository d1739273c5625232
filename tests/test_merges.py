import pytest

from daymark.plans.build import build
from daymark.plans.queries import MARKET_TABLES
from daymark.settings import Settings
from daymark.sources.tables import ColumnsChangedError
from tests.datasets import jan, make_models, price, rate, values

SHORT_LOOKBACK = Settings(lookback_days=3)


@pytest.fixture
def merge(spark, warehouse):
    def run(*feed: dict, settings: Settings = SHORT_LOOKBACK) -> None:
        models = make_models(spark, settings, price_feed=feed, fx_feed=[rate(1, 0.5)])
        build(models, warehouse, only=MARKET_TABLES, incremental=True)

    return run


def test_merge_upserts_only_lookback_window_without_deleting_rows(warehouse, merge):
    merge(
        price(6, 100), price(7, 101), price(8, 102), price(10, 105), price(10, 1, None)
    )
    restated = [
        price(6, 999),
        price(7, 101.5),
        price(10, 106),
        price(10, 2, None),
        price(13, 107),
    ]
    for _ in range(2):
        merge(*restated)
        assert values(
            warehouse.read("prices_daily"), "ticker", "trade_date", "close_price"
        ) == [
            (None, jan(10), 2),
            ("ACME", jan(6), 100),
            ("ACME", jan(7), 101.5),
            ("ACME", jan(8), 102),
            ("ACME", jan(10), 106),
            ("ACME", jan(13), 107),
        ]


def test_retracted_close_is_deleted_from_history_even_if_partition_becomes_empty(
    warehouse, merge
):
    merge(price(2, 10), price(59, 20), price(62, 30))
    january_partition = warehouse.table("stock_history").version().folders[0]
    merge(price(2, 11), price(59, 5, variable="nasdaq_volume"), price(62, 32))

    history = warehouse.table("stock_history")
    assert values(history.read(), "trade_date", "close_price_eur") == [
        (jan(2), 5),
        (jan(62), 16),
    ]
    assert january_partition in history.version().folders


def test_merge_backfills_empty_table(warehouse, merge):
    merge()
    merge(price(2, 10), price(90, 20))
    assert values(warehouse.read("stock_history"), "close_price_usd") == [(10,), (20,)]


def test_new_report_currency_raises_schema_mismatch_without_committing(
    warehouse, merge
):
    merge(price(2, 10))
    with pytest.raises(ColumnsChangedError, match="full refresh"):
        merge(price(2, 12), settings=Settings(report_currencies=("EUR", "GBP", "CHF")))
    assert warehouse.table("stock_history").current_number() == 1


def test_new_dates_get_fx_rates_when_stored_calendar_is_stale(spark, warehouse, merge):
    build(
        make_models(spark, price_feed=[price(2, 10)]),
        warehouse,
        only=["trading_calendar"],
    )
    merge(price(2, 10), price(3, 20))
    assert values(warehouse.read("stock_history"), "close_price_eur") == [(5,), (10,)]


def test_gated_merge_is_not_published_when_checks_fail(spark, warehouse):
    def run_gated_merge(feed: list[dict], rates: list[dict]):
        models = make_models(spark, SHORT_LOOKBACK, price_feed=feed, fx_feed=rates)
        return build(
            models, warehouse, only=MARKET_TABLES, incremental=True, gated=True
        )

    rates = [rate(1, 0.5), rate(1, 0.4, "GBP")]
    prices = [price(2, 10), price(3, 20)]
    assert not run_gated_merge(prices[:1], rates).failed
    assert run_gated_merge(prices, rates[:1]).failed
    assert values(warehouse.read("stock_history"), "close_price_gbp") == [(4,)]
    assert not run_gated_merge(prices, rates).failed
    assert values(warehouse.read("stock_history"), "close_price_gbp") == [(4,), (8,)]
