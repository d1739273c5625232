"""After any incremental update, the stored tables must match a full rebuild."""

import pytest
from pyspark.sql import functions as F

from daymark.models.graph import Models
from daymark.plans.position_updates import POSITION_BUCKETS, update_positions
from daymark.sources.tables import Table, partition_of
from tests.comparison import assert_same_rows
from tests.datasets import evening_timestamp, jan, make_models, price, trade
from tests.storage import unreadable

INITIAL_ROWS = [
    trade("steady", trader="Steady"),
    trade("moves", day=34),
    trade("vanishes", day=34, trader="Gone"),
    trade("stays cancelled", 2, "CANCEL", day=34),
    trade("dated ahead", day=63, trader="Early", _loaded_at=evening_timestamp(34)),
]
INCREMENTAL_ROWS = [
    row | {"_loaded_at": evening_timestamp(63)}
    for row in (
        trade("moves", 2, "AMEND", day=35, book="Beta"),
        trade("vanishes", 2, "CANCEL"),
        trade("stays cancelled", 1),
        trade("steady", trader="Steady", quantity=99),
        trade("back-dated", day=34, trader="Late"),
    )
]


def make_models_for_days(spark, raw_trades: list[dict], *days: int) -> Models:
    return make_models(
        spark, raw_trades=raw_trades, price_feed=[price(day, 1) for day in days]
    )


def load(warehouse, models: Models) -> None:
    """Sync the raw table with `models`: append new rows, or overwrite if any were removed."""
    table = warehouse.table("raw_trades")
    if table.exists() and table.read().exceptAll(models.raw_trades).isEmpty():
        table.append(models.raw_trades.exceptAll(table.read()))
    else:
        table.replace(models.raw_trades)


def update_and_compare(warehouse, models: Models) -> None:
    load(warehouse, models)
    update_positions(warehouse, models.trading_days)
    for name in ("trades_current", "daily_positions"):
        assert_same_rows(warehouse.read(name), models[name])


def run_interrupted_update(
    warehouse, models: Models, monkeypatch, failing_table: str
) -> None:
    original_publish = Table.publish

    def publish_or_fail(table, version):
        if table.path.endswith(failing_table):
            raise ConnectionError("the cluster went away")
        original_publish(table, version)

    load(warehouse, models)
    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(Table, "publish", publish_or_fail)
        update_positions(warehouse, models.trading_days)


@pytest.mark.parametrize("stop_before", ["daily_positions", "trades_current"])
def test_incremental_update_recovers_after_failure(
    spark, warehouse, monkeypatch, stop_before
):
    update_and_compare(warehouse, make_models_for_days(spark, INITIAL_ROWS, 2, 34, 35))
    january_folder = warehouse.table("daily_positions").version().folders[0]
    updated_models = make_models_for_days(
        spark, INITIAL_ROWS + INCREMENTAL_ROWS, 2, 34, 35, 62, 63
    )
    run_interrupted_update(warehouse, updated_models, monkeypatch, stop_before)
    for _ in range(2):
        update_and_compare(warehouse, updated_models)
        assert january_folder in warehouse.table("daily_positions").version().folders


def test_trade_cancelled_after_failed_update_leaves_no_stale_rows(
    spark, warehouse, monkeypatch
):
    update_and_compare(warehouse, make_models_for_days(spark, INITIAL_ROWS, 2, 34))
    booked = [
        *INITIAL_ROWS,
        trade("brief", trader="Brief", _loaded_at=evening_timestamp(40)),
    ]
    run_interrupted_update(
        warehouse,
        make_models_for_days(spark, booked, 2, 34),
        monkeypatch,
        "trades_current",
    )
    cancelled = [*booked, trade("brief", 2, "CANCEL", _loaded_at=evening_timestamp(41))]
    update_and_compare(warehouse, make_models_for_days(spark, cancelled, 2, 34))


def test_single_amendment_skips_old_raw_rows_and_rewrites_one_bucket(spark, warehouse):
    rows = [trade(f"T{n}", day=(2, 34)[n % 2], trader=f"Trader {n}") for n in range(20)]
    update_and_compare(warehouse, make_models_for_days(spark, rows, 2, 34))
    names = ("raw_trades", "trades_current", "daily_positions")
    old_folders = {name: set(warehouse.table(name).version().folders) for name in names}

    amendment = trade(
        "T0",
        2,
        "AMEND",
        trader="Trader 0",
        quantity=7,
        _loaded_at=evening_timestamp(40),
    )
    amended_models = make_models_for_days(spark, [*rows, amendment], 2, 34)
    load(warehouse, amended_models)
    with unreadable(old_folders["raw_trades"]):
        update_positions(warehouse, amended_models.trading_days)
    replaced = {
        name: old_folders[name] - set(warehouse.table(name).version().folders)
        for name in names
    }
    assert len(replaced["trades_current"]) == 1 < len(old_folders["trades_current"])
    assert (
        len(
            {
                partition_of(folder) % POSITION_BUCKETS
                for folder in replaced["daily_positions"]
            }
        )
        == 1
    )
    assert_same_rows(warehouse.read("daily_positions"), amended_models.daily_positions)


def test_trade_dated_centuries_ago_backfills_from_first_trading_day(spark, warehouse):
    update_and_compare(warehouse, make_models_for_days(spark, INITIAL_ROWS, 2, 34))
    mistyped = trade("mistyped", day=40, trader="Typo", trade_date="0025-02-03")
    update_and_compare(
        warehouse, make_models_for_days(spark, [*INITIAL_ROWS, mistyped], 2, 34)
    )


def test_changed_history_triggers_full_rebuild(spark, warehouse):
    update_and_compare(warehouse, make_models_for_days(spark, INITIAL_ROWS, 2, 35))
    update_and_compare(warehouse, make_models_for_days(spark, INITIAL_ROWS, 2, 34, 35))
    update_and_compare(
        warehouse, make_models_for_days(spark, INITIAL_ROWS[1:], 2, 34, 35)
    )


def test_successive_updates_match_rebuild_on_edge_case_data(
    spark, warehouse, awkward_dir
):
    models = Models(spark, awkward_dir)
    for day in (20, 95, 300):
        days_df = models.trading_days.where(F.col("day") < jan(day))
        update_and_compare(
            warehouse,
            models.as_loaded_by(evening_timestamp(day)).using(trading_days=days_df),
        )
