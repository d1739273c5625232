from datetime import timedelta
from pathlib import Path

import pytest

from daymark.models.graph import Models
from daymark.plans import daily
from daymark.plans.build import build
from daymark.plans.daily import StaleSourcesError, run_daily
from daymark.plans.purge import purge_malformed_deliveries
from daymark.plans.queries import MARKET_TABLES
from daymark.plans.status import control_totals
from daymark.sources.tables import Table
from tests.comparison import assert_same_rows
from tests.datasets import (
    clean_inputs,
    evening_timestamp,
    price,
    trade,
    trade_file,
    values,
    write_inputs,
)

RUN_TIME = evening_timestamp(9)


@pytest.fixture
def folders(spark, warehouse, tmp_path) -> tuple[str, str]:
    """Build the previous day's market tables and return the input and landing directories."""
    tables = clean_inputs()
    tables["price_feed_prior"].append(price(6, 999))
    data_dir = write_inputs(tmp_path / "inputs", **tables)
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "trades_1.csv").write_text(
        trade_file(*tables["raw_trades"])
    )
    build(Models(spark, data_dir).on_prior_feed(), warehouse, only=MARKET_TABLES)
    return data_dir, str(tmp_path / "landing")


def test_rerun_recovers_from_partial_failure(spark, warehouse, folders, monkeypatch):
    original_publish = Table.publish

    def fail_on_stock_history(table, version):
        if table.path.endswith("stock_history"):
            raise ConnectionError("the cluster went away")
        original_publish(table, version)

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(Table, "publish", fail_on_stock_history)
        run_daily(warehouse, *folders, RUN_TIME)
    run = run_daily(warehouse, *folders, RUN_TIME)

    expected_models = Models(spark, folders[0])
    for name in ("finance_book_pnl", "risk_exposure", "treasury_cash", "stock_history"):
        assert_same_rows(warehouse.read(name), expected_models[name])
    assert run.load.rows == 0 and warehouse.read("load_runs").count() == 2
    depth_df = warehouse.read("restatement_depth").drop("measured_at")
    assert values(depth_df) == [("value_changed", "0-5 days", 1, 1, 1)]
    assert warehouse.read("check_summary").count() == len(run.checks)
    assert "error" not in {check.status for check in run.checks}


def test_stale_sources_abort_run_before_rebuild(warehouse, folders):
    with pytest.raises(StaleSourcesError, match="fx_feed, price_feed"):
        run_daily(warehouse, *folders, RUN_TIME + timedelta(days=150))
    assert warehouse.table("prices_daily").current_number() == 1
    assert warehouse.has("raw_trades") and not warehouse.has("finance_book_pnl")


def test_restatement_metric_failure_does_not_fail_run(warehouse, folders, monkeypatch):
    monkeypatch.setattr(daily, "restatement_depth", lambda df: df.select("nonsense"))
    run = run_daily(warehouse, *folders, RUN_TIME, full_refresh=True, gated=True)
    assert not run.build.failed
    assert warehouse.has("finance_book_pnl") and not warehouse.has("restatement_depth")


def test_rerun_does_not_record_duplicate_restatements(spark, warehouse, tmp_path):
    feeds = {
        "price_feed_prior": [price(2, 10), price(58, 1)],
        "price_feed": [price(2, 11)],
    }
    feeds["price_feed"].append(price(58, 2))
    data_dir = write_inputs(tmp_path / "inputs", **(clean_inputs() | feeds))
    build(Models(spark, data_dir).on_prior_feed(), warehouse, only=MARKET_TABLES)
    for minutes in (0, 30):
        run_daily(
            warehouse,
            data_dir,
            data_dir,
            evening_timestamp(59) + timedelta(minutes=minutes),
        )
        assert values(warehouse.read("restatement_depth").drop("measured_at")) == [
            ("value_changed", "0-5 days", 1, 1, 0),
            ("value_changed", "over 30 days", 1, 1, 56),
        ]


def test_malformed_file_blocks_publishing_until_purged(warehouse, folders):
    def run_day(day: int) -> bool:
        return not run_daily(
            warehouse, *folders, evening_timestamp(day), gated=True
        ).build.failed

    def get_trade_totals() -> list[tuple]:
        return values(
            control_totals(warehouse, "EUR").where("model = 'trades_current'")
        )

    assert run_day(9) and get_trade_totals() == [("trades_current", 3, 110)]
    report = values(warehouse.read("finance_book_pnl"))

    bad_file = Path(folders[1], "trades_2.csv")
    bad_text = trade_file(trade("T9", quantity="5x"))
    bad_file.write_text(bad_text)
    assert not run_day(10) and get_trade_totals() == [("trades_current", 3, 110)]
    assert values(warehouse.read("finance_book_pnl")) == report

    purge_malformed_deliveries(warehouse, keep_out=True)
    Path(folders[1], "trades_2_fixed.csv").write_text(
        trade_file(trade("T9", quantity=5))
    )
    assert run_day(11) and get_trade_totals() == [("trades_current", 4, 115)]
    assert bad_file.read_text() == bad_text
