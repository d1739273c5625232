"""End-to-end tests of warehouse operations through the CLI."""

from pathlib import Path

import pytest

from daymark.cli import main
from tests.datasets import (
    clean_inputs,
    trade,
    trade_file,
    values,
    write_inputs,
    write_table,
)


@pytest.fixture
def landing(tmp_path) -> Path:
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "trades_1.csv").write_text(trade_file(*clean_inputs()["raw_trades"]))
    return landing_dir


@pytest.fixture
def daymark(warehouse, landing, tmp_path):
    """Return a CLI runner that inserts the test paths after --warehouse, --data and --landing."""
    data_dir = write_inputs(tmp_path / "inputs", **clean_inputs())
    paths = {
        "--warehouse": [warehouse.path],
        "--data": [data_dir],
        "--landing": [str(landing)],
    }

    def run_cli(command: str, *extra_args: object) -> int:
        args = [
            arg for token in command.split() for arg in (token, *paths.get(token, []))
        ]
        return main([*args, *map(str, extra_args)])

    return run_cli


def test_dry_run_and_loader_reject_invalid_file(daymark, warehouse, landing):
    assert daymark("check-files --warehouse --landing") == 0
    (landing / "trades_2.csv").write_text("trade_id,version\n")
    assert daymark("check-files --warehouse --landing") == 1
    assert daymark("load --warehouse --landing") == 1
    assert warehouse.names() == []


def test_recovery_workflow_after_quality_gate_failure(
    daymark, warehouse, landing, capsys
):
    (landing / "trades_2.csv").write_text(trade_file(trade("T9", quantity="lots")))
    assert (
        daymark("daily-run --warehouse --data --landing --run-time 2025-01-09 --gated")
        == 1
    )
    assert not warehouse.has("treasury_cash")
    assert daymark("freshness --warehouse --data --at 2025-01-10") == 0
    assert daymark("freshness --warehouse --data --at 2025-01-20") == 1
    assert daymark("query invalid_trade_values --warehouse --data") == 0
    assert (
        "|trades_2.csv|1|quantity|T9|lots|malformed|"
        in capsys.readouterr().out.replace(" ", "")
    )

    assert daymark("purge --warehouse --malformed --keep-out") == 0
    assert daymark("recover --warehouse --landing") == 0
    assert daymark("build --warehouse --data --from trade_versions") == 0
    assert warehouse.table("prices_daily").current_number() == 1
    assert daymark("check --warehouse --data") == 0
    assert daymark("violations orphan_trades --warehouse --data") == 0
    statement = "SELECT min(cash_balance), (SELECT count(*) FROM staged_prices) FROM treasury_cash"
    assert daymark("sql --warehouse", statement) == 0
    assert "|-9000.00|10|" in capsys.readouterr().out.replace(" ", "")

    assert daymark("status --warehouse") == 0
    assert "|trades_current|3|110.000000|" in capsys.readouterr().out.replace(" ", "")

    assert daymark("update-positions --warehouse --data") == 0
    assert daymark("restore --warehouse daily_positions") == 0
    assert daymark("restore --warehouse no_such_table") == 1
    assert daymark("compact --warehouse load_runs") == 0
    assert daymark("expired --warehouse --keep 1") == 0
    assert "/daily_positions/data/" in capsys.readouterr().out


def test_queries_and_streams_run_by_name(daymark, spark, warehouse, tmp_path):
    assert daymark("query trades_current --data --output", tmp_path / "result") == 0
    write_table(
        tmp_path / "arrivals" / "1.parquet", "raw_trades", clean_inputs()["raw_trades"]
    )
    assert (
        daymark("stream trades --warehouse --data --source", tmp_path / "arrivals") == 0
    )
    assert values(warehouse.read("live_trades")) == values(
        spark.read.parquet(f"{tmp_path}/result")
    )
