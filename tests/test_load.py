import uuid

import pytest

from daymark.operators.frames import create_small_dataframe
from daymark.plans import recovery
from daymark.plans.load import FilesRefusedError, register_existing_tables, load_files
from daymark.plans.purge import purge_deliveries, purge_malformed_deliveries
from daymark.plans.recovery import recover_bad_deliveries
from daymark.quality.loads import load_audit, resent_files
from daymark.sources.landing import LandingFolder
from daymark.sources.tables import Table
from tests.datasets import trade, trade_file, values, write_inputs
from tests.storage import unreadable


@pytest.fixture
def land_and_load(spark, warehouse, tmp_path):
    """Return a helper that writes trades_<name>.csv landing files and runs the loader."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run(approve=None, **file_contents: str):
        for name, content in file_contents.items():
            (landing_dir / f"trades_{name}.csv").write_text(content)
        return load_files(LandingFolder(spark, landing_dir), warehouse, approve=approve)

    return run


def collect_load_runs(warehouse) -> list[tuple]:
    runs_df = warehouse.read("load_runs").orderBy("started_at")
    return runs_df.select(
        "status", "files_found", "files_loaded", "rows_loaded"
    ).collect()


def fail(run):
    raise RuntimeError("x" * 5000)


def test_each_file_loads_once_and_every_run_is_logged(warehouse, land_and_load):
    content = trade_file(trade("T1"), trade("T2"))
    land_and_load()
    first_load = land_and_load(
        a=content, b=trade_file(trade("T3")), header=trade_file()
    )
    land_and_load()
    land_and_load(a_resend=content)

    raw_trades_df = warehouse.read("raw_trades")
    assert uuid.UUID(first_load.run_id)
    assert first_load.new_files == {
        "trades_a.csv": 2,
        "trades_b.csv": 1,
        "trades_header.csv": 0,
    }
    assert collect_load_runs(warehouse) == [
        ("SUCCEEDED", 0, 0, 0),
        ("SUCCEEDED", 3, 3, 3),
        ("SUCCEEDED", 3, 0, 0),
        ("SUCCEEDED", 4, 1, 2),
    ]
    assert (
        values(load_audit(raw_trades_df, warehouse.read("load_runs")), "verdict")
        == [("ok",)] * 4
    )
    assert values(resent_files(raw_trades_df)) == [
        ("trades_a_resend.csv", "trades_a.csv", 2)
    ]


def test_malformed_file_aborts_entire_load(warehouse, land_and_load):
    malformed_csv = trade_file(trade("T2"), trade("T3", trader="Ørn, B."))
    with pytest.raises(
        FilesRefusedError, match="trades_b.csv: bad_row, line 3 has 13 fields"
    ):
        land_and_load(a=trade_file(trade("T1")), b=malformed_csv)
    assert warehouse.names() == []


def test_failed_run_is_logged_and_commits_no_rows(warehouse, land_and_load):
    land_and_load(a=trade_file(trade("T1")))
    with pytest.raises(RuntimeError):
        land_and_load(fail, b=trade_file(trade("T2")), header=trade_file())
    assert values(warehouse.read("raw_trades"), "trade_id") == [("T1",)]

    land_and_load()
    assert values(warehouse.read("raw_trades"), "trade_id") == [("T1",), ("T2",)]
    assert collect_load_runs(warehouse)[1:] == [
        ("FAILED", 3, 0, 0),
        ("SUCCEEDED", 3, 2, 1),
    ]
    assert values(warehouse.read("load_runs"), "error_message")[-1] == ("x" * 4000,)


def test_logging_error_does_not_mask_load_error(warehouse, land_and_load, monkeypatch):
    def fail_append(*args, **kwargs):
        raise OSError("the log is unwritable")

    monkeypatch.setattr(Table, "append", fail_append)
    with pytest.raises(RuntimeError, match="xxx"):
        land_and_load(fail, a=trade_file(trade("T1")))
    with pytest.raises(OSError, match="unwritable"):
        land_and_load()
    monkeypatch.undo()
    assert land_and_load().rows == 0
    assert warehouse.read("raw_trades").count() == 1


def test_purged_file_can_be_reloaded(spark, warehouse, land_and_load):
    land_and_load(a=trade_file(trade("T1")))
    original_folders = warehouse.table("raw_trades").version().folders
    land_and_load(b=trade_file(trade("T2"), trade("T3", quantity="lots")))

    raw_table = warehouse.table("raw_trades")
    report_df = purge_malformed_deliveries(warehouse).drop("_load_run_id")
    assert values(report_df) == [("trades_a.csv", 1, 0, 1), ("trades_b.csv", 2, 1, 0)]
    assert raw_table.version().folders[:1] == original_folders
    purged_version = raw_table.version()
    purge_malformed_deliveries(warehouse)
    assert raw_table.version() == purged_version

    land_and_load(b=trade_file(trade("T2"), trade("T3")))
    assert values(raw_table.read(), "quantity") == [("10",)] * 3


def test_registered_table_is_updated_without_modifying_source_files(
    spark, warehouse, land_and_load, tmp_path
):
    existing_trades = [
        trade("T1", _source_file="trades_a.csv"),
        trade("T2", _source_file="trades_z.csv"),
    ]
    data_dir = write_inputs(tmp_path / "inputs", raw_trades=existing_trades)
    register_existing_tables(warehouse, data_dir, "raw_trades", "load_runs")
    land_and_load(a=trade_file(trade("ignored")), b=trade_file(trade("T3")))
    delivery = [("run-2", "trades_z.csv")]
    schema = "_load_run_id string, _source_file string"
    purge_deliveries(warehouse, create_small_dataframe(spark, delivery, schema))

    assert values(warehouse.read("raw_trades"), "trade_id") == [("T1",), ("T3",)]
    assert spark.read.parquet(f"{data_dir}/raw_trades.parquet").count() == 2


def test_load_does_not_scan_existing_rows(warehouse, land_and_load):
    land_and_load(a=trade_file(trade("T1")))
    with unreadable(warehouse.table("raw_trades").version().folders):
        assert land_and_load().new_files == {}
        assert land_and_load(b=trade_file(trade("T2"))).new_files == {"trades_b.csv": 1}


def test_restoring_raw_table_restores_file_history(warehouse, land_and_load):
    land_and_load(a=trade_file(trade("T1")))
    land_and_load(b=trade_file(trade("T2")))
    warehouse.table("raw_trades").restore()
    assert land_and_load().new_files == {"trades_b.csv": 1}


def test_recovery_materializes_source_file_as_only_provenance_column(
    warehouse, land_and_load, tmp_path, monkeypatch
):
    provenance_columns = []

    def capture_provenance_columns(models, names):
        provenance_columns.append(
            [name for name in models.trade_versions.columns if name.startswith("_")]
        )
        return []

    monkeypatch.setattr(recovery, "run_checks", capture_provenance_columns)
    land_and_load(a=trade_file(trade("T1")))
    recover_bad_deliveries(warehouse, tmp_path / "landing")
    assert provenance_columns == [["_source_file"], ["_source_file"]]


def test_recovery_excludes_bad_file_and_loads_corrected_resend(
    warehouse, land_and_load, tmp_path
):
    bad_csv, fixed_csv = (
        trade_file(trade("T2"), trade("T3", quantity=quantity))
        for quantity in ("lots", 5)
    )
    land_and_load(a=trade_file(trade("T1")), b=bad_csv)
    (tmp_path / "landing" / "trades_b_fixed.csv").write_text(fixed_csv)

    assert values(recover_bad_deliveries(warehouse, tmp_path / "landing")) == [
        ("trades_a.csv", 1, 0, 1, 1, 1),
        ("trades_b.csv", 2, 2, 0, 2, 0),
        ("trades_b_fixed.csv", 0, 0, 2, 0, 2),
    ]
    assert (tmp_path / "landing" / "trades_b.csv").read_text() == bad_csv
    assert collect_load_runs(warehouse)[1:] == [
        ("SUCCEEDED", 3, 1, 2),
        ("SUCCEEDED", 3, 0, 0),
    ]
    checks = warehouse.table("check_summary")
    assert ("error",) in values(checks.read(checks.version(1)), "status")
    assert set(values(checks.read(), "status")) == {("pass",)}
