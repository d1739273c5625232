import pytest

from daymark.cli import main
from daymark.models.graph import MODEL_NAMES, Models, with_dependents
from daymark.plans import queries
from daymark.plans.build import FAILED, PUBLISHED, SKIPPED, build
from daymark.quality.expectations import get_expectations
from daymark.quality.summary import get_check_dependencies
from daymark.settings import Settings
from daymark.sources.warehouse import Warehouse
from daymark.sql_definitions import sql_definition
from tests.comparison import assert_same_rows, run_duckdb_sql
from tests.datasets import clean_inputs, price, trade, values, write_inputs


def models_with_status(status: str, build_result) -> set[str]:
    return {
        name
        for name, outcome in build_result.outcomes.items()
        if outcome.status == status
    }


@pytest.fixture
def gated(spark, warehouse, tmp_path_factory):
    """Return a function that runs a quality-gated build on the clean inputs plus extra rows."""

    def run_build(**extra_rows: list[dict]):
        tables = {
            name: rows + extra_rows.get(name, [])
            for name, rows in clean_inputs().items()
        }
        data_dir = write_inputs(tmp_path_factory.mktemp("inputs"), **tables)
        return build(Models(spark, data_dir), warehouse, gated=True)

    return run_build


def test_models_have_expectations_and_are_ordered_after_check_dependencies():
    assert set(get_expectations(Settings())) == set(MODEL_NAMES)
    for index, name in enumerate(MODEL_NAMES):
        assert get_check_dependencies(name) <= set(MODEL_NAMES[:index])


def test_build_overwrites_models_to_match_sql_definitions(
    spark, warehouse, awkward_dir
):
    warehouse.table("position_pnl").replace(spark.range(3))
    build(Models(spark, awkward_dir), warehouse)
    for name in MODEL_NAMES:
        assert_same_rows(
            warehouse.read(name), run_duckdb_sql(sql_definition(name), awkward_dir)
        )


def test_failed_model_keeps_last_good_version_and_skips_dependents(warehouse, gated):
    clean_build = gated()
    assert not clean_build.failed and models_with_status(PUBLISHED, clean_build) == set(
        MODEL_NAMES
    )
    assert {check.status for check in clean_build.checks} == {"pass", "warn"}
    report = values(warehouse.read("finance_book_pnl"))

    oversold = gated(raw_trades=[trade("T9", day=7, side="SELL", quantity=1000)])
    assert oversold.failed and models_with_status(FAILED, oversold) == {
        "daily_positions"
    }
    assert models_with_status(SKIPPED, oversold) == set(with_dependents("position_pnl"))
    assert warehouse.table("daily_positions").current_number() == 1
    assert warehouse.table("trades_current").current_number() == 2
    assert values(warehouse.read("finance_book_pnl")) == report
    errors_df = warehouse.read("check_summary").where("status = 'error'")
    assert values(errors_df) == [
        ("rule_checks", "daily_positions", "error", 2, "error")
    ]


def test_staging_models_persist_after_source_is_overwritten_with_invalid_data(
    spark, warehouse, tmp_path, capsys
):
    tables = clean_inputs()
    build(Models(spark, write_inputs(tmp_path, **tables)), warehouse, gated=True)
    tables["price_feed"] = [*tables["price_feed"], price(2, 1)]
    assert build(
        Models(spark, write_inputs(tmp_path, **tables)), warehouse, gated=True
    ).failed

    reopened = Warehouse(spark, warehouse.path)
    assert all(reopened.read(name).count() for name in MODEL_NAMES)
    assert reopened.read("staged_prices").count() == 10
    assert (
        main(
            ["sql", "--warehouse", warehouse.path, "SELECT count(*) FROM staged_prices"]
        )
        == 0
    )
    assert "|10|" in capsys.readouterr().out.replace(" ", "")


def test_check_depending_on_skipped_model_does_not_run(warehouse, gated):
    result = gated(
        price_feed=[price(2, 1)], raw_trades=[trade("T9", day=4, book="Nowhere")]
    )
    assert models_with_status(FAILED, result) == {"staged_prices"}
    assert "trades_current" in models_with_status(PUBLISHED, result)
    assert not warehouse.has("staged_prices") and not warehouse.has("prices_daily")


def test_check_depending_on_failed_model_reads_unpublished_rows(gated):
    result = gated(
        price_feed=[price(4, 104)], raw_trades=[trade("T8", day=4), trade("T9", day=5)]
    )
    assert models_with_status(FAILED, result) == {"trading_calendar", "trades_current"}
    assert [
        c.failures for c in result.checks if c.check_name == "trades_off_calendar"
    ] == [1]


def test_gated_build_reports_status_and_published_row_counts(spark, tmp_path):
    tables = clean_inputs()
    tables["price_feed"] = [*tables["price_feed"], price(8, 1)]
    report_df = queries.gated_build(spark, write_inputs(tmp_path, **tables))
    assert report_df.count() == 2 * len(MODEL_NAMES)
    assert values(report_df.where("model IN ('staged_prices', 'treasury_cash')")) == [
        (1, "staged_prices", PUBLISHED, 8),
        (1, "treasury_cash", PUBLISHED, 7),
        (2, "staged_prices", FAILED, 8),
        (2, "treasury_cash", SKIPPED, 7),
    ]


@pytest.mark.parametrize("inputs", ["sample_dir", "empty_dir"])
def test_full_refresh_reports_row_and_null_counts(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    tables = {
        name: run_duckdb_sql(sql_definition(name), data_dir) for name in MODEL_NAMES
    }
    assert values(queries.full_refresh(spark, data_dir)) == sorted(
        (name, table.num_rows, sum(column.null_count for column in table.columns))
        for name, table in tables.items()
    )
