"""Test the physical plan properties that determine scalability on large inputs."""

import re

import pytest

from daymark.cli import QUERIES
from daymark.models.graph import MODEL_NAMES, Models
from daymark.operators.frames import (
    join_salted,
    create_small_dataframe,
    prepare_salted_lookup,
)
from daymark.quality.declared import unique_key_checks
from daymark.plans import position_updates
from daymark.plans.build import build
from daymark.sources.inputs import read_input
from daymark.sources.tables import Table
from tests.datasets import values


@pytest.fixture
def plan_of(set_conf, capsys):
    """Return a helper that captures a DataFrame's physical plan with auto-broadcast disabled."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.maxMetadataStringLength", "2000")

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def models(spark, sample_dir) -> Models:
    return Models(spark, sample_dir)


def shuffle_keys(plan: str) -> list[str]:
    keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    return [re.sub(r"#\d+L?", "", key) for key in keys]


def test_models_avoid_cross_joins_and_python_udfs(models, plan_of):
    for name in MODEL_NAMES:
        assert not re.search(
            "Cartesian|NestedLoop|Python|Arrow", plan_of(models[name])
        ), name


def test_current_trades_use_single_skew_resistant_shuffle(models, plan_of):
    plan = plan_of(models.trades_current)
    assert shuffle_keys(plan) == ["trade_id"]
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_pivot_scans_feed_once_and_sorts_only_aggregated_rows(spark, models, plan_of):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "planning")
    plan = plan_of(models.prices_daily)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("planning") == []
    assert plan.count("FileScan") == 1 and "GreaterThanOrEqual(date,2025-01-01)" in plan
    assert "Sort" not in plan[plan.index("HashAggregate") :]
    assert shuffle_keys(plan_of(models.daily_measures)) == ["ticker, trade_date"]


@pytest.mark.parametrize("name", ["pnl_attribution", "restatement_pnl_impact"])
def test_positions_are_exploded_once_with_no_downstream_window(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    (explode_match,) = re.finditer(r"Generate explode.*book#.*shares_held", plan)
    assert (
        "Window" not in plan[: explode_match.start()]
        and plan.count("raw_trades.parquet") == 1
    )


@pytest.mark.parametrize(
    "name", ["risk_exposure", "risk_share_totals", "top_exposures"]
)
def test_risk_queries_value_positions_once(spark, models, plan_of, name):
    assert plan_of(models.position_pnl).count("raw_trades.parquet") == 1
    plan = plan_of(QUERIES[name](spark, models))
    assert "raw_trades" not in plan and "instrument" not in shuffle_keys(plan)


def test_positions_are_shuffled_only_before_forward_fill(models, plan_of):
    assert shuffle_keys(plan_of(models.daily_positions)) == [
        "book, trader, instrument, currency",
        "book, trader, instrument, currency, trade_date",
        "trade_id",
    ]


def test_fx_conversion_does_not_shuffle_materialized_prices(models, plan_of):
    plan = plan_of(models.materialized("prices_daily").stock_history)
    assert not any("ticker" in keys for keys in shuffle_keys(plan))


def test_finance_report_pushes_down_filters_and_prunes_columns(models, plan_of):
    plan = plan_of(models.finance_book_pnl)
    assert "EqualTo(variable,post-market_close)" in plan
    assert not re.search("booked_at|asset_class|provenance|_load_run_id", plan)


def test_fx_conversion_does_not_shuffle_trades_by_currency(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["trade_cash_in_usd"](spark, sample_dir))
    assert "SortMergeJoin" not in plan and plan.count("raw_trades.parquet") == 1


def test_top_exposures_apply_partial_limit_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["top_exposures"](spark, sample_dir))
    assert re.search(r"WindowGroupLimit \[book.*, 5, Partial", plan)


@pytest.mark.parametrize(
    "name",
    ["finance_book_pnl", "pnl_revisions", "pnl_attribution", "restatement_pnl_impact"],
)
def test_price_join_does_not_shuffle_daily_positions(spark, sample_dir, plan_of, name):
    keys = shuffle_keys(plan_of(QUERIES[name](spark, sample_dir)))
    assert "instrument, _block" in keys and "instrument, position_date" not in keys


def test_trade_partitions_scale_with_input_unless_max_partition_bytes_is_set(
    spark, tmp_path, set_conf
):
    df = spark.range(600_000, numPartitions=4).selectExpr(
        "sha2(string(id), 256) AS trade_id"
    )
    df.write.parquet(str(tmp_path / "raw_trades.parquet"))
    set_conf("spark.sql.files.minPartitionNum", "1")
    set_conf("spark.sql.files.maxPartitionBytes", "128m")
    assert read_input(spark, tmp_path, "raw_trades").rdd.getNumPartitions() == 1
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert read_input(spark, tmp_path, "raw_trades").rdd.getNumPartitions() == 4


def test_warehouse_trades_use_same_partition_sizing_as_inputs(
    spark, warehouse, set_conf
):
    df = spark.range(1_200_000, numPartitions=4).selectExpr(
        "sha2(string(id), 256) AS trade_id"
    )
    warehouse.table("raw_trades").replace(df)
    set_conf("spark.sql.files.minPartitionNum", "1")
    set_conf("spark.sql.files.maxPartitionBytes", "128m")
    assert warehouse.read("raw_trades").rdd.getNumPartitions() == 1
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert warehouse.read("raw_trades").rdd.getNumPartitions() == 4


def test_build_nets_trades_once_and_writes_zstd_parquet(models, warehouse, monkeypatch):
    original_stage, input_files = Table.stage, []

    def capture_input_files(table, df):
        input_files.extend(df.inputFiles())
        return original_stage(table, df)

    monkeypatch.setattr(Table, "stage", capture_input_files)
    build(models, warehouse, only=["daily_positions", "position_pnl"])
    assert input_files and not any("raw_trades" in file for file in input_files)
    output_files = warehouse.read("position_pnl").inputFiles()
    assert output_files and all(file.endswith(".zstd.parquet") for file in output_files)


def test_current_trades_prune_provenance_from_materialized_versions(models, plan_of):
    current_df = models.materialized("trade_versions").trades_current
    assert "_source_file" not in plan_of(current_df)
    assert values(current_df) == values(models.trades_current)


def test_materialized_position_pnl_uses_zstd_compression(models):
    output_files = models.materialized("position_pnl").position_pnl.inputFiles()
    assert output_files and all(file.endswith(".zstd.parquet") for file in output_files)


def test_position_updates_materialize_provenance_only_in_rank_column(
    models, warehouse, monkeypatch
):
    original_materialize = position_updates.materialize
    written_columns = set()

    def capture_columns(df, **options):
        written_columns.update(df.columns)
        return original_materialize(df, **options)

    monkeypatch.setattr(position_updates, "materialize", capture_columns)
    warehouse.table("raw_trades").replace(models.raw_trades.limit(5))
    position_updates.update_positions(warehouse, models.trading_days)
    assert "rank" in written_columns and not written_columns & {
        "_source_file",
        "_load_run_id",
    }


def test_version_deduplication_prunes_unused_columns(models, plan_of):
    pruned_df = models.for_columns("trade_versions", ["price"])
    columns = ["trade_id", "price"]
    assert not re.search("booked_at|trader|_load_run_id", plan_of(pruned_df))
    assert values(pruned_df, *columns) == values(models.trade_versions, *columns)


def test_duplicate_position_dates_are_detected_without_shuffling_daily_rows(
    spark, plan_of
):
    position_days = [
        ("a", day) for day in (*range(-40, 70), -1, 31, 32, 32, None, None)
    ]
    df = create_small_dataframe(
        spark,
        [*position_days, (None, 0), (None, 0), ("b", None)],
        "name string, day int",
    )
    df = df.selectExpr(
        "name AS instrument", "date_from_unix_date(day) AS position_date"
    )
    checks_df = unique_key_checks(df, df.columns)
    assert shuffle_keys(plan_of(checks_df)) == ["instrument, _block"]
    assert values(checks_df, "failures", "failing_rows") == [(5, 11)]


def test_pnl_split_computes_current_trades_once(spark, models, plan_of):
    assert "raw_trades" not in plan_of(QUERIES["realized_pnl_split"](spark, models))


def test_asset_class_join_does_not_shuffle_open_positions(models, plan_of):
    assert not any(
        "instrument" in keys for keys in shuffle_keys(plan_of(models.risk_exposure))
    )


@pytest.mark.parametrize("broadcast_rows, shuffles", [(2, set()), (1, {"name, _salt"})])
def test_lookup_is_salted_only_above_broadcast_threshold(
    spark, plan_of, broadcast_rows, shuffles
):
    df = create_small_dataframe(
        spark, [("a", 1), ("a", 2), ("c", 3)], "name string, day int"
    )
    lookup_df = create_small_dataframe(
        spark, [("a", "x"), ("b", "y")], "name string, kind string"
    )
    joined_df = join_salted(
        df, prepare_salted_lookup(lookup_df, broadcast_rows), "name", over="day"
    )
    assert set(shuffle_keys(plan_of(joined_df))) == shuffles
    assert values(joined_df) == [("a", 1, "x"), ("a", 2, "x"), ("c", 3, None)]
