"""Tests for shuffle row counts with automatic broadcast joins disabled."""

import pytest

from daymark.analytics import queries
from daymark.models import trades
from daymark.models.graph import Models
from daymark.operators.frames import create_small_dataframe
from daymark.operators.repeats import split_by_key_uniqueness
from daymark.quality.declared import accepted_value_checks
from daymark.quality.expectations import AcceptedValues
from daymark.quality.trades import replay_conflicts
from tests.datasets import (
    book,
    evening_timestamp,
    jan,
    make_models,
    price,
    rate,
    trade,
    values,
    write_inputs,
)

UNTOUCHED = 200
FEW = 30


@pytest.fixture
def models(spark, tmp_path) -> Models:
    """Synthetic trades: many with a single row, plus one replayed, one amended and one cancelled."""
    raw_trades = [trade(f"U{i}", day=6, trader=f"Trader {i}") for i in range(UNTOUCHED)]
    raw_trades += [
        trade("T1", instrument="BOLT"),
        trade("T1", day=3),
        trade(" T1", "01", day=6),
        trade("T2"),
        trade("T2", 2, "AMEND", day=6, side="SELL"),
        trade("T3"),
        trade("T3", 2, "CANCEL", day=3),
    ]
    closes = [
        price(2, 101.0),
        price(3, 102.0),
        price(6, 103.0),
        price(2, 100.0, "BOLT"),
    ]
    input_dir = write_inputs(
        tmp_path,
        raw_trades=raw_trades,
        price_feed=[*closes, price(3, 110.0, "BOLT"), price(6, 120.0, "BOLT")],
        price_feed_prior=[*closes, price(3, 111.0, "BOLT"), price(6, 120.0, "BOLT")],
        fx_feed=[rate(1, 1.0)],
        books=[book()],
    )
    return Models(spark, input_dir)


@pytest.fixture
def shuffled(set_conf):
    """Return a function that runs a DataFrame and counts shuffled rows containing a column."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.enabled", "false")

    def sum_shuffle_records(node, column: str) -> int:
        children = node.children()
        total = sum(
            sum_shuffle_records(children.apply(i), column)
            for i in range(children.size())
        )
        if node.nodeName() == "Exchange" and column in node.schema().catalogString():
            total += node.metrics().apply("shuffleRecordsWritten").value()
        return total

    def count_shuffled_rows(df, column: str) -> int:
        # Force a new plan: a DataFrame that has already run would reuse its shuffle output.
        fresh_df = df.select("*")
        fresh_df.collect()
        return sum_shuffle_records(
            fresh_df._jdf.queryExecution().executedPlan(), column
        )

    return count_shuffled_rows


@pytest.mark.parametrize("max_pages, least_found", [(1, 1000), (100, 2400)])
def test_duplicate_keys_are_never_marked_unique_at_any_filter_size(
    spark, max_pages, least_found
):
    df = create_small_dataframe(
        spark, zip([*range(3000), *range(500), None, None]), "key int"
    )
    unique_df, possible_duplicates_df = split_by_key_uniqueness(
        df, "key", max_pages=max_pages
    )
    assert values(unique_df.union(possible_duplicates_df)) == values(df)
    unique_keys = set(values(unique_df))
    assert unique_keys <= set(zip(range(500, 3000))) and len(unique_keys) > least_found


def test_only_replayed_versions_and_corrected_trades_are_shuffled(models, shuffled):
    assert 0 < shuffled(models.trade_versions, "trader") < FEW
    assert values(models.trade_versions) == values(
        trades.trade_versions(models.typed_trades)
    )
    current_df = models.materialized("trade_versions").trades_current
    assert 0 < shuffled(current_df, "trader") < FEW
    assert values(current_df) == values(models.trades_current)


def test_conflict_check_shuffles_only_replays(models, shuffled):
    conflicts_df = replay_conflicts(models.raw_trades)
    assert 0 < shuffled(conflicts_df, "trader") < FEW
    assert values(conflicts_df) == [
        ("T1", "1", 2, ["trades_2025-01-02.csv", "trades_2025-01-03.csv"])
    ]


def test_accepted_value_checks_run_in_one_pass_and_shuffle_only_replays(
    models, shuffled
):
    checks = [
        AcceptedValues("status", ("AMEND",)),
        AcceptedValues("side", ("BUY",), "warn"),
        AcceptedValues("currency", ("EUR",)),
    ]
    versions_df = models.for_columns(
        "trade_versions", [check.column for check in checks]
    )
    results_df = accepted_value_checks(versions_df, checks)
    assert (
        0 < shuffled(results_df, "trade_id") == shuffled(versions_df, "trade_id") < FEW
    )
    assert values(results_df) == [
        ("currency", "error", 0, 0, []),
        ("side", "warn", 1, 1, ["SELL"]),
        ("status", "error", 2, UNTOUCHED + 4, ["CANCEL", "NEW"]),
    ]


def test_pnl_revisions_do_not_net_trades_after_reporting_period(
    spark, models, shuffled
):
    revisions_df = queries.pnl_revisions(spark, models, cutoff=evening_timestamp(3))
    assert UNTOUCHED < shuffled(revisions_df, "trader") < UNTOUCHED + FEW
    assert values(revisions_df, "position_date", "pnl_then", "pnl_now") == [
        (jan(2), 10, 0)
    ]


def test_price_join_shuffles_only_restated_positions(spark, models, shuffled):
    impact_df = queries.restatement_pnl_impact(spark, models)
    assert shuffled(impact_df, "shares_held_before") == 1
    assert values(impact_df, "instrument", "position_date", "pnl_change") == [
        ("BOLT", jan(3), -10)
    ]


def test_status_and_side_are_pruned_before_trades_are_sorted(spark, models, shuffled):
    cash_df = queries.trade_cash_in_usd(spark, models)
    assert shuffled(cash_df, "trade_id") > UNTOUCHED
    assert shuffled(cash_df, "status") == shuffled(cash_df, "side") == 0
    assert values(cash_df, "trade_id", "cash_flow")[:3] == [
        ("T1", -1000),
        ("T2", 1000),
        ("U0", -1000),
    ]


def test_attribution_nets_and_aggregates_positions_in_one_shuffle(
    spark, models, shuffled
):
    attribution_df = queries.pnl_attribution(spark, models)
    assert 2 * UNTOUCHED < shuffled(attribution_df, "trader") < 2 * UNTOUCHED + FEW


def test_skewed_position_is_preaggregated_before_shuffle(spark, shuffled, any_grouping):
    raw_trades = [trade(f"H{i}", day=2 + i % 2) for i in range(UNTOUCHED)]
    raw_trades += [
        trade("T1", trader="Bo"),
        trade("T2", trader=None),
        trade("T3", day=6, quantity=None),
    ]
    models = make_models(spark, raw_trades=raw_trades).materialized("trades_current")
    netted_df = models.netted_by_position().net_trades_daily
    assert (shuffled(netted_df, "trader") < FEW) == any_grouping
    assert netted_df.dtypes == models.net_trades_daily.dtypes
    assert values(netted_df) == values(models.net_trades_daily)


def test_version_history_shuffles_only_trades_with_multiple_rows(
    spark, models, shuffled
):
    history_df = queries.trade_version_history(spark, models)
    assert 0 < shuffled(history_df, "trader") < FEW
    rows = values(history_df, "trade_id", "version", "is_latest", "changed_fields")
    assert len(rows) == UNTOUCHED + 5 and rows[-1] == ("U99", 1, True, [])
    assert rows[1:3] == [("T2", 1, False, []), ("T2", 2, True, ["side", "trade_date"])]
