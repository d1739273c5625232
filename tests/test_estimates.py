"""Test approximate aggregations and ML models against exact results and held-out labels."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from daymark.analytics import queries
from daymark.analytics.correction_risk import score_bookings
from daymark.analytics.returns import (
    _fill_empty_clusters,
    return_factors,
    security_clusters,
)
from daymark.analytics.trade_history import first_bookings
from daymark.models.graph import Models
from daymark.operators.frames import create_small_dataframe
from daymark.sql_definitions import sql_definition
from tests.comparison import run_duckdb_sql
from tests.datasets import evening_timestamp, make_models, price, trade, values


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, sample_root, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(sample_root / "sf0.01")


def run_sql_definition(name: str, data_dir: str) -> list[dict]:
    return run_duckdb_sql(sql_definition(name), data_dir).to_pylist()


def return_matrix(data_dir: str) -> pd.DataFrame:
    returns = pd.DataFrame(run_sql_definition("rolling_volatility", data_dir))
    inliers = returns[returns.daily_return.abs() <= 0.4]
    return inliers.pivot(
        index="ticker", columns="trade_date", values="daily_return"
    ).fillna(0)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sizes = defaultdict(list)
    for row in run_sql_definition("trades_current", data_dir):
        if None not in (row["instrument"], row["currency"], row["cash_flow"]):
            sizes[row["instrument"], row["currency"]].append(abs(row["cash_flow"]))
    actual = queries.approx_trade_size_quantiles(spark, data_dir).collect()
    assert {row[:3] for row in actual} == {
        (*key, len(group)) for key, group in sizes.items()
    }
    for row in actual:
        sorted_sizes = sorted(sizes[row[:2]])
        assert row.p50 <= row.p90 <= row.p99
        for quantile, size in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            min_rank = max(math.floor((quantile - 0.005) * row.trades), 1)
            assert (
                size
                in sorted_sizes[
                    min_rank - 1 : math.ceil((quantile + 0.005) * row.trades) + 1
                ]
            )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in run_sql_definition("typed_trades", data_dir):
        if row["book"] is not None and row["trade_date"]:
            for month in (None, row["trade_date"].replace(day=1)):
                groups[row["book"], month].append(row)
    actual = queries.approx_distinct_activity(spark, data_dir).collect()
    assert {row[:3] for row in actual} == {
        (*key, len(group)) for key, group in groups.items()
    }
    for row in actual:
        for column, estimate in zip(("trade_id", "instrument"), row[3:], strict=True):
            exact_count = len({record[column] for record in groups[row[:2]]} - {None})
            assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def test_factors_are_the_leading_singular_vectors(spark, data_dir):
    matrix = return_matrix(data_dir)
    actual = queries.return_factors(spark, data_dir).toPandas()
    weights = actual.pivot(index="trade_date", columns="factor", values="weight")
    explained_shares = actual.groupby("factor").explained_share.first().to_numpy()
    eigenvalues = np.linalg.svd(matrix, compute_uv=False) ** 2

    assert list(weights.index) == list(matrix.columns)
    assert (weights.T @ weights).to_numpy() == pytest.approx(np.eye(3), abs=1e-9)
    assert explained_shares == pytest.approx(eigenvalues[:3] / eigenvalues.sum())
    assert explained_shares == pytest.approx(
        ((matrix @ weights) ** 2).sum().to_numpy() / eigenvalues.sum()
    )


def test_securities_are_assigned_to_nearest_centroid(spark, data_dir):
    matrix = return_matrix(data_dir)
    unit_vectors = matrix.div(np.linalg.norm(matrix, axis=1), axis=0).dropna()
    actual = (
        queries.security_clusters(spark, data_dir)
        .toPandas()
        .set_index("ticker")
        .sort_index()
    )
    centroids = unit_vectors.groupby(actual.cluster).mean()
    distances = np.linalg.norm(
        unit_vectors.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert list(actual.index) == list(unit_vectors.index)
    assert list(centroids.index) == list(range(min(8, len(unit_vectors))))
    assert list(distances.argmin(axis=1)) == list(actual.cluster)
    assert actual.distance.to_numpy() == pytest.approx(distances.min(axis=1), abs=1e-9)


def test_identical_returns_produce_one_factor_and_one_cluster(spark):
    feed = [
        price(day, day * scale, f"T{scale}")
        for day in (6, 7, 8, 9)
        for scale in (1, 2, 4)
    ]
    closes_df = make_models(
        spark, price_feed=[*feed, price(6, 5, "FLAT"), price(7, 5, "FLAT")]
    ).closes
    factors_df = return_factors(closes_df)
    assert (
        values(factors_df, "factor", "explained_share") == [(1, pytest.approx(1))] * 3
    )
    assert values(security_clusters(closes_df), "cluster") == [(0,)] * 3


def test_empty_clusters_are_filled_with_points_farthest_from_centroid(spark):
    rows = [
        ("a", [0.0], 0),
        ("b", [0.1], 0),
        ("c", [1.0], 0),
        ("d", [5.0], 1),
        ("e", [5.0], 1),
    ]
    assignments_df = create_small_dataframe(
        spark, rows, "ticker string, direction array<double>, cluster int"
    )
    filled_df = _fill_empty_clusters(assignments_df, [2, 3, 4])
    assert values(filled_df, "ticker", "cluster") == [
        ("a", 3),
        ("b", 0),
        ("c", 2),
        ("d", 1),
        ("e", 1),
    ]


def test_correction_risk_holdout_auc_exceeds_per_book_baseline(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    bookings_df = first_bookings(Models(spark, data_dir).trade_versions).dropna(
        subset="booked_at_utc"
    )
    is_training = (F.col("booked_at_utc") < "2025-05-01").alias("is_training")
    examples = bookings_df.select(
        "trade_id", "book", "corrected", is_training
    ).toPandas()
    training = examples[examples.is_training]
    holdout = examples[~examples.is_training]
    scores = queries.correction_risk_model(spark, data_dir).toPandas()
    scored = holdout.merge(scores, on=["trade_id", "corrected"])
    book_correction_rates = scored.book.map(training.groupby("book").corrected.mean())
    baseline_auc = area_under_curve(
        scored.corrected, book_correction_rates.fillna(training.corrected.mean())
    )

    assert len(scored) == len(holdout) == len(scores)
    assert scored.risk.between(0, 1).all()
    assert area_under_curve(scored.corrected, scored.risk) > baseline_auc + 0.05


def test_later_trade_versions_do_not_leak_into_risk_score(spark):
    training_trades = [trade(f"old {n}", book=f"Book {n % 3}") for n in range(30)]
    training_trades += [trade(f"old {n}", 2, "AMEND") for n in range(0, 30, 3)]
    holdout_trades = [
        trade("new", day=40, book="Book 0"),
        trade("odd", day=40, book=None, quantity="n/a"),
    ]

    def score_trades(*raw_trades: dict) -> list[tuple]:
        versions_df = make_models(spark, raw_trades=raw_trades).trade_versions
        return values(score_bookings(versions_df, evening_timestamp(30)))

    before = score_trades(*training_trades, *holdout_trades)
    after = score_trades(
        *training_trades, *holdout_trades, trade("new", 2, "CANCEL", day=3)
    )
    assert [row[:2] for row in after] == [("new", True), ("odd", False)]
    assert [row[2] for row in after] == pytest.approx([row[2] for row in before])
    assert before[0][2] > before[1][2]
    assert [row[2] for row in score_trades(*holdout_trades)] == [0.5, 0.5]


@pytest.mark.parametrize(
    "query",
    [
        queries.approx_trade_size_quantiles,
        queries.approx_distinct_activity,
        queries.average_cost_basis,
        queries.return_factors,
        queries.security_clusters,
        queries.correction_risk_model,
    ],
)
def test_empty_inputs_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
