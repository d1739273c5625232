"""Test the generic operators against pure-Python reference implementations."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from daymark.operators.asof import asof_join
from daymark.operators.days import Days
from daymark.operators.frames import join_null_safe, create_small_dataframe, upsert
from daymark.operators.ordered import OrderedWindow, find_hot_keys
from tests.datasets import jan, values


def make_days(spark, *day_numbers: int) -> Days:
    return Days.of(
        create_small_dataframe(spark, [(jan(n),) for n in day_numbers], "d date"),
        "d",
        jan(1),
    )


def latest_entry(history: list[tuple], key, day) -> tuple:
    candidates = [
        entry[1:]
        for entry in history
        if entry[0] == key and entry[1] and entry[1] <= day
    ]
    return max(candidates, key=lambda entry: entry[0], default=(None, None))


@pytest.fixture(scope="module")
def history() -> list[tuple]:
    rng = random.Random(3)
    entries = [
        (key, jan(day), rng.choice([None, day]))
        for key in "abc"
        for day in rng.sample(range(-10, 60), 9)
    ]
    return [*entries, ("a", None, 1)]


def test_asof_join_matches_latest_entry_and_preserves_left_rows(spark, history):
    left_rows = [(key, jan(day)) for key in "abz" for day in range(-15, 70, 2)] * 2
    left_df = create_small_dataframe(
        spark, [*left_rows, (None, jan(5)), ("a", None)], "key string, day date"
    )
    history_df = create_small_dataframe(
        spark, history, "key string, since date, value int"
    )
    expected = [(key, day, *latest_entry(history, key, day)) for key, day in left_rows]
    expected += [(None, jan(5), None, None), ("a", None, None, None)]
    joined_df = asof_join(left_df, history_df, ["key"], "day", "since")
    assert sorted(values(joined_df), key=repr) == sorted(expected, key=repr)


def test_asof_join_without_join_keys(spark):
    left_df = create_small_dataframe(
        spark, [(jan(day),) for day in (1, 2, 9)], "day date"
    )
    history_df = create_small_dataframe(
        spark, [(jan(2), 20), (jan(5), 50)], "since date, value int"
    )
    joined_df = asof_join(left_df, history_df, [], "day", "since")
    assert values(joined_df, "day", "value") == [
        (jan(1), None),
        (jan(2), 20),
        (jan(9), 50),
    ]


def test_carry_forward_fills_rows_until_next_change(spark, history):
    day_numbers = [3, 3, 4, 10, 11, 30, 45]
    changes_df = create_small_dataframe(
        spark, history, "key string, since date, value int"
    )
    filled_df = make_days(spark, *day_numbers).carry(
        changes_df, ["key"], "since", "day"
    )
    expected = {
        (k, jan(n), *latest_entry(history, k, jan(n)))
        for k in "abc"
        for n in day_numbers
    }
    assert values(filled_df, "key", "day", "since", "value") == sorted(
        e for e in expected if e[2]
    )


def test_subsets_of_days(spark):
    days = make_days(spark, -4, 2, 30, 34, 40)
    assert values(days.month_ends().dates) == [(jan(30),), (jan(40),)]
    assert values(days.only_last().dates) == [(jan(40),)]
    assert values(days.where(F.col("day_number") == 0).dates) == [(jan(2),)]


def test_upsert_and_null_safe_join_match_null_keys(spark):
    target_df = create_small_dataframe(
        spark, [(None, 1), ("a", 1), ("b", 1)], "key string, value int"
    )
    updates_df = create_small_dataframe(
        spark, [(None, 2), ("b", None), ("c", 2)], "key string, value int"
    )
    assert values(upsert(target_df, updates_df, ["key"])) == [
        (None, 2),
        ("a", 1),
        ("b", None),
        ("c", 2),
    ]
    joined_df = join_null_safe(
        target_df, updates_df.toDF("key", "new"), ["key"], "full"
    )
    assert values(joined_df) == [
        (None, 1, 2),
        ("a", 1, None),
        ("b", 1, None),
        ("c", None, 2),
    ]


def test_ordered_window_matches_python_reference(spark, any_grouping):
    rng = random.Random(5)
    rows = [
        (key, index, rng.randint(-9, 9), rng.choice([None] * 60 + [index]), weight)
        for key, size in (("hot", 300), (None, 200), ("small", 9), ("single", 1))
        for index in range(size)
        for weight in [rng.choice([0.0, 0.02, 0.3] * 30 + [1.0]) if index else 1.0]
    ]
    schema = "key string, place int, amount int, rare int, weight double"
    unordered_df = create_small_dataframe(spark, rng.sample(rows, len(rows)), schema)
    window = OrderedWindow.of(unordered_df, ["key"], ["place"])
    assert (window.blocks is not None) == any_grouping
    result = (
        window.running_sums(total=F.col("amount"))
        .last_known(seen=F.col("rare"))
        .previous_row("previous", "amount")
        .next_row("next", "amount")
        .moving_average("average", F.col("amount"), F.col("weight"))
    )
    actual_by_key = {(row.key, row.place): row for row in result.rows.collect()}
    assert len(actual_by_key) == len(rows)

    for key, group_rows in groupby(rows, key=lambda row: row[0]):
        _, indices, amounts, sparse_values, weights = zip(*group_rows, strict=True)
        actual = [actual_by_key[key, index] for index in indices]
        averages = accumulate(
            zip(amounts, weights, strict=True),
            lambda acc, x: acc + x[1] * (x[0] - acc),
            initial=0.0,
        )
        forward_filled = accumulate(
            sparse_values, lambda acc, x: acc if x is None else x
        )
        assert [row.total for row in actual] == list(accumulate(amounts))
        assert [row.seen for row in actual] == list(forward_filled)
        assert [row.previous and row.previous.amount for row in actual] == [
            None,
            *amounts[:-1],
        ]
        assert [row.next and row.next.amount for row in actual] == [*amounts[1:], None]
        assert [row.average for row in actual] == pytest.approx(list(averages)[1:])


def test_hot_key_is_detected_and_split_into_blocks(spark):
    skewed_df = spark.range(300_000).withColumn(
        "key", F.greatest(F.col("id") - 100_000, F.lit(0))
    )
    assert values(find_hot_keys(skewed_df, ["key"])) == [(0,)]
    assert find_hot_keys(skewed_df, ["id"]) is None
    blocks_df = OrderedWindow.of(skewed_df, ["key"], ["id"]).blocks
    assert (
        blocks_df.groupBy("key", "_block").count().agg(F.max("count")).first()[0]
        < 25_000
    )


def test_unfold_with_matches_unfold_then_left_join(spark):
    def offset_to_date(offset_expr: str):
        return F.expr(f"date_add(DATE'2025-01-01', int({offset_expr}))")

    days = Days(
        spark.range(0, 200, 2).select(offset_to_date("id").alias("day")), jan(1)
    )
    key = F.expr("nullif(id % 4, 3)").alias("key")
    changes_df = spark.range(-23, 230, 23).select(
        key, offset_to_date("id").alias("since")
    )
    sparse_ids_df = spark.range(70, 400).where("id % 7 != 0")
    series_df = sparse_ids_df.select(
        (F.col("id") % 2).alias("key"), offset_to_date("id / 2").alias("day"), "id"
    )
    spans_df = days.spans(changes_df, ["key"], "since")
    joined_df = days.unfold(spans_df, "day").join(series_df, ["key", "day"], "left")
    expected = values(joined_df, "key", "since", "day", "id")
    assert values(days.unfold_with(spans_df, "day", series_df, "key")) == expected
    assert sum(row[3] is not None for row in expected) > 64
