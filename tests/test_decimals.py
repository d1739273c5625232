"""Test the decimal functions against exact Fraction arithmetic."""

import math
import random
from collections import Counter
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from daymark.functions.decimals import (
    AMOUNT,
    multiply_by_rate,
    convert_amount,
    divide,
    double_to_decimal,
    sum_in_cents,
    multiply_by_shares,
)
from daymark.models.positions import mark_to_market
from daymark.operators.frames import create_small_dataframe

A, B = "a", "b"


def round_half_up(value: Fraction, places: int) -> Fraction:
    unscaled = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Fraction(unscaled if value >= 0 else -unscaled, 10**places)


def random_pairs(*decimal_specs: tuple[int, int]) -> list[tuple[Decimal, ...]]:
    """Generate rows of signed decimals of varying length, one column per (precision, scale)."""
    rng = random.Random(1)

    def random_decimal(precision: int, scale: int) -> Decimal:
        limit = 10 ** rng.randint(1, precision) - 1
        return Decimal(f"{rng.randint(-limit, limit) or 1}e-{scale}")

    return [tuple(random_decimal(*spec) for spec in decimal_specs) for _ in range(6000)]


def evaluate_expression(spark, pairs, scales, expression):
    schema = f"a decimal(38,{scales[0]}), b decimal(38,{scales[1]})"
    df = create_small_dataframe(spark, pairs, schema).select(
        A, B, expression(F.col(A), F.col(B))
    )
    return [tuple(map(Fraction, row)) for row in df.collect()]


def fits(value: Fraction, places: int = 6) -> bool:
    return abs(round_half_up(value, places)) < 10 ** (38 - places)


def test_convert_amount_rounds_once_across_decimal_range(spark):
    near_ties = [("1", "0.0000499999"), ("1", "0.00005"), ("-0.000005", "0.0000001")]
    pairs = random_pairs((38, 6), (38, 10)) + [
        tuple(map(Decimal, pair)) for pair in near_ties
    ]
    pairs = [(a, b) for a, b in pairs if fits(Fraction(a) * Fraction(b), 4)]
    for amount, rate, actual in evaluate_expression(
        spark, pairs, (6, 10), lambda a, b: convert_amount(a, b, 4)
    ):
        assert actual == round_half_up(amount * rate, 4)


@pytest.mark.parametrize("scale, places", [(10, 2), (6, 4)])
def test_divide_rounds_once_across_decimal_range(spark, scale, places):
    near_ties = [
        ("0.499999", "10000"),
        ("0.5", "10000"),
        ("-0.5", "100"),
        ("0.499999", "100"),
    ]
    pairs = random_pairs((38, 6), (38, scale)) + [
        tuple(map(Decimal, pair)) for pair in near_ties
    ]
    pairs = [(a, b) for a, b in pairs if fits(Fraction(a) / Fraction(b), places)]
    for amount, divisor, actual in evaluate_expression(
        spark, pairs, (6, scale), lambda a, b: divide(a, b, places)
    ):
        assert actual == round_half_up(amount / divisor, places)


HOLDINGS_SCHEMA = """shares_held decimal(38,0), close_price_usd decimal(38,6), usd_fx_rate decimal(38,10),
    cumulative_cash decimal(38,6)"""


def test_mark_to_market_is_exact_across_decimal_range(spark):
    def compute_exact_valuation(row) -> list[Fraction]:
        shares, close, rate, cash = map(Fraction, row)
        price = round_half_up(close * rate, 12)
        return [price, shares * price, shares * price + cash]

    # In the first case, adding cash flips the sign of a tie and therefore its rounding direction.
    edge_cases = [
        ("1", "0.000001", "0.5", "-1"),
        ("0", "9e31", "1", "0"),
        ("9e37", "1e-6", "1", "0"),
    ]
    rows = random_pairs((38, 0), (38, 6), (38, 10), (38, 6))
    rows = [row for row in rows if all(map(fits, compute_exact_valuation(row)))]
    rows += [tuple(map(Decimal, row)) for row in edge_cases]
    for row in mark_to_market(
        create_small_dataframe(spark, rows, HOLDINGS_SCHEMA)
    ).collect():
        assert list(map(Fraction, row[4:])) == [
            round_half_up(value, 6) for value in compute_exact_valuation(row[:4])
        ]


def test_mark_to_market_raises_on_overflow(spark):
    df = create_small_dataframe(
        spark, [tuple(map(Decimal, ["1e18", "1e14", "1", "0"]))], HOLDINGS_SCHEMA
    )
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        mark_to_market(df).collect()


def test_products_are_summed_exactly_and_rounded_once(spark):
    rows = [
        (n % 300, *row)
        for n, row in enumerate(random_pairs((16, 0), (15, 6), (15, 10)))
    ]
    near_ties = ["0.0049999999", "0.005", "-0.0049999999", "-0.005"]
    rows += [
        (-n, Decimal(1), Decimal(1), Decimal(rate))
        for n, rate in enumerate(near_ties, 1)
    ]
    expected = Counter()
    for group_key, *factors in rows:
        expected[group_key] += math.prod(map(Fraction, factors))
    totals_df = (
        create_small_dataframe(
            spark,
            rows,
            "key int, shares decimal(38,0), a decimal(38,6), b decimal(38,10)",
        )
        .withColumn("each", multiply_by_rate(F.col(A), F.col(B)))
        .withColumn("value", multiply_by_shares(F.col("shares"), F.col("each")))
        .groupBy("key")
        .agg(sum_in_cents(F.col("value")))
    )
    assert {key: Fraction(total) for key, total in totals_df.collect()} == {
        key: round_half_up(total, 2) for key, total in expected.items()
    }


def test_double_to_decimal_matches_python_repr_for_large_values(spark):
    rng = random.Random(2)
    doubles = [2e23, -2e23, 1e23, 2.82879384806159e17, math.nextafter(1e32, 0)]
    doubles += [sign * 2.0**power for power in range(50, 107) for sign in (1, -1)]
    doubles += [float(f"{10 ** rng.uniform(11, 31):.{n % 18}e}") for n in range(3000)]
    df = create_small_dataframe(spark, [(value,) for value in doubles], "a double")
    converted = [row[0] for row in df.select(double_to_decimal(A, AMOUNT)).collect()]
    assert converted == [Decimal(repr(value)) for value in doubles]


def test_double_to_decimal_uses_shortest_representation(spark):
    doubles = [1.0000005, -1.0000005, 0.1 + 0.2, 1e31, 1e32, math.nan, math.inf, None]
    df = create_small_dataframe(spark, [(value,) for value in doubles], "a double")
    assert [row[0] for row in df.select(double_to_decimal(A, AMOUNT)).collect()] == [
        *map(Decimal, ["1.000001", "-1.000001", "0.3", "1e31"]),
        *[None] * 4,
    ]
