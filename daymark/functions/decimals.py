"""Fixed-point types, and arithmetic that rounds exactly once, half away from zero.

Spark computes the sum, product or quotient of two 38-digit decimals exactly and then rounds it to
scale 6. Rounding again, e.g. to cents, can cause double-rounding errors, and a higher scale is not
available. These functions make Spark's single rounding step happen at the target scale.
They return null only for a null operand or a zero divisor, and raise on overflow.

An *exact amount* represents an unrounded product, which may need more than 38 digits. It is a
struct of two fields that sum to the value: `coarse`, an AMOUNT, and `fine`, which has few integer
digits to leave room for the full scale. For realistic prices and holdings, `coarse` is zero.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

SHARES = DecimalType(38, 0)
CENTS = DecimalType(38, 2)
AMOUNT = DecimalType(38, 6)
RATE = DecimalType(38, 10)

_MAX_PRECISION = 38
_SPARK_MIN_SCALE = 6
# The low-order digits of each factor that go into `fine`. The types are narrow enough for the
# product of all three to fit, and wide enough that high-order products need at most six decimals.
_LOW_AMOUNT = DecimalType(12, 6)
_LOW_RATE = DecimalType(14, 10)
_LOW_SHARES = DecimalType(10, 0)
# Doubles at or above this limit are integers, which Java may format with more digits than needed.
_DOUBLE_EXACT_INT_LIMIT = 2**53
# For such a double, try 15, 16, then 17 significant digits and take the nearest that round-trips.
_SHORTEST_DECIMAL_SQL = f"""
    whole -> transform(
        array(
            floor(whole / {_DOUBLE_EXACT_INT_LIMIT})::decimal(38) * {_DOUBLE_EXACT_INT_LIMIT}
            + pmod(whole, {_DOUBLE_EXACT_INT_LIMIT})::bigint
        ),
        exact -> get(filter(flatten(transform(
            transform(
                array(15, 16, 17),
                digits -> ('1' || repeat('0', length(abs(exact)::string) - digits))::decimal(38)
            ),
            step -> if(
                2 * pmod(exact, step) < step,
                array(exact - pmod(exact, step), exact - pmod(exact, step) + step),
                array(exact - pmod(exact, step) + step, exact - pmod(exact, step))
            )
        )), neighbour -> neighbour::double = whole), 0)
    )[0]
"""


def null_if_unrepresentable(value: Column, dtype: DecimalType) -> Column:
    """Return the double unchanged, or null if it is NaN, infinite or too large for `dtype`."""
    return F.when(F.abs(value) < float(_overflow_limit(dtype)), value)


def double_to_decimal(column: str, dtype: DecimalType) -> Column:
    """Convert a double to the shortest decimal that round-trips; null if it doesn't fit `dtype`."""
    value = f"`{column}`"
    sql_type = dtype.simpleString()
    return F.expr(
        f"""CASE WHEN abs({value}) < {_DOUBLE_EXACT_INT_LIMIT}D THEN {value}::{sql_type}
            WHEN abs({value}) < {_overflow_limit(dtype)}D
                THEN transform(array({value}), {_SHORTEST_DECIMAL_SQL})[0]::{sql_type} END"""
    )


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a double, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def convert_amount(amount: Column, rate: Column, places: int) -> Column:
    """Multiply an AMOUNT by a RATE, rounding once to `places` decimals (fewer than 6)."""
    # Realistic prices and rates fit narrower types whose product is exact and faster to compute.
    fast_path = amount.try_cast(DecimalType(20, 6)) * rate.try_cast(DecimalType(17, 10))
    fallback = _scale_up(_scale_down(amount, places) * rate, places)
    return F.coalesce(fast_path.cast(DecimalType(_MAX_PRECISION, places)), fallback)


def divide(amount: Column, divisor: Column, places: int) -> Column:
    """Divide an AMOUNT by an AMOUNT or RATE, rounding once to `places` decimals (fewer than 6)."""
    return _scale_up(
        _scale_down(amount, places) / F.when(divisor != 0, divisor), places
    )


def multiply_by_rate(amount: Column, rate: Column, places: int = 16) -> Column:
    """Return AMOUNT times RATE as an exact amount, optionally rounded to `places` (6 to 16)."""
    low_amount = _low_order_digits(amount, _LOW_AMOUNT)
    low_rate = _low_order_digits(rate, _LOW_RATE)
    fits_low_order = _fits_type(amount, _LOW_AMOUNT) & _fits_type(rate, _LOW_RATE)
    high_product = (amount - low_amount) * rate + low_amount * (rate - low_rate)
    fine = (low_amount * low_rate).cast(DecimalType(11 + places, places))
    return _make_exact_amount(F.when(fits_low_order, 0).otherwise(high_product), fine)


def multiply_by_shares(shares: Column, unit_value: Column) -> Column:
    """Multiply whole shares by a `multiply_by_rate` result, returning an exact amount.

    Pass both arguments as named columns.
    """
    low_shares = _low_order_digits(shares, _LOW_SHARES)
    fits_low_order = _fits_type(shares, _LOW_SHARES) & (unit_value.coarse == 0)
    high_shares = (shares - low_shares).cast(SHARES)
    high_product = shares * unit_value.coarse + high_shares * unit_value.fine
    return _make_exact_amount(
        F.when(fits_low_order, 0).otherwise(high_product), low_shares * unit_value.fine
    )


def round_to_amount(exact_amount: Column, plus: Column | None = None) -> Column:
    """Round an exact amount once to an AMOUNT, after adding the optional AMOUNT `plus`."""
    return (
        exact_amount.coarse if plus is None else exact_amount.coarse + plus
    ) + exact_amount.fine


def sum_in_cents(exact_amount: Column) -> Column:
    """Sum exact amounts across rows and round once to cents. Return null if all inputs are null."""
    rounded_fine = exact_amount.fine.cast(DecimalType(27, 6))
    total = F.sum(exact_amount.coarse + rounded_fine)
    residual = F.sum(exact_amount.fine.cast(DecimalType(37, 16)) - rounded_fine).cast(
        DecimalType(36, 16)
    )
    cents = (total + residual).cast(CENTS)
    # Correct for the double rounding above. The error is small enough to compute at full scale.
    error = (total - cents).cast(DecimalType(26, 6)) + residual
    cent = Decimal("0.01")
    return cents + F.when(error > cent / 2, cent).when(
        error < -cent / 2, -cent
    ).otherwise(0)


def _make_exact_amount(coarse: Column, fine: Column) -> Column:
    return F.struct(coarse.alias("coarse"), fine.alias("fine"))


def _overflow_limit(dtype: DecimalType) -> int:
    return 10 ** (dtype.precision - dtype.scale)


def _fits_type(value: Column, dtype: DecimalType) -> Column:
    return value.try_cast(dtype).isNotNull()


def _low_order_digits(value: Column, dtype: DecimalType) -> Column:
    """Return the low-order digits that fit in `dtype`, preserving the sign."""
    return F.coalesce(
        value.try_cast(dtype), (value % _overflow_limit(dtype)).cast(dtype)
    )


def _scale_down(amount: Column, places: int) -> Column:
    """Shift an AMOUNT's decimal point left so that decimal place `places` becomes the sixth.

    Multiplication would lose precision on the largest amounts, so those are shifted as strings.
    """
    shift = _SPARK_MIN_SCALE - places
    fast_path = (
        amount.try_cast(DecimalType(_MAX_PRECISION - shift - 1, 6))
        * Decimal(10) ** -shift
    )
    sci_notation = F.concat(amount.cast("string"), F.lit(f"E-{shift}"))
    return F.coalesce(
        fast_path,
        sci_notation.cast(DecimalType(_MAX_PRECISION, _SPARK_MIN_SCALE + shift)),
    )


def _scale_up(scaled: Column, places: int) -> Column:
    """Reverse `_scale_down`, using a string cast if the result would overflow an AMOUNT."""
    sci_notation = F.concat(
        scaled.cast("string"), F.lit(f"E{_SPARK_MIN_SCALE - places}")
    )
    dtype = DecimalType(_MAX_PRECISION, places)
    fast_path = F.try_multiply(scaled, F.lit(10 ** (_SPARK_MIN_SCALE - places)))
    return F.coalesce(fast_path.cast(dtype), sci_notation.cast(dtype))
