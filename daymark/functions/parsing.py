"""Parsers that return null for malformed input instead of failing the job.

Spark's built-in casts are too permissive for ledger data (they accept "2025" as a date and
ignore tabs around a number), so each parser validates the format first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_EXPONENT = r"[eE][+-]?[0-9]++"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIMESTAMP = (
    rf"{_DATE}[T ]{_HOUR_MINUTE}:[0-5][0-9](?:\.[0-9]{{1,6}})?(?:Z|[+-]{_HOUR_MINUTE})?"
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_decimal(text: Column, dtype: DecimalType) -> Column:
    """Parse a number with optional sign, fraction and exponent, rounding half away from zero."""
    parsed = text.try_cast(dtype)
    # Check the magnitude first: casting 1e-99999999 to decimal would expand all of its zeros.
    magnitude = F.abs(text.try_cast("double"))
    with_exponent = F.when(magnitude < 1e-40, F.lit(0).cast(dtype)).when(
        magnitude < 1e40, parsed
    )
    return F.when(_matches_pattern(text, _NUMBER), parsed).when(
        _matches_pattern(text, _NUMBER + _EXPONENT), with_exponent
    )


def parse_long(text: Column) -> Column:
    """Parse an integer in any format `parse_decimal` accepts, so 1, 01 and 1.0 are equivalent."""
    return parse_decimal(text, DecimalType(19, 0)).try_cast("bigint")


def parse_date(text: Column) -> Column:
    """Parse a date in yyyy-MM-dd format."""
    return F.when(_matches_pattern(text, _DATE), text.try_cast("date"))


def parse_utc_time(text: Column) -> Column:
    """Parse an ISO timestamp to a `timestamp_ntz` in UTC.

    Values without an offset are treated as UTC, regardless of the session time zone.
    """
    sign = text.substr(-6, 1)
    offset_hours = text.substr(-6, 3).try_cast("int")
    offset_minutes = F.concat(sign, text.substr(-2, 2)).try_cast("int")
    local_time = F.left(text, F.length(text) - 6).try_cast("timestamp_ntz")
    utc_time = F.when(
        sign.isin("+", "-"),
        local_time - F.make_dt_interval(hours=offset_hours, mins=offset_minutes),
    ).otherwise(F.replace(text, F.lit("Z")).try_cast("timestamp_ntz"))
    return F.when(_matches_pattern(text, _TIMESTAMP), utc_time)


def parse_json_members(text: Column, *members: str) -> Column:
    """Extract top-level JSON members as a struct of strings; null if any of the JSON is invalid."""
    fields = ", ".join(f"`{member}`: string" for member in members)
    # The parser stops after the first value, so wrap the input in an array to reject trailing text.
    values = F.from_json(
        F.concat(F.lit("["), text, F.lit("]")),
        f"array<struct<{fields}>>",
        _STRICT_JSON_OPTIONS,
    )
    return F.when(F.array_size(values) == 1, values[0])
