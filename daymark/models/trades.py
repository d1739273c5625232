"""Parse and deduplicate the raw trade log to derive the live trades.

A trade is a series of versions: NEW, then any number of AMENDs, and an optional CANCEL. The log
stores every version as strings, including duplicates from replays.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from daymark.functions.decimals import AMOUNT
from daymark.functions.parsing import (
    parse_date,
    parse_decimal,
    parse_long,
    parse_utc_time,
)

VERSION_KEY = ("trade_id", "version")
ARRIVAL_ORDER = ("_loaded_at", "_source_file", "_source_row_number")


def typed_values() -> dict[str, Column]:
    """Map each raw trade column name to its parsing expression."""
    return {
        "trade_id": F.trim("trade_id"),
        "version": parse_long(F.trim("version")),
        "status": F.upper(F.trim("status")),
        "book": F.trim("book"),
        "trader": F.trim("trader"),
        "instrument": F.upper(F.trim("instrument")),
        "side": F.upper(F.trim("side")),
        "quantity": parse_decimal(F.trim("quantity"), DecimalType(18, 0)),
        "price": parse_decimal(F.trim("price"), DecimalType(18, 6)),
        "currency": F.upper(F.trim("currency")),
        "trade_date": parse_date(F.trim("trade_date")),
        "booked_at": parse_utc_time(F.trim("booked_at")),
    }


def typed_trades(raw_trades: DataFrame) -> DataFrame:
    """Parse raw strings into typed columns. Malformed values become null for the checks to flag."""
    return raw_trades.select(
        *(expr.alias(name) for name, expr in typed_values().items()),
        "_source_file",
        "_source_row_number",
        "_load_run_id",
        "_loaded_at",
    ).withColumnRenamed("booked_at", "booked_at_utc")


def _first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Tasks drop their other rows before the shuffle, avoiding skew."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") == 1).drop("rank")


def first_arrivals(typed_df: DataFrame) -> DataFrame:
    """Return `trade_versions` without the load count, in a form that supports column pruning."""
    return _first_row_per_key(typed_df, VERSION_KEY, ARRIVAL_ORDER)


def trade_versions(typed_df: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Deduplicate trade versions, keeping the first arrival and counting how often each was loaded.

    An aggregate is used instead of a window, so any number of replays is combined before the
    shuffle and streaming input is supported. `extra_aggs` are added as output columns.
    """
    value_cols = [column for column in typed_df.columns if column not in VERSION_KEY]
    # Leading with the sort keys stores them only once and makes the minimum struct the first arrival.
    row_struct = F.struct(
        *ARRIVAL_ORDER,
        *(column for column in value_cols if column not in ARRIVAL_ORDER),
    )
    return (
        typed_df.groupBy(*VERSION_KEY)
        .agg(
            F.min(row_struct).alias("first"),
            F.count("*").alias("times_loaded"),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
        .select(
            *VERSION_KEY,
            *(f"first.`{column}`" for column in value_cols),
            "times_loaded",
            *extra_aggs,
        )
    )


def trade_versions_from_split(
    unique_df: DataFrame, remaining_df: DataFrame
) -> DataFrame:
    """Build `trade_versions` from split typed rows, where `unique_df` is known to have no replays."""
    loaded_once = unique_df.withColumn("times_loaded", F.lit(1).cast("bigint"))
    return trade_versions(remaining_df).unionByName(loaded_once)


def _highest_version_first() -> list[Column]:
    version = F.col("version")
    return [version.isNull(), F.bitwise_not(version)]


def precedence_order() -> list[Column]:
    """Return ascending sort keys that rank a trade's winning version first.

    The first arrival of the highest version takes precedence; null versions sort last.
    """
    return [*_highest_version_first(), *map(F.col, ARRIVAL_ORDER)]


def is_live() -> Column:
    """Return whether a trade's winning version has a non-null status other than CANCEL."""
    return F.coalesce(F.col("status") != "CANCEL", F.lit(False))


def _signed_quantity() -> Column:
    quantity = F.col("quantity")
    return F.when(F.col("side") == "SELL", -quantity).otherwise(quantity)


def live_trade_columns() -> list[Column | str]:
    """Return a live trade's columns from its winning version. Buys are cash outflows, sells inflows."""
    return _trade_columns(_signed_quantity())


def _trade_columns(signed_quantity: Column) -> list[Column | str]:
    return [
        "trade_id",
        F.col("version").alias("current_version"),
        "book",
        "trader",
        "instrument",
        "side",
        "quantity",
        signed_quantity.alias("signed_quantity"),
        "price",
        "currency",
        "trade_date",
        "booked_at_utc",
        (-signed_quantity * F.col("price")).cast(AMOUNT).alias("cash_flow"),
    ]


def select_winning_versions(
    versions: DataFrame, with_replays: bool = True
) -> DataFrame:
    """Return the highest version of each trade, including cancellations.

    `versions` may contain replays, so passing the typed rows directly saves a shuffle. Without
    replays, rows are ranked by version alone and the arrival order columns need not be shuffled.
    """
    order_by = precedence_order() if with_replays else _highest_version_first()
    return _first_row_per_key(versions, ["trade_id"], order_by)


def trades_current(versions: DataFrame, with_replays: bool = True) -> DataFrame:
    """Return the live trades, with amendments applied and cancelled trades removed.

    Status and side are evaluated before the sort, where a string takes twice the space of a number.
    """
    candidates = versions.withColumns(
        {"_live": is_live(), "_signed": _signed_quantity()}
    )
    live_trades = select_winning_versions(candidates, with_replays).where("_live")
    return live_trades.select(*_trade_columns(F.col("_signed")))


def current_trades_from_split(
    unique_df: DataFrame, remaining_df: DataFrame
) -> DataFrame:
    """Build `trades_current` from split versions, where trades in `unique_df` have only one version."""
    single_version_trades = unique_df.where(is_live()).select(*live_trade_columns())
    return trades_current(remaining_df, with_replays=False).unionByName(
        single_version_trades
    )
