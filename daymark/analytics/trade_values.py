"""Trade-level analytics: USD cash values, price checks against market closes and size statistics.

If the live trades aren't materialized, pass the typed rows as `drawn_from` to avoid recomputation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.functions.decimals import AMOUNT, divide, safe_ratio
from daymark.models.fx import usd_rate, with_effective_rate
from daymark.operators.asof import asof_join

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error within a group is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000
# 2 ** 14 buckets give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def trade_cash_in_usd(trades: DataFrame, staged_rates: DataFrame) -> DataFrame:
    """Convert each live trade's cash flow to USD at the FX rate effective on its trade date."""
    return with_effective_rate(trades, staged_rates).select(
        "trade_id",
        "currency",
        "trade_date",
        "cash_flow",
        "rate_date",
        usd_rate().alias("usd_fx_rate"),
        divide(F.col("cash_flow"), usd_rate(), places=2).alias("cash_flow_usd"),
    )


def trade_price_vs_close(
    trades: DataFrame,
    closes: DataFrame,
    staged_rates: DataFrame,
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Compute the ratio of each live trade's price to the latest close in the trade currency.

    A ratio far from 1 indicates a data entry error.
    """
    price_history = closes.select(
        F.col("ticker").alias("instrument"),
        F.col("trade_date").alias("price_date"),
        F.col("close_price").alias("close_price_usd"),
    )
    priced = asof_join(
        trades, price_history, ["instrument"], "trade_date", "price_date", drawn_from
    )
    local_close = F.col("close_price_usd").cast("double") * usd_rate().cast("double")
    return with_effective_rate(priced, staged_rates).select(
        "trade_id",
        "instrument",
        "currency",
        "trade_date",
        "price",
        "price_date",
        "close_price_usd",
        usd_rate().alias("usd_fx_rate"),
        safe_ratio(F.col("price"), local_close).alias("price_ratio"),
    )


def approx_trade_size_quantiles(trades: DataFrame) -> DataFrame:
    """Estimate trade size quantiles per instrument and currency using mergeable sketches."""
    group_keys = ["instrument", "currency"]
    sizes = trades.select(*group_keys, F.abs("cash_flow").alias("size")).dropna()
    size_double = F.col("size").cast("double")
    quantiles = F.percentile_approx(
        size_double, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    # The sketch stores doubles, which can lose precision on large sizes. Look up the exact decimal.
    large_sizes = (
        sizes.where(F.col("size") >= 10**9)
        .groupBy(*group_keys, size_double.alias("picked"))
        .agg(F.min("size").alias("size"))
    )
    size = F.coalesce("size", F.col("picked").try_cast(AMOUNT))
    return (
        sizes.groupBy(*group_keys)
        .agg(F.count("*").alias("trades"), quantiles.alias("quantiles"))
        .select(
            *group_keys, "trades", F.posexplode("quantiles").alias("place", "picked")
        )
        .join(large_sizes, [*group_keys, "picked"], "left")
        .groupBy(*group_keys, "trades")
        .agg(
            *(
                F.max(F.when(F.col("place") == index, size)).alias(name)
                for index, name in enumerate(_QUANTILES)
            )
        )
    )


def approx_distinct_activity(typed_trades: DataFrame) -> DataFrame:
    """Estimate distinct trades and instruments per book, by month and overall (null month).

    Duplicates don't affect a HyperLogLog sketch, so replayed rows need no deduplication. The
    overall counts come from merging the monthly sketches, which avoids a second pass.
    """
    monthly = (
        typed_trades.dropna(subset=["book", "trade_date"])
        .groupBy("book", F.trunc("trade_date", "month").alias("month"))
        .agg(
            F.count("*").alias("raw_rows"),
            F.hll_sketch_agg("trade_id", _HLL_LG_CONFIG_K).alias("trades"),
            F.hll_sketch_agg("instrument", _HLL_LG_CONFIG_K).alias("instruments"),
        )
    )
    return monthly.groupingSets([["book", "month"], ["book"]], "book", "month").agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("trades")).alias("approx_trades"),
        F.hll_sketch_estimate(F.hll_union_agg("instruments")).alias(
            "approx_instruments"
        ),
    )
