"""Detect provider restatements of previously stored prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daymark.models.prices import MEASURES, PRICE_KEY
from daymark.settings import Settings


def price_restatements(
    stored: DataFrame, source: DataFrame, check_days: int
) -> DataFrame:
    """Return the ticker-days that differ between two daily price tables, with values from both.

    The comparison window ends on the latest stored date and starts `check_days` before it. Later
    dates are new data, not restatements.
    """
    latest_date = stored.agg(F.max("trade_date")).scalar()
    in_check_window = F.col("trade_date").between(
        F.date_sub(latest_date, check_days), latest_date
    )

    def select_measures(prices: DataFrame, alias: str) -> DataFrame:
        filtered = prices.where(in_check_window & F.col("ticker").isNotNull())
        return filtered.select(*PRICE_KEY, F.struct(*MEASURES).alias(alias))

    old, new = F.col("stored"), F.col("source")
    difference = (
        F.when(old.isNull(), "missing_in_table")
        .when(new.isNull(), "missing_in_source")
        .otherwise("value_changed")
    )
    return (
        select_measures(stored, "stored")
        .join(select_measures(source, "source"), list(PRICE_KEY), "full")
        .where(
            F.greatest(
                *(~old[measure].eqNullSafe(new[measure]) for measure in MEASURES)
            )
        )
        .select(
            *PRICE_KEY,
            F.datediff(latest_date, "trade_date").alias("age_days"),
            difference.alias("difference"),
            *(
                F.col(name)[measure].alias(f"{name}_{measure}")
                for measure in MEASURES
                for name in ("stored", "source")
            ),
        )
    )


def restatement_depth(restatements: DataFrame) -> DataFrame:
    """Summarize restatements by difference type and age bucket to help size the lookback window."""
    age = F.col("age_days")
    age_bucket = (
        F.when(age <= 5, "0-5 days")
        .when(age <= 10, "6-10 days")
        .when(age <= 30, "11-30 days")
        .otherwise("over 30 days")
    )
    return (
        restatements.groupBy("difference", age_bucket.alias("age_bucket"))
        .agg(
            F.count("*").alias("ticker_days"),
            F.count_distinct("trade_date").alias("trade_dates"),
            F.max(age).alias("oldest_age_days"),
        )
        .orderBy("difference", "oldest_age_days")
    )


def lookback_coverage(restatements: DataFrame) -> DataFrame:
    """Compute cumulative restatement coverage by lookback length, per difference type.

    Returns a row for each length at which coverage increases, so at most one per compared day.
    """
    difference_window = Window.partitionBy("difference")
    cumulative_count = F.sum("count").over(difference_window.orderBy("age_days"))
    return (
        restatements.groupBy("difference", "age_days")
        .count()
        .select(
            "difference",
            F.col("age_days").alias("lookback_days"),
            cumulative_count.alias("ticker_days_reached"),
            (cumulative_count / F.sum("count").over(difference_window)).alias(
                "share_reached"
            ),
        )
    )


def restatements_outside_lookback(
    merged: DataFrame, source: DataFrame, settings: Settings
) -> DataFrame:
    """Return restatements older than the merge lookback window, which require a full refresh."""
    restated = price_restatements(merged, source, settings.restatement_check_days)
    return restated.where(F.col("age_days") > settings.lookback_days)
