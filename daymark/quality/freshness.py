"""Freshness checks for the market feeds and the loader."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.functions.times import hours_between, utc_midnight
from daymark.operators.frames import union_all

# The (warn, error) age thresholds per source. The market feeds normally lag about 90 days.
AGE_LIMITS = {
    "price_feed": (timedelta(days=100), timedelta(days=150)),
    "fx_feed": (timedelta(days=100), timedelta(days=150)),
    "load_runs": (timedelta(hours=26), timedelta(hours=74)),
}


def source_freshness(
    price_feed: DataFrame,
    fx_feed: DataFrame,
    load_runs: DataFrame,
    check_times: Sequence[datetime],
) -> DataFrame:
    """Return the age and status (pass, warn or error) of each source at each check time."""
    successful_runs = load_runs.where(F.col("status") == "SUCCEEDED")
    latest_timestamps = {
        "price_feed": price_feed.select(utc_midnight(F.max("date"))),
        "fx_feed": fx_feed.select(utc_midnight(F.max("date"))),
        "load_runs": successful_runs.select(F.max("finished_at")),
    }
    return union_all(
        _evaluate_freshness(source, df, check_times)
        for source, df in latest_timestamps.items()
    )


def _evaluate_freshness(
    source: str, latest_timestamp: DataFrame, check_times: Sequence[datetime]
) -> DataFrame:
    warn_after, fail_after = (
        limit / timedelta(hours=1) for limit in AGE_LIMITS[source]
    )
    age = hours_between(F.col("newest_at"), F.col("checked_at"))
    status = (
        F.when(age <= warn_after, "pass")
        .when(age <= fail_after, "warn")
        .otherwise("error")
    )
    return (
        latest_timestamp.toDF("newest_at")
        .withColumn("checked_at", F.explode(F.lit(list(check_times))))
        .select(
            F.lit(source).alias("source"),
            "checked_at",
            "newest_at",
            age.alias("age_hours"),
            status.alias("status"),
        )
    )
