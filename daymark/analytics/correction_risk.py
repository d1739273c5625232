"""Predict which bookings will be amended or cancelled, to review them before they distort PnL."""

from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.analytics.trade_history import first_bookings
from daymark.sources.storage import materialize

# Feature hashing keeps the model size fixed regardless of the number of books and traders.
_NUM_FEATURES = 2**14
# Precision of the Gaussian prior on the weights. Shrinks rare traders toward their book's rate.
_PRIOR_STRENGTH = 10.0
_MAX_ITERATIONS = 30
_LONG_DELAY_DAYS = 5


def _categorical_features() -> dict[str, Column]:
    """Return the categorical features available when a trade is first booked."""
    delay = F.col("delay_days")
    return {
        "book": F.col("book"),
        "trader": F.col("trader"),
        "side": F.col("side"),
        "hour": F.hour("booked_at_utc"),
        "delay": F.when(delay < 0, -1).when(
            delay >= 0, F.least(delay, F.lit(_LONG_DELAY_DAYS))
        ),
        "size": F.floor(F.log2("quantity")),
    }


def score_bookings(versions: DataFrame, training_end: datetime) -> DataFrame:
    """Train on trades first booked before `training_end` and score the remaining trades.

    The model is a logistic regression. Later versions of a trade are used only for the `corrected`
    label, so `risk` relies only on features available on the booking date.
    """
    features = {
        name: value.cast("string") for name, value in _categorical_features().items()
    }
    end = F.lit(training_end.astimezone(UTC).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )
    examples = materialize(
        first_bookings(versions)
        .dropna(subset="booked_at_utc")
        .withColumns({**features, "is_training": F.col("booked_at_utc") < end})
        .select("trade_id", "corrected", "is_training", *features)
    )
    training = examples.where("is_training")
    scoring = examples.where("NOT is_training")
    total_count, corrected_count = training.agg(
        F.count("*"), F.count_if("corrected")
    ).first()
    if corrected_count in (0, total_count):
        # With fewer than two classes to train on, fall back to the Laplace-smoothed base rate.
        risk = F.lit((corrected_count + 1) / (total_count + 2))
        return scoring.select("trade_id", "corrected", risk.alias("risk"))

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_FEATURES
    )
    # Aggregate identical examples into weighted rows to speed up each iteration.
    weighted = training.groupBy(
        *features, F.col("corrected").cast("double").alias("label")
    ).count()
    model = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_STRENGTH / total_count,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    ).fit(hasher.transform(weighted))
    return model.transform(hasher.transform(scoring)).select(
        "trade_id", "corrected", vector_to_array("probability")[1].alias("risk")
    )
