"""Trade version history and booking quality metrics derived from the audit trail."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.functions.rows import all_not_null
from daymark.models.trades import VERSION_KEY
from daymark.operators.frames import join_null_safe
from daymark.operators.ordered import OrderedWindow

_AUDITED_FIELDS = (
    "book",
    "trader",
    "instrument",
    "side",
    "quantity",
    "price",
    "currency",
    "trade_date",
)


def trade_version_history(
    versions: DataFrame,
    drawn_from: DataFrame | None = None,
    single: DataFrame | None = None,
) -> DataFrame:
    """Return the validity interval and changed fields of each trade version.

    Trades known to have only one version can be passed separately as `single`. They have no
    previous or next version, so they skip the shuffle.
    """

    def select_audit_fields(df: DataFrame) -> DataFrame:
        valid_versions = df.where(all_not_null(*VERSION_KEY))
        return valid_versions.select(
            *VERSION_KEY, "status", "booked_at_utc", *_AUDITED_FIELDS
        )

    window = OrderedWindow.of(
        select_audit_fields(versions), ["trade_id"], ["version"], drawn_from
    )
    with_lag_lead = window.previous_row("previous", *_AUDITED_FIELDS).next_row(
        "next", "booked_at_utc"
    )
    history = with_lag_lead.rows
    if single is not None:
        history = history.unionByName(
            select_audit_fields(single), allowMissingColumns=True
        )
    previous = F.col("previous")
    changed_fields = [
        F.when(previous.isNotNull() & ~previous[field].eqNullSafe(F.col(field)), field)
        for field in _AUDITED_FIELDS
    ]
    return history.select(
        *VERSION_KEY,
        "status",
        F.col("booked_at_utc").alias("valid_from"),
        F.col("next.booked_at_utc").alias("valid_to"),
        F.col("next").isNull().alias("is_latest"),
        F.array_compact(F.array(*changed_fields)).alias("changed_fields"),
    )


def trades_as_known(previous_trades: DataFrame, current_trades: DataFrame) -> DataFrame:
    """Label each live trade in an earlier snapshot as unchanged, amended or removed since then."""
    latest_versions = current_trades.select(
        "trade_id", F.struct("current_version").alias("now")
    )
    later_change = (
        F.when(F.col("now").isNull(), "removed")
        .when(
            F.col("now.current_version").eqNullSafe(F.col("current_version")),
            "unchanged",
        )
        .otherwise("amended")
    )
    joined = join_null_safe(previous_trades, latest_versions, ["trade_id"], "left")
    return joined.withColumn("later_change", later_change).drop("now")


def first_bookings(versions: DataFrame) -> DataFrame:
    """Return version 1 of each trade with its `delay_days` and correction flags.

    `corrected` is true if any later version exists; `amended` and `cancelled` are true if a later
    version has the corresponding status.
    """
    status = F.col("status")
    correction_flags = (
        versions.where(F.col("version") > 1)
        .groupBy("trade_id")
        .agg(
            F.lit(True).alias("corrected"),
            F.bool_or(status == "AMEND").alias("amended"),
            F.bool_or(status == "CANCEL").alias("cancelled"),
        )
    )
    return (
        versions.where((F.col("version") == 1) & F.col("trade_id").isNotNull())
        .join(correction_flags, "trade_id", "left")
        .fillna(False, ["corrected", "amended", "cancelled"])
        .withColumn(
            "delay_days", F.datediff(F.col("booked_at_utc").cast("date"), "trade_date")
        )
    )


def booking_quality(versions: DataFrame) -> DataFrame:
    """Count backdated, amended and cancelled trades per book and month."""
    return (
        first_bookings(versions)
        .dropna(subset="trade_date")
        .groupBy("book", F.trunc("trade_date", "month").alias("month"))
        .agg(
            F.count("*").alias("trades"),
            F.count_if(F.col("delay_days") > 0).alias("back_dated"),
            F.max("delay_days").alias("max_delay_days"),
            F.count_if("amended").alias("amended"),
            F.count_if("cancelled").alias("cancelled"),
        )
    )
