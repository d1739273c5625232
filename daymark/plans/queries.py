"""Run jobs against a folder of input tables and return their results.

Unless given a target, each job uses a temporary warehouse, so published tables are unaffected. If a
job needs existing tables, they are first built from the previous build's snapshot of the price feed.
"""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.models.graph import MODEL_NAMES, Inputs, Models, with_dependents
from daymark.models.positions import POSITION_KEY
from daymark.models.prices import PRICE_KEY
from daymark.operators.frames import create_small_dataframe, union_all
from daymark.plans.build import build
from daymark.plans.position_updates import update_positions
from daymark.plans.purge import purge_malformed_deliveries
from daymark.session import SHUFFLE_CLEANUP_CONFIG, JobPool, temporary_defaults
from daymark.sources.tables import ColumnsChangedError
from daymark.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

MARKET_TABLES = ("prices_daily", "stock_history")
DEFAULT_INCREMENT_START = datetime(2025, 6, 16, tzinfo=UTC)

# The largest models, mapped to the key columns that group their related rows.
_SERIES_KEYS = {
    "staged_prices": PRICE_KEY,
    "daily_positions": POSITION_KEY,
    "position_pnl": POSITION_KEY,
    "risk_exposure": POSITION_KEY,
}


def full_refresh(
    spark: SparkSession, inputs: Inputs, target: str | None = None
) -> DataFrame:
    """Rebuild every model and return the row and null counts of each published table."""
    warehouse = Warehouse(spark, target)
    build(Models.of(spark, inputs), warehouse)

    def count_rows_and_nulls(name: str) -> DataFrame:
        df = warehouse.read(name)
        null_cells = sum(F.count_if(F.col(column).isNull()) for column in df.columns)
        return df.agg(
            F.lit(name).alias("model"),
            F.count("*").alias("row_count"),
            null_cells.alias("null_cells"),
        )

    return union_all(map(count_rows_and_nulls, MODEL_NAMES))


def gated_build(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build the prior and current feeds with blocking checks; report status and published row counts."""
    models = Models.of(spark, inputs)
    warehouse = Warehouse(spark)
    report = []
    for run, run_models in enumerate((models.on_prior_feed(), models), start=1):
        result = build(run_models, warehouse, gated=True)
        logger.info("run %d %s", run, "failed" if result.failed else "succeeded")
        for name, outcome in result.outcomes.items():
            visible_rows = warehouse.read(name).count() if warehouse.has(name) else None
            report.append((run, name, outcome.status, visible_rows))
    return create_small_dataframe(
        spark, report, "run int, model string, status string, visible_rows bigint"
    )


def _build_merged_warehouse(models: Models, tables: tuple[str, ...]) -> Warehouse:
    """Build the tables from the prior feed in a temporary warehouse, then merge the current feed."""
    warehouse = Warehouse(models.spark)
    build(models.on_prior_feed(), warehouse, only=tables)
    build(models, warehouse, only=tables, incremental=True)
    return warehouse


def prices_incremental_merge(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the stored daily prices after merging the current feed's lookback window."""
    return _build_merged_warehouse(Models.of(spark, inputs), ("prices_daily",)).read(
        "prices_daily"
    )


def stock_history_incremental(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the stored stock history after merging recent days and deleting withdrawn closes."""
    return _build_merged_warehouse(Models.of(spark, inputs), MARKET_TABLES).read(
        "stock_history"
    )


def restore_stock_history(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Merge the stock history, roll it back, and return daily totals for each published state."""
    models = Models.of(spark, inputs)
    warehouse = Warehouse(spark)
    table = warehouse.table("stock_history")
    build(models.on_prior_feed(), warehouse, only=MARKET_TABLES)
    snapshots = {"before": table.read()}
    build(models, warehouse, only=MARKET_TABLES, incremental=True)
    snapshots["merged"] = table.read()
    table.restore()
    snapshots["restored"] = table.read()
    return union_all(
        df.groupBy(F.lit(state).alias("state"), "trade_date").agg(
            F.count("*").alias("row_count"),
            F.sum("close_price_usd").alias("close_total"),
        )
        for state, df in snapshots.items()
    )


def add_report_currency(
    spark: SparkSession, inputs: Inputs, currency: str = "CHF"
) -> DataFrame:
    """Add a report currency to the stock history, rebuilding it when the merge hits a schema mismatch."""
    models = Models.of(spark, inputs)
    warehouse = Warehouse(spark)
    build(models.on_prior_feed(), warehouse, only=["stock_history"])
    currencies = (*models.settings.report_currencies, currency)
    updated_models = models.with_settings(report_currencies=currencies)
    try:
        build(updated_models, warehouse, only=["stock_history"], incremental=True)
    except ColumnsChangedError as error:
        logger.info("merge refused: %s", error)
        build(updated_models, warehouse, only=["stock_history"])
    return warehouse.read("stock_history")


def purge_bad_files(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Purge malformed deliveries from a copy of the raw table and return row counts per delivery."""
    warehouse = Warehouse(spark)
    warehouse.table("raw_trades").replace(Models.of(spark, inputs).raw_trades)
    return purge_malformed_deliveries(warehouse)


def positions_incremental(
    spark: SparkSession,
    inputs: Inputs,
    increment_start: datetime = DEFAULT_INCREMENT_START,
) -> DataFrame:
    """Build daily positions as of `increment_start`, then apply later data in a single increment."""
    models = Models.of(spark, inputs)
    warehouse = Warehouse(spark)
    raw_table = warehouse.table("raw_trades")
    is_before_cutoff = F.col("_loaded_at") < increment_start
    cutoff_date = increment_start.astimezone(UTC).date()
    raw_table.replace(models.raw_trades.where(is_before_cutoff))
    update_positions(warehouse, models.trading_days.where(F.col("day") < cutoff_date))
    raw_table.append(models.raw_trades.where(~is_before_cutoff))
    update_positions(warehouse, models.trading_days)
    return warehouse.read("daily_positions")
