"""Recover from bad trade files: purge them, exclude them from future loads, and load their resends.

Deduplication keeps the first arrival of each trade version, so a corrected resend has no effect
while the bad delivery is still in the raw table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.models.graph import Models
from daymark.plans.build import publish_check_results
from daymark.plans.load import load_files
from daymark.plans.purge import purge_malformed_deliveries
from daymark.quality.summary import run_checks
from daymark.sources.landing import LandingFolder
from daymark.sources.warehouse import Warehouse

_FILE_COLUMN = "_source_file"
# Not needed to check or count the trade versions.
_UNUSED_COLUMNS = ("_source_row_number", "_load_run_id", "_loaded_at", "times_loaded")


def recover_bad_deliveries(warehouse: Warehouse, landing_dir: str) -> DataFrame:
    """Permanently purge deliveries with malformed values, then load all pending files.

    The landing folder is not modified. Trade version check results are published as
    `check_summary` before and after. For each file in the raw table at any point during recovery,
    returns its row counts (before, purged and after) and the number of trade versions it supplied.
    """
    versions_before = _check_and_count_versions(warehouse, "versions_before")
    purge_counts = (
        purge_malformed_deliveries(warehouse, keep_out=True)
        .groupBy(_FILE_COLUMN)
        .agg(
            F.sum("rows_before").alias("rows_before"),
            F.sum(F.col("rows_before") - F.col("rows_after")).alias("rows_purged"),
        )
    )
    while load_files(LandingFolder(warehouse.spark, landing_dir), warehouse).new_files:
        continue
    return (
        purge_counts.join(
            _count_by_file(warehouse.read("raw_trades"), "rows_after"),
            _FILE_COLUMN,
            "full",
        )
        .join(versions_before, _FILE_COLUMN, "left")
        .join(
            _check_and_count_versions(warehouse, "versions_after"), _FILE_COLUMN, "left"
        )
        .fillna(0)
    )


def _count_by_file(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy(_FILE_COLUMN).agg(F.count("*").alias(name))


def _check_and_count_versions(warehouse: Warehouse, name: str) -> DataFrame:
    """Run checks on the trade versions in the current raw table, and count them by file."""
    models = Models(
        warehouse.spark, warehouse.path, raw_trades=warehouse.read("raw_trades")
    )
    versions = models.trade_versions.drop(*_UNUSED_COLUMNS)
    models = models.using(trade_versions=versions).materialized("trade_versions")
    publish_check_results(warehouse, run_checks(models, ["trade_versions"]))
    return _count_by_file(models.trade_versions, name)
