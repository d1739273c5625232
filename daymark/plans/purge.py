"""Purge file deliveries from the raw table so that corrected files can be resent.

A delivery is the set of rows that one load run ingested from one file. By default the file is also
removed from the file history, so a corrected file can be loaded under the same name. With
`keep_out`, that name is permanently excluded, and the bad file can stay in the landing folder.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.operators.frames import join_null_safe
from daymark.plans.file_history import (
    KEPT_OUT,
    read_file_history,
    build_file_history,
    write_file_history,
)
from daymark.quality.trades import is_malformed
from daymark.sources.storage import materialize
from daymark.sources.warehouse import Warehouse

DELIVERY_KEY = ["_load_run_id", "_source_file"]


def purge_deliveries(
    warehouse: Warehouse, deliveries: DataFrame, keep_out: bool = False
) -> None:
    """Delete all rows of the given deliveries, rewriting only the folders that contain them."""
    raw_table, deliveries = warehouse.table("raw_trades"), deliveries.select(
        DELIVERY_KEY
    )
    folders = raw_table.folders_holding(deliveries)
    if not folders:
        return
    staged = raw_table.stage_rewrite(
        folders, lambda df: join_null_safe(df, deliveries, DELIVERY_KEY, "anti")
    )
    affected_files = build_file_history(
        join_null_safe(
            raw_table.read_folders(folders), deliveries, DELIVERY_KEY, "semi"
        )
    )
    fully_purged_files = affected_files.join(
        build_file_history(raw_table.read(staged)), "file_name", "anti"
    )
    history = read_file_history(warehouse).join(fully_purged_files, "file_name", "anti")
    if keep_out:
        history = history.unionByName(
            fully_purged_files.withColumn("state", F.lit(KEPT_OUT))
        )
    raw_table.publish(replace(staged, notes=write_file_history(warehouse, history)))


def purge_malformed_deliveries(
    warehouse: Warehouse, keep_out: bool = False
) -> DataFrame:
    """Purge deliveries with malformed values. Return row counts per delivery, before and after."""
    counts_before = materialize(
        warehouse.read("raw_trades")
        .groupBy(DELIVERY_KEY)
        .agg(
            F.count("*").alias("rows_before"),
            F.count_if(is_malformed()).alias("bad_rows"),
        )
    )
    purge_deliveries(warehouse, counts_before.where(F.col("bad_rows") > 0), keep_out)
    counts_after = (
        warehouse.read("raw_trades")
        .groupBy(DELIVERY_KEY)
        .agg(F.count("*").alias("rows_after"))
    )
    return counts_before.join(counts_after, DELIVERY_KEY, "left").fillna(
        {"rows_after": 0}
    )
