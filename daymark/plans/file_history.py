"""Track which files have been loaded into the raw table without scanning it.

The `file_history` table has one row per file name. Each raw table version references its matching
history version, so the two stay consistent even when the raw table is restored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.operators.frames import create_small_dataframe, upsert
from daymark.quality.loads import logged_loads
from daymark.sources.inputs import SCHEMAS
from daymark.sources.warehouse import Warehouse

# File `state` values: has rows in the raw table, had only a header, or was permanently purged.
STORED = "stored"
HEADER_ONLY = "header_only"
KEPT_OUT = "kept_out"

_HISTORY = "file_history"


def read_or_empty(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Read the raw table or the run log, returning an empty DataFrame before the first load."""
    if warehouse.has(table_name):
        return warehouse.read(table_name)
    return create_small_dataframe(warehouse.spark, [], SCHEMAS[table_name])


def build_file_history(raw_trades_df: DataFrame, state: str = STORED) -> DataFrame:
    """Build a history with one row per distinct source file, all in the given state."""
    file_names_df = raw_trades_df.select(
        F.col("_source_file").alias("file_name")
    ).distinct()
    return file_names_df.withColumn("state", F.lit(state))


def has_file_history(warehouse: Warehouse) -> bool:
    return warehouse.table("raw_trades").note(_HISTORY) is not None


def read_file_history(warehouse: Warehouse) -> DataFrame:
    """Return the `file_name` and `state` of each known file.

    An adopted raw table has no stored history until its first load or purge, so it is scanned.
    """
    table = warehouse.table(_HISTORY)
    if version_number := warehouse.table("raw_trades").note(_HISTORY):
        return table.read(table.version(version_number))
    loads_df = logged_loads(read_or_empty(warehouse, "load_runs"))
    header_only_df = loads_df.where(F.col("logged_rows") == 0).withColumnRenamed(
        "file", "_source_file"
    )
    stored_df = build_file_history(read_or_empty(warehouse, "raw_trades"))
    return upsert(
        build_file_history(header_only_df, HEADER_ONLY), stored_df, ["file_name"]
    )


def write_file_history(warehouse: Warehouse, history: DataFrame) -> dict:
    """Write a new history version and return the metadata that references it.

    The version takes effect once the raw table is published with that metadata as its `notes`.
    """
    table = warehouse.table(_HISTORY)
    table.replace(history)
    return {_HISTORY: table.current_number()}
