"""Audits of load runs and ingested files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from daymark.functions.decimals import zero_if_null
from daymark.functions.rows import row_hash
from daymark.operators.frames import union_all
from daymark.sources.inputs import TRADE_COLUMNS
from daymark.sources.storage import materialize


def recent_load_runs(load_runs: DataFrame, count: int = 10) -> DataFrame:
    """Return the most recent runs regardless of status, ranked newest first."""
    newest_first = [F.desc("started_at"), F.asc("run_id")]
    return (
        load_runs.orderBy(*newest_first)
        .limit(count)
        .select(
            F.row_number().over(Window.orderBy(*newest_first)).alias("recency"),
            "run_id",
            "started_at",
            "status",
            "files_found",
            "files_uploaded",
            "files_loaded",
            "rows_loaded",
            "error_message",
        )
    )


def load_file_results(load_runs: DataFrame) -> DataFrame:
    """Explode the load results into one row per file per run."""
    return load_runs.select(
        "run_id",
        F.col("status").alias("run_status"),
        F.posexplode("copy_results").alias("position", "result"),
    ).select("run_id", "position", "run_status", "result.*")


def logged_loads(load_runs: DataFrame) -> DataFrame:
    """Return the logged count of loaded rows for each run and file."""
    is_loaded = F.upper("status").isin("LOADED", "PARTIALLY_LOADED")
    return (
        load_file_results(load_runs)
        .where(is_loaded & F.col("file").isNotNull())
        .groupBy("run_id", "file")
        .agg(F.sum(zero_if_null("rows_loaded")).alias("logged_rows"))
    )


def load_audit(raw_trades: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Reconcile raw table row counts against the load log for each run and file."""
    raw_counts = raw_trades.groupBy(
        F.col("_load_run_id").alias("run_id"), F.col("_source_file").alias("file")
    ).agg(F.count("*").alias("raw_rows"))
    verdict = (
        F.when(F.col("logged_rows").isNull(), "not_in_log")
        .when(zero_if_null("raw_rows") == F.col("logged_rows"), "ok")
        .when(F.col("raw_rows").isNull(), "not_in_raw")
        .otherwise("count_differs")
    )
    joined = raw_counts.join(logged_loads(load_runs), ["run_id", "file"], "full")
    return joined.withColumn("verdict", verdict)


def resent_files(raw_trades: DataFrame) -> DataFrame:
    """Find duplicate files loaded under a new name, and pair each with its earliest copy.

    A sum of row hashes fingerprints a file without collecting its rows. Files are then compared
    row by row, but only with the earliest file of the same fingerprint, to avoid pairwise
    comparison. Files that differ from it (hash collisions) are compared again among themselves.
    """
    trades = raw_trades.withColumnRenamed("_source_file", "file")
    record_hash = row_hash("_source_row_number", *TRADE_COLUMNS).cast(
        DecimalType(19, 0)
    )
    files = materialize(
        trades.groupBy("file").agg(
            F.count("*").alias("row_count"),
            F.sum(record_hash).alias("fingerprint"),
            F.min("_loaded_at").alias("loaded_at"),
        )
    )
    records = trades.select(
        "file", "_source_row_number", F.struct(*TRADE_COLUMNS).alias("content")
    )
    duplicates = []
    while not duplicates or not files.isEmpty():
        compared = materialize(_compare_with_earliest(files, records))
        duplicates.append(
            compared.where("is_copy").select("file", "original_file", "row_count")
        )
        files = compared.where("NOT is_copy").select(files.columns)
    return union_all(duplicates)


def _compare_with_earliest(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return all but the earliest file per fingerprint, adding `original_file` and `is_copy`."""
    originals = files.groupBy("row_count", "fingerprint").agg(
        F.min_by("file", F.struct("loaded_at", "file")).alias("original_file")
    )
    candidates = materialize(
        files.join(originals, ["row_count", "fingerprint"]).where(
            "file != original_file"
        )
    )
    original_records = records.withColumnRenamed("file", "original_file").join(
        candidates.select("original_file").distinct(), "original_file", "semi"
    )
    match_counts = (
        records.join(candidates, "file")
        .join(original_records, original_records.columns, "semi")
        .groupBy("file")
        .count()
    )
    is_copy = F.col("count").eqNullSafe(F.col("row_count"))
    return (
        candidates.join(match_counts, "file", "left")
        .withColumn("is_copy", is_copy)
        .drop("count")
    )
