"""Append each new trade file to the raw table exactly once, and log every run.

The file history is published atomically with the rows, so a crash cannot leave them inconsistent.
A file resent under a new name is loaded again and deduplicated by the downstream models.
"""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.operators.frames import create_small_dataframe, upsert
from daymark.plans.file_history import (
    HEADER_ONLY,
    STORED,
    read_file_history,
    has_file_history,
    write_file_history,
)
from daymark.session import JobPool
from daymark.sources.inputs import LOAD_RUNS_SCHEMA, SCHEMAS, input_path
from daymark.sources.landing import LandingFolder
from daymark.sources.storage import cached
from daymark.sources.tables import Version
from daymark.sources.trade_files import OK, validate_file_layouts, parse_trade_records
from daymark.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

Clock = Callable[[], datetime]

_MAX_ERROR_CHARACTERS = 4_000


class FilesRefusedError(Exception):
    """At least one trade file has an invalid layout, so no files were loaded."""


@dataclass(frozen=True)
class LoadRun:
    """A single load run. `new_files` maps each file it attempted to load to its row count."""

    run_id: str
    started_at: datetime
    files_found: int
    new_files: dict[str, int]

    @property
    def rows(self) -> int:
        return sum(self.new_files.values())


def utc_now() -> datetime:
    return datetime.now(UTC)


def register_existing_tables(
    warehouse: Warehouse, data_dir: str, *table_names: str
) -> None:
    """Register an existing raw table or run log in `data_dir` without copying its data."""
    for name in table_names:
        warehouse.table(name).adopt(input_path(data_dir, name), SCHEMAS[name])


def check_files(landing: LandingFolder, history_df: DataFrame) -> DataFrame:
    """Validate each trade file's layout and look up its load status, without loading it (dry run).

    `already_loaded` is true if the raw table has rows from the file. `is_new` is true unless the
    file is already loaded, was permanently purged, or was loaded header-only and still has no data.
    """
    state = F.col("state")
    has_new_data = (state == HEADER_ONLY) & (F.col("data_records") > 0)
    flags = {
        "already_loaded": state.eqNullSafe(STORED),
        "is_new": state.isNull() | has_new_data,
    }
    validation_df = validate_file_layouts(landing.listing(), landing.pieces())
    return (
        validation_df.join(history_df, "file_name", "left")
        .withColumns(flags)
        .drop("state")
    )


def require_valid_files(checked_df: DataFrame) -> None:
    """Raise FilesRefusedError if any file failed validation, reporting the first one."""
    detail = F.struct("file_name", "verdict", "line_number", "field_count")
    count, first = (
        checked_df.where(F.col("verdict") != OK)
        .agg(F.count("*"), F.min(detail))
        .first()
    )
    if count:
        reason = first.verdict
        if first.line_number:
            reason += f", line {first.line_number} has {first.field_count} fields"
        raise FilesRefusedError(
            f"{count} file(s) refused, first {first.file_name}: {reason}"
        )


def load_files(
    landing: LandingFolder,
    warehouse: Warehouse,
    clock: Clock = utc_now,
    approve: Callable[[LoadRun], None] | None = None,
) -> LoadRun:
    """Validate all files and load the new ones. Any invalid file aborts the run before it starts.

    `approve` is called after the rows are staged but before they are published. If it raises, the
    run fails as usual: nothing is loaded, and the error is logged and re-raised.
    """
    try:
        with cached(check_files(landing, read_file_history(warehouse))) as checked_df:
            require_valid_files(checked_df)
            return load_checked_files(landing, checked_df, warehouse, clock, approve)
    finally:
        landing.release()


def load_checked_files(
    landing: LandingFolder,
    checked_df: DataFrame,
    warehouse: Warehouse,
    clock: Clock = utc_now,
    approve: Callable[[LoadRun], None] | None = None,
) -> LoadRun:
    """Atomically load the files that `check_files` marked as valid and new, and log the run."""
    new_files_df = checked_df.where((F.col("verdict") == OK) & F.col("is_new"))
    # Safe to collect: one row per new file is no more than Spark's own directory listing holds.
    new_files = dict(sorted(new_files_df.select("file_name", "data_records").collect()))
    run = LoadRun(str(uuid.uuid4()), clock(), len(landing.names), new_files)
    try:
        staged_version = _stage_run(run, landing, warehouse)
        if approve:
            approve(run)
        if staged_version:
            warehouse.table("raw_trades").publish(staged_version)
    except Exception as error:
        try:
            _log_run(warehouse, run, clock(), error)
        except Exception:
            logger.exception(
                "the failure of load run %s could not be logged", run.run_id
            )
        raise
    _log_run(warehouse, run, clock())
    return run


def _stage_run(
    run: LoadRun, landing: LandingFolder, warehouse: Warehouse
) -> Version | None:
    """Stage the run's files in the raw table and file history. Return None if neither changes."""
    raw_table = warehouse.table("raw_trades")
    if not run.new_files and (has_file_history(warehouse) or not raw_table.exists()):
        return None
    states = [
        (name, STORED if count else HEADER_ONLY)
        for name, count in run.new_files.items()
    ]
    new_files_df = create_small_dataframe(
        warehouse.spark, states, "file_name string, state string"
    )
    history_df = upsert(read_file_history(warehouse), new_files_df, ["file_name"])
    with JobPool(warehouse.spark) as pool:
        metadata_future = pool.submit(write_file_history, warehouse, history_df)
        if run.rows or not raw_table.exists():
            records_df = parse_trade_records(landing.only(run.new_files).pieces())
            audit_cols = {
                "_load_run_id": F.lit(run.run_id),
                "_loaded_at": F.lit(run.started_at),
            }
            staged_version = raw_table.stage_append(records_df.withColumns(audit_cols))
        else:
            current_version = raw_table.version()
            staged_version = current_version.followed_by(current_version.folders, {})
    return replace(staged_version, notes=metadata_future.result())


def _log_run(
    warehouse: Warehouse,
    run: LoadRun,
    finished_at: datetime,
    error: Exception | None = None,
) -> None:
    succeeded = error is None
    error_message = None if succeeded else str(error)[:_MAX_ERROR_CHARACTERS]
    file_results = [
        {
            "file": name,
            "status": "LOADED" if succeeded else "LOAD_FAILED",
            "rows_parsed": row_count,
            "rows_loaded": row_count if succeeded else 0,
            "errors_seen": 0,
        }
        for name, row_count in run.new_files.items()
    ]
    entry = (
        run.run_id,
        run.started_at,
        finished_at,
        "SUCCEEDED" if succeeded else "FAILED",
        run.files_found,
        len(file_results),
        len(file_results) if succeeded else 0,
        run.rows if succeeded else 0,
        error_message,
        file_results,
    )
    warehouse.table("load_runs").append(
        create_small_dataframe(warehouse.spark, [entry], LOAD_RUNS_SCHEMA)
    )
