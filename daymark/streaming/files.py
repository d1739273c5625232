"""Ingest trade files as they land. Rejected files are recorded and don't block other files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daymark.plans.file_history import read_file_history
from daymark.plans.load import check_files, load_checked_files
from daymark.sources.landing import TRADE_FILE_PATTERN, LandingFolder, file_name
from daymark.sources.storage import cached
from daymark.sources.trade_files import OK
from daymark.sources.warehouse import Warehouse
from daymark.streaming.runtime import DEFAULT_FILES_PER_BATCH, Sink, append_once

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# By default Spark ignores files over a week older than the newest, but these can arrive weeks late.
_MAX_FILE_AGE = "36500d"


def stream_trade_files(
    landing_dir: str, sink: Sink, files_per_batch: int = DEFAULT_FILES_PER_BATCH
) -> StreamingQuery:
    """Append new files to `raw_trades` and each file's load outcome to `trade_file_outcomes`.

    The stream is only used for file discovery. Contents are read the same way as in the batch
    loader, which can split a large file across many tasks.
    """
    spark = sink.warehouse.spark
    file_stream = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(
            pathGlobFilter=TRADE_FILE_PATTERN,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge=_MAX_FILE_AGE,
        )
        .load(str(landing_dir))
        .select(file_name().alias("file_name"))
    )

    def write_batch(batch_files: DataFrame, batch_id: int) -> None:
        folder = LandingFolder(spark, landing_dir)
        try:
            load_file_batch(folder, batch_files, sink.warehouse, batch_id)
        finally:
            folder.release()

    return sink.start("trade_file_outcomes", file_stream, write_batch)


def load_file_batch(
    folder: LandingFolder, batch_files: DataFrame, warehouse: Warehouse, batch_id: int
) -> None:
    """Record the outcome of each file in a micro-batch, then load the new, valid files.

    Outcomes are written first because a restart after the load would report those files as skipped.
    """
    outcomes_table = warehouse.table("trade_file_outcomes")
    # An empty file triggers a micro-batch but contributes no row to it.
    empty_files = folder.empty_files()
    if outcomes_table.exists() and not empty_files.isEmpty():
        empty_files = empty_files.join(outcomes_table.read(), "file_name", "anti")
    landing = folder.only(
        [row.file_name for row in batch_files.union(empty_files).collect()]
    )

    outcome = (
        F.when(F.col("verdict") != OK, "refused")
        .when(F.col("is_new"), "loaded")
        .otherwise("skipped")
    )
    with cached(check_files(landing, read_file_history(warehouse))) as checked_files:
        append_once(
            outcomes_table, checked_files.withColumn("outcome", outcome), batch_id
        )
        load_checked_files(landing, checked_files, warehouse)
