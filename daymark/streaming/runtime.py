"""Shared streaming utilities: file sources, checkpointing and table upserts.

No stream sets a watermark. Replays, corrections and backfilled prices must be applied however late
they arrive, so the state keeps one entry per key, partitioned across executors and checkpointed.
State is stored in RocksDB on executor disks unless the session configures another state store.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from daymark.session import ROCKSDB_STATE_CONFIG, temporary_defaults
from daymark.sources.inputs import SCHEMAS
from daymark.sources.partitions import stage_merge
from daymark.sources.storage import Scratch
from daymark.sources.tables import Table
from daymark.sources.warehouse import Warehouse

DEFAULT_FILES_PER_BATCH = 1_000

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def read_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the input table `name` from Parquet files as they arrive in `folder`."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(str(folder))


def append_once(table: Table, batch_df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch idempotently, skipping it if it was committed before a restart."""
    if table.note("batch") != batch_id:
        table.append(batch_df, batch=batch_id)


@dataclass(frozen=True)
class Sink:
    """Output location, checkpoint location and trigger settings for streaming queries.

    With an `interval`, such as "1 minute", a stream runs until it is stopped. Without one it
    processes the available data and terminates; the next run resumes from the checkpoint.

    `partitions` overrides the session's shuffle partition count for the stream. This permanently
    fixes the number of state partitions, and each costs a commit per micro-batch, so a count that
    suits the daily build can be far too high here.
    """

    warehouse: Warehouse
    interval: str | None = None
    partitions: int | None = None

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{self.warehouse.path}/_progress/{name}")
            .foreachBatch(write_batch)
            .trigger(**trigger)
        )
        # A streaming query copies the session config at startup, so it is safe to restore after.
        conf = stream_df.sparkSession.conf
        original_partitions = conf.get(_SHUFFLE_PARTITIONS)
        conf.set(_SHUFFLE_PARTITIONS, self.partitions or original_partitions)
        try:
            with temporary_defaults(stream_df.sparkSession, ROCKSDB_STATE_CONFIG):
                return writer.start()
        finally:
            conf.set(_SHUFFLE_PARTITIONS, original_partitions)

    def keep_current(
        self, name: str, aggregate: DataFrame, keys: Sequence[str]
    ) -> StreamingQuery:
        """Upsert a streaming aggregate's changed rows into the affected partitions of table `name`.

        Each row carries the full new value for its key, so writing a micro-batch is idempotent.
        """
        table = self.warehouse.table(name)

        def upsert_batch(changes: DataFrame, batch_id: int) -> None:
            with Scratch(table.spark) as scratch:
                table.publish(stage_merge(table, scratch.materialize(changes), keys))

        return self.start(name, aggregate, upsert_batch, "update")
