"""Create the Spark session and run independent Spark jobs concurrently."""

import io
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from importlib.util import find_spec
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from daymark.sources.storage import Folder, scratch_folder

_ARCHIVE = "daymark.zip"
_shipping, _shipped_to = Lock(), WeakSet()

# Streaming queries keep state for every trade, which outgrows the executor heap.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count requires a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Without this, a finished job's shuffle files remain until the driver runs garbage collection.
SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Trades and positions expand to 20x their on-disk size or more when sorted or grouped. At Spark's
# default partition sizes (128 and 64 MB), that exceeds task memory and spills to disk.
TASK_SIZE_CONFIG = {
    "spark.sql.files.maxPartitionBytes": "16m",
    # At the default open cost of 4 MB per file, a partition would hold only four small files.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Overflow in a monetary sum must fail the job instead of returning null.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    # Uses runtime sizes. Broadcasting a few million closes is cheaper than shuffling positions.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    # Split skewed join partitions even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default encoding, this one has the statistics needed to prune scans by load time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    **ROCKSDB_STATE_CONFIG,
    # Avoid recompilation: a build has far more stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # The JVM does not JIT-compile longer methods, so such stages run faster as smaller methods.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a Python call site for each column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("daymark").config(
        map={**_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_defaults(spark: SparkSession, config: dict[str, str]) -> list[str]:
    """Apply the config entries that are not already set on the session and return their keys."""
    unset_keys = [key for key in config if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, config[key])
    return unset_keys


@contextmanager
def temporary_defaults(spark: SparkSession, config: dict[str, str]) -> Iterator[None]:
    """Apply config defaults for the duration of a `with` block. See `apply_defaults`."""
    applied_keys = apply_defaults(spark, config)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to Python workers unless they can already import it."""
    with _shipping:
        if spark.sparkContext not in _shipped_to and not _workers_have_library(spark):
            _send_library(spark)
        _shipped_to.add(spark.sparkContext)


def _workers_have_library(spark: SparkSession) -> bool:
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            yield pa.record_batch({"found": [find_spec("daymark") is not None]})

    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(probe, "found boolean")
        .collect()[0]
        .found
    )


def _send_library(spark: SparkSession) -> None:
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    folder = Folder(spark, scratch_folder(spark))
    folder.create_file(_ARCHIVE, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{_ARCHIVE}")


class JobPool(ThreadPoolExecutor):
    """Thread pool whose Spark jobs inherit the caller's job group and tags for cancellation."""

    def __init__(self, spark: SparkSession, max_workers: int = 16):
        super().__init__(max_workers)
        self._spark = spark

    def submit(self, job: Callable, /, *args, **kwargs) -> Future:
        return super().submit(
            inheritable_thread_target(self._spark)(job), *args, **kwargs
        )
