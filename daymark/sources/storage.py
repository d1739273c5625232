"""Directory operations on Spark's configured file system, and shared scratch storage."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Parquet options for large tables of amounts: 38-digit decimals are mostly zero bytes, which
# Zstandard compresses far better than Snappy, and small row groups keep every file splittable.
COMPACT_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 << 20)}


class Folder:
    """Hadoop FileSystem wrapper for operations that Spark's readers and writers don't provide."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        location = self._new_path(str(path))
        self._files = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(location)
        self.path: str = self._location.toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        if not self._files.exists(self._location):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._location, name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._new_path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically. Never overwrites an existing file."""
        temp_name = f".{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._new_path(self._location, temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        src, dst = (self._new_path(self._location, entry) for entry in (name, new_name))
        if self._files.exists(dst) or not self._files.rename(src, dst):
            raise FileExistsError(f"{self.path}/{new_name}")

    def new_temporary_folder(self) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self._new_path(self._location, f"daymark-{uuid.uuid4().hex}")
        self._files.mkdirs(folder)
        self._files.deleteOnExit(folder)
        return folder.toString()


def scratch_folder(spark: SparkSession) -> str:
    """A new folder that every executor can reach, under `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="daymark-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir).new_temporary_folder()


class Scratch:
    """Intermediate tables for one step of a long-running job. `release` deletes them."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: list[str] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self.release()

    def materialize(self, rows: DataFrame, **options: str) -> DataFrame:
        self._made.append(scratch_folder(self._spark))
        path = f"{self._made[-1]}/rows"
        rows.write.options(**options).parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def release(self) -> None:
        while self._made:
            folder = self._spark._jvm.org.apache.hadoop.fs.Path(self._made.pop())
            fs = folder.getFileSystem(self._spark._jsc.hadoopConfiguration())
            fs.delete(folder, True)
            fs.cancelDeleteOnExit(folder)


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write `rows` to a temporary Parquet table that can be reused and survives executor loss.

    Unlike a cache or a checkpoint, Parquet supports column pruning for each reader and gives the
    optimizer accurate size statistics for choosing between a broadcast and a shuffle join.
    """
    return Scratch(rows.sparkSession).materialize(rows, **options)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a small DataFrame for the `with` block. Spark recomputes it on executor loss."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
