"""Versioned Parquet tables with atomic commits.

Spark writes each change to a new folder, and a small numbered manifest then lists the folders that
make up the table. Readers see the previous version until that manifest exists, so a job can
validate its output before publishing, and a failed job exposes no partial writes. Nothing is
overwritten or deleted, so rolling back a run only requires republishing the old folder list.
Concurrent writers to a table are not supported.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from datetime import date
from posixpath import dirname
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daymark.operators.frames import join_null_safe
from daymark.session import TASK_SIZE_CONFIG, apply_defaults
from daymark.sources.storage import COMPACT_WRITE_OPTIONS, Folder

# If this int column is present, writes are partitioned by it. It is hidden from readers.
PARTITION_COLUMN = "_partition"

_FOLDER_KEY = "part"


class ColumnsChangedError(Exception):
    """New rows don't match the table's schema. Changing the schema requires replacing the table."""


class NoSuchVersionError(LookupError):
    """The table, or the requested version of it, has never been published."""


@dataclasses.dataclass(frozen=True)
class Version:
    """A table snapshot. `notes` lets jobs commit progress metadata together with the data."""

    number: int
    columns: str
    folders: Sequence[str]
    notes: dict

    def followed_by(self, folders: Sequence[str], notes: dict) -> Version:
        return Version(self.number + 1, self.columns, folders, notes)


def _version_file_name(number: int) -> str:
    return f"{number:010}.json"


def partition_of(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _schema_ddl(schema: StructType) -> str:
    visible_fields = (field for field in schema if field.name != PARTITION_COLUMN)
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in visible_fields
    )


class Table:
    """A versioned table under `path`, partitioned by the month of the `dated_by` column if given.

    `gather_days` rebalances rows by date before writing, at the cost of a shuffle. Use it when
    every task would otherwise write a small file to every monthly partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dated_by: str | None = None,
        gather_days: bool = False,
    ):
        self.spark = spark
        self.path = Folder(spark, path).path
        self.dated_by = dated_by
        self._gather_days = gather_days
        self._versions = Folder(spark, f"{self.path}/versions")

    def current_number(self) -> int:
        """Return the latest published version number, or 0 if there is none.

        Versions are consecutive from 1, so an exponential search avoids listing years of manifests.
        """

        def is_unpublished(number: int) -> bool:
            return not self._versions.has(_version_file_name(number))

        upper_bound = 1
        while not is_unpublished(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_unpublished)

    def exists(self) -> bool:
        return self._versions.has(_version_file_name(1))

    def version(self, number: int | None = None) -> Version:
        """Load a published version, defaulting to the current one."""
        number = self.current_number() if number is None else number
        if not self._versions.has(_version_file_name(number)):
            raise NoSuchVersionError(
                f"{self.path} has {self.current_number()} version(s)"
            )
        return Version(
            **json.loads(self._versions.read_text(_version_file_name(number)))
        )

    def read(self, version: Version | None = None) -> DataFrame:
        version = version or self.version()
        return self._read_folders(version.columns, version.folders)

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read only the given folders, without listing files in the rest of the table."""
        return self._read_folders(self.version().columns, folders)

    def newest_day(self) -> date | None:
        """Return the table's maximum date, scanning only the latest monthly partition."""
        version = self.version()
        latest_month = max(map(partition_of, version.folders), default=None)
        folders = [
            folder for folder in version.folders if partition_of(folder) == latest_month
        ]
        return (
            self._read_folders(version.columns, folders)
            .agg(F.max(self.dated_by))
            .first()[0]
        )

    def folders_since(self, start_date: date) -> list[str]:
        """Return the folders that may contain rows dated on or after `start_date`."""
        month = start_date.year * 100 + start_date.month
        return [
            folder for folder in self.version().folders if partition_of(folder) >= month
        ]

    def folders_holding(self, keys: DataFrame) -> list[str]:
        """Return the folders with rows matching `keys`, using a null-safe join on its columns."""
        version = self.version()
        parent = F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("parent")
        stored = self._read_folders(version.columns, version.folders).select(
            *keys.columns, parent
        )
        matching = (
            join_null_safe(stored, keys, keys.columns, "semi")
            .select("parent")
            .distinct()
        )
        parent_dirs = {unquote(row.parent) for row in matching.collect()}
        # A "folder" registered by `adopt` may be a single file.
        return [
            folder
            for folder in version.folders
            if {folder, dirname(folder)} & parent_dirs
        ]

    def stage(self, rows: DataFrame, **notes) -> Version:
        """Write `rows` as the next version without publishing it."""
        number = self.current_number() + 1
        return Version(number, _schema_ddl(rows.schema), self._write(rows), notes)

    def stage_rewrite(
        self,
        folders: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
        **notes,
    ) -> Version:
        """Stage a version that rewrites `folders` by applying `transform` to their rows."""
        current = self.version()
        rows = transform(self._read_folders(current.columns, folders))
        self.require_columns(rows)
        unchanged_folders = [
            folder for folder in current.folders if folder not in folders
        ]
        return current.followed_by([*unchanged_folders, *self._write(rows)], notes)

    def stage_append(self, rows: DataFrame, **notes) -> Version:
        if not self.exists():
            return self.stage(rows, **notes)
        self.require_columns(rows)
        current = self.version()
        return current.followed_by([*current.folders, *self._write(rows)], notes)

    def publish(self, version: Version) -> None:
        """Commit a staged version. Fails if another version was published since it was staged."""
        manifest = json.dumps(dataclasses.asdict(version), indent=1)
        self._versions.create_text(_version_file_name(version.number), manifest)

    def replace(self, rows: DataFrame, **notes) -> None:
        self.publish(self.stage(rows, **notes))

    def append(self, rows: DataFrame, **notes) -> None:
        self.publish(self.stage_append(rows, **notes))

    def adopt(self, path: str, schema: str) -> None:
        """Register an existing Parquet file or flat folder as version 1, without copying it."""
        columns = _schema_ddl(StructType.fromDDL(schema))
        self.publish(Version(1, columns, [Folder(self.spark, path).path], {}))

    def compact(self) -> None:
        """Rewrite the table to consolidate the many small folders created by appends."""
        version = self.version()
        is_partitioned = all(f"/{_FOLDER_KEY}=" in folder for folder in version.folders)
        partition_ddl = (
            f", {PARTITION_COLUMN} int" if is_partitioned and not self.dated_by else ""
        )
        rows = self._read_folders(version.columns + partition_ddl, version.folders)
        self.replace(rows, **version.notes)

    def restore(self, number: int | None = None) -> None:
        """Roll back by republishing an earlier version, defaulting to the previous one."""
        current = self.current_number()
        target_version = self.version(current - 1 if number is None else number)
        self.publish(dataclasses.replace(target_version, number=current + 1))

    def note(self, name: str, default=None):
        """Return the current version's metadata value for `name`, or `default` if absent."""
        return self.version().notes.get(name, default) if self.exists() else default

    def require_columns(self, rows: DataFrame) -> None:
        expected = self.version().columns
        actual = _schema_ddl(rows.schema)
        if expected != actual:
            raise ColumnsChangedError(
                f"{self.path} has the columns ({expected}), not ({actual}); run a full refresh"
            )

    def expired_folders(self, keep_versions: int) -> list[str]:
        """Return table-owned folders no longer referenced by the last `keep_versions` versions."""
        if keep_versions < 1:
            raise ValueError("the current version must be kept")
        folder_sets = [
            set(self.version(i + 1).folders) for i in range(self.current_number())
        ]
        expired = set().union(*folder_sets) - set().union(*folder_sets[-keep_versions:])
        return sorted(
            folder for folder in expired if folder.startswith(f"{self.path}/")
        )

    def _read_folders(self, columns: str, folders: Sequence[str]) -> DataFrame:
        apply_defaults(self.spark, TASK_SIZE_CONFIG)
        return self.spark.read.schema(columns).parquet(*folders)

    def _write(self, rows: DataFrame) -> list[str]:
        path = f"{self.path}/data/{uuid.uuid4().hex}"
        if self.dated_by:
            partition = F.coalesce(
                F.year(self.dated_by) * 100 + F.month(self.dated_by), F.lit(0)
            )
        elif PARTITION_COLUMN in rows.columns:
            partition = F.col(PARTITION_COLUMN)
        else:
            rows.write.options(**COMPACT_WRITE_OPTIONS).parquet(path)
            return [path]
        if self._gather_days:
            rows = rows.hint("rebalance", self.dated_by)
        writer = rows.withColumn(_FOLDER_KEY, partition).write.options(
            **COMPACT_WRITE_OPTIONS
        )
        writer.partitionBy(_FOLDER_KEY).parquet(path)
        names = Folder(self.spark, path).names()
        return [
            f"{path}/{name}" for name in names if name.startswith(f"{_FOLDER_KEY}=")
        ]
