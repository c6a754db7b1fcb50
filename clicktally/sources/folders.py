"""Folder operations on any file system that Spark supports.

Outputs are committed by renaming, so the file system must support atomic folder renames, as Spark's
own checkpoints also require. Each output supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any plan."""
    return (
        spark.range(1)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of numbers or strings as a plan literal, so executors need no Python workers."""
    rows_json = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(schema)))
    )


class Folder:
    """A Hadoop file system path that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def value(self) -> str:
        """The partition value in a ``column=value`` folder name."""
        return self.name.partition("=")[2]

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, self.path.rpartition("/")[0] or ".")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def create(self) -> None:
        self._file_system.mkdirs(self._location)

    def write_line(self, line: str) -> None:
        """Write a single line to a new file at this path."""
        stream = self._file_system.create(self._location, False)
        try:
            stream.write(f"{line}\n".encode())
        finally:
            stream.close()

    def note(self, **metadata: object) -> None:
        """Store short metadata values in the names of empty marker files, which data readers ignore."""
        for name, value in metadata.items():
            self._file_system.createNewFile((self / f"_{name}-{value}")._location)

    def noted(self, name: str) -> str | None:
        """Return a metadata value stored by ``note``, or None if it is missing."""
        marker = self.last_child(f"_{name}-*")
        return marker.name.removeprefix(f"_{name}-") if marker else None

    def children(self, pattern: str) -> list[Folder]:
        """List the child paths that match a glob pattern, sorted by name."""
        return [
            Folder(self.spark, status.getPath().toString())
            for status in self._matches(pattern)
        ]

    def last_child(self, pattern: str) -> Folder | None:
        """Return the last matching child by name, or None, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return (
            Folder(self.spark, matches[len(matches) - 1].getPath().toString())
            if matches
            else None
        )

    def _matches(self, pattern: str):
        return self._file_system.globStatus((self / pattern)._location) or []

    def move_to(self, target: Folder) -> None:
        """Rename this folder; ``target`` must not exist."""
        if target.exists() or not self._file_system.rename(
            self._location, target._location
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def publish(self, write_fn: Callable[[str], None]) -> ManagedFolder | None:
        """Create this folder in one step from what ``write`` puts in a hidden one; None if it already exists.

        Readers never see it half written, and repeating the call after a crash cannot write it twice.
        """
        if self.exists():
            return None
        staging_dir = self.parent / f"_draft-{uuid4().hex}"
        try:
            write_fn(staging_dir.path)
            staging_dir.move_to(self)
        except Exception:
            ManagedFolder(staging_dir).remove()
            raise
        return ManagedFolder(self)

    def read(self, schema: StructType) -> DataFrame:
        """Recursively read all non-hidden Parquet files."""
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def read_if_exists(self, schema: StructType) -> DataFrame:
        return (
            self.read(schema) if self.exists() else create_empty_df(self.spark, schema)
        )


@dataclass(frozen=True)
class ManagedFolder:
    """A folder created by the current run. Only managed folders are ever deleted."""

    folder: Folder

    def __truediv__(self, name: str) -> ManagedFolder:
        return ManagedFolder(self.folder / name)

    def remove(self) -> None:
        self.folder._file_system.delete(self.folder._location, True)

    def remove_at_exit(self) -> None:
        self.folder._file_system.deleteOnExit(self.folder._location)
