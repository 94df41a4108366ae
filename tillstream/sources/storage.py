"""Hadoop file system helpers and scratch storage in the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[str, str] = {}
_scoped_folders: ContextVar[list[Location] | None] = ContextVar(
    "scoped_folders", default=None
)


@dataclass(frozen=True)
class Location:
    """A file or folder on any Hadoop-compatible file system."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self) -> Any:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return sorted entry names matching a glob, or an empty list if the folder is missing."""
        return sorted(self.names_from_last(pattern))

    def names_from_last(self, pattern: str) -> Iterator[str]:
        """Iterate over ``names`` in reverse, lazily because each name requires JVM calls."""
        matches = self._files.globStatus((self / pattern)._path) or []
        return (match.getPath().getName() for match in reversed(matches))

    def entry_count(self) -> int:
        """Return the number of entries in this folder."""
        return len(self._files.listStatus(self._path)) if self.exists() else 0

    def size(self) -> int:
        """Return the total size in bytes, including subfolders."""
        return self._files.getContentSummary(self._path).getLength()

    def head(self, length: int) -> bytes:
        """Read the first ``length`` bytes, decompressing if the file has a codec extension."""
        codecs = getattr(self.spark._jvm, "org.apache.spark.io.HadoopCodecStreams")
        with closing(
            codecs.createInputStream(self._files.getConf(), self._path)
        ) as stream:
            return bytes(stream.readNBytes(length))

    def read_bytes(self) -> bytes:
        """Read the whole file into memory, opening it only once. Intended for small files."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, contents: bytes) -> None:
        """Write ``contents`` to a new file, failing if it already exists."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(contents)

    def create_marker(self) -> bool:
        """Create an empty marker file. Return False if it already exists."""
        return self._files.createNewFile(self._path)

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.path} to {target.path}")


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """Return the session's checkpoint folder, which must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tillstream-"))
        folder = context.getCheckpointDir()
    return Location(spark, folder)


def get_application_folder(spark: SparkSession) -> Location:
    """Return this application's checkpoint subfolder, which is deleted on exit."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        folder = get_checkpoint_folder(spark) / f"tillstream-{uuid.uuid4().hex}"
        folder._files.mkdirs(folder._path)
        folder._files.deleteOnExit(folder._path)
        _application_folders[app_id] = folder.path
    return Location(spark, _application_folders[app_id])


def create_scratch_folder(
    spark: SparkSession, purpose: str, parent: Location | None = None
) -> Location:
    """Return a unique scratch folder that lasts until its ``scratch_scope`` or application ends.

    Defaults to the shared checkpoint folder. Pass ``parent`` to use a specific file system.
    """
    folder = (
        parent or get_application_folder(spark)
    ) / f"{purpose}-{uuid.uuid4().hex[:12]}"
    tracked_folders = _scoped_folders.get()
    if tracked_folders is not None:
        tracked_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit so long-running jobs don't accumulate them."""
    tracked_folders: list[Location] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder._files.delete(folder._path, True)


def write_table(
    rows: DataFrame, target: Location, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write rows to a new Parquet table and return a DataFrame that reads it back."""
    rows.write.partitionBy(*partition_by).parquet(target.path)
    return (
        target.spark.read.schema(rows.schema).parquet(target.path).select(*rows.columns)
    )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Truncate a DataFrame's lineage by writing it to shared scratch storage.

    The result survives executor loss and gives later joins accurate size statistics.
    """
    return write_table(rows, create_scratch_folder(rows.sparkSession, purpose))


def materialize_with_metrics(
    rows: DataFrame, purpose: str, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return materialize(observed_df, purpose), observation.get


def write_date_partitions(rows: DataFrame, date_col: Column) -> dict[date, Location]:
    """Write a scratch partition per (non-null) date in one pass and return them oldest first."""
    folder = create_scratch_folder(rows.sparkSession, "dates")
    rows.withColumn("date", date_col).write.partitionBy("date").parquet(folder.path)
    names = folder.names("date=*")
    return {
        date.fromisoformat(name.removeprefix("date=")): folder / name for name in names
    }


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the block and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
