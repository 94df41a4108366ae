"""Incrementally written Parquet tables with atomic, idempotent commits.

Each write is staged in a hidden folder and committed by renaming it to ``<number>-<label>``, so
readers never see a partial write. Writes whose label is already committed are skipped, so a
restarted job can safely retry its last batch. Files are never overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import islice

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, lit, regexp_extract

from tillstream.operators.partitioning import spread
from tillstream.operators.ranking import latest
from tillstream.sources.storage import Location
from tillstream.sources.tables import create_empty_df

_SEGMENT_GLOB = "[0-9]*"
_SEGMENT_NUMBER_DIGITS = 10
# Approximate ratio of in-memory size to on-disk size.
_SIZE_EXPANSION_FACTOR = 8


class AppendTable:
    """An append-only table that stores each write in a numbered folder (a *segment*)."""

    def __init__(self, location: Location, schema: str):
        self.location = location
        self.schema = schema

    def segments(self) -> list[str]:
        """Return the committed segment names, oldest first."""
        return self.location.names(_SEGMENT_GLOB)

    def newest_first(self) -> Iterator[str]:
        """Iterate lazily over the committed segment names, newest first."""
        return self.location.names_from_last(_SEGMENT_GLOB)

    def holds(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return bool(self._labelled(label))

    def next_number(self) -> int:
        """Return the lowest segment number available to a new write."""
        return (self.location / "_numbers").entry_count()

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df`` as one segment, unless this label is already committed."""
        self.append_numbered(lambda _: df, label)

    def append_numbered(
        self, build_df: Callable[[int], DataFrame], label: str | None = None
    ) -> None:
        """Like ``append``, but build the DataFrame from its assigned segment number."""
        if label is not None and self.holds(label):
            # A stateful query commits its state only when the batch is evaluated.
            build_df(0).write.format("noop").mode("append").save()
            return
        number, name = self._claim(label)
        staging = self.location / f"_{name}"
        segment = self.location / name
        metrics = Observation()
        build_df(number).observe(metrics, count("*").alias("rows")).write.parquet(
            staging.path
        )
        # Keep empty files hidden so they don't trigger a micro-batch in every downstream query.
        staging.move_to(segment if metrics.get["rows"] else segment / "_empty")

    def adopt(self, staging: Location, label: str | None = None) -> None:
        """Like ``append``, but commit a folder already staged on the same file system."""
        if label is None or not self.holds(label):
            staging.move_to(self.location / self._claim(label)[1])

    def read(self, segments: Sequence[str] | None = None) -> DataFrame:
        """Read the given segments, or all segments by default."""
        spark = self.location.spark
        names = self.segments() if segments is None else segments
        if not names:
            return create_empty_df(spark, self.schema)
        return spark.read.schema(self.schema).parquet(
            *((self.location / n).path for n in names)
        )

    def read_last(self) -> DataFrame:
        """Read the latest segment."""
        return self.read(list(islice(self.newest_first(), 1)))

    def read_label(self, label: str) -> DataFrame:
        """Read the segment committed with this label."""
        return self.read(self._labelled(label))

    def stream(
        self, start_segment: int = 0, max_batch_bytes: int | None = None
    ) -> DataFrame:
        """Stream the table, starting at segment number ``start_segment``."""
        reader = self.location.spark.readStream.schema(self.schema)
        if max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        df = reader.parquet((self.location / _SEGMENT_GLOB).path)
        if start_segment == 0:
            return df
        segment_number = regexp_extract(
            "_metadata.file_path", r"/(\d+)-[^/]*/[^/]*$", 1
        )
        return df.filter(segment_number.cast("bigint") >= start_segment)

    def _claim(self, label: str | None) -> tuple[int, str]:
        number = self.next_number()
        while not (self.location / "_numbers" / str(number)).create_marker():
            number += 1
        return (
            number,
            f"{number:0{_SEGMENT_NUMBER_DIGITS}d}-{label or uuid.uuid4().hex}",
        )

    def _labelled(self, label: str) -> list[str]:
        return self.location.names(f"{'[0-9]' * _SEGMENT_NUMBER_DIGITS}-{label}")


class KeyedTable:
    """A merge-on-read table with one row per key, maintained by upserts.

    Upserts append only the changed rows, and reads keep the latest version of each key. Once the
    deltas reach the size of the last snapshot, or there are too many segments, the table is
    compacted into a new snapshot. Segments older than the latest snapshot are no longer read.

    ``newest_by`` lists the columns that order versions, taking precedence over write order.
    Compaction sorts by ``sorted_by`` so that filters on that column can still skip old data.
    """

    FOLD_AFTER_SEGMENTS = 16
    MAX_LIVE_SEGMENTS = 512
    _FULL_COPY = "full"

    def __init__(
        self,
        location: Location,
        schema: str,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        sorted_by: str | None = None,
    ):
        self.keys = list(keys)
        self._newest_by = [*newest_by, "_version"]
        self._sorted_by = sorted_by or self.keys[0]
        self._changes = AppendTable(
            location, f"{schema}, _deleted boolean, _version bigint"
        )

    def holds(self, label: str) -> bool:
        """Return whether an upsert with this label has been committed."""
        return self._changes.holds(label)

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return not any(self._changes.newest_first())

    def read(self) -> DataFrame:
        """Read the current rows, scaling merge parallelism to the size of the segments."""
        segments = self._live_segments()
        to_merge = segments if len(segments) > 1 else []
        estimated_bytes = _SIZE_EXPANSION_FACTOR * sum(
            (self._changes.location / name).size() for name in to_merge
        )
        return self.read_part(
            lambda versions: spread(versions, self.keys, estimated_bytes)
        )

    def read_part(self, prefilter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Read the current rows that pass ``prefilter``.

        Filtering precedes deduplication to allow predicate pushdown and shuffle only matching keys.
        If it keeps a version of a key, it must also keep all newer ones, as a key filter does.
        """
        segments = self._live_segments()
        versions = prefilter(self._changes.read(segments))
        if len(segments) > 1:
            versions = latest(versions, self.keys, self._newest_by)
        return versions.filter(~col("_deleted")).drop("_deleted", "_version")

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys_df`` in a null-safe semi join on its columns."""
        return self.read_part(
            lambda versions: _join_on_keys(versions, keys_df, "left_semi")
        )

    def changed_by(self, label: str) -> DataFrame:
        """Return the rows inserted or updated by the upsert with this label."""
        changes = self._changes.read_label(label)
        return changes.filter(~col("_deleted")).drop("_deleted", "_version")

    def upsert(
        self,
        df: DataFrame,
        label: str | None = None,
        replacing: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` (at most one row per key) and delete keys found only in ``replacing``."""
        changes = df.withColumn("_deleted", lit(False))
        if replacing is not None:
            deletes = _join_on_keys(replacing, df.select(*self.keys), "left_anti")
            changes = changes.unionByName(deletes.withColumn("_deleted", lit(True)))
        self._write(changes, label)
        self._fold_if_due()

    def next_version(self) -> int:
        """Return the ``_version`` that rows must have for the next ``adopt`` call."""
        return self._changes.next_number()

    def adopt(self, staging: Location, label: str | None = None) -> None:
        """Like ``upsert``, for a staged folder with ``_deleted`` and ``_version`` columns."""
        self._changes.adopt(staging, label)
        self._fold_if_due()

    def replace(self, df: DataFrame) -> None:
        """Atomically replace the table's contents with a new snapshot."""
        label = f"{uuid.uuid4().hex}-{self._FULL_COPY}"
        self._write(df.withColumn("_deleted", lit(False)), label)

    def _write(self, changes: DataFrame, label: str | None) -> None:
        self._changes.append_numbered(
            lambda version: changes.withColumn("_version", lit(version).cast("bigint")),
            label,
        )

    def _live_segments(self) -> list[str]:
        segments = []
        for name in self._changes.newest_first():
            segments.append(name)
            if name.endswith(f"-{self._FULL_COPY}"):
                break
        return segments[::-1]

    def _fold_if_due(self) -> None:
        segments = self._live_segments()
        if len(segments) > self.FOLD_AFTER_SEGMENTS:
            base_size, *delta_sizes = (
                (self._changes.location / name).size() for name in segments
            )
            if sum(delta_sizes) >= base_size or len(segments) > self.MAX_LIVE_SEGMENTS:
                self.replace(self.read().sortWithinPartitions(self._sorted_by))


def _join_on_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    conditions = [col(name).eqNullSafe(col(f"_key_{name}")) for name in keys_df.columns]
    return df.join(
        keys_df.toDF(*(f"_key_{name}" for name in keys_df.columns)), conditions, how
    )
