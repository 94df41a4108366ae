"""Exact deduplication with an extendible hash index on shared storage.

The index stores each distinct text once, in the bucket that covers its hash. Each bucket is
rewritten by one task, which chains entries with the same hash and compares their bytes, so a
collision never merges different texts. Incremental loads rewrite only the affected buckets.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    monotonically_increasing_id,
    shiftright,
)

from tillstream.llm.hash_directory import MAX_DEPTH, ROOT_BUCKET, HashDirectory
from tillstream.llm.tables import id_column, text_column
from tillstream.llm.tasks import (
    Columns,
    map_batches,
    numbers,
    compute_shard_count,
    stores_result,
    stream_groups,
    rows_to_columns,
    working_space,
)
from tillstream.operators.joins import SaltedDataFrame
from tillstream.sources.storage import (
    Location,
    materialize_with_metrics,
    create_scratch_folder,
    write_table,
)
from tillstream.sources.tables import create_empty_df

WHITE_SPACE = b" \t\n\x0b\x0c\r"

_HASH_BITS = 63
# Task memory used per entry in bytes, excluding the key.
_ENTRY_OVERHEAD = 512
# Bucket sizes are measured this many bits deeper than uniformly distributed hashes would need.
_EXTRA_DEPTH = 3
# An entry is addressed by its hash and ``link``, its position in that hash's collision chain.
_ENTRY_SCHEMA = (
    "hash bigint, link int, key binary, size bigint, text_sha256 string, "
    "keep_id bigint, keep_chars bigint, group_size bigint, sources array<bigint>"
)


def without_white_space(text: str) -> bytes:
    """Encode the text as UTF-8 and remove all ASCII whitespace."""
    return text.encode().translate(None, WHITE_SPACE)


def key_hash(key: bytes) -> int:
    """Compute a fast hash that fits in a non-negative bigint."""
    return xxhash.xxh3_64_intdigest(key) >> (64 - _HASH_BITS)


@stores_result
def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return ``HashIndex.groups`` for a single table, using a temporary index.

    Texts are compared in full, regardless of length. Null text is treated as empty, rows with a
    null id are dropped, and duplicate rows are each counted. Other columns are ignored, and empty
    input returns no rows.
    """
    index = HashIndex(create_scratch_folder(documents.sparkSession, "hash-index"))
    index.add(documents)
    return index.groups()


@dataclass(frozen=True)
class HashIndex:
    """A persistent index of documents keyed by normalized text. Supports one writer at a time.

    Each load is a folder with the rewritten buckets, its documents' entry addresses and the new
    directory. It is committed with a single rename, so a failed load leaves the index unchanged.
    """

    folder: Location
    bucket_bytes: int = 16 << 20
    normalize: Callable[[str], bytes] = without_white_space
    hash_of: Callable[[bytes], int] = key_hash

    def add(self, documents: DataFrame) -> None:
        """Index the ``text`` of each row under its ``doc_id``.

        Null text is treated as empty, rows with a null id are dropped, and duplicate rows are each
        counted. Other columns are ignored. Duplicates are pre-aggregated per batch and shuffled
        without their id lists, so a very common text does not skew the task merging its bucket.
        """
        load_id, load_by_bucket = len(self._loads()), self._homes()
        directory = HashDirectory(load_by_bucket)
        staging_dir = self.folder / f"draft-{uuid.uuid4().hex}"
        with working_space(self.folder.spark):
            batch_entries, metrics = materialize_with_metrics(
                self._merged_by_batch(documents), "arrivals", size=F.sum("size")
            )
            target_buckets = (
                self._routed(batch_entries, directory).select("bucket").distinct()
            )
            affected = {
                bucket: load_by_bucket.pop(bucket)
                for (bucket,) in target_buckets.collect()
            }
            incoming = batch_entries.withColumn("sources", array("arrival")).drop(
                "arrival"
            )
            existing = self._entries(affected).withColumn("sources", array())
            entries = incoming.unionByName(existing)

            estimated_depth = compute_shard_count(
                metrics["size"], self.bucket_bytes
            ).bit_length()
            depth = min(
                MAX_DEPTH, max(directory.depth, estimated_depth + _EXTRA_DEPTH) + 1
            )
            directory.split_overfull(
                _compute_slot_sizes(entries, depth), self.bucket_bytes
            )

            bucketed = self._routed(entries, directory)
            schema = f"{_ENTRY_SCHEMA}, bucket int"
            merged = stream_groups(bucketed, ["bucket"], _merge_bucket, schema)
            merged = write_table(merged, staging_dir / "buckets", ["bucket"])
            addresses = merged.select(
                explode("sources").alias("arrival"), "hash", "link"
            )
            members = batch_entries.select("arrival", "sources").join(
                addresses, "arrival"
            )
            members = members.select(explode("sources").alias("doc_id"), "hash", "link")
            write_table(members, staging_dir / "members")

        written_buckets = (
            name.removeprefix("bucket=")
            for name in (staging_dir / "buckets").names("bucket=*")
        )
        load_by_bucket |= dict.fromkeys(map(int, written_buckets), load_id)
        manifest = [
            [bucket, load_by_bucket.get(bucket)] for bucket in directory.buckets()
        ]
        (staging_dir / "directory.json").write_bytes(json.dumps(manifest).encode())
        staging_dir.move_to(self._load(load_id))

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` per indexed row.

        Each duplicate group keeps the document with the most code points before normalization,
        breaking ties by smallest id. The digest is computed from the normalized text.
        """
        paths = [(self.folder / name / "members").path for name in self._loads()]
        members = self._read(paths, "doc_id bigint, hash bigint, link int")
        entries = self._entries(self._homes()).drop("key", "sources")
        is_kept = (col("doc_id") == col("keep_id")).alias("kept")
        joined = SaltedDataFrame(members, ["hash", "link"]).join(entries)
        return joined.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")

    def directory(self) -> HashDirectory:
        return HashDirectory(self._homes())

    def _loads(self) -> list[str]:
        return self.folder.names("load-*")

    def _load(self, load_id: int) -> Location:
        return self.folder / f"load-{load_id:08d}"

    def _homes(self) -> dict[int, int | None]:
        """Map each bucket to the load that last wrote it, or to None if the bucket is empty."""
        loads = self._loads()
        if not loads:
            return {ROOT_BUCKET: None}
        return dict(
            json.loads((self.folder / loads[-1] / "directory.json").read_bytes())
        )

    def _entries(self, load_by_bucket: dict[int, int | None]) -> DataFrame:
        paths = [
            (self._load(load_id) / "buckets" / f"bucket={bucket}").path
            for bucket, load_id in load_by_bucket.items()
            if load_id is not None
        ]
        return self._read(paths, _ENTRY_SCHEMA)

    def _read(self, paths: list[str], schema: str) -> DataFrame:
        spark = self.folder.spark
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(spark, schema)
        )

    def _merged_by_batch(self, documents: DataFrame) -> DataFrame:
        texts = documents.select(id_column(), text_column()).dropna(subset="doc_id")
        merge_batch = partial(
            _merge_documents, normalize=self.normalize, hash_of=self.hash_of
        )
        entries = map_batches(texts, merge_batch, _ENTRY_SCHEMA)
        return entries.withColumn("arrival", monotonically_increasing_id())

    def _routed(self, entries: DataFrame, directory: HashDirectory) -> DataFrame:
        slots = pa.table(
            {"slot": np.arange(len(directory.slots)), "bucket": directory.slots}
        )
        bucket_lookup = broadcast(self.folder.spark.createDataFrame(slots))
        return (
            entries.withColumn("slot", _slot(directory.depth))
            .join(bucket_lookup, "slot")
            .drop("slot")
        )


@dataclass(slots=True)
class _Entry:
    """A distinct key, its canonical document, and the ids of the records merged into it."""

    key: bytes
    keep_id: int
    keep_chars: int
    group_size: int
    sources: list[int] = field(default_factory=list)
    link: int | None = None

    def absorb(self, other: _Entry) -> None:
        if (-other.keep_chars, other.keep_id) < (-self.keep_chars, self.keep_id):
            self.keep_id, self.keep_chars = other.keep_id, other.keep_chars
        self.group_size += other.group_size
        self.sources += other.sources
        if other.link is not None:
            self.link = other.link

    def row(self, hash_value: int, digest: str | None = None) -> tuple:
        size = len(self.key) + _ENTRY_OVERHEAD
        group_fields = (self.keep_id, self.keep_chars, self.group_size, self.sources)
        return hash_value, self.link, self.key, size, digest, *group_fields


def _insert(chain: list[_Entry], entry: _Entry) -> None:
    for existing in chain:
        if existing.key == entry.key:
            existing.absorb(entry)
            return
    chain.append(entry)


def _merge_documents(
    batch: pa.RecordBatch,
    normalize: Callable[[str], bytes],
    hash_of: Callable[[bytes], int],
) -> Columns:
    chains: dict[int, list[_Entry]] = defaultdict(list)
    for doc_id, text in zip(*batch.to_pydict().values()):
        key = normalize(text)
        _insert(chains[hash_of(key)], _Entry(key, doc_id, len(text), 1, [doc_id]))
    return rows_to_columns(
        entry.row(hash_value) for hash_value, chain in chains.items() for entry in chain
    )


def _merge_bucket(batches: Iterable[pa.RecordBatch]) -> Columns:
    """Merge a bucket's existing and incoming entries, preserving existing chain positions."""
    chains: dict[int, list[_Entry]] = defaultdict(list)
    for batch in batches:
        bucket = batch["bucket"][0].as_py()
        for hash_value, *fields in zip(
            *batch.select(["hash", *_Entry.__slots__]).to_pydict().values()
        ):
            _insert(chains[hash_value], _Entry(*fields))
    rows = []
    for hash_value, chain in sorted(chains.items()):
        chain.sort(key=lambda entry: (entry.link is None, entry.link, entry.key))
        for position, entry in enumerate(chain):
            entry.link = position
            rows.append(
                (*entry.row(hash_value, hashlib.sha256(entry.key).hexdigest()), bucket)
            )
    return rows_to_columns(rows)


def _slot(depth: int) -> Column:
    return shiftright("hash", _HASH_BITS - depth)


def _compute_slot_sizes(entries: DataFrame, depth: int) -> np.ndarray:
    """Return the total bytes of distinct entries in each slot of a directory of the given depth."""
    distinct_entries = entries.select("hash", "size").distinct()
    slot_totals = distinct_entries.groupBy(_slot(depth).alias("slot")).agg(
        F.sum("size").alias("size")
    )
    slots, slot_sizes = numbers(slot_totals.toArrow(), "slot", "size")
    sizes = np.zeros(1 << depth, np.int64)
    sizes[slots] = slot_sizes
    return sizes
