"""Readers for line-delimited product files and the banned-term file."""

from __future__ import annotations

import codecs
import logging
import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from itertools import compress
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    monotonically_increasing_id,
    posexplode,
    when,
    xxhash64,
)

from tillstream.functions.text import as_text, lines
from tillstream.sources.storage import Location, materialize
from tillstream.sources.tables import SCHEMAS, create_local_df, stream_files

log = logging.getLogger(__name__)

MAX_WHOLE_FILE_BYTES = 64 << 20
# The suffixes by which Spark's text reader recognises compressed files.
_COMPRESSED_SUFFIX_PATTERN = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"
_PARALLEL_OPENS = 32
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def split_numbered_lines(files: DataFrame) -> DataFrame:
    """Split each ``body`` into one row per line: file_id, uploaded_at, line_no and line_text."""
    exploded_lines = posexplode(lines(col("body"))).alias("index", "line_text")
    line_no = (col("index").cast("bigint") + 1).alias("line_no")
    return files.select("file_id", "uploaded_at", exploded_lines).select(
        "file_id", "uploaded_at", line_no, "line_text"
    )


def read_line_files(
    source: Location, max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read a file, or a folder recursively, into the output schema of ``split_numbered_lines``.

    ``file_id`` is a hash of the path. Uncompressed files larger than ``max_whole_file_bytes`` are
    split across tasks. Compressed files of any size are decompressed on read.
    """
    reader = source.spark.read.format("binaryFile").option(
        "recursiveFileLookup", "true"
    )
    return _read_lines(reader.load(source.path), max_whole_file_bytes)


def read_listed_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines like ``read_line_files``, from an explicit list of paths."""
    files = spark.read.format("binaryFile").load([_escape_glob(path) for path in paths])
    return _read_lines(files, MAX_WHOLE_FILE_BYTES)


def stream_file_paths(source: Location, max_files_per_trigger: int) -> DataFrame:
    """Stream the ``path`` of a single file, or of every file that arrives under a folder."""
    options = {"recursiveFileLookup": True, "maxFilesPerTrigger": max_files_per_trigger}
    files = stream_files(
        source.spark, source.path, _FILE_SCHEMA, "binaryFile", **options
    )
    return files.select("path")


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _read_lines(files: DataFrame, max_whole_file_bytes: int) -> DataFrame:
    can_read_whole = (col("length") <= max_whole_file_bytes) & ~col("path").rlike(
        _COMPRESSED_SUFFIX_PATTERN
    )
    small_files = files.filter(can_read_whole).select(
        xxhash64("_metadata.file_path").alias("file_id"),
        col("modificationTime").alias("uploaded_at"),
        as_text("content").alias("body"),
    )
    # Safe to collect: Spark's file listing already holds these paths on the driver.
    remaining_uris = [
        row[0]
        for row in files.filter(~can_read_whole).select("_metadata.file_path").collect()
    ]
    if not remaining_uris:
        return split_numbered_lines(small_files)
    return split_numbered_lines(small_files).unionByName(
        _read_in_blocks(files.sparkSession, remaining_uris)
    )


def _read_in_blocks(spark: SparkSession, uris: list[str]) -> DataFrame:
    block_keys = ["uri", "block_start"]
    block_lines = spark.read.text([_escape_glob(unquote(uri)) for uri in uris]).select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("block_start"),
        col("_metadata.file_modification_time").alias("uploaded_at"),
        monotonically_increasing_id().alias("serial"),
        as_text("value").alias("line_text"),
    )
    block_lines = materialize(block_lines, "file-lines")
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("uri").orderBy("block_start")
    )
    line_offsets = (
        block_lines.groupBy(*block_keys)
        .agg(count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(*block_keys, (cumulative_lines - col("last_serial")).alias("shift"))
    )

    # The text reader strips the byte order mark (BOM); restore it as part of the first line.
    with ThreadPoolExecutor(_PARALLEL_OPENS) as pool:
        headers = pool.map(lambda uri: Location(spark, unquote(uri)).head(3), uris)
        bom_uris = list(
            compress(uris, (header == codecs.BOM_UTF8 for header in headers))
        )
    line_no = col("serial") + col("shift")
    bom = when((line_no == 1) & col("uri").isin(bom_uris), "\ufeff").otherwise("")
    return block_lines.join(line_offsets, block_keys).select(
        xxhash64("uri").alias("file_id"),
        "uploaded_at",
        line_no.alias("line_no"),
        concat(bom, "line_text").alias("line_text"),
    )


def read_term_file_bytes(source: Location) -> bytes | None:
    """What a term file holds now; None, with a warning, if it is missing or cannot be read.

    The file is opened by its name, as Spark's readers would skip one that begins with _ or a dot.
    """
    try:
        return source.read_bytes()
    except Py4JJavaError as error:
        log.warning(
            "term file %s cannot be read: %s", source.path, error.java_exception
        )
        return None


def read_term_file(source: Location) -> DataFrame:
    """Read a snapshot of a term file as a single-row DataFrame with the ``banned_lists`` schema."""
    snapshot = (1, datetime.now(UTC), read_term_file_bytes(source))
    return create_local_df(source.spark, SCHEMAS["banned_lists"], [snapshot])
