"""Reading and writing WARC files (ISO 28500).

Each record is a row with two binary columns: ``head`` (the WARC header and any HTTP header,
including their trailing blank lines) and ``payload``. Both are preserved byte for byte.
"""

from __future__ import annotations

import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, nullif, regexp_extract

from tillstream.llm.tasks import Columns, map_partitions, rows_to_columns
from tillstream.sources.storage import Location, write_table

RECORD_END = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_READ_BATCH_BYTES = 4 << 20
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^Content-Length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"^Content-Type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
_BLANK_LINE_PATTERN = re.compile(rb"\n\r?\n")


def extract_header_field(name: str) -> Column:
    """Extract the first value of the named header field from ``head``, or null if it is missing."""
    pattern = rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)"
    return nullif(regexp_extract(col("head").cast("string"), pattern, 1), lit(""))


def write_warc_files(
    records: DataFrame,
    folder: Location,
    file_bytes: int = 1 << 30,
    compression_level: int = 4,
) -> DataFrame:
    """Write records to ``.warc.gz`` files, one gzip member per record, and return the manifest.

    The manifest is stored alongside the files and lists each ``path`` with its ``records`` count.
    It excludes files from failed task attempts, so use it instead of listing the directory.
    """
    uri = folder.uri

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        fs, directory = FileSystem.from_uri(uri)
        fs.create_dir(directory)
        pending = (
            record for batch in batches for record in batch["record"].to_pylist()
        )
        for first_record in pending:
            name, count = f"{uuid.uuid4().hex}.warc.gz", 0
            with fs.open_output_stream(f"{directory}/{name}", None, 1 << 20) as stream:
                for record in chain([first_record], pending):
                    stream.write(zlib.compress(record, compression_level, _GZIP_WINDOW))
                    count += 1
                    if stream.tell() >= file_bytes:
                        break
            yield [f"{uri}/{name}"], [count]

    serialized = records.select(
        concat("head", "payload", lit(RECORD_END)).alias("record")
    )
    manifest = map_partitions(
        serialized, write_partition, "path string, records bigint"
    )
    return write_table(manifest, folder / "manifest")


def read_warc_files(manifest: DataFrame) -> DataFrame:
    """Stream plain or gzipped WARC files from the URIs in the manifest's ``path`` column.

    Returns ``path``, ``position`` (zero-based), ``head`` and ``payload`` for each record. Truncated
    or non-WARC files raise an error.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            rows, buffered_bytes = [], 0
            for position, (head, payload) in enumerate(_read_file_records(path)):
                rows.append((path, position, head, payload))
                buffered_bytes += len(head) + len(payload)
                if buffered_bytes >= _READ_BATCH_BYTES:
                    yield rows_to_columns(rows)
                    rows, buffered_bytes = [], 0
            yield rows_to_columns(rows)

    paths = manifest.select("path")
    repartitioned = paths.repartitionByRange(max(1, paths.count()), "path")
    return map_partitions(
        repartitioned,
        read_partition,
        "path string, position bigint, head binary, payload binary",
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield ``(head, payload)`` for each record in an uncompressed stream."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        lines = [version]
        while lines[-1].strip(b"\r\n"):
            lines.append(stream.readline())
        header = b"".join(lines)
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        if not length_match:
            raise ValueError("a WARC record has no Content-Length")
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError("a WARC record does not end where its Content-Length says")
        http_end = (
            _BLANK_LINE_PATTERN.search(block)
            if _HTTP_CONTENT_TYPE_PATTERN.search(header)
            else None
        )
        payload_start = http_end.end() if http_end else 0
        yield header + block[:payload_start], block[payload_start:]


def _read_file_records(uri: str) -> Iterator[tuple[bytes, bytes]]:
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_stream(path, compression=None) as raw:
        stream = io.BufferedReader(raw)
        if stream.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC):
            stream = io.BufferedReader(
                pa.CompressedInputStream(stream, "gzip"), 1 << 20
            )
        yield from parse_records(stream)
