"""Round-trip tests for the content-addressed archive and WARC files."""

from __future__ import annotations

import gzip
import hashlib
import io

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, create_df, rows
from tillstream.llm.archive import ContentArchive, page_inventory
from tillstream.llm.tables import SCHEMAS
from tillstream.llm.warc import (
    RECORD_END,
    parse_records,
    read_warc_files,
    write_warc_files,
)


def record(headers: bytes, block: bytes) -> bytes:
    return b"WARC/1.0\r\n%scontent-length:  %d\r\n\r\n%s\r\n\r\n" % (
        headers,
        len(block),
        block,
    )


# Synthetic records with unusual header formatting and a payload that looks like a WARC record.
EDGE_CASE_PAYLOAD = b"\xff\x00\r\n\r\nWARC/1.0\r\n"
EXTERNAL_WARC_FILE = b"".join(
    [
        record(b"WARC-Type: warcinfo\r\nX-Folded: a\r\n  b\r\n", b""),
        record(
            b"Content-Type: application/http\r\n",
            b"HTTP/1.0 200 OK\nA:b\n\n" + EDGE_CASE_PAYLOAD,
        ),
        record(b"WARC-Type: resource\r\nX-Name: caf\xe9\r\n", EDGE_CASE_PAYLOAD) * 2,
    ]
)


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_warc_file_round_trips_byte_for_byte(spark, folder, tmp_path, pack):
    (tmp_path / "in.warc").write_bytes(pack(EXTERNAL_WARC_FILE))
    archive = ContentArchive(folder / "archive")
    archive.store(
        read_warc_files(create_df(spark, "path string", [((folder / "in.warc").uri,)]))
    )
    assert_rows_equal(
        archive.payloads().select("payload"), [(b"",), (EDGE_CASE_PAYLOAD,)]
    )
    restored = archive.records().orderBy("position").collect()
    assert (
        b"".join(row.head + row.payload + RECORD_END for row in restored)
        == EXTERNAL_WARC_FILE
    )


def test_pages_round_trip_through_archive_and_export(spark, folder, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = "<p>long</p>" * 200_000
    data = [
        *(
            (n, f"http://example.com/{n}", large_html)
            for n in (*range(40), 39, 0, None)
        ),
        *((n, "http://example.com/a b\r\nWARC-Type: x", small_html) for n in (50, 51)),
        *((60, None, None), (61, "", ""), (62, "http://example.com/é", huge_html)),
    ]
    archive = ContentArchive(folder / "archive")
    archive.store_pages(
        with_conflicting_columns(create_df(spark, SCHEMAS["pages"], data))
    )
    manifest = write_warc_files(
        archive.records(), folder / "export dir", file_bytes=2_000
    )
    restored_df = read_warc_files(manifest)
    assert archive.payloads().count() == 4
    assert rows(restored_df.select("head", "payload")) == rows(archive.records())
    decompressed = (
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("export dir/*.gz")
    )
    assert sum(contents.count(b"WARC/1.1\r\n") for contents in decompressed) == len(
        data
    )

    def build_expected_row(page_id: int | None, html: str | None) -> tuple:
        payload = (html or "").encode()
        is_revisit = html == large_html and page_id not in (39, None)
        type_and_reference = ("revisit", 39) if is_revisit else ("response", None)
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_reference,
        )

    assert_rows_equal(
        page_inventory(restored_df),
        [build_expected_row(n, html) for n, _, html in data],
    )


def test_corrupt_payload_raises(folder, tmp_path):
    digest = hashlib.sha256(b"original").digest()
    pq.write_table(
        pa.table({"head": [b"head"], "address": [digest]}), tmp_path / "heads"
    )
    pq.write_table(
        pa.table({"address": [digest], "payload": [b"changed"]}), tmp_path / "payloads"
    )
    with pytest.raises(SparkRuntimeException, match="damaged payload"):
        ContentArchive(folder).records().collect()


@pytest.mark.parametrize(
    "contents", [EXTERNAL_WARC_FILE[:-9], EXTERNAL_WARC_FILE[:20], b"<html>"]
)
def test_malformed_warc_file_raises(contents):
    with pytest.raises(ValueError, match="WARC record"):
        list(parse_records(io.BytesIO(contents)))
