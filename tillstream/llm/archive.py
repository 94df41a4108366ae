"""Content-addressed storage for WARC records, and conversion of web page tables to records."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    nullif,
    octet_length,
    raise_error,
    replace,
    sha1,
    sha2,
    struct,
    unhex,
    when,
)

from tillstream.llm.tables import id_column, text_column, utf8_column
from tillstream.llm.tasks import stores_result, working_space
from tillstream.llm.warc import extract_header_field
from tillstream.operators.joins import SaltedDataFrame
from tillstream.sources.storage import Location, materialize, write_table

# Pages have no capture timestamp, so records use this default unless the caller provides one.
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)
PAGE_ID_FIELD = "WARC-Page-ID"
# The standard WARC profile for a revisit record with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def compute_content_address(payload: Column | str) -> Column:
    """Compute the SHA-256 digest used as a payload's storage key."""
    return unhex(sha2(payload, 256))


@dataclass(frozen=True)
class ContentArchive:
    """A directory with two tables: deduplicated payloads and the raw header of every record.

    Archives are write-once. Digests are verified on both write and read: payloads are deduplicated
    only if their bytes are equal, and each one is rehashed when it is read.
    """

    folder: Location

    def store(self, records: DataFrame) -> None:
        """Store records with ``head`` and ``payload`` columns, treating null payloads as empty.

        Extra columns, such as a record's position in its file, are stored with the header; an
        existing ``address`` column is overwritten. Duplicate records are preserved.
        """
        records = records.withColumn("payload", coalesce("payload", lit(b"")))
        self._write(
            records.withColumn("address", compute_content_address("payload")).drop(
                "payload"
            ),
            records,
        )

    def store_pages(
        self,
        pages_df: DataFrame,
        min_revisit_bytes: int = 1_000,
        captured_at: datetime = UNKNOWN_CAPTURE_TIME,
    ) -> None:
        """Store one record per row of ``page_id``, ``url`` and ``html``, treating null HTML as empty.

        Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the
        largest ID becomes a response and the rest become revisits of it. All other pages become
        responses, including those without an ID. Duplicate rows are preserved. Missing URLs default
        to ``about:blank``, and whitespace in URLs is percent-encoded. Other columns are ignored,
        and empty input produces an empty archive.
        """
        payload = utf8_column("html").alias("payload")
        pages_df = pages_df.select(
            id_column("page_id"), _target_uri().alias("url"), payload
        )
        with working_space(self.folder.spark):
            self._write(
                _build_page_headers(pages_df, min_revisit_bytes, captured_at), pages_df
            )

    def heads(self) -> DataFrame:
        return self.folder.spark.read.parquet((self.folder / "heads").path)

    def payloads(self) -> DataFrame:
        return self.folder.spark.read.parquet((self.folder / "payloads").path)

    def records(self) -> DataFrame:
        """The stored records, byte for byte. A missing or damaged payload is an error."""
        headers_df = self.heads()
        is_empty = col("address") == compute_content_address(lit(b""))
        joined_df = SaltedDataFrame(headers_df.filter(~is_empty), ["address"]).join(
            self.payloads().hint("merge"), "left"
        )
        error_message = concat(lit("missing or damaged payload "), F.hex("address"))
        digest_matches = compute_content_address("payload") == col("address")
        verified_payload = when(digest_matches, col("payload")).otherwise(
            raise_error(error_message)
        )
        empty_payload_df = headers_df.filter(is_empty).withColumn("payload", lit(b""))
        return (
            joined_df.withColumn("payload", verified_payload)
            .unionByName(empty_payload_df)
            .drop("address")
        )

    def _write(self, headers_df: DataFrame, payloads_df: DataFrame) -> None:
        """Write both tables, headers last so that their presence marks the archive as complete."""
        hashed_df = payloads_df.select(
            compute_content_address("payload").alias("address"), "payload"
        )
        with working_space(self.folder.spark):
            stored_df = write_table(hashed_df.distinct(), self.folder / "payloads")
            if (
                not stored_df.groupBy("address")
                .count()
                .filter(col("count") > 1)
                .isEmpty()
            ):
                raise ValueError("different payloads have the same digest")
            write_table(headers_df, self.folder / "heads")


@stores_result
def page_inventory(records: DataFrame) -> DataFrame:
    """Summarize page records, resolving each revisit to the response it references.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` (SHA-1) of the full payload,
    ``record_type``, and for revisits the response's page ID as ``refers_to``. If that response is
    missing from the input, the columns derived from it are null.
    """
    is_revisit = col("record_type") == "revisit"
    metadata_df = records.select(
        extract_header_field(PAGE_ID_FIELD).try_cast("bigint").alias("page_id"),
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        extract_header_field("WARC-Type").alias("record_type"),
        coalesce(
            extract_header_field("WARC-Refers-To"),
            extract_header_field("WARC-Record-ID"),
        ).alias("holder"),
    )
    metadata_df = materialize(metadata_df, "records")
    responses_df = metadata_df.filter(~is_revisit)
    targets_df = (
        responses_df.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits_df = metadata_df.filter(is_revisit).drop("payload_bytes", "payload_digest")
    resolved_df = SaltedDataFrame(revisits_df, ["holder"]).join(targets_df, "left")
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).drop(
        "holder"
    )


def _build_page_headers(
    pages_df: DataFrame, min_revisit_bytes: int, captured_at: datetime
) -> DataFrame:
    """Build each page's ``head`` and payload ``address``, shuffling digests instead of payloads."""
    digests_df = pages_df.select(
        "page_id",
        "url",
        compute_content_address("payload").alias("address"),
        sha1("payload").alias("sha1"),
        octet_length("payload").alias("size"),
    )
    digests_df = materialize(digests_df, "digests")
    originals_df = (
        digests_df.filter(col("size") >= min_revisit_bytes)
        .groupBy("address")
        .agg(
            F.max(struct("page_id", "url")).alias("original"), count("*").alias("pages")
        )
        .filter(col("pages") > 1)
    )
    is_revisit = col("page_id") < col("original.page_id")
    address = when(is_revisit, compute_content_address(lit(b""))).otherwise(
        col("address")
    )
    joined_df = SaltedDataFrame(digests_df, ["address"]).join(originals_df, "left")
    return joined_df.select(
        _build_record_header(is_revisit, captured_at).alias("head"),
        address.alias("address"),
    )


def _build_record_header(is_revisit: Column, captured_at: datetime) -> Column:
    warc_date = lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    http_header = _header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": col("size"),
        },
    )
    revisit_fields = {
        "WARC-Profile": lit(REVISIT_PROFILE),
        "WARC-Refers-To": _record_id("original.page_id", "original.url"),
        "WARC-Refers-To-Target-URI": col("original.url"),
        "WARC-Refers-To-Date": warc_date,
    }
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id", "url"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": col("url"),
        PAGE_ID_FIELD: col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        **{name: when(is_revisit, value) for name, value in revisit_fields.items()},
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    return concat(_header("WARC/1.1", fields), http_header).cast("binary")


def _header(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a header terminated by a blank line, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(start_line), *lines, lit("\r\n"))


def _record_id(page_id_col: str, url_col: str) -> Column:
    """Build a name-based UUID (version 8), so a page gets the same ID every time it is archived."""
    hex_digest = sha2(
        concat_ws(" ", col(page_id_col).cast("string"), url_col, F.hex("address")), 256
    )
    groups = [
        ("<urn:uuid:", 1, 8),
        ("-", 9, 4),
        ("-8", 14, 3),
        ("-a", 18, 3),
        ("-", 21, 12),
    ]
    parts = (
        concat(lit(prefix), hex_digest.substr(start, length))
        for prefix, start, length in groups
    )
    return concat(*parts, lit(">"))


def _target_uri() -> Column:
    uri = coalesce(nullif(text_column("url"), lit("")), lit("about:blank"))
    for character in " \t\r\n":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    return uri
