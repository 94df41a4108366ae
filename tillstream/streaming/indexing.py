"""Index topic records as documents and maintain an inverted index of product names."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.payloads import is_readable, product_fields, with_fields
from tillstream.functions.text import as_text
from tillstream.operators.joins import estimate_row_bytes
from tillstream.operators.partitioning import deduplicate_by_key
from tillstream.search.documents import doc_id
from tillstream.search.standing import PersistentIndex
from tillstream.sources.storage import Location, create_scratch_folder, scratch_scope
from tillstream.sources.stored import KeyedTable
from tillstream.sources.tables import HEADERS_TYPE, RECORD_ID
from tillstream.sources.topics import PRODUCTS
from tillstream.streaming.runner import StreamSettings

# Sentinel that cannot collide with a valid topic name.
_UNREADABLE = "@unreadable"


class DocumentIndexes:
    """One schemaless index per topic. A replayed record overwrites its existing document."""

    def __init__(self, location: Location):
        self._location = location
        self.product_names = PersistentIndex(location / "product_names")
        self.unreadable = KeyedTable(
            location / "unreadable",
            "index_name string, doc_id string, payload binary",
            ["doc_id"],
        )

    def names(self) -> list[str]:
        """Return the names of indexes that have received at least one document."""
        return (self._location / "indexes").names()

    def read(self, index_name: str) -> DataFrame:
        """Read an index as ``index_name``, ``doc_id``, ``source`` (text) and ``headers``."""
        index_df = self._table(index_name).read()
        return index_df.select(
            "index_name", "doc_id", as_text("payload").alias("source"), "headers"
        )

    def products(self) -> DataFrame:
        """Return the product documents parsed into typed columns."""
        parsed_df = with_fields(self.read(PRODUCTS), product_fields(col("source")))
        return parsed_df.drop("index_name", "source", "readable")

    def load(self, records: DataFrame, label: str | None = None) -> None:
        """Index parseable records, quarantine malformed ones, and skip null payloads.

        The batch is staged in one write, partitioned by target, and each partition directory is
        moved into its table. The batch size is estimated first so that deduplicating a large batch
        uses more tasks rather than larger ones.
        """
        target = when(is_readable(as_text("payload")), col("topic")).otherwise(
            _UNREADABLE
        )
        version_exprs = (
            when(col("target") == name, self._table(name).next_version())
            for name in (_UNREADABLE, *self.names())
        )
        keys = ["offset_no", "partition_no", "topic"]
        non_null_df = records.filter(col("payload").isNotNull()).select(
            *keys, "payload", "headers"
        )
        size_bytes = (
            non_null_df.agg(F.sum(estimate_row_bytes(non_null_df))).first()[0] or 0
        )
        documents = (
            deduplicate_by_key(non_null_df, keys, size_bytes)
            .withColumns({"index_name": col("topic"), "target": target})
            .select("index_name", doc_id(col("topic")), "payload", "headers", "target")
            .withColumn("_deleted", lit(False))
            .withColumn("_version", coalesce(*version_exprs, lit(0)).cast("bigint"))
        )
        with scratch_scope():
            staging = create_scratch_folder(
                records.sparkSession, "_batch", self._location
            )
            documents.write.partitionBy("target").parquet(staging.path)
            for dir_name in staging.names("target=*"):
                self._table(unquote(dir_name.removeprefix("target="))).adopt(
                    staging / dir_name, label
                )

    def start(
        self, streams: Sequence[DataFrame], settings: StreamSettings
    ) -> StreamingQuery:
        """Start a single query that indexes the union of the given record streams."""
        return settings.start(
            "index_sink", reduce(DataFrame.unionByName, streams), self.load
        )

    def start_product_names(
        self, products: DataFrame, settings: StreamSettings
    ) -> StreamingQuery:
        """Start a query that maintains the ``product_names`` index used for name searches."""
        return settings.start("product_names", products, self.product_names.load)

    def _table(self, index_name: str) -> KeyedTable:
        if index_name == _UNREADABLE:
            return self.unreadable
        schema = (
            f"index_name string, doc_id string, payload binary, headers {HEADERS_TYPE}"
        )
        return KeyedTable(self._location / "indexes" / index_name, schema, ["doc_id"])


class ProductNameIndex(PersistentIndex):
    """Persistent product name index, updated from the stream of screened products."""

    def start(self, products: DataFrame, settings: StreamSettings) -> StreamingQuery:
        return settings.start(
            "name_postings", products.select(*RECORD_ID, "payload"), self.load
        )
