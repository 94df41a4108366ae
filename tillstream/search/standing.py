"""A persistent, incrementally loaded search index of product names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, count_if, lit, sort_array

from tillstream.catalog.listings import parse_products
from tillstream.functions.text import as_text, tokens
from tillstream.operators.joins import BloomFilter
from tillstream.search.documents import doc_id, is_first_posting, postings
from tillstream.search.queries import QueryBatch, to_query_table
from tillstream.search.relevance import FieldIndex, FieldStats
from tillstream.sources.storage import Location, materialize, materialize_with_metrics
from tillstream.sources.stored import AppendTable
from tillstream.sources.tables import create_local_df
from tillstream.sources.topics import PRODUCTS

HIT_SCHEMA = "query_text string, rank int, doc_id string, score double, source string"
# Maximum number of values in an IN filter pushed down to the Parquet reader for data skipping.
MAX_PUSHDOWN_VALUES = 200


class PersistentIndex:
    """An inverted index storing documents, name postings and the corpus totals used for ranking.

    Each load appends a segment to all three tables and commits by writing the totals last. Only
    committed loads are searched, and the next load completes an interrupted one. Segments are
    sorted by id or token, so a search for a few terms skips most unrelated postings and documents.
    Documents also store their tokenized name in ``words``, so large query batches do not have to
    reconstruct every name from the postings.
    """

    def __init__(self, location: Location):
        self._spark = location.spark
        self._documents = AppendTable(
            location / "documents",
            "doc_id string, name string, words array<string>, source string",
        )
        self._postings = AppendTable(
            location / "postings",
            "token string, doc_id string, frequency int, positions array<int>, name_length int",
        )
        self._totals = AppendTable(
            location / "totals", "loads int, docs bigint, tokens bigint"
        )

    def read(self) -> DataFrame:
        """Return the postings table."""
        return self._postings.read()

    def load(self, products: DataFrame, label: str | None = None) -> None:
        """Index screened product records, skipping unreadable and already indexed ones."""
        source = as_text("payload").alias("source")
        readable = parse_products(products).filter("readable")
        documents, doc_count = _materialize_with_doc_count(
            readable.select(doc_id(lit(PRODUCTS)), "name", source), "load"
        )
        existing_ids = _prefilter_by_keys(
            self._documents.read().select("doc_id"), documents, "doc_id", doc_count
        )
        new_docs = documents.dropDuplicates(["doc_id"]).join(
            existing_ids, "doc_id", "left_anti"
        )
        new_docs = new_docs.withColumn("words", sort_array(tokens("name")))
        self._documents.append(new_docs.sortWithinPartitions("doc_id"), label)

        load_count, stats = self._state()
        for load_no, segment in enumerate(
            self._documents.segments()[load_count:], load_count + 1
        ):
            names = self._documents.read([segment]).select("doc_id", "name")
            stats = self._finish_load(load_no, names, stats)

    def search(self, queries: str | DataFrame, k: int = 10) -> DataFrame:
        """Rank documents by name as in ``relevance.search`` and add each hit's ``source`` text."""
        load_count, stats = self._state()
        tables = (self._postings, self._documents)
        stored_postings, documents = (
            table.read(table.segments()[:load_count]) for table in tables
        )
        batch = QueryBatch(to_query_table(self._spark, queries))
        name_postings = stored_postings.withColumns(
            {"field": lit("name"), "length": col("name_length")}
        )
        pushdown_tokens = _collect_pushdown_values(batch.vocabulary, "token")
        texts = None
        if pushdown_tokens is None:
            texts = documents.select(lit("name").alias("field"), "doc_id", "words")
        else:
            name_postings = materialize(
                name_postings.filter(col("token").isin(pushdown_tokens)).drop(
                    "positions"
                ),
                "postings",
            )
        index = FieldIndex(name_postings, {"name": stats})
        top_matches, doc_count = _materialize_with_doc_count(
            index.best_matches(batch, k, ["name"], texts), "hits"
        )
        hits = top_matches.join(
            _prefilter_by_keys(documents, top_matches, "doc_id", doc_count), "doc_id"
        )
        return hits.select("query_text", "rank", "doc_id", "score", "source")

    def _state(self) -> tuple[int, FieldStats]:
        load_count, *totals = self._totals.read_last().first() or (0, 0, 0)
        return load_count, FieldStats(*totals)

    def _finish_load(
        self, load_no: int, names: DataFrame, prev_stats: FieldStats
    ) -> FieldStats:
        """Write a load's postings, then update the totals from metrics observed during the write."""
        new_postings = postings(names, "name").withColumnRenamed(
            "length", "name_length"
        )
        metrics = Observation()
        observed = new_postings.orderBy("token", "doc_id").observe(
            metrics,
            count_if(is_first_posting()).alias("docs"),
            F.sum("frequency").alias("tokens"),
        )
        self._postings.append(observed, f"load-{load_no}")
        totals = (
            prev_stats.docs + metrics.get["docs"],
            prev_stats.tokens + (metrics.get["tokens"] or 0),
        )
        self._totals.append(
            create_local_df(self._spark, self._totals.schema, [(load_no, *totals)])
        )
        return FieldStats(*totals)


def _materialize_with_doc_count(rows: DataFrame, purpose: str) -> tuple[DataFrame, int]:
    """Materialize rows and estimate their distinct ``doc_id`` count in the same pass."""
    materialized, metrics = materialize_with_metrics(
        rows, purpose, ids=approx_count_distinct("doc_id")
    )
    return materialized, metrics["ids"]


def _prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: str, approx_count: int
) -> DataFrame:
    """Prefilter rows to the keys in ``keys_df``; the result may include false positives.

    Uses predicate pushdown for small key sets and a Bloom filter for large ones. Keys are not
    collected if ``approx_count`` is far above the pushdown limit.
    """
    pushdown_values = (
        _collect_pushdown_values(keys_df, key)
        if approx_count <= 2 * MAX_PUSHDOWN_VALUES
        else None
    )
    if pushdown_values is None:
        return BloomFilter(keys_df.select(key)).keep(rows, col(key))
    return rows.filter(col(key).isin(pushdown_values))


def _collect_pushdown_values(rows: DataFrame, key: str) -> list[str] | None:
    """Collect a column's distinct values, or return None if there are too many to push down."""
    values = [
        value for (value,) in rows.select(key).distinct().take(MAX_PUSHDOWN_VALUES + 1)
    ]
    return values if len(values) <= MAX_PUSHDOWN_VALUES else None
