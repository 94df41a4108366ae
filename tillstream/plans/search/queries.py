"""Plans for search indexing and for running and analyzing shopper search queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillstream.functions.times import week_start
from tillstream.orders.records import complete_orders
from tillstream.orders.sales import compute_units_sold
from tillstream.plans.workspace import TRAINING_END, Workspace
from tillstream.screening.screen import (
    filter_allowed,
    get_products_on_sale,
    with_verdict,
)
from tillstream.search import matches, words
from tillstream.search.documents import (
    TEXT_FIELDS,
    index_products,
    build_product_documents,
)
from tillstream.search.expert import expert_search
from tillstream.search.mapping import infer_field_mapping
from tillstream.search.queries import QueryBatch
from tillstream.search.relevance import FieldIndex, search
from tillstream.search.reranking import rerank
from tillstream.search.responses import (
    compute_conversion_by_position,
    flatten_hits,
    shown_hits,
)
from tillstream.search.standing import HIT_SCHEMA, PersistentIndex
from tillstream.shoppers.calls import get_purchases, searches
from tillstream.sources.storage import scratch_scope, write_date_partitions
from tillstream.sources.stored import AppendTable
from tillstream.sources.tables import read_table
from tillstream.sources.topics import ORDERS, PRODUCTS
from tillstream.streaming.indexing import DocumentIndexes, ProductNameIndex
from tillstream.streaming.runner import await_queries


def _documents(workspace: Workspace, *columns: str) -> DataFrame:
    return index_products(
        workspace.table("product_log"), workspace.banned.newest, *columns
    )


def _read_allowed_records(workspace: Workspace) -> DataFrame:
    return filter_allowed(workspace.table("product_log"), workspace.banned.newest)


def _read_search_queries(workspace: Workspace) -> DataFrame:
    return searches(workspace.table("client_calls"))


def document_index_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the screened product topic and the order topic, and return the indexed documents."""
    workspace = Workspace(spark, data_dir)
    indexes = DocumentIndexes(workspace.folder / "search")
    orders = workspace.stream("order_log").withColumn("topic", lit(ORDERS))
    await_queries(
        indexes.start([workspace.screened_product_stream(), orders], workspace.settings)
    )
    return indexes.read(PRODUCTS).union(indexes.read(ORDERS)).drop("headers")


def index_field_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the field mapping of both indexes and report documents that conflict with it."""
    workspace = Workspace(spark, data_dir)
    products = _read_allowed_records(workspace).withColumn("topic", lit(PRODUCTS))
    orders = workspace.table("order_log").withColumn("topic", lit(ORDERS))
    return infer_field_mapping(products.unionByName(orders))


def name_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index of product names from the screened product stream."""
    workspace = Workspace(spark, data_dir)
    index = ProductNameIndex(workspace.folder / "postings")
    await_queries(index.start(workspace.screened_product_stream(), workspace.settings))
    return index.read()


def name_term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product name term statistics used for ranking."""
    names = build_product_documents(
        _read_allowed_records(Workspace(spark, data_dir)), "name"
    )
    return FieldIndex.build(names, ["name"]).term_stats().drop("field")


def product_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products for each query, ranked by name relevance."""
    workspace = Workspace(spark, data_dir)
    return search(
        _documents(workspace, "product_id", "name"), _read_search_queries(workspace)
    )


def search_standing_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each week's queries against a persistent index loaded incrementally through that week."""
    workspace = Workspace(spark, data_dir)
    index = PersistentIndex(workspace.folder / "index")
    results = AppendTable(
        workspace.folder / "answers", f"week_start date, {HIT_SCHEMA}"
    )
    weekly_products = write_date_partitions(
        _read_allowed_records(workspace), week_start("logged_at")
    )
    weekly_queries = write_date_partitions(
        _read_search_queries(workspace), week_start("called_at")
    )
    for week in sorted(weekly_products.keys() | weekly_queries.keys()):
        with scratch_scope():
            if week in weekly_products:
                index.load(spark.read.parquet(weekly_products[week].path), str(week))
            if week in weekly_queries:
                hits = index.search(spark.read.parquet(weekly_queries[week].path))
                results.append(hits.withColumn("week_start", lit(week)), str(week))
    return results.read()


def search_all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per query by their highest name, category or description score."""
    workspace = Workspace(spark, data_dir)
    documents = _documents(workspace, "product_id", *TEXT_FIELDS)
    return search(documents, _read_search_queries(workspace), TEXT_FIELDS).drop(
        *TEXT_FIELDS
    )


def search_query_grammar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per query, supporting syntax such as operators and wildcards."""
    workspace = Workspace(spark, data_dir)
    hits = expert_search(
        _documents(workspace, "product_id", "price", *TEXT_FIELDS),
        _read_search_queries(workspace),
    )
    return hits.drop("price", "category", "description")


def search_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each query's matching products and the additional matches blocked by screening."""
    workspace = Workspace(spark, data_dir)
    screened = with_verdict(workspace.table("product_log"), workspace.banned.newest)
    documents = build_product_documents(screened, "name", "price", "blocked")
    return matches.count_matches(documents, QueryBatch(_read_search_queries(workspace)))


def search_category_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category facets with price ranges for each query."""
    workspace = Workspace(spark, data_dir)
    documents = build_product_documents(
        _read_allowed_records(workspace), "name", "price", "category"
    )
    queries = QueryBatch(_read_search_queries(workspace))
    return queries.for_every_text(
        matches.compute_facets(documents, queries, "category")
    )


def search_bestsellers_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's ten best-selling products on sale whose names contain all its terms."""
    workspace = Workspace(spark, data_dir)
    on_sale = get_products_on_sale(
        workspace.table("product_log"), workspace.banned.newest
    )
    units = compute_units_sold(
        complete_orders(workspace.table("order_log"), "product_id", "quantity")
    )
    return matches.rank_matches_by_sales(
        on_sale, units, QueryBatch(_read_search_queries(workspace))
    )


def search_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products whose names match a quoted phrase query."""
    workspace = Workspace(spark, data_dir)
    documents = build_product_documents(
        _read_allowed_records(workspace), "product_id", "name"
    )
    return words.find_phrase_matches(documents, _read_search_queries(workspace))


def search_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hits and completions for prefix queries (those ending in ``*``)."""
    workspace = Workspace(spark, data_dir)
    return words.find_prefix_matches(
        _documents(workspace, "name"), _read_search_queries(workspace)
    )


def search_spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a catalog term for each query term that appears in no product name."""
    workspace = Workspace(spark, data_dir)
    documents = build_product_documents(_read_allowed_records(workspace), "name")
    return words.suggest_spellings(documents, _read_search_queries(workspace))


def search_hits_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stored search responses to one row per product hit."""
    return flatten_hits(read_table(spark, data_dir, "search_responses"))


def search_position_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-minute conversion rate of search impressions by result position."""
    workspace = Workspace(spark, data_dir)
    impressions = shown_hits(
        workspace.table("search_responses"), workspace.table("client_calls")
    )
    return compute_conversion_by_position(impressions)


def search_rerank_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank responses after the training cutoff with a model trained on earlier conversions."""
    workspace = Workspace(spark, data_dir)
    calls = workspace.table("client_calls")
    return rerank(
        shown_hits(workspace.table("search_responses"), calls),
        get_purchases(calls),
        TRAINING_END,
    )
