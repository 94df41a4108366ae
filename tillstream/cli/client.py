"""Seller and shopper commands for uploads, orders, recommendation requests and search."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from tillstream.catalog.listings import PRODUCT_ATTRIBUTES
from tillstream.catalog.uploads import publish_lines
from tillstream.cli.options import (
    Commands,
    write_or_show,
    index_options,
    output_options,
    topic_options,
    create_topic_store,
)
from tillstream.functions.payloads import (
    build_order_json,
    product_fields,
    build_request_json,
    with_fields,
)
from tillstream.search.documents import TEXT_FIELDS
from tillstream.search.expert import expert_search
from tillstream.search.relevance import search
from tillstream.shoppers.calls import submit_calls
from tillstream.sources.files import read_line_files
from tillstream.sources.storage import Location, materialize
from tillstream.sources.tables import SCHEMAS, create_single_row_df
from tillstream.sources.topics import (
    ORDERS,
    PRODUCTS_RAW,
    RECOMMENDATIONS,
    build_message_columns,
)
from tillstream.streaming.indexing import DocumentIndexes, ProductNameIndex


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Send every line of a product file, or of a folder of them, to a topic."""
    lines = read_line_files(Location(spark, args.input))
    publish_lines(lines, create_topic_store(spark, args).topic(args.topic))


def order(spark: SparkSession, args: Namespace) -> None:
    """Place one order."""
    payload = build_order_json(
        lit(args.product), lit(args.quantity), current_timestamp()
    )
    create_topic_store(spark, args).topic(ORDERS).publish(
        create_single_row_df(spark, *build_message_columns(payload))
    )


def recommend(spark: SparkSession, args: Namespace) -> None:
    """Ask for recommendations for one user."""
    request = create_single_row_df(
        spark, *build_message_columns(build_request_json(lit(args.user)))
    )
    create_topic_store(spark, args).topic(RECOMMENDATIONS).publish(request)


def submit(spark: SparkSession, args: Namespace) -> None:
    """Send the orders and recommendation requests of a table of client calls."""
    calls = spark.read.schema(SCHEMAS["client_calls"]).parquet(args.calls)
    submit_calls(calls, create_topic_store(spark, args))


def find(spark: SparkSession, args: Namespace) -> None:
    """Search the product index for one query, or for a table of them."""
    indexes = DocumentIndexes(Location(spark, args.indexes))
    queries = spark.read.parquet(args.queries) if args.queries else args.query
    if args.expert:
        hits = expert_search(
            materialize(indexes.products(), "documents"), queries, args.hits
        )
    elif args.all_fields:
        hits = search(
            materialize(indexes.products(), "documents"),
            queries,
            TEXT_FIELDS,
            args.hits,
        )
    else:
        custom_index = args.postings and ProductNameIndex(
            Location(spark, args.postings)
        )
        ranked = (custom_index or indexes.product_names).search(queries, args.hits)
        hits = with_fields(ranked, product_fields(col("source")))
    output_columns = [
        "query_text",
        "rank",
        "doc_id",
        "product_id",
        *PRODUCT_ATTRIBUTES,
        "score",
    ]
    write_or_show(hits.select(*output_columns).orderBy("query_text", "rank"), args)


def add_commands(commands: Commands) -> None:
    parser = commands.add("ingest", ingest, topic_options)
    parser.add_argument("input", help="a file or folder with one product per line")
    parser.add_argument("--topic", default=PRODUCTS_RAW)

    parser = commands.add("order", order, topic_options)
    parser.add_argument("product")
    parser.add_argument("quantity")

    parser = commands.add("recommend", recommend, topic_options)
    parser.add_argument("user")

    parser = commands.add("submit", submit, topic_options)
    parser.add_argument("calls", help="a table of client calls")

    parser = commands.add("search", find, index_options, output_options)
    query_group = parser.add_mutually_exclusive_group(required=True)
    query_group.add_argument("query", nargs="?")
    query_group.add_argument(
        "--queries", help="a Parquet table with a query_text column"
    )
    mode_group = parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--all-fields", action="store_true", help="not only the name"
    )
    mode_group.add_argument(
        "--expert", action="store_true", help="obey operators and wildcards"
    )
    mode_group.add_argument(
        "--postings", help="rank from this table of follow-topic postings"
    )
    parser.add_argument("--hits", type=int, default=10)
