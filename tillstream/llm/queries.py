"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and reads that directory's tables."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from tillstream.llm.archive import ContentArchive, page_inventory
from tillstream.llm.exact_dedup import exact_duplicates
from tillstream.llm.extraction import (
    extract_main_text,
    self_labelled_pages,
    train_extractor,
)
from tillstream.llm.language import identify_languages, train_language_model
from tillstream.llm.maxscore import quantize_embeddings, top_matches
from tillstream.llm.mixing import allocate_mix, assign_cyclic_weights, word_count
from tillstream.llm.near_dedup import near_duplicates
from tillstream.llm.packing import pack_pieces, tokenize_and_split
from tillstream.llm.substring_dedup import remove_duplicate_substrings
from tillstream.llm.tables import read_table
from tillstream.llm.tasks import working_space
from tillstream.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tillstream.llm.warc import read_warc_files, write_warc_files
from tillstream.sources.storage import create_scratch_folder

SOURCE_WEIGHT_CYCLE = (1, 2, 3)


def read_reference_sql(name: str) -> str:
    """Read a query's reference DuckDB SQL. Not every query has a SQL file."""
    return files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def is_held_out() -> Column:
    """Flag a deterministic 25% of documents as held out from training for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(True))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's position in the training sequences."""
    pieces = tokenize_and_split(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    documents = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation for a mix the same size as the corpus."""
    documents = read_table(spark, data_dir, "documents")
    word_counts = documents.select("doc_id", "source", word_count().alias("words"))
    allocation = allocate_mix(
        word_counts, assign_cyclic_weights(documents, SOURCE_WEIGHT_CYCLE), col("words")
    )
    return allocation.select(
        "document.doc_id", "size", "source_size", "target", "taken"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity over four-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicates(documents, shingle_words=4, min_percent=80)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, train_extractor(self_labelled_pages(pages)))
    return texts.withColumn("n_chars", char_length("text").cast("bigint"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five inner-product matches for each embedding whose id is a multiple of 50."""
    vectors = quantize_embeddings(read_table(spark, data_dir, "embeddings"))
    return top_matches(vectors, vectors.filter(col("vec_id") % 50 == 0), k=5)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier, excluding held-out documents and their labels."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return train_toxicity_model(
        documents.filter(~is_held_out()), labels.filter(~is_held_out())
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it should be filtered out."""
    model = toxicity_model(spark, data_dir)
    predictions = score_toxicity(read_table(spark, data_dir, "documents"), model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences; report removals per document."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=100
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, export them to WARC files, and return an inventory read from the export."""
    export_dir = create_scratch_folder(spark, "warc")
    with working_space(spark):
        archive = ContentArchive(create_scratch_folder(spark, "archive"))
        archive.store_pages(read_table(spark, data_dir, "pages"))
        manifest = write_warc_files(archive.records(), export_dir)
    return page_inventory(read_warc_files(manifest))
