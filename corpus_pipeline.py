"""From raw documents to packed training sequences.

    python corpus_pipeline.py <input directory> <output directory> [--resume]

Each stage consumes the full output of the previous one. All stages except the last preserve the
input schema, including any extra columns, and empty input produces empty output. Rows with a null
``doc_id`` cannot be compared with others, so both deduplication stages pass them through.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, crc32

from tillstream.llm.exact_dedup import exact_duplicates
from tillstream.llm.mixing import (
    allocate_mix,
    assign_cyclic_weights,
    build_mixed_documents,
    word_count,
)
from tillstream.llm.near_dedup import near_duplicates
from tillstream.llm.packing import pack_pieces, tokenize_and_split
from tillstream.llm.queries import SOURCE_WEIGHT_CYCLE, toxicity_model
from tillstream.llm.tables import read_table
from tillstream.llm.tasks import working_space
from tillstream.llm.toxicity import filter_out_toxic
from tillstream.session import build_session
from tillstream.sources.storage import Location, create_scratch_folder, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled data in ``sf_dir``."""
    return filter_out_toxic(docs, toxicity_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace and treating null as an empty string."""
    return _filter_retained_docs(docs, exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return _filter_retained_docs(
        docs, near_duplicates(docs, shingle_words=5, min_percent=80)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to match its weight; repeated documents keep their ID."""
    weights = assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)
    mixed_df = build_mixed_documents(allocate_mix(docs, weights, word_count()))
    return mixed_df.withColumn("n_chars", char_length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ``ids`` of each document chunk and its position in a training sequence."""
    return pack_pieces(tokenize_and_split(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output as Parquet.

    Each stage writes to a new directory under ``output_dir``, or under shared scratch space by
    default. The directory appears only once the write is complete. With ``resume``, a run over the
    same tables skips the stages an interrupted run completed; otherwise existing output raises
    ``FileExistsError``.
    """
    output_root = (
        Location(spark, output_dir)
        if output_dir
        else create_scratch_folder(spark, "pipeline")
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_output = output_root / name
        if not stage_output.exists():
            # Existing downstream output is stale: it was not built from this run of the stage.
            resume = False
            with working_space(spark):
                temp_dir = create_scratch_folder(spark, f"draft-{name}", output_root)
                write_table(stage(spark, docs, sf_dir), temp_dir)
                temp_dir.move_to(stage_output)
        elif not resume:
            raise FileExistsError(
                f"{stage_output.path} holds the result of another run"
            )
        docs = spark.read.parquet(stage_output.path)
    return docs


def _filter_retained_docs(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    retained_ids = dedup_results.filter("kept").select("doc_id").hint("shuffle_hash")
    retained_df = docs.join(retained_ids, "doc_id", "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return docs.filter(col("doc_id").isNull()).unionByName(retained_df)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a folder for the result of each stage")
    parser.add_argument(
        "--resume", action="store_true", help="skip the stages that have finished"
    )
    arguments = parser.parse_args()
    run(
        build_session("corpus pipeline"),
        arguments.tables,
        arguments.output,
        arguments.resume,
    )
