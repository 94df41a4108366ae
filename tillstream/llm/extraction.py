"""Main text extraction from web pages, using a conditional random field over leaf blocks."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, xxhash64

from tillstream.llm.block_features import EDGE_KINDS, Outline, build_block_chain
from tillstream.llm.crf import Chain, Crf, train_crf
from tillstream.llm.html_blocks import parse_page
from tillstream.llm.layouts import generate_labelled_layouts
from tillstream.llm.tables import id_column, text_column
from tillstream.llm.tasks import (
    Columns,
    map_batches,
    compute_shard_count,
    stores_result,
    rows_to_columns,
)
from tillstream.sources.storage import materialize_with_metrics

LABELLED_SCHEMA = "html string, main_blocks array<string>"

_BLOCKS_PER_TRAINING_CHAIN = 100


def train_extractor(labelled_pages: DataFrame, max_chains: int = 1_500) -> Crf:
    """Train a CRF on each page's ``html`` and the texts of its ``main_blocks``, in page order.

    Spark splits the pages into chains of up to 100 blocks, and the model is fitted on a hash-based
    sample of at most ``max_chains`` chains. Pages with null labels are ignored.
    """
    pages = labelled_pages.select(text_column("html"), "main_blocks").dropna()
    chains = map_batches(
        pages,
        lambda batch: rows_to_columns(_build_labelled_chains(batch)),
        "features array<array<string>>, edges array<int>, labels array<int>",
        batch_bytes=1 << 20,
    )
    sample = chains.orderBy(xxhash64(*chains.columns)).take(max_chains)
    labels = [row.labels for row in sample]
    return train_crf(
        [Chain(row.features, row.edges) for row in sample], labels, 2, EDGE_KINDS
    )


@stores_result
def self_labelled_pages(
    pages: DataFrame, max_pages: int = 300, layouts: int = 900
) -> DataFrame:
    """Generate training pages for ``train_extractor`` from an unlabelled crawl.

    At most ``max_pages`` pages are sampled, and those with article markup are labelled from it.
    The sampled text is also rendered in about ``layouts`` synthetic layouts, many without article
    markup, so that the model does not overfit to it.
    """
    hashed_pages = pages.select(text_column("html")).withColumn("key", xxhash64("html"))
    sample_keys = hashed_pages.select("key").distinct().orderBy("key").limit(max_pages)
    sample = hashed_pages.join(broadcast(sample_keys), "key").distinct()
    sample, metrics = materialize_with_metrics(sample, "pages", pages=count("*"))
    layouts_per_page = compute_shard_count(layouts, metrics["pages"] or 1)

    def generate_examples(batch: pa.RecordBatch) -> Iterator[tuple[str, list[str]]]:
        for row in batch.to_pylist():
            outline = Outline(parse_page(row["html"]))
            if article_texts := _extract_marked_blocks(outline):
                yield row["html"], article_texts
            text = " ".join(
                article_texts or (block.text for block in outline.page.blocks)
            )
            yield from generate_labelled_layouts(
                text, range(row["key"], row["key"] + layouts_per_page)
            )

    return map_batches(
        sample, lambda batch: rows_to_columns(generate_examples(batch)), LABELLED_SCHEMA
    )


def extract_main_text(pages: DataFrame, model: Crf, separator: str = " ") -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each page's full ``html``.

    Character references are decoded, and whitespace within a block is collapsed. Null HTML and
    pages without main blocks produce an empty string. There is one output row per input row, even
    with a null or duplicate id or URL, so empty input returns no rows. Other columns are ignored.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        texts = [
            separator.join(blocks)
            for blocks in main_blocks(batch["html"].to_pylist(), model)
        ]
        return batch["page_id"], batch["url"], texts

    input_df = pages.select(
        id_column("page_id"), col("url").cast("string"), text_column("html")
    )
    return map_batches(
        input_df, extract_batch, "page_id bigint, url string, text string", 1 << 20
    )


def main_blocks(htmls: Sequence[str], model: Crf) -> list[list[str]]:
    """Return the texts of the blocks that the model labels as main text, for each page."""
    pages = [parse_page(html) for html in htmls]
    labels = model.decode([build_block_chain(Outline(page)) for page in pages])
    return [
        [block.text for block, is_main in zip(page.blocks, page_labels) if is_main]
        for page, page_labels in zip(pages, labels)
    ]


def _extract_marked_blocks(outline: Outline) -> list[str]:
    """Return the headline and article block texts if the page marks up exactly one article."""
    if len({ancestry.article for ancestry in outline.ancestries} - {None}) != 1:
        return []
    return [
        block.text
        for index, (block, ancestry) in enumerate(
            zip(outline.page.blocks, outline.ancestries)
        )
        if index == outline.headline
        or (
            ancestry.article
            and not ancestry.clutter
            and block.link_chars < len(block.text)
        )
    ]


def _build_labelled_chains(batch: pa.RecordBatch) -> Iterator[tuple]:
    for html, main_texts in zip(*batch.to_pydict().values()):
        page = parse_page(html)
        labels = list(_align_labels([block.text for block in page.blocks], main_texts))
        columns = (*build_block_chain(Outline(page)), labels)
        for start in range(0, len(labels), _BLOCKS_PER_TRAINING_CHAIN):
            yield tuple(
                column[start : start + _BLOCKS_PER_TRAINING_CHAIN] for column in columns
            )


def _align_labels(block_texts: list[str], main_texts: list[str]) -> Iterator[int]:
    """Label a block 1 if it matches the next main text, else 0. Skip main texts not on the page."""
    pending = deque(filter(set(block_texts).__contains__, main_texts))
    for text in block_texts:
        is_match = bool(pending) and text == pending[0]
        if is_match:
            pending.popleft()
        yield int(is_match)
