"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

The algorithm (Csirik et al., 2006) counts open sequences by remaining capacity (gap) and places
each piece so as to minimize the sum of the squared counts. This keeps many different gap sizes
available, so most later pieces find an exact fit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    shiftleft,
    sort_array,
    struct,
)

from tillstream.llm.tables import id_column, text_column
from tillstream.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    compute_shard_count,
    compute_shard_id,
    stores_result,
    rows_to_columns,
)
from tillstream.llm.tokens import encoder, read_vocabulary
from tillstream.sources.storage import materialize_with_metrics

SEQUENCE_LENGTH = 1_024
END_OF_DOCUMENT = 2
ID_TYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def tokenize_and_split(
    documents: DataFrame,
    vocabulary_path: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
    end_token_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_token_id``, and split it if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian
    32-bit integers). Only a document's first piece can be shorter than ``capacity``. Null or empty
    text produces one piece containing only ``end_token_id``. Every row produces its own pieces,
    even if its id is null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    vocabulary = read_vocabulary(vocabulary_path)

    def generate_pieces(batch: pa.RecordBatch) -> Iterator[tuple]:
        encode = encoder(vocabulary)
        for doc_id, text in zip(*batch.to_pydict().values()):
            token_ids = np.append(encode(text), end_token_id).astype(ID_TYPE)
            first_piece_end = (len(token_ids) - 1) % capacity + 1
            for piece_index, end in enumerate(
                range(first_piece_end, len(token_ids) + 1, capacity)
            ):
                start = max(0, end - capacity)
                yield doc_id, piece_index, start, end - start, token_ids[
                    start:end
                ].tobytes()

    texts = documents.select(id_column(), text_column())
    return map_batches(
        texts,
        lambda batch: rows_to_columns(generate_pieces(batch)),
        _PIECE_SCHEMA,
        2 << 20,
    )


@stores_result
def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, shard_pieces: int = 16_384
) -> DataFrame:
    """Bin-pack pieces into sequences, assigning each a ``sequence_id`` and an ``offset`` within it.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns are passed
    through, but existing ``sequence_id`` and ``offset`` columns are replaced. A full-length piece
    forms its own sequence and is not shuffled. Shorter pieces are distributed across shards of
    about ``shard_pieces`` pieces with similar length distributions. Shards are packed in parallel,
    longest piece first, with ties broken by id.
    """
    pieces = pieces.drop("sequence_id", "offset")
    is_short = col("length") < capacity
    row_id = monotonically_increasing_id()
    pieces_with_ids, metrics = materialize_with_metrics(
        pieces.withColumn("sequence_id", row_id), "pieces", short=count_if(is_short)
    )
    # Full-length pieces get even sequence ids; sequences packed from short pieces get odd ids.
    full_pieces = pieces_with_ids.filter(~is_short).withColumns(
        {"sequence_id": 2 * col("sequence_id"), "offset": lit(0).cast("bigint")}
    )
    shard_id = compute_shard_id(
        compute_shard_count(metrics["short"], shard_pieces), "sequence_id"
    )
    short_pieces = pieces_with_ids.filter(is_short).withColumn(
        "sequence_id", shiftleft(shard_id, 32) + 1
    )
    pack = partial(_pack_shard, capacity=capacity)
    return full_pieces.union(
        map_groups(short_pieces, ["sequence_id"], pack, full_pieces.schema.toDDL())
    )


def build_training_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return concatenated ``ids`` and per-piece ``doc_ids`` and ``offsets`` by ``sequence_id``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def pack_by_sum_of_squares(
    lengths: list[int], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield the bin id and offset of each item, in input order.

    Among open bins with enough space, choose the one that minimizes the sum of squares, breaking
    ties by best fit. A new bin is opened only when the item fits nowhere else: all items are known
    up front, so there is no need to reserve gaps for future items.
    """
    bins_by_gap: dict[int, list[int]] = defaultdict(list)
    gap_counts = np.zeros(capacity, np.int64)
    num_bins = 0
    for length in lengths:
        gaps = np.flatnonzero(gap_counts[length:]) + length
        if len(gaps):
            cost_increase = np.where(
                gaps > length, 2 * gap_counts[gaps - length] + 1, 0
            )
            cost_decrease = 2 * gap_counts[gaps] - 1
            gap = int(gaps[np.argmin(cost_increase - cost_decrease)])
            bin_id = bins_by_gap[gap].pop()
            gap_counts[gap] -= 1
        else:
            gap = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        if gap > length:
            bins_by_gap[gap - length].append(bin_id)
            gap_counts[gap - length] += 1
        yield bin_id, capacity - gap


def _pack_shard(shard: pa.Table, capacity: int) -> Columns:
    """Pack one shard of pieces. The input ``sequence_id`` is the shard's base sequence id."""
    sort_keys = [
        ("length", "descending"),
        ("doc_id", "ascending"),
        ("piece", "ascending"),
    ]
    shard = shard.sort_by(sort_keys)
    bin_ids, offsets = rows_to_columns(
        pack_by_sum_of_squares(shard["length"].to_pylist(), capacity)
    )
    passthrough_columns = [
        column.combine_chunks() for column in shard.drop_columns("sequence_id").columns
    ]
    return [
        *passthrough_columns,
        shard["sequence_id"].to_numpy() + 2 * np.array(bin_ids),
        offsets,
    ]
