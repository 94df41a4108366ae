"""Exact substring deduplication across a corpus using suffix arrays.

A *window* is the first ``min_bytes`` bytes of a suffix. The corpus's suffix array is built in
shards, with suffixes partitioned so that equal windows land in the same shard:

1. A window's *anchor* is its minimizer, the substring with the lowest hash. Equal windows have
   equal anchors, so a suffix with a unique anchor cannot be a duplicate and is not sorted.
2. Every other anchor gets a partition key (the ``home`` column): the id of one passage containing
   it. Suffixes of a duplicated span mostly share a key, so they are shuffled as one piece of text.
3. Each shard sorts its suffixes with the DC3 algorithm and compares adjacent windows byte by byte.
   Hashes are used only for partitioning, so collisions cannot cause false matches.
4. A key that is too large for one shard is split across several. The first occurrences in each
   split remain unresolved and are repartitioned by full-window hash until no key needs splitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    octet_length,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from tillstream.llm.arrays import (
    lengths_to_offsets,
    find_run_starts,
    mix_uint64,
    find_true_runs,
)
from tillstream.llm.keys import find_duplicate_key_entries
from tillstream.llm.suffix_array import build_suffix_array
from tillstream.llm.tables import id_column, utf8_column
from tillstream.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    numbers,
    compute_shard_count,
    compute_shard_id,
    stores_result,
    rows_to_columns,
)
from tillstream.operators.joins import LookupTable, SaltedDataFrame
from tillstream.sources.storage import materialize

ANCHOR_BYTES = 32

# ``version`` is a hash of the text, which distinguishes rows with the same id but different text.
_DOCUMENT_KEYS = ["doc_id", "version"]
_PASSAGE_SCHEMA = "doc_id bigint, version bigint, start bigint, text binary"
_ANCHORS_PER_BATCH = 250_000
_COMPARISON_BATCH_SIZE = 8_192


def remove_duplicate_substrings(
    documents: DataFrame, min_bytes: int = 100, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that has an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then by start offset. Texts are compared as UTF-8 bytes,
    matches never cross documents, and all matching is done on the original input. Returns
    ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges, as ``start`` and ``end``) and
    ``kept`` (the remaining bytes, which may be cut in the middle of a character).

    Null text is treated as empty, and rows with a null id are dropped. Identical rows are not
    deduplicated against each other and produce the same output. Other columns are ignored, and
    empty input returns no rows. Each task sorts about ``shard_bytes`` at a time, regardless of
    document length.
    """
    texts = documents.select(id_column(), utf8_column()).dropna(subset="doc_id")
    texts = texts.withColumn("version", xxhash64("text"))
    duplicate_spans = _repeats_by_document(
        texts, min_bytes, max(shard_bytes, 10 * min_bytes)
    )
    joined = texts.join(
        duplicate_spans.hint("shuffle_hash"), _DOCUMENT_KEYS, "left"
    ).drop("version")
    return map_batches(
        joined,
        lambda batch: rows_to_columns(
            map(_remove_document_spans, *batch.to_pydict().values())
        ),
        "doc_id bigint, n_bytes bigint, spans array<struct<start bigint, end bigint>>, kept binary",
        batch_bytes=4 << 20,
    )


@stores_result
def _repeats_by_document(texts: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    # A partition key has no more distinct windows than a passage, so split keys shrink each pass.
    passages = _split_into_passages(
        texts, window, max(1, 2 * shard_bytes // (5 * window))
    )
    anchor, span_dfs = min(ANCHOR_BYTES, window), []
    while True:
        results = _sort_shards(
            _pieces_by_home(passages, window, anchor), window, shard_bytes
        )
        span_dfs.append(results.filter(col("text").isNull()))
        unresolved = results.filter(col("text").isNotNull()).drop("end")
        if unresolved.isEmpty():
            spans = collect_set(array("start", "end")).alias("spans")
            return reduce(DataFrame.union, span_dfs).groupBy(*_DOCUMENT_KEYS).agg(spans)
        # Passages from identical rows never eliminate each other, so deduplicate them here.
        passages = materialize(unresolved.distinct(), "unsettled")
        anchor = window


def _split_into_passages(texts: DataFrame, window: int, stride: int) -> DataFrame:
    """Split texts into overlapping passages so that each window falls in exactly one passage."""
    last_start = (octet_length("text") - window).cast("bigint")
    starts = explode(sequence(lit(0), last_start, lit(stride)))
    text = substring("text", (col("start") + 1).cast("int"), lit(stride + window - 1))
    exploded = texts.filter(last_start >= 0).withColumn("start", starts)
    return exploded.select(*_DOCUMENT_KEYS, "start", text.alias("text"))


@stores_result
def _pieces_by_home(passages: DataFrame, window: int, anchor: int) -> DataFrame:
    """Return text pieces covering all windows with a duplicate anchor, keyed by ``home``."""
    passages = passages.select(xxhash64(*passages.columns).alias("passage"), "*")
    keyed_runs = _homed_runs(passages.select("passage", "text"), window, anchor)
    merge_runs = partial(_merge_runs_into_pieces, window=window, gap=window - anchor)
    joined = passages.join(keyed_runs.hint("shuffle_hash"), "passage")
    return map_batches(
        joined, merge_runs, f"{_PASSAGE_SCHEMA}, size int, home bigint", 4 << 20
    )


@stores_result
def _homed_runs(passages: DataFrame, window: int, anchor: int) -> DataFrame:
    """Return each passage's ``runs`` of duplicate-anchor windows, with their partition keys."""
    bytes_per_anchor = 1 + (window - anchor) // 2
    total_bytes = passages.agg(F.sum(octet_length("text"))).first()[0] or 0
    duplicate_anchors = find_duplicate_key_entries(
        passages,
        partial(_build_anchor_entries, window=window, anchor=anchor),
        "anchor bigint, passage bigint, first int, last int",
        expected_entries=total_bytes // bytes_per_anchor,
        batch_bytes=_ANCHORS_PER_BATCH * bytes_per_anchor,
    )
    duplicate_anchors = materialize(duplicate_anchors, "anchors")
    partition_keys = duplicate_anchors.groupBy("anchor").agg(
        F.min("passage").alias("home")
    )
    runs = collect_list(struct("home", "first", "last")).alias("runs")
    return (
        SaltedDataFrame(duplicate_anchors, ["anchor"])
        .join(partition_keys)
        .groupBy("passage")
        .agg(runs)
    )


@stores_result
def _sort_shards(pieces: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Return duplicate spans (``text`` is null) and unresolved passages from split keys."""
    key_sizes = materialize(
        pieces.groupBy("home").agg(F.sum("size").alias("size")), "homes"
    )
    skewed_keys = key_sizes.filter(col("size") > shard_bytes)
    splits = skewed_keys.select("home", ceil(col("size") / shard_bytes).alias("splits"))
    # Size the shards for small keys at a quarter of the limit to leave headroom for uneven hashing.
    num_shards = compute_shard_count(
        4 * (key_sizes.agg(F.sum("size")).first()[0] or 0), shard_bytes
    )
    is_split = col("splits").isNotNull()
    shard_columns = {
        "shard": when(is_split, col("home")).otherwise(
            compute_shard_id(num_shards, "home")
        ),
        "split": compute_shard_id(col("splits"), *_DOCUMENT_KEYS, "start"),
    }
    sharded = (
        LookupTable.store(splits, "splits")
        .join_to(pieces, ["home"], "left")
        .withColumns(shard_columns)
    )
    return map_groups(
        sharded.select(*_DOCUMENT_KEYS, "start", "text", *shard_columns),
        list(shard_columns),
        lambda shard: rows_to_columns(_process_shard(shard, window)),
        f"{_PASSAGE_SCHEMA}, end bigint",
    )


def find_anchor_runs(text: bytes, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Return the hash, first window and last window of each run of windows sharing an anchor.

    A run containing its anchor more than once is emitted twice, as it may have internal duplicates.
    """
    hashes = _hash_substrings(text, anchor)
    min_hashes, covered, num_candidates = hashes, 1, window - anchor + 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        min_hashes, covered = (
            np.minimum(min_hashes[:-step], min_hashes[step:]),
            covered + step,
        )
    run_starts = find_run_starts(min_hashes)
    anchor_recurs = hashes[num_candidates - 1 :] == min_hashes
    anchor_recurs[run_starts] = False
    copies = 1 + np.logical_or.reduceat(anchor_recurs, run_starts)
    run_ends = np.append(run_starts[1:], len(min_hashes)) - 1
    return tuple(
        column.repeat(copies)
        for column in (min_hashes[run_starts], run_starts, run_ends)
    )


def _hash_substrings(text: bytes, length: int) -> np.ndarray:
    """Hash every substring of the given length using prefix doubling."""
    covered = 8 if length >= 8 else 1
    words = np.ndarray(len(text) - covered + 1, f"<u{covered}", text, strides=1)
    hashes = mix_uint64(words.astype(np.uint64))
    while covered < length:
        step = min(covered, length - covered)
        hashes = mix_uint64(hashes[:-step]) + hashes[step:]
        covered = covered + step
    return hashes


def _build_anchor_entries(
    batch: pa.RecordBatch, window: int, anchor: int
) -> list[np.ndarray]:
    runs = [
        find_anchor_runs(text, window, anchor) for text in batch["text"].to_pylist()
    ]
    anchors, run_starts, run_ends = map(np.concatenate, zip(*runs))
    passages = (
        batch["passage"]
        .to_numpy()
        .repeat([len(passage_runs[0]) for passage_runs in runs])
    )
    return [anchors, passages, run_starts, run_ends]


def _merge_runs_into_pieces(batch: pa.RecordBatch, window: int, gap: int) -> Columns:
    """Merge a passage's runs that share a partition key and are at most ``gap`` windows apart."""
    rows = batch["runs"].value_parent_indices().to_numpy()
    runs = pa.RecordBatch.from_struct_array(batch["runs"].flatten())
    keys, run_starts, run_ends = numbers(runs, "home", "first", "last")
    order = np.lexsort((run_starts, keys, rows))
    rows, keys, run_starts, run_ends = (
        column[order] for column in (rows, keys, run_starts, run_ends)
    )
    group_starts = find_run_starts(
        rows, keys, np.cumsum(run_starts > np.roll(run_ends, 1) + 1 + gap)
    )
    rows, keys, run_starts = (
        rows[group_starts],
        keys[group_starts],
        run_starts[group_starts],
    )
    ends = np.maximum.reduceat(run_ends, group_starts) + window

    texts = batch["text"].to_pylist()
    pieces = pa.array(
        [texts[row][start:end] for row, start, end in zip(rows, run_starts, ends)]
    )
    doc_ids, versions, doc_offsets = (
        column[rows] for column in numbers(batch, *_DOCUMENT_KEYS, "start")
    )
    return (
        doc_ids,
        versions,
        doc_offsets + run_starts,
        pieces,
        pc.binary_length(pieces),
        keys,
    )


def _process_shard(shard: pa.Table, window: int) -> Iterator[tuple]:
    shard = shard.sort_by([(name, "ascending") for name in _DOCUMENT_KEYS])
    doc_ids, versions, doc_offsets = numbers(shard, *_DOCUMENT_KEYS, "start")
    text = b"".join(shard["text"].to_pylist())
    lengths = pc.binary_length(shard["text"]).to_numpy()
    offsets = lengths_to_offsets(lengths)

    # Give each byte a sort key in corpus order. Assumes texts are shorter than 2 ** 32 bytes.
    doc_ranks = find_run_starts(doc_ids, versions).searchsorted(
        np.arange(len(lengths)), "right"
    )
    positions = np.repeat(
        (doc_ranks << 32) + doc_offsets - offsets[:-1], lengths
    ) + np.arange(len(text))
    has_window = np.repeat(offsets[1:] - window, lengths) >= np.arange(len(text))
    is_duplicate = _mark_duplicate_windows(text, has_window, positions, window)

    def iter_spans(window_mask: np.ndarray) -> Iterator[tuple]:
        run_starts, run_stops = find_true_runs(window_mask)
        for cursor, stop in zip(run_starts.tolist(), run_stops.tolist()):
            while cursor < stop:
                row = offsets.searchsorted(cursor, "right") - 1
                end = min(stop + window - 1, offsets[row + 1])
                start = doc_offsets[row] + cursor - offsets[row]
                yield doc_ids[row], versions[row], start, text[
                    cursor:end
                ], start + end - cursor
                cursor = end

    for doc_id, version, start, _, end in iter_spans(is_duplicate):
        yield doc_id, version, start, None, end
    if shard["split"][0].is_valid:
        yield from iter_spans(has_window & ~is_duplicate)


def _mark_duplicate_windows(
    text: bytes, has_window: np.ndarray, positions: np.ndarray, window: int
) -> np.ndarray:
    """Flag windows that have an earlier occurrence. Equal windows are adjacent in suffix order."""
    suffixes = build_suffix_array(text)
    suffixes = suffixes[has_window[suffixes]]
    windows = np.ndarray(max(0, len(text) - window + 1), f"S{window}", text, strides=1)
    is_group_start = np.ones(len(suffixes), bool)
    for start in range(0, len(suffixes), _COMPARISON_BATCH_SIZE):
        prefixes = windows[suffixes[start : start + _COMPARISON_BATCH_SIZE + 1]]
        is_group_start[start + 1 : start + len(prefixes)] = (
            prefixes[1:] != prefixes[:-1]
        )

    positions = positions[suffixes]
    earliest = np.minimum.reduceat(positions, np.flatnonzero(is_group_start))
    is_duplicate = np.zeros(len(text), bool)
    is_duplicate[suffixes] = positions > earliest[np.cumsum(is_group_start) - 1]
    return is_duplicate


def _remove_document_spans(
    doc_id: int, text: bytes, repeats: list[list[int]] | None
) -> tuple:
    spans: list[tuple[int, int]] = []
    for start, end in sorted(repeats or []):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    deduplicated = b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return doc_id, len(text), spans, deduplicated
