"""Multi-pattern substring matching for literal terms."""

from collections.abc import Iterator
from itertools import islice

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    contains,
    encode,
    explode,
    lit,
    octet_length,
    sequence,
    size,
    sort_array,
    substring,
    when,
    xxhash64,
)

from tillstream.operators.joins import LookupTable, BloomFilter
from tillstream.sources.storage import materialize

# Maximum total term length to broadcast; at this size the automaton takes about 150 MB per task.
MAX_BROADCAST_CHARS = 2_000_000

# A term's anchor is its longest prefix of 1, 2, 4, 8 or 16 UTF-16 code units.
ANCHOR_WIDTHS = (1, 2, 4, 8, 16)
_PREFIX_LENGTH = 2 * ANCHOR_WIDTHS[-1] - 1
_CODE_UNIT_BYTES = 2
# Terms at least this long have anchors that rarely occur in a text.
_LONG_TERM_THRESHOLD = 8


class TermSet:
    """A set of non-empty search terms, given as a DataFrame with a ``term`` column.

    The matching strategy depends on the total term length. A small set is broadcast as an
    Aho-Corasick automaton, which scans each text once regardless of the number of terms and needs
    no shuffle. A larger set stays distributed and is matched with equi-joins. Its short terms are
    still broadcast if they fit, since each narrow anchor would add a check at every position of
    every text.
    """

    def __init__(self, terms: DataFrame, max_shipped_chars: int = MAX_BROADCAST_CHARS):
        self.terms = terms
        term_length = F.length("term")
        is_short = term_length < _LONG_TERM_THRESHOLD
        total_chars, short_chars = terms.agg(
            F.sum(term_length), F.sum(when(is_short, term_length))
        ).first()
        if (total_chars or 0) <= max_shipped_chars:
            self._shipped = _broadcast_automaton(terms)
            self._distributed = None
        elif 0 < (short_chars or 0) <= max_shipped_chars:
            self._shipped = _broadcast_automaton(terms.filter(is_short))
            self._distributed = terms.filter(~is_short)
        else:
            self._shipped, self._distributed = None, terms

    def release(self) -> None:
        """Unpersist the broadcast automaton from the executors once it is no longer needed."""
        if self._shipped is not None:
            self._shipped.unpersist()

    @property
    def is_shipped(self) -> bool:
        """Whether all terms are broadcast, so matching needs no join and also works on a stream."""
        return self._distributed is None

    def with_hits(
        self, df: DataFrame, text: Column, output_col: str = "hits"
    ) -> DataFrame:
        """Add a sorted array of the distinct terms found in ``text``; empty if ``text`` is null."""
        return (
            self._scan(df, text, output_col)
            if self.is_shipped
            else self._join(df, text, output_col)
        )

    def with_any_hit(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        """Flag whether ``text`` contains any term; the automaton stops at the first match."""
        match_terms = self._scan if self.is_shipped else self._join
        return match_terms(df, text, output_col, 1).withColumn(
            output_col, size(output_col) > 0
        )

    def _scan(
        self,
        df: DataFrame,
        text: Column,
        output_col: str,
        max_matches: int | None = None,
    ) -> DataFrame:
        broadcast_automaton = self._shipped

        @arrow_udf("array<string>")
        def find_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            automaton = broadcast_automaton.value

            def match_text(value: str | None) -> list[str]:
                matches = automaton.iter(value) if value and automaton else ()
                return sorted({term for _, term in islice(matches, max_matches)})

            for batch in batches:
                texts = batch.to_numpy(zero_copy_only=False)
                yield pa.array(
                    [match_text(value) for value in texts], pa.list_(pa.string())
                )

        # The explode blocks filter pushdown, which would evaluate the UDF a second time.
        return df.select("*", explode(array(find_terms(text))).alias(output_col))

    def _join(
        self,
        df: DataFrame,
        text: Column,
        output_col: str,
        max_matches: int | None = None,
    ) -> DataFrame:
        """Materialize the input, and shuffle only the rows that may contain a distributed term."""
        df = df.withColumn("_text", text).withColumn("_text_id", xxhash64("_text"))
        if self._shipped is None:
            df = df.withColumn("_scanned", array().cast("array<string>"))
        else:
            df = self._scan(df, col("_text"), "_scanned", max_matches)
        df = materialize(df, "texts")
        prefix_matches = self._head_matches(df.filter(octet_length("_text") > 0))
        candidates = LookupTable.store(
            prefix_matches.groupBy("_text_id").agg(collect_set("term").alias("_terms")),
            "candidate-terms",
        )
        bloom_filter = BloomFilter(candidates.table.select("_text_id"))
        text_id = col("_text_id")
        # Remove false positives caused by prefix-only matches and text hash collisions.
        confirmed_terms = F.filter("_terms", lambda term: contains("_text", term))
        matched_terms = sort_array(
            concat("_scanned", coalesce(confirmed_terms, array()))
        )
        verified_df = (
            candidates.join_to(bloom_filter.keep(df, text_id), ["_text_id"], "left")
            .withColumn(output_col, matched_terms)
            .drop("_terms")
        )
        non_candidate_df = bloom_filter.reject(df, text_id).withColumn(
            output_col, col("_scanned")
        )
        return verified_df.unionByName(non_candidate_df).drop(
            "_text", "_text_id", "_scanned"
        )

    def _head_matches(self, texts: DataFrame) -> DataFrame:
        """Join each text to the terms whose prefix (first 31 UTF-16 code units) it contains.

        A Bloom filter is probed at every text position to check whether a term could start there.
        For positions that pass, the anchors are checked, then the prefixes that could extend a
        passing anchor. This leaves little more than the true matches to shuffle.
        """
        term_prefixes = self._distributed.withColumn(
            "head", _slice_code_units(_encode_utf16("term"), 0, _PREFIX_LENGTH)
        )
        anchor_width = array_max(
            F.filter(lit(list(ANCHOR_WIDTHS)), lambda w: w <= _count_code_units("head"))
        )
        widths = [
            row[0] for row in term_prefixes.select(anchor_width).distinct().collect()
        ]
        # Without this marker, anything passing the filter as an anchor would also pass as a prefix.
        marked_prefix = concat("head", lit(b"."))
        shortest_anchor = _slice_code_units("head", 0, min(widths))
        anchor = _slice_code_units("head", 0, anchor_width)
        bloom_filter = BloomFilter(
            term_prefixes.select(explode(array(shortest_anchor, anchor, marked_prefix)))
        )

        position = col("position")
        probe_width = col("width")
        anchor_matches = (
            texts.select("_text_id", _encode_utf16("_text").alias("units"))
            .withColumn(
                "position", explode(sequence(lit(0), _count_code_units("units") - 1))
            )
            .transform(
                bloom_filter.keep, _slice_code_units("units", position, min(widths))
            )
            .withColumn("width", explode(lit(widths)))
            .transform(
                bloom_filter.keep, _slice_code_units("units", position, probe_width)
            )
        )
        return (
            anchor_matches.withColumn(
                "length", explode(sequence(probe_width, 2 * probe_width - 1))
            )
            .select(
                "_text_id",
                _slice_code_units("units", position, col("length")).alias("head"),
            )
            .transform(bloom_filter.keep, marked_prefix)
            .distinct()
            .join(term_prefixes, "head")
        )


def _broadcast_automaton(terms: DataFrame) -> Broadcast:
    """Build the automaton and broadcast it, so each worker loads it once for all its tasks."""
    automaton = ahocorasick.Automaton()
    for term in terms.toArrow()["term"].to_pylist():
        automaton.add_word(term, term)
    automaton.make_automaton()
    return terms.sparkSession.sparkContext.broadcast(automaton)


def _encode_utf16(text_col: str) -> Column:
    """Encode text as UTF-16, which allows indexing by position without scanning from the start."""
    return encode(text_col, "UTF-16BE")


def _count_code_units(encoded_col: str) -> Column:
    return (octet_length(encoded_col) / _CODE_UNIT_BYTES).cast("int")


def _slice_code_units(
    encoded_col: Column | str, position: Column | int, length: Column | int
) -> Column:
    """Return up to ``length`` code units starting at the zero-based ``position``."""
    return substring(
        encoded_col, _CODE_UNIT_BYTES * position + 1, _CODE_UNIT_BYTES * length
    )
