"""Version history of the banned-term list."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    is_valid_utf8,
    isnull,
    least,
    lit,
    lower,
    max_by,
    octet_length,
    sequence,
    size,
    struct,
    transform,
    unix_micros,
    when,
    xxhash64,
)

from tillstream.functions.text import as_text, is_filled, lines, stripped
from tillstream.functions.times import DAY, period_no
from tillstream.operators.joins import LookupTable
from tillstream.operators.substrings import MAX_BROADCAST_CHARS, TermSet
from tillstream.operators.timeline import Timeline
from tillstream.sources.files import read_term_file_bytes
from tillstream.sources.storage import Location
from tillstream.sources.stored import AppendTable
from tillstream.sources.tables import SCHEMAS, create_local_df

log = logging.getLogger(__name__)

VERSION_ORDER = ("saved_at", "version_no")
# Up to this many versions, the effective version is resolved by an expression instead of a join.
MAX_INLINE_VERSIONS = 256


def parse_term_lines(df: DataFrame, line_col: str) -> DataFrame:
    """Return the distinct lower-cased terms from a DataFrame with one term-file line per row."""
    terms = df.select(lower(stripped(line_col)).alias("term"))
    return terms.filter(is_filled("term")).distinct()


class BannedLists:
    """Banned-list versions as (version_no, saved_at, body) rows, where body is the full term file.

    A version is loadable if its body is valid UTF-8. Unloadable versions are reported, and the
    previous loadable version remains in effect.
    """

    def __init__(
        self,
        versions: DataFrame,
        max_shipped_chars: int = MAX_BROADCAST_CHARS,
        max_inline_versions: int = MAX_INLINE_VERSIONS,
    ):
        is_loadable = coalesce(is_valid_utf8(col("body").cast("string")), lit(False))
        words = F.filter(transform(lines(as_text("body")), stripped), is_filled)
        self._versions = versions.select(
            *VERSION_ORDER,
            is_loadable.alias("loadable"),
            coalesce(octet_length("body"), lit(0)).alias("size"),
            xxhash64(*VERSION_ORDER, isnull("body"), "body").alias("checksum"),
            array_distinct(words).alias("words"),
            array_distinct(transform(words, lower)).alias("terms"),
        )
        self.loadable = self._versions.filter("loadable").select(
            *VERSION_ORDER, "terms"
        )
        self._max_shipped_chars = max_shipped_chars
        self._max_inline_versions = max_inline_versions

    @cached_property
    def newest(self) -> TermSet:
        """The lower-cased terms of the latest loadable version."""
        latest = self.loadable.orderBy(*map(desc, VERSION_ORDER)).limit(1)
        return TermSet(
            latest.select(explode("terms").alias("term")), self._max_shipped_chars
        )

    @cached_property
    def ever_banned(self) -> TermSet:
        """The lower-cased terms of all loadable versions."""
        terms = self.loadable.select(explode("terms").alias("term")).distinct()
        return TermSet(terms, self._max_shipped_chars)

    def report_unloadable(self) -> list[int]:
        """Log and return the numbers of all versions that cannot be loaded."""
        unloadable = self._versions.filter("not loadable").select(
            "version_no", "loadable"
        )
        versions = self._recent if self._is_short else unloadable.toLocalIterator()
        version_nos = sorted(
            version.version_no for version in versions if not version.loadable
        )
        if version_nos:
            log.warning(
                "banned list versions %s cannot be loaded; earlier ones stay",
                version_nos,
            )
        return version_nos

    def is_same_as(self, other: BannedLists) -> bool:
        """Return whether both instances are known to read the same versions from the same files."""
        same_files = set(self._versions.inputFiles()) == set(
            other._versions.inputFiles()
        )
        return same_files and self._totals == other._totals

    def release(self) -> None:
        """Release any loaded term sets from the executors."""
        for name in {"newest", "ever_banned"} & vars(self).keys():
            vars(self).pop(name).release()

    def held_words(self) -> DataFrame:
        """Return the banned words in effect after each version, in their original case."""
        loaded_version_no = when(col("loadable"), col("version_no"))
        effective_versions = Timeline.by_time([], VERSION_ORDER, DAY).last_known(
            self._versions.select(*VERSION_ORDER, "loadable"),
            loaded_version_no=loaded_version_no,
        )
        words = self._versions.select(
            col("version_no").alias("loaded_version_no"), "words"
        )
        return effective_versions.join(words, "loaded_version_no").select(
            "version_no", explode("words").alias("word"), "loaded_version_no"
        )

    def with_version(self, df: DataFrame, time_col: str) -> DataFrame:
        """Add the ``version_no`` in effect at ``time_col``, or null before the first version."""
        if self._is_short:
            versions = [version for version in self._recent if version.loadable]
            version_expr = expr(
                _build_version_search_sql(
                    versions, f"unix_micros(`{time_col}`)", "NULL"
                )
            )
            return df.withColumn("version_no", version_expr.cast("bigint"))

        # As-of join bucketed by day: each row only checks the versions in effect during its day.
        newest_first = Timeline.by_time([], VERSION_ORDER, DAY).reversed()
        intervals = newest_first.previous(
            self.loadable.drop("terms"), until=col("saved_at")
        )
        start_day = period_no("saved_at", DAY)
        end_day = period_no(coalesce("until", "saved_at"), DAY)
        version_days = intervals.withColumn(
            "_day", explode(sequence(start_day, end_day))
        )
        version_list = collect_list(struct(*VERSION_ORDER)).alias("_turns")
        daily_lookup = LookupTable.store(
            version_days.groupBy("_day").agg(version_list), "list-days"
        )
        [max_day] = daily_lookup.table.agg(F.max("_day")).first()
        bucketed = df.withColumn("_day", least(period_no(time_col, DAY), lit(max_day)))
        effective_version = array_max(
            F.filter("_turns", lambda version: version["saved_at"] <= col(time_col))
        )
        joined = daily_lookup.join_to(bucketed, ["_day"], "left")
        return joined.select(
            *df.columns, effective_version["version_no"].alias("version_no")
        )

    def in_force(self, df: DataFrame, time_col: str) -> DataFrame:
        """Filter ``hits`` to terms banned at ``time_col`` and add the effective ``version_no``."""
        return self._narrow_hits(self.with_version(df, time_col), "version_no", "hits")

    def still_banned(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col`` with the subset of ``hits`` that is on the latest list."""
        version_nos = [
            version.version_no for version in self._recent if version.loadable
        ]
        if not version_nos:
            latest_version_no = max_by("version_no", struct(*VERSION_ORDER))
            version_nos = self.loadable.agg(latest_version_no).first()
        tagged = df.withColumn("_newest", lit(version_nos[-1]).cast("bigint"))
        return self._narrow_hits(tagged, "_newest", output_col).drop("_newest")

    def _narrow_hits(
        self, df: DataFrame, version_col: str, output_col: str
    ) -> DataFrame:
        # Rows without hits get a null join key, so only rows with hits fetch their version's terms.
        _, total_bytes, _ = self._totals
        terms_lookup = LookupTable(
            self.loadable.select(col("version_no").alias("_list"), "terms"), total_bytes
        )
        keyed = df.withColumn("_list", when(size("hits") > 0, col(version_col)))
        banned_hits = F.filter("hits", lambda term: array_contains("terms", term))
        joined = terms_lookup.join_to(keyed, ["_list"], "left")
        return joined.withColumn(output_col, banned_hits).drop("_list", "terms")

    @property
    def _is_short(self) -> bool:
        """Whether ``_recent`` contains the full version history."""
        return len(self._recent) <= self._max_inline_versions

    @cached_property
    def _totals(self) -> tuple[int, int, int]:
        """The version count, total size in bytes and combined checksum."""
        if self._is_short:
            sums = (
                sum(version[name] for version in self._recent)
                for name in ("size", "checksum")
            )
            return (len(self._recent), *sums)
        checksum = F.sum(col("checksum").cast("decimal(20,0)"))
        return tuple(self._versions.agg(count("*"), F.sum("size"), checksum).first())

    @cached_property
    def _recent(self) -> list[Row]:
        """The most recent versions, oldest first, limited to ``max_inline_versions + 1``."""
        saved_at = unix_micros("saved_at").alias("saved_at")
        versions = self._versions.select(
            saved_at, "version_no", "loadable", "size", "checksum"
        )
        newest_first = versions.orderBy(*map(desc, VERSION_ORDER))
        return newest_first.take(self._max_inline_versions + 1)[::-1]


def _build_version_search_sql(
    versions: Sequence[Row], micros_sql: str, default_sql: str
) -> str:
    """Build SQL that binary-searches for the latest version saved at or before a timestamp."""
    if not versions:
        return default_sql
    mid = len(versions) // 2
    left_sql = _build_version_search_sql(versions[:mid], micros_sql, default_sql)
    right_sql = _build_version_search_sql(
        versions[mid + 1 :], micros_sql, str(versions[mid].version_no)
    )
    return f"if({micros_sql} < {versions[mid].saved_at}, {left_sql}, {right_sql})"


class TermFile:
    """A term file that may be edited while jobs are running.

    Each observed version is snapshotted to an archive table, so a job always reads a complete list
    and can fall back to the last valid one after restarting with a corrupt file. Snapshots are
    timestamped when first observed, because the file's mtime is unreliable after a backup restore.
    """

    def __init__(self, file: Location, archive: Location):
        self._file = file
        self._archive = AppendTable(archive, SCHEMAS["banned_lists"])

    def versions(self) -> DataFrame:
        """Archive the file if it has changed, and return all archived versions."""
        body = read_term_file_bytes(self._file)
        latest = self._archive.read_last().toArrow().to_pydict()
        if latest["body"] != [body]:
            saved_at = max([datetime.now(UTC), *latest["saved_at"]])
            version = (self._archive.next_number() + 1, saved_at, body)
            self._archive.append(
                create_local_df(self._file.spark, self._archive.schema, [version])
            )
        return self._archive.read()
