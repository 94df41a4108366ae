"""Text decoding, tokenization and normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    lit,
    lower,
    make_valid_utf8,
    md5,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    unhex,
)

# Matches a number with decimal or group separators, or a run of letters, digits and underscores.
TOKEN_PATTERN = r"\p{N}+(?:[.,]\p{N}+)++|[\p{L}\p{N}_]+"
# Matches a line terminated by LF, CR or CRLF, or a non-empty final line with no terminator.
LINE_PATTERN = r"(?!\z)([^\r\n]*+)(?:\r\n?|\n|\z)"


def as_text(data: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(
        (col(data) if isinstance(data, str) else data).cast("string")
    )


def is_filled(text: Column | str) -> Column:
    """Check that text is neither null nor empty. Never returns null."""
    return coalesce(octet_length(text), lit(0)) > 0


def lines(text: Column) -> Column:
    """Split text into lines. A trailing newline adds no extra line; empty text has no lines."""
    return regexp_extract_all(coalesce(text, lit("")), lit(LINE_PATTERN), 1)


def stripped(text: Column | str) -> Column:
    """Strip leading and trailing spaces and control characters; ``trim`` does not remove tabs."""
    return btrim(text, lit("".join(map(chr, range(0x21)))))


def tokens(text: Column | str) -> Column:
    """Return lowercase search tokens in order, including duplicates. Null yields an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(TOKEN_PATTERN), 0)


def token_set(token_array: Column | str) -> Column:
    """Deduplicate a token array and sort it in ascending order."""
    return sort_array(array_distinct(token_array))


def squeezed(text: Column | str) -> Column:
    """Remove non-alphanumeric characters to normalize obfuscated spellings such as "w-o-r-d"."""
    return regexp_replace(text, r"[^\p{L}\p{N}]+", "")


def fingerprint(token_array: Column | str) -> Column:
    """Hash a token array into a 128-bit join key to avoid shuffling long arrays."""
    return unhex(md5(array_join(token_array, " ")))


def escape_regex(text: Column) -> Column:
    """Build a regular expression that matches ``text`` literally."""
    return concat(lit(r"\Q"), replace(text, lit(r"\E"), lit(r"\E\\E\Q")), lit(r"\E"))
