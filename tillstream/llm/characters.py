"""Convert text to code point arrays for character n-gram models."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np

WORD_SEPARATOR = 0
# Process text in chunks of this many characters to bound task memory regardless of text length.
STRETCH_CHARS = 1 << 18


@cache
def _build_code_point_table(classes: str) -> np.ndarray:
    code_points = range(sys.maxunicode + 1)
    categories = "".join(map(unicodedata.category, map(chr, code_points)))
    major_categories = np.frombuffer(categories.encode(), np.uint8)[::2]
    table = np.where(
        np.isin(major_categories, list(classes.encode())), code_points, WORD_SEPARATOR
    ).astype(np.uint32)
    # Normalize final sigma: sigma is the only letter whose lowercase form depends on context.
    table[ord("ς")] = ord("σ")
    return table


def iter_word_characters(
    text: str, classes: str, overlap: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield lowercase words as code points, with one ``WORD_SEPARATOR`` between and around them.

    ``classes`` lists the major Unicode categories of word characters, such as "L" for letters.
    Yields one or more ``(chunk, overlap_length)`` pairs. Each chunk starts with the preceding
    ``overlap`` characters, or all of them if there are fewer.
    """
    prefix = np.array([WORD_SEPARATOR], np.uint32)
    for start in range(0, len(text) + 1, STRETCH_CHARS):
        stop = start + STRETCH_CHARS
        chunk = text[start:stop].lower() + (" " if stop > len(text) else "")
        encoded_chunk = _build_code_point_table(classes).take(
            np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        )
        code_points = np.concatenate([prefix, encoded_chunk])
        keep_mask = code_points != WORD_SEPARATOR
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[0] = True
        code_points = code_points[keep_mask]
        yield code_points.astype(np.uint64), len(prefix)
        prefix = code_points[-overlap:]
