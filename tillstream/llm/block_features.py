"""Ancestry, position and text features of each leaf block for the content extraction model."""

from __future__ import annotations

import re
from collections import Counter
from itertools import accumulate, pairwise
from typing import NamedTuple

from tillstream.llm.crf import Chain
from tillstream.llm.html_blocks import BOILERPLATE_KINDS, HEADINGS, Block, Element, Page

# Edge types between adjacent blocks: siblings, cousins, more distant, or in different page regions.
EDGE_KINDS = 4

_PROSE_CHARS = 60
_SHORT_CHARS = 200
_WRAPPER_SHARE = 2 / 3
# Phrases that are typical of notices, adverts, footers and comment sections.
_BOILERPLATE_PATTERN = re.compile(
    "©|advertis|comment|cookie|copyright|log in|newsletter|privacy|read more|related|reply"
    "|rights reserved|says:|share|sign in|sign up|sponsor|subscribe|terms of|wrote:"
)


class Ancestry(NamedTuple):
    """The tags and purposes of an element and its ancestors, plus its outermost article.

    Elements share a ``path`` ID if their paths from the root have the same tags and names.
    """

    tags: frozenset[str] = frozenset()
    purposes: frozenset[str] = frozenset()
    article: Element | None = None
    path: int = -1

    @property
    def clutter(self) -> frozenset[str]:
        return self.purposes & BOILERPLATE_KINDS


class Outline:
    """A page's headline, per-block ancestry and candidate main content regions."""

    def __init__(self, page: Page):
        self.page = page
        self._plain = [len(block.text) - block.link_chars for block in page.blocks]
        self._plain_before = [0, *accumulate(self._plain)]
        self.ancestries = self._ancestries(wrappers=set())
        self.headline = self._headline()
        if wrappers := set(filter(self._is_wrapper, page.elements)):
            self.ancestries = self._ancestries(wrappers)
        self._open_text = [
            0 if a.clutter else n for a, n in zip(self.ancestries, self._plain)
        ]

    def article(self) -> Element | None:
        """Return the outermost article containing the headline, or else the one with most text."""
        text_lengths: Counter[Element] = Counter()
        for ancestry, length in zip(self.ancestries, self._open_text):
            if ancestry.article and length:
                text_lengths[ancestry.article] += length
        if self.headline is not None and self.ancestries[self.headline].article:
            return self.ancestries[self.headline].article
        return max(text_lengths, key=text_lengths.get, default=None)

    def story(self) -> Element | None:
        """Return the lowest common ancestor of the headline and the first prose block after it."""
        if self.headline is None:
            return None
        candidates = [
            i for i in range(self.headline + 1, len(self._plain)) if self._open_text[i]
        ]
        prose_indices = (i for i in candidates if self._open_text[i] >= _PROSE_CHARS)
        target_index = next(prose_indices, candidates[0] if candidates else 0)
        element = self.page.blocks[self.headline].element
        while element.stop <= target_index:
            element = element.parent
        return element

    def densest(self) -> Element | None:
        """Return the element whose direct paragraphs have the most non-link, non-boilerplate text."""
        text_lengths: Counter[Element] = Counter()
        for block, length in zip(self.page.blocks, self._open_text):
            if length:
                text_lengths[_get_container(block)] += length
        return max(text_lengths, key=text_lengths.get, default=None)

    def usual_path(self, scope: Element | None) -> int | None:
        """Return the path ID with the most non-link, non-boilerplate text in ``scope`` or the page."""
        text_lengths: Counter[int] = Counter()
        for index in (
            range(scope.first, scope.stop) if scope else range(len(self._plain))
        ):
            text_lengths[self.ancestries[index].path] += self._open_text[index]
        return max(+text_lengths, key=text_lengths.get, default=None)

    def _ancestries(self, wrappers: set[Element]) -> list[Ancestry]:
        ancestry_by_element = {None: Ancestry()}
        path_ids = {}
        for element in self.page.elements:
            tags, purposes, article, path_id = ancestry_by_element[element.parent]
            path_id = path_ids.setdefault(
                (path_id, element.tag, element.names), len(path_ids)
            )
            if element.purpose and element not in wrappers:
                purposes = purposes | {element.purpose}
            if (
                not article
                and element.purpose == "article"
                and not purposes & BOILERPLATE_KINDS
            ):
                article = element
            ancestry_by_element[element] = Ancestry(
                tags | {element.tag}, purposes, article, path_id
            )
        return [ancestry_by_element[block.element] for block in self.page.blocks]

    def _headline(self) -> int | None:
        """Return the block index of the headline, if any.

        Prefers headings outside boilerplate, then those found in the page title, then longer ones.
        """
        candidates = []
        for index, (block, ancestry) in enumerate(
            zip(self.page.blocks, self.ancestries)
        ):
            tag = block.element.tag
            in_title = tag in HEADINGS and block.text in self.page.title
            if tag == "h1" or (
                in_title and 3 * len(block.text) >= len(self.page.title)
            ):
                in_content = not ancestry.clutter or bool(ancestry.article)
                candidates.append((in_content, in_title, self._plain[index], -index))
        return -max(candidates)[-1] if candidates else None

    def _is_wrapper(self, element: Element) -> bool:
        """Check whether an element is marked as boilerplate but wraps the page, as some forms do."""
        if element.purpose not in BOILERPLATE_KINDS or self.headline is None:
            return False
        length = self._plain_before[element.stop] - self._plain_before[element.first]
        is_large = (
            length - self._plain[self.headline]
            > _WRAPPER_SHARE * self._plain_before[-1]
        )
        return (
            element.tag in ("form", "div")
            and is_large
            and _side(self.headline, element) == "in"
        )


def build_block_chain(outline: Outline) -> Chain:
    """Build a CRF chain from a page's block features and the edge types between blocks."""
    blocks = outline.page.blocks
    ancestries = outline.ancestries
    regions = {
        "article": outline.article(),
        "story": outline.story(),
        "dense": outline.densest(),
    }
    purposes = {purpose for ancestry in ancestries for purpose in ancestry.purposes}
    # Condition feature weights on the most reliable type of content region found on the page.
    context = next((name for name, element in regions.items() if element), "none")
    dominant_path = outline.usual_path(regions["article"] or regions["story"])
    features = []
    for index, (block, ancestry) in enumerate(zip(blocks, ancestries)):
        signals = [
            f"{name}={_side(index, element)}" for name, element in regions.items()
        ]
        signals += [
            f"{signal},usual={ancestry.path == dominant_path}" for signal in signals
        ]
        signals += [
            f"{p}={p in ancestry.purposes}"
            for p in ("main", "content")
            if p in purposes
        ]
        signals += _extract_text_features(block)
        if outline.headline is not None:
            signals.append(
                f"headline={(index > outline.headline) - (index < outline.headline)}"
            )
        block_features = [
            "block",
            f"tag={block.element.tag}",
            *(f"{context}:{signal}" for signal in signals),
        ]
        block_features += [f"inside={tag}" for tag in sorted(ancestry.tags)]
        if boilerplate := ancestry.clutter - (
            {"header"} if index == outline.headline else set()
        ):
            block_features += [
                "clutter",
                *(f"clutter={kind}" for kind in sorted(boilerplate)),
            ]
        features.append(block_features)

    region_keys = [
        (a.purposes, _side(i, regions.get(context))) for i, a in enumerate(ancestries)
    ]
    edges = [0] * len(blocks[:1])
    for (prev_block, next_block), (prev_key, next_key) in zip(
        pairwise(blocks), pairwise(region_keys)
    ):
        edges.append(
            _classify_edge(prev_block, next_block) if prev_key == next_key else 3
        )
    return Chain(features, edges)


def _extract_text_features(block: Block) -> list[str]:
    text = block.text
    features = [
        f"length={min(len(text), 511).bit_length()}",
        f"links={-(-3 * block.link_chars // len(text))}",
    ]
    if text[-1] in '.!?…。"”':
        features.append("sentence")
    if len(text) < _SHORT_CHARS and _BOILERPLATE_PATTERN.search(text.lower()):
        features.append("stock phrase")
    return features


def _side(index: int, element: Element | None) -> str:
    if element is None:
        return "none"
    return (
        "before" if index < element.first else "in" if index < element.stop else "after"
    )


def _get_container(block: Block) -> Element:
    """Return the element that contains the block as one of its paragraphs."""
    element = block.element
    return (
        element.parent
        if element.parent and element.stop - element.first == 1
        else element
    )


def _classify_edge(prev_block: Block, next_block: Block) -> int:
    left = _get_container(prev_block)
    right = _get_container(next_block)
    if left is right:
        return 0
    return 1 if {left, left.parent} & {right, right.parent} else 2
