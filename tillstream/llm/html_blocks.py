"""Segment a web page into leaf blocks: the runs of visible text between block-level tags."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

# HTML elements grouped by how they are rendered.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr label legend li main menu nav ol p pre search "
    "section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})
# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in tags, ARIA roles, classes and ids that indicate an element's purpose.
_BOILERPLATE_WORDS = {
    "advert": "ad ads adsbygoogle advert adverts advertisement advertising promo sponsor sponsored",
    "aside": "aside complementary popular rail recommended related side sidebar trending widget",
    "comment": "comment comments discussion disqus replies reply respond responses",
    "footer": "colophon contentinfo copyright foot footer legal",
    "form": "button fieldset form label login newsletter search signup subscribe",
    "header": "banner header masthead topbar",
    "menu": "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination toolbar",
    "notice": "alert consent cookie cookies dialog gdpr modal notice overlay popup",
    "share": "share sharing social tags",
}
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_BOILERPLATE_KIND_BY_WORD = {
    word: kind for kind, words in _BOILERPLATE_WORDS.items() for word in words.split()
}
BOILERPLATE_KINDS = frozenset(_BOILERPLATE_WORDS)

# Matches a comment, tag or declaration, even if truncated at the end of the page.
_MARKUP_PATTERN = re.compile(
    r"""<!(?=--) .*? (?: --> | \Z )
    | < (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+ (?: "[^"]*+" | '[^']*+' )?+ )*+) >?
    | <[!?/] [^>]*+ >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Classes such as "has-sidebar" or "tag-social" do not describe the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Very long numeric character references can exceed Python's integer conversion limit.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element that spans ``page.blocks[first:stop]``."""

    tag: str
    names: str
    purpose: str | None
    parent: Element | None
    first: int
    stop: int = 0


@dataclass(slots=True)
class Block:
    text: str
    link_chars: int
    element: Element


@dataclass
class Page:
    """A page's title, its blocks in order, and its elements with parents before children."""

    title: str = ""
    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse HTML in linear time, tolerating unclosed, misnested and truncated tags."""
    builder = _PageBuilder()
    html = html.removeprefix("\ufeff")
    position = 0
    while markup := _MARKUP_PATTERN.search(html, position):
        builder.add_text(html[position : markup.start()])
        position, (closing_slash, tag, attributes) = markup.end(), markup.groups("")
        if (tag := tag.lower()) in _RAW_TEXT_TAGS and not closing_slash:
            end = (
                re.compile(rf"</{tag}\b|\Z", re.IGNORECASE)
                .search(html, position)
                .start()
            )
            if tag == "title" and not builder.page.title:
                builder.page.title = " ".join(
                    _decode_entities(html[position:end]).split()
                )
            position = end
        elif not tag or tag in _DOCUMENT_TAGS:
            continue
        elif closing_slash:
            builder.end(tag)
        else:
            builder.start(tag, attributes)
    builder.add_text(html[position:])
    builder.end("body")
    return builder.page


class _PageBuilder:
    def __init__(self) -> None:
        self._element = Element("body", "", None, None, 0)
        self.page = Page(elements=[self._element])
        # Each open tag, whether it created an Element, and whether it hides its contents.
        self._stack: list[tuple[str, bool, bool]] = [("body", True, False)]
        self._open = Counter(["body"])
        self._hidden = 0
        self._parts: list[str] = []
        self._link_chars = 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS and not self._hidden:
            self._end_block()
            while (
                self._element.tag == "p"
                or self._element.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close(self._element.tag)
        elif tag == "br":
            self.add_text(" ")
        if tag in _VOID_TAGS:
            return

        names, purpose, is_hidden = _parse_attributes(tag, attributes)
        # Inside code, classes such as "comment" are used for syntax highlighting.
        if self._open["pre"] or self._open["code"]:
            purpose = None
        self._hidden += is_hidden
        is_element = not self._hidden and (
            tag in _BLOCK_TAGS or purpose in BOILERPLATE_KINDS
        )
        if is_element:
            self._end_block()
            self._element = Element(
                tag, names, purpose, self._element, len(self.page.blocks)
            )
            self.page.elements.append(self._element)
        self._stack.append((tag, is_element, is_hidden))
        self._open[tag] += 1

    def end(self, tag: str) -> None:
        if self._open[tag]:
            self._close(tag)
        elif tag == "p" and not self._hidden:
            self._end_block()

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._hidden:
            self._parts.append(_decode_entities(raw_text))
            self._link_chars += len(self._parts[-1].strip()) if self._open["a"] else 0

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its unclosed descendants."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag, is_element, is_hidden = self._stack.pop()
            self._open[closed_tag] -= 1
            self._hidden -= is_hidden
            if is_element:
                self._end_block()
                self._element.stop = len(self.page.blocks)
                self._element = self._element.parent

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                link_chars = min(self._link_chars, len(text))
                self.page.blocks.append(Block(text, link_chars, self._element))
            self._parts, self._link_chars = [], 0


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text))
        if "&" in text
        else text
    )


@lru_cache(maxsize=256)
def _parse_attributes(tag: str, attributes: str) -> tuple[str, str | None, bool]:
    """Return an element's concatenated role, class and id, its purpose, and whether it is hidden."""
    attrs = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    has_hidden_style = bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    # Ignore heading ids, which are generated from the heading text.
    name_attrs = ("role", "class") if tag in HEADINGS else ("role", "class", "id")
    names = " ".join(attrs.get(name, "") for name in name_attrs)
    is_hidden = tag in _INVISIBLE_TAGS or "hidden" in attrs or has_hidden_style
    return names, _classify_element(tag, names), is_hidden


def _classify_element(tag: str, names: str) -> str | None:
    """Classify by markup as one of ``BOILERPLATE_KINDS``, "article", "main", "content" or None."""
    words = [
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(
            f"{tag} {_MODIFIER_CLASS_PATTERN.sub('', names)}"
        )
    ]
    if tag != "main" and (
        boilerplate_kind := next(
            filter(None, map(_BOILERPLATE_KIND_BY_WORD.get, words)), None
        )
    ):
        return boilerplate_kind
    if tag in ("article", "main"):
        return tag
    return None if _CONTENT_WORDS.isdisjoint(words) else "content"
