"""Generate synthetic labelled pages for an unlabelled crawl, using its words in common layouts.

The article and the surrounding boilerplate are sampled from the same words, so a model trained on
these pages learns to identify main text by page structure rather than by content.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from html import escape
from random import Random

# Maps each page component to its HTML5 element, followed by its common CSS class names.
_PAGE_COMPONENTS = {
    "article": ("article", "post", "entry", "story", "article-body", "content"),
    "main": ("main", "main", "content", "page"),
    "advert": ("div", "ad", "advert", "sponsored", "promo"),
    "aside": ("aside", "sidebar", "related", "widget"),
    "comments": ("section", "comments", "discussion", "replies"),
    "footer": ("footer", "footer", "site-footer", "copyright"),
    "form": ("form", "newsletter", "search", "signup"),
    "header": ("header", "header", "masthead"),
    "menu": ("nav", "menu", "navbar", "breadcrumbs"),
    "notice": ("div", "cookie-notice", "consent", "alert"),
    "share": ("div", "share", "social", "tags"),
}
_PARAGRAPH_TAGS = (["div"], ["div", "p"], ["div", "div", "p"], ["section", "p"])
_INSERTED_TAGS = (
    "blockquote",
    "div",
    "figcaption",
    "h2",
    "h3",
    "ol",
    "pre",
    "section",
    "table",
    "ul",
)
_BOILERPLATE_LINES = (
    "We use cookies to improve this site.",
    "© All rights reserved.",
    "Subscribe to our newsletter",
    "Advertisement",
    "Privacy policy and terms of use",
)
_MAX_WORD_LENGTH = 40
_PLACEHOLDER_TEXT = (
    "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor."
)


def generate_labelled_layouts(
    text: str, seeds: Iterable[int]
) -> Iterator[tuple[str, list[str]]]:
    """Yield the HTML and main text blocks of one random page per seed, sampled from ``text``."""
    words = [
        word for word in text.split() if len(word) <= _MAX_WORD_LENGTH
    ] or _PLACEHOLDER_TEXT.split()
    for seed in seeds:
        generator = _LayoutGenerator(words, Random(seed))
        yield generator.page(), generator.main_blocks


class _LayoutGenerator:
    def __init__(self, words: Sequence[str], rng: Random):
        self._words = words
        self._random = rng
        # Sites identify components by semantic elements, by class names only, or not at all.
        self._markup = rng.choice(
            ["elements", "elements", "classes", "classes", "none"]
        )
        self._paragraph_tags = rng.choice(
            _PARAGRAPH_TAGS if self._chance(0.3) else [["p"]]
        )
        self.main_blocks: list[str] = []

    def page(self) -> str:
        headline = self._text(3, 12)
        body = self._article(headline)
        body += self._some(
            self._comments, self._aside, self._advert, self._teasers, chance=0.3
        )
        if self._chance(0.5):
            body = self._part("main", self._some(self._menu, self._notice) + body)
        right_column = self._some(self._aside, self._form, self._line)
        columns = [self._some(self._menu, self._aside), body, right_column]
        if self._chance(0.15):
            cells = (f"<td>{column or escape(self._text(1, 15))}" for column in columns)
            columns = [
                "<table><tr>",
                *cells,
                f"<tr><td>{escape(self._text(1, 15))}</table>",
            ]
        top = self._some(
            self._notice, self._header, self._menu, self._advert, chance=0.6
        )
        bottom = self._some(self._form, self._footer, self._notice, chance=0.6)
        title = self._random.choice([headline, f"{headline} | News", self._text(1, 3)])
        return f"<title>{escape(title)}</title>{top}{''.join(columns)}{bottom}"

    def _article(self, headline: str) -> str:
        heading = self._heading(headline) if self._chance(0.8) else ""
        body = self._paragraphs() if self._chance(0.88) else self._loose_text()
        if is_wrapped := self._chance(0.3):
            body = f"<div>{body}</div>"
        if self._markup != "none":
            body += self._some(self._share, self._footer, self._comments, chance=0.2)
        template = self._part("article", "{}") if self._chance(0.9) else "{}"
        if self._chance(0.15):
            return heading + template.format(body)
        if self._chance(0.1) and len(self.main_blocks) > 2 and not is_wrapped:
            boilerplate = self._random.choice([self._advert, self._aside])()
            return (
                template.format(heading + body)
                + boilerplate
                + template.format(self._paragraphs())
            )
        return template.format(heading + body)

    def _heading(self, headline: str) -> str:
        heading = self._main("h1" if self._chance(0.85) else "h2", headline)
        has_header = self._markup != "none" and self._chance(0.3)
        return self._part("header", heading) if has_header else heading

    def _loose_text(self) -> str:
        lines = [self._prose() for _ in range(self._random.randint(1, 3))]
        self.main_blocks.append(" ".join(lines))
        return "<br>".join(map(escape, lines))

    def _paragraphs(self) -> str:
        parts = [self._paragraph()]
        for _ in range(self._random.choice([0, 1, 2, 4, 6, 10])):
            parts.append(self._paragraph() if self._chance(0.65) else self._insert())
            parts.append(f"<div>{self._links(9)}</div>" if self._chance(0.05) else "")
            if self._markup != "none":
                boilerplate_builders = (
                    self._advert,
                    self._aside,
                    self._form,
                    self._notice,
                )
                parts.append(self._some(*boilerplate_builders, chance=0.04))
        return "".join(parts)

    def _paragraph(self) -> str:
        text = self._stock_line() if self._chance(0.04) else self._prose()
        *wrappers, tag = self._paragraph_tags
        closing_tags = "".join(f"</{wrapper}>" for wrapper in reversed(wrappers))
        return (
            "".join(f"<{wrapper}>" for wrapper in wrappers)
            + self._main(tag, text)
            + closing_tags
        )

    def _insert(self) -> str:
        """Generate main content other than a plain paragraph, such as a list, table or quote."""
        tag = self._random.choice(_INSERTED_TAGS)
        if tag in ("ul", "ol"):
            inner_html = "".join(self._main("li", self._text(1, 15)) for _ in range(3))
        elif tag == "table":
            cells = [
                self._main(cell_tag, self._text(1, 3))
                for cell_tag in ("th", "th", "td", "td")
            ]
            inner_html = "<tr>{}{}<tr>{}{}".format(*cells)
        elif tag in ("blockquote", "div", "section"):
            inner_html = "".join(
                self._paragraph() for _ in range(self._random.randint(1, 3))
            )
        else:
            return self._main(tag, self._text(1, 10))
        return f"<{tag}>{inner_html}</{tag}>"

    def _main(self, tag: str, text: str) -> str:
        self.main_blocks.append(text)
        words = escape(text).split()
        if self._chance(0.2):
            start = self._random.randrange(len(words))
            words[start : start + 3] = [
                f"<a href='/'>{' '.join(words[start : start + 3])}</a>"
            ]
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _header(self) -> str:
        site_name = ("<h1>{}</h1>" if self._chance(0.25) else "<div>{}</div>").format(
            self._link()
        )
        return self._part("header", site_name + self._some(self._line, self._menu))

    def _menu(self) -> str:
        return self._part("menu", self._links(3))

    def _share(self) -> str:
        return self._part("share", self._links(2))

    def _notice(self) -> str:
        return self._part("notice", f"<p>{self._stock_line()}</p><button>OK</button>")

    def _advert(self) -> str:
        return self._part(
            "advert", self._link(12) if self._chance(0.4) else escape(self._prose())
        )

    def _aside(self) -> str:
        heading = f"<h3>{escape(self._text(1, 3))}</h3>"
        return self._part("aside", heading + self._some(self._line) + self._links(9))

    def _teasers(self) -> str:
        teasers = (f"<h2>{self._link(8)}</h2>{self._line()}" for _ in range(2))
        return (
            f"<div>{''.join(self._part('article', teaser) for teaser in teasers)}</div>"
        )

    def _form(self) -> str:
        fields = (
            f"<label>{escape(self._text(1, 4))}</label><input><button>Send</button>"
        )
        return self._part("form", f"<form>{self._some(self._line)}{fields}</form>")

    def _footer(self) -> str:
        lines = self._some(self._line, self._menu) + f"<p>{self._stock_line()}</p>"
        return self._part(
            "footer", lines if self._chance(0.5) else escape(self._prose())
        )

    def _comments(self) -> str:
        tag = self._random.choice(
            ["div", "li", "article" if self._markup == "elements" else "div"]
        )
        byline = self._random.choice(["<b>{} says:</b>", "<div>{}</div>", ""])
        posts = "".join(
            f"<{tag}>{byline.format(self._link())}{self._line()}</{tag}>"
            for _ in range(self._random.randint(1, 5))
        )
        return self._part(
            "comments", ("<h3>Comments</h3>" if self._chance(0.7) else "") + posts
        )

    def _part(self, component: str, inner_html: str) -> str:
        element, *classes = _PAGE_COMPONENTS[component]
        tag = element if self._markup == "elements" else "div"
        has_semantic_class = (
            self._markup != "none" and tag in ("div", "section") and self._chance(0.93)
        )
        class_name = self._random.choice(
            classes if has_semantic_class else ["", f"x{self._random.random()}"]
        )
        return f"<{tag} class='{class_name}'>{inner_html}</{tag}>"

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._random.randint(2, 4))]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.7)
            else " | ".join(links)
        )

    def _link(self, max_words: int = 2) -> str:
        return f"<a href='/'>{escape(self._text(1, max_words))}</a>"

    def _line(self) -> str:
        return f"<p>{escape(self._prose())}</p>"

    def _stock_line(self) -> str:
        return self._random.choice(_BOILERPLATE_LINES)

    def _prose(self) -> str:
        text = self._text(1, 10) if self._chance(0.15) else self._text(10, 90)
        return f"{text}." if self._chance(0.8) else text

    def _text(self, min_words: int, max_words: int) -> str:
        num_words = self._random.randint(min_words, max_words)
        return " ".join(self._random.choices(self._words, k=num_words))

    def _some(self, *builders, chance: float = 0.4) -> str:
        return "".join(build() for build in builders if self._chance(chance))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
