"""Test the CRF against brute-force enumeration, and text extraction on unseen hand-written pages."""

from __future__ import annotations

import html
import re
from itertools import product

import numpy as np
import pytest

from tests.llm.support import get_test_data_path, with_conflicting_columns
from tests.support import create_df
from tillstream.llm.crf import Chain, Crf, train_crf
from tillstream.llm.extraction import (
    extract_main_text,
    main_blocks,
    self_labelled_pages,
    train_extractor,
)
from tillstream.llm.html_blocks import parse_page
from tillstream.llm.tables import SCHEMAS, read_table

# The pages, article text and reader comments are synthetic test data.
HEADLINE = "River bridge reopens"
FIRST_PARAGRAPH = (
    "The old bridge over the river opened again on Monday after two years of repairs."
)
SECOND_PARAGRAPH = (
    "Engineers replaced the deck and most of the cables, and added a lane for bicycles."
)
ARTICLE_HTML = f"<h1>{HEADLINE}</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
NAV_LINKS_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/s>Sport</a></ul>"
)
COMMENT_HTML = (
    "<p>"
    + "I drove over it yesterday and cannot see where the money went. " * 4
    + "</p>"
)
LAYOUTS = {
    "elements": f"""<header><h1>Daily Post</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>
        <header><h1>{HEADLINE}</h1></header><p>{FIRST_PARAGRAPH}<aside>{COMMENT_HTML}</aside><p>{SECOND_PARAGRAPH}
        <footer>Filed under roads</footer></article><section id=comments>
        <article>{COMMENT_HTML}</article><article>{COMMENT_HTML}</article></section></main>
        <footer>© Daily Post</footer>""",
    "classes": f"""<div id=cookieBanner>This site stores small files on your device.</div>
        <div class='wrap has-sidebar'><div class=post><h1>{HEADLINE}</h1><div class=post-body>
        <p>{FIRST_PARAGRAPH}</p><div class=ad-slot>Buy two tyres today and get a third one free.</div>
        <p>{SECOND_PARAGRAPH}</p></div></div><div class=comment-list>{COMMENT_HTML}</div>
        <div class=sidebar>{COMMENT_HTML}{NAV_LINKS_HTML}</div></div>""",
    "unnamed": f"""<div class=x1>{NAV_LINKS_HTML}</div><div class=x2>{ARTICLE_HTML}</div>
        <div class=x3><h3>3 comments</h3><div>{COMMENT_HTML}</div><div>{COMMENT_HTML}</div></div>
        <div class=x4>Copyright Daily Post. All rights reserved.</div>""",
    "table": f"""<table><tr><td colspan=2><a href=/>Daily Post</a><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}
        <tr><td>© Daily Post</table>""",
    "one form": f"<form><nav>{NAV_LINKS_HTML}</nav><div>{ARTICLE_HTML}</div><footer>Imprint</footer></form>",
    "bare": ARTICLE_HTML,
    "cut off": f"<nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}<a href='/nex",
}


@pytest.fixture(scope="module")
def model(spark) -> Crf:
    return train_extractor(
        self_labelled_pages(read_table(spark, get_test_data_path("sf0.001"), "pages"))
    )


def test_viterbi_finds_highest_scoring_label_sequence():
    rng = np.random.default_rng(1)
    crf = Crf({"a": 0, "b": 1}, rng.normal(size=(2, 3)), rng.normal(size=(2, 3, 3)))
    chains = [
        Chain(
            rng.choice(["a", "b", "unknown"], (size, 2)).tolist(),
            rng.integers(0, 2, size),
        )
        for size in (3, 0, 1, 6, 5)
    ]

    def score(chain: Chain, labels: tuple[int, ...]) -> float:
        known_features = [
            (f, y)
            for item, y in zip(chain.features, labels)
            for f in item
            if f != "unknown"
        ]
        transitions = zip(chain.edges[1:], labels, labels[1:])
        emission_score = sum(
            crf.emissions[crf.vocabulary[name], label] for name, label in known_features
        )
        return emission_score + sum(
            crf.transitions[transition] for transition in transitions
        )

    for chain, decoded in zip(chains, crf.decode(chains), strict=True):
        best_score = max(
            score(chain, labels)
            for labels in product(range(3), repeat=len(chain.edges))
        )
        assert score(chain, tuple(decoded)) == pytest.approx(best_score)


def test_training_learns_label_transitions():
    chains = [
        Chain([[first_feature], [], [], []], [0, 0, 1, 0])
        for first_feature in ("off", "on")
    ] * 20
    crf = train_crf(
        chains, [[0, 0, 1, 1], [1, 1, 0, 0]] * 20, label_count=2, edge_kinds=2
    )
    [labels] = crf.decode([Chain([["on"], [], [], [], []], [0, 1, 1, 0, 1])])
    assert labels.tolist() == [1, 0, 1, 1, 0]


def test_blocks_contain_decoded_visible_text():
    page = parse_page(
        """<title>T</title><style>p{}</style><script>a="</p>"</script><!-- no -->
        <p>un<b>broken &amp;lt; &#x41;&eacute;<br>two \n words<p hidden>no</p>
        <div style='display: none'><p>no</div><ul><li>one<li>two</ul>tail"""
    )
    assert page.title == "T"
    texts = [block.text for block in page.blocks]
    assert texts == ["unbroken &lt; Aé two words", "one", "two", "tail"]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(model, layout):
    page = f"<title>{HEADLINE} - Daily Post</title>{LAYOUTS[layout]}"
    assert main_blocks([page], model) == [[HEADLINE, FIRST_PARAGRAPH, SECOND_PARAGRAPH]]


def test_extracts_exact_article_text_from_unseen_pages(spark, model):
    pages_df = read_table(spark, get_test_data_path(), "pages")
    for row in extract_main_text(pages_df, model).join(pages_df, "page_id").collect():
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        assert (
            row.text.split() == html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )


def test_handles_edge_case_pages(spark, model):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{NAV_LINKS_HTML}</nav>", ""),
        (FIRST_PARAGRAPH, FIRST_PARAGRAPH),
        ("<div>" * 20_000 + f"<p>{FIRST_PARAGRAPH}", FIRST_PARAGRAPH),
        (
            "<article>" + f"<p>{FIRST_PARAGRAPH}" * 5_000,
            " ".join([FIRST_PARAGRAPH] * 5_000),
        ),
        (f"<article><![x]>a &#{'9' * 5_000}; b", "a \ufffd b"),
    ]
    pages_df = create_df(
        spark, SCHEMAS["pages"], [(None, None, page) for page, _ in cases]
    )
    actual = extract_main_text(with_conflicting_columns(pages_df), model).collect()
    assert actual == [(None, None, text) for _, text in cases]


def test_trains_on_single_very_long_word(spark):
    word = "x" * 1_000_000
    pages_df = create_df(
        spark,
        SCHEMAS["pages"],
        [(1, None, f"<nav>{NAV_LINKS_HTML}</nav><article><p>{word}")],
    )
    [page] = extract_main_text(
        pages_df, train_extractor(self_labelled_pages(pages_df))
    ).collect()
    assert len(page.text) == len(word)


def test_empty_input_returns_empty_output(spark):
    pages_df = create_df(spark, SCHEMAS["pages"], [])
    assert extract_main_text(
        pages_df, train_extractor(self_labelled_pages(pages_df))
    ).isEmpty()
