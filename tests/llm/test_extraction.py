"""Tests for HTML parsing, exact inference, and extraction accuracy on held-out pages."""

import html
import re
from itertools import product

import numpy as np
import pytest

from tests.llm.support import documents, frame, read_records
from tests.support import assert_rows_equal, collect_sorted_rows
from waymark.llm import queries
from waymark.llm.dom import parse_page
from waymark.llm.extraction import fit_extractor
from waymark.llm.starter_pages import generate_synthetic_page, generate_synthetic_pages
from waymark.llm.tree_model import Forest

LABELED_PAGE_SCHEMA = "html string, main_text string"

# Hand-written test pages with layouts independent of the synthetic training pages.
FIRST_PARAGRAPH = "The river rose through the night, and by morning the lower town had been cleared of people and cars."
SECOND_PARAGRAPH = "Engineers expect the water to fall by Friday, though the old bridge will stay closed for a month."
READER_COMMENT = (
    "I have lived here for forty years and have never seen the like of it, nor has anyone whom I know. "
    * 3
)
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><h2>Next</h2><p>{SECOND_PARAGRAPH}</p><p>Ok.</p>"
NAV_LINKS_HTML = "".join(
    f'<a href="/{name}">{name}</a> '
    for name in ("Home", "World", "Sport", "Contact us")
)
LAYOUTS = [
    f"""<header><h1>The Daily</h1><nav>{NAV_LINKS_HTML}</nav></header><div id="cookieBanner">We use cookies.</div>
    <main><article>{ARTICLE_HTML}<div class="share-bar">Share this story</div></article>
    <section id="comments">{f"<article><p>{READER_COMMENT}</p></article>" * 200}</section></main>
    <aside><p>{READER_COMMENT}</p></aside><form><p>Sign up for news.</p><button>Go</button></form><footer>© Daily</footer>""",
    f"""<div class="page has-sidebar"><div class="topnav">{NAV_LINKS_HTML}</div><div id="content">
    {ARTICLE_HTML.replace("<h2>", '<div class="ad-slot">Buy the best boots now and keep your feet dry.</div><h2>')}</div>
    <div class="comment-list"><div><b>Kim</b><p>{READER_COMMENT}</p></div></div><div class="foot">Imprint</div></div>""",
    f"""<div class="x1">{NAV_LINKS_HTML}</div><div class="k9"><div class="q">{ARTICLE_HTML}</div>
    <div class="z"><h4>More</h4>{NAV_LINKS_HTML}</div></div><div class="m">All rights reserved. {NAV_LINKS_HTML}</div>""",
    f"<table><tr><td colspan=2>{NAV_LINKS_HTML}<tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td colspan=2>Copyright 1999</table>",
    f'<form id="aspnetForm"><div class="menu">{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><footer>Imprint</footer></form>',
    f'<nav>{NAV_LINKS_HTML}</nav><article class="post tag-social comments-open">{ARTICLE_HTML}</article><aside>{READER_COMMENT * 9}</aside>',
    f'<nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article><div class="voices">{f"<p>{READER_COMMENT}</p>" * 6}</div></main>',
    f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div><h3>Readers</h3>{f'<p>{READER_COMMENT}</p>' * 6}</div><div>Imprint</div>",
    f"""<div class="menu">{NAV_LINKS_HTML}</div><div id="main"><div class="entry">{ARTICLE_HTML}</div><div class="rightcol">
    <h3>More</h3>{f'<div><h4><a href="/">Drought</a></h4><p>{READER_COMMENT[:90]}</p></div>' * 3}</div></div>""",
    ARTICLE_HTML,
]


@pytest.fixture(scope="module")
def extractor(spark):
    return fit_extractor(generate_synthetic_pages(spark))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n\t d&nbsp;&amp;amp; &#x263A; 1 < 2</p>",
            ["a bc d &amp; ☺ 1 < 2"],
        ),
        (
            "<title>t</title><script>s='</p>'</script><style>p{}</style><!-- <p>c --><p><b>a<br><p>b",
            ["a", "b"],
        ),
        ("<div>a<p>b</p>c<ul><li>d<li>e</ul></span></div>f", list("abcdef")),
        (
            '<p hidden>a<p style="display: none">b</p><![if x]><![y]>c<a href="cut off',
            ["c"],
        ),
        (f"AT&T &#{'9' * 5000}; R&D", ["AT&T \ufffd R&D"]),
    ],
    ids=["inline", "invisible", "implied ends", "hidden", "references"],
)
def test_parses_page_into_visible_text_blocks(page, blocks):
    assert [node.text for node in parse_page(page) if node.text] == blocks


def test_edge_marginals_match_brute_force_enumeration():
    parents = [-1, 0, 1, 1, 0, -1, 5]
    potentials = np.random.default_rng(1).normal(size=(len(parents), 3, 3))
    expected = np.zeros_like(potentials)
    for states in product(range(3), repeat=len(parents)):
        edges = (
            range(len(parents)),
            [(*states, 0)[parent] for parent in parents],
            states,
        )
        expected[edges] += np.exp(potentials[edges].sum())
    assert Forest(parents).edge_marginals(potentials) == pytest.approx(
        expected / expected[0].sum()
    )


def test_extracts_article_from_hand_written_layouts(spark, extractor):
    extracted_df = documents(spark, LAYOUTS).select(
        "doc_id", extractor.main_text("text")
    )
    assert collect_sorted_rows(extracted_df) == [
        (doc_id, f"Flood\n{FIRST_PARAGRAPH}\nNext\n{SECOND_PARAGRAPH}\nOk.")
        for doc_id in range(len(LAYOUTS))
    ]


def test_precision_and_recall_on_held_out_synthetic_pages(spark, extractor):
    pages, articles = zip(*map(generate_synthetic_page, range(5000, 5200)))
    extracted_rows = collect_sorted_rows(
        documents(spark, pages).select("doc_id", extractor.main_text("text"))
    )
    actual_blocks = {
        (doc_id, block) for doc_id, text in extracted_rows for block in text.split("\n")
    }
    expected_blocks = {
        (doc_id, block)
        for doc_id, text in enumerate(articles)
        for block in text.split("\n")
    }
    assert len(actual_blocks & expected_blocks) >= 0.96 * max(
        len(actual_blocks), len(expected_blocks)
    )


def test_handles_empty_very_long_and_deeply_nested_pages(spark, extractor):
    expected_by_page = {
        None: "",
        "": "",
        "<script>only()</script>": "",
        f"<nav>{NAV_LINKS_HTML}</nav><footer>Imprint</footer>": "",
        FIRST_PARAGRAPH: FIRST_PARAGRAPH,
        f"<article>{'<p>Again.' * 20_000}</article>": "\n".join(["Again."] * 20_000),
        f"{'<div>' * 3000}<p>{FIRST_PARAGRAPH}": FIRST_PARAGRAPH,
    }
    assert_rows_equal(
        documents(spark, expected_by_page).select(
            "doc_id", extractor.main_text("text")
        ),
        enumerate(expected_by_page.values()),
    )
    assert documents(spark, []).select(extractor.blocks("text")).collect() == []


def test_training_requires_labels_and_fits_them(spark):
    with pytest.raises(ValueError, match="no labelled pages"):
        fit_extractor(frame(spark, [("<p>a", None)], LABELED_PAGE_SCHEMA))
    inverted_labels_df = frame(
        spark,
        [(f"<article>{ARTICLE_HTML}</article><aside>Mine</aside>", "Mine")],
        LABELED_PAGE_SCHEMA,
    )
    assert_rows_equal(
        inverted_labels_df.select(fit_extractor(inverted_labels_df).main_text("html")),
        [("Mine",)],
    )


def test_query_extracts_articles_from_sample_pages(spark, sample_folder):
    expected = []
    for row in read_records(sample_folder, "pages"):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert_rows_equal(queries.main_texts(spark, sample_folder), expected)
