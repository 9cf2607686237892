"""Test main-text extraction from HTML. The pages defined here are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cartwheel.llm import queries
from cartwheel.llm.html_text import (
    extract,
    gaussian_smoothing,
    main_text,
    two_means_threshold,
)
from tests.llm.corpus import apply_to_texts, prose, read_stored_rows
from tests.support import rows

ONE, TWO, THREE = (prose(n, 60) for n in range(3))
ARTICLE_HTML = (
    f"<h1>Title</h1><p>{ONE}</p><h2>Part</h2><p>{TWO}</p><ul><li>a<li>b</ul><p>End.</p>"
)
ARTICLE_TEXT = f"Title\n{ONE}\nPart\n{TWO}\na\nb\nEnd."
LINKS_HTML = "<ul>" + '<li><a href="/x">Section name</a></li>' * 8 + "</ul>"
ASIDE_TEXT = prose(9, 200)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<aside><p>{ASIDE_TEXT}</p></aside></main><footer>{ASIDE_TEXT}</footer>",
    "named": f'<div class="cookieBanner"><p>{ASIDE_TEXT}</p></div><div class="page has-sidebar">'
    f'<div id="story">{ARTICLE_HTML}</div><div id="comments"><article><p>{ASIDE_TEXT}</p></article></div></div>',
    "anonymous": f'<div class="a">{LINKS_HTML}</div><div class="b">Buy now</div><div class="c">{ARTICLE_HTML}</div>'
    f'<div class="d">{LINKS_HTML}<p>About us</p></div><div class="e">'
    + f"<div><div><b>Reader</b> <i>today</i></div><p>{prose(4, 25)}</p></div>" * 6,
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td><a href=x>More</a></table><div>(c) Site</div>",
    "form": f"<form><div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div></form><form><p>{ASIDE_TEXT}</p></form>",
    "furniture_inside": "<article><header><h1>Title</h1></header>"
    + ARTICLE_HTML.removeprefix("<h1>Title</h1>").replace(
        "<h2>", f'<div class="ad">{THREE}</div><h2>'
    )
    + f'{LINKS_HTML}<p hidden>secret</p><section class="comments"><p>{ASIDE_TEXT}</p></section></article>',
    "misleading_wrapper": f'<div class="sidebar-layout"><article>{ARTICLE_HTML}</article>{LINKS_HTML}</div>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    head = '<head><title>T</title><style>p{}</style><script>x="</p><p>code"</script></head>'
    assert (
        extract(f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>")
        == ARTICLE_TEXT
    )


def test_keeps_headline_when_article_spans_sibling_containers():
    parts = "".join(
        f'<div class="text"><p>{text}</p></div>' for text in (ONE, "Short.", TWO)
    )
    page = f'<div>{LINKS_HTML}</div><div class="top"><h1>Title</h1></div><div>{parts}</div>{LINKS_HTML}'
    assert extract(page) == f"Title\n{ONE}\nShort.\n{TWO}"


def test_handles_entities_whitespace_and_inline_markup():
    page = "<p> a&amp;b\n\t&lt;i&gt; &#233;&nbsp;x<b>y</b> <a href=z>link</a><!-- no --> .<p>next"
    assert extract(page) == "a&b <i> é xy link .\nnext"


def test_extraction_query_returns_article_text(spark, usual):
    def extract_article_text(page):
        blocks = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    texts = [
        (page["page_id"], page["url"], extract_article_text(page["html"]))
        for page in read_stored_rows(usual, "pages")
    ]
    assert rows(queries.html_extraction(spark, usual)) == sorted(
        (*t, len(t[2])) for t in texts
    )


def test_handles_edge_case_pages(spark):
    long_page = "<p>" + "a&amp;b " * 200_000
    nested_page = "<div>" * 20_000 + "deep"
    pages = [
        None,
        "",
        f"<nav>{LINKS_HTML}</nav>",
        "plain\ntext",
        "plain\ntext",
        "</p></b>x",
        long_page,
        nested_page,
    ]
    expected = [
        "",
        "",
        "",
        "plain text",
        "plain text",
        "x",
        ("a&b " * 200_000).strip(),
        "deep",
    ]
    assert apply_to_texts(spark, main_text, pages) == expected
    assert apply_to_texts(spark, main_text, []) == []


@given(
    st.lists(
        st.sampled_from(
            [*"<>/&;#![]-='\" x9", "p", "div", "h1", "nav", "script", "a href"]
        )
    )
)
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    assert all(
        line == line.strip() != "" for line in extract("".join(fragments)).splitlines()
    )


def test_smoothing_and_clustering():
    assert gaussian_smoothing(np.full(3, 2.0), 1.0) == pytest.approx([2, 2, 2])
    assert gaussian_smoothing(np.array([9.0, 0, 9]), 1.0)[1] > 4
    assert two_means_threshold(np.array([0, 7, 1, 0.5, 9, 8])) == 7
