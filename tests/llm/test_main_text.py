"""Tests for main-text extraction on synthetic HTML pages with various layouts."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    PAGES_SCHEMA,
    prose,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tidelog.llm import queries
from tidelog.llm.main_text import (
    find_cluster_threshold,
    extract_main_text,
    extract_pages,
    gaussian_smooth,
)

LINES = ["The heading", prose(1, 80), "Short.", prose(2, 120), "End."]
BODY = "".join(f"<p>{line}</p>" for line in LINES[1:])
ARTICLE = f"<h1>{LINES[0]}</h1>{BODY}"
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{prose(n, 2)}</a>' for n in range(8))
    + "</ul>"
)
HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <a> <br/> <h1> <article> <![ <! </ < > & &# x".split()
BOILERPLATE_TEXT = prose(3, 12)
COMMENTS = "".join(f"<div><p>{prose(n, 150)}</p></div>" for n in range(5))

LAYOUTS = {
    "sectioning tags": f"<header>{BOILERPLATE_TEXT}</header><nav>{MENU}</nav><main>"
    f"<article>{ARTICLE}</article>"
    f"<aside>{COMMENTS}</aside></main><footer>{BOILERPLATE_TEXT}</footer>",
    "named divs": f'<div id="cookieNotice">{BOILERPLATE_TEXT}</div>'
    f'<div class="page has-sidebar"><div class="post">'
    f'{ARTICLE}</div><div class="comment-list">{COMMENTS}</div></div>',
    "nameless divs": f"<div>{MENU}</div><div>{BOILERPLATE_TEXT}</div><div>{ARTICLE}</div>"
    f"<div>{MENU}<p>{BOILERPLATE_TEXT}</div>",
    "nameless comments": f"<div>{MENU}</div><div>{ARTICLE}</div><div><p>{prose(4, 150)}<p>{BOILERPLATE_TEXT}",
    "comments outweigh": f"<article>{ARTICLE}</article><section>{COMMENTS}</section>",
    "flat page": f"<div>We bake</div>{MENU}{ARTICLE}{MENU}<div>Since 2031</div>",
    "misleading wrapper": f'<div class="sidebar-left"><article>{ARTICLE}</article>{BOILERPLATE_TEXT}</div>',
    "teaser first": f"<article><h1>Teaser</h1>{BOILERPLATE_TEXT}</article><article>{ARTICLE}</article>",
    "table": f"<table><tr><td>{MENU}<td>{'<br>'.join(LINES)}<td>{BOILERPLATE_TEXT}<tr><td>{BOILERPLATE_TEXT}</table>",
    "heading outside": f"<div>{MENU}</div><h1>{LINES[0]}</h1><div>{BODY}</div><div>{BOILERPLATE_TEXT}</div>",
    "furniture inside": f"<article><header><h1>{LINES[0]}</h1>By someone</header>"
    f'<div class="ad">{BOILERPLATE_TEXT}'
    f"</div>{BODY}{MENU}<form><p>{BOILERPLATE_TEXT}<input></form><p hidden>{BOILERPLATE_TEXT}</p></article>",
    "page in a form": f'<form>{MENU}<div id="content">{ARTICLE}</div></form>',
    "no container": f"<title>{BOILERPLATE_TEXT}</title><style>p{{}}</style>"
    f"<script>'</p>{BOILERPLATE_TEXT}'</script>{ARTICLE}",
    "unclosed tags": f"<nav>{MENU}</nav><div><h1>{LINES[0]}</h1><p><b>{'<p><i>'.join(LINES[1:])}",
}

TEASER = f"<article><h1>Teaser</h1><p>{BOILERPLATE_TEXT}</p></article>"
FIRST_SECTION = f"<h1>Title</h1><p>{prose(5, 70)}</p>"
SECOND_SECTION = f"<h2>Sequel</h2><p>{prose(6, 105)}</p>"
EXTRA_PARAGRAPHS = f"<p>{prose(7, 60)}</p><p>{prose(8, 50)}</p>"
ADVERT = f'<div class="ad">{BOILERPLATE_TEXT}</div>'

SPLIT_LAYOUTS = {
    "sections": f"<main><section>{FIRST_SECTION}</section><section>{SECOND_SECTION}</section></main>",
    "bare sections": f"<section>{ARTICLE}</section>{ADVERT}<section>{EXTRA_PARAGRAPHS}</section>",
    "short last section": f"<section>{ARTICLE}</section><section><h2>Z</h2><p>No.</p></section>",
    "divs in a wrapper": f"<div><div>{ARTICLE}</div>{ADVERT}<div>{EXTRA_PARAGRAPHS}</div><p>Fin.</p></div>",
    "divs with headings": f"<div>{ARTICLE}</div><div>{SECOND_SECTION}</div>",
    "divs of one class": f'<div class="part">{ARTICLE}</div><div class="part">{EXTRA_PARAGRAPHS}</div>',
    "bare line between": f"<div><div>{ARTICLE}</div><div>So.</div><div>{EXTRA_PARAGRAPHS}</div></div>",
    "closed too early": f"<div>{ARTICLE}</div>{EXTRA_PARAGRAPHS}",
    "lead and body": f"<div>{FIRST_SECTION}</div><div>{EXTRA_PARAGRAPHS}</div>",
    "loose paragraphs": f"<main><p>{BOILERPLATE_TEXT}</p><div>{BODY * 9}</div>{EXTRA_PARAGRAPHS}</main>",
    "two articles": f"<article>{ARTICLE}</article><article>{SECOND_SECTION}</article>",
    "teaser and untitled story": f"{TEASER}<div>{BODY}</div>",
    "long teaser and untitled story": f"<article><h1>T</h1>{EXTRA_PARAGRAPHS}</article><div>{BODY}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert (
        extract_main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}").split("\n")
        == LINES
    )


@pytest.mark.parametrize("layout", SPLIT_LAYOUTS)
def test_extracts_full_article_split_across_elements(layout):
    article_html = SPLIT_LAYOUTS[layout]
    expected = [
        block
        for block in re.split("<[^>]*>", article_html.replace(ADVERT, ""))
        if block
    ]
    page = f"<html><body><nav>{MENU}</nav>{article_html}<footer>{BOILERPLATE_TEXT}</footer>"
    assert extract_main_text(page).split("\n") == expected


@pytest.mark.parametrize("tag", ["div", "main"])
def test_prefers_main_article_over_teaser(tag):
    article_html = f"<{tag}>{ARTICLE}</{tag}>"
    assert extract_main_text(TEASER + article_html).split("\n") == LINES
    assert extract_main_text(article_html + TEASER).split("\n") == LINES


def test_text_to_tag_ratio_determines_whether_adjacent_region_is_kept():
    def build_page(text):
        return (
            f"<article>{ARTICLE}</article>{MENU}<div><h2>Sequel</h2><p>{text}</p></div>"
        )

    text = prose(6, 105)
    tag_heavy_text = " ".join(f"<b><i>{word}</i></b>" for word in text.split())
    assert extract_main_text(build_page(text)).split("\n") == [*LINES, "Sequel", text]
    assert extract_main_text(build_page(tag_heavy_text)).split("\n") == LINES


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<p> a &amp;&#x20;\n\t b&eacute;<b>c</b><!-- d -->"
    page += " <a href=x>e</a> &lt;p&gt; &#128512; </p>"
    assert extract_main_text(page) == "a & béc e <p> 😀"


def test_smoothing_keeps_short_line_between_long_lines():
    smoothed = gaussian_smooth(np.array([0, 1, 0, 0, 0, 6, 6, 1, 6, 6.0]), sigma=1)
    assert np.flatnonzero(smoothed >= find_cluster_threshold(smoothed)).tolist() == [
        5,
        6,
        7,
        8,
        9,
    ]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise(parts):
    assert all(
        line == line.strip() for line in extract_main_text("".join(parts)).split("\n")
    )


def test_handles_edge_case_rows(spark):
    paragraphs = [prose(n, 30) for n in range(5_000)]
    cases = [
        (None, ""),
        ("", ""),
        (MENU, ""),
        ("bare text", "bare text"),
        ("<div>" * 20_000 + "x", "x"),
    ]
    cases.append(("<p><b>".join(paragraphs), "\n".join(paragraphs)))
    pages = [(None, None, page) for page, _ in cases] * 2
    extracted_df = extract_pages(
        with_conflicting_columns(table(spark, pages, PAGES_SCHEMA))
    )
    assert_same_rows(extracted_df, [(None, None, text) for _, text in cases] * 2)
    assert extract_pages(table(spark, [], PAGES_SCHEMA)).collect() == []


def test_query_on_sample_data(spark, medium_data):
    expected = []
    for page_id, url, page in read_sample_rows(
        medium_data, "pages", "page_id", "url", "html"
    ):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_main_texts(spark, medium_data), expected)
