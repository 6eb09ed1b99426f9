"""Tests for minimum cut against brute force, and for main text extraction on synthetic pages."""

from __future__ import annotations

import html
import re
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm import queries
from starloom.llm.main_text import (
    DEFAULT_WEIGHTS,
    extract,
    main_text,
    train_block_classifier,
)
from starloom.llm.min_cut import find_source_side
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows, make_df, collect_rows

FIRST_PARAGRAPH = "The river rose all night, and by morning the lower town was cut off. Nobody was hurt."
SECOND_PARAGRAPH = "Engineers, who had warned of it for years, now want a higher dam. The council will vote."
READER_COMMENT = "I have lived there for thirty years, and I never saw such water. Well told, thank you."
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>Why?</p><p>{SECOND_PARAGRAPH}</p>"
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/a">About us</a></ul>'
EXPECTED = f"Flood\n\n{FIRST_PARAGRAPH}\n\nWhy?\n\n{SECOND_PARAGRAPH}"
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU}</nav>
        <main><article><h1>Flood</h1>{BODY}</article><div><p>{READER_COMMENT}</p></div></main>
        <aside><p>{READER_COMMENT}</p></aside><footer>(c)</footer>""",
    "named": f"""<div id="topNav">{MENU}</div><div class="cookie-notice">{READER_COMMENT}</div>
        <h1>Flood</h1><div class="entry-content">{BODY}</div>
        <div id="comments">{f"<p>{READER_COMMENT}</p>" * 9}</div>""",
    "unnamed": f"<div>{MENU}</div><div><h1>Flood</h1>{BODY}</div><div>All rights reserved</div>",
    "obscure": f"""<div class="a"><p>{READER_COMMENT}</p><button>OK</button></div>
        <div class="b">{MENU}</div><div class="c"><h1>Flood</h1>{BODY}</div>
        <div class="d">{f'<div class="e"><b>Ann</b><p>{READER_COMMENT}</p></div>' * 6}</div>""",
    "split": f"""<div><h1>Flood</h1><div class="t"><p>{FIRST_PARAGRAPH}<p>Why?</div><div class="ad">Buy</div>
        <div class="t"><p>{SECOND_PARAGRAPH}</div></div><div><p>{READER_COMMENT}</p></div>""",
    "table": f"<table><tr><td>{MENU}<td><h1>Flood</h1>{BODY}<tr><td>Imprint</table>",
    "divs": f"<div>{MENU}</div><div><h1>Flood</h1>{BODY.replace('p>', 'div>')}</div>{MENU}",
    "inserts": f"""<article><header><h1>Flood</h1><span>By A. Writer</span></header>
        <p>{FIRST_PARAGRAPH}</p><div class="ad-slot">{READER_COMMENT}</div><p>Why?<p hidden>No<p>{SECOND_PARAGRAPH}
        <form><label>Mail</label></form>{MENU}
        <section class="comments"><article><p>{READER_COMMENT}</p></article></section></article>""",
    "wrapped": f"""<form><div class="page has-sidebar"><nav>{MENU}</nav>
        <h1>Flood</h1>{BODY}</div></form>""",
    "unclosed": f"<nav>{MENU}<article><h1>Flood</h1>{BODY}",
    "sections": f"""<nav>{MENU}</nav><article><h1>Flood</h1><section><p>{FIRST_PARAGRAPH}</section>
        <section><h2 id="related-work">Why?</h2><blockquote><p>{SECOND_PARAGRAPH}</blockquote></section>""",
    "comments under a heading": f"""<div><h1>Flood</h1>{BODY}<h3>2 comments</h3>
        {f"<div><h4>Ann</h4><p>{READER_COMMENT}</p></div>" * 2}</div>""",
    "more comments than article": f"""<div><h1>Flood</h1>{BODY}</div>
        <div><div><h3>Kommentare (40)</h3></div>{f"<p>{READER_COMMENT}</p>" * 40}</div>""",
    "comments as articles": f"""<article><h1>Flood</h1>{BODY}
        <section>{f"<article><p>{READER_COMMENT}</p></article>" * 3}</section></article>""",
    "names run together": f"""<article><h1>Flood</h1>{BODY}<div class="adbox">{READER_COMMENT}</div>
        <ol class="commentlist"><li>{READER_COMMENT}</ol><div id="sitefooter">{READER_COMMENT}</div></article>""",
    "article named like clutter": f"""<article class="share-enabled"><h1>Flood</h1>{BODY}</article>
        <div class="comments">{f"<p>{READER_COMMENT}</p>" * 4}</div>""",
    "comments open": f"""<div class="post comments-open"><h1>Flood</h1>{BODY}</div>
        <div class="comments">{f"<p>{READER_COMMENT}</p>" * 4}</div>""",
    "site name above": f"""<div><h1>Site</h1>{MENU}</div>
        <article><header><h2>Flood</h2></header>{BODY}</article>""",
    "lesser headline": f"<header><h1>Site</h1></header><div><h2>Flood</h2><div>{BODY}</div></div>",
    "bare notices": f"""{MENU}<h1>Flood</h1>{BODY}
        <p>We use cookies, and you agree to that.</p><p>&copy; 2020 River News.</p>""",
    "advert in a line": f"""<article><h1>Flood</h1><a name="top"><p>{FIRST_PARAGRAPH}
        <p>Why?<span class="sponsored"> Buy boots</span><p>{SECOND_PARAGRAPH} <label>Mail</label>""",
}
MARKUP = [
    *"< > </ <! <![ <? p div li a h1 svg article & &# ; = ' x".split(),
    " ",
    "\0",
    "\n",
]


@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6))),
)
def test_min_cut_matches_brute_force_optimum(gains, edges):
    def objective(labels):
        cut_weight = sum(weight for a, b, weight in edges if labels[a] != labels[b])
        return (
            sum(gain for gain, selected in zip(gains, labels) if selected) - cut_weight
        )

    assert objective(find_source_side(gains, edges)) == max(
        map(objective, product([0, 1], repeat=7))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = '<head><title>T</title><style>p{}</style><script>"<p>x</p>"</script></head>'
    assert (
        extract(f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>")
        == EXPECTED
    )


def test_link_only_block_is_classified_by_adjacent_blocks():
    link = '<p><a href="/map">Map</a></p>'
    assert "Map" in extract(
        f"<article><p>{FIRST_PARAGRAPH}</p>{link}<p>{SECOND_PARAGRAPH}</p></article>"
    )
    assert "Map" not in extract(
        f"<article>{BODY}<div><div>{link * 3}</div></div></article>"
    )


def test_keeps_notice_between_paragraphs_and_section_after_comments():
    page = f"""<div><h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>All rights reserved.<p>{FIRST_PARAGRAPH}
        <h2>Comments</h2><p>{READER_COMMENT}<h2>Outlook</h2><p>{SECOND_PARAGRAPH}</div>"""
    expected = [
        "Flood",
        FIRST_PARAGRAPH,
        "All rights reserved.",
        FIRST_PARAGRAPH,
        "Outlook",
        SECOND_PARAGRAPH,
    ]
    assert extract(page) == "\n\n".join(expected)


def test_decodes_html_entities_and_collapses_whitespace():
    page = "<article><p> a&amp;lt; &#233;&nbsp;\n<b>b</b>c<br>d <!-- x --><![if y]>e&lt;p&gt;</p>"
    assert extract(page) == "a&lt; é bc d e<p>"
    assert extract(f"<article>a&#{'9' * 5000};b") == "a\ufffdb"


@pytest.mark.parametrize(
    "rest", ["", '<a href="/x', "<!-- <p>unfinished</p>", "<script>var x"]
)
def test_truncated_page_does_not_leak_markup(rest):
    assert extract(f"<article><p>{FIRST_PARAGRAPH} {rest}") == FIRST_PARAGRAPH


@given(st.lists(st.sampled_from(MARKUP)))
def test_handles_malformed_markup(fragments):
    assert isinstance(extract("".join(fragments)), str)


def test_large_and_deeply_nested_pages_are_not_truncated():
    assert extract("<article>" + f"<p>{FIRST_PARAGRAPH}" * 20_000) == "\n\n".join(
        [FIRST_PARAGRAPH] * 20_000
    )
    assert extract("<div>" * 20_000 + FIRST_PARAGRAPH) == FIRST_PARAGRAPH
    assert extract(f"<div>{FIRST_PARAGRAPH}" * 20_000) == "\n\n".join(
        [FIRST_PARAGRAPH] * 20_000
    )
    assert (
        extract("<p><button>" + "<div>" * 50_000 + f"</button>{FIRST_PARAGRAPH}")
        == FIRST_PARAGRAPH
    )


@pytest.mark.parametrize("page_count", [0, len(LAYOUTS)])
def test_training_and_extraction_handle_edge_case_rows(spark, page_count):
    rows = [(i % 4 or None, page, EXPECTED) for i, page in enumerate(LAYOUTS.values())][
        :page_count
    ]
    rows += [(7, None, ""), (8, "", ""), (9, f"<nav>{MENU}</nav>", "")][:page_count]
    pages = with_conflicting_columns(
        make_df(spark, rows, "page_id long, html string, text string")
    )
    weights = train_block_classifier(pages)
    assert (weights != DEFAULT_WEIGHTS) == bool(rows)
    assert_rows(pages.select("page_id", "html", main_text("html", weights)), rows)


def test_query_extracts_article_from_each_page(spark, sample_dir):
    expected = []
    for page_id, url, page in collect_rows(queries.read(spark, sample_dir, "pages")):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, texts))
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_texts(spark, sample_dir), expected)
