"""Tests for main-text extraction from HTML. All pages are synthetic."""

from __future__ import annotations

import re
from html import unescape

import pyarrow.parquet as pq
import pytest

from claimyard.llm import queries
from claimyard.llm.html_text import extract_text, extract_main_text
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_documents,
    prose,
    with_colliding_columns,
)

_ONE, _TWO, _OTHER = (f"{prose(seed, 50)} and so it is." for seed in range(3))
_LINKS = "<div><a href=/a>Home</a> | <a href='/b'>About us</a></div>"
_KEYWORDS = " ".join(f"keyword{i}" for i in range(12))


def test_short_blocks_are_classified_by_neighbours_without_markup_hints():
    page = f"""{_LINKS}<div>Sign in</div><h1>Title</h1><p>{_ONE}<p>Yes.<p>{_TWO}</p>
        <div>Print this</div><div>{_KEYWORDS}</div><h2>More</h2>{_LINKS}<p>{prose(9, 16)}</p>"""
    assert extract_main_text(page).split("\n") == ["Title", _ONE, "Yes.", _TWO]


@pytest.mark.parametrize(
    ("opening", "closing"),
    [
        ("<article>", "</article>"),
        ("<main>", "</main>"),
        ("<div id=mainContent>", "</div>"),
        ("<div class='post has-comments'>", "</div>"),
        ("<div>", "</div>"),
    ],
)
def test_removes_boilerplate_even_if_it_is_prose(opening, closing):
    page = f"""<html><head><title>T</title><style>p{{}}</style><script>"</p><p>{_OTHER}"</script>
        </head><body class="sidebar"><header><h1>Site</h1><p>{_OTHER}</header><nav>{_OTHER}</nav>
        <div class="cookie-notice"><p>{_OTHER}</div>
        {opening}<h1>Title</h1><p>{_ONE}</p><div class=ad>{_OTHER}</div><!-- <p>{_OTHER} -->
        <p hidden>{_OTHER}</p><p>{_TWO}</p><form><p>{_OTHER}<input></form>
        <section id="comments"><article><p>{_OTHER}</p></article></section>{closing}
        <aside>{_OTHER}</aside><footer>{_OTHER}"""
    assert extract_main_text(page).split("\n") == ["Title", _ONE, _TWO]


@pytest.mark.parametrize(
    "page",
    [
        f"<table><tr><td>{_LINKS}<td>%s<td>{_OTHER}</table>",
        f"<div class=a>{_LINKS}<div class=b>%s</div><div class=c><h3>Ann</h3>{_OTHER}</div></div>",
        f"<form>{_OTHER}<div id=content>%s</div></form>",
        f"<div class=sidebar-right><main>%s</main>{_OTHER}</div>",
    ],
    ids=["table", "meaningless names", "wrapping form", "misleading wrapper"],
)
def test_extracts_article_from_ambiguous_layouts(page):
    article = f"<h1>Title</h1><p>Short.</p><p>{_ONE}</p><p>The end.</p>"
    assert extract_main_text(page % article).split("\n") == [
        "Title",
        "Short.",
        _ONE,
        "The end.",
    ]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a &amp;lt; b&#233;&#x1F600; &copy 1 < 2", "a &lt; bé😀 © 1 < 2"),
        ("<p> wo<b>rd</b>\n\t and <i>more</i> </p>", "word and more"),
        ("<p>a<br>b<br> <br/>c", "a b\nc"),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>", "a\nb\nc\nd"),
        ("<p title='a > b'>see <a href=x>this</a> page</p>", "see this page"),
        ("<p>a <button>Share</button> b", "a b"),
        ("<header><h1>Title</h1><p>By someone</p></header><p>a", "Title\na"),
        (f"<p>{_KEYWORDS}</p>{_LINKS}<p>End.</p>", f"{_KEYWORDS}\nEnd."),
        ("<P>a<SCRIPT>x</SCRIPT >b<svg/>c<![odd]>", "abc"),
        (f"<p>&#{'9' * 5000};", "�"),
    ],
    ids=range(10),
)
def test_extracts_article_text(html, text):
    assert extract_main_text(f"<div>Menu</div><article>{html}</article>Rest") == text


@pytest.mark.parametrize(
    "piece", ["<a ", "<!--", "<div>", "<b></i>", '<a b="', "<p><script", "<"]
)
def test_parses_malformed_markup_in_linear_time(piece):
    assert extract_main_text(f"<article>a</article>{piece * 50_000}") == "a"


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (1, ""), (None, "<main>😀</main>"), (2, f"<p>{_ONE}" * 5000)]
    pages = make_documents(spark, rows).withColumnRenamed("text", "html")
    actual = extract_text(with_colliding_columns(pages, "text")).collect()
    assert [row.text for row in actual] == ["", "", "😀", "\n".join([_ONE] * 5000)]
    assert [row.n_chars for row in actual[:3]] == [0, 0, 1]
    assert_colliding_columns_preserved(actual)


def test_report_extracts_every_generated_article_in_full(spark, corpus_dir):
    def extract_expected_text(html: str) -> str:
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", html)[1])
        return "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )

    pages = pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist()
    actual = {
        row.page_id: row.text for row in queries.page_texts(spark, corpus_dir).collect()
    }
    assert actual == {
        page["page_id"]: extract_expected_text(page["html"]) for page in pages
    }
