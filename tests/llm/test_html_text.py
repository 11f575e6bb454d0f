"""Tests for main-text extraction on synthetic pages with known article text."""

import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollcall.llm import queries
from rollcall.llm.html_text import BlockRules
from tests.llm.support import collect_by_id, prose, read_table

ONE, TWO, OTHER = (prose(seed, 70) for seed in range(3))
LINKS = "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(5))
KEYWORDS = ", ".join(f"keyword{i}" for i in range(30))

main_text = BlockRules().main_text


@pytest.mark.parametrize(
    "furniture",
    [
        f"<nav><ul>{LINKS}</ul></nav>",
        f"<ul>{LINKS}</ul>",
        f"<aside><p>{OTHER}</aside>",
        f"<footer>{OTHER}</footer>",
        f"<header><p>{OTHER}</p></header>",
        f"<div class='cookie-notice'><p>{OTHER}</p></div>",
        f"<DIV CLASS=adSlot>{OTHER}</DIV>",
        f'<section id="comments"><h2>Comments</h2><article><p>{OTHER}</p></article></section>',
        f"<form><label>{OTHER}</label><textarea><p>{OTHER}</textarea></form>",
        f'<script>document.write("</p><p>{OTHER}")</script><style>p > b {{}}</style>',
        f"<!-- <p>{OTHER}</p> --><div hidden>{OTHER}</div><p style='display: none'>{OTHER}</p>",
    ],
)
@pytest.mark.parametrize("wrapper", ["article", "main", "div"])
def test_removes_boilerplate_around_and_inside_article(wrapper, furniture):
    article = f"<h1>Title</h1><p>{ONE}<p>Short one.</p>{furniture}<p>{TWO}<p>End.</p>"
    head = (
        "<!DOCTYPE html><head><title>Site</title></head><body class='has-sidebar menu'>"
    )
    page = f"{head}{furniture}<{wrapper}>{article}</{wrapper}>{furniture}"
    assert main_text(page) == f"Title\n\n{ONE}\n\nShort one.\n\n{TWO}\n\nEnd."


def test_classifies_blocks_by_density_and_neighbors_without_semantic_markup():
    page = f"""<div>Site name</div><div><ul>{LINKS}</ul></div><div>Log in</div><div>{KEYWORDS}</div>
        <div><div><h2>Title</h2></div><p>{ONE}</p><div><p>In between</p></div><p>{TWO}</p></div>
        <div><p>Print</p></div><div>&copy; {OTHER}</div>"""
    assert main_text(page) == f"Title\n\n{ONE}\n\nIn between\n\n{TWO}"


@pytest.mark.parametrize(
    "html, expected",
    [
        ("", ""),
        (f"<nav>{LINKS}</nav>", ""),
        (ONE, ONE),
        (
            "<article>a &amp;lt; &#233;&#x1F600;&nbsp;\n b&notit; 1 < 2",
            "a &lt; é😀 b¬it; 1 < 2",
        ),
        ("<article><p>un<b>brok</b>en<br>line<br> <br>next", "unbroken line\n\nnext"),
        (
            '<article><p title="a > b">kept <button>Like</button>whole</p></i></div>',
            "kept whole",
        ),
        (
            f"<article><header><h1>Title</h1>By me</header><p>{KEYWORDS}",
            f"Title\n\n{KEYWORDS}",
        ),
        ("<article><table><tr><td>a<td>b<tr><td>c</table>", "a\n\nb\n\nc"),
        (
            f"<form><div class=content-sidebar><main><p>{ONE}</main><p>{OTHER}</div></form>",
            ONE,
        ),
        (f"<article>Teaser</article><div><p>{ONE}</div>", f"Teaser\n\n{ONE}"),
        (f"<article><p>{ONE}</article><div><p>{OTHER}</div>", ONE),
        (
            f"<article><p>{ONE} <a href=x>a link</a><h3>More</h3><ul>{LINKS}</ul>",
            f"{ONE} a link",
        ),
        ("<article>&#" + "9" * 5000 + ";", "�"),
    ],
    ids=lambda value: value[:30],
)
def test_markup_edge_cases(html, expected):
    assert main_text(html) == expected


@pytest.mark.parametrize(
    "piece", ["<div>", "<b>", "</p>", "<a ", "<!--", "<", '<p x="', "<script>"]
)
def test_very_long_malformed_markup(piece):
    assert main_text(f"<article><p>{ONE}</p></article>{piece * 100_000}") == ONE


@given(
    st.lists(
        st.sampled_from(
            ["<article>", "<p>", "</p>", "<br>", "</", "<li>", "a", " ", "&"]
        )
    )
)
def test_blocks_are_always_trimmed_and_single_spaced(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        block == " ".join(block.split()) != "" for block in text.split("\n\n")
    )


def test_query_extracts_full_article_from_every_sample_page(spark, corpus_dir):
    expected = {}
    for page_id, url, html in read_table(corpus_dir, "pages", "page_id", "url", "html"):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        cleaned = (
            " ".join(unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, cleaned))
        expected[page_id] = page_id, url, text, len(text)
    assert collect_by_id(queries.page_main_text(spark, corpus_dir)) == expected
