"""Tests for main text extraction on synthetic pages with known articles in various layouts."""

import html
import random
import re

import pytest

from claimlens.llm import queries
from claimlens.llm.html_text import extract_main_text, main_text
from tests.llm.support import (
    conflicting_columns_preserved,
    prose,
    add_conflicting_columns,
)
from tests.support import make_df, collect_rows, read_table_rows

LINKS = "".join(
    f'<li><a href="/{n}">Another story, number {n}, to read</a>' for n in range(12)
)
BOILERPLATE_HTML = f"<p>{prose(random.Random(0), 80)}</p>" * 9

# Each template has placeholders for the headline and the two halves of the article.
ARTICLE_TEMPLATES = [
    "<article>{}{}{}</article>",
    "<main><article><header>{}<div>By someone</div></header>{}{}</article></main>",
    "<article>{}<section>{}</section><section>{}</section><footer>Filed under x</footer></article>",
    '<div class="x1"><div class="x2">{}{}{}</div></div>',
    '<div>{}<div class="part">{}</div><div class="ad">Buy</div><div class="part">{}</div></div>',
    '<div class="post tag-social">{}<div class="entry-content">{}{}</div></div>',
    "<table><tr><td><a href=/>Home</a><td>{}{}{}</table>",
    "<article>{}{}<aside>Aside</aside><form><p>Sign up</form><ul>"
    + LINKS
    + "</ul>{}</article>",
]
PAGE_TEMPLATES = [
    "{}",
    f"<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header>{{}}<footer>{BOILERPLATE_HTML}</footer>",
    f'<div id="cookieNotice">{BOILERPLATE_HTML}</div>{{}}<section id=comments><article>{BOILERPLATE_HTML}</section>',
    f'<div class="q"><ul>{LINKS}</ul></div>{{}}<div class="right_sidebar">{BOILERPLATE_HTML}</div>',
    f'<div class="has-sidebar">{{}}<div role="complementary">{BOILERPLATE_HTML}</div></div>',
    f'<title>T</title><script>"</p><p>x"</script><!-- <p>y -->{{}}<div hidden>{BOILERPLATE_HTML}</div>',
]


@pytest.mark.parametrize("layout", range(len(ARTICLE_TEMPLATES)))
@pytest.mark.parametrize("surrounding", range(len(PAGE_TEMPLATES)))
def test_extracts_only_article_text(layout, surrounding):
    rng = random.Random(layout)
    blocks = [prose(rng, size) for size in (5, 60, 2, 90, 40, 1)]
    paragraphs = [f"<p>{block}</p>\n" for block in blocks[1:]]
    halves = "".join(paragraphs[:3]), "".join(paragraphs[3:])
    article = ARTICLE_TEMPLATES[layout].format(f"<h1>{blocks[0]}</h1>", *halves)
    page = PAGE_TEMPLATES[surrounding].format(article)
    assert main_text(page) == "\n\n".join(blocks)


ARTICLE_PARAGRAPHS = [prose(random.Random(size), size) for size in (60, 45, 70, 30)]
OPENING, ENDING = (
    "".join(f"<p>{text}</p>" for text in half)
    for half in (ARTICLE_PARAGRAPHS[:2], ARTICLE_PARAGRAPHS[2:])
)


@pytest.mark.parametrize(
    "layout",
    [
        '<div class="widget blog"><div class="post-body">{}{}</div></div><div>Built by us</div>',
        '<div class="layout sidebar-left"><article>{}{}</article><aside>x</aside></div>',
        '<div class="entry-content share-enabled">{}{}</div><div class="comments">'
        + BOILERPLATE_HTML,
        '<form id="page"><nav>Home</nav><div id="content">{}{}</div></form>',
    ],
)
def test_extracts_article_from_wrapper_with_boilerplate_name(layout):
    assert main_text(layout.format(OPENING, ENDING)) == "\n\n".join(ARTICLE_PARAGRAPHS)


@pytest.mark.parametrize(
    "box",
    [
        '<div class="comments"><article>{}</article></div>',
        '<aside><div class="post">{}</div></aside>',
        '<div class="sidebar"><div class="content">{}</div></div>',
        '<div class="post-footer">{}</div>',
        "<form>{}</form>",
    ],
)
def test_boilerplate_only_page_returns_empty_text(box):
    assert main_text(box.format(BOILERPLATE_HTML)) == ""


def test_prefers_short_article_over_long_sidebar_teaser():
    teaser = f'<div class="sidebar"><article>{BOILERPLATE_HTML}</article></div>'
    assert (
        main_text(f"<div><h1>Brief</h1><p>Just this.</p></div>{teaser}")
        == "Brief\n\nJust this."
    )


@pytest.mark.parametrize(
    "box",
    [
        f"<div class=k7><h3>12 Comments</h3><div>{BOILERPLATE_HTML}</div></div>",
        f"<section><div><h2>Kommentare (3)</h2></div>{BOILERPLATE_HTML}</section>",
        f"<div><span>Advertisement</span>{BOILERPLATE_HTML}</div>",
        f'<div aria-label="Sponsored">{BOILERPLATE_HTML}</div>',
        f'<div data-ad-slot="7">{BOILERPLATE_HTML}</div>',
    ],
    ids=range(5),
)
@pytest.mark.parametrize(
    "layout", ["<div>{0}{1}</div>{2}", "<article>{0}{2}{1}</article>"]
)
def test_removes_boilerplate_identified_only_by_label(layout, box):
    assert main_text(layout.format(OPENING, ENDING, box)) == "\n\n".join(
        ARTICLE_PARAGRAPHS
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<div><h1>Comments</h1>{}{}</div>",
        "<article><h2>Comments</h2>{}{}</article>",
        "<div><div>Advertisement</div><article>{}{}</article></div>",
        "<div><div>Advertisement</div><div>{}{}</div></div>",
        "<article>{}<section><h2>Comments on the method</h2>{}</section></article>",
        '<article aria-label="On the side of the nav">{}{}</article>',
    ],
)
def test_boilerplate_labels_do_not_remove_article_text(layout):
    assert set(ARTICLE_PARAGRAPHS) <= set(
        main_text(layout.format(OPENING, ENDING)).split("\n\n")
    )


def test_selects_unnamed_container_by_content_score():
    article = "<p>Long enough, with commas, clauses, and more, as stories are.</p>" * 5
    links = (
        f"<p><a href=/>{'Longer, and full, of commas, but a link. ' * 9}</a></p>" * 9
    )
    page = f"<div>{links}</div><div>{article}</div><div><p>A small box of text beside it.</p></div>"
    assert main_text(page) == main_text(article)


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p> a \n\t b&nbsp;c </p>", "a b c"),
        ("<p>&amp;lt; &#233;&#x1F600; &copy &am &lt;b&gt;", "&lt; é😀 © &am <b>"),
        ("<p>un<b>brok</b>en <a href='a>b'>link</a>, 1 < 2", "unbroken link, 1 < 2"),
        ("<p><b>open<br><p>next", "open\n\nnext"),
        ("<div>one<br>line<br> <br>two</div>", "one line\n\ntwo"),
        ("<p>a<span class=ad>buy</span><button>go</button> b", "a b"),
        (
            "<p>intro<ul><li>one<li>two</ul><blockquote>q</blockquote>",
            "intro\n\none\n\ntwo\n\nq",
        ),
        ("<pre>x <span class=comment># why</span></pre>", "x # why"),
        (
            "<form><h1>Title</h1><p>All is in a form.</form>",
            "Title\n\nAll is in a form.",
        ),
        (
            "<article><div class=entry-header><h1>T</h1>By x</div><h2 class=header>U",
            "T\n\nU",
        ),
        ("<nav>Home</nav><footer>All rights reserved.</footer>", ""),
        ("</div></p>no markup", "no markup"),
        ("<p>cut off<script>never closed", "cut off"),
        ('<p>cut off<a href="x', "cut off"),
        ("<P CLASS=Ad>x</P><p>a <textarea><p>x</textarea><svg/>b", "a b"),
    ],
)
def test_converts_markup_to_text(markup, text):
    assert main_text(markup) == text


def test_handles_edge_case_rows(spark):
    cases = [
        (None, ""),
        ("", ""),
        ("<p>twice", "twice"),
        ("<p>twice", "twice"),
        ("<div class=a><p>tie 1</div><div class=b><p>tie 2</div>", "tie 1"),
        ("<div>" * 50_000 + "deep", "deep"),
        ("<a " * 200_000 + "<!--" * 200_000, ""),
        ("<p>long" * 50_000, "\n\n".join(["long"] * 50_000)),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;<![x", "\ufffdA"),
    ]
    pages_df = make_df(
        spark, "page_id long, html string", [{"html": markup} for markup, _ in cases]
    )
    rows = collect_rows(extract_main_text(add_conflicting_columns(pages_df, "text")))
    assert conflicting_columns_preserved(rows)
    assert [row["text"] for row in rows] == [text for _, text in cases]
    assert collect_rows(extract_main_text(pages_df.limit(0))) == []


def test_page_texts_on_generated_pages(spark, sample_dir):
    expected = []
    for page in read_table_rows(sample_dir, "pages"):
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert (
        sorted(map(tuple, queries.page_texts(spark, sample_dir).collect())) == expected
    )
