"""Extraction of a page's main text. The pages here are made up for the test."""

from __future__ import annotations

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tests.llm.corpus import prose, to_sorted_tuples
from txflow.llm import queries, tables
from txflow.llm.extraction import extract_text, extract_main_text

FIRST, SECOND, OTHER = (f"It is the {prose(seed, 70)}" for seed in range(3))
NAV_LINKS = "<div><a href=/a>Home</a> | <a href=/b>News of the day</a></div>"
KEYWORD_SPAM = " ".join(["cheap flights hotels"] * 12)


def test_classifies_blocks_by_heuristics_and_context_without_markup_hints():
    page = (
        f"<div>Log in</div>{NAV_LINKS}<div>Today</div><h2>A heading</h2><div>{FIRST}</div>"
        f"<div>Short, between.</div><div>{SECOND}</div><div>Print</div>{NAV_LINKS}"
        f"<div>Short, outside.</div><div>{KEYWORD_SPAM}</div>"
    )
    assert extract_main_text(page) == f"A heading\n{FIRST}\nShort, between.\n{SECOND}"


def test_borderline_block_requires_adjacent_content_block():
    borderline_text = (
        "This is a sentence of middling length, which is not enough to be sure of it."
    )
    assert (
        extract_main_text(f"<p>{FIRST}</p><div>{borderline_text}</div>{NAV_LINKS}")
        == f"{FIRST}\n{borderline_text}"
    )
    assert (
        extract_main_text(
            f"<p>{FIRST}</p>{NAV_LINKS}<div>{borderline_text}</div>{NAV_LINKS}"
        )
        == FIRST
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<article><h1>Title</h1>{}</article>",
        "<form><div class=sidebar><article><h1>Title</h1>{}</article></div></form>",
        "<article><header><h1>Title</h1><p>By nobody</p></header>{}</article>",
        "<main><h1>Title</h1>{}</main>",
        "<div class=x1><h1>Title</h1><div class=x2>{}</div></div>",
        "<h1>Title</h1><div class='entry-content has-sidebar'>{}</div>",
    ],
)
def test_removes_boilerplate_and_keeps_full_article(layout):
    body = (
        f"<p>Hi.<p>{FIRST}</p><div class='ad slot'>{OTHER}</div><p>{KEYWORD_SPAM}</p>{NAV_LINKS}"
        f"<ul><li>one<li>two</ul><p>{SECOND}</p><p>Bye.</p>"
        f"<section id=comments><article><p>{OTHER}</p></article></section>"
    )
    page = (
        f"<html><head><title>Site</title><script>x = '</p>'</script></head><body class=nav-open>"
        f"<header><h1>Site</h1></header><nav>{OTHER}</nav><div id=cookie-notice>{OTHER}</div>"
        f"{layout.format(body)}<aside><article><p>{OTHER}</p></article></aside>"
        f"<form><p>{OTHER}</p></form><div>{OTHER}</div><footer>{OTHER}</footer>"
    )
    expected = ["Title", "Hi.", FIRST, KEYWORD_SPAM, "one", "two", SECOND, "Bye."]
    assert extract_main_text(page).split("\n") == expected


@pytest.mark.parametrize(
    "rest",
    [
        "<div class=ad>{}</div><div><p>{}</p></div>",
        "<div class=ad>{}</div><div>{}</div>",
        "<aside>{}</aside><div><p>{}</p></div>",
    ],
)
def test_keeps_article_text_outside_inferred_container(rest):
    third_paragraph = f"It is the {prose(3, 70)}"
    page = f"<div><h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p></div>{rest.format(OTHER, third_paragraph)}"
    assert extract_main_text(page).split("\n") == [
        "Title",
        FIRST,
        SECOND,
        third_paragraph,
    ]


def test_classifies_blocks_by_heuristics_and_context_outside_inferred_container():
    page = (
        f"<div>Log in</div><div><h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p></div><div>Print</div>"
        f"{NAV_LINKS}<div><h2>Part two</h2><p>{OTHER}</p><p>Bye.</p></div>"
        f"<div><p>{KEYWORD_SPAM}</p></div><div>Imprint</div>"
    )
    assert extract_main_text(page).split("\n") == [
        "Title",
        FIRST,
        SECOND,
        "Part two",
        OTHER,
        "Bye.",
    ]


def test_keeps_article_inside_wrapper_with_boilerplate_name():
    body = f"<div><h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p></div><div class=ad>{OTHER}</div>"
    assert (
        extract_main_text(f"<div class='page sidebar-left'>{body}</div>")
        == f"Title\n{FIRST}\n{SECOND}"
    )
    assert extract_main_text(f"<form>{NAV_LINKS}<p>{FIRST}</p></form>") == FIRST


@pytest.mark.parametrize(
    "heading",
    [
        "<h2 id=related-work>Related work</h2>",
        "<h2 class=section-header>Related work</h2>",
        "<h2><a href=#part-2>Related work</a></h2>",
        "<header><h2>Related work</h2><p>3 minutes to read</p></header>",
    ],
)
def test_keeps_article_headings(heading):
    page = (
        f"<article><h1><a href=/title>Title</a></h1><p>{FIRST}</p>"
        f"<section>{heading}<p>{SECOND}</p></section>"
        "<h2><a href=/other>Another story</a></h2><h2 id=comments>Comments</h2></article>"
    )
    assert extract_main_text(page).split("\n") == [
        "Title",
        FIRST,
        "Related work",
        SECOND,
    ]


def test_removes_inline_ads_and_teasers_with_headlines():
    page = (
        f"<article><h1>Title</h1><p>{FIRST} <span class=ad>Buy now</span></p>"
        "<ins class=advert>Buy now</ins><pre>x = 1 <span class=comment># one</span></pre></article>"
        f"<aside><article><h1>Another story</h1><p>{OTHER}</p></article></aside>"
    )
    assert extract_main_text(page).split("\n") == ["Title", FIRST, "x = 1 # one"]


def test_handles_html_entities_whitespace_and_inline_markup():
    page = (
        "<article><p> caf&eacute; &amp;&#32;\n <b>b</b>ar<br>baz &lt;p&gt;<!-- no -->"
        "<span hidden>no</span><style>p{}</style><br> <br>next <a href=x>one</a><p><i>cut off"
    )
    assert extract_main_text(page) == "café & bar baz <p>\nnext one\ncut off"


TAGS = [
    "p",
    "a href",
    "article",
    "h1",
    "nav",
    "b",
    "br",
    "li",
    "script",
    "header",
    "div",
    "svg",
]
HTML_FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    *"<>&x \n",
    "<![",
    "<!--",
]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from([*HTML_FRAGMENTS, "&#xD800;", "&#" + "9" * 5000, FIRST])
    ).map("".join)
)
def test_arbitrary_markup_produces_trimmed_lines(page):
    text = extract_main_text(page)
    assert text.encode() == b"" or all(
        line == line.strip() != "" for line in text.split("\n")
    )


def test_handles_edge_case_rows_conflicting_columns_and_empty_tables(spark):
    nested_html = "<article>" + "<div><b>word " * 50_000
    simple_html = f"<p>{FIRST}</p>"
    rows = [
        (1, None),
        (2, ""),
        (None, simple_html),
        (3, simple_html),
        (3, simple_html),
        (4, nested_html),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, html string")
    texts = ["", "", FIRST, FIRST, FIRST, "\n".join(["word"] * 50_000)]
    expected = [(row[0], text, len(text)) for row, text in zip(rows, texts)]
    extracted_df = extract_text(
        corpus.with_conflicting_columns(pages_df, "text", "n_chars")
    )
    assert to_sorted_tuples(
        extracted_df, "page_id", "text", "n_chars"
    ) == to_sorted_tuples(expected)
    assert extract_text(pages_df.limit(0)).isEmpty()


def expected_article_text(page: str) -> str:
    parts = re.split("<[^>]*>", page.split("<article>")[1].split("</article>")[0])
    return "\n".join(
        filter(None, (" ".join(html.unescape(part).split()) for part in parts))
    )


def test_precision_and_recall_on_sample_pages_without_markup_hints(spark):
    extracted_count = 0
    expected_count = 0
    matched_count = 0
    for row in tables.read(spark, corpus.get_sample_dir("sf0.01"), "pages").collect():
        generic_html = re.sub("</?article>", "", row.html)
        generic_html = re.sub("<(/?)(nav|footer|div)[^>]*>", r"<\1div>", generic_html)
        actual, expected = (
            Counter(text.split())
            for text in (
                extract_main_text(generic_html),
                expected_article_text(row.html),
            )
        )
        extracted_count = extracted_count + actual.total()
        expected_count = expected_count + expected.total()
        matched_count += (actual & expected).total()
    assert (
        matched_count > 0.97 * extracted_count and matched_count > 0.8 * expected_count
    )


def test_query_returns_article_text_for_each_sample_page(spark):
    data_dir = corpus.get_sample_dir("sf0.01")
    pages = tables.read(spark, data_dir, "pages").collect()
    expected = [
        (
            page.page_id,
            page.url,
            expected_article_text(page.html),
            len(expected_article_text(page.html)),
        )
        for page in pages
    ]
    assert to_sorted_tuples(queries.page_texts(spark, data_dir)) == to_sorted_tuples(
        expected
    )
