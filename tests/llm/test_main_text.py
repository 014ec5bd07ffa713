"""Tests main text extraction on pages not seen in training. All pages are synthetic."""

import html
import re

import pytest

from farehouse.llm.corpus import read_table
from farehouse.llm.html_blocks import extract_leaf_blocks
from farehouse.llm.main_text import (
    extract_main_text,
    fit_extractor,
    main_text,
    default_extractor,
)
from farehouse.llm.queries import page_main_texts
from farehouse.llm.starter_pages import generate_labelled_pages
from farehouse.operators.scratch import create_small_df
from tests.compare import assert_same_rows

ARTICLE_TEXT = "The ferry left at dawn, and the harbour was quiet for the rest of that long grey morning."
COMMENT_TEXT = "I took that ferry every day for years, and it never once left on time, whatever they say."
NAV_LINKS = '<a href="/">Home</a> <a href="/news">News</a>'
LAYOUTS = {
    "semantic": f"""<header><h1>The Gazette</h1><nav>{NAV_LINKS}</nav></header><main><article>
        <h1>Ferry</h1><p>{ARTICLE_TEXT}<aside>{COMMENT_TEXT}</aside><ul><li>One<li>Two</ul><p>{ARTICLE_TEXT}</article>
        <section id=comments><article><p>{COMMENT_TEXT}</p></article></section></main>
        <form><label>Your address</label><button>Go</button></form><footer><p>{COMMENT_TEXT}</footer>""",
    "classes": f"""<body class="sidebar-left"><div class="cookieBanner">{COMMENT_TEXT}</div>
        <div class="wrap has-sidebar"><div class="post-body"><h2>Ferry</h2><div>{ARTICLE_TEXT}</div>
        <div class="ad-box"><p>{COMMENT_TEXT}</p></div><p>One</p><p>Two</p><p>{ARTICLE_TEXT}</p></div>
        <div class="comment"><div class="content">{COMMENT_TEXT}</div></div>
        <div id="sidebar"><p>{COMMENT_TEXT}</p></div></div>""",
    "tables": f"""<table><tr><td>{NAV_LINKS}<td><h1>Ferry</h1><p>{ARTICLE_TEXT}<p>One<p>Two<p>{ARTICLE_TEXT}
        <tr><td>© The Gazette. All rights reserved.</table>""",
    "all in a form": f"""<form id=page><div class=menu>{NAV_LINKS}</div><div id=content><h1>Ferry</h1>
        <p>{ARTICLE_TEXT}<p>One<p>Two<p>{ARTICLE_TEXT}</div><div class=footer>{COMMENT_TEXT}</div></form>""",
    "unnamed comments": f"""<div>{NAV_LINKS}</div><div><h1>Ferry</h1><p>{ARTICLE_TEXT}<p>One<p>Two<p>{ARTICLE_TEXT}
        </div><div><h3>2 comments</h3><div><p>{COMMENT_TEXT}</div><div><p>{COMMENT_TEXT}</div></div>""",
}


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n\t d<br>e<p>&amp;lt; &#233;&nbsp;&copy",
            ["a bc d e", "&lt; é ©"],
        ),
        (
            "<title>t</title><script>'</p>'</script><!-- <p>c --><style>p{}</style>a",
            ["a"],
        ),
        (
            "<div hidden><p>x</div>a<p style='display: none'>y<p>b<svg><p>z</svg>",
            ["a", "b"],
        ),
        ("<![odd]>a</div></b><div>b<div>c</div>d", ["a", "b", "c", "d"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["text", "unseen", "hidden", "broken", "deep"],
)
def test_extracts_visible_leaf_blocks(page, blocks):
    assert [block.text for block in extract_leaf_blocks(page)] == blocks


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_same_article_from_handwritten_layouts(layout):
    assert (
        main_text(LAYOUTS[layout], default_extractor())
        == f"Ferry\n{ARTICLE_TEXT}\nOne\nTwo\n{ARTICLE_TEXT}"
    )


def test_held_out_exact_match_rate_is_at_least_90_percent():
    pages = generate_labelled_pages(200, seed=1)
    assert (
        sum(main_text(page, default_extractor()) == text for page, text in pages) >= 180
    )


def test_extracts_exact_article_text_from_stored_pages(spark, data_root):
    def parse_article(page):
        inner_html = (
            page.partition("<article>")[2]
            .partition("</article>")[0]
            .replace("<br>", " ")
        )
        blocks = (
            html.unescape(re.sub("<.*?>", "", part))
            for part in re.split("</?p>|</h1>", inner_html)
        )
        return "\n".join(" ".join(block.split()) for block in blocks if block.strip())

    data_dir = str(data_root / "sf0.01")
    expected = [
        (i, url, parse_article(page))
        for i, url, page in read_table(spark, data_dir, "pages").collect()
    ]
    assert_same_rows(
        page_main_texts(spark, data_dir), ((*row, len(row[2])) for row in expected)
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_page = "<article>" + f"<p>{ARTICLE_TEXT} 🙂" * 30_000
    pages_df = create_small_df(
        spark,
        zip([None, "", f"<nav>{NAV_LINKS}", long_page, long_page]),
        {"html": "string"},
    )
    pages_df = pages_df.coalesce(2).selectExpr(
        "*", "1 AS text", "2 AS n_chars", "string(NULL) AS url"
    )
    result_df = extract_main_text(pages_df, default_extractor()).selectExpr(
        "url", "text = ''", "n_chars"
    )
    long_page_row = (None, False, 30_000 * (len(ARTICLE_TEXT) + 3) - 1)
    assert_same_rows(result_df, [(None, True, 0)] * 3 + [long_page_row] * 2)
    assert extract_main_text(pages_df.limit(0), default_extractor()).isEmpty()


def test_fit_extractor_learns_from_custom_labels(spark):
    page = f"<article><p>{ARTICLE_TEXT}</article><aside>{COMMENT_TEXT}</aside>"
    rows = [(page, COMMENT_TEXT), (None, ""), (page, None), ("", "")]
    labelled_df = create_small_df(
        spark, rows, {"html": "string", "main_text": "string"}
    )
    assert main_text(page, fit_extractor(labelled_df)) == COMMENT_TEXT
