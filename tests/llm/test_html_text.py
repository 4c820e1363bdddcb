"""Tests for HTML main text extraction. The pages defined here are synthetic, and some are deliberately malformed."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import layouts
from tests.llm.corpus import collect_by_id, make_paragraph, read_column_by_key
from tiltbook.llm import queries
from tiltbook.llm.html_text import extract_main_text, main_text

BLOCKS = [
    "The title",
    make_paragraph(1, 4),
    "Short.",
    make_paragraph(2, 5),
    make_paragraph(3, 3),
    "End.",
]
BODY = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
ARTICLE = f"<h1>{BLOCKS[0]}</h1>{BODY}"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(8))
    + "</ul>"
)
COMMENTS = "".join(
    f"<div><div><b>reader{i}</b></div><p>{make_paragraph(10 + i, 3)}</p></div>"
    for i in range(6)
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{ARTICLE}<aside>{make_paragraph(4, 9)}</aside>"
    f"<form><p>{make_paragraph(5, 2)}</p></form><article><p>{make_paragraph(6)}</p></article></article></main>"
    f"<footer>{make_paragraph(7)}</footer>",
    "classes": f'<div class="page has-sidebar"><div id="cookieNotice">{make_paragraph(4, 2)}</div><div class="post">'
    f'<div class="post-header"><h1>{BLOCKS[0]}</h1></div><div class="ad-slot">{make_paragraph(5, 1)}</div>{BODY}</div></div>',
    "unmarked": f"<div>{LINKS}</div><div><div>{ARTICLE}</div><div><h3>More</h3>{LINKS}<p>{make_paragraph(4, 1)}</p></div></div>"
    f"<div>{COMMENTS}</div><div>Made in 2026</div>",
    "long comments": f'<div>{ARTICLE}</div><section id="comments">{COMMENTS * 3}</section>',
    "long unmarked comments": f"<div>{ARTICLE}</div><div><p>{make_paragraph(4, 12)}</p><p>{make_paragraph(5, 12)}</p></div>",
    "inline wrapper": f"<div>{LINKS}</div><div><font>{ARTICLE}</font></div>",
    "flat": f"<body><div>{LINKS}</div>{ARTICLE}<div>{LINKS}</div><div>Imprint</div></body>",
    "title above": f"<div>{LINKS}</div><div><h1>{BLOCKS[0]}</h1><div>{BODY}</div></div>",
    "sections": f"<div><section>{ARTICLE.replace('<p>Short.</p>', '<p>Short.</p></section><section>')}</section></div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE.replace('</p>', '')}<tr><td>Imprint</table>",
    "page in a form": f"<form><nav>{LINKS}</nav><div>{ARTICLE}<p hidden>Unseen</p><button>Send</button></div></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(LAYOUTS[layout]).split("\n") == BLOCKS


def test_extracts_exact_article_from_nearly_all_generated_pages():
    pages = [
        layouts.page(seed, *layout)
        for seed in range(100, 110)
        for layout in layouts.LAYOUTS
    ]
    assert sum(main_text(page) == article for page, article in pages) >= 0.99 * len(
        pages
    )


@pytest.mark.parametrize("subject", ["Comments", "Advertisement"])
def test_keeps_article_section_with_boilerplate_like_heading(subject):
    page = f"<div>{ARTICLE}<section><h2>{subject}</h2><p>{make_paragraph(4, 2)}</p></section></div>"
    assert main_text(page).split("\n") == [*BLOCKS, subject, make_paragraph(4, 2)]


def test_removes_ad_label_without_dropping_article_text():
    assert (
        main_text(
            f"<div><h1>{BLOCKS[0]}</h1><div><div>Advertisement</div>{BODY}</div></div>"
        ).split("\n")
        == BLOCKS
    )


def test_handles_entities_whitespace_and_inline_markup():
    page = "<title>No</title><p> Fish &amp;\n\t<b>ch</b>ips&nbsp;&#233; <a href=x>here</a> <script>'</p>'</script>&lt;3"
    assert main_text(page) == "Fish & chips é here <3"


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <td> <svg> <b> </b> <br> <![x <!-- < &# <nav> w".split()
        )
    )
)
def test_malformed_html_yields_trimmed_nonempty_lines(fragments):
    text = main_text("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_query_extracts_full_article_from_each_stored_page(spark, data_dir):
    rows = collect_by_id(queries.page_texts(spark, data_dir), "page_id")
    for page_id, page in read_column_by_key(
        data_dir, "pages", "page_id", "html"
    ).items():
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        expected = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert (rows[page_id]["text"], rows[page_id]["n_chars"]) == (
            expected,
            len(expected),
        )


def test_handles_edge_case_rows(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav><footer>Imprint</footer>", ""),
        ("Bare 😀", "Bare 😀"),
        ("Bare 😀", "Bare 😀"),
        (
            "<p>Cut<![x]> &#" + "9" * 5000 + "; off" + "<a " * 20_000,
            "Cut \N{REPLACEMENT CHARACTER} off",
        ),
        (
            "<div>" * 20_000 + "<p>Deep and long." * 20_000,
            "\n".join(["Deep and long."] * 20_000),
        ),
    ]
    pages_df = spark.createDataFrame(
        [(None, page, 1) for page, _ in cases], "page_id long, html string, text int"
    )
    assert [
        (row.text, row.n_chars) for row in extract_main_text(pages_df).collect()
    ] == [(t, len(t)) for _, t in cases]
    assert extract_main_text(pages_df.limit(0)).count() == 0
