"""Tests for main text extraction from synthetic pages with different layouts."""

import re
from html import unescape

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerscore.llm import jobs
from ledgerscore.llm.main_text import extract_main_text, extract_page_text
from ledgerscore.sources.tables import create_local_df
from tests.llm.corpus import collect_sorted_rows

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower road was closed. Nobody was hurt, the mayor said."
SECOND_PARAGRAPH = "Repairs will take a week, perhaps two. Until then, buses go by the hill; tickets stay valid."
BODY_HTML = f"<p>{FIRST_PARAGRAPH}</p><h2>Next</h2><ul><li>Pumps<li>Sand</ul><p>{SECOND_PARAGRAPH}</p><p>End.</p>"
ARTICLE_TEXT = "\n\n".join(
    ["Flood", FIRST_PARAGRAPH, "Next", "Pumps", "Sand", SECOND_PARAGRAPH, "End."]
)
MENU_HTML = (
    "<ul>"
    + "<li><a href='/x'>Another story, told at length, that you may like.</a></li>" * 9
    + "</ul>"
)
COMMENTS_HTML = (
    "<p>Well, I never. This is, frankly, what I have said for years, and nobody listened. Shame!</p>"
    * 8
)

LAYOUTS = {
    "semantic": f"""<header><h1>Daily</h1></header><nav>{MENU_HTML}</nav><main><article><header><h1>Flood</h1></header>{BODY_HTML}
        <div class="ad-slot">Buy now, pay later.</div><footer>Filed under weather.</footer></article>
        <section id="comments"><article>{COMMENTS_HTML}</article></section></main><aside>{COMMENTS_HTML}</aside>""",
    "classes": f"""<div class="cookie-notice">{COMMENTS_HTML}</div><div class="page has-sidebar">
        <div class="post"><h1>Flood</h1><div class="entry">{BODY_HTML}</div></div>
        <div class="sidebar">{COMMENTS_HTML}</div></div><form>Your name, please.</form>""",
    "unnamed": f"""<div class="a">{MENU_HTML}</div><div class="b"><h1>Flood</h1>{BODY_HTML}<div class="c">{MENU_HTML}</div></div>
        <div class="d"><p>Win a car, today.</p><p>Try it.</p></div><div class="e">Daily, 2024. Printed here.</div>""",
    "unnamed comments": f"""<div class="a"><div class="b"><h1>Flood</h1></div><div class="c">{BODY_HTML}</div></div>
        <div class="d">{COMMENTS_HTML.replace("<p>", "<div><b>Sam</b><p>").replace("</p>", "</div>") * 5}</div>""",
    "sections": f"""<div class="a"><h1>Daily</h1></div><div class="b">{MENU_HTML}</div><div class="c"><section><h2>Flood</h2>
        {BODY_HTML.replace("<h2>", "</section><section><h2>")}</section></div>""",
    "table": f"<table><tr><td class=l>{MENU_HTML}<td><h1>Flood</h1>{BODY_HTML}<tr><td class=f>Daily, 2024.</table>",
    "flat": f"<body><div>Sign in</div><h1>Flood</h1>{BODY_HTML}<div>Daily, 2024.</div>",
    "one form": f"<form><div class=menu>{MENU_HTML}</div><div><h1>Flood</h1>{BODY_HTML}</div></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_page_text(
            f"<html><head><title>Flood, and more.</title>{LAYOUTS[layout]}"
        )
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("plain\n text, a < b", "plain text, a < b"),
        (
            "<P title='a>b'>A&amp;B &lt;i&gt; &eacute;&#x1F600;&nbsp; un<b>cut</b><br>line",
            "A&B <i> é😀 uncut line",
        ),
        (
            "<p>a<script>x = '</p><p>no'</script><!-- <p>no --><style>p{}</style>b<span hidden>no</span>",
            "ab",
        ),
        (
            "<p><b>one<br><p>two</div></p><p style='display: none'>no<p>three<!-- open",
            "one\n\ntwo\n\nthree",
        ),
        ("<nav>Home</nav><footer>Only furniture, nothing else.</footer>", ""),
        ("<div>" * 50_000 + "deep" + "</p>" * 50_000, "deep"),
        ("&#" + "9" * 5000 + "; x <a " + "<a b='" * 50_000, "� x"),
    ],
    ids=range(7),
)
def test_handles_markup_entities_and_whitespace(html, text):
    assert extract_page_text(html) == text


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&= \n'a.",
                *"<p> </p> <li> <td> <article> </div> <h1>".split(),
                "<a href>",
            ]
        )
    )
)
@settings(deadline=None)
def test_arbitrary_markup_yields_trimmed_blocks(fragments):
    text = extract_page_text("".join(fragments))

    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = {}
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        expected[page["page_id"]] = "\n\n".join(
            filter(
                None, (" ".join(unescape(fragment).split()) for fragment in fragments)
            )
        )

    assert {
        row.page_id: row.text for row in jobs.page_texts(spark, sample_dir).collect()
    } == expected


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", "<p>😀"),
        (3, "u", "<p>😀"),
        (None, "u", "<p>Again." * 100_000),
    ]
    pages = create_local_df(spark, rows, "page_id BIGINT, url STRING, html STRING")
    pages = pages.selectExpr("*", "1 AS text", "2 AS n_chars")
    long_text = "\n\n".join(["Again."] * 100_000)

    assert collect_sorted_rows(extract_main_text(pages)) == [
        *[
            (1, None, "", 0),
            (2, "u", "", 0),
            (3, "u", "😀", 1),
            (3, "u", "😀", 1),
            (None, "u", long_text, len(long_text)),
        ]
    ]
    assert extract_main_text(pages.limit(0)).collect() == []
