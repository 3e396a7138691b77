"""Tests for main text extraction from synthetic pages with common layouts or malformed HTML."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shopsignal.llm.main_text import extract_main_text, main_text
from tests.llm.corpus import make_dataframe, generate_text

ONE, TWO, NOISE = (
    f"{generate_text(seed, 30)}, {generate_text(-seed, 30)}." for seed in (1, 2, 3)
)
STORY = f"<h1>Title</h1><p>{ONE}</p><p>Ok.</p><p>{TWO}</p>"
TEXT = f"Title\n{ONE}\nOk.\n{TWO}"
LINKS = "<ul>" + "<li><a href='/x'>Another story, elsewhere</a>" * 8 + "</ul>"
COMMENTS = f"<article class='comment-body'><p>{NOISE}</p></article>" * 20
NON_VISIBLE_HTML = (
    "<title>Tab</title><script>x='</p><p>'</script><style>p{}</style><!-- <p>no -->"
)
HTML_FRAGMENTS = [
    " ",
    *"< </ > /> <!-- p a li td div article h1 script = ' & x".split(),
]

LAYOUTS = {
    "tags": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{STORY}</article><footer>x",
    "no marks": f"<div>{LINKS}</div><div><div>{STORY}</div></div><div>All rights reserved.</div>",
    "table": f"<table><tr><td>{LINKS}<td>{STORY}<tr><td>Contact us</table>",
    "long comments": f"<div class=post>{STORY}</div><section id=userComments>{COMMENTS}</section>",
    "in a form": f"<form><div class='has-sidebar'><main>{STORY}</main><aside>{NOISE}</form>",
    "clutter inside": (
        f"<article>{STORY}<div class='ad-slot'>{NOISE}</div><form><p>Sign up</form>{LINKS}"
        f"<p hidden>{NOISE}<p style='display: none'>{NOISE}<div role=alert>Cookies!</div></article>"
    ),
    "sections": (
        f"<article><h1>Title</h1><section><p>{ONE}</section><section><p>Ok.<p>{TWO}</section>"
        "</article><article><p>A teaser for another story.</article>"
    ),
    "halves": f"<h1>Title</h1><div class=a><p>{ONE}<p>Ok.</div>{LINKS}<div class=a><p>{TWO}</div>",
    "bare": NON_VISIBLE_HTML + STORY,
    "deep": "<div>" * 20_000 + STORY + "</span>" * 20_000,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_each_layout(layout):
    assert main_text(LAYOUTS[layout]) == TEXT


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a\n\t<b>b</b>c <a href=x title='>'>d</a>&nbsp;e ", "a bc d e"),
        ("<p>&lt;p&gt; &amp;amp; &#233;&#x20AC; &am 1 < 2", "<p> &amp; é€ &am 1 < 2"),
        (
            "<P><b>one<BR><p>two</b></P>three<li>four<li>five",
            "one\ntwo\nthree\nfour\nfive",
        ),
        ("<pre>x <span class=comment># kept</span></pre>", "x # kept"),
        ('<p>cut off<a href="htt', "cut off"),
        ("<![if x]><p>&#" + "9" * 5000 + ";", "�"),
        ("plain text", "plain text"),
        ("<svg><title/><text>icon</text></svg><iframe src='x'/><p>after", "after"),
        (f"<nav>menu</nav><div class=ad>{NOISE}</div><article></article>", ""),
        (LINKS, ""),
    ],
    ids=range(10),
)
def test_handles_block_elements_entities_and_malformed_html(page, text):
    assert main_text(page) == text


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_lines(fragments):
    text = main_text("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [(1, None), (2, ""), (3, STORY), (3, STORY), (None, f"<p>{ONE}" * 5000)]
    pages_df = make_dataframe(spark, rows, page_id="int64", html="string").withColumn(
        "text", lit(1)
    )
    expected_texts = ["", "", TEXT, TEXT, "\n".join([ONE] * 5000)]
    assert extract_main_text(pages_df).collect() == [
        (row[0], text) for row, text in zip(rows, expected_texts)
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []
