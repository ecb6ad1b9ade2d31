"""Tests for main content extraction across HTML page layouts. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from quietbid.llm.html_extraction import (
    ContentModel,
    find_max_subarray,
    train_content_model,
)
from quietbid.sources.tables import create_small_df
from tests.llm.corpus import make_random_text

ONE = make_random_text(40, 1)
TWO = make_random_text(30, 2)
NOISE = make_random_text(90, 3)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p><p>End.</p>"
TEXT = f"Title {ONE} {TWO} End."
NAV_LINKS_HTML = "<ul>" + '<li><a href="/">Some section</a></li>' * 6 + "</ul>"
COMMENT_HTML = f"<div><b>A reader</b><p>{make_random_text(40, 7)}</p></div>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><article>{BODY}</article><footer>{NOISE}</footer>",
    "classes": f'<div id="topMenu">{NAV_LINKS_HTML}</div><div class="post">{BODY}</div><div class="side-bar"><p>{NOISE}</div>',
    "bare": f"<div>{NAV_LINKS_HTML}</div><div>{BODY}</div><div>{NAV_LINKS_HTML}</div><div>All rights reserved</div>",
    "nameless furniture": f"<div><p>{make_random_text(30, 6)}</p></div><div>{BODY}</div><div>{COMMENT_HTML * 9}</div>",
    "headline apart": f"<div>{NAV_LINKS_HTML}</div><div><h1>Title</h1><div><p>{ONE}<p>{TWO}<p>End.</div></div>{COMMENT_HTML}",
    "sections": f"<main><h1>Title</h1><section><p>{ONE}</p></section><section><p>{TWO} End.</p></section></main>",
    "divisions as paragraphs": f"<div>{NAV_LINKS_HTML}</div><div><div>Title {ONE}</div><div>{TWO} End.</div></div>{COMMENT_HTML}",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{BODY}<td>{NAV_LINKS_HTML}</table>",
    "comments": f'<main><article>{BODY}</article><section id="comments"><article><p>{NOISE}</article></section></main>',
    "nested comments": f"<article>{BODY}<article><p>{NOISE}</p></article></article>",
    "teasers": f"<article><p>{make_random_text(20, 4)}</p></article><article>{BODY}</article><div><p>{NOISE}</p></div>",
    "inserts": f'<article><h1>Title</h1><p>{ONE}<div class="ad">{NOISE}</div><p class="notice">{NOISE}<p>{TWO}'
    f"<form><label>Mail<input></label></form><div hidden>{NOISE}</div><p>End.</article>",
    "headline in a header": f"<article><header><h1>Title</h1>By someone</header><p>{ONE}<p>{TWO}<p>End.</article>",
    "wrapped in a form": f'<body class="sidebar"><form><div class="has-ads"><article>{BODY}</article></div></form>',
    "misleading classes": f'<nav>{NAV_LINKS_HTML}</nav><article class="sponsored comments-open">{BODY}</article>',
    "code": f'<title>{NOISE}</title><SCRIPT>a = "<p>{NOISE}</p>"</script ><!-- <p>{NOISE} -->'
    f"<style>p{{}}</style>{BODY}",
}


def make_pages(spark, html_pages):
    return create_small_df(
        spark,
        [(html, "a clashing column") for html in html_pages],
        "html string, text string",
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert ContentModel().extract(LAYOUTS[layout]) == TEXT


def test_handles_entities_whitespace_and_inline_markup():
    html = '<p><a title="a>b">Fish</a> &amp;\n chi<b>ps</b>&#x21;<br>1 < 2 &lt;b&gt; &amp;amp; '
    html += "<a href=x>caf&eacute;</a></p>"
    assert ContentModel().extract(html) == "Fish & chips! 1 < 2 <b> &amp; café"


@given(st.lists(st.integers(-5, 5), max_size=12))
@settings(database=None, deadline=None)
def test_max_subarray_matches_brute_force(scores):
    start, end = find_max_subarray(scores)
    boundaries = range(len(scores) + 1)
    assert sum(scores[start:end]) == max(
        sum(scores[a:b]) for a in boundaries for b in boundaries
    )


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"'& x",
                *"<p> </p> <a <li> <form> <main> </div> <h1> <!-- <script>".split(),
            ]
        )
    )
)
@settings(database=None, deadline=None)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = ContentModel().extract("".join(fragments))
    assert text == " ".join(text.split())


def test_model_trained_on_labelled_pages_generalizes_to_unlabelled_pages(spark):
    blockquote = f"<blockquote>{make_random_text(20, 5)}</blockquote>"
    model = train_content_model(
        make_pages(spark, [f"{blockquote}<article>{BODY}</article>"] * 200)
    )
    assert ContentModel().extract(blockquote + BODY) != TEXT
    assert model.extract(blockquote + BODY) == TEXT


def test_handles_edge_case_rows(spark):
    cases = {
        None: "",
        "": "",
        f"<nav>{NAV_LINKS_HTML}</nav>": "",
        "no markup": "no markup",
        f"<article>{BODY * 5000}": " ".join([TEXT] * 5000),
        "<div><form><main>" * 30_000 + "deep": "deep",
        "<a <script " * 50_000: "",
        "&#" + "9" * 5000: "�",
    }
    pages_df = make_pages(spark, [*cases, *cases])
    extracted_df = pages_df.select(train_content_model(pages_df).main_text(col("html")))
    assert [row[0] for row in extracted_df.collect()] == [*cases.values()] * 2


def test_handles_empty_input(spark):
    assert train_content_model(make_pages(spark, [])) == ContentModel()
