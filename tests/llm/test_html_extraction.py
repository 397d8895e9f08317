"""Tests for HTML main-text extraction. All inline pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from floodpulse.llm import html_extraction, queries
from floodpulse.llm.html_extraction import (
    find_max_subarray,
    extract_page_text,
    weights_from_counts,
)
from tests.llm.corpus import make_prose, read_sample_rows, with_clashing_columns
from tests.support import data_dir, make_df, rows_of

FIRST = make_prose(60, 1)
SECOND = make_prose(40, 2)
NOISE = make_prose(25, 3)
BODY = f"<h1>A short title</h1><p>{FIRST}</p><p>{SECOND}</p>"
TEXT = f"A short title\n\n{FIRST}\n\n{SECOND}"
LINKS = "<ul>" + '<li><a href="/">Some other page</a></li>' * 6 + "</ul>"


@pytest.fixture(scope="module", params=["built in", "learned"])
def weights(request, spark):
    if request.param == "built in":
        return weights_from_counts({})
    pages_df = queries.read_corpus_table(spark, data_dir("sf0.01"), "pages")
    return html_extraction.fit_weights(
        html_extraction.label_by_markup(pages_df, "page_id")
    )


def test_extracts_article_text_from_sample_pages(spark):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<p>|</h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        words_per_block = (
            html.unescape(re.sub("<[^>]*>", "", block)).split() for block in blocks
        )
        return "\n\n".join(" ".join(words) for words in words_per_block if words)

    pages = [(*row.values(),) for row in read_sample_rows("pages", "sf0.01")]
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in sorted(pages)
    ]
    assert rows_of(queries.extract_page_texts(spark, data_dir("sf0.01"))) == expected


@pytest.mark.parametrize(
    "layout",
    [
        "<header><h1>Site</h1>{links}</header><main>{body}</main><footer><p>{noise}</p></footer>",
        '<div id="cookieBar">{noise}</div><div class="post">{body}</div><aside>{noise}</aside>',
        "<article>{body}<section id=comments><article><p>{noise}</p></article></section></article>",
        "<article>{body}{links}<form><p>{noise}</p><button>Send</button></form></article>",
        "<main><article>{body}</article><div><h3>Readers say</h3><p>{noise}</p></div></main>",
        "<div><div>{links}</div><div>{body}</div><div>{links}</div><div>Our rights</div></div>",
        "<div><p>{noise}</p></div><div>{body}</div><div><div>A reader</div><p>{noise}</p></div>",
        "<table><tr><td>{links}<td>{body}<tr><td><a href=/>Home</a> | <a href=/>Mail</a></table>",
        '<body class="has-sidebar"><form><nav>{links}<ARTICLE>{body}</ARTICLE></form>',
        "<div>{body}</div><div>{links}<article><p>A teaser</p></article></div>",
        "<title>{noise}</title><script>'</p>{noise}'</script><!--<p>{noise}-->{body}<style>p{{}}",
        '{body}<p hidden>{noise}</p><p style="display: none">{noise}</p><noscript>{noise}',
        '<div class="container right-sidebar"><article>{body}</article><aside>{noise}</aside>',
        '<div class="content-sidebar-wrap"><div>{body}</div><div class="sidebar">{noise}</div>',
        '<main><article class="post topic-social-policy">{body}</article></main><p>{noise}',
        '<form id="form1">{links}<div class="content">{body}</div><label>Mail</label></form>',
        '<article>{body}<div class="comments-open"><p>{noise}</p></div></article>',
        "<article>{body}</article><div id=comments>"
        + "<article><p>{noise}</article>" * 40,
    ],
)
def test_extracts_same_article_across_layouts(weights, layout):
    assert (
        extract_page_text(layout.format(body=BODY, links=LINKS, noise=NOISE), weights)
        == TEXT
    )


def test_embedded_boilerplate_does_not_truncate_article(weights):
    page = (
        '<article class="comments-open"><header><h1 id="side-effects">Title</h1><p>By me</header>'
        f'<div class="ad-slot"><p>{NOISE}</p></div><p>{FIRST} <span class="ad">Buy</span></p>'
        f"<aside>{LINKS}</aside><ul><li>one<li>two</ul><p>End.</article>"
    )
    assert extract_page_text(page, weights) == f"Title\n\n{FIRST}\n\none\n\ntwo\n\nEnd."


@pytest.mark.parametrize("name", ["side-effects", "related-work"])
def test_keeps_section_with_heading_slug_as_id(weights, name):
    page = f'<article>{BODY}<section id="{name}"><h2>More</h2><p>{NOISE}</section></article>'
    assert extract_page_text(page, weights) == f"{TEXT}\n\nMore\n\n{NOISE}"


def test_learned_weights_override_heuristics_and_generalize_to_unseen_layouts(spark):
    def make_labelled_page(layout: str, seed: int) -> tuple[str, str]:
        first, notice, last, signature = (
            make_prose(30, 4 * seed + part) for part in range(4)
        )
        body = f'<p>{first}<div class="notice">{notice}</div><p>{last}<div>{signature}</div>'
        return layout.format(body), f"{first}\n\n{notice}\n\n{last}"

    rows = [
        make_labelled_page(f"<nav>{LINKS}</nav><article>{{}}</article>", seed)
        for seed in range(40)
    ]
    learned_weights = html_extraction.fit_weights(
        make_df(spark, "html string, text string", rows)
    )
    for layout in (
        "<main>{}</main><p>Bye",
        f"<div>{LINKS}</div><div>{{}}</div>",
        "<td>{}<td>x",
    ):
        unseen_page, expected = make_labelled_page(layout, 99)
        assert (
            extract_page_text(unseen_page, learned_weights)
            == expected
            != extract_page_text(unseen_page, weights_from_counts({}))
        )


def test_handles_html_entities_whitespace_and_inline_markup(weights):
    page = (
        '<article><p title="a > b">\n fish &amp;amp; ch<b>ip</b>s&nbsp;&#x1F30A;<br>1 < 2 &lt;p&gt;'
        f'</i> <a href="/">a link</a> &#{"9" * 5000};</p></article>'
    )
    expected = "fish &amp; chips 🌊 1 < 2 <p> a link \N{REPLACEMENT CHARACTER}"
    assert extract_page_text(page, weights) == expected


def test_training_on_labelled_pages_changes_extracted_text(spark):
    def make_page(seed: int) -> str:
        return f"<p>{make_prose(30, seed)}</p><div><div>{make_prose(20, 100 + seed)}</div></div>"

    rows = [(make_page(seed), make_prose(20, 100 + seed)) for seed in range(50)] + [
        (None, "x"),
        ("x", None),
    ]
    learned_weights = html_extraction.fit_weights(
        make_df(spark, "html string, text string", rows)
    )
    assert extract_page_text(make_page(70), learned_weights) == make_prose(20, 170)
    assert extract_page_text(make_page(70), weights_from_counts({})).startswith(
        make_prose(30, 70)
    )
    assert all(
        weight < 0
        for (_, token, _), weight in learned_weights.items()
        if token == "tag"
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    paragraphs = [make_prose(20, n) for n in range(10_000)]
    cases = [
        (None, ""),
        ("", ""),
        ("<", "<"),
        ("no tags", "no tags"),
        (f"<nav>{NOISE}</nav>", ""),
        ("<div>" * 50_000 + "deep" + "</b>" * 50_000, "deep"),
        ("<a " * 50_000, ""),
        ("<article><p>" + "<p>".join(paragraphs), "\n\n".join(paragraphs)),
    ]
    rows = [(None, "<p>twice</p>")] * 2 + [
        (n, page) for n, (page, _) in enumerate(cases)
    ]
    pages_df = with_clashing_columns(make_df(spark, "page_id long, html string", rows))
    weights = html_extraction.fit_weights(
        html_extraction.label_by_markup(pages_df, "page_id")
    )
    texts_df = html_extraction.extract_main_text(pages_df, weights)
    assert [text for _, text in rows_of(texts_df, "page_id", "text")] == [
        "twice",
        "twice",
        *(text for _, text in cases),
    ]
    assert texts_df.drop("text").columns == pages_df.drop("html").columns

    empty_df = pages_df.limit(0)
    untrained_weights = html_extraction.fit_weights(
        html_extraction.label_by_markup(empty_df, "page_id")
    )
    assert untrained_weights == weights_from_counts({})
    assert html_extraction.extract_main_text(empty_df, untrained_weights).isEmpty()


@settings(deadline=None)
@given(st.lists(st.integers(-3, 3), max_size=12))
def test_finds_first_max_subarray(scores):
    sums = {
        (start, end): sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end, -1, -1)
    }
    assert find_max_subarray(scores) == max(sums, key=sums.get)
