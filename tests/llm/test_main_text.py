"""Tests for main-text extraction from HTML. All pages are synthetic."""

import html
import re
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rentscope.llm.main_text import extract_main_text, main_text
from rentscope.llm.queries import page_main_texts
from tests.llm.corpora import with_extra_columns
from tests.support import create_df

FIRST_PARAGRAPH = "Rents rose again this spring, and in some towns, agents say, they rose faster than wages did."
SECOND_PARAGRAPH = "Small flats, which students favour, were let within a week, often without a viewing."
OTHER_PARAGRAPH = "Readers, as ever, disagree, and they say so at length, with many commas, again and again."
HTML_FRAGMENTS = "<p> </p> <li> <td> <tr> <h1> <h2> <nav> <main> <form> <article> </div> <a> x &".split()


def test_extracts_article_text_from_sample_pages(spark, sample_tables):
    expected = {}
    for page in pq.read_table(f"{sample_tables}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected[page["page_id"]] = (page["url"], text, len(text))
    assert {
        row[0]: row[1:] for row in page_main_texts(spark, sample_tables).collect()
    } == expected


@pytest.mark.parametrize(
    "furniture",
    [
        f"<nav><p>{OTHER_PARAGRAPH}</nav>",
        f"<aside><article><p>{OTHER_PARAGRAPH}</p></article></aside>",
        f"<footer>{OTHER_PARAGRAPH}</footer>",
        f"<form><label>{OTHER_PARAGRAPH}</label><input name=q></form>",
        f"<div class='cookie-notice'><p>{OTHER_PARAGRAPH}</p></div>",
        f"<DIV CLASS=ad>{OTHER_PARAGRAPH}</DIV>",
        f"<section id='comments'>{f'<article class=comment-content><p>{OTHER_PARAGRAPH}</p></article>' * 9}</section>",
        f"<p hidden>{OTHER_PARAGRAPH}</p><p style='display: none'>{OTHER_PARAGRAPH}</p>",
        f"<script>if (a < b) write('</p><p>{OTHER_PARAGRAPH}')</script><style>p > a {{}}</style><!-- <p>{OTHER_PARAGRAPH}</p> -->",
        f"<ul>{f'<li><a href=x>{OTHER_PARAGRAPH}</a>' * 9}</ul>",
    ],
)
@pytest.mark.parametrize("tag", ["article", "div"])
def test_removes_boilerplate_around_and_inside_article(furniture, tag):
    page = f"<body>{furniture}<{tag}><h1>Rents</h1><p>{FIRST_PARAGRAPH}</p>{furniture}<p>{SECOND_PARAGRAPH}</p></{tag}>{furniture}"
    assert main_text(page) == f"Rents\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_uses_content_score_and_link_density_without_markup_hints():
    teasers = f"<p><a href=x>{OTHER_PARAGRAPH}</a></p>" * 8
    page = f"<div><div>{teasers}</div><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<p>Yes.</div><div>Imprint</div></div>"
    assert main_text(page) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}\nYes."


def test_keeps_content_siblings_of_top_candidate():
    page = f"<h1>Rents</h1><div><p>{FIRST_PARAGRAPH}<p>{FIRST_PARAGRAPH}</div><div>Back</div><div><p>{SECOND_PARAGRAPH}</div><p>The end.</p>"
    assert (
        main_text(page)
        == f"Rents\n{FIRST_PARAGRAPH}\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}\nThe end."
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;amp; b &lt;i&gt; &#x1F600;&nbsp;\n\t c</p>", "a &amp; b <i> 😀 c"),
        (
            "<p>un<b>bro</b>ken, 1 < 2, <a href='x>y'>linked</a> too</p>",
            "unbroken, 1 < 2, linked too",
        ),
        (
            "<article>one<br>two<ul><li>three<li>four</ul>five</span></div>",
            "one\ntwo\nthree\nfour\nfive",
        ),
        (
            "<header>Site</header><article><header><h1>Title</h1></header><p>Text</article>",
            "Title\nText",
        ),
        (
            "<form><div class=has-sidebar><article class='tag-social-ads'><p>Inside</article></div></form>",
            "Inside",
        ),
        ("<head><title>Tab</title></head><p>Cut off in a <a href='", "Cut off in a"),
        ("<p>&#" + "9" * 5000 + ";</p>", "\ufffd"),
        (
            "<div><article>first</article></div><div><article>other</article></div>",
            "first",
        ),
        ("<nav>Menu</nav><footer>Foot</footer>", ""),
        ("plain text", "plain text"),
    ],
)
def test_handles_edge_case_markup(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<article><ul><li>one<li class=ad>Buy <b>now<li>two</ul></article>",
            "one\ntwo",
        ),
        (
            "<article><ul><li class=ad>Buy<ul><li>this<li>that</ul><li>one</ul></article>",
            "one",
        ),
        ("<article><dl><dt hidden>Old<dd>one</dl></article>", "one"),
        (
            f"<table><tr><td class=sidebar>{OTHER_PARAGRAPH}<td>{FIRST_PARAGRAPH}</table>",
            FIRST_PARAGRAPH,
        ),
        (
            f"<table><tr class=menu><td>{OTHER_PARAGRAPH}<td>{OTHER_PARAGRAPH}<tr><td>{FIRST_PARAGRAPH}</table>",
            FIRST_PARAGRAPH,
        ),
    ],
)
def test_unclosed_boilerplate_ends_at_next_sibling(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<article><h2 id=social-housing>Social housing</h2><p>Text</article>",
            "Social housing\nText",
        ),
        (
            "<article><h2><span id=Related_work>Related work</span></h2><p>Text</article>",
            "Related work\nText",
        ),
        (
            "<article><h2 id=rents>Rents<span class=share>Share</span></h2><p>Text</article>",
            "Rents\nText",
        ),
        ("<article><p>Text</p><h2 id=comments>3 comments</h2></article>", "Text"),
        (
            "<article><pre>x = 1 <span class='token comment'># one</span></pre></article>",
            "x = 1 # one",
        ),
        ("<article><pre>x = 1<button>Copy</button></pre></article>", "x = 1"),
        (
            "<div class=content-sidebar-wrap><article>Text</article><div class=sidebar>More</div></div>",
            "Text",
        ),
        (
            "<div class=menu-closed><article class='post comments-open'>Text</article></div>",
            "Text",
        ),
    ],
)
def test_heading_anchors_highlighted_code_and_state_classes_are_not_boilerplate(
    page, text
):
    assert main_text(page) == text


@pytest.mark.parametrize(
    "part",
    ["<div>x", "<p><b>word, ", "<a b='", "<!--", "<script>", "</i>", "<li><ul>", "<"],
)
def test_long_and_deeply_nested_pages_take_linear_time(part):
    start_time = time.process_time()
    main_text(part * 50_000)
    assert time.process_time() - start_time < 5


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_non_empty_trimmed_lines(fragments):
    assert all(
        line and line == line.strip()
        for line in main_text("".join(fragments)).splitlines()
    )


def test_handles_null_duplicate_and_long_pages_with_extra_columns(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, "<p>Same"),
        (2, "<p>Same"),
        (3, f"<p>{FIRST_PARAGRAPH}" * 20_000),
    ]
    pages_df = with_extra_columns(
        create_df(spark, "page_id bigint, html string", rows), "text", "score"
    )
    extracted_df = extract_main_text(pages_df)
    assert extracted_df.columns == ["page_id", "text", "score", "odd.name"]
    assert sorted(row.text for row in extracted_df.collect()) == [
        "",
        "",
        "\n".join([FIRST_PARAGRAPH] * 20_000),
        "Same",
        "Same",
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []
