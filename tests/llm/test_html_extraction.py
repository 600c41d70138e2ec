import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokehouse.llm.html_blocks import parse_page
from spokehouse.llm.html_extraction import extract_main_text, select_content
from spokehouse.llm.queries import page_main_text
from tests.llm.corpora import assert_rows_equal, read_sample_rows, table

COLUMNS = ("page_id", "url", "html")

# All pages defined here are synthetic test data.
STORY = [
    f"Part {n} of the story runs on, with clauses, commas and a point. It takes its time, too."
    for n in range(4)
]
PARAGRAPHS = "".join(f"<p>{text}</p>" for text in STORY)
MENU = "<ul>" + '<li><a href="/x">A section of the site</a>' * 8 + "</ul>"
MALFORMED_HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <svg> </svg> <a href=' > < </ <!-- &# 0 x <br>".split()
COMMENT = (
    "<p>I disagree, strongly, and at length; here is why. "
    + "More words, again. " * 30
    + "</p>"
)


def content(html):
    return select_content(parse_page(html), 0.5)


@pytest.mark.parametrize(
    "layout",
    [
        f"<header><h1>Site</h1></header><nav>{MENU}</nav><article><header><h1>Title</h1></header>{PARAGRAPHS}"
        f"<div class='ad-slot'>Buy now, please.</div><section id=comments>{COMMENT * 5}</section></article>"
        f"<aside>{COMMENT}</aside><form><p>Write to us.<input></form><footer>Legal.</footer>",
        f"<div class=a>{MENU}</div><div class=b>We use biscuits. Accept?</div><div class=c><h1>Title</h1>"
        f"<div class=d>{PARAGRAPHS}{MENU}</div></div><div class=e><p>Made by us, in 1999.</p></div>",
        f"<body><div>{MENU}</div><div><h1>Title</h1>{PARAGRAPHS}</div><div>Made by us.</div>",
        f"<table><tr><td>{MENU}<td><h1>Title</h1>{'<br> <br>'.join(STORY)}<tr><td class=z>Made by us.</table>",
        f"<body class=sidebar><form><div class=x><h1>Title</h1><div>{'</div><div>'.join(STORY)}</div></div>{MENU}",
    ],
)
def test_extracts_article_from_any_layout(layout):
    assert content(layout) == ["Title", *STORY]


def test_keeps_short_blocks_within_article():
    html = f"<div>{PARAGRAPHS}<h2>Next</h2><ul><li>one<li>two</ul><p>Of <a href=/>a</a> <b>ki</b>nd</div>"
    assert content(html) == [*STORY, "Next", "one", "two", "Of a kind"]


def test_strips_markup_and_decodes_html_entities():
    html = (
        "<title>a<b</title><P title='1 > 0'> x &lt;y&gt;\n&amp;amp;<br>&#233;&#x1F600; 1 < 2<script>'</p>'</SCRIPT >"
        "<!-- <p>no --><span hidden>no <span>no</span> no</span><button>no</button><style>p{}</style> z<a href='"
    )
    assert content(html) == ["x <y> &amp; é😀 1 < 2 z"]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(MALFORMED_HTML_FRAGMENTS)))
def test_handles_arbitrary_malformed_html(parts):
    assert all(text == " ".join(text.split()) != "" for text in content("".join(parts)))


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", "<nav>Menu</nav>"),
        (None, "u", "bare"),
        (None, "u", "bare"),
    ]
    rows += [
        (4, "u", "<div>" * 20_000 + "deep"),
        (5, "u", "<p>Long." * 50_000),
        (6, "u", f"&#{'9' * 5000};&#xD800;"),
    ]
    expected_texts = [
        "",
        "",
        "",
        "bare",
        "bare",
        "deep",
        "\n\n".join(["Long."] * 50_000),
        "\ufffd\ufffd",
    ]
    result_df = extract_main_text(table(spark, rows, COLUMNS)).select(
        "page_id", "url", "text", "n_chars"
    )
    assert_rows_equal(
        result_df,
        [(*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)],
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, [], COLUMNS)).collect() == []


def test_query_returns_article_element_text_for_sample_pages(spark, sample_dir):
    def extract_article(html):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = [
        (page_id, extract_article(html))
        for page_id, _, html in read_sample_rows(sample_dir, "pages", COLUMNS)
    ]
    assert_rows_equal(
        page_main_text(spark, sample_dir).select("page_id", "text"), expected
    )
