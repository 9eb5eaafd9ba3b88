"""Main text of ordinary page layouts (all pages are made up for the tests)."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from basketflow.llm.main_text import extract_main_text, main_text

STORY = [f"The river rose again in year {i}, and the town moved its market uphill." for i in range(4)]
BODY = "".join(f"<p>{p}</p>" for p in STORY)


def _article(inner: str) -> str:
    return f"<html><body><nav><a href=/>Home</a></nav><article>{inner}</article><footer>About</footer></body></html>"


@pytest.mark.parametrize(
    ("inner", "expected"),
    [
        ("<p><b>One</b>\n\n<i>two</i></p>", ["One two"]),
        ("<p>See <svg><path d='M0'/></svg> the map</p>", ["See the map"]),
        ("<h2 id='related-work'>Related work</h2>", ["Related work"]),
        ("<h2 id='social-impact'>Social impact</h2>", ["Social impact"]),
        ("<p class='market-share'>A third of it.</p>", ["A third of it."]),
        ("<ol class='commentlist'><li>First!</li></ol>", []),
        ("<div class='share-buttons'>Send</div>", []),
    ],
)
def test_parts_of_an_article(inner, expected):
    assert main_text(_article(BODY + inner)).split("\n\n") == [*STORY, *expected]


def test_title_in_the_header_of_a_plain_post():
    page = (
        f"<body><div id=page><header class='site-header'>My site</header>"
        f"<div class=post><header><h1>Flood</h1></header>{BODY}</div></div></body>"
    )
    assert main_text(page).split("\n\n") == ["Flood", *STORY]


def test_story_in_two_articles_of_one_main():
    teaser = "<article><a href=/x>More</a></article>"
    page = f"<body><main><article>{BODY}</article><article>{BODY}</article>{teaser}</main></body>"
    assert main_text(page).split("\n\n") == [*STORY, *STORY]


def test_densest_part_wins_over_lists_of_links():
    links = "".join(f"<li><a href=/{i}>A headline of another story, number {i}</a></li>" for i in range(30))
    page = f"<body><div><ul>{links}</ul></div><div><div>{BODY}</div></div><div><ul>{links}</ul></div></body>"
    assert main_text(page).split("\n\n") == STORY


def test_pages_that_never_close_their_tags_take_no_longer():
    started = time.perf_counter()
    main_text("<b>x" * 40_000 + "</i>" * 40_000 + "<div hidden>" * 20_000 + "</i>" * 20_000)
    assert time.perf_counter() - started < 10


def test_rows_and_columns_are_kept(spark):
    rows = [(1, _article(BODY)), (1, _article(BODY)), (2, None), (3, ""), (4, _article(f"<p>{'long ' * 300_000}</p>"))]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumns({"text": F.lit("x"), "page": F.lit(1)})
    found = extract_main_text(pages).select("page.page_id", "page.text", F.length("text")).collect()
    size = len("\n\n".join(STORY))
    assert sorted(map(tuple, found)) == [(1, "x", size), (1, "x", size), (2, "x", 0), (3, "x", 0), (4, "x", 1_499_999)]
    assert extract_main_text(pages.limit(0)).count() == 0
