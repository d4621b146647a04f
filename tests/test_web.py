"""Page parsing on hand-written pages. Their broken markup is made up for the tests."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from seqlytics.functions.html import get_body, parse_page, extract_text
from seqlytics.plans.web import search
from seqlytics.sources.tables import read_table
from tests.support import assert_rows, rows, query_to_pandas, table


def pages(spark, page_kind, *records):
    page_records = (
        {"fetch_id": fetch_id, "url": f"u{fetch_id}", **record}
        for fetch_id, record in enumerate(records, 1)
    )
    return table(
        spark,
        "crawled_pages",
        page_records,
        page_kind=page_kind,
        http_status=200,
        fetched_at=datetime(2020, 4, 1),
    )


def make_page_with_scripts(json_ld):
    scripts = (
        f'<script type="application/ld+json">{content}</script>'
        for content in (json_ld, '{"keywords": "later"}')
    )
    return {"html": "".join(scripts)}


def test_parses_search_results_and_computes_rank_factors(spark):
    page = """<div class="gallery"></div>
        <div class="g top"><a href="/?a=1&amp;b=ab"><h3>ABab <em>x</em></h3></a>
        <div><div class="stars review"></div><div class=qa></div></div></div>
        <div class="g"><span class="st">ab</span><h3>ab</h3></div><div class="g"></div>"""
    results_df = search.parse_results(
        pages(
            spark,
            "search",
            {"url": "https://find.example/?q=Ab+x", "html": page},
            {"html": "none"},
        )
    )
    assert_rows(
        results_df.drop("fetch_id"),
        [
            (0, "Ab x", "ABab x", "", "/?a=1&b=ab", 0, 1, 1),
            (1, "Ab x", "ab", "ab", "", 0, 0, 0),
            (2, "Ab x", "", "", "", 0, 0, 0),
        ],
    )
    factors_df = search.compute_rank_factors(results_df).drop("fetch_id")
    selected_df = factors_df.where(
        F.col("factor").isin(
            "title_first", "title_phrase", "description_first", "snippets"
        )
    )
    assert_rows(
        selected_df,
        [
            ("title_first", 3, -1.0),
            ("title_phrase", 1, -(0.75**0.5)),
            ("description_first", 1, 0.0),
            ("snippets", 0, 0.0),
        ],
    )
    assert factors_df.count() == 12


def test_extracted_search_results_match_regex_counts(spark, awkward):
    expected = query_to_pandas(
        """SELECT fetch_id, len(regexp_extract_all(html, '<div class="g[ "]')) AS results,
                  len(regexp_extract_all(html, '<div class="qa"')) AS questions
           FROM crawled_pages WHERE page_kind = 'search' AND http_status = 200 AND results > 0""",
        awkward,
    )
    counts_df = (
        search.search_results_extract(spark, awkward)
        .groupBy("fetch_id")
        .agg(F.count("*"), F.sum("questions"))
    )
    assert_rows(counts_df, expected.itertuples(index=False))
    assert search.search_rank_factors(spark, awkward).count() == 12 * len(expected)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ('<p class="path">Home Tea<p>Price 5', "Home Tea"),
        ('<p class="path">Home <b>Tea<div>Price 5</div>', "Home Tea"),
        ('<ul><li class="path">Home <ul><li>Tea</ul><li>Price 5</ul>', "Home Tea"),
        (
            '<table><tr><td class="path">Home <table><tr><td>Tea</table><td>Price<tr><td>5</table>',
            "Home Tea",
        ),
        ('<table><tr class="path"><td>Home <td>Tea<tr><td>Price 5</table>', "Home Tea"),
    ],
)
def test_parser_infers_omitted_end_tags(page, expected):
    assert extract_text(parse_page(page).find(css_class="path")) == expected


@pytest.mark.parametrize(
    "start",
    ["", "<title>T</title>", "<html><head><title>T</title><style>p{}</style></head>"],
)
def test_get_body_handles_missing_body_tag(start):
    assert (
        extract_text(get_body(parse_page(f"{start}<h1>Tea </h1><p>is hot")))
        == "Tea is hot"
    )
