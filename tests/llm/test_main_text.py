"""Tests for HTML parsing, boosting, tree decoding, and main text extraction on hand-written and held-out pages."""

import html
import re
from itertools import product

import numpy as np
import pytest

from seqlytics.llm import boosting
from seqlytics.llm.dom import DomForest
from seqlytics.llm.dom_features import ForestArrays
from seqlytics.llm.main_text import (
    decode_tree,
    extract_main_text,
    fit_extractor,
    predict_main_texts,
    bootstrap_training_pages,
)
from seqlytics.llm.page_layouts import generate_synthetic_pages
from seqlytics.llm.queries import page_main_text
from seqlytics.llm.tables import SCHEMAS, read_corpus_table
from seqlytics.operators.bounded import create_small_dataframe
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.unseen_pages import UNSEEN_PAGES
from tests.support import data_dir, rows

TITLE = "Tea & time"
FIRST = generate_text(1, 55) + "."
SECOND = generate_text(2, 9) + "."
THIRD = generate_text(3, 70) + "."
LINKS_HTML = "".join(f'<li><a href="/{i}">{generate_text(i, 2)}</a>' for i in range(5))

LAYOUTS = {
    "semantic": f"""<!doctype html><title>Site</title><body class="has-sidebar"><header><h1><a href=/>Site</a></h1>
        <nav><ul>{LINKS_HTML}</ul></nav></header><main><article><header><h1>Tea &amp; time</h1></header><p>{FIRST}
        <aside class="ad"><p>{generate_text(4, 20)}.</aside><p>{SECOND}<p>{THIRD}</article>
        <section id="comments"><h2>Comments</h2>
        <article><b>Ann</b><p>{generate_text(5, 200)}.</article></section></main><footer><p>&copy; {generate_text(6, 12)}.</footer>""",
    "named": f"""<div id="cookieNotice"><p>{generate_text(4, 30)}. <button>OK</button></div>
        <div class="wrapper"><ul class="menu">{LINKS_HTML}</ul>
        <div class="post"><h1>Tea &#38; time</h1><div class="entry-content"><p>{FIRST}</p><p>{SECOND}</p>
        <div class="sponsored">{generate_text(5, 25)}.</div><p>{THIRD}</p></div>
        <div class="comment"><p>{generate_text(6, 60)}.</div></div>
        <div class="sidebar"><h3>About</h3><p>{generate_text(7, 50)}.</div></div><form><p>{generate_text(8, 15)}.<input></form>""",
    "unnamed": f"""<div class="a1"><ul>{LINKS_HTML}</ul></div><div class="a2"><div class="a3"><h1>Tea &amp; time</h1>
        <p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p></div><div class="a4"><h3>Replies</h3><div><span>Bo</span>
        <p>{generate_text(4, 90)}.</p></div><div><span>Cy</span><p>{generate_text(5, 40)}.</p></div></div></div>
        <div class="a5">{generate_text(6, 14)}. <a href="/terms">Terms</a></div>""",
    "table": f"""<table><tr><td><ul>{LINKS_HTML}</ul><td><h1>Tea &amp; time</h1><p>{FIRST}<p>{SECOND}<p>{THIRD}
        <tr><td colspan=2>{generate_text(4, 10)}. <a href="/">Home</a></table>""",
}


@pytest.fixture(scope="module")
def trees(spark):
    return fit_extractor(
        bootstrap_training_pages(read_corpus_table(spark, data_dir("sf0.001"), "pages"))
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a<b>b\n c<br>d<p>e &lt;&amp;amp;&#x41;&#9999999999;",
            ["ab c d", "e <&amp;A\ufffd"],
        ),
        (
            '<script>x="</p><p>"</script><STYLE>p{}</STYLE><!-- <p>c --><a title="1>2">x</a> < y',
            ["x < y"],
        ),
        ("<div>a<p>b</p>c<hr>d</div></span></div>e", ["a", "b", "c", "d", "e"]),
        (
            "<ul><li>a<ul><li>b<li>c</ul><li>d</ul><h1>e</h2>f",
            ["a", "b", "c", "d", "e", "f"],
        ),
        (
            '<p>a<span hidden>b</span><svg/>c<div style="display: none"><p>d</div><select><option>e</select>',
            ["ac"],
        ),
        ("<p>a<!-- never closed <p>b", ["a"]),
    ],
)
def test_parses_text_blocks_from_edge_case_markup(page, blocks):
    assert list(filter(None, DomForest([page]).text)) == blocks


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).normal(size=(6000, 4)).astype(np.float32)
    labels = (features[:, 0] > 0.3) != (features[:, 2] > -0.4)
    model = boosting.fit_trees(features[:4000], labels[:4000], count=60, depth=3)
    assert (
        (boosting.log_odds(model, features[4000:]) > 0) == labels[4000:]
    ).mean() > 0.95


@pytest.mark.parametrize("seed", range(25))
def test_decode_tree_finds_best_consistent_labeling(seed):
    rng = np.random.default_rng(seed)
    parents = [0, *(int(rng.integers(node)) for node in range(1, 9))]
    log_odds = rng.normal(0.3, 2, 9)
    has_text = [node not in parents and rng.random() < 0.9 for node in range(9)]

    def is_consistent(selected: tuple[bool, ...]) -> bool:
        parents_of_selected = {parents[node] for node in range(1, 9) if selected[node]}
        return all(
            selected[node] == (node in parents_of_selected)
            for node in range(9)
            if not has_text[node]
        )

    best = max(
        filter(is_consistent, product((False, True), repeat=9)),
        key=lambda selected: log_odds @ selected,
    )
    assert tuple(decode_tree(parents, log_odds.tolist(), has_text)) == best


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_hand_written_layouts(trees, layout):
    assert predict_main_texts([LAYOUTS[layout]], trees)[0].split("\n\n") == [
        TITLE,
        FIRST,
        SECOND,
        THIRD,
    ]


@pytest.mark.parametrize(
    "frame", ["<article>{}</article>", '<div class="post">{}</div>', "<div>{}</div>"]
)
def test_keeps_short_article_sections(trees, frame):
    sections = [("Leaves", FIRST), ("Water", SECOND), ("How long to wait", THIRD)]
    sections_html = "".join(
        f"<section><h2>{heading}</h2><p>{text}</p></section>"
        for heading, text in sections
    )
    page = f"<ul>{LINKS_HTML}</ul>{frame.format(f'<h1>Tea &amp; time</h1>{sections_html}')}<footer>{generate_text(4, 12)}.</footer>"
    assert predict_main_texts([page], trees)[0].split("\n\n") == [
        TITLE,
        *(block for section in sections for block in section),
    ]


@pytest.mark.parametrize(
    "middle",
    [
        '<section id="discussion"><h2>{}</h2><p>{}</p></section>',
        '<section id="side-effects"><h2>{}</h2><p>{}</p></section>',
        '<h2 id="social-impact">{}</h2><p>{}</p>',
        '<h2 id="comments-on-the-method">{}</h2><p class="margin-top">{}</p>',
        '<h2>{}</h2><p><span class="ad">Buy <b>now</b></span>{} <x-advert>Cheap!</x-advert></p>',
    ],
)
def test_keeps_content_with_misleading_attributes_and_drops_ads_and_comments(
    trees, middle
):
    comments = f'<ol class="commentlist"><li><p>{generate_text(4, 60)}.</li><li><p>{generate_text(5, 30)}.</li></ol>'
    page = f"<article><h1>Tea &amp; time</h1><p>{FIRST}</p>{middle.format('Water', THIRD)}{comments}</article>"
    assert predict_main_texts([f"<nav><ul>{LINKS_HTML}</ul></nav>{page}"], trees)[
        0
    ].split("\n\n") == [TITLE, FIRST, "Water", THIRD]


@pytest.mark.parametrize(
    "frame",
    [
        "{}",
        "<body>{}</body>",
        "<app-menu><a href=/>Home</a></app-menu><app-article>{}</app-article>",
    ],
)
def test_keeps_text_without_block_markup(trees, frame):
    assert predict_main_texts([frame.format(FIRST)], trees) == [FIRST]


def test_generalizes_to_held_out_hand_written_pages(trees):
    predictions = predict_main_texts([page for page, _ in UNSEEN_PAGES], trees)
    pairs = [
        (set(text.split("\n\n")), set(blocks))
        for text, (_, blocks) in zip(predictions, UNSEEN_PAGES)
    ]
    assert sum(len(a & b) for a, b in pairs) / sum(len(a | b) for a, b in pairs) >= 0.9


def test_subtree_sums_and_nearest_ancestors_match_naive_traversal():
    forest = DomForest(LAYOUTS.values())
    arrays, root_paths = ForestArrays(forest), []
    for node, parent in enumerate(forest.parent):
        root_paths.append([node, *(root_paths[parent] if parent != node else ())])
    expected_chars = [
        sum(len(text) for text, path in zip(forest.text, root_paths) if node in path)
        for node in arrays.nodes
    ]
    assert arrays.chars.tolist() == expected_chars
    expected_nearest = [
        next((ancestor for ancestor in path if forest.hints[ancestor]), path[-1])
        for path in root_paths
    ]
    assert arrays.nearest(arrays.hints > 0).tolist() == expected_nearest


def test_query_counts_code_points(spark, tmp_path):
    data = [(1, "a", f"<article><h1>😀</h1><p>{FIRST}</article>"), (2, None, None)]
    create_small_dataframe(spark, data, SCHEMAS["pages"]).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert rows(page_main_text(spark, str(tmp_path))) == [
        (1, "a", f"😀\n\n{FIRST}", len(FIRST) + 3),
        (2, None, "", 0),
    ]


def test_generalizes_to_held_out_synthetic_layouts(trees):
    pages, expected = zip(
        *generate_synthetic_pages(generate_text(9, 9000).split(), 300, seed=77)
    )
    pairs = [
        (set(a.split("\n\n")), set(b.split("\n\n")))
        for a, b in zip(predict_main_texts(list(pages), trees), expected)
    ]
    assert sum(len(a & b) for a, b in pairs) / sum(len(a | b) for a, b in pairs) >= 0.97


def test_extracts_exact_article_from_held_out_corpus_pages(spark, trees):
    for page in extract_main_text(
        read_corpus_table(spark, data_dir("sf0.1"), "pages"), trees
    ).collect():
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        assert page.text == "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )


def test_handles_edge_case_rows(spark, trees):
    blocks = [TITLE, *(generate_text(seed, 60) + "." for seed in range(4000))]
    long_page = "<article><h1>Tea &amp; time</h1><p>" + "<p>".join(blocks[1:])
    article = "\n\n".join([TITLE, FIRST, SECOND, THIRD])
    nested_page = "<div>" * 20_000 + LAYOUTS["semantic"]
    cases = [
        (None, ""),
        ("", ""),
        ("<", ""),
        (f"<nav><ul>{LINKS_HTML}</ul></nav>", ""),
        (long_page, "\n\n".join(blocks)),
    ]
    cases += [(LAYOUTS["named"], article)] * 2 + [(nested_page, article)]
    pages_df = add_conflicting_columns(
        create_small_dataframe(
            spark, [(None, None, page) for page, _ in cases], SCHEMAS["pages"]
        ),
        "text",
    )
    extracted_df = extract_main_text(pages_df, trees)
    assert [text.strip("<") for (text,) in extracted_df.select("text").collect()] == [
        text for _, text in cases
    ]
    assert_conflicting_columns_preserved(extracted_df)
    empty_df = pages_df.limit(0)
    assert (
        rows(
            extract_main_text(
                empty_df, fit_extractor(bootstrap_training_pages(empty_df, composed=20))
            )
        )
        == []
    )
