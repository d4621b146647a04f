"""Main text extraction for web pages: boosted trees score each DOM node, then tree decoding makes labels consistent."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqlytics.llm import boosting
from seqlytics.llm.dom import TAG_GROUP_IDS, DomForest
from seqlytics.llm.dom_features import ForestArrays, node_features
from seqlytics.llm.frames import bounded_sample, stored
from seqlytics.llm.page_layouts import generate_synthetic_pages
from seqlytics.llm.texts import (
    TextBatch,
    mix64,
    map_text_batches,
    slice_text_batches,
    sanitize_text,
)
from seqlytics.operators.parallelism import shuffle_partition_count
from seqlytics.sources.workspace import release_materialized

BLOCK_SEPARATOR = "\n\n"

_SYNTHETIC_BATCH_SIZE = 200
_WORDS_PER_RUN = 200
_PLAIN_GROUPS = frozenset(
    TAG_GROUP_IDS[name] for name in ("paragraph", "headline", "heading")
)


def _extract_plain_articles(pages: TextBatch) -> pa.Array:
    """Return each page's ``article`` text, or null unless there is exactly one and it contains only plain blocks."""
    forest = DomForest(pages.strings.to_pylist())
    texts = []
    for root in forest.roots:
        articles = [
            node
            for node in range(root, forest.end[root])
            if forest.group[node] == TAG_GROUP_IDS["article"]
        ]
        subtree = (
            range(articles[0] + 1, forest.end[articles[0]])
            if len(articles) == 1
            else ()
        )
        is_plain = subtree and all(
            forest.group[node] in _PLAIN_GROUPS and not forest.hints[node]
            for node in subtree
        )
        texts.append(
            BLOCK_SEPARATOR.join(filter(None, (forest.text[node] for node in subtree)))
            if is_plain
            else None
        )
    return pa.array(texts, pa.string())


def bootstrap_training_pages(
    pages: DataFrame,
    *,
    id_col: str = "page_id",
    html: str = "html",
    sample_size: int = 200,
    sample_words: int = 40_000,
    composed: int = 9600,
    seed: int = 0,
) -> DataFrame:
    """Build labelled training pages for ``fit_extractor`` without manual annotation.

    Samples up to ``sample_size`` pages and automatically labels those with unambiguous markup. Up to
    ``sample_words`` words, sampled uniformly from those articles in contiguous runs, are also used to generate
    ``composed`` synthetic pages, so that the model generalizes to pages without such markup.
    """
    keyed_df = pages.select(
        F.col(id_col).alias("key"), sanitize_text(html).alias("html")
    )
    article = map_text_batches("html", _extract_plain_articles, "string").alias(
        "main_text"
    )
    plain_df = stored(
        bounded_sample(keyed_df, "key", sample_size)
        .select("html", article)
        .filter("main_text IS NOT NULL")
    )
    words_df = plain_df.select(
        F.xxhash64("html").alias("page"), F.posexplode(F.split("main_text", r"\s+"))
    )
    sampled_df = words_df.orderBy(
        F.xxhash64("page", F.expr(f"pos DIV {_WORDS_PER_RUN}")), "pos"
    ).limit(sample_words)
    words = [row.col for row in sampled_df.collect()]

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for offset in (
            offset for batch in batches for offset in batch["id"].to_pylist()
        ):
            layouts = generate_synthetic_pages(
                words,
                _SYNTHETIC_BATCH_SIZE,
                seed * composed + offset // _SYNTHETIC_BATCH_SIZE,
            )
            yield pa.record_batch(
                list(zip(*layouts[: composed - offset])), ["html", "main_text"]
            )

    offsets_df = pages.sparkSession.range(0, composed, _SYNTHETIC_BATCH_SIZE)
    return plain_df.union(
        stored(offsets_df.mapInArrow(generate_batches, "html string, main_text string"))
    )


def _label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the features, label and sampling key of each node with text. A node is positive if it has any main text."""
    for pages in slice_text_batches(batches, "html"):
        forest = DomForest(pages["html"].to_pylist())
        arrays = ForestArrays(forest)
        main_blocks = [
            set(text.split(BLOCK_SEPARATOR)) - {""}
            for text in pages["main_text"].to_pylist()
        ]
        is_main = np.array(
            [text in main_blocks[page] for text, page in zip(forest.text, arrays.page)]
        )
        sample_keys = mix64(
            (pages["key"].to_numpy()[arrays.page] + arrays.nodes - arrays.root).view(
                np.uint64
            )
        )
        # Downsample link-only nodes: they make up a third of all nodes but carry little training signal.
        sample_keys = sample_keys * np.where(arrays.link_density > 0.8, 8.0, 1.0)
        packed_features = [row.tobytes() for row in node_features(forest)]
        columns = {
            "features": packed_features,
            "is_main": arrays.below(is_main) > 0,
            "draw": sample_keys,
        }
        yield pa.record_batch(columns).filter(arrays.chars > 0)


def fit_extractor(
    labelled_df: DataFrame, *, max_pages: int = 10_000, max_nodes: int = 150_000
) -> list[boosting.Tree]:
    """Train the extractor on pages with ``html`` and ``main_text`` (text blocks separated by blank lines).

    Uses at most ``max_nodes`` nodes from at most ``max_pages`` distinct pages. Pages with a null main text are
    ignored, and pages with an empty main text are treated as all boilerplate.
    """
    valid_df = labelled_df.filter("main_text IS NOT NULL").select(
        sanitize_text("html").alias("html"), "main_text"
    )
    pages = bounded_sample(
        valid_df.withColumn("key", F.xxhash64("html", "main_text")), "key", max_pages
    )
    repartitioned_df = pages.repartition(
        shuffle_partition_count(pages.sparkSession), "key"
    )
    nodes_df = stored(
        repartitioned_df.mapInArrow(
            _label_nodes, "features binary, is_main boolean, draw double"
        )
    )
    sample_threshold = (
        nodes_df.select("draw")
        .orderBy("draw")
        .limit(max_nodes)
        .agg(F.max("draw"))
        .first()[0]
    )
    sample = (
        nodes_df.filter(F.col("draw") <= sample_threshold).toArrow().sort_by("draw")
    )
    release_materialized(nodes_df)
    if not len(sample):
        raise ValueError("no labelled page has any text")
    features = np.frombuffer(
        b"".join(sample["features"].to_numpy()), np.float32
    ).reshape(len(sample), -1)
    return boosting.fit_trees(features, sample["is_main"].to_numpy())


def decode_tree(
    parents: list[int], log_odds: list[float], has_text: list[bool]
) -> list[bool]:
    """Return the most likely node selection that is consistent between ancestors and descendants.

    A selected node contains main text, so its parent must also be selected. Unless it has text of its own, at
    least one of its children must be selected too. Nodes are in document order and a root is its own parent.
    """
    scores = list(log_odds)
    best_child = [None] * len(parents)
    for node in reversed(range(len(parents))):
        if not has_text[node]:
            scores[node] += (
                -np.inf
                if best_child[node] is None
                else min(scores[best_child[node]], 0)
            )
        parent = parents[node]
        if parent != node:
            scores[parent] += max(scores[node], 0)
            if best_child[parent] is None or scores[node] >= scores[best_child[parent]]:
                best_child[parent] = node

    selected = [False] * len(parents)
    for node, parent in enumerate(parents):
        is_required = best_child[parent] == node and not has_text[parent]
        selected[node] = (
            scores[node] > 0
            if parent == node
            else selected[parent] and (scores[node] > 0 or is_required)
        )
    return selected


def predict_main_texts(pages: list[str], trees: list[boosting.Tree]) -> list[str]:
    forest = DomForest(pages)
    log_odds = boosting.log_odds(trees, node_features(forest))
    selected = decode_tree(
        forest.parent, log_odds.tolist(), [bool(text) for text in forest.text]
    )
    return [
        BLOCK_SEPARATOR.join(
            forest.text[node]
            for node in range(start, end)
            if selected[node] and forest.text[node]
        )
        for start, end in pairwise([*forest.roots, len(selected)])
    ]


def extract_main_text(
    pages: DataFrame, trees: list[boosting.Tree], *, html: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the article extracted from the full HTML, excluding boilerplate and user comments.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined
    with blank lines in document order. Scripts, styles, form controls and hidden elements are always excluded. Null
    or empty HTML and pages without an article produce an empty string; malformed markup is parsed best-effort. Rows
    are processed independently, so duplicate rows and null ids are preserved, and empty input gives empty output.
    Other columns pass through, except that an existing ``text`` column is overwritten.
    """

    def extract_batch(batch: TextBatch) -> pa.Array:
        return pa.array(
            predict_main_texts(batch.strings.to_pylist(), trees), pa.string()
        )

    return pages.withColumn("text", map_text_batches(html, extract_batch, "string"))
