"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.llm.tables import SCHEMAS
from seqlytics.llm.texts import TextBatch
from seqlytics.operators.bounded import create_small_dataframe

# Column names that the operators use for intermediate results.
INTERNAL_COLUMN_NAMES = "bucket class_id copies count digest fraction id item key row size source_size target weight".split()

_WORDS = list(map("".join, product("bdfgklmnprst", "aeiou", ("n", "ra", "lö", "sti"))))


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(random.Random(seed).choices(_WORDS, k=num_words))


def make_texts(*strings: str) -> TextBatch:
    return TextBatch(pa.array(strings, pa.string()))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (id, text) or (id, text, source) tuples. The source defaults to null."""
    full_rows = [
        (doc_id, text, None, *(source or [None]), len(text or "") or None)
        for doc_id, text, *source in rows
    ]
    return create_small_dataframe(spark, full_rows, SCHEMAS["documents"])


def add_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.withColumns(
        {name: F.lit("extra") for name in (*INTERNAL_COLUMN_NAMES, *extra_cols)}
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    assert df.select(*INTERNAL_COLUMN_NAMES).distinct().collect() == [
        ("extra",) * len(INTERNAL_COLUMN_NAMES)
    ]


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
