"""Every stage of the corpus pipeline takes effect. The insults and the password are made up for the test."""

import random

import pytest

import corpus_pipeline
from seqlytics.llm.tables import SCHEMAS
from seqlytics.operators.bounded import create_small_dataframe
from seqlytics.sources.workspace import materialize
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import rows

TOXIC_DOC_IDS = range(40)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng, texts = random.Random(0), {
        doc_id: generate_text(doc_id, 100) for doc_id in range(300)
    }
    for doc_id in TOXIC_DOC_IDS:
        words = texts[doc_id].split() + rng.choices(("zorkface", "quibnut"), k=4)
        texts[doc_id] = " ".join(rng.sample(words, len(words)))
    texts |= {
        300: texts[100],
        301: texts[101] + " more",
        302: f"{generate_text(302, 99)} password=hunter2hunter2",
    }
    texts |= {303: None, 304: ""}
    data = [
        (doc_id, text, "a" if doc_id % 3 else "b") for doc_id, text in texts.items()
    ]
    data[302] = (302, texts[302], "b")
    path = tmp_path_factory.mktemp("corpus")
    documents(spark, data).write.parquet(f"{path}/documents.parquet")
    labels = [(doc_id, 1, int(doc_id in TOXIC_DOC_IDS)) for doc_id in range(300)]
    create_small_dataframe(spark, labels, SCHEMAS["labels"]).write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, folder, tmp_path):
    tokens_df = corpus_pipeline.run(spark, folder, str(tmp_path))
    non_toxic, deduplicated, redacted, mixed, _ = (
        spark.read.parquet(f"{tmp_path}/{name}").toPandas()
        for name, _ in corpus_pipeline.STAGES
    )
    assert sorted(non_toxic["doc_id"]) == list(range(40, 305))
    assert (
        sorted(deduplicated["doc_id"])
        == sorted(redacted["doc_id"])
        == [*range(40, 300), 302, 303]
    )
    assert (
        list(mixed.columns) == list(non_toxic.columns) == documents(spark, []).columns
    )

    changed = redacted[~redacted["text"].isin(deduplicated["text"])]
    expected = f"{generate_text(302, 99)} password=<SECRET>"
    assert changed[["text", "n_chars"]].to_numpy().tolist() == [
        [expected, len(expected)]
    ]

    words_by_source = mixed["text"].str.split().str.len().groupby(mixed["source"]).sum()
    assert words_by_source.tolist() == pytest.approx(
        [26_100 / 3, 26_100 * 2 / 3], abs=100
    ) and expected in set(mixed["text"])
    assert rows(tokens_df, "doc_id", "lossless") == [
        (doc_id, True) for doc_id in sorted(mixed["doc_id"])
    ]


@pytest.mark.parametrize("is_empty", [False, True])
def test_all_stages_handle_edge_case_rows_and_empty_input(spark, folder, is_empty):
    edge_cases = [
        (None, None),
        (None, "x"),
        (501, ""),
        (502, generate_text(1, 200_000)),
        (503, "twice"),
        (503, "twice"),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, [] if is_empty else edge_cases),
        "toxicity",
        "kept",
        "secrets",
        "n_tokens",
    )
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes, docs_df = docs_df.dtypes, materialize(
            stage(spark, docs_df, folder)
        )
        assert name == "tokens" or docs_df.dtypes == input_dtypes
    assert rows(docs_df, "doc_id") == (
        [] if is_empty else [(None,), (None,), (501,), (502,), (503,)]
    )
    if not is_empty:
        assert_conflicting_columns_preserved(docs_df)
        token_counts = sorted(
            n_tokens
            for n_tokens, lossless in docs_df.select("n_tokens", "lossless").collect()
            if lossless
        )
        assert (
            len(token_counts) == 5
            and token_counts[:3] == [0, 0, 1]
            and token_counts[-1] >= 200_000
        )
