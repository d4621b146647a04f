"""Secret rules and the character network. Every credential here is made up for the test."""

import hashlib
import random
import re
import string
from pydoc_data.topics import topics

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seqlytics.llm import char_cnn
from seqlytics.llm.queries import secret_spans
from seqlytics.llm.secret_examples import FINDINGS_SCHEMA, bootstrap_training_findings
from seqlytics.llm.secret_patterns import RULE_PATTERNS, search
from seqlytics.llm.secret_scan import find_secrets, fit_secret_model, redact_secrets
from seqlytics.operators.bounded import create_small_dataframe
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import data_dir, rows, query_to_pandas

TEXT_FRAGMENTS = [
    "toKen",
    "api_key",
    "ſecret",
    "=",
    ":",
    " ",
    '"',
    "AKIA",
    "ABCDEF1",
    "0123456789abcdef",
    "x",
    "😀",
    "\n",
]


def reference_rule_spans(
    text: str, whole_matches: bool = False
) -> list[tuple[int, int, int, str]]:
    assignment_pattern = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    return sorted(
        (match.start(0 if whole_matches else group), rank, match.end(group), kind)
        for rank, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )


def random_string(
    length: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    return "".join(random.Random(length).choices(alphabet, k=length))


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, ((seed, generate_text(seed, 200)) for seed in range(30)))


@pytest.fixture(scope="module")
def model(corpus):
    return fit_secret_model(bootstrap_training_findings(corpus))


@settings(deadline=None, max_examples=400)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_rule_spans_match_reference(text):
    assert search(pa.array([text]), RULE_PATTERNS).get(0, []) == reference_rule_spans(
        text
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = char_cnn.CharCNN(
        *(weights.astype(float) for weights in char_cnn.init_network(rng))
    )
    examples = [("key = ", "aB3dE9fG", " é"), ("", "2020-01", "")]
    labels = np.array([True, False])
    direction = [rng.normal(size=weights.shape) for weights in network]

    def loss(step: float) -> float:
        logits = char_cnn.log_odds(
            char_cnn.CharCNN(*(w + step * d for w, d in zip(network, direction))),
            examples,
        )
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    slope = sum(
        (grad * d).sum()
        for grad, d in zip(char_cnn.gradient(network, examples, labels), direction)
    )
    assert slope == pytest.approx((loss(1e-7) - loss(-1e-7)) / 2e-7, rel=1e-4)


def test_recall_precision_and_calibration_on_held_out_findings(corpus, model):
    held_out = bootstrap_training_findings(corpus, planted=4000, seed=1).collect()
    probs = model.probabilities([row[:3] for row in held_out])
    labels = np.array([row.is_secret for row in held_out])
    assert (probs[labels] >= model.threshold).mean() >= 0.98 and labels[
        probs >= model.threshold
    ].mean() >= 0.93
    assert probs.mean() == pytest.approx(labels.mean(), abs=0.015)


def test_model_redacts_secrets_missed_by_rules_without_false_positives(spark, model):
    secrets = [
        ("use {} to push", f"ghp_{random_string(36)}"),
        ("export DB_PASS={}", random_string(14)),
        ("Bearer {}", random_string(44)),
    ]
    secrets += [("open mysql://admin:{}@db.example.org/shop now", random_string(12))]
    benign = [
        "paid with 4041894974608795 today",
        "request 123e4567-e89b-42d3-a456-426614174000 failed",
    ]
    benign += [
        "call createDefaultStreamHandler first",
        "version: 10.2.3456",
        "see /usr/share/data/table_2020.html",
    ]
    benign += [
        "cls = type(obj)",
        "part = a[i:j]",
        "Hint: spelling",
        "color: #1a2B3c",
        "Model: RTX4090Ti",
    ]
    texts = [template.format(value) for template, value in secrets] + benign
    redacted = rows(
        redact_secrets(documents(spark, enumerate(texts)), model, mark="{}"),
        "doc_id",
        "text",
    )
    assert [text for _, text in redacted] == [
        template for template, _ in secrets
    ] + benign


def test_detects_key_formats_not_seen_in_training(spark, model):
    upper_alnum = string.ascii_uppercase + string.digits
    hex_digits = "0123456789abcdef"
    keys = [
        f"dop_v1_{random_string(30, hex_digits)}",
        f"shpat_{random_string(31)}",
        f"sq0atp-{random_string(22)}",
    ]
    keys += [
        f"{random_string(9, string.digits)}:AA{random_string(33)}",
        f"NRAK-{random_string(27, upper_alnum)}",
        f"lin_api_{random_string(40)}",
    ]
    scanned_df = find_secrets(
        documents(spark, enumerate(f"then use {key} for that" for key in keys)), model
    )
    assert scanned_df.where("size(secrets) > 0").count() >= len(keys) - 1


def test_model_has_few_false_positives_on_python_docs(spark, model):
    scanned_df = find_secrets(documents(spark, enumerate(topics.values())), model)
    assert (
        scanned_df.where("exists(secrets, secret -> secret.kind = 'model')").count()
        <= 1
    )


def test_training_finding_at_end_of_long_text_is_not_truncated(spark):
    value = random_string(1500)
    text = f"size: {random_string(7)} {generate_text(1, 50_000)} token={value}"
    findings_df = bootstrap_training_findings(documents(spark, [(1, text)]), planted=0)
    assert rows(findings_df, "is_secret", "value") == [
        (False, random_string(7)),
        (True, value),
    ]


def test_chunked_convolution_matches_unchunked(monkeypatch):
    network = char_cnn.init_network(np.random.default_rng(1))
    examples = [("key = ", random_string(length), " é") for length in (0, 3, 40, 200)]
    expected = char_cnn.log_odds(network, examples)
    monkeypatch.setattr(char_cnn, "_CHARACTERS_AT_ONCE", 7)
    np.testing.assert_allclose(
        char_cnn.log_odds(network, examples), expected, atol=1e-5
    )


def test_handles_edge_case_rows(spark, model):
    long_text = generate_text(1, 300_000) + " 😀 "
    digest = random_string(40, "0123456789abcdef")
    input_rows = [(None, "x"), (1, None), (2, ""), (3, digest), (3, digest)]
    input_rows += [(4, f'{long_text}token = "{digest}"'), (5, "a" * 99_999)]
    df = add_conflicting_columns(documents(spark, input_rows), "secrets")
    scanned_df = find_secrets(df, model)
    overlapping_spans = [
        (kind, len(long_text) + 9, len(long_text) + 49) for kind in ("assign", "hex")
    ]
    spans = [[secret[:3] for secret in row.secrets] for row in scanned_df.collect()]
    assert spans == [
        [],
        [],
        [],
        [("hex", 0, 40)],
        [("hex", 0, 40)],
        overlapping_spans,
        [("hex", 0, 99_999)],
    ]
    assert_conflicting_columns_preserved(scanned_df)
    redacted = [row.text for row in redact_secrets(df, model, mark="_").collect()]
    assert redacted == ["x", None, "", "_", "_", f'{long_text}token = "_"', "_"]
    assert find_secrets(df.limit(0), model).collect() == []


def test_fit_rejects_single_class_findings(spark):
    with pytest.raises(ValueError, match="both"):
        fit_secret_model(
            create_small_dataframe(
                spark,
                [(None, "abc", None, True), ("", "abc", "", None)],
                FINDINGS_SCHEMA,
            )
        )


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    digest = random_string(32, "0123456789abcdef")
    key = f"AKIA{random_string(12, string.ascii_uppercase)}"
    cases = [
        ("😀 my_Password = 'hunter2hunter2'", (1, 0, 0), "assign:5:31"),
        (f"token={digest}", (1, 0, 1), "assign:0:38,hex:6:38"),
        (f"{key}TOKEN=abcdefgh", (1, 1, 0), "access:0:21,assign:16:30"),
        ("token=short", (0, 0, 0), ""),
        (None, (0, 0, 0), ""),
    ]
    documents(spark, enumerate(text for text, *_ in cases)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert rows(secret_spans(spark, str(tmp_path))) == [
        (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
        for doc_id, (_, counts, serialized_spans) in enumerate(cases)
    ]


def test_query_counts_and_digests_match_reference(spark):
    expected = []
    for doc_id, text in query_to_pandas(
        "SELECT doc_id, text FROM documents", data_dir("sf0.01")
    ).itertuples(index=False):
        spans = reference_rule_spans(text, whole_matches=True)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, end, kind in spans
        )
        counts = (serialized_spans.count(rule.kind) for rule in RULE_PATTERNS)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert rows(secret_spans(spark, data_dir("sf0.01"))) == sorted(expected)
