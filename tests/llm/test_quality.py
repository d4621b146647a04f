"""Tests for quality metrics against a pure Python reference, and for rule ordering and short-circuiting."""

import re
import time
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from seqlytics.llm.quality import (
    DEFAULT_RULES,
    TextMetrics,
    QualityRule,
    apply_rules,
    find_first_rejections,
    order_rules,
)
from seqlytics.llm.queries import quality_verdicts
from seqlytics.llm.texts import WORD_PATTERN
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    make_texts,
    add_conflicting_columns,
)
from tests.support import data_dir, rows, query_to_pandas

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
TEXT_FRAGMENTS = ["a ", "a a a a ", "b\n", "é#", "\n", "\r", "\xa0"]


def counts_by_hand(text: str) -> tuple[int, ...]:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1))
def test_metrics_match_reference_implementation(strings):
    metrics = TextMetrics(make_texts(*strings))
    assert list(zip(*(metrics[name].tolist() for name in COUNT_COLUMNS))) == list(
        map(counts_by_hand, strings)
    )


def test_each_rule_rejects_matching_low_quality_text():
    words = generate_text(1, 60).split()
    text_by_rule = {
        None: " ".join(words),
        "too_short": " ".join(words[:19]),
        "repeated_passages": " ".join(words + words[:12]),
        "repeated_lines": " ".join(words) + "\nmore" * 7,
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "many_symbols": " | ".join(words),
        "few_letters": " ".join(map(str, range(1000, 1060))),
        "shouting": " ".join(words).upper(),
        "split_words": " ".join("".join(words)[:90]),
    }
    assert find_first_rejections(
        TextMetrics(make_texts(*text_by_rule.values())), DEFAULT_RULES
    ).to_pylist() == list(text_by_rule)


def test_rules_short_circuit_after_first_rejection():
    calls = []

    def spy(metrics):
        calls.append(metrics.texts.strings.to_pylist())
        return metrics["n_words"] >= 0

    rules = [
        QualityRule("one_word", lambda text: text["n_words"] == 1),
        QualityRule("rest", spy),
        QualityRule("never_reached", spy),
    ]
    assert find_first_rejections(
        TextMetrics(make_texts("a", "b c", "")), rules
    ).to_pylist() == ["one_word", "rest", "rest"]
    assert calls == [["b c", ""]]


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark):
    def with_cpu_cost(seconds: float, predicate):
        def slow_predicate(metrics):
            start_time = time.thread_time()
            while time.thread_time() - start_time < seconds:
                pass
            return predicate(metrics["n_words"])

        return slow_predicate

    rules = [
        QualityRule("idle", with_cpu_cost(0.3, lambda n_words: n_words < 0)),
        QualityRule("dear", with_cpu_cost(0.3, lambda n_words: n_words > 30)),
        QualityRule("covered", with_cpu_cost(0.05, lambda n_words: n_words <= 15)),
        QualityRule("cheap", with_cpu_cost(0.05, lambda n_words: n_words <= 30)),
    ]
    ordered_rules = order_rules(
        documents(spark, ((size, generate_text(size, size)) for size in range(1, 101))),
        rules,
    )
    assert [rule.name for rule in ordered_rules] == ["cheap", "dear", "covered", "idle"]


def test_handles_edge_case_rows(spark):
    clean_text = generate_text(1, 50)
    long_text = generate_text(2, 300_000)
    data = [
        (None, clean_text),
        (1, None),
        (2, ""),
        (3, clean_text),
        (3, clean_text),
        (4, f"{long_text} {long_text[-200:]}"),
    ]
    df = add_conflicting_columns(documents(spark, data), "kept", "n_words")
    result_df = apply_rules(df, order_rules(df), report=COUNT_COLUMNS)
    expected = [
        (doc_id, bool(text), *counts_by_hand(text or "")) for doc_id, text in data
    ]
    assert rows(result_df, "doc_id", "kept", *COUNT_COLUMNS) == expected
    assert_conflicting_columns_preserved(result_df)
    assert apply_rules(df.limit(0), order_rules(df.limit(0))).collect() == []


def test_rules_agree_with_quality_labels(spark):
    labeled_pdf = query_to_pandas(
        "SELECT doc_id, text, quality FROM documents JOIN labels USING (doc_id)",
        data_dir("sf0.01"),
    )
    result_pdf = labeled_pdf.merge(
        quality_verdicts(spark, data_dir("sf0.01")).toPandas()
    )
    assert list(result_pdf[list(COUNT_COLUMNS)].itertuples(index=False)) == list(
        map(counts_by_hand, result_pdf["text"])
    )
    assert (
        result_pdf["kept"] == (result_pdf["quality"] == 1) & ~result_pdf["base_failed"]
    ).mean() >= 0.99
