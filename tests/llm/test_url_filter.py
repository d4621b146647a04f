"""Tests for URL rule matching (handwritten cases and reference SQL) and Bayesian shrinkage of host reputations."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from seqlytics.llm.queries import URL_RULES, url_verdicts
from seqlytics.llm.tables import SCHEMAS
from seqlytics.llm.url_filter import (
    beta_lower_bound,
    classify_urls,
    propagate_verdicts_to_pages,
    create_rule_table,
    create_suffix_table,
    with_domain_hierarchy,
)
from seqlytics.operators.bounded import create_small_dataframe
from seqlytics.plans.statements import load_statement
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows, data_dir, rows

OUTCOMES_SCHEMA = "url string, bad boolean"


def test_rule_matching_handles_edge_case_urls(spark):
    long_path = "/de/" + "x" * 500_000
    cases = [
        (
            "https://WWW.Example.NET/en/a?b=/c#d",
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("https://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("https://example.net?x=/", "example.net", "", None, "allow"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("a?b://Ä.org/fr/\nx://y", "Ä.org", "/fr/\nx://y", "org/fr/", "allow"),
        (
            f"http://a.example.com{long_path}",
            "a.example.com",
            long_path,
            "example.com/de/",
            "block",
        ),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    pages_df = add_conflicting_columns(
        create_small_dataframe(spark, [case[:1] for case in cases], "url string"),
        "host",
        "rules",
        "verdict",
    )
    rules_df = create_rule_table(spark, URL_RULES)
    empty_outcomes_df = create_small_dataframe(spark, [], OUTCOMES_SCHEMA)
    classified_df = classify_urls(pages_df, rules_df, empty_outcomes_df)
    assert_rows(classified_df.select("url", "host", "path", "rule", "verdict"), cases)
    assert_conflicting_columns_preserved(classified_df)
    assert (
        classify_urls(
            pages_df.limit(0), create_rule_table(spark, {}), empty_outcomes_df
        ).collect()
        == []
    )


def test_host_bad_rate_shrinks_toward_domain_rate(spark):
    host_counts = {
        f"{host}.good{domain}.co.uk": (40, 3 + host)
        for domain in range(4)
        for host in range(3)
    }
    host_counts |= {f"{host}.farm.co.uk": (40, 35 + host) for host in range(3)} | {
        "unlucky.good0.co.uk": (2, 2)
    }
    outcomes = [
        (f"http://{host}/", page < num_bad)
        for host, (num_pages, num_bad) in host_counts.items()
        for page in range(num_pages)
    ]
    outcomes += [(None, True), ("http://0.good0.co.uk/", None)] * 99
    expected_verdicts = {
        "http://0.farm.co.uk/": "block",
        "http://user@unseen.FARM.co.uk.:8080/": "block",
        "http://1.farm.co.uk/about/": "allow",
        "http://0.good0.co.uk/": "allow",
        "http://unlucky.good0.co.uk/": "allow",
        "http://unseen.co.uk/": "allow",
        "http://10.0.0.1/": "allow",
    }
    pages_df = create_small_dataframe(
        spark, [(url,) for url in expected_verdicts], "url string"
    )
    rules_df = create_rule_table(spark, {"farm.co.uk/about/": "allow"})
    classified_df = classify_urls(
        pages_df, rules_df, create_small_dataframe(spark, outcomes, OUTCOMES_SCHEMA)
    )
    actual = classified_df.toPandas().set_index("url")
    assert (
        actual["verdict"].to_dict() == expected_verdicts
        and (actual["bad_rate_bound"] < actual["bad_rate"]).all()
    )
    assert (
        actual["bad_rate"]["http://0.good0.co.uk/"]
        < actual["bad_rate"]["http://unlucky.good0.co.uk/"]
        < 0.5
    )


def test_lower_bound_matches_beta_quantile(spark):
    shape_params = [
        (1e-6, 10.0),
        (0.5, 20.0),
        (1.0, 1.0),
        (2.0, 8.0),
        (9.0, 0.1),
        (9.0, 1.0),
        (30.0, 10.0),
        (3e6, 9e6),
    ]
    df = create_small_dataframe(spark, shape_params, "alpha double, beta double")
    for alpha, beta, bound in df.select(
        "*", beta_lower_bound(F.col("alpha"), F.col("beta"), 0.95)
    ).collect():
        samples = np.random.default_rng(0).beta(alpha, beta, 1_000_000)
        assert (samples < bound).mean() == pytest.approx(
            0.05, abs=0.001
        ) or bound == np.quantile(samples, 0.05) == 0


def test_suffix_rules_with_wildcards_and_exceptions(spark):
    expected = [
        ("a.b.github.io", "github.io", "b.github.io"),
        ("github.io", "github.io", "github.io"),
        ("a.b.io", "io", "b.io"),
        ("a.shop.co.ck", "co.ck", "shop.co.ck"),
        ("a.www.ck", "ck", "www.ck"),
        ("me@x.com.pl.:80", "com.pl", "x.com.pl"),
        ("10.0.0.1", "", "10.0.0.1"),
    ]
    hosts_df = create_small_dataframe(
        spark, [row[:1] for row in expected], "host string"
    )
    rules_df = create_suffix_table(
        spark, ["// a comment", "", "io", "github.io", "*.ck", "!www.ck", "com.pl"]
    )
    assert_rows(
        with_domain_hierarchy(hosts_df, rules_df).select("host", "suffix", "domain"),
        expected,
    )


def test_posteriors_use_three_level_hierarchy_and_blocking_is_relative_to_global_rate(
    spark, monkeypatch
):
    monkeypatch.setattr(
        "seqlytics.llm.url_filter._prior_strength", lambda children, parent: 10.0
    )
    host_counts = {
        "a.x.com": (400, 8),
        "b.x.com": (5, 1),
        "a.y.com": (100, 30),
        "a.z.org": (495, 11),
    }
    outcomes = [
        (f"http://{host}/", page < num_bad)
        for host, (num_pages, num_bad) in host_counts.items()
        for page in range(num_pages)
    ]

    def posterior_mean(host: str) -> float:
        rate = 50.5 / 1001
        for depth in (1, 2, 3):
            group_counts = [
                counts
                for name, counts in host_counts.items()
                if name.split(".")[-depth:] == host.split(".")[-depth:]
            ]
            rate = (sum(num_bad for _, num_bad in group_counts) + 10 * rate) / (
                sum(num_pages for num_pages, _ in group_counts) + 10
            )
        return rate

    hosts = [*host_counts, "new.x.com", "a.new.org", "a.b.net"]
    pages_df = create_small_dataframe(
        spark, [(f"http://{host}/",) for host in hosts], "url string"
    )
    classified_df = classify_urls(
        pages_df,
        create_rule_table(spark, {}),
        create_small_dataframe(spark, outcomes, OUTCOMES_SCHEMA),
    )
    expected = [
        (host, posterior_mean(host), "block" if host == "a.y.com" else "allow")
        for host in hosts
    ]
    assert_rows(classified_df.select("host", "bad_rate", "verdict"), expected)


def test_propagates_document_verdicts_to_pages(spark):
    flagged_text = generate_text(1, 40)
    other_text = generate_text(2, 40)
    page_rows = [
        (1, "a", f"<nav>Home</nav><p>{flagged_text} <b>R&amp;D</b></p>"),
        (2, "b", f"<p>{other_text}"),
        (3, "c", None),
    ]
    docs_df = documents(
        spark, [(7, f"Title\n{flagged_text} R&D"), (8, other_text), (9, None)]
    )
    verdicts_df = create_small_dataframe(
        spark, [(7, True), (9, True)], "doc_id bigint, bad boolean"
    )
    assert rows(
        propagate_verdicts_to_pages(
            create_small_dataframe(spark, page_rows, SCHEMAS["pages"]),
            docs_df,
            verdicts_df,
        )
    ) == [("a", True)]


def test_query_matches_reference_sql_without_python_udfs_or_nested_loop_joins(
    spark, capsys
):
    classified_df = url_verdicts(spark, data_dir("sf0.01"))
    rule_matches_df = classified_df.select(
        "page_id",
        "host",
        "path",
        "rule",
        F.expr("if(rule IS NULL, NULL, verdict) AS verdict"),
    )
    assert_matches_sql(
        rule_matches_df, load_statement("url_rule_matches"), data_dir("sf0.01")
    )
    classified_df.explain()
    assert not re.search("Python|Pandas|Arrow|RDD|NestedLoop", capsys.readouterr().out)
