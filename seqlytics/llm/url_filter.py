"""Filter pages by URL, applying explicit rules first and falling back to host reputation.

Only built-in DataFrame functions are used, so no Python runs on the executors.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.arrays import array_sum
from seqlytics.functions.parsing import once
from seqlytics.llm.frames import (
    no_broadcast,
    aggregate_per_key,
    temp_column_name,
    stored,
)
from seqlytics.sources.workspace import release_materialized

# Common two-label public suffixes, used when the Public Suffix List is not provided.
COMPOUND_SUFFIXES = (
    "ac.uk co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.hk com.mx com.sg com.tr com.tw "
    "gov.uk org.uk"
).split()

# Minimum, default and maximum prior strength, as page pseudo-counts. The default applies if it cannot be estimated.
LEAST_STRENGTH = 2.0
USUAL_STRENGTH = 10.0
MOST_STRENGTH = 200.0

_GRID_STEPS = 60
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
_HIERARCHY_LEVELS = ("everything", "suffix", "domain", "site")


def extract_host(url: str) -> Column:
    """Extract the ASCII-lowercased text from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: str) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, 2)


def create_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Create a (``rule``, ``verdict``) DataFrame from a small mapping such as ``{"example.org/private/": "block"}``."""
    rule_map = F.create_map(
        *(F.lit(text) for entry in verdicts.items() for text in entry)
    ).cast("map<string, string>")
    return spark.range(0, 1, numPartitions=1).select(
        F.explode(rule_map).alias("rule", "verdict")
    )


def create_suffix_table(
    spark: SparkSession, rules: Sequence[str] = COMPOUND_SUFFIXES
) -> DataFrame:
    """Create a small DataFrame of suffix rules. Loading the Public Suffix List with ``spark.read.text`` also works."""
    return spark.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(list(rules)).cast("array<string>")).alias("value")
    )


def _domain_suffixes(domain: str) -> Column:
    """Return an array of a domain name and all its parent domains."""
    labels = F.split(domain, r"\.")
    return F.transform(
        labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), ".")
    )


def with_domain_hierarchy(hosts: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Add ``site`` (without user info, port or trailing dot), ``domain`` and ``suffix`` for each distinct ``host``.

    The first column of ``suffixes`` holds rules such as ``co.uk``, the single-label wildcard ``*.ck``, and the
    exception ``!www.ck``. Exceptions take precedence, then the longest rule; if none matches, the suffix is the last
    label. An IP address is its own domain.
    """
    rule = F.lower(F.trim(suffixes.columns[0]))
    parsed_rules = suffixes.filter((rule != "") & ~rule.startswith("//")).select(
        F.regexp_replace(rule, r"\A(!|\*\.)", "").alias("ending"),
        rule.startswith("!").alias("is_exception"),
        (F.size(F.split(rule, r"\.")) - rule.startswith("!").cast("int")).alias(
            "labels"
        ),
    )
    sites = hosts.withColumn(
        "site", F.regexp_replace("host", r"(?s)\A.*@|\.?(:\d*)?\z", "")
    )
    site = F.col("site")
    matches = sites.select(
        "site", F.explode(_domain_suffixes("site")).alias("ending")
    ).join(parsed_rules, "ending")
    best_matches = matches.groupBy("site").agg(
        F.max(F.struct("is_exception", "labels"))["labels"].alias("labels")
    )
    num_labels = F.coalesce("labels", F.lit(1))
    is_ip_address = site.rlike(r"\A([\d.]+|\[.*\])\z")

    def last_labels(count: Column) -> Column:
        return F.call_function("substring_index", site, F.lit("."), -count)

    levels = {
        "everything": F.lit(""),
        "suffix": F.when(is_ip_address, "").otherwise(last_labels(num_labels)),
        "domain": F.when(is_ip_address, site).otherwise(last_labels(num_labels + 1)),
    }
    return sites.join(best_matches, "site", "left").withColumns(levels).drop("labels")


def _prior_strength(child_counts: DataFrame, parent_col: str) -> float:
    """Estimate the strength of the parent prior, as a page pseudo-count, by the beta-binomial method of moments.

    The more overdispersed sibling groups are relative to binomial noise, the weaker the prior. The intraclass
    correlation of pages within a child group is estimated by ANOVA, pooled over all parents.
    """
    pages = F.col("pages").cast("double")
    bad = F.col("bad").cast("double")
    parent_stats = child_counts.groupBy(parent_col).agg(
        (F.sum(bad * bad / pages) - F.sum(bad) ** 2 / F.sum(pages)).alias("between"),
        (F.count("*") - 1).alias("between_df"),
        F.sum(bad - bad * bad / pages).alias("within"),
        F.sum(pages - 1).alias("within_df"),
        (F.sum(pages) - F.sum(pages * pages) / F.sum(pages)).alias("spread"),
    )
    ms_between = F.try_divide(F.sum("between"), F.sum("between_df"))
    ms_within = F.try_divide(F.sum("within"), F.sum("within_df"))
    effective_size = F.try_divide(F.sum("spread"), F.sum("between_df"))
    icc_df = parent_stats.filter("between_df > 0").agg(
        F.try_divide(
            ms_between - ms_within, ms_between + (effective_size - 1) * ms_within
        )
    )
    correlation = icc_df.first()[0]
    if correlation is None:
        return USUAL_STRENGTH
    return min(MOST_STRENGTH, max(LEAST_STRENGTH, 1 / max(correlation, 1e-9) - 1))


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the ``1 - confidence`` quantile of a beta distribution, accurate to about three digits.

    Spark has no beta function, so the density of the log odds is integrated numerically. The grid is dense at the mode
    and widens exponentially, since a parameter near zero gives a very long tail.
    """
    scale = F.least(F.sqrt(1 / alpha + 1 / beta), F.lit(1.0))
    step = F.asinh(8 + 20 / F.least(alpha, beta) / scale) / _GRID_STEPS

    def offset_from_mode(position: Column) -> Column:
        return scale * F.sinh(position * step)

    def log_mean_exp(p: Column, offset: Column) -> Column:
        decay_weight = F.when(offset > 0, 1 - p).otherwise(p)
        return F.greatest(offset, F.lit(0.0)) + F.log1p(
            F.greatest(decay_weight * F.expm1(-F.abs(offset)), F.lit(1e-16 - 1))
        )

    def cell_mass(position: Column) -> Column:
        offset = offset_from_mode(position)
        return F.cosh(position * step) * F.exp(
            alpha * offset
            - (alpha + beta) * log_mean_exp(alpha / (alpha + beta), offset)
        )

    def count_cells_below_quantile(masses: Column) -> Column:
        def accumulate(acc: Column, mass: Column) -> Column:
            fraction = F.when(
                acc["wanted"] > 0, acc["wanted"] / F.greatest(mass, acc["wanted"])
            ).otherwise(0.0)
            return F.struct(
                (acc["cells"] + fraction).alias("cells"),
                (acc["wanted"] - mass).alias("wanted"),
            )

        initial = F.struct(
            F.lit(0.0).alias("cells"),
            ((1 - confidence) * array_sum(masses)).alias("wanted"),
        )
        return F.aggregate(masses, initial, accumulate)["cells"]

    grid = F.sequence(F.lit(-_GRID_STEPS), F.lit(_GRID_STEPS))
    position = (
        F.transform(F.array(F.transform(grid, cell_mass)), count_cells_below_quantile)[
            0
        ]
        - _GRID_STEPS
        - 0.5
    )
    return 1 / (1 + beta / alpha * F.exp(-offset_from_mode(position)))


def with_host_reputation(
    hosts: DataFrame,
    outcomes: DataFrame,
    *,
    confidence: float = 0.95,
    suffixes: DataFrame | None = None,
) -> DataFrame:
    """Add ``bad_rate`` and ``bad_rate_bound`` for each ``host``, from ``outcomes`` with ``url`` and a boolean ``bad``.

    The model is hierarchical: the overall bad rate is the prior mean for each suffix, a suffix's posterior mean is
    the prior mean for its registered domains, and likewise from a domain to its hosts. A host without labelled pages
    therefore inherits its parent's rate. ``bad_rate`` is the host's posterior mean and ``bad_rate_bound`` its lower
    credible bound at ``confidence``. Also adds ``overall_bad_rate``. Outcomes without a label or a host are ignored.
    """
    suffixes = suffixes or create_suffix_table(hosts.sparkSession)
    labelled = outcomes.select(extract_host("url").alias("host"), "bad").filter(
        "bad IS NOT NULL AND host != ''"
    )
    host_counts = labelled.groupBy("host").agg(
        F.count("*").alias("pages"), F.count_if("bad").alias("bad")
    )
    host_counts = stored(with_domain_hierarchy(host_counts, suffixes))
    sum_exprs = [F.sum(name).alias(name) for name in ("pages", "bad")]
    total_pages, total_bad = host_counts.agg(*sum_exprs).first()

    overall_rate = F.lit(((total_bad or 0) + 0.5) / ((total_pages or 0) + 1))
    scored = with_domain_hierarchy(hosts, suffixes).withColumn("bad_rate", overall_rate)
    for parent, level in pairwise(_HIERARCHY_LEVELS):
        level_counts = stored(
            host_counts.groupBy(level).agg(F.min(parent).alias(parent), *sum_exprs)
        )
        strength = _prior_strength(level_counts, parent)
        alpha = F.coalesce("bad", F.lit(0)) + strength * F.col("bad_rate")
        concentration = F.coalesce("pages", F.lit(0)) + strength
        posterior = {
            "alpha": alpha,
            "beta": concentration - alpha,
            "bad_rate": alpha / concentration,
        }
        scored = (
            scored.join(level_counts.drop(parent), level, "left")
            .withColumns(posterior)
            .drop("pages", "bad")
        )
    release_materialized(host_counts)
    # Most hosts share their posterior with many others, so integrate each distinct (alpha, beta) pair only once.
    scored = stored(
        scored.withColumns(
            {name: F.greatest(name, F.lit(1e-9)) for name in ("alpha", "beta")}
        )
    )
    lower_bound = beta_lower_bound(F.col("alpha"), F.col("beta"), confidence)
    bounds = stored(
        scored.select("alpha", "beta")
        .distinct()
        .withColumn("bad_rate_bound", lower_bound)
    )
    with_bounds = scored.join(bounds, ["alpha", "beta"])
    return with_bounds.select(
        *hosts.columns,
        "bad_rate",
        "bad_rate_bound",
        overall_rate.alias("overall_bad_rate"),
    )


def _match_rules_to_hosts(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the rules for each host and its parent domains, sorted by descending precedence."""
    rule, verdict = F.col("rule"), F.col("verdict")
    valid_rules = rules.filter(rule.isNotNull() & verdict.isin("allow", "block"))
    valid_rules = valid_rules.withColumn("url", F.concat(F.lit("://"), rule))
    entry = F.struct(
        F.length(rule),
        F.length(extract_host("url")),
        verdict,
        rule,
        url_path("url").alias("path"),
    )
    rules_by_domain = stored(
        valid_rules.select(
            extract_host("url").alias("domain"), entry.alias("entry")
        ).distinct()
    )

    matches = hosts.select(
        "host", F.explode(_domain_suffixes("host")).alias("domain")
    ).join(rules_by_domain, "domain")
    return matches.groupBy("host").agg(
        F.sort_array(F.collect_list("entry"), asc=False).alias("rules")
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    outcomes: DataFrame,
    *,
    url: str = "url",
    max_bad_rate: float = 0.5,
    max_relative_rate: float = 2.0,
    confidence: float = 0.95,
    suffixes: DataFrame | None = None,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` (allow or block), ``bad_rate`` and ``bad_rate_bound`` to each row.

    ``rules`` has a ``verdict`` for each ``rule``, a host and path prefix such as ``example.org/private/``. A rule
    matches URLs on its host or any subdomain whose path starts with that prefix. The longest matching rule applies;
    ties go to the longer host, then to block. If none matches, ``rule`` is null and the host is blocked only if its
    ``bad_rate_bound``, computed from ``outcomes`` by ``with_host_reputation``, exceeds ``max_bad_rate`` or
    ``max_relative_rate`` times the overall bad rate. See ``with_domain_hierarchy`` for the format of ``suffixes``.

    A null URL or one without ``://`` has an empty host and path, and gets the reputation of an unknown host.
    Duplicate rows and nulls in other columns are preserved, and empty input gives empty output. The new columns
    overwrite existing columns of the same name.
    """
    hosts = stored(pages.select(extract_host(url).alias("host")).distinct())
    reputation = with_host_reputation(
        hosts, outcomes, confidence=confidence, suffixes=suffixes
    )
    profile_col = temp_column_name()
    profiles = stored(
        reputation.join(_match_rules_to_hosts(hosts, rules), "host", "left")
    ).select(F.struct("*").alias(profile_col))

    profile, path = F.col(profile_col), url_path(url)
    matched_rule = F.get(
        F.filter(profile["rules"], lambda rule: path.startswith(rule["path"])), 0
    )
    threshold = F.least(
        F.lit(max_bad_rate), max_relative_rate * profile["overall_bad_rate"]
    )
    reputation_verdict = F.when(
        profile["bad_rate_bound"] > threshold, "block"
    ).otherwise("allow")
    output_columns = {
        "host": profile["host"],
        "path": path,
        "rule": matched_rule["rule"],
        "verdict": F.coalesce(matched_rule["verdict"], reputation_verdict),
        "bad_rate": profile["bad_rate"],
        "bad_rate_bound": profile["bad_rate_bound"],
    }
    return (
        pages.join(profiles, extract_host(url) == profile["host"], "left")
        .withColumns(output_columns)
        .drop(profile_col)
    )


def _longest_line_hash(lines: Column) -> Column:
    """Hash the longest line's ASCII alphanumerics, which HTML escaping does not affect. Null if fewer than 30."""
    longest = F.array_max(
        F.transform(
            lines, lambda line: F.struct(F.octet_length(line), line.alias("line"))
        )
    )["line"]
    normalized = F.array(F.regexp_replace(longest, r"&#?\w+;|[^A-Za-z0-9]", ""))
    return F.transform(
        normalized, lambda text: F.when(F.length(text) >= 30, F.xxhash64(text))
    )[0]


def propagate_verdicts_to_pages(
    pages: DataFrame, documents: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Propagate verdicts (``doc_id``, ``bad``) from documents (``doc_id``, ``text``) to pages (``url``, ``html``).

    Intended for corpora whose documents no longer have source URLs. The join key is a hash of the longest paragraph,
    and a page is bad if the majority of its labelled documents are. Returns ``url`` and ``bad`` for the pages that
    match at least one labelled document.
    """
    doc_keys = documents.select(
        "doc_id", once(_longest_line_hash(F.split("text", "\n"))).alias("key")
    )
    labelled = doc_keys.filter("key IS NOT NULL").join(
        no_broadcast(verdicts.select("doc_id", "bad")), "doc_id"
    )
    verdicts_by_key = aggregate_per_key(
        labelled, "key", (F.avg(F.col("bad").cast("int")) > 0.5).alias("bad")
    )

    paragraphs = F.split(
        F.regexp_replace("html", r"(?i)</?(?:a|b|i|em|strong|span)\b[^<>]*>", ""),
        "<[^<>]*>",
    )
    return (
        pages.select("url", once(_longest_line_hash(paragraphs)).alias("key"))
        .join(verdicts_by_key, "key")
        .drop("key")
    )
