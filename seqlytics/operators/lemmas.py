"""Rule-based lemmatisation that uses the corpus vocabulary as its dictionary.

A rule replaces a word's suffix, and the result is accepted only if it also occurs in the corpus. This reduces to a
self-join on the vocabulary and needs no external word list. Rules can be supplied or learned from the vocabulary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqlytics.functions.arrays import collect_ordered
from seqlytics.sources.workspace import materialize

SuffixRules = Sequence[tuple[str, str]]

# (plural suffix, singular suffix) pairs for English nouns.
PLURAL_RULES = (
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
)
NON_PLURAL_SUFFIX = "ss"
MIN_LEMMA_LENGTH = 3


def build_lemma_table(
    vocabulary: DataFrame, rules: SuffixRules = PLURAL_RULES
) -> DataFrame:
    """Add a ``lemma`` column to a materialized vocabulary of distinct ``word`` values.

    The lemma is the shortest candidate, with ties broken alphabetically, or the word itself if there is none.
    Rules are not applied recursively.
    """
    word = F.col("word")

    def replace_suffix(suffix: str, replacement: str) -> Column:
        return F.when(
            word.endswith(suffix),
            F.concat(F.left(word, F.length(word) - len(suffix)), F.lit(replacement)),
        )

    variants = F.array(*(replace_suffix(*rule) for rule in rules)).cast("array<string>")
    candidates = vocabulary.filter(~word.endswith(NON_PLURAL_SUFFIX)).select(
        word, F.explode(variants).alias("lemma")
    )
    in_vocab = candidates.filter(F.length("lemma") >= MIN_LEMMA_LENGTH).join(
        vocabulary.select(word.alias("lemma")), "lemma", "left_semi"
    )
    shortest = in_vocab.groupBy("word").agg(
        F.min_by("lemma", F.struct(F.length("lemma"), "lemma")).alias("lemma")
    )
    return vocabulary.join(shortest, "word", "left").withColumn(
        "lemma", F.coalesce("lemma", word)
    )


def lemmatise(texts: DataFrame, key: str, lemmas: DataFrame) -> DataFrame:
    """Map each key's ``words`` to ``lemmas``, preserving order. The lookup holds only the few words that change."""
    lookup = materialize(lemmas.filter("word != lemma").select("word", "lemma"))
    tokens = texts.select(key, F.posexplode_outer("words").alias("place", "word")).join(
        lookup, "word", "left"
    )
    ordered_lemmas = F.array_compact(
        collect_ordered(F.coalesce("lemma", "word"), "place")
    )
    return tokens.groupBy(key).agg(ordered_lemmas.alias("lemmas"))


def learn_suffix_rules(
    vocabulary: DataFrame,
    max_len: int = 4,
    min_support: int = 5,
    min_confidence: float = 0.3,
    min_share: float = 0.002,
) -> DataFrame:
    """Learn frequent rules that map an ``ending`` to a shorter ``replacement`` from a materialized vocabulary.

    ``support`` is the number of stems that occur with both suffixes, and ``confidence`` is that number divided by
    the number of stems that occur with ``ending``. Both suffixes have at most ``max_len`` characters and occur in
    at least ``min_share`` of all words, which bounds the number of suffixes collected per stem.
    """
    word_len = F.length("word")
    offsets = F.explode(
        F.sequence(F.greatest(word_len - max_len, F.lit(MIN_LEMMA_LENGTH)), word_len)
    ).alias("cut")
    splits = vocabulary.filter(word_len >= MIN_LEMMA_LENGTH).select("word", offsets)
    splits = splits.selectExpr(
        "left(word, cut) AS stem", "substr(word, cut + 1) AS ending"
    )
    suffix_counts = splits.groupBy("ending").agg(F.count("*").alias("stems"))
    suffixes = materialize(
        suffix_counts.filter(
            F.col("stems") >= max(min_support, min_share * vocabulary.count())
        )
    )
    by_stem = (
        splits.join(suffixes, "ending", "left_semi")
        .groupBy("stem")
        .agg(F.collect_list("ending").alias("taken"))
    )
    pairs = by_stem.select(F.explode("taken").alias("ending"), "taken").withColumn(
        "replacement", F.explode("taken")
    )
    # Skip pairs with the same first letter: the same rule is found under the stem that is one letter longer.
    candidates = pairs.filter(
        "length(replacement) < length(ending) AND left(replacement, 1) != left(ending, 1)"
    )
    rules = (
        candidates.groupBy("ending", "replacement")
        .agg(F.count("*").alias("support"))
        .join(suffixes, "ending")
    )
    scored = rules.select(
        "ending", "replacement", "support", F.expr("support / stems AS confidence")
    )
    accepted = materialize(
        scored.filter(
            (F.col("support") >= min_support) & (F.col("confidence") >= min_confidence)
        )
    )
    # Drop rules such as 'ing' -> 'ed', which only map one inflected form to another.
    inflected = accepted.select(F.col("ending").alias("replacement"))
    return accepted.join(inflected, "replacement", "left_anti").select(*scored.columns)
