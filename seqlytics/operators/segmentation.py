"""Chinese word segmentation using user-defined words, a dictionary and, optionally, words learned from the corpus.

User words are matched first. Each distinct remaining run of Chinese characters is then segmented once, into the
most probable dictionary words. Characters not covered by the dictionary can be segmented with learned words:
substrings with many distinct left and right neighbours (accessor variety; Feng et al., 2004).
"""

from __future__ import annotations

import re
import string

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqlytics.functions.arrays import collect_ordered
from seqlytics.functions.text import HAN, null_to_empty
from seqlytics.operators.bounded import collect_at_most
from seqlytics.sources.workspace import materialize

MIN_ACCESSOR_VARIETY = 2

# Capped because the user words are serialized with every task.
MAX_USER_WORDS = 1_000_000

# Low enough that learned words never outscore a dictionary word they overlap.
_LEARNED_WORD_WEIGHT = 1e-3
_PIECE_PATTERN = rf"[{HAN}]+|[\p{{L}}\p{{Nd}}&&[^{HAN}]]+|(?s:.)"
_MID_WORD_PATTERN = re.compile(r"(?<=[A-Za-z0-9])[A-Za-z0-9]")
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Scores are logarithms, so this acts as a relative tolerance on segmentation probabilities.
_TIE_TOLERANCE = 1e-9


def extract_substrings(
    runs: DataFrame, max_length: int, min_length: int = 2
) -> DataFrame:
    """Return each substring (``word``) of ``piece`` in the length range, with its ``start`` and adjacent characters."""
    other_cols = runs.drop("piece").columns
    windows = F.transform(
        "letters",
        lambda _, start: F.struct(
            start.alias("start"),
            F.get("letters", start - 1).alias("before"),
            F.slice("letters", start + 1, max_length + 1).alias("ahead"),
        ),
    )
    starts = (
        runs.where("piece != ''")
        .withColumn("letters", F.split("piece", ""))
        .select(*other_cols, F.inline(windows))
    )
    lengths = F.sequence(F.lit(min_length), F.least(F.lit(max_length), F.size("ahead")))
    return (
        starts.where(F.least(F.lit(max_length), F.size("ahead")) >= min_length)
        .withColumn("length", F.explode(lengths))
        .withColumns(
            {
                "word": F.array_join(F.slice("ahead", 1, "length"), ""),
                "after": F.get("ahead", "length"),
            }
        )
        .drop("ahead")
    )


def learn_lexicon(runs: DataFrame, max_length: int) -> DataFrame:
    """Return the ``word`` and ``score`` of substrings that meet the minimum accessor variety.

    Each occurrence at a run boundary counts as a distinct context.
    """
    contexts = extract_substrings(runs, max_length).unpivot(
        ["word", "uses"], ["before", "after"], "side", "neighbour"
    )
    counts = contexts.groupBy("word", "side", "neighbour").agg(
        F.when(F.isnull("neighbour"), F.sum("uses")).otherwise(1).alias("contexts")
    )
    variety = F.least(
        *(
            F.sum(F.when(F.col("side") == side, F.col("contexts")))
            for side in ("before", "after")
        )
    )
    lexicon = (
        counts.groupBy("word")
        .agg(variety.alias("variety"))
        .where(F.col("variety") >= MIN_ACCESSOR_VARIETY)
    )
    return lexicon.select(
        "word",
        (_LEARNED_WORD_WEIGHT * F.length("word") * F.log("variety")).alias("score"),
    )


def build_lexicon_from_dictionary(dictionary: DataFrame) -> DataFrame:
    """Score each ``word`` that has a positive ``frequency``.

    The score is the word's log-likelihood ratio against the same number of out-of-vocabulary characters.
    """
    valid_entries = dictionary.withColumn("word", F.trim("word")).where(
        "word != '' AND frequency > 0"
    )
    entries = valid_entries.groupBy("word").agg(F.max("frequency").alias("n"))
    total = entries.agg(F.sum("n")).first()[0] or 1
    return entries.select(
        "word",
        (F.log("n") + (F.length("word") - 1) * F.log(F.lit(total))).alias("score"),
    )


def _find_best_segmentation(run: str, matches: list[dict] | None) -> list[str]:
    """Return the non-overlapping matches with the highest total score, filling gaps with single characters."""
    matches_by_start = [[] for _ in run]
    for match in () if matches is None else matches:
        matches_by_start[match["start"]].append((match["score"], match["length"]))
    best = [(0.0, 0)] * (len(run) + 1)
    for start in reversed(range(len(run))):
        options = [
            (score + best[start + length][0], length)
            for score, length in [(0.0, 1), *matches_by_start[start]]
        ]
        max_score = max(options)[0]
        best[start] = max_score, max(
            length for total, length in options if total >= max_score - _TIE_TOLERANCE
        )
    words, start = [], 0
    while start < len(run):
        words.append(run[start : start + best[start][1]])
        start += best[start][1]
    return words


def segment_runs(runs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the highest-scoring segmentation (``cut``) of each distinct ``piece``, given a materialized lexicon."""

    def segment_batch(pieces: pd.Series, matches: pd.Series) -> pd.Series:
        return pd.Series(map(_find_best_segmentation, pieces, matches))

    runs = runs.select("piece", F.sha2("piece", 256).alias("run_id"))
    max_length, min_length = (
        lexicon.where("word != ''")
        .agg(F.max(F.length("word")), F.min(F.length("word")))
        .first()
    )
    candidates = extract_substrings(runs, max_length or 1, min_length or 1).join(
        lexicon.select("word", "score"), "word"
    )
    matches = candidates.groupBy("run_id").agg(
        F.collect_list(F.struct("start", "length", "score")).alias("matches")
    )
    return runs.join(matches, "run_id", "left").select(
        "piece",
        F.pandas_udf(segment_batch, "array<string>")("piece", "matches").alias("cut"),
    )


def _split_at_user_words(text_col: Column, user_words: DataFrame) -> Column:
    """Split the text into alternating unmatched parts and user words, using leftmost-longest matching.

    Matching ignores ASCII case, and a match never starts or ends inside a run of ASCII letters and digits.
    """
    distinct_words = (
        user_words.select(F.trim("word").alias("word")).where("word != ''").distinct()
    )
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for (word,) in collect_at_most(distinct_words, MAX_USER_WORDS, "user words"):
        automaton.add_word(word.translate(_ASCII_LOWER))
    automaton.make_automaton()

    def split_text(text: str) -> list[str]:
        parts = []
        offset = 0
        matches = automaton.iter(text.translate(_ASCII_LOWER)) if len(automaton) else ()
        for start, neg_length in sorted(
            (last_index + 1 - length, -length) for last_index, length in matches
        ):
            end = start - neg_length
            if start >= offset and not any(
                _MID_WORD_PATTERN.match(text, boundary) for boundary in (start, end)
            ):
                parts += text[offset:start], text[start:end]
                offset = end
        return [*parts, text[offset:]]

    def split_batch(texts: pd.Series) -> pd.Series:
        return texts.map(split_text)

    return F.pandas_udf(split_batch, "array<string>")(text_col)


def segment(
    texts: DataFrame,
    keys: list[str],
    user_words: DataFrame,
    dictionary: DataFrame | None = None,
    learned_length: int = 0,
) -> DataFrame:
    """Segment the ``text`` of each row, identified by ``keys``, into ``words`` that concatenate to the original.

    ``user_words`` are never split, whatever their length or script. Elsewhere, each run of non-Chinese letters and
    digits is one word, as is any other non-Chinese character. Words of up to ``learned_length`` characters are learned
    from the texts.
    """

    def split_into_pieces(part: Column, index: Column) -> Column:
        pieces = F.when(index % 2 == 1, F.array(part)).otherwise(
            F.regexp_extract_all(part, F.lit(_PIECE_PATTERN), 0)
        )
        return F.transform(
            pieces,
            lambda piece: F.struct(
                piece.alias("text"), (index % 2 == 0).alias("is_open")
            ),
        )

    parts = texts.select(
        *keys, _split_at_user_words(null_to_empty("text"), user_words).alias("parts")
    )
    exploded = parts.select(
        *keys,
        F.posexplode_outer(F.flatten(F.transform("parts", split_into_pieces))).alias(
            "place", "found"
        ),
    )
    is_run = F.col("found.is_open") & F.col("found.text").rlike(f"^[{HAN}]")
    pieces = materialize(
        exploded.select(
            *keys, "place", F.col("found.text").alias("piece"), is_run.alias("is_run")
        )
    )

    runs = materialize(
        pieces.where("is_run").groupBy("piece").agg(F.count("*").alias("uses"))
    )
    lexicon = learn_lexicon(runs, learned_length)
    if dictionary is not None:
        lexicon = lexicon.union(
            build_lexicon_from_dictionary(dictionary).where(
                F.col("word").rlike(rf"\A[{HAN}]+\z")
            )
        )
    segmented_runs = materialize(
        segment_runs(runs, materialize(lexicon)).withColumn("is_run", F.lit(True))
    )
    piece_words = F.coalesce("cut", F.array_compact(F.array("piece")))
    joined = pieces.join(segmented_runs, ["piece", "is_run"], "left")
    return joined.groupBy(*keys).agg(
        F.flatten(collect_ordered(piece_words, "place")).alias("words")
    )
