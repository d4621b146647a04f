"""Helpers for tokenising, cleaning and counting in string columns."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from seqlytics.functions.numeric import ColumnLike, as_column, or_zero

LETTER_WORD_PATTERN = r"\p{L}{2,}"
LETTER_OR_DIGIT = r"[\p{L}\p{Nd}]"
HAN = r"\x{4E00}-\x{9FFF}"
SENTENCE_END = "[?!。！？]"

# English contractions and their expansions. Irregular forms must come before the generic n't rule.
CONTRACTIONS = (
    ("i'm", "i am"),
    ("(he|it|that|what|where|how)'s", "$1 is"),
    ("'ll", " will"),
    ("'ve", " have"),
    ("'re", " are"),
    ("'d", " would"),
    ("won't", "will not"),
    ("can't", "cannot"),
    ("n't", " not"),
)


def null_to_empty(text: ColumnLike) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: ColumnLike, pattern: str = LETTER_WORD_PATTERN) -> Column:
    """Extract all matches of ``pattern`` from the lower-cased text, in order. Null text yields an empty array."""
    return F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(pattern), 0)


def replace_in_order(text: ColumnLike, rules: Iterable[tuple[str, str]]) -> Column:
    """Apply ``(pattern, replacement)`` regex rules sequentially."""
    return reduce(
        lambda acc, rule: F.regexp_replace(acc, *rule), rules, as_column(text)
    )


def collapse_spaces(text: ColumnLike) -> Column:
    """Collapse consecutive spaces into one and trim both ends."""
    return F.trim(F.regexp_replace(text, " {2,}", " "))


def plain_english(text: ColumnLike) -> Column:
    """Lower-case the text, expand contractions and remove ASCII punctuation."""
    return collapse_spaces(
        replace_in_order(F.lower(text), [*CONTRACTIONS, (r"\p{Punct}", "")])
    )


def keep_han_chars(text: ColumnLike) -> Column:
    """Remove everything except Chinese (Han) characters."""
    return F.regexp_replace(text, f"[^{HAN}]", "")


def normalize_alphanumeric(text: ColumnLike) -> Column:
    """Lower-case the text and keep only letters, digits and single spaces."""
    return collapse_spaces(F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd} ]", ""))


def sentences(text: ColumnLike) -> Column:
    """Split text into trimmed, non-empty sentences on question marks, exclamation marks and Chinese full stops."""
    return F.array_remove(
        F.transform(F.split(text, SENTENCE_END), lambda sentence: F.trim(sentence)), ""
    )


def substring_count(text: ColumnLike, substring: ColumnLike) -> Column:
    """Count non-overlapping occurrences of ``substring`` in ``text``. Returns 0 for an empty substring."""
    removed_chars = F.length(text) - F.length(F.replace(text, substring))
    return or_zero(F.try_divide(removed_chars, F.length(substring))).cast("int")
