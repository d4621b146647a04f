"""Regex patterns for rule-based secret detection, and broader candidate patterns for the model to classify."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CONTEXT_BEFORE, CONTEXT_AFTER = 24, 6


class SecretPattern(NamedTuple):
    """A regex whose capture group ``group`` is reported as a finding if it has at least ``least_length`` characters.

    ``hint`` is a prefilter that Arrow evaluates over a whole column in linear time. It must match every text that
    contains a finding.
    """

    kind: str
    expression: str
    hint: str
    group: int = 0
    least_length: int = 1


class Finding(NamedTuple):
    """A matched span in code points. ``rank`` is the index of its pattern in the searched pattern list."""

    start: int
    rank: int
    end: int
    kind: str

    def in_context(self, text: str) -> tuple[str, str, str]:
        before = text[max(0, self.start - CONTEXT_BEFORE) : self.start]
        return (
            before,
            text[self.start : self.end],
            text[self.end : self.end + CONTEXT_AFTER],
        )


_SECRET_NAMES = r"(?i)(password|passwd|secret|token|api_?key)"

RULE_PATTERNS = (
    SecretPattern(
        "assign",
        _SECRET_NAMES + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        _SECRET_NAMES,
        2,
        8,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}", r"AKIA"),
    SecretPattern("hex", r"[0-9a-f]{32,}", r"[0-9a-f]{32}"),
)

_NON_WORD_HINT = r"[0-9]|[a-z][A-Z]"

CANDIDATE_PATTERNS = (
    # The first alternative skips a URL's userinfo and host so that their colons are not treated as assignments.
    SecretPattern(
        "value",
        r"""\w://[^\s/]*|\w["']?\x20*(?::=|=>|[:=])\x20*["']?([^\s"',;<>]{6,})""",
        r"[:=]",
        1,
    ),
    SecretPattern("login", r"://[^\s/:@]*:([^\s/@]{4,})@", r"://", 1),
    SecretPattern(
        "spoken",
        r"(?i)\bpass(?:word|phrase|code)(?: is| was)? +([^\s:=]\S{5,})",
        r"(?i)pass",
        1,
    ),
    SecretPattern(
        "armoured",
        r"-----BEGIN [A-Z ]{1,40}-----\s*([A-Za-z0-9+/=][A-Za-z0-9+/=\s]*)",
        r"-----BEGIN",
        1,
    ),
    SecretPattern(
        "token",
        rf"(?<![\w+/.-])(?=[\w+/.-]{{16}})(?=[\w+/.-]*?(?:{_NON_WORD_HINT}))[\w+/.-]*[\w+/-](?:==?(?!\w))?",
        _NON_WORD_HINT,
    ),
)


def search_matches(
    strings: pa.Array, patterns: Sequence[SecretPattern]
) -> dict[int, list[tuple[Finding, int]]]:
    """Return each pattern's leftmost non-overlapping matches as (finding, match start) pairs, keyed by row index.

    Each row's matches are sorted by finding start, then by pattern rank.
    """
    matches_by_row = defaultdict(list)
    for rank, pattern in enumerate(patterns):
        regex = re.compile(pattern.expression, re.ASCII)
        for row in np.flatnonzero(
            pc.match_substring_regex(strings, pattern.hint)
        ).tolist():
            for match in regex.finditer(strings[row].as_py()):
                start, end = match.span(pattern.group)
                if end - start >= pattern.least_length:
                    matches_by_row[row].append(
                        (Finding(start, rank, end, pattern.kind), match.start())
                    )
    return {row: sorted(matches) for row, matches in matches_by_row.items()}


def search(
    strings: pa.Array, patterns: Sequence[SecretPattern]
) -> dict[int, list[Finding]]:
    """Return the findings from ``search_matches`` without their match start offsets."""
    return {
        row: [finding for finding, _ in matches]
        for row, matches in search_matches(strings, patterns).items()
    }
