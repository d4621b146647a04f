"""Minimum-cost edits that make conversation roles alternate, so that their initials match ``(s?(ua)+)?``.

The pattern has one string of each length. Turns are aligned to every length that could still improve on the best
repair so far, using the Wagner-Fischer (1974) edit distance recurrence. Only a band of each DP table is filled, with
a width derived from that repair's cost (Ukkonen, 1985). Ties go to the lexicographically smallest edit script.

The edit script (``audit``) lists the edits in order: Delete, Insert, Keep and Rerole (change the role), none of which
creates a system turn. Each turn is encoded as one symbol: its role initial if that is s, u or a and o otherwise,
in upper case if the text is truncated, or ``INVALID_SYMBOL`` if the turn must be deleted.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from math import inf
from typing import NamedTuple

INVALID_SYMBOL = "-"
DELETE_COST = 3
INSERT_COST = 2
REROLE_COST = 2
TRUNCATED_COST = 1

# States of the conversation state machine. A segment of turns is a transition between two states.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)
_STATE_AFTER_ROLE = {"s": AFTER_SYSTEM, "u": AFTER_USER, "a": AFTER_ASSISTANT}

# Minimum cost that inserting or deleting a valid turn adds on top of the cost lower bound.
_SHIFT_COST = min(INSERT_COST, DELETE_COST - TRUNCATED_COST)


class Alignment(NamedTuple):
    """A repair's cost, edit script and resulting role initials. Better alignments compare as smaller."""

    cost: int
    audit: str
    roles: str


class SegmentRepair(NamedTuple):
    """The best repair of a segment between two states. ``via`` lists the states at its sub-segment boundaries."""

    entry: int
    exit: int
    cost: int
    via: tuple[int, ...] = ()


def _match(symbol: str, role: str) -> tuple[float, str, int, int]:
    """Return the edit that aligns a turn to a role, as (cost, edit code, turns consumed, roles consumed)."""
    if symbol.lower() == role:
        return TRUNCATED_COST * symbol.isupper(), "K", 1, 1
    is_allowed = symbol != INVALID_SYMBOL and role in ("u", "a")
    return (
        TRUNCATED_COST * symbol.isupper() + (REROLE_COST if is_allowed else inf),
        "R",
        1,
        1,
    )


_MATCHES = {
    (symbol, role): _match(symbol, role)
    for symbol in f"suaoSUAO{INVALID_SYMBOL}"
    for role in ("s", "u", "a", "")
}


def _cost_lower_bound(symbols: str) -> int:
    return DELETE_COST * symbols.count(INVALID_SYMBOL) + TRUNCATED_COST * sum(
        map(str.isupper, symbols)
    )


def _candidate_role_sequences(
    entry_state: int, exit_state: int, max_length: int
) -> list[str]:
    """Return the sequences of role initials that lead from ``entry_state`` to ``exit_state``."""
    cycle = ("au" if entry_state == AFTER_USER else "ua") * max_length
    sequences = [cycle[:length] for length in range(max_length + 1)]
    if entry_state == START:
        sequences += [f"s{rest}" for rest in sequences[:-1]]
    final_states = (START, AFTER_ASSISTANT) if exit_state == END else (exit_state,)
    return [
        roles
        for roles in sequences
        if (_STATE_AFTER_ROLE[roles[-1]] if roles else entry_state) in final_states
    ]


def align(
    symbols: str, roles: str, max_cost: int, may_append: bool = True
) -> Alignment | None:
    """Return the best repair that produces exactly ``roles``, or None if its cost exceeds ``max_cost``."""
    num_valid = len(symbols) - symbols.count(INVALID_SYMBOL)
    length_diff = len(roles) - num_valid
    band_margin = (
        (max_cost - _cost_lower_bound(symbols)) // _SHIFT_COST - abs(length_diff)
    ) // 2

    delete_op = (DELETE_COST, "D", 1, 0)
    insert_ops = [
        (inf if role == "s" else INSERT_COST, "I", 0, 1) for role in roles
    ] + [(inf, "I", 0, 1)]
    match_ops = {
        symbol: [_MATCHES[symbol, role] for role in (*roles, "")]
        for symbol in {*symbols, INVALID_SYMBOL}
    }
    padded = symbols + INVALID_SYMBOL

    # Store the remaining cost from each cell, so the traceback runs forwards and the earliest edit breaks ties.
    dp = [[inf] * (len(roles) + 2) for _ in range(len(symbols) + 2)]
    dp[len(symbols)][len(roles)] = 0
    for row in range(len(symbols) - (not may_append), -1, -1):
        diagonal = row - symbols.count(INVALID_SYMBOL, 0, row)
        curr_row = dp[row]
        next_row = dp[row + 1]
        band_start = diagonal + min(length_diff, 0) - band_margin
        band_end = diagonal + max(length_diff, 0) + band_margin
        matches = match_ops[padded[row]]
        for col in range(min(band_end, len(roles)), max(band_start, 0) - 1, -1):
            match_cost = next_row[col + 1] + matches[col][0]
            insert_cost = curr_row[col + 1] + insert_ops[col][0]
            curr_row[col] = min(
                curr_row[col], match_cost, insert_cost, next_row[col] + DELETE_COST
            )
    if dp[0][0] > max_cost:
        return None

    row, col, edit_script = 0, 0, ""
    while row < len(symbols) or col < len(roles):
        for cost, edit, row_step, col_step in (
            delete_op,
            insert_ops[col],
            match_ops[padded[row]][col],
        ):
            if cost + dp[row + row_step][col + col_step] == dp[row][col]:
                row = row + row_step
                col = col + col_step
                edit_script = edit_script + edit
                break
    return Alignment(dp[0][0], edit_script, roles)


def find_best_alignment(
    symbols: str, entry_state: int = START, exit_state: int = END
) -> Alignment | None:
    """Return the best repair of a segment between two states, or None if there is none.

    An inserted turn belongs to the segment of the following turn, so only the last segment may end with an insertion.
    """
    num_valid = len(symbols) - symbols.count(INVALID_SYMBOL)
    lower_bound = _cost_lower_bound(symbols)
    # Two consecutive insertions are redundant, which bounds the target length.
    targets = sorted(
        _candidate_role_sequences(entry_state, exit_state, 2 * num_valid + 2),
        key=lambda roles: abs(len(roles) - num_valid),
    )
    upper_bound = DELETE_COST * len(symbols) + INSERT_COST * (2 * num_valid + 2)
    best, slack = None, 2 * _SHIFT_COST
    while True:
        for roles in targets:
            max_cost = best.cost if best else lower_bound + slack
            if lower_bound + _SHIFT_COST * abs(len(roles) - num_valid) > max_cost:
                break
            if alignment := align(
                symbols, roles, max_cost, may_append=exit_state == END
            ):
                best = min(alignment, best or alignment)
        if best or lower_bound + slack >= upper_bound:
            return best
        slack *= 2


def find_segment_repairs(
    symbols: str, is_first: bool, is_last: bool
) -> list[SegmentRepair]:
    """Return a segment's best repair for each feasible pair of entry and exit states, sorted by edit script."""
    state_pairs = [
        (entry_state, exit_state)
        for entry_state in range(1 if is_first else END)
        for exit_state in ([END] if is_last else range(END))
    ]
    alignments = [(find_best_alignment(symbols, *pair), pair) for pair in state_pairs]
    ranked = sorted(
        (alignment.audit, SegmentRepair(*pair, alignment.cost))
        for alignment, pair in alignments
        if alignment
    )
    return [repair for _, repair in ranked]


def chain(parts: Iterable[Sequence[SegmentRepair]]) -> list[SegmentRepair]:
    """Combine the repairs of consecutive segments into the best repair for each pair of entry and exit states.

    A segment's edit scripts from the same entry state are prefix-free, so comparing concatenated scripts is
    equivalent to comparing the ranks of their parts in the input lists.
    """
    best = {(state, state): (0, (), (state,)) for state in range(END)}
    for repairs in parts:
        next_best = {}
        for (entry_state, current_state), (cost, ranks, via) in best.items():
            for rank, repair in enumerate(repairs):
                if repair.entry == current_state:
                    candidate = cost + repair.cost, (*ranks, rank), (*via, repair.exit)
                    next_best[entry_state, repair.exit] = min(
                        candidate, next_best.get((entry_state, repair.exit), candidate)
                    )
        best = next_best
    return [
        SegmentRepair(via[0], via[-1], cost, via)
        for cost, _, via in sorted(best.values(), key=lambda candidate: candidate[1])
    ]
