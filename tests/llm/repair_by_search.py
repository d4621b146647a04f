"""Reference conversation repair: exhaustive search over all edits and role states, without targets or banding."""

import hashlib
import re
from functools import cache
from itertools import pairwise

_ALLOWED_NEXT_ROLES = {"": "su", "s": "u", "u": "a", "a": "u"}
_ROLE_NAMES = {"u": "user", "a": "assistant"}


def find_turn_faults(turns: list[tuple[str, str]]) -> list[str | None]:
    faults = []
    for index, (role, text) in enumerate(turns):
        non_whitespace = re.sub(r"[\x20\x09-\x0D]", "", text)
        if not non_whitespace:
            faults.append("blank")
        elif (role, text) in turns[:index]:
            faults.append("duplicate")
        else:
            faults.append(None if non_whitespace[-1] in ".!?" else "truncated")
    return faults


def find_min_cost_repair(turns: list[tuple[str, str]]) -> tuple[int, str, tuple]:
    """Return the minimum repair cost, its edit script and the repaired (role, text) pairs."""
    faults = find_turn_faults(turns)

    @cache
    def repair_suffix(index: int, prev_role: str, consecutive_inserts: int) -> tuple:
        candidates = (
            [(0, "", ())]
            if index == len(turns) and prev_role in ("", "a")
            else [(10**9, "", ())]
        )

        def add_candidate(
            cost: int, edit: str, emitted_turns: tuple, *next_state
        ) -> None:
            suffix = repair_suffix(*next_state)
            candidates.append(
                (cost + suffix[0], edit + suffix[1], emitted_turns + suffix[2])
            )

        for next_role in _ALLOWED_NEXT_ROLES[prev_role]:
            if next_role in _ROLE_NAMES and consecutive_inserts < 3:
                add_candidate(
                    2,
                    "I",
                    ((_ROLE_NAMES[next_role], ""),),
                    index,
                    next_role,
                    consecutive_inserts + 1,
                )
            if index < len(turns) and faults[index] not in ("blank", "duplicate"):
                (role, text), truncation_cost = (
                    turns[index],
                    faults[index] == "truncated",
                )
                if role[:1] == next_role:
                    add_candidate(
                        truncation_cost, "K", ((role, text),), index + 1, next_role, 0
                    )
                if next_role in _ROLE_NAMES:
                    add_candidate(
                        2 + truncation_cost,
                        "R",
                        ((_ROLE_NAMES[next_role], text),),
                        index + 1,
                        next_role,
                        0,
                    )
        if index < len(turns):
            add_candidate(3, "D", (), index + 1, prev_role, 0)
        return min(candidates)

    for index in range(len(turns), 0, -1):
        for prev_role in _ALLOWED_NEXT_ROLES:
            repair_suffix(index, prev_role, 0)
    return repair_suffix(0, "", 0)


def summarize_conversation(rows: list[tuple]) -> tuple:
    """Summarize (turn, role, text) rows as gap, fault and invalid transition counts, cost, edit script and digest."""
    rows = sorted(
        rows,
        key=lambda row: (
            row[0] is not None,
            row[0] or 0,
            row[1].encode(),
            row[2].encode(),
        ),
    )
    turns = [row[1:] for row in rows]
    turn_numbers = {row[0] for row in rows} - {None}
    cost, edit_script, repaired_turns = find_min_cost_repair(turns)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(find_turn_faults(turns).count, ("blank", "duplicate", "truncated")),
        sum(
            role[:1] + next_role[:1] not in ("su", "ua", "au")
            for (role, _), (next_role, _) in pairwise(turns)
        ),
        cost,
        edit_script,
        hashlib.sha256("\n".join(map(":".join, repaired_turns)).encode()).hexdigest(),
    )
