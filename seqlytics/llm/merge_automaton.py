"""Byte-pair encoding (BPE) with a deterministic finite automaton (after Berglund, Martens and van der Merwe, 2024).

Arcs are labelled with tokens, and the paths are the canonical tokenizations, to which no further merge applies.
Construction starts from one state with a self-loop per byte. Each merge of ``left`` and ``right`` adds a gadget:

- arcs for the merged token, whose target is the state reached by ``left`` followed by ``right``;
- a copy of the target state of ``left`` without its arc for ``right``, which becomes the new target of ``left``.

All arcs with the same label therefore share a target, and a state is identified by the gadgets that removed arcs
from it. Encoding tries each byte as the next arc. If a gadget removed that arc, the transition table gives the
gadget's merged token as a fallback, which is tried from the state in which its first byte was read. This needs no
search or priority queue of merges, and runs in time linear in the word length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa

from seqlytics.llm.texts import to_list_array

START_STATE = 0

# Words are encoded in vectorized lockstep, one byte per step, up to the length that at least this many words reach.
# The few longer words are faster to encode individually.
_MIN_LOCKSTEP_SIZE = 64


def _pack_rows(
    rows: dict[int, dict[int, int]], vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compress a sparse table by row displacement, so that cell (row, column) is ``cells[shifts[row] + column]``."""
    shift_range = 16 * vocab_size
    rng = np.random.default_rng(0)
    shifts, cells = np.zeros(vocab_size, np.int32), np.zeros(
        shift_range + vocab_size, np.int32
    )
    for row in sorted(rows, key=lambda row: -len(rows[row])):
        columns = np.fromiter(rows[row], np.int64)
        free_shifts = (
            shift
            for shift in rng.integers(shift_range, size=16)
            if not cells[shift + columns].any()
        )
        shifts[row] = next(free_shifts, len(cells))
        if shifts[row] == len(cells):
            cells = np.pad(cells, (0, vocab_size))
        cells[shifts[row] + columns] = list(rows[row].values())
    return shifts, cells


class MergeAutomaton:
    """BPE automaton built from token byte strings (``labels``) and ``merges`` of (left, right, merged) in rank order.

    ``byte_tokens`` maps each of the 256 bytes to its token. Every merge must create a new token from existing ones.
    """

    def __init__(
        self,
        labels: Sequence[bytes],
        byte_tokens: Sequence[int],
        merges: Iterable[tuple[int, int, int]],
    ):
        # State n > 0 is created by gadget n. It is missing the arcs that gadgets up to n removed from the row of
        # its incoming token, plus any arcs missing from its default state.
        entered_by = [-1]
        default = [START_STATE]
        joined_by = [-1]
        initial_target = dict.fromkeys(byte_tokens, START_STATE)
        target = [START_STATE] * len(labels)
        rows = defaultdict(dict)

        def is_arc_missing(state: int, token: int) -> bool:
            while (
                state != START_STATE
                and rows[entered_by[state]].get(token, state + 1) > state
            ):
                state = default[state]
            return state != START_STATE

        for left, right, merged in merges:
            if (
                left not in initial_target
                or right not in initial_target
                or merged in initial_target
            ):
                raise ValueError(
                    f"the merge into {labels[merged]!r} does not make a new token from earlier ones"
                )
            initial_target[merged] = target[merged] = target[right]
            if not is_arc_missing(target[left], right):
                target[left] = rows[left][right] = len(default)
                entered_by.append(left)
                default.append(initial_target[left])
                joined_by.append(merged)

        self.labels = pa.array(labels, pa.large_binary())
        self.lengths = np.array([len(label) for label in labels], np.int32)
        self.byte_tokens = np.array(byte_tokens, np.int32)
        self.target = np.array(target, np.int32)
        self.entered_by, self.default, self.joined_by = np.array(
            [entered_by, default, joined_by], np.int32
        )
        shifts, self.cells = _pack_rows(rows, len(labels))
        self.shift = shifts[self.entered_by]

    def _detours(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the fallback token for each (state, token) pair that has no arc, or -1 if the arc exists."""
        fallbacks = np.full(len(states), -1, np.int32)
        pending = np.flatnonzero(states)
        states = states.take(pending)
        tokens = tokens.take(pending)
        while len(pending):
            gadgets = self.cells.take(self.shift.take(states) + tokens)
            in_row = self.entered_by.take(gadgets) == self.entered_by.take(states)
            removed = np.flatnonzero(in_row & (gadgets <= states))
            fallbacks[pending.take(removed)] = self.joined_by.take(
                gadgets.take(removed)
            )
            states = self.default.take(states)
            states[removed] = START_STATE
            unresolved = np.flatnonzero(states)
            pending = pending.take(unresolved)
            states = states.take(unresolved)
            tokens = tokens.take(unresolved)
        return fallbacks

    def _walk_in_step(
        self,
        arcs: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        on_path: np.ndarray,
    ) -> None:
        """Encode words in lockstep, updating ``arcs`` and ``on_path`` in place.

        Each byte's token in ``arcs`` is replaced by the last token of the prefix ending at that byte. Backtracking
        from the end of each word then marks its final tokens in ``on_path``.
        """
        active_starts, lengths = starts, ends - starts
        for step in range(1, lengths.max(initial=0)):
            active_starts = active_starts[lengths > step]
            lengths = lengths[lengths > step]
            positions = active_starts + step
            tokens = arcs.take(positions)
            while len(positions):
                tokens = self._detours(
                    self.target.take(arcs.take(positions - self.lengths.take(tokens))),
                    tokens,
                )
                positions = positions[tokens >= 0]
                tokens = tokens[tokens >= 0]
                arcs[positions] = tokens
                has_prefix = self.lengths.take(tokens) <= step
                positions = positions[has_prefix]
                tokens = tokens[has_prefix]
        while len(ends):
            on_path[ends - 1] = True
            ends = ends - self.lengths.take(arcs.take(ends - 1))
            starts, ends = starts[ends > starts], ends[ends > starts]

    def _walk_alone(self, word: np.ndarray, on_path: np.ndarray) -> None:
        """Encode a single word in place. This is the scalar equivalent of ``_walk_in_step``."""
        tables = (
            self.lengths,
            self.target,
            self.cells,
            self.shift,
            self.entered_by,
            self.default,
            self.joined_by,
        )
        arcs, lengths, target, cells, shift, entered_by, default, joined_by = map(
            memoryview, (word, *tables)
        )
        for position in range(1, len(arcs)):
            token = arcs[position]
            state = target[arcs[position - 1]]
            while state != START_STATE:
                gadget = cells[shift[state] + token]
                if gadget <= state and entered_by[gadget] == entered_by[state]:
                    token = joined_by[gadget]
                    state = (
                        target[arcs[position - lengths[token]]]
                        if lengths[token] <= position
                        else START_STATE
                    )
                else:
                    state = default[state]
            arcs[position] = token
        end = len(arcs)
        while end:
            on_path[end - 1] = True
            end -= lengths[arcs[end - 1]]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return the token ids of each word ``data[offsets[i]:offsets[i + 1]]``. Words must be non-empty."""
        arcs = self.byte_tokens[data]
        on_path = np.zeros(len(data), bool)
        starts, ends = offsets[:-1], offsets[1:]
        cutoff = np.partition(
            np.pad(ends - starts, (0, _MIN_LOCKSTEP_SIZE)), -_MIN_LOCKSTEP_SIZE
        )[-_MIN_LOCKSTEP_SIZE]
        is_long = ends - starts > cutoff
        self._walk_in_step(arcs, starts[~is_long], ends[~is_long], on_path)
        for start, end in zip(starts[is_long], ends[is_long]):
            self._walk_alone(arcs[start:end], on_path[start:end])
        path = np.flatnonzero(on_path)
        return to_list_array(arcs[path], np.searchsorted(path, offsets))

    def spell(self, tokens: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
        """Decode each token sequence ``tokens[offsets[i]:offsets[i + 1]]`` to bytes by concatenating its labels."""
        _, label_offsets, data = self.labels.take(tokens).buffers()
        byte_offsets = np.frombuffer(label_offsets, np.int64, len(tokens) + 1)[offsets]
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(byte_offsets), data],
        )
