"""Minimum-cost edit paths that give a conversation a valid role sequence.

A valid conversation is either empty or an optional system turn followed by user/assistant pairs.
Its *state* is the most recent role. A backward dynamic programming pass computes, for each turn,
the minimum remaining cost from every state. These cost vectors are stored only at checkpoints,
about sqrt(n) turns apart. The forward pass recomputes them one block at a time and always picks
an optimal edit, breaking ties alphabetically by edit letter.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import inf, isqrt
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")
DELETE, INSERT, KEEP, REROLE = "DIKR"

# The first letter of a turn's role and its fault, if any. None marks the end of the conversation.
Turn = tuple[str, str | None] | None
Vector = Sequence[float]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit type. Keeping is free; retaining a truncated turn adds ``truncated``."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "No cost may be negative, and inserting must cost something"
            )


class Edit(NamedTuple):
    """An edit operation with its cost, resulting state and the role it assigns, if any."""

    letter: str
    cost: int
    state: int
    role: str | None = None


class EditPlanner:
    """Plans edits for whole conversations or for consecutive segments of one."""

    def __init__(self, costs: EditCosts) -> None:
        self._costs = costs
        self._choices: dict[Turn, list[list[Edit]]] = {}

    def walk(
        self,
        turns: Sequence[Turn],
        state: int = START,
        suffix_costs: Vector | None = None,
    ) -> Iterator[Edit]:
        """Yield the minimum-cost edits for ``turns`` from ``state``, breaking ties by letter.

        ``suffix_costs`` is the cost vector after the last turn, or None if the conversation ends
        there.
        """
        if suffix_costs is None:
            turns = [*turns, None]
            suffix_costs = [0] * len(STATES)
        block_size = isqrt(len(turns)) + 1
        block_starts = range(0, len(turns), block_size)
        checkpoints = [suffix_costs]
        for start in reversed(block_starts[1:]):
            checkpoints.append(
                self._vectors(turns[start : start + block_size], checkpoints[-1])[0]
            )
        for start in block_starts:
            block = turns[start : start + block_size]
            cost_vectors = self._vectors(block, checkpoints.pop())
            for turn, before, after in zip(block, cost_vectors, cost_vectors[1:]):
                consumed = False
                while not consumed:
                    edit = self._first_tight(turn, state, before, after)
                    state = edit.state
                    consumed = edit.letter != INSERT
                    if edit.letter:
                        yield edit

    def crossings(self, turns: Sequence[Turn]) -> list[Vector]:
        """Return the minimum transition costs across ``turns``, as ``[exit state][entry state]``."""
        cost_vectors = [
            [0 if state == target else inf for state in STATES] for target in STATES
        ]
        for turn in reversed(turns):
            cost_vectors = [self._step_back(vector, turn) for vector in cost_vectors]
        return cost_vectors

    def checkpoints(
        self, segment_costs: Sequence[Sequence[Vector]]
    ) -> list[Vector | None]:
        """Compute each segment's ``suffix_costs`` from the `crossings` of all segments."""

        def propagate_costs(after: Vector, matrix: Sequence[Vector]) -> Vector:
            return [
                min(matrix[target][state] + after[target] for target in STATES)
                for state in STATES
            ]

        terminal_costs = self._step_back([0] * len(STATES), None)
        cost_vectors = list(
            accumulate(
                reversed(segment_costs[1:]), propagate_costs, initial=terminal_costs
            )
        )
        return [*reversed(cost_vectors[1:]), None]

    def exits(self, turns: Sequence[Turn], suffix_costs: Vector | None) -> list[int]:
        """Return the exit state of the `walk` over ``turns`` for each possible entry state."""
        exit_states = list(STATES)
        for entry_state in STATES:
            for edit in self.walk(turns, entry_state, suffix_costs):
                exit_states[entry_state] = edit.state
        return exit_states

    def _vectors(self, turns: Sequence[Turn], suffix_costs: Vector) -> list[Vector]:
        """Return the cost vector before each turn, followed by ``suffix_costs``."""
        return list(accumulate(reversed(turns), self._step_back, initial=suffix_costs))[
            ::-1
        ]

    def _step_back(self, after: Vector, turn: Turn) -> Vector:
        start, system, user, assistant = (
            min(
                [
                    edit.cost + after[edit.state]
                    for edit in edits
                    if edit.letter != INSERT
                ]
                or [inf]
            )
            for edits in self._edits(turn)
        )
        user = min(user, self._costs.insert + assistant)
        via_user = self._costs.insert + user
        return (
            min(start, via_user),
            min(system, via_user),
            user,
            min(assistant, via_user),
        )

    def _first_tight(
        self, turn: Turn, state: int, before: Vector, after: Vector
    ) -> Edit:
        return next(
            edit
            for edit in self._edits(turn)[state]
            if edit.cost + (before if edit.letter == INSERT else after)[edit.state]
            == before[state]
        )

    def _edits(self, turn: Turn) -> list[list[Edit]]:
        if turn not in self._choices:
            self._choices[turn] = [
                list(self._edits_from(state, turn)) for state in STATES
            ]
        return self._choices[turn]

    def _edits_from(self, state: int, turn: Turn) -> Iterator[Edit]:
        """Yield the edits allowed from ``state``, ordered by letter. An empty letter means stop."""
        expects_reply = state == AFTER_USER
        role, next_state = (
            ("assistant", AFTER_ASSISTANT) if expects_reply else ("user", AFTER_USER)
        )
        insert = Edit(INSERT, self._costs.insert, next_state, role)
        if turn is None:
            yield Edit("", 0, state) if state in (START, AFTER_ASSISTANT) else insert
            return
        role_initial, fault = turn
        yield from (Edit(DELETE, self._costs.delete, state), insert)
        if fault in (BLANK, DUPLICATE):
            return
        penalty = self._costs.truncated if fault == TRUNCATED else 0
        if role_initial == role[0]:
            yield Edit(KEEP, penalty, next_state)
        elif role_initial == "s" and state == START:
            yield Edit(KEEP, penalty, AFTER_SYSTEM)
        yield Edit(REROLE, penalty + self._costs.rerole, next_state, role)
