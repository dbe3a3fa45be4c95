"""Minimum-cost repair of conversation role sequences, using dynamic programming over a state machine.

A valid conversation has an optional system turn followed by alternating user and assistant turns, and ends with an
assistant turn. The state is the role of the last output turn.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

START, SYSTEM, USER, ASSISTANT = STATES = ("start", "system", "user", "assistant")
ALLOWED_TRANSITIONS = {
    START: (USER, SYSTEM),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}
KEEP = "keep"
RELABEL = "relabel"
MERGE = "merge"
INSERT = "insert"


class RepairCosts(NamedTuple):
    """Cost of each edit. ``label`` applies to unknown roles; merging across roles also incurs the relabel cost."""

    merge: int = 2
    insert: int = 3
    relabel: int = 4
    label: int = 1


class Edit(NamedTuple):
    """An action on the next input turn, or the insertion of an empty turn, with the resulting role."""

    action: str
    role: str


class Move(NamedTuple):
    """A state transition: its target state, its cost and the choices made."""

    state: str
    cost: int
    choices: tuple


def find_min_cost_paths(
    initial_state: str, steps: Iterable[Mapping[str, Sequence[Move]]]
) -> dict[str, Move]:
    """Return the minimum-cost path through all steps to each reachable state. Ties go to the earlier move."""
    costs, backpointers = {initial_state: 0}, []
    for moves in steps:
        best: dict[str, tuple[int, str, Move]] = {}
        for state, cost in costs.items():
            for move in moves.get(state, ()):
                if move.state not in best or cost + move.cost < best[move.state][0]:
                    best[move.state] = cost + move.cost, state, move
        costs = {state: cost for state, (cost, _, _) in best.items()}
        backpointers.append(best)

    def backtrack(state: str) -> tuple:
        reversed_choices = []
        for best in reversed(backpointers):
            _, state, move = best[state]
            reversed_choices.extend(reversed(move.choices))
        return tuple(reversed(reversed_choices))

    return {state: Move(state, cost, backtrack(state)) for state, cost in costs.items()}


class RoleRepair:
    """State machine for role repair, with transitions precomputed from the given edit costs."""

    def __init__(self, costs: RepairCosts):
        self._costs = costs
        roles = (SYSTEM, USER, ASSISTANT, None)
        self._moves = {
            role: {state: list(self._ways(state, role)) for state in STATES}
            for role in roles
        }
        self._closing = {state: [self._closed(state)] for state in STATES}

    def repairs(
        self,
        roles: Iterable[str | None],
        initial_state: str = START,
        closes: bool = True,
    ) -> dict[str, Move]:
        """Return the minimum-cost edits to each reachable state, or only to ``ASSISTANT`` if ``closes`` is true."""
        return find_min_cost_paths(
            initial_state,
            [*(self._moves[role] for role in roles), *[self._closing] * closes],
        )

    def _ways(self, state: str, role: str | None) -> Iterator[Move]:
        def get_label_cost(output_role: str) -> int:
            return (
                0
                if output_role == role
                else self._costs.label if role is None else self._costs.relabel
            )

        for insertions in _candidate_insertions(state):
            for output_role in ALLOWED_TRANSITIONS[
                insertions[-1].role if insertions else state
            ]:
                edit = Edit(KEEP if output_role == role else RELABEL, output_role)
                yield Move(
                    output_role,
                    self._costs.insert * len(insertions) + get_label_cost(output_role),
                    (*insertions, edit),
                )
        if state != START:
            yield Move(
                state, self._costs.merge + get_label_cost(state), (Edit(MERGE, state),)
            )

    def _closed(self, state: str) -> Move:
        insertions = next(
            edits
            for edits in _candidate_insertions(state)
            if (edits[-1].role if edits else state) == ASSISTANT
        )
        return Move(ASSISTANT, self._costs.insert * len(insertions), insertions)


def _candidate_insertions(state: str) -> Iterator[tuple[Edit, ...]]:
    """Yield candidate sequences of empty turns to insert after ``state``, shortest first."""
    yield ()
    next_role = ALLOWED_TRANSITIONS[state][0]
    yield (Edit(INSERT, next_role),)
    yield Edit(INSERT, next_role), Edit(INSERT, ALLOWED_TRANSITIONS[next_role][0])
