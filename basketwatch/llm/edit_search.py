"""Find the minimum-cost edits that make a conversation segment valid, using iterative-deepening A* (Korf, 1985).

A conversation is valid if it is empty, or has an optional system turn followed by user/assistant pairs. The search
graph has one layer per row. A move edits that row and transitions between states of this grammar. A whole segment can
itself be a layer, whose moves are its minimum-cost paths between pairs of states, so the same search also merges the
segments of a long conversation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, CLOSED = STATES = range(5)

# A shape encodes each row as two characters: the first letter of its role and one of these status codes.
SOUND, TRUNCATED, WORTHLESS = ".", "~", "x"

# Markers for the start and end of the conversation in a shape.
OPENING, CLOSING = "^^", "$$"

# Keeping the system turn leads to a separate state. Like K, its edit code sorts between I and R.
_KEEP_SYSTEM = "L"


class EditCosts(NamedTuple):
    """The cost of each edit (Keep is free), and the penalty for a truncated row that is not deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Move(NamedTuple):
    """A path through one or more layers. Moves from the same state sort by their edits, in ASCII order."""

    entry: int
    edits: str
    cost: int
    exit: int


def find_min_cost_paths(layers: Sequence[Sequence[Move]]) -> list[Move]:
    """Return the minimum-cost path for each pair of states that ``layers`` connect, breaking ties in ASCII order."""
    entry_states = {move.entry for move in layers[0]}
    exit_states = {move.exit for move in layers[-1]}
    moves_by_state = [
        [sorted(move for move in layer if move.entry == state) for state in STATES]
        for layer in layers
    ]
    searches = (IterativeDeepeningSearch(moves_by_state, goal) for goal in exit_states)
    return sorted(
        path
        for search in searches
        for entry in entry_states
        if (path := search.cheapest_from(entry))
    )


class IterativeDeepeningSearch:
    """Runs depth-first searches for one goal state, raising the cost bound until one succeeds.

    The initial heuristic is the sum of the cheapest move in each remaining layer. When the search fails from a layer
    and state, a transposition table records the smallest budget that could succeed there, so the many edit sequences
    that reach the same node do not expand it again.
    """

    def __init__(self, moves: Sequence[Sequence[Sequence[Move]]], goal: int):
        self._moves, self._goal = moves, goal
        min_costs = [
            min(move.cost for state_moves in layer for move in state_moves)
            for layer in moves
        ]
        self._estimates = list(accumulate(reversed(min_costs), initial=0))[::-1]
        self._failed = {
            (len(moves), state): math.inf for state in STATES if state != goal
        }

    def cheapest_from(self, entry: int) -> Move | None:
        """Return the first path found under the lowest feasible cost bound, or None if the goal is unreachable."""
        while (bound := self._needed(0, entry)) < math.inf:
            if (edits := self._descend(0, entry, bound)) is not None:
                return Move(entry, edits, bound, self._goal)
        return None

    def _needed(self, layer: int, state: int) -> float:
        return self._failed.get((layer, state), self._estimates[layer])

    def _descend(self, layer: int, state: int, budget: int) -> str | None:
        if layer == len(self._moves):
            return ""
        next_budget = math.inf
        for move in self._moves[layer][state]:
            if move.cost + self._needed(layer + 1, move.exit) <= budget:
                if (
                    remaining_edits := self._descend(
                        layer + 1, move.exit, budget - move.cost
                    )
                ) is not None:
                    return move.edits + remaining_edits
            next_budget = min(
                next_budget, move.cost + self._needed(layer + 1, move.exit)
            )
        self._failed[layer, state] = next_budget
        return None


def build_layers(shape: str, costs: EditCosts) -> list[list[Move]]:
    """Return the allowed moves for each row of ``shape``."""
    return [list(_moves(shape[i : i + 2], costs)) for i in range(0, len(shape), 2)]


def sources(path: Move) -> Iterator[tuple[int | None, str | None]]:
    """Yield the source row index (None if inserted) and new role (None if unchanged) of each turn ``path`` outputs."""
    state, row_idx = path.entry, 0
    for edit in path.edits:
        if edit != "D":
            role, state = (
                ("system", AFTER_SYSTEM)
                if edit == _KEEP_SYSTEM
                else _next_expected_role(state)
            )
            yield None if edit == "I" else row_idx, role if edit in "IR" else None
        row_idx += edit != "I"


def audit(path: Move) -> str:
    """Return the edit codes of a path: K (keep), R (rerole), D (delete) and I (insert)."""
    return path.edits.replace(_KEEP_SYSTEM, "K")


def _next_expected_role(state: int) -> tuple[str, int]:
    """Return the role expected next and the state it leads to."""
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


def _moves(row_code: str, costs: EditCosts) -> Iterator[Move]:
    """Yield the allowed moves for one row.

    Insertions attach to the next retained row because D sorts before I. Two consecutive insertions can only help at
    the end of the conversation.
    """
    if row_code == OPENING:
        yield Move(START, "", 0, START)
    elif row_code == CLOSING:
        for state, missing_turns in (
            (START, 0),
            (AFTER_SYSTEM, 2),
            (AFTER_USER, 1),
            (AFTER_ASSISTANT, 0),
        ):
            yield Move(state, "I" * missing_turns, missing_turns * costs.insert, CLOSED)
    else:
        for state in range(CLOSED):
            yield Move(state, "D", costs.delete, state)
            if row_code[1] != WORTHLESS:
                yield from _non_delete_moves(
                    state,
                    row_code[0],
                    costs.truncated if row_code[1] == TRUNCATED else 0,
                    costs,
                )


def _non_delete_moves(
    state: int, role_code: str, penalty: int, costs: EditCosts
) -> Iterator[Move]:
    if state == START and role_code == "s":
        yield Move(state, _KEEP_SYSTEM, penalty, AFTER_SYSTEM)
    for prefix, base_cost, current_state in (
        ("", penalty, state),
        ("I", penalty + costs.insert, _next_expected_role(state)[1]),
    ):
        role, next_state = _next_expected_role(current_state)
        edit, edit_cost = ("K", 0) if role_code == role[0] else ("R", costs.rerole)
        yield Move(state, prefix + edit, base_cost + edit_cost, next_state)
