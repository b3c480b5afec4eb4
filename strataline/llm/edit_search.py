"""Find the minimum-cost edits that make a sequence of turns alternate, using depth-first branch and bound.

A problem is a sequence of steps, each a set of transitions between dialogue states. A step is either a single turn,
whose transitions are its possible edits, or a sequence of turns, whose transitions are the best paths through it. The
same search can therefore combine the parts of a long conversation.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

# Dialogue states: initial, after the system turn, after a user turn, after an assistant turn, and final.
STATES = START, INSTRUCTED, ASKED, ANSWERED, ENDED = range(5)

# Single-letter turn codes. Upper case marks a truncated turn, which costs more to keep.
ROLE_CODES = SYSTEM, USER, ASSISTANT = "s", "u", "a"
OTHER_ROLE, UNUSABLE = "o", "x"


class Transition(NamedTuple):
    """A state transition, ordered by its edit script `audit`: D (delete), I (insert), K (keep), R (reassign role)."""

    audit: str
    cost: int
    source: int
    target: int


Step = Sequence[Transition]
Branches = list[dict[int, list[Transition]]]


class EditCosts(NamedTuple):
    """The cost of each edit, plus the penalty for a `truncated` turn that is not deleted. Keeping a turn is free."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


def _next_state(state: int) -> int:
    return ANSWERED if state == ASKED else ASKED


def turn_moves(letter: str, costs: EditCosts) -> Step:
    """Return the possible edits of a turn as transitions from every non-final state.

    Consecutive insertions and an insertion before a deletion are omitted because they are never optimal.
    """
    transitions, role = [], letter.lower()
    for state in STATES[:ENDED]:
        transitions.append(Transition("D", costs.delete, state, state))
        if letter == UNUSABLE:
            continue
        penalty = costs.truncated * letter.isupper()
        if state == START and role == SYSTEM:
            transitions.append(Transition("K", penalty, state, INSTRUCTED))
        for prefix, base_cost, entry_state in [
            ("", penalty, state),
            ("I", penalty + costs.insert, _next_state(state)),
        ]:
            role_matches = role == (ASSISTANT if entry_state == ASKED else USER)
            edit, edit_cost = ("K", 0) if role_matches else ("R", costs.rerole)
            transitions.append(
                Transition(
                    prefix + edit,
                    base_cost + edit_cost,
                    state,
                    _next_state(entry_state),
                )
            )
    return sorted(transitions)


def get_closing_transitions(costs: EditCosts) -> Step:
    """Return the insertions needed to complete a dialogue after its last turn."""
    missing_turns = {START: 0, ANSWERED: 0, ASKED: 1, INSTRUCTED: 2}
    return [
        Transition("I" * count, costs.insert * count, state, ENDED)
        for state, count in missing_turns.items()
    ]


def compute_suffix_lower_bounds(steps: Sequence[Step]) -> list[float]:
    """Return a lower bound on the cost of the remaining steps at each position.

    The bound relaxes the problem by splitting the suffix into single steps and adjacent pairs, each of which may start
    in its cheapest state.
    """
    bounds, min_costs = [0] * (len(steps) + 2), dict.fromkeys(STATES, 0)
    for position in reversed(range(len(steps))):
        pair_cost = min(
            transition.cost + min_costs[transition.target]
            for transition in steps[position]
        )
        min_costs = dict.fromkeys(STATES, math.inf)
        for transition in steps[position]:
            min_costs[transition.source] = min(
                min_costs[transition.source], transition.cost
            )
        bounds[position] = max(
            min(min_costs.values()) + bounds[position + 1],
            pair_cost + bounds[position + 2],
        )
    return bounds


def _find_viable_transitions(steps: Sequence[Step], target: int) -> Branches:
    """Return the transitions that keep `target` reachable, indexed by position and source state."""
    branches: Branches = [{target: []}]
    for step in reversed(steps):
        by_source: dict[int, list[Transition]] = {}
        for transition in step:
            if transition.target in branches[-1]:
                by_source.setdefault(transition.source, []).append(transition)
        branches.append(by_source)
    return branches[:0:-1]


def _find_greedy_path(branches: Branches, state: int) -> tuple[int, str]:
    cost, audit = 0, ""
    for by_source in branches:
        cheapest = min(by_source[state], key=lambda transition: transition.cost)
        cost = cost + cheapest.cost
        audit = audit + cheapest.audit
        state = cheapest.target
    return cost, audit


def _branch_and_bound(
    branches: Branches, bounds: Sequence[float], source: int
) -> tuple[int, str]:
    """Return the minimum (cost, audit), pruning prefixes that cannot beat the incumbent or are dominated at their node.

    Prefixes are explored in audit order, so a node is reopened only for a strictly lower cost and ties cause no
    repeated work.
    """
    incumbent = _find_greedy_path(branches, source)
    stack = [(0, source, 0, "")]
    best_by_node: dict[tuple[int, int], tuple[int, str]] = {}
    while stack:
        position, state, cost, audit = stack.pop()
        if (cost + bounds[position], audit) >= incumbent or (
            cost,
            audit,
        ) >= best_by_node.get((position, state), incumbent):
            continue
        best_by_node[position, state] = cost, audit
        if position == len(branches):
            incumbent = cost, audit
            continue
        for transition in reversed(branches[position][state]):
            stack.append(
                (
                    position + 1,
                    transition.target,
                    cost + transition.cost,
                    audit + transition.audit,
                )
            )
    return incumbent


def find_best_paths(
    steps: Sequence[Step], sources: Iterable[int] = STATES
) -> list[Transition]:
    """Return the minimum-cost path through all steps for each reachable (source, target) pair, sorted by audit."""
    bounds = compute_suffix_lower_bounds(steps)
    paths = []
    for target in {transition.target for transition in steps[-1]}:
        branches = _find_viable_transitions(steps, target)
        for source in branches[0].keys() & sources:
            cost, audit = _branch_and_bound(branches, bounds, source)
            paths.append(Transition(audit, cost, source, target))
    return sorted(paths)
