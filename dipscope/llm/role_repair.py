"""Find the minimum-cost repair of a chat role sequence using the Viterbi algorithm.

The automaton's state is the role of the last turn. A turn can be relabelled, merged into the
previous turn if both have the same role, or preceded by inserted empty turns.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

START, SYSTEM, USER, ASSISTANT = STATES = ("start", "system", "user", "assistant")

# An optional system turn, then alternating user and assistant turns, ending with the assistant.
ALLOWED_TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}
FINAL_ROLE = ASSISTANT


@dataclass(frozen=True)
class RepairCosts:
    """The cost of each repair operation. ``label`` assigns a role to a turn with no known role."""

    merge: int = 3
    insert: int = 4
    relabel: int = 5
    label: int = 1


class RepairStep(NamedTuple):
    """The repair for one turn: empty turns inserted before it, its role, and whether it is merged."""

    cost: float
    inserted: tuple[str, ...] = ()
    role: str = START
    merged: bool = False


Transitions = Mapping[tuple[str, str], RepairStep]


def repair_roles(
    roles: Sequence[str | None],
    costs: RepairCosts,
    start_state: str,
    end_state: str | None,
) -> list[RepairStep]:
    """Return the minimum-cost steps from ``start_state`` to ``end_state`` (any valid end if None)."""
    return find_min_cost_steps(
        [turn_moves(role, costs) for role in roles], costs, start_state, end_state
    )


def compute_transition_costs(stages: Sequence[Transitions]) -> list[list[float]]:
    """Return the minimum cost across ``stages`` for each state pair, or infinity if unreachable."""
    costs_by_start = [
        _viterbi_forward(stages, start_state)[0] for start_state in STATES
    ]
    return [
        [path_costs.get(state, math.inf) for state in STATES]
        for path_costs in costs_by_start
    ]


def costs_to_transitions(cost_matrix: Sequence[Sequence[float]]) -> Transitions:
    """Convert a cost matrix from ``compute_transition_costs`` into a single stage."""
    return {
        (source, target): RepairStep(cost, role=target)
        for source, row in zip(STATES, cost_matrix)
        for target, cost in zip(STATES, row)
    }


def find_min_cost_steps(
    stages: Sequence[Transitions],
    costs: RepairCosts,
    start_state: str,
    end_state: str | None,
) -> list[RepairStep]:
    """Select one transition per stage to minimise total cost, breaking ties by ``STATES`` order."""
    path_costs, backpointers = _viterbi_forward(stages, start_state)
    reachable = [state for state in STATES if state in path_costs]
    state = end_state or min(
        reachable,
        key=lambda end: path_costs[end] + costs.insert * len(get_closing_roles(end)),
    )
    steps = []
    for transitions, predecessors in zip(reversed(stages), reversed(backpointers)):
        steps.append(transitions[predecessors[state], state])
        state = predecessors[state]
    return steps[::-1]


def get_closing_roles(state: str) -> tuple[str, ...]:
    """Return the roles of the empty turns needed to end a conversation from ``state``."""
    return (
        ()
        if state == FINAL_ROLE
        else next(path for path in _iter_valid_paths(state) if path[-1] == FINAL_ROLE)
    )


@cache
def turn_moves(input_role: str | None, costs: RepairCosts) -> Transitions:
    """Return a turn's minimum-cost step for each state pair. ``input_role`` is None if unknown."""
    transitions = {}
    for source in STATES:
        candidates = (
            [RepairStep(costs.merge, (), source, True)] if source != START else []
        )
        candidates += [
            RepairStep(costs.insert * (len(path) - 1), path[:-1], path[-1])
            for path in _iter_valid_paths(source)
        ]
        for step in sorted(candidates):
            label_cost = (
                0
                if step.role == input_role
                else costs.relabel if input_role else costs.label
            )
            transitions.setdefault(
                (source, step.role), step._replace(cost=step.cost + label_cost)
            )
    return transitions


def _viterbi_forward(
    stages: Sequence[Transitions], start_state: str
) -> tuple[dict[str, float], list[dict[str, str]]]:
    path_costs, backpointers = {start_state: 0}, []
    for transitions in stages:
        next_costs, predecessors = {}, {}
        for (source, target), step in transitions.items():
            total_cost = path_costs.get(source, math.inf) + step.cost
            if total_cost < next_costs.get(target, math.inf):
                next_costs[target], predecessors[target] = total_cost, source
        path_costs = next_costs
        backpointers.append(predecessors)
    return path_costs, backpointers


def _iter_valid_paths(state: str) -> Iterator[tuple[str, ...]]:
    """Yield valid role sequences following ``state``, shortest first.

    Paths are limited to ``len(STATES)`` turns, which is enough to cover every reachable role.
    """
    paths = [(state,)]
    for _ in STATES:
        paths = [
            (*path, role) for path in paths for role in ALLOWED_TRANSITIONS[path[-1]]
        ]
        yield from (path[1:] for path in paths)
