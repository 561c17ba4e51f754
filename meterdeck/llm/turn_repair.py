"""Find the minimum-cost edits that make a chat role sequence valid, using dynamic programming over an automaton.

The automaton's state is the role of the current turn. Each input turn triggers a transition weighted by the edits
it requires, so each input role maps to a cost matrix and a sequence of turns to the min-plus product of the matrices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

import numpy as np

START, END = 0, 1


def _default_transitions() -> dict:
    return {
        None: ("user", "system"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    }


def _default_aliases() -> dict:
    return {
        "human": "user",
        "bot": "assistant",
        "model": "assistant",
        "function": "tool",
    }


@dataclass(frozen=True)
class TurnRules:
    """Allowed role transitions (None marks the start of a chat), allowed final roles and edit costs.

    `label` is the cost of assigning a role when it is null or unknown; `relabel` is the cost of changing a known role.
    """

    follows: Mapping[str | None, Sequence[str]] = field(
        default_factory=_default_transitions
    )
    final: Sequence[str] = ("assistant",)
    aliases: Mapping[str, str] = field(default_factory=_default_aliases)
    merge: float = 1
    insert: float = 2
    relabel: float = 3
    label: float = 1


class Transition(NamedTuple):
    """A state transition: its cost, the empty turns it inserts, and whether the turn merges into the current one."""

    cost: float
    inserted: tuple[str, ...]
    merged: bool


class Automaton:
    """Weighted automaton whose states are `START`, `END` and one per role, in that order."""

    def __init__(self, rules: TurnRules):
        self.rules = rules
        roles = list(
            dict.fromkeys(
                role for allowed in rules.follows.values() for role in allowed
            )
        )
        self.role_of = [None, None, *roles]
        self.moves = {}
        for state in [START, *range(2, len(self.role_of))]:
            self.moves |= {
                (state, target): transition
                for target, transition in self._moves_from(self.role_of[state]).items()
            }
        if (START, END) not in self.moves:
            raise ValueError("The rules allow no conversation")

        costs = np.full((len(self.role_of),) * 2, np.inf)
        for state_pair, transition in self.moves.items():
            costs[state_pair] = transition.cost
        self._closing = np.where(np.arange(len(costs)) == END, costs, np.inf)
        self._reading = {
            input_role: costs
            + [np.inf, np.inf, *(self._label_cost(input_role, role) for role in roles)]
            for input_role in [None, *roles]
        }

    def _moves_from(self, current_role: str | None) -> dict[int, Transition]:
        rules = self.rules
        insertions = {role: () for role in rules.follows.get(current_role, ())}
        queue = list(insertions)
        for role in queue:
            for successor in rules.follows.get(role, ()):
                if successor not in insertions:
                    insertions[successor] = (*insertions[role], role)
                    queue.append(successor)
        transitions = {
            self.role_of.index(role): Transition(rules.insert * len(path), path, False)
            for role, path in insertions.items()
        }
        if current_role is not None:
            state = self.role_of.index(current_role)
            merge = Transition(rules.merge, (), True)
            transitions[state] = min(transitions.get(state, merge), merge)
        end_paths = [
            (*insertions[role], role) for role in rules.final if role in insertions
        ]
        if current_role in rules.final:
            transitions[END] = Transition(0, (), False)
        elif end_paths:
            shortest_path = min(end_paths, key=len)
            transitions[END] = Transition(
                rules.insert * len(shortest_path), shortest_path, False
            )
        return transitions

    def _label_cost(self, input_role: str | None, target_role: str) -> float:
        return (
            self.rules.label
            if input_role is None
            else self.rules.relabel * (input_role != target_role)
        )

    def known_role(self, role: str | None) -> str | None:
        """Return the canonical role name, ignoring case and surrounding whitespace, or None if it is unknown."""
        name = (role or "").strip().lower()
        name = self.rules.aliases.get(name, name)
        return name if name in self._reading else None

    def steps(self, roles: Sequence[str | None], is_last: bool) -> list[np.ndarray]:
        """Return one cost matrix per turn, followed by the end-of-chat matrix if `is_last` is set."""
        return [self._reading[self.known_role(role)] for role in roles] + [
            self._closing
        ] * is_last


def compose_costs(cost_matrices: Sequence[np.ndarray]) -> np.ndarray:
    """Return the min-plus product of the matrices: the minimum total cost between each pair of states."""
    return reduce(
        lambda left, right: (left[:, :, None] + right).min(axis=1), cost_matrices
    )


def min_cost_path(
    cost_matrices: Sequence[np.ndarray], start_state: int, end_state: int
) -> tuple[float, list[int]]:
    """Return the cost and states of the minimum-cost path between two states. Ties go to the lower state index."""
    costs = np.where(np.arange(len(cost_matrices[0])) == start_state, 0, np.inf)
    backpointers = []
    for matrix in cost_matrices:
        candidate_costs = costs[:, None] + matrix
        backpointers.append(candidate_costs.argmin(axis=0))
        costs = candidate_costs.min(axis=0)
    states = [end_state]
    for predecessors in reversed(backpointers):
        states.append(int(predecessors[states[-1]]))
    return float(costs[end_state]), states[::-1]
