"""An online Viterbi search that emits a path prefix as soon as all survivor paths share it.

The survivors' backpointers form a reference-counted tree. A branch is freed as soon as it has no
survivors, and a root with a single child is an ancestor of every survivor, so it is emitted. Only
the suffixes where the survivors still differ stay in memory.
"""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence
from typing import NamedTuple


class Transition(NamedTuple):
    """A state transition with its output label, target state and cost."""

    label: object
    target: Hashable
    cost: int


class _Node:
    """A backpointer node, referenced by its children and by any survivor path that ends at it."""

    __slots__ = ("label", "parent", "children", "references")

    def __init__(self, label: object, parent: _Node | None):
        self.label = label
        self.parent = parent
        self.children = []
        self.references = 1
        if parent:
            parent.children.append(self)
            parent.references += 1

    def release(self) -> None:
        node = self
        node.references -= 1
        while not node.references:
            node.parent.children.remove(node)
            node = node.parent
            node.references -= 1


class SurvivorPaths:
    """Tracks the minimum-cost path to each state, breaking ties lexicographically by label.

    Survivors are kept sorted by their full unresolved suffixes, so a tie is decided by the first
    label at which two suffixes differ, no matter how far back it is.

    Args:
        max_cost_gap: Upper bound on the difference in minimum remaining cost between two states.
            Survivors that trail by more are pruned: they can never be optimal and would only keep
            the tree from coalescing.
    """

    def __init__(self, start: Hashable, max_cost_gap: int):
        self._root = _Node(None, None)
        self._max_lead = max_cost_gap
        self._paths = {start: (0, self._root)}

    def advance(self, steps: Mapping[Hashable, Sequence[Transition]]) -> list:
        """Extend paths by each state's label-sorted steps and return the newly resolved labels."""
        candidates = [
            (cost + step.cost, step, node)
            for state, (cost, node) in self._paths.items()
            for step in steps[state]
        ]
        best_by_state = {}
        for index, (cost, step, _) in enumerate(candidates):
            if (
                step.target not in best_by_state
                or cost < candidates[best_by_state[step.target]][0]
            ):
                best_by_state[step.target] = index
        survivors = [candidates[index] for index in sorted(best_by_state.values())]
        max_cost = min(cost for cost, _, _ in survivors) + self._max_lead
        previous_paths = self._paths.values()
        self._paths = {
            step.target: (cost, _Node(step.label, parent))
            for cost, step, parent in survivors
            if cost <= max_cost
        }
        for _, node in previous_paths:
            node.release()
        return self._coalesce()

    def unresolved(self) -> list[Transition]:
        """Return each survivor's pending labels, state and cost, in lexicographic order."""
        survivors = []
        for state, (cost, node) in self._paths.items():
            labels = []
            while node is not self._root:
                labels.append(node.label)
                node = node.parent
            survivors.append(Transition(labels[::-1], state, cost))
        return survivors

    def _coalesce(self) -> list:
        resolved_labels = []
        while self._root.references == 1 and self._root.children:
            self._root = self._root.children.pop()
            self._root.parent = None
            resolved_labels.append(self._root.label)
        return resolved_labels
