"""Minimum-cost edits that turn a conversation into an optional system prompt and full exchanges.

Each message is encoded as one symbol: its role's initial, uppercase if it is truncated. Each edit
is two characters: the operation (Keep, Rerole, Delete or Insert) and the resulting role's initial.
"""

from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass

from spend_outcomes.llm.conversations.viterbi import Transition, SurvivorPaths

# A state is the initial of the most recent role.
START, SYSTEM, USER, ASSISTANT = STATES = "^sua"

OTHER_ROLE = "o"
UNUSABLE = "-"

_NEXT_ROLE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_CLOSING_ROLES = {START: "", SYSTEM: USER + ASSISTANT, USER: ASSISTANT, ASSISTANT: ""}


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping is free, but retaining a truncated message adds a penalty."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(astuple(self)) < 0 or self.insert < 1:
            raise ValueError(
                "costs must not be negative, and an insertion must cost something"
            )


class Grammar:
    """Searches each block of messages independently, then finds the best path across blocks."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        # Within two insertions, any state allows another's edits, except keeping a system prompt.
        self._max_lead = 2 * costs.insert + costs.delete
        roles = SYSTEM + USER + ASSISTANT + OTHER_ROLE
        self.steps = {
            symbol: {state: self._steps(state, symbol) for state in STATES}
            for symbol in roles + roles.upper() + UNUSABLE
        }

    def survivors(self, entry_state: str = START) -> SurvivorPaths:
        """Start a Viterbi search; advance it with the ``steps`` of each symbol in turn."""
        return SurvivorPaths(entry_state, self._max_lead)

    def crossings(self, symbols: str, entry_state: str) -> list[Transition]:
        """Return a block's best edits to each viable exit state, in lexicographic order."""
        survivors = self.survivors(entry_state)
        prefix = "".join(
            edit for symbol in symbols for edit in survivors.advance(self.steps[symbol])
        )
        return [
            path._replace(label=prefix + "".join(path.label))
            for path in survivors.unresolved()
        ]

    def route(
        self, blocks: Iterable[Sequence[tuple[str, str, int]]]
    ) -> tuple[list[int], str, int]:
        """Find the minimum-cost path, choosing one (entry, exit, cost) transition per block.

        Return the indices of the chosen transitions, the closing edits and the total cost.
        """
        survivors, choices = self.survivors(), []
        for transitions in blocks:
            steps = {state: [] for state in STATES}
            for index, (entry_state, exit_state, cost) in enumerate(transitions):
                steps[entry_state].append(Transition(index, exit_state, cost))
            choices += survivors.advance(steps)

        def total_cost(path: Transition) -> int:
            return path.cost + self._costs.insert * len(_CLOSING_ROLES[path.target])

        best_path = min(survivors.unresolved(), key=total_cost)
        closing_edits = "".join(f"I{role}" for role in _CLOSING_ROLES[best_path.target])
        return choices + best_path.label, closing_edits, total_cost(best_path)

    def _steps(self, state: str, symbol: str) -> list[Transition]:
        """Return the transitions that consume one message, sorted by label.

        Two consecutive insertions reach no new state, and an insertion before a deletion is
        equivalent to one after it, so neither case is generated.
        """
        costs, filler = self._costs, _NEXT_ROLE[state]
        steps = [Transition(f"D{UNUSABLE}", state, costs.delete)]
        if symbol == UNUSABLE:
            return steps
        role = symbol.lower()
        penalty = costs.truncated * symbol.isupper()
        for prefix, prev, cost in ("", state, penalty), (
            f"I{filler}",
            filler,
            penalty + costs.insert,
        ):
            if role == _NEXT_ROLE[prev] or (prev, role) == (START, SYSTEM):
                steps.append(Transition(f"{prefix}K{role}", role, cost))
            if role != _NEXT_ROLE[prev]:
                steps.append(
                    Transition(
                        f"{prefix}R{_NEXT_ROLE[prev]}",
                        _NEXT_ROLE[prev],
                        cost + costs.rerole,
                    )
                )
        return sorted(steps)
