"""A deterministic automaton that accepts exactly the token sequences that BPE can produce.

Construction starts from one state with a self-loop for every byte. Each merge (u, v) is then
applied in rank order (Berglund, Martens and van der Merwe, 2024): a new transition uv is added in
parallel to every path u, v, and the u transitions are redirected to a copy of their target state
that has no v transition. Exactly one path matches each word, and its labels are the encoding.

All transitions with the same label share a target, and each state allows nearly every label. The
transition table is therefore stored as one target per label, plus forbidden ranges per state.
"""

from array import array
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from typing import NamedTuple

START_STATE = 0
NO_TOKEN = -1


class Automaton(NamedTuple):
    """The automaton's lookup tables. The first four are indexed by token id."""

    labels: list[bytes]
    target: array
    column: array
    shorter: array
    # Each state's row stores its forbidden column ranges as flattened [start, stop) pairs.
    row_bounds: array
    lacking: array
    # Trie of the labels. Node ids are multiples of 256, and node + byte maps to the child node.
    trie: dict[int, int]
    longest_token: array
    depth: int

    def encode(self, word: bytes) -> array:
        """Encode ``word`` by finding its unique path, using longest match with backtracking.

        Each prefix also has a unique path, so no position is reached twice.
        """
        (
            labels,
            target,
            column,
            shorter,
            row_bounds,
            forbidden,
            trie,
            longest_token,
            depth,
        ) = self
        path, position, state = array("i"), 0, START_STATE
        while position < len(word):
            node = 0
            for byte in word[position : position + depth]:
                if not (child := trie.get(node + byte)):
                    break
                node = child
            token = longest_token[node >> 8]
            while (
                bisect_right(
                    forbidden, column[token], row_bounds[state], row_bounds[state + 1]
                )
                & 1
            ):
                while (token := shorter[token]) == NO_TOKEN:
                    token = path.pop()
                    position -= len(labels[token])
                    state = target[path[-1]] if path else START_STATE
            path.append(token)
            position += len(labels[token])
            state = target[token]
        return path


def compile_merges(
    token_ids: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
) -> Automaton:
    """Compile ranked merges into an automaton. The vocabulary must contain every single byte."""
    labels = [b""] * (max(token_ids.values()) + 1)
    for label, token in token_ids.items():
        labels[token] = label
    builder = _AutomatonBuilder([token_ids[bytes([byte])] for byte in range(256)])
    for left, right in merges:
        builder.add(token_ids[left], token_ids[right], token_ids[left + right])

    columns, subtree_ends = builder.number_arcs()
    target = array("i", [START_STATE]) * len(labels)
    column = array("i", [NO_TOKEN]) * len(labels)
    state_to_row = {START_STATE: START_STATE}
    row_bounds = array("i", [0, 0])
    forbidden = array("i")
    for token, state in builder.target.items():
        if state not in state_to_row:
            state_to_row[state] = len(state_to_row)
            forbidden.extend(builder.lacking_ranges(state, columns, subtree_ends))
            row_bounds.append(len(forbidden))
        target[token], column[token] = state_to_row[state], columns[token]
    trie, longest_token, shorter = _build_label_trie(labels, list(builder.target))
    depth = max(map(len, labels))
    return Automaton(
        labels,
        target,
        column,
        shorter,
        row_bounds,
        forbidden,
        trie,
        longest_token,
        depth,
    )


class _AutomatonBuilder:
    """Builds the automaton, storing each state as a source state minus one transition.

    A state that forbids transition v also forbids every transition that later merges add in
    parallel to a path starting with v. These are the children (``offspring``) of v added after the
    state was created, and all their descendants.
    """

    def __init__(self, byte_tokens: list[int]):
        self.roots = byte_tokens
        self.target = dict.fromkeys(byte_tokens, START_STATE)
        self.offspring = {token: [] for token in byte_tokens}
        self.parent: dict[int, tuple[int, int]] = {}
        # Per state: (source state, forbidden token, that token's child count at state creation).
        self.states = [(START_STATE, NO_TOKEN, 0)]

    def add(self, left: int, right: int, merged: int) -> None:
        """Apply one merge rule, unless earlier merges make it unreachable."""
        if left not in self.target or right not in self.target:
            return
        if self._lacks(self.target[left], right):
            return
        if merged in self.target:
            raise ValueError(f"two merges produce token {merged}")
        # Pairs merge left to right, so the merge (u, u) also forbids uu after a single u.
        self.states.append((self.target[left], right, len(self.offspring[right])))
        self.parent[merged] = left, len(self.offspring[left])
        self.offspring[left].append(merged)
        self.offspring[merged] = []
        self.target[merged] = self.target[right]
        self.target[left] = len(self.states) - 1

    def number_arcs(self) -> tuple[dict[int, int], dict[int, int]]:
        """Assign each transition a column in preorder, visiting the newest child first.

        The transitions forbidden by one merge then form a contiguous range. Also returns the
        exclusive end column of each transition's subtree.
        """
        columns = {}
        subtree_ends = {}
        stack = list(self.roots)
        while stack:
            token = stack.pop()
            columns[token] = len(columns)
            stack += self.offspring[token]
        for token in reversed(columns):
            children = self.offspring[token]
            subtree_ends[token] = (
                subtree_ends[children[0]] if children else columns[token] + 1
            )
        return columns, subtree_ends

    def lacking_ranges(
        self, state: int, columns: dict[int, int], subtree_ends: dict[int, int]
    ) -> list[int]:
        """Return a state's disjoint forbidden column ranges as flattened [start, stop) pairs."""
        ranges = []
        while state != START_STATE:
            state, token, n_prior_children = self.states[state]
            next_child = self.offspring[token][n_prior_children : n_prior_children + 1]
            ranges.append(
                (
                    columns[token],
                    subtree_ends[next_child[0]] if next_child else columns[token] + 1,
                )
            )
        boundaries = []
        for start, stop in sorted(ranges):
            if boundaries and start <= boundaries[-1]:
                boundaries[-1] = max(boundaries[-1], stop)
            else:
                boundaries += start, stop
        return boundaries

    def _lacks(self, state: int, token: int) -> bool:
        child_index = {token: len(self.states)}
        while token in self.parent:
            token, child_index[token] = self.parent[token]
        while state != START_STATE:
            state, forbidden_token, n_prior_children = self.states[state]
            if (
                forbidden_token in child_index
                and child_index[forbidden_token] >= n_prior_children
            ):
                return True
        return False


def _build_label_trie(
    labels: list[bytes], tokens: list[int]
) -> tuple[dict[int, int], array, array]:
    """Return a trie, each node's longest prefix token and each token's longest proper prefix token."""
    trie, longest_token = {}, array("i", [NO_TOKEN])
    shorter = array("i", [NO_TOKEN]) * len(labels)
    for token in sorted(tokens, key=labels.__getitem__):
        node = 0
        for byte in labels[token]:
            if node + byte not in trie:
                trie[node + byte] = len(longest_token) << 8
                longest_token.append(longest_token[node >> 8])
            node = trie[node + byte]
        shorter[token], longest_token[node >> 8] = longest_token[node >> 8], token
    return trie, longest_token, shorter
